"""DuckDB statements of the credits, co-star and report jobs, written independently.

They run over views named after the input tables; the tests compare every
Spark job that has one with it.
"""


def _year(col: str) -> str:
    """Integer value of year text: optional minus and digits after trimming blanks, else NULL."""
    return f"(CASE WHEN regexp_full_match(trim({col}), '-?[0-9]+') THEN TRY_CAST(trim({col}) AS INTEGER) END)"


_SERVED_YEAR = f"(CASE WHEN {_year('startYear')} BETWEEN 0 AND 32767 THEN {_year('startYear')} END)"

# Reusable pieces: people alive under the default parameters, served titles and acting edges.
_ALIVE = f"""
alive AS (
    SELECT DISTINCT nconst, primaryName AS primary_name, {_year('birthYear')} AS birth_year
    FROM name_basics
    WHERE {_year('deathYear')} IS NULL AND {_year('birthYear')} BETWEEN 1926 AND 2026
)"""
_TITLES = f"""
served AS (
    SELECT DISTINCT tconst, coalesce(primaryTitle, '') AS primary_title, coalesce(titleType, '') AS title_type,
           {_SERVED_YEAR} AS start_year
    FROM title_basics
)"""
_EDGES = """
edges AS (
    SELECT DISTINCT nconst, tconst FROM title_principals
    WHERE category IN ('actor', 'actress')
      AND nconst IN (SELECT nconst FROM name_basics)
      AND tconst IN (SELECT tconst FROM title_basics)
)"""
_SOLO = """
solo AS (
    SELECT c.tconst, s.primary_title, s.title_type, s.start_year,
           a.nconst AS person_nconst, coalesce(a.primary_name, '') AS person_name
    FROM title_crew c JOIN served s USING (tconst) JOIN alive a ON a.nconst = c.directors
    WHERE c.directors IS NOT NULL AND c.writers IS NOT NULL AND c.directors = c.writers AND NOT contains(c.directors, ',')
)"""
_OVERLAP = """
overlap AS (
    SELECT DISTINCT tconst, nconst FROM (
        SELECT tconst, unnest(list_intersect(string_split(directors, ','), string_split(writers, ','))) AS nconst
        FROM title_crew WHERE directors IS NOT NULL AND writers IS NOT NULL
    )
    WHERE tconst IN (SELECT tconst FROM title_basics) AND nconst IN (SELECT nconst FROM alive)
)"""

# Curated people with integer years.
PEOPLE_DIMENSION = f"""
SELECT nconst, primaryName AS primary_name, {_year('birthYear')} AS birth_year, {_year('deathYear')} AS death_year
FROM name_basics
"""

# Curated titles with a servable start year.
TITLES_DIMENSION = f"""
SELECT tconst, primaryTitle AS primary_title, titleType AS title_type, {_SERVED_YEAR} AS start_year
FROM title_basics
"""

# Suspicious and unservable start years.
START_YEAR_CLEANUP = f"""
SELECT tconst, {_year('startYear')} AS raw_year,
       coalesce({_year('startYear')} IS NOT NULL AND {_year('startYear')} <> -1
                AND {_year('startYear')} NOT BETWEEN 1800 AND 2200, false) AS suspicious,
       {_SERVED_YEAR} AS start_year
FROM title_basics
"""

# People alive in 2026 with birth in 1926-2026 and no death year.
ALIVE_PEOPLE = f"WITH {_ALIVE}\nSELECT nconst, primary_name, birth_year FROM alive"

# Crew rows with one director who is also the one writer.
SOLO_CREW_FILTER = """
SELECT tconst, directors AS nconst FROM title_crew
WHERE directors IS NOT NULL AND writers IS NOT NULL AND directors = writers AND NOT contains(directors, ',')
"""

# Principal rows in an acting category.
ACTING_CREDIT_FILTER = """
SELECT tconst, ordering, nconst, category FROM title_principals WHERE category IN ('actor', 'actress')
"""

# Distinct known acting pairs.
CREDIT_EDGES = f"WITH {_EDGES}\nSELECT nconst, tconst FROM edges"

# Per known person, sorted titles and count.
CREDIT_POSTINGS = f"""WITH {_EDGES},
people AS (SELECT DISTINCT nconst FROM name_basics WHERE nconst IS NOT NULL),
lists AS (SELECT nconst, list(tconst ORDER BY tconst) AS titles FROM edges GROUP BY nconst)
SELECT p.nconst, coalesce(l.titles, []::VARCHAR[]) AS titles, CAST(coalesce(len(l.titles), 0) AS BIGINT) AS n_credits
FROM people p LEFT JOIN lists l USING (nconst)
"""

# Acting credits with served title text.
PERSON_FILMOGRAPHY = f"""WITH {_EDGES}, {_TITLES}
SELECT e.nconst, e.tconst, s.primary_title, s.title_type, s.start_year FROM edges e JOIN served s USING (tconst)
"""

# Posting counters.
CREDIT_STATS = f"""WITH {_EDGES},
per AS (SELECT nconst, count(*) AS n FROM edges GROUP BY nconst)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_postings, count(*) AS n_people_with_credits,
       CAST(coalesce(max(n), 0) AS BIGINT) AS max_credits_for_one_person
FROM per
"""

# Request-log actor ids resolved to people.
PERSON_LOOKUP = """
WITH ids AS (
    SELECT DISTINCT id FROM (SELECT actor1 AS id FROM costar_requests UNION ALL SELECT actor2 FROM costar_requests)
    WHERE id IS NOT NULL
),
people AS (SELECT DISTINCT nconst, coalesce(primaryName, '') AS name FROM name_basics)
SELECT i.id, p.nconst IS NOT NULL AS known, p.name AS primary_name FROM ids i LEFT JOIN people p ON p.nconst = i.id
"""

# Principal title ids with served title text.
TITLE_LOOKUP = f"""WITH {_TITLES},
ids AS (SELECT DISTINCT tconst FROM title_principals WHERE tconst IS NOT NULL)
SELECT i.tconst, s.tconst IS NOT NULL AS known, s.primary_title, s.title_type, s.start_year
FROM ids i LEFT JOIN served s USING (tconst)
"""

# Acting titles of nm0000001 ranked by title id.
PERSON_CREDITS = f"""WITH {_EDGES}
SELECT row_number() OVER (ORDER BY tconst) AS rank, tconst FROM edges WHERE nconst = 'nm0000001'
"""

# Status of every logged pair.
_PAIR_STATUS = """
req AS (SELECT DISTINCT request_id, actor1, actor2 FROM costar_requests),
people AS (SELECT DISTINCT nconst FROM name_basics WHERE nconst IS NOT NULL),
checked AS (
    SELECT r.*,
           CASE WHEN NOT coalesce(regexp_full_match(actor1, 'nm[0-9]{1,12}') AND regexp_full_match(actor2, 'nm[0-9]{1,12}'), false)
                     THEN 'malformed'
                WHEN actor1 NOT IN (SELECT nconst FROM people) THEN 'unknown_actor1'
                WHEN actor2 NOT IN (SELECT nconst FROM people) THEN 'unknown_actor2'
                WHEN actor1 = actor2 THEN 'same_actor'
                ELSE 'valid' END AS status
    FROM req r
)"""
PAIR_VALIDATION = f"WITH {_PAIR_STATUS}\nSELECT request_id, actor1, actor2, status FROM checked"

# Titles shared by nm0000001 and nm0000002.
CO_STARRING = f"""WITH {_EDGES}, {_TITLES}
SELECT row_number() OVER (ORDER BY s.tconst) AS rank, s.tconst, s.primary_title, s.title_type, s.start_year
FROM served s
WHERE s.tconst IN (SELECT tconst FROM edges WHERE nconst = 'nm0000001')
  AND s.tconst IN (SELECT tconst FROM edges WHERE nconst = 'nm0000002')
"""

# Shared-title count and first shared title of every logged request.
CO_STARRING_BATCH = f"""WITH {_EDGES}, {_PAIR_STATUS},
pairs AS (SELECT DISTINCT actor1, actor2 FROM checked WHERE status = 'valid'),
shared AS (
    SELECT p.actor1, p.actor2, count(*) AS n, min(e1.tconst) AS first_tconst
    FROM pairs p JOIN edges e1 ON e1.nconst = p.actor1 JOIN edges e2 ON e2.nconst = p.actor2 AND e2.tconst = e1.tconst
    GROUP BY p.actor1, p.actor2
)
SELECT c.request_id, c.status,
       CASE WHEN c.status = 'valid' THEN CAST(coalesce(s.n, 0) AS BIGINT) END AS shared,
       CASE WHEN c.status = 'valid' THEN s.first_tconst END AS first_tconst
FROM checked c LEFT JOIN shared s ON s.actor1 = c.actor1 AND s.actor2 = c.actor2
"""

# Titles written and directed by one living person.
SOLO_CREATOR_TITLES = f"WITH {_ALIVE}, {_TITLES}, {_SOLO}\nSELECT * FROM solo"

# First page (size 50) of solo titles with the total.
SOLO_CREATOR_PAGE = f"""WITH {_ALIVE}, {_TITLES}, {_SOLO},
ranked AS (SELECT row_number() OVER (ORDER BY tconst) - 1 AS rank, * FROM solo)
SELECT rank, tconst, primary_title, title_type, start_year, person_nconst, person_name,
       (SELECT count(*) FROM solo) AS total, 1 AS page, 50 AS page_size
FROM ranked WHERE rank < 50
"""

# Living people who both direct and write a known title.
DIRECTOR_WRITER_OVERLAP = f"WITH {_ALIVE}, {_OVERLAP}\nSELECT tconst, nconst FROM overlap"

# Creator counters.
CREATOR_STATS = f"""WITH {_ALIVE}, {_TITLES}, {_SOLO}, {_OVERLAP}
SELECT (SELECT count(*) FROM solo) AS ep1_total,
       (SELECT count(DISTINCT person_nconst) FROM solo) AS ep1_distinct_people,
       (SELECT count(*) FROM title_crew
        WHERE directors IS NOT NULL AND writers IS NOT NULL AND directors = writers AND NOT contains(directors, ',')
          AND tconst IN (SELECT tconst FROM title_basics) AND directors IN (SELECT nconst FROM name_basics)
       ) AS ep1_solo_pairs_before_alive,
       (SELECT count(*) FROM overlap) AS ep1_loose_definition_total,
       (SELECT count(DISTINCT tconst) FROM overlap) AS loose_titles
"""

# Dump row counts and suspicious start years.
DIMENSION_STATS = f"""
SELECT (SELECT count(*) FROM name_basics) AS n_names, (SELECT count(*) FROM title_basics) AS n_titles,
       (SELECT count(*) FROM title_basics WHERE {_year('startYear')} <> -1
                                         AND {_year('startYear')} NOT BETWEEN 1800 AND 2200) AS n_suspicious_start_year
"""

# Solo titles per living solo creator.
SOLO_CREATOR_COUNTS = f"""WITH {_ALIVE}, {_TITLES}, {_SOLO}
SELECT person_nconst, min(person_name) AS person_name, count(*) AS n_titles, min(tconst) AS first_tconst,
       max(tconst) AS last_tconst
FROM solo GROUP BY person_nconst
"""

# Solo titles and creators per start year.
SOLO_TITLES_BY_YEAR = f"""WITH {_ALIVE}, {_TITLES}, {_SOLO}
SELECT start_year, count(*) AS n_titles, count(DISTINCT person_nconst) AS n_creators FROM solo GROUP BY start_year
"""

# Six creator counters straight from the raw text.
RAW_RECOUNT = """
WITH alive AS (
    SELECT DISTINCT nconst FROM name_basics
    WHERE deathYear IS NULL AND regexp_full_match(trim(birthYear), '-?[0-9]+')
      AND TRY_CAST(trim(birthYear) AS BIGINT) BETWEEN 1926 AND 2026
),
rows AS (
    SELECT * FROM title_crew
    WHERE directors IS NOT NULL AND writers IS NOT NULL AND tconst IN (SELECT tconst FROM title_basics)
)
SELECT (SELECT count(*) FROM name_basics) AS n_names,
       (SELECT count(*) FROM alive) AS n_alive,
       (SELECT count(DISTINCT tconst) FROM title_basics) AS n_titles,
       (SELECT count(*) FROM rows WHERE directors = writers AND NOT contains(directors, ',')) AS solo_pairs_before_alive_filter,
       (SELECT count(*) FROM rows WHERE directors = writers AND NOT contains(directors, ',')
                                    AND directors IN (SELECT nconst FROM alive)) AS strict_total,
       (SELECT count(DISTINCT tconst) FROM (
            SELECT tconst, unnest(list_intersect(string_split(directors, ','), string_split(writers, ','))) AS nconst
            FROM rows) WHERE nconst IN (SELECT nconst FROM alive)) AS loose_total
"""

# Shared-title counts of every pair of co-stars.
_PAIRS = """
pairs AS (
    SELECT a.nconst AS actor1, b.nconst AS actor2, count(*) AS shared
    FROM edges a JOIN edges b ON a.tconst = b.tconst AND a.nconst < b.nconst
    GROUP BY a.nconst, b.nconst
)"""
COSTAR_PAIR_COUNTS = f"WITH {_EDGES}, {_PAIRS}\nSELECT actor1, actor2, shared FROM pairs"

# The 100 pairs sharing most titles.
TOP_COSTAR_PAIRS = f"""WITH {_EDGES}, {_PAIRS}
SELECT row_number() OVER (ORDER BY shared DESC, actor1, actor2) AS rank, actor1, actor2, shared
FROM pairs ORDER BY shared DESC, actor1, actor2 LIMIT 100
"""

# Titles and co-stars per credited person.
COSTAR_DEGREE = f"""WITH {_EDGES}, {_PAIRS},
ends AS (SELECT actor1 AS nconst FROM pairs UNION ALL SELECT actor2 FROM pairs),
deg AS (SELECT nconst, count(*) AS n FROM ends GROUP BY nconst),
titles AS (SELECT nconst, count(*) AS n_titles FROM edges GROUP BY nconst)
SELECT t.nconst, t.n_titles, CAST(coalesce(d.n, 0) AS BIGINT) AS n_costars FROM titles t LEFT JOIN deg d USING (nconst)
"""

# References to unknown people or titles.
ORPHAN_CREDITS = """
WITH people AS (SELECT DISTINCT nconst FROM name_basics WHERE nconst IS NOT NULL),
titles AS (SELECT DISTINCT tconst FROM title_basics WHERE tconst IS NOT NULL),
listed AS (
    SELECT DISTINCT tconst, unnest(list_concat(coalesce(string_split(directors, ','), []), coalesce(string_split(writers, ','), []))) AS nconst
    FROM title_crew
)
SELECT DISTINCT * FROM (
    SELECT 'principals' AS source, tconst, nconst, 'unknown_person' AS problem FROM title_principals
    WHERE nconst NOT IN (SELECT nconst FROM people)
    UNION ALL
    SELECT 'principals', tconst, nconst, 'unknown_title' FROM title_principals WHERE tconst NOT IN (SELECT tconst FROM titles)
    UNION ALL
    SELECT 'crew', tconst, NULL, 'unknown_title' FROM title_crew WHERE tconst NOT IN (SELECT tconst FROM titles)
    UNION ALL
    SELECT 'crew', tconst, nconst, 'unknown_person' FROM listed WHERE nconst NOT IN (SELECT nconst FROM people)
)
"""

# Ids on several dump rows and whether the rows are identical.
DUPLICATE_DUMP_ROWS = """
SELECT 'name_basics' AS table_name, nconst AS id, count(*) AS n_rows,
       count(DISTINCT {'a': nconst, 'b': primaryName, 'c': birthYear, 'd': deathYear, 'e': primaryProfession, 'f': knownForTitles}) = 1 AS identical
FROM name_basics GROUP BY nconst HAVING count(*) >= 2
UNION ALL
SELECT 'title_basics', tconst, count(*),
       count(DISTINCT {'a': tconst, 'b': titleType, 'c': primaryTitle, 'd': originalTitle, 'e': isAdult, 'f': startYear,
                       'g': endYear, 'h': runtimeMinutes, 'i': genres}) = 1
FROM title_basics GROUP BY tconst HAVING count(*) >= 2
UNION ALL
SELECT 'title_principals', concat_ws(':', tconst, ordering), count(*),
       count(DISTINCT {'a': tconst, 'b': ordering, 'c': nconst, 'd': category, 'e': job, 'f': characters}) = 1
FROM title_principals GROUP BY concat_ws(':', tconst, ordering) HAVING count(*) >= 2
"""

# Gap-free ids in id order.
DENSE_IDS = """
SELECT 'person' AS kind, row_number() OVER (ORDER BY nconst) - 1 AS dense_id, nconst AS natural_id FROM name_basics
UNION ALL
SELECT 'title', row_number() OVER (ORDER BY tconst) - 1, tconst FROM title_basics
"""

_COUNTED = """
counted AS (
    SELECT DISTINCT request_id, run_id, profile, latency_ms, result_total FROM costar_requests
    WHERE warmup = false AND status = 200 AND latency_ms IS NOT NULL
)"""

# Latency percentiles and result statistics per run and profile.
LATENCY_SUMMARY = f"""WITH {_COUNTED}
SELECT run_id, profile, count(*) AS requests,
       round_even(quantile_cont(latency_ms, 0.50), 3) AS p50_ms,
       round_even(quantile_cont(latency_ms, 0.90), 3) AS p90_ms,
       round_even(quantile_cont(latency_ms, 0.95), 3) AS p95_ms,
       round_even(quantile_cont(latency_ms, 0.99), 3) AS p99_ms,
       round_even(max(latency_ms), 3) AS max_ms,
       round_even(avg(latency_ms), 3) AS mean_ms,
       count(*) FILTER (WHERE result_total > 0) AS nonempty_results,
       count(*) FILTER (WHERE result_total > 0) * 2 > count(*) AS measures_real_intersections,
       CASE WHEN count(*) FILTER (WHERE result_total > 0) > 0
            THEN round_even(sum(result_total) / count(*) FILTER (WHERE result_total > 0), 1) ELSE 0.0 END
            AS mean_results_when_nonempty
FROM counted GROUP BY run_id, profile
"""

# Timed requests by status per run and profile.
REQUEST_STATUS_COUNTS = """
WITH timed AS (SELECT DISTINCT request_id, run_id, profile, status FROM costar_requests WHERE warmup = false),
c AS (SELECT run_id, profile, status, count(*) AS requests FROM timed GROUP BY ALL)
SELECT run_id, profile, status, requests, requests / sum(requests) OVER (PARTITION BY run_id, profile) AS share FROM c
"""

# Heavy, typical and mixed cohorts.
ACTOR_COHORTS = f"""WITH {_EDGES},
credited AS (SELECT nconst, count(*) AS n_credits FROM edges GROUP BY nconst),
k AS (SELECT greatest(count(*) // 1000, 2) AS k, count(*) FILTER (WHERE n_credits BETWEEN 5 AND 200) AS n_typical FROM credited)
SELECT 'heavy' AS profile, nconst, n_credits FROM (
    SELECT *, row_number() OVER (ORDER BY n_credits DESC, nconst) AS r FROM credited
) WHERE r <= (SELECT k FROM k)
UNION ALL
SELECT 'typical', nconst, n_credits FROM credited
WHERE n_credits BETWEEN 5 AND 200 OR (SELECT n_typical FROM k) < 2
UNION ALL
SELECT 'mixed', nconst, n_credits FROM credited
"""

_LINKS = """
links AS (
    SELECT DISTINCT a.nconst AS src, b.nconst AS dst
    FROM edges a JOIN edges b ON a.tconst = b.tconst AND a.nconst <> b.nconst
)"""

# Hop distance of every person reachable from nm0000001 (breadth first).
COSTAR_DISTANCE = f"""WITH RECURSIVE {_EDGES}, {_LINKS},
dist(nconst, hops) USING KEY (nconst) AS (
    SELECT DISTINCT nconst, 0 FROM edges WHERE nconst = 'nm0000001'
    UNION
    SELECT l.dst, min(d.hops) + 1 FROM dist d JOIN links l ON l.src = d.nconst
    WHERE l.dst NOT IN (SELECT nconst FROM recurring.dist)
    GROUP BY l.dst
)
SELECT nconst, CAST(hops AS INT) AS hops FROM dist
"""

# Smallest id and size of every person's connected group of co-stars.
COSTAR_COMPONENTS = f"""WITH RECURSIVE {_EDGES}, {_LINKS},
comp(nconst, label) USING KEY (nconst) AS (
    SELECT DISTINCT nconst, nconst FROM edges
    UNION
    SELECT l.dst, min(c.label) FROM comp c JOIN links l ON l.src = c.nconst
    JOIN recurring.comp r ON r.nconst = l.dst
    WHERE c.label < r.label
    GROUP BY l.dst
)
SELECT nconst, label AS component, count(*) OVER (PARTITION BY label) AS component_size FROM comp
"""

# Repeated rows, warm-ups, malformed pairs and logging delays per run and profile.
REQUEST_LOG_QUALITY = """
WITH d AS (SELECT DISTINCT * FROM costar_requests),
logged AS (SELECT run_id, profile, count(*) AS log_rows FROM costar_requests GROUP BY run_id, profile),
q AS (
    SELECT run_id, profile, count(*) AS requests, count(*) FILTER (WHERE warmup) AS warmup_requests,
           count(*) FILTER (WHERE NOT coalesce(regexp_full_match(actor1, 'nm[0-9]{1,12}')
                                               AND regexp_full_match(actor2, 'nm[0-9]{1,12}'), false)) AS malformed_pairs,
           count(*) FILTER (WHERE (epoch_us(logged_at) - epoch_us(sent_at)) / 1000000 > 60) AS late_logged,
           max((epoch_us(logged_at) - epoch_us(sent_at)) / 1000000) AS max_log_delay_s
    FROM d GROUP BY run_id, profile
)
SELECT l.run_id, l.profile, l.log_rows, q.requests, l.log_rows - q.requests AS repeated_rows, q.warmup_requests,
       q.malformed_pairs, q.late_logged, q.max_log_delay_s
FROM logged l JOIN q USING (run_id, profile)
"""

# Teams who are all directors and all writers of a title.
CREATOR_TEAMS = f"""WITH {_ALIVE},
same AS (
    SELECT tconst, list_sort(list_distinct(string_split(directors, ','))) AS team FROM title_crew
    WHERE list_sort(list_distinct(string_split(directors, ','))) = list_sort(list_distinct(string_split(writers, ',')))
      AND tconst IN (SELECT tconst FROM title_basics)
),
teams AS (
    SELECT team, list(tconst ORDER BY tconst) AS titles FROM same WHERE len(team) > 1 GROUP BY team
),
members AS (SELECT team, unnest(team) AS nconst FROM teams)
SELECT array_to_string(t.team, ',') AS team, CAST(len(t.team) AS INT) AS members,
       CAST((SELECT count(*) FROM members m WHERE m.team = t.team AND m.nconst IN (SELECT nconst FROM alive)) AS INT) AS living_members,
       titles, len(titles) AS n_titles
FROM teams t
WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.team = t.team AND m.nconst NOT IN (SELECT nconst FROM name_basics))
"""

# Latency by the credit classes of the two actors.
LATENCY_BY_CREDITS = f"""WITH {_EDGES},
levels AS (
    SELECT p.nconst, CASE WHEN count(e.tconst) = 0 THEN 1 WHEN count(e.tconst) < 5 THEN 2 WHEN count(e.tconst) <= 200 THEN 3 ELSE 4 END AS l
    FROM (SELECT DISTINCT nconst FROM name_basics) p LEFT JOIN edges e USING (nconst) GROUP BY p.nconst
),
counted AS (
    SELECT DISTINCT request_id, run_id, latency_ms, actor1, actor2 FROM costar_requests
    WHERE warmup = false AND status = 200 AND latency_ms IS NOT NULL
),
classed AS (
    SELECT run_id, latency_ms, coalesce(a.l, 0) AS l1, coalesce(b.l, 0) AS l2
    FROM counted LEFT JOIN levels a ON a.nconst = actor1 LEFT JOIN levels b ON b.nconst = actor2
)
SELECT run_id, ['unknown', 'none', 'few', 'typical', 'many'][greatest(l1, l2) + 1] AS higher_class,
       ['unknown', 'none', 'few', 'typical', 'many'][least(l1, l2) + 1] AS lower_class, count(*) AS requests,
       quantile_cont(latency_ms, 0.50) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
       count(*) FILTER (WHERE latency_ms > 100) AS over_budget
FROM classed GROUP BY ALL
"""

STATEMENTS = {
    "creator_teams": CREATOR_TEAMS,
    "latency_by_credits": LATENCY_BY_CREDITS,
    "people_dimension": PEOPLE_DIMENSION,
    "titles_dimension": TITLES_DIMENSION,
    "start_year_cleanup": START_YEAR_CLEANUP,
    "alive_people": ALIVE_PEOPLE,
    "solo_crew_filter": SOLO_CREW_FILTER,
    "acting_credit_filter": ACTING_CREDIT_FILTER,
    "credit_edges": CREDIT_EDGES,
    "credit_postings": CREDIT_POSTINGS,
    "person_filmography": PERSON_FILMOGRAPHY,
    "credit_stats": CREDIT_STATS,
    "person_lookup": PERSON_LOOKUP,
    "title_lookup": TITLE_LOOKUP,
    "person_credits": PERSON_CREDITS,
    "pair_validation": PAIR_VALIDATION,
    "co_starring": CO_STARRING,
    "co_starring_batch": CO_STARRING_BATCH,
    "solo_creator_titles": SOLO_CREATOR_TITLES,
    "solo_creator_page": SOLO_CREATOR_PAGE,
    "director_writer_overlap": DIRECTOR_WRITER_OVERLAP,
    "creator_stats": CREATOR_STATS,
    "dimension_stats": DIMENSION_STATS,
    "solo_creator_counts": SOLO_CREATOR_COUNTS,
    "solo_titles_by_year": SOLO_TITLES_BY_YEAR,
    "raw_recount": RAW_RECOUNT,
    "costar_pair_counts": COSTAR_PAIR_COUNTS,
    "top_costar_pairs": TOP_COSTAR_PAIRS,
    "costar_degree": COSTAR_DEGREE,
    "orphan_credits": ORPHAN_CREDITS,
    "duplicate_dump_rows": DUPLICATE_DUMP_ROWS,
    "dense_ids": DENSE_IDS,
    "latency_summary": LATENCY_SUMMARY,
    "request_status_counts": REQUEST_STATUS_COUNTS,
    "actor_cohorts": ACTOR_COHORTS,
    "costar_distance": COSTAR_DISTANCE,
    "costar_components": COSTAR_COMPONENTS,
    "request_log_quality": REQUEST_LOG_QUALITY,
}
