"""DuckDB statements of the catalog, ingest and verification jobs, written independently."""

from parcelreel.plans.credits_sql import _ALIVE, _EDGES, _PAIR_STATUS, _SOLO, _TITLES, RAW_RECOUNT

# Rows read and written per dump (stored unchanged).
DUMP_INGEST = """
SELECT 'name_basics' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM name_basics
UNION ALL SELECT 'title_basics', count(*), count(*) FROM title_basics
UNION ALL SELECT 'title_crew', count(*), count(*) FROM title_crew
UNION ALL SELECT 'title_principals', count(*), count(*) FROM title_principals
"""

# Row counts of the written catalog tables.
CATALOG_BUILD = f"""WITH {_ALIVE}, {_TITLES}, {_SOLO}, {_EDGES}
SELECT 'people_dimension' AS table_name, (SELECT count(*) FROM name_basics) AS n_rows
UNION ALL SELECT 'titles_dimension', (SELECT count(*) FROM title_basics)
UNION ALL SELECT 'solo_creator_titles', (SELECT count(*) FROM solo)
UNION ALL SELECT 'credit_edges', (SELECT count(*) FROM edges)
UNION ALL SELECT 'credit_postings', (SELECT count(DISTINCT nconst) FROM name_basics)
"""

_CATALOG_COUNTERS = f"""
catalog AS (
    SELECT (SELECT count(*) FROM solo) AS ep1_total,
           (SELECT count(*) FROM name_basics) AS n_names,
           (SELECT count(*) FROM title_basics) AS n_titles,
           (SELECT count(*) FROM title_crew
            WHERE directors IS NOT NULL AND writers IS NOT NULL AND directors = writers AND NOT contains(directors, ',')
              AND tconst IN (SELECT tconst FROM title_basics) AND directors IN (SELECT nconst FROM name_basics)
           ) AS ep1_solo_pairs_before_alive
),
recount AS ({RAW_RECOUNT}),
metrics AS (
    SELECT 'ep1_total' AS metric, c.ep1_total AS catalog_value, r.strict_total AS recount_value FROM catalog c, recount r
    UNION ALL SELECT 'n_names', c.n_names, r.n_names FROM catalog c, recount r
    UNION ALL SELECT 'n_titles', c.n_titles, r.n_titles FROM catalog c, recount r
    UNION ALL SELECT 'ep1_solo_pairs_before_alive', c.ep1_solo_pairs_before_alive, r.solo_pairs_before_alive_filter
              FROM catalog c, recount r
    UNION ALL SELECT 'served_solo_total', c.ep1_total, r.strict_total FROM catalog c, recount r
)"""

# Catalog counters against the raw recount.
STATS_RECONCILIATION = f"""WITH {_ALIVE}, {_TITLES}, {_SOLO}, {_CATALOG_COUNTERS}
SELECT metric, CAST(catalog_value AS BIGINT) AS catalog_value, CAST(recount_value AS BIGINT) AS recount_value,
       CAST(catalog_value - recount_value AS BIGINT) AS difference, catalog_value = recount_value AS ok
FROM metrics
"""

_COSTAR_CHECK = f"""
credits AS (SELECT nconst, count(*) AS n FROM edges GROUP BY nconst),
log_pairs AS (
    SELECT DISTINCT actor1, actor2 FROM checked
    WHERE status = 'valid'
      AND actor1 IN (SELECT nconst FROM credits WHERE n >= 3) AND actor2 IN (SELECT nconst FROM credits WHERE n >= 3)
),
served_titles AS (
    SELECT p.actor1, p.actor2, e1.tconst FROM log_pairs p
    JOIN edges e1 ON e1.nconst = p.actor1 JOIN edges e2 ON e2.nconst = p.actor2 AND e2.tconst = e1.tconst
),
raw AS (SELECT DISTINCT nconst, tconst FROM title_principals WHERE category IN ('actor', 'actress')),
expected AS (
    SELECT p.actor1, p.actor2, r1.tconst, r1.tconst IN (SELECT tconst FROM title_basics) AS known FROM log_pairs p
    JOIN raw r1 ON r1.nconst = p.actor1 JOIN raw r2 ON r2.nconst = p.actor2 AND r2.tconst = r1.tconst
),
per_pair AS (
    SELECT p.actor1, p.actor2,
           (SELECT count(*) FROM served_titles s WHERE s.actor1 = p.actor1 AND s.actor2 = p.actor2) AS n_served,
           (SELECT count(*) FROM expected e WHERE e.actor1 = p.actor1 AND e.actor2 = p.actor2) AS n_expected,
           (SELECT count(*) FROM expected e WHERE e.actor1 = p.actor1 AND e.actor2 = p.actor2 AND NOT e.known) AS n_unknown_title,
           (SELECT count(*) FROM (
                SELECT tconst FROM served_titles s WHERE s.actor1 = p.actor1 AND s.actor2 = p.actor2
                EXCEPT SELECT tconst FROM expected e WHERE e.actor1 = p.actor1 AND e.actor2 = p.actor2 AND e.known)) +
           (SELECT count(*) FROM (
                SELECT tconst FROM expected e WHERE e.actor1 = p.actor1 AND e.actor2 = p.actor2 AND e.known
                EXCEPT SELECT tconst FROM served_titles s WHERE s.actor1 = p.actor1 AND s.actor2 = p.actor2)) AS mismatches
    FROM log_pairs p
)"""

# Served co-star titles against raw principal rows for logged, well-credited pairs.
COSTAR_RECONCILIATION = f"""WITH {_EDGES}, {_PAIR_STATUS}, {_COSTAR_CHECK}
SELECT actor1, actor2, n_served, n_expected, n_unknown_title, mismatches = 0 AS ok FROM per_pair
"""

# Every check of the verification job.
CATALOG_VERIFICATION = f"""WITH {_ALIVE}, {_TITLES}, {_SOLO}, {_CATALOG_COUNTERS}, {_EDGES}, {_PAIR_STATUS}, {_COSTAR_CHECK}
SELECT metric AS "check", CAST(recount_value AS BIGINT) AS expected, CAST(catalog_value AS BIGINT) AS actual,
       catalog_value = recount_value AS ok
FROM metrics
UNION ALL
SELECT 'costar:' || actor1 || ':' || actor2, n_expected - n_unknown_title, n_served, mismatches = 0 FROM per_pair
"""

STATEMENTS = {
    "dump_ingest": DUMP_INGEST,
    "catalog_build": CATALOG_BUILD,
    "stats_reconciliation": STATS_RECONCILIATION,
    "costar_reconciliation": COSTAR_RECONCILIATION,
    "catalog_verification": CATALOG_VERIFICATION,
}
