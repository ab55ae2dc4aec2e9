"""Curated credits: dimensions, alive people, solo creators and acting credits.

Inputs are the four raw dumps (all text). Unknown ids are dropped silently by
semi-joins, as the catalog is specified. The hot person who holds a large share
of all principal rows only ever meets partial aggregates (which collapse a key
per task before the shuffle) and semi-joins (which adaptive execution splits
when one partition is skewed); nothing groups all rows of one person into a
collection except the filmography array itself, which is the requested output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelreel.functions.text import int_from_text, serve_text, servable_year, split_ids
from parcelreel.operators.materialize import stored
from parcelreel.operators.ranking import with_group_rank
from parcelreel.operators.skew import balanced_join, heavy_keys, heavy_keys_of
from parcelreel.settings import DEFAULT_CATALOG, CatalogConfig


# ----------------------------------------------------------------- dimensions
def people_dimension(name_basics: DataFrame) -> DataFrame:
    """One row per dump row: id, name and integer birth/death years (bad text is null)."""
    return name_basics.select(
        "nconst",
        F.col("primaryName").alias("primary_name"),
        int_from_text("birthYear").alias("birth_year"),
        int_from_text("deathYear").alias("death_year"),
    )


def start_year_cleanup(title_basics: DataFrame) -> DataFrame:
    """Cast start years, flag suspicious ones (outside 1800-2200, not -1) and null unservable ones."""
    raw = int_from_text("startYear")
    return title_basics.select(
        "tconst",
        raw.alias("raw_year"),
        F.coalesce(raw.isNotNull() & (raw != -1) & ~raw.between(1800, 2200), F.lit(False)).alias("suspicious"),
        servable_year(raw).alias("start_year"),
    )


def titles_dimension(title_basics: DataFrame) -> DataFrame:
    """One row per dump row: id, title, type and servable start year; nothing filtered."""
    return title_basics.select(
        "tconst",
        F.col("primaryTitle").alias("primary_title"),
        F.col("titleType").alias("title_type"),
        servable_year(int_from_text("startYear")).alias("start_year"),
    )


def served_titles(title_basics: DataFrame) -> DataFrame:
    """Titles as served: one row per tconst, missing text as ''.

    Dump rows sharing a tconst are identical copies, so a distinct over the
    served columns collapses them (a hash aggregate, unlike keeping a first row).
    Titles are dealt by id alone, which a join on it can use as well.
    """
    t = titles_dimension(title_basics).repartition("tconst")
    return t.select(
        "tconst",
        serve_text("primary_title").alias("primary_title"),
        serve_text("title_type").alias("title_type"),
        "start_year",
    ).distinct()


def known_ids(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null ids of one column; the partial aggregate dedupes per task first."""
    return df.select(col).where(F.col(col).isNotNull()).distinct()


# ------------------------------------------------------------------- people
def alive_condition(birth: Column, death: Column, cfg: CatalogConfig) -> Column:
    in_range = birth.between(cfg.min_birth_year, cfg.reference_year)
    if not cfg.require_birth_year:
        in_range = in_range | birth.isNull()
    return death.isNull() & F.coalesce(in_range, F.lit(False))


def alive_people(name_basics: DataFrame, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """One row per person with a row that has no death year and a plausible birth year.

    Dump rows sharing an nconst are identical copies, so a distinct over the
    kept columns leaves one row per person. People are dealt by id alone, which
    a join on it can use as well.
    """
    p = people_dimension(name_basics)
    return (
        p.where(alive_condition(F.col("birth_year"), F.col("death_year"), cfg))
        .select("nconst", "primary_name", "birth_year")
        .repartition("nconst")
        .distinct()
    )


# ----------------------------------------------------------------- creators
def solo_crew_filter(title_crew: DataFrame) -> DataFrame:
    """Crew rows whose directors and writers are one and the same single id."""
    d, w = F.col("directors"), F.col("writers")
    solo = d.isNotNull() & w.isNotNull() & (d == w) & ~d.contains(",")
    return title_crew.where(solo).select("tconst", d.alias("nconst"))


def solo_creator_titles(
    title_crew: DataFrame, title_basics: DataFrame, name_basics: DataFrame, cfg: CatalogConfig = DEFAULT_CATALOG
) -> DataFrame:
    """Titles whose only director is also their only writer and is alive, with that person."""
    solo = solo_crew_filter(title_crew)
    alive = alive_people(name_basics, cfg).select(
        F.col("nconst").alias("person_nconst"), serve_text("primary_name").alias("person_name")
    )
    titled = solo.join(served_titles(title_basics), "tconst").withColumnRenamed("nconst", "person_nconst")
    heavy = heavy_keys(title_crew.select(F.col("directors").alias("person_nconst")), "person_nconst")
    return balanced_join(titled, alive, "person_nconst", keys=heavy).select(
        "tconst", "primary_title", "title_type", "start_year", "person_nconst", "person_name"
    )


def creator_teams(
    title_crew: DataFrame, title_basics: DataFrame, name_basics: DataFrame, cfg: CatalogConfig = DEFAULT_CATALOG
) -> DataFrame:
    """(team, members, living_members, titles, n_titles) of people who directed and wrote titles with nobody else.

    A team is all of a title's directors and all of its writers, two people at
    least. Unknown titles don't count, nor do teams with an unknown member.
    Members are looked up once per team, not once per title.
    """
    directors, writers = (F.array_sort(F.array_distinct(split_ids(F.col(c)))) for c in ("directors", "writers"))
    same = title_crew.select("tconst", directors.alias("_team"), writers.alias("_writers")).where(
        (F.col("_team") == F.col("_writers")) & (F.size("_team") > 1)
    )
    credited = same.join(known_ids(title_basics, "tconst"), "tconst", "left_semi")
    teams = credited.select(F.concat_ws(",", "_team").alias("team"), "tconst").distinct().groupBy("team").agg(
        F.array_sort(F.collect_list("tconst")).alias("titles"), F.count("*").alias("n_titles")
    )
    people = people_dimension(name_basics).groupBy("nconst").agg(
        F.bool_or(alive_condition(F.col("birth_year"), F.col("death_year"), cfg)).alias("_alive")
    )
    members = teams.select("team", F.explode(split_ids(F.col("team"))).alias("nconst"))
    known = balanced_join(members, people, "nconst", "left").groupBy("team").agg(
        F.count("*").cast("int").alias("members"), F.count_if("_alive").cast("int").alias("living_members"),
        F.bool_and(F.col("_alive").isNotNull()).alias("_all_known"),
    )
    return teams.join(known.where("_all_known"), "team").select("team", "members", "living_members", "titles", "n_titles")


def director_writer_overlap(
    title_crew: DataFrame, title_basics: DataFrame, name_basics: DataFrame, cfg: CatalogConfig = DEFAULT_CATALOG
) -> DataFrame:
    """(title, person) pairs where a living person is both a director and a writer of a known title.

    ``array_intersect`` of the two lists avoids the director x writer product.
    """
    both = title_crew.where(F.col("directors").isNotNull() & F.col("writers").isNotNull())
    pairs = both.select(
        "tconst", F.explode(F.array_intersect(split_ids(F.col("directors")), split_ids(F.col("writers")))).alias("nconst")
    ).distinct()
    return (
        pairs.join(known_ids(title_basics, "tconst"), "tconst", "left_semi")
        .join(alive_people(name_basics, cfg).select("nconst"), "nconst", "left_semi")
        .select("tconst", "nconst")
    )


def creator_stats(
    title_crew: DataFrame, title_basics: DataFrame, name_basics: DataFrame, cfg: CatalogConfig = DEFAULT_CATALOG
) -> DataFrame:
    """Counters of solo and loose creator results."""
    solo_titles = solo_creator_titles(title_crew, title_basics, name_basics, cfg)
    before_alive = (
        solo_crew_filter(title_crew)
        .join(known_ids(title_basics, "tconst"), "tconst", "left_semi")
        .join(known_ids(name_basics, "nconst"), "nconst", "left_semi")
    )
    loose = director_writer_overlap(title_crew, title_basics, name_basics, cfg)
    a = solo_titles.agg(F.count("*").alias("ep1_total"), F.count_distinct("person_nconst").alias("ep1_distinct_people"))
    b = before_alive.agg(F.count("*").alias("ep1_solo_pairs_before_alive"))
    c = loose.agg(F.count("*").alias("ep1_loose_definition_total"), F.count_distinct("tconst").alias("loose_titles"))
    return _one_row(a, b, c)


def _one_row(*frames: DataFrame) -> DataFrame:
    """Place single-row aggregates side by side as scalar subqueries (no join)."""
    from parcelreel.operators.scalars import side_by_side

    return side_by_side(*frames)


def dimension_stats(name_basics: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Rows of the people and title dumps and suspicious start years."""
    a = name_basics.agg(F.count("*").alias("n_names"))
    b = start_year_cleanup(title_basics).agg(
        F.count("*").alias("n_titles"), F.count_if("suspicious").alias("n_suspicious_start_year")
    )
    return _one_row(a, b).select("n_names", "n_titles", "n_suspicious_start_year")


# ------------------------------------------------------------------ credits
def acting_credit_filter(title_principals: DataFrame, categories: tuple[str, ...] = DEFAULT_CATALOG.categories) -> DataFrame:
    """Principal rows whose category is exactly one of ``categories``."""
    return title_principals.where(F.col("category").isin(list(categories))).select(
        "tconst", "ordering", "nconst", "category"
    )


def credit_edges(
    title_principals: DataFrame, name_basics: DataFrame, title_basics: DataFrame,
    categories: tuple[str, ...] = DEFAULT_CATALOG.categories,
) -> DataFrame:
    """Distinct acting (person, title) pairs whose person and title are both known.

    Titles are checked first: rows dealt by title hold all copies of a pair, so
    the same shuffle serves the deduplication. Very busy titles and people are
    spread over tasks (see ``operators.skew``).
    """
    acting = acting_credit_filter(title_principals, categories).select("nconst", "tconst")
    return known_pairs(acting, known_ids(name_basics, "nconst"), known_ids(title_basics, "tconst"))


def known_pairs(pairs: DataFrame, people: DataFrame, titles: DataFrame) -> DataFrame:
    """The distinct (nconst, tconst) of ``pairs`` that have both ids in one-column tables of distinct ids."""
    heavy = heavy_keys_of(pairs, ["nconst", "tconst"])
    titled = balanced_join(pairs, titles, "tconst", "left_semi", keys=heavy["tconst"]).select("nconst", "tconst").distinct()
    return balanced_join(titled, people, "nconst", "left_semi", keys=heavy["nconst"]).select("nconst", "tconst")


def credits_of(
    people: list[str], title_principals: DataFrame, name_basics: DataFrame, title_basics: DataFrame,
    categories: tuple[str, ...] = DEFAULT_CATALOG.categories,
) -> DataFrame:
    """The ``credit_edges`` of a few people; the filter on their ids reaches both scans."""
    theirs = acting_credit_filter(title_principals.where(F.col("nconst").isin(people)), categories)
    known = known_ids(name_basics.where(F.col("nconst").isin(people)), "nconst")
    return (
        theirs.select("nconst", "tconst").distinct()
        .join(known, "nconst", "left_semi")
        .join(known_ids(title_basics, "tconst"), "tconst", "left_semi")
        .select("nconst", "tconst")
    )


def credit_postings(edges: DataFrame, name_basics: DataFrame) -> DataFrame:
    """Per known person, the ascending title list and its length, zero included."""
    lists = edges.groupBy("nconst").agg(F.sort_array(F.collect_list("tconst")).alias("titles"))
    return known_ids(name_basics, "nconst").join(lists, "nconst", "left").select(
        "nconst",
        F.coalesce("titles", F.array().cast("array<string>")).alias("titles"),
        F.coalesce(F.size("titles"), F.lit(0)).cast("bigint").alias("n_credits"),
    )


def credit_blocks(edges: DataFrame, name_basics: DataFrame, size: int = 100_000) -> DataFrame:
    """``credit_postings`` in blocks of at most ``size`` titles, for people with more than one array can hold.

    ``edges`` hold known people only. ``skipped`` is the number of the person's
    titles in earlier blocks, so every known person has one row where it is 0.
    Only the titles of people with more than one block are ranked, which spreads
    them over tasks. These people are stored, so that the joins know how few they are.
    """
    busy = stored(credit_counts(edges).where(F.col("n_credits") > size), "busy-people")
    placed = edges.select("nconst", "tconst", F.lit(0).cast("bigint").alias("skipped"))
    if not busy.isEmpty():
        long_lists = balanced_join(edges, busy, "nconst", "left_semi").select("nconst", "tconst")
        ranked = with_group_rank(long_lists, ["nconst"], ["tconst"], "_r")
        placed = balanced_join(placed, busy, "nconst", "left_anti").select(*placed.columns).unionByName(
            ranked.select("nconst", "tconst", (F.col("_r") - F.col("_r") % size).cast("bigint").alias("skipped"))
        )
    # A row without a title stands for each person, so people without credits need no join.
    people = name_basics.where(F.col("nconst").isNotNull()).select(
        "nconst", F.lit(None).cast("string").alias("tconst"), F.lit(0).cast("bigint").alias("skipped")
    )
    blocks = placed.unionByName(people).groupBy("nconst", "skipped").agg(F.sort_array(F.collect_list("tconst")).alias("titles"))
    return blocks.join(busy, "nconst", "left").select(
        "nconst", "skipped", "titles", F.coalesce("n_credits", F.size("titles")).cast("bigint").alias("n_credits")
    )


def credit_counts(edges: DataFrame) -> DataFrame:
    """Credits per credited person (partial aggregation; the hot person is one row per task)."""
    return edges.groupBy("nconst").agg(F.count("*").alias("n_credits"))


def credit_stats(edges: DataFrame) -> DataFrame:
    """Postings, people with credits and the most credits of one person (0 when none)."""
    return credit_counts(edges).agg(
        F.coalesce(F.sum("n_credits"), F.lit(0)).cast("bigint").alias("n_postings"),
        F.count("*").alias("n_people_with_credits"),
        F.coalesce(F.max("n_credits"), F.lit(0)).cast("bigint").alias("max_credits_for_one_person"),
    )


def person_filmography(edges: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Every acting credit with its title's served text, type and year."""
    return edges.join(served_titles(title_basics), "tconst").select(
        "nconst", "tconst", "primary_title", "title_type", "start_year"
    )


# ------------------------------------------------------------------ lookups
def person_lookup(requests: DataFrame, name_basics: DataFrame) -> DataFrame:
    """Every distinct actor id of the request log resolved to a person and name, or not."""
    ids = requests.select(F.explode(F.array("actor1", "actor2")).alias("id")).where(F.col("id").isNotNull()).distinct()
    people = name_basics.select(F.col("nconst").alias("id"), serve_text("primaryName").alias("_name")).distinct()
    joined = ids.join(people.withColumn("_known", F.lit(True)), "id", "left")
    return joined.select("id", F.coalesce("_known", F.lit(False)).alias("known"), F.col("_name").alias("primary_name"))


def title_lookup(title_principals: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Every distinct title id of the principals dump with its served text, or nulls when unknown."""
    ids = known_ids(title_principals, "tconst")
    titles = served_titles(title_basics).withColumn("_known", F.lit(True))
    return ids.join(titles, "tconst", "left").select(
        "tconst", F.coalesce("_known", F.lit(False)).alias("known"), "primary_title", "title_type", "start_year"
    )


# --------------------------------------------------------------- data quality
def orphan_credits(
    title_principals: DataFrame, title_crew: DataFrame, name_basics: DataFrame, title_basics: DataFrame
) -> DataFrame:
    """References from principals and crew to people or titles that the dumps lack."""
    people = known_ids(name_basics, "nconst")
    titles = known_ids(title_basics, "tconst")
    credits = title_principals.select("tconst", "nconst")
    listed = title_crew.select(
        "tconst",
        F.explode(F.concat(F.coalesce(split_ids(F.col("directors")), F.array()),
                           F.coalesce(split_ids(F.col("writers")), F.array()))).alias("nconst"),
    )
    crew = title_crew.select("tconst", F.lit(None).cast("string").alias("nconst"))
    parts = [
        _rows_of_unknown(rows, key, known).select(F.lit(source).alias("source"), "tconst", "nconst", F.lit(problem).alias("problem"))
        for source, rows, key, known, problem in (
            ("principals", credits, "nconst", people, "unknown_person"),
            ("principals", credits, "tconst", titles, "unknown_title"),
            ("crew", crew, "tconst", titles, "unknown_title"),
            ("crew", listed, "nconst", people, "unknown_person"),
        )
    ]
    # Each part holds a row once, and no two parts share source and problem.
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def _rows_of_unknown(rows: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """The distinct ``rows`` whose ``key`` is null or missing from ``known``.

    The ids are checked first, each once. Those missing are stored, so that the
    join knows their number: few of them are sent to the rows, which then stay
    where they are, and only the rows found are compared with each other.
    """
    missing = stored(known_ids(rows, key).join(known, key, "left_anti"), "missing-ids")
    found = balanced_join(rows, missing, key, "left_semi").select(*rows.columns)
    return found.unionByName(rows.where(F.col(key).isNull())).distinct()


def duplicate_dump_rows(name_basics: DataFrame, title_basics: DataFrame, title_principals: DataFrame) -> DataFrame:
    """Ids on two or more dump rows, with whether all their rows are identical.

    Two aggregations, both partial: rows are first collapsed to distinct full
    rows with a count, then counted per id, so no id's rows are collected.
    """
    def dupes(df: DataFrame, table: str, id_col: Column) -> DataFrame:
        full = df.groupBy(*df.columns).agg(F.count("*").alias("_copies")).withColumn("id", id_col)
        return (
            full.groupBy("id")
            .agg(F.sum("_copies").alias("n_rows"), F.count("*").alias("_variants"))
            .where(F.col("n_rows") >= 2)
            .select(F.lit(table).alias("table_name"), "id", "n_rows", (F.col("_variants") == 1).alias("identical"))
        )

    return (
        dupes(name_basics, "name_basics", F.col("nconst"))
        .unionByName(dupes(title_basics, "title_basics", F.col("tconst")))
        .unionByName(dupes(title_principals, "title_principals", F.concat_ws(":", "tconst", "ordering")))
    )
