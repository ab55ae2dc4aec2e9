"""Credits jobs over the four raw dumps and the co-star request log.

Each function takes a Spark session and the folder holding the input tables
and returns a DataFrame without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreel.operators import credits as cr
from parcelreel.operators.materialize import stored
from parcelreel.operators.ranking import with_global_position
from parcelreel.settings import DEFAULT_CATALOG, CatalogConfig
from parcelreel.sources.tables import read_table


class Dumps:
    """The four credit dumps and the request log of one input folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in ("name_basics", "title_basics", "title_crew", "title_principals", "costar_requests"):
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)

    def edges(self, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
        return cr.credit_edges(self.title_principals, self.name_basics, self.title_basics, cfg.categories)

    def stored_edges(self, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
        """The acting credits, found once and stored for jobs that read them several times."""
        return stored(self.edges(cfg), "credits")

    def credits_of(self, people: list[str], cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
        return cr.credits_of(people, self.title_principals, self.name_basics, self.title_basics, cfg.categories)


def people_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated people with integer years."""
    return cr.people_dimension(Dumps(spark, tables_dir).name_basics)


def titles_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated titles with a servable start year."""
    return cr.titles_dimension(Dumps(spark, tables_dir).title_basics)


def start_year_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspicious and unservable start years."""
    return cr.start_year_cleanup(Dumps(spark, tables_dir).title_basics)


def alive_people(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """People considered alive under the catalog parameters."""
    return cr.alive_people(Dumps(spark, tables_dir).name_basics, cfg)


def solo_crew_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crew rows with one director who is also the one writer."""
    return cr.solo_crew_filter(Dumps(spark, tables_dir).title_crew)


def acting_credit_filter(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """Principal rows in an acting category."""
    return cr.acting_credit_filter(Dumps(spark, tables_dir).title_principals, cfg.categories)


def credit_edges(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """Distinct known acting (person, title) pairs."""
    return Dumps(spark, tables_dir).edges(cfg)


def credit_postings(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """Per known person, sorted acting titles and their count."""
    d = Dumps(spark, tables_dir)
    return cr.credit_postings(d.edges(cfg), d.name_basics)


def person_filmography(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """Acting credits with served title text, type and year."""
    d = Dumps(spark, tables_dir)
    return cr.person_filmography(d.edges(cfg), d.title_basics)


def credit_stats(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """Posting counters of the acting credits."""
    return cr.credit_stats(Dumps(spark, tables_dir).edges(cfg))


def solo_creator_titles(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """Titles written and directed by one living person."""
    d = Dumps(spark, tables_dir)
    return cr.solo_creator_titles(d.title_crew, d.title_basics, d.name_basics, cfg)


def director_writer_overlap(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """Living people who both direct and write a known title."""
    d = Dumps(spark, tables_dir)
    return cr.director_writer_overlap(d.title_crew, d.title_basics, d.name_basics, cfg)


def creator_stats(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """Counters of the creator results."""
    d = Dumps(spark, tables_dir)
    return cr.creator_stats(d.title_crew, d.title_basics, d.name_basics, cfg)


def dimension_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump row counts and suspicious start years."""
    d = Dumps(spark, tables_dir)
    return cr.dimension_stats(d.name_basics, d.title_basics)


def solo_creator_counts(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """Per living solo creator: number of solo titles and first and last title id."""
    solo = solo_creator_titles(spark, tables_dir, cfg)
    return solo.groupBy("person_nconst").agg(
        F.first("person_name").alias("person_name"),
        F.count("*").alias("n_titles"),
        F.min("tconst").alias("first_tconst"),
        F.max("tconst").alias("last_tconst"),
    )


def solo_titles_by_year(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """Solo titles and distinct creators per start year (null is one group)."""
    solo = solo_creator_titles(spark, tables_dir, cfg)
    return solo.groupBy("start_year").agg(
        F.count("*").alias("n_titles"), F.count_distinct("person_nconst").alias("n_creators")
    )


def person_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actor ids of the request log resolved to people."""
    d = Dumps(spark, tables_dir)
    return cr.person_lookup(d.costar_requests, d.name_basics)


def title_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title ids of the principals dump with their served text."""
    d = Dumps(spark, tables_dir)
    return cr.title_lookup(d.title_principals, d.title_basics)


def person_credits(
    spark: SparkSession, tables_dir: str, nconst: str = "nm0000001", cfg: CatalogConfig = DEFAULT_CATALOG
) -> DataFrame:
    """One person's acting titles in title id order, ranked from 1.

    The filter on the person reaches the principals scan; the rank comes from
    a range-partitioned sort, so even the busiest person is numbered in parallel.
    """
    mine = Dumps(spark, tables_dir).credits_of([nconst], cfg).select("tconst")
    return with_global_position(mine, ["tconst"], "_p").select((F.col("_p") + 1).alias("rank"), "tconst")


def creator_teams(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """Teams who wrote and directed titles together with nobody else."""
    d = Dumps(spark, tables_dir)
    return cr.creator_teams(d.title_crew, d.title_basics, d.name_basics, cfg)


def orphan_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References to people or titles that the dumps do not contain."""
    d = Dumps(spark, tables_dir)
    return cr.orphan_credits(d.title_principals, d.title_crew, d.name_basics, d.title_basics)


def duplicate_dump_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids repeated in the people, title and principal dumps."""
    d = Dumps(spark, tables_dir)
    return cr.duplicate_dump_rows(d.name_basics, d.title_basics, d.title_principals)


def dense_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free 0-based ids for people and titles in binary id order."""
    d = Dumps(spark, tables_dir)

    def numbered(df: DataFrame, kind: str, col: str) -> DataFrame:
        ids = df.select(F.col(col).alias("natural_id"))
        return with_global_position(ids, ["natural_id"], "dense_id").select(
            F.lit(kind).alias("kind"), "dense_id", "natural_id"
        )

    return numbered(d.name_basics, "person", "nconst").unionByName(numbered(d.title_basics, "title", "tconst"))


def dump_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the four dumps of ``tables_dir`` once as Parquet; rows read and written per dump."""
    from parcelreel.sources.dumps import DUMP_SCHEMAS, ingest
    from parcelreel.workspace import fresh_folder

    target = out_dir or fresh_folder(spark, "dumps")
    return ingest(spark, {name: tables_dir for name in DUMP_SCHEMAS}, target)
