"""Filmographies in balanced ranges of people, so that a lookup opens the ranges of its two people alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelreel.operators.ranking import with_running_total
from parcelreel.plans.credits import credit_postings
from parcelreel.settings import DEFAULT_CATALOG, CatalogConfig
from parcelreel.workspace import fresh_folder


def store_shards(postings: DataFrame, folder: str, most: int = 16) -> None:
    """Write filmographies (nconst, titles, n_credits) as at most ``most`` ranges of nconst, and the table of ranges.

    A person belongs to the part of all credits in which their own begin. So a
    shard has at most its equal share and the rest of one person's credits, and
    nobody's titles are split. Each shard is a folder of its own.
    """
    spark = postings.sparkSession
    placed = with_running_total(postings, ["nconst"], "n_credits", "_before", "_all")
    part = F.least(F.floor(F.col("_before") * most / F.greatest("_all", F.lit(1))), F.lit(most - 1)).cast("int")
    placed = placed.withColumn("_part", part).drop("_before", "_all")
    found = placed.groupBy("_part").agg(
        F.min("nconst").alias("first_nconst"), F.max("nconst").alias("last_nconst"), F.count("*").alias("people"),
        F.sum("n_credits").alias("credits"),
    )
    # One row per shard: a busy person may leave parts without people, which get no number.
    numbered = found.withColumn("shard", F.row_number().over(Window.orderBy("_part")) - 1)
    numbered.drop("_part").select("shard", "first_nconst", "last_nconst", "people", "credits").coalesce(1).write.parquet(f"{folder}/ranges")
    ranges = numbered.select("_part", "shard")
    placed.join(F.broadcast(ranges), "_part").drop("_part").write.partitionBy("shard").parquet(f"{folder}/filmographies")


def ranges(spark: SparkSession, folder: str) -> DataFrame:
    """(shard, first_nconst, last_nconst, people, credits) of every shard."""
    return spark.read.parquet(f"{folder}/ranges")


def shared_titles(spark: SparkSession, folder: str, actor1: str, actor2: str) -> list[str]:
    """Titles in which both people acted, in order, from the shards that hold the two; none for an unknown person."""
    people = [actor1, actor2]
    held = ranges(spark, folder).where(
        F.exists(F.array(*map(F.lit, people)), lambda p: p.between(F.col("first_nconst"), F.col("last_nconst")))
    )
    shards = [r["shard"] for r in held.collect()]
    if not shards:
        return []
    stored = spark.read.parquet(f"{folder}/filmographies").where(F.col("shard").isin(shards) & F.col("nconst").isin(people))
    lists = dict(stored.select("nconst", "titles").collect())
    return sorted(set(lists.get(actor1, [])).intersection(lists.get(actor2, [])))


def credit_shards(
    spark: SparkSession, tables_dir: str, most: int = 16, out_dir: str | None = None, cfg: CatalogConfig = DEFAULT_CATALOG
) -> DataFrame:
    """Store all filmographies in balanced shards and return the table of their ranges."""
    folder = out_dir or fresh_folder(spark, "credit-shards")
    store_shards(credit_postings(spark, tables_dir, cfg), folder, most)
    return ranges(spark, folder)
