"""Benchmark preparation and reporting: cohorts, pair samples and latency reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreel.operators import credits as cr
from parcelreel.operators import latency, sampling
from parcelreel.plans.credits import Dumps
from parcelreel.settings import DEFAULT_CATALOG, CatalogConfig
from parcelreel.workspace import checkpoint_root, fresh_folder


def latency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact latency percentiles and result statistics per run and profile."""
    return latency.latency_summary(Dumps(spark, tables_dir).costar_requests)


def latency_by_credits(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """How lookup latency depends on the two actors' numbers of credits, and where it breaks the 100 ms budget."""
    d = Dumps(spark, tables_dir)
    people = cr.known_ids(d.name_basics, "nconst").join(cr.credit_counts(d.edges(cfg)), "nconst", "left")
    return latency.latency_by_credits(d.costar_requests, people.withColumn("n_credits", F.coalesce("n_credits", F.lit(0))))


def approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based latency percentiles per run and profile."""
    return latency.approx_latency_percentiles(Dumps(spark, tables_dir).costar_requests)


def request_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed requests by HTTP status per run and profile."""
    return latency.request_status_counts(Dumps(spark, tables_dir).costar_requests)


def actor_cohorts(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """Heavy, typical and mixed actor cohorts by credit count."""
    counts = cr.credit_counts(Dumps(spark, tables_dir).edges(cfg))
    checkpoint_root(spark)
    # Read several times below: counted, ranked and filtered.
    return sampling.actor_cohorts(counts.checkpoint(eager=True))


def actor_pair_sample(
    spark: SparkSession, tables_dir: str, profile: str = "typical", seed: int = 42, n: int = 2000,
    cfg: CatalogConfig = DEFAULT_CATALOG,
) -> DataFrame:
    """Seeded pairs of different actors from one cohort's pool."""
    cohorts = actor_cohorts(spark, tables_dir, cfg)
    return sampling.actor_pair_sample(cohorts.where(F.col("profile") == profile), seed, n)


def costar_pair_sample(
    spark: SparkSession, tables_dir: str, n: int = 5000, seed: int = 42, cfg: CatalogConfig = DEFAULT_CATALOG
) -> DataFrame:
    """Seeded pairs of actors who really share a title, one per sampled title."""
    acting = Dumps(spark, tables_dir).title_principals.where(F.col("category").isin(list(cfg.categories)))
    return sampling.costar_pair_sample(acting, n, seed)


def bench_pair_pools(
    spark: SparkSession, tables_dir: str, n: int = 2000, seed: int = 42, out_dir: str | None = None,
    cfg: CatalogConfig = DEFAULT_CATALOG,
) -> DataFrame:
    """Request pairs for the costars, heavy, typical and mixed profiles, one table per profile.

    The tables are written under ``out_dir`` (a fresh folder under the shared
    checkpoint folder by default) as ``profile=<name>`` and read back.
    """
    from pyspark.sql import Window

    costars = costar_pair_sample(spark, tables_dir, max(2 * n, 5000), seed, cfg)
    numbered = costars.select(
        F.lit("costars").alias("profile"),
        (F.row_number().over(Window.orderBy(sampling.seeded_hash(seed, "tconst"), "tconst")) - 1)
        .cast("bigint")
        .alias("draw"),
        "actor1", "actor2",
    )
    cohorts = actor_cohorts(spark, tables_dir, cfg)
    parts = [numbered]
    for profile in ("heavy", "typical", "mixed"):
        pairs = sampling.actor_pair_sample(cohorts.where(F.col("profile") == profile), seed, n)
        parts.append(pairs.select(F.lit(profile).alias("profile"), "draw", "actor1", "actor2"))
    pools = parts[0]
    for p in parts[1:]:
        pools = pools.unionByName(p)
    target = out_dir or fresh_folder(spark, "bench-pairs")
    pools.repartition("profile").sortWithinPartitions("profile", "draw").write.partitionBy(
        "profile"
    ).parquet(target)
    return spark.read.parquet(target).select("profile", "draw", "actor1", "actor2")


def approx_distinct_credited(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """Exact acting-row count and HyperLogLog estimates of distinct people and titles."""
    acting = Dumps(spark, tables_dir).title_principals.where(F.col("category").isin(list(cfg.categories)))
    return acting.agg(
        F.count("*").alias("acting_rows"),
        F.approx_count_distinct("nconst", 0.004).cast("double").alias("people"),
        F.approx_count_distinct("tconst", 0.004).cast("double").alias("titles"),
    )


def approx_top_actors(
    spark: SparkSession, tables_dir: str, k: int = 20, tracked: int = 10_000, cfg: CatalogConfig = DEFAULT_CATALOG
) -> DataFrame:
    """The (at most) k most credited people with estimated acting-row counts.

    One pass with a frequent-items sketch (``approx_top_k``): every task keeps
    a summary of at most ``tracked`` people, summaries merge, and nothing is
    shuffled per person. A count is off by at most rows / ``tracked``, so every
    person above rows / k is among the k returned.
    """
    acting = Dumps(spark, tables_dir).title_principals.where(F.col("category").isin(list(cfg.categories)))
    top = acting.select(F.expr(f"approx_top_k(nconst, {k}, {max(tracked, k)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("nconst"), F.col("count").cast("double").alias("est_rows"))


def request_log_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated rows, warm-ups, malformed pairs and logging delays per run and profile."""
    from parcelreel.operators.quality import request_log_quality as report

    return report(Dumps(spark, tables_dir).costar_requests)
