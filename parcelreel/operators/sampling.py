"""Benchmark inputs drawn from the credits: actor cohorts and seeded pairs.

Randomness is a seeded 64-bit hash of stable values (seed, ids, draw
number), never ``rand()``, so a sample is a fixed function of the seed and the
input and does not change with partitioning or on rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelreel.operators.ranking import with_global_position


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A uniform 64-bit pseudo-random key from a seed and some columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def actor_cohorts(postings: DataFrame) -> DataFrame:
    """(profile, nconst, n_credits) for the heavy, typical and mixed cohorts.

    heavy: the max(floor(0.001 * N), 2) people with most credits (ties by id);
    typical: 5 to 200 credits, or everyone credited when fewer than two
    qualify; mixed: everyone credited. N is the number of credited people.
    """
    credited = postings.where(F.col("n_credits") > 0).select("nconst", "n_credits")
    n = credited.count()
    k = max(n // 1000, 2)
    ranked = with_global_position(credited, [F.desc("n_credits"), "nconst"], "_pos")
    heavy = ranked.where(F.col("_pos") < k).select(F.lit("heavy").alias("profile"), "nconst", "n_credits")
    typical = credited.where(F.col("n_credits").between(5, 200))
    if typical.limit(2).count() < 2:
        typical = credited
    return (
        heavy.unionByName(typical.select(F.lit("typical").alias("profile"), "nconst", "n_credits"))
        .unionByName(credited.select(F.lit("mixed").alias("profile"), "nconst", "n_credits"))
    )


def actor_pair_sample(cohort: DataFrame, seed: int = 42, n: int = 2000) -> DataFrame:
    """(draw, actor1, actor2) for draws 0..n-1 of two different members of a seeded pool.

    The pool is max(2n, 1000) cohort members chosen by seeded hash order (all
    of them if fewer); each draw picks an ordered pair of different pool
    positions from a seeded hash of the draw number.
    """
    spark = cohort.sparkSession
    pool_size = max(2 * n, 1000)
    pool = cohort.select("nconst").distinct().withColumn("_h", seeded_hash(seed, "nconst"))
    pool = pool.orderBy("_h", "nconst").limit(pool_size)
    pool = with_global_position(pool, ["_h", "nconst"], "_i").select("_i", "nconst")
    size = pool.count()
    if size < 2:
        return spark.createDataFrame([], "draw bigint, actor1 string, actor2 string")
    draws = spark.range(n).select(F.col("id").alias("draw"))
    i = F.pmod(seeded_hash(seed, F.col("draw"), F.lit("first")), F.lit(size))
    j0 = F.pmod(seeded_hash(seed, F.col("draw"), F.lit("second")), F.lit(size - 1))
    picks = draws.select("draw", i.alias("_i1"), j0.alias("_j0")).withColumn(
        "_i2", F.when(F.col("_j0") >= F.col("_i1"), F.col("_j0") + 1).otherwise(F.col("_j0"))
    )
    p1 = pool.select(F.col("_i").alias("_i1"), F.col("nconst").alias("actor1"))
    p2 = pool.select(F.col("_i").alias("_i2"), F.col("nconst").alias("actor2"))
    return picks.join(p1, "_i1").join(p2, "_i2").select("draw", "actor1", "actor2")


def costar_pair_sample(acting_rows: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """(tconst, actor1, actor2): one random pair of different rows from each of n random titles.

    ``acting_rows`` are raw principal rows (repeats kept). Identical repeated
    rows are told apart by a copy number, so every physical row has its own
    hash key. Titles with two or more rows are eligible; n of them are chosen
    by seeded hash, and within each the two rows with the smallest keys form
    the pair. Both steps are partial aggregates, so a title with a huge number
    of rows is reduced per task before any shuffle; the tables broadcast here
    hold one row per chosen title, at most n.
    """
    cols = acting_rows.columns
    copies = acting_rows.groupBy(*cols).agg(F.count("*").alias("_c"))
    rows = copies.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_c").cast("int"))).alias("_copy"))
    eligible = copies.groupBy("tconst").agg(F.sum("_c").alias("_m")).where(F.col("_m") >= 2)
    chosen = eligible.select("tconst", seeded_hash(seed, "tconst").alias("_th")).orderBy("_th", "tconst").limit(n)
    keyed = rows.join(F.broadcast(chosen.select("tconst")), "tconst").withColumn(
        "_h", seeded_hash(seed, *cols, "_copy")
    )
    first = keyed.groupBy("tconst").agg(F.min(F.struct("_h", "nconst")).alias("_f"))
    second = (
        keyed.join(F.broadcast(first), "tconst")
        .where(F.col("_h") > F.col("_f._h"))
        .groupBy("tconst")
        .agg(F.min(F.struct("_h", "nconst")).alias("_s"))
    )
    return first.join(second, "tconst").select(
        "tconst", F.col("_f.nconst").alias("actor1"), F.col("_s.nconst").alias("actor2")
    )
