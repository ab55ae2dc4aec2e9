"""Latency report of the co-star lookup service from its request log.

Counted rows are timed (not warm-up), successful (HTTP 200) requests with a
latency; a request logged twice counts once. Exact percentiles interpolate
linearly at position (n - 1) * p of the ascending latencies. Equal latencies
are counted before anything is ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelreel.operators.skew import balanced_join, heavy_keys_of

PERCENTILES = (("p50_ms", 0.50), ("p90_ms", 0.90), ("p95_ms", 0.95), ("p99_ms", 0.99))
GROUP = ["run_id", "profile"]
# Actors by their number of credits, from low to high: nobody known, 0, 1 to 4, 5 to 200, and more.
CREDIT_CLASSES = ("unknown", "none", "few", "typical", "many")

COLUMNS = ["request_id", "run_id", "profile", "status", "latency_ms", "result_total"]


def timed_requests(requests: DataFrame) -> DataFrame:
    """Non-warm-up requests, one row per request_id.

    Log rows sharing a request_id are identical copies, so a distinct over the
    report's columns keeps one per request and plans as a hash aggregate.
    """
    return requests.where(F.col("warmup") == F.lit(False)).select(*COLUMNS).distinct()


def counted_requests(requests: DataFrame) -> DataFrame:
    """Timed successful requests with a latency, one row per request_id."""
    counted = requests.where((F.col("status") == 200) & F.col("latency_ms").isNotNull())
    return timed_requests(counted)


def value_counts(counted: DataFrame, value: str = "latency_ms", by: list[str] = GROUP) -> DataFrame:
    """The columns ``by``, value and n: how often each value occurs in each group."""
    return counted.groupBy(*by, F.col(value).alias("value")).agg(F.count("*").alias("n"))


def exact_percentiles(counts: DataFrame, by: list[str] = GROUP) -> DataFrame:
    """Per group, linearly interpolated percentiles (unrounded) of the counted values.

    A value covers the 0-based ranks from the number of smaller values on.
    Running totals are taken over whole milliseconds first and then inside
    each, so no task has to order all values of a busy group.
    """
    whole = counts.withColumn("_ms", F.floor("value"))
    group, key = Window.partitionBy(*by), [*by, "_ms"]
    before = group.orderBy("_ms").rowsBetween(Window.unboundedPreceding, -1)
    starts = whole.groupBy(*key).agg(F.sum("n").alias("_n")).select(
        *key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"), F.sum("_n").over(group).alias("total")
    )
    inside = F.sum("n").over(Window.partitionBy(*key).orderBy("value"))
    placed = whole.withColumn("_inside", inside).join(starts, key).withColumn("end", F.col("_start") + F.col("_inside"))
    lowest, highest = F.col("end") - F.col("n"), F.col("end") - 1
    parts = []
    for name, share in PERCENTILES:
        k = (F.col("total") - 1) * F.lit(share)
        below = F.floor(k).cast("bigint")
        above = F.least(below + 1, F.col("total") - 1)
        at = F.max(F.when(below.between(lowest, highest), F.col("value")))
        after = F.max(F.when(above.between(lowest, highest), F.col("value")))
        parts.append((at + (after - at) * (F.first(k) - F.first(below))).alias(name))
    return placed.groupBy(*by).agg(*parts)


def latency_counts(counted: DataFrame) -> DataFrame:
    """(run_id, profile, value, n, nonempty, results): requests of each latency, those with results, and their results.

    Counts of different requests merge by adding up, so a report over a growing
    log keeps them instead of its rows.
    """
    return counted.groupBy(*GROUP, F.col("latency_ms").alias("value")).agg(
        F.count("*").alias("n"), F.count_if(F.col("result_total") > 0).alias("nonempty"), F.sum("result_total").alias("results")
    )


def summary_of(counts: DataFrame) -> DataFrame:
    """The latency summary of ``latency_counts``, of which a value may have several rows."""
    merged = counts.groupBy(*GROUP, "value").agg(*[F.sum(c).alias(c) for c in ("n", "nonempty", "results")])
    requests, nonempty = F.col("requests"), F.col("nonempty_results")
    stats = merged.groupBy(*GROUP).agg(
        F.sum("n").alias("requests"), F.max("value").alias("_max"), F.sum(F.col("value") * F.col("n")).alias("_sum_ms"),
        F.sum("nonempty").alias("nonempty_results"), F.sum("results").alias("_results"),
    )
    return stats.join(exact_percentiles(merged), GROUP).select(
        *GROUP,
        "requests",
        *[F.bround(name, 3).alias(name) for name, _ in PERCENTILES],
        F.bround("_max", 3).alias("max_ms"),
        F.bround(F.col("_sum_ms") / requests, 3).alias("mean_ms"),
        "nonempty_results",
        (nonempty * 2 > requests).alias("measures_real_intersections"),
        F.when(nonempty > 0, F.bround(F.col("_results") / nonempty, 1)).otherwise(F.lit(0.0)).alias(
            "mean_results_when_nonempty"
        ),
    )


def latency_summary(requests: DataFrame) -> DataFrame:
    """Per (run, profile): counts, exact percentiles, max, mean and result-size statistics."""
    return summary_of(latency_counts(counted_requests(requests)))


def latency_by_credits(requests: DataFrame, credits: DataFrame, budget_ms: float = 100.0) -> DataFrame:
    """Latency of counted requests by the classes of their two actors, over all profiles of a run.

    ``credits`` has (nconst, n_credits) of every known person. ``over_budget``
    counts the requests that took longer than ``budget_ms``.
    """
    counted = requests.where((F.col("warmup") == F.lit(False)) & (F.col("status") == 200) & F.col("latency_ms").isNotNull())
    counted = counted.select("request_id", "run_id", "latency_ms", "actor1", "actor2").distinct()
    n = F.col("n_credits")
    level = F.when(n == 0, 1).when(n < 5, 2).when(n <= 200, 3).otherwise(4)
    heavy = heavy_keys_of(requests, ["actor1", "actor2"])
    for actor, name in (("actor1", "_level1"), ("actor2", "_level2")):
        levels = credits.select(F.col("nconst").alias(actor), level.alias(name))
        counted = balanced_join(counted, levels, actor, "left", keys=heavy[actor]).withColumn(name, F.coalesce(name, F.lit(0)))
    label = F.array(*map(F.lit, CREDIT_CLASSES))
    counted = counted.select(
        "run_id", F.get(label, F.greatest("_level1", "_level2")).alias("higher_class"),
        F.get(label, F.least("_level1", "_level2")).alias("lower_class"), "latency_ms",
    )
    by = ["run_id", "higher_class", "lower_class"]
    counts = value_counts(counted, by=by)
    totals = counts.groupBy(*by).agg(
        F.sum("n").alias("requests"), F.coalesce(F.sum(F.when(F.col("value") > budget_ms, F.col("n"))), F.lit(0)).alias("over_budget")
    )
    return totals.join(exact_percentiles(counts, by), by).select(*by, "requests", "p50_ms", "p95_ms", "over_budget")


def approx_latency_percentiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (run, profile): approximate percentiles with rank error about n / accuracy.

    ``percentile_approx`` keeps a bounded-size quantile sketch per group and
    merges sketches across tasks, so memory does not grow with the log.
    """
    counted = counted_requests(requests)
    ps = F.array(*[F.lit(p) for _, p in PERCENTILES])
    agg = counted.groupBy(*GROUP).agg(
        F.count("*").alias("requests"),
        F.percentile_approx("latency_ms", ps, accuracy).alias("_q"),
        F.max("latency_ms").alias("max_ms"),
    )
    return agg.select(
        *GROUP, "requests", *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(PERCENTILES)], "max_ms"
    )


def request_status_counts(requests: DataFrame) -> DataFrame:
    """Timed requests per (run, profile, status) and each status's share of its group."""
    counts = timed_requests(requests).groupBy(*GROUP, "status").agg(F.count("*").alias("requests"))
    total = F.sum("requests").over(Window.partitionBy(*GROUP))
    return counts.select(*GROUP, "status", "requests", (F.col("requests") / total).alias("share"))
