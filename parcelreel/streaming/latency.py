"""A latency summary maintained while request-log rows stream in.

Rows arrive in logged_at order, possibly hours after they were sent and
possibly twice. A micro-batch keeps the requests that it sees for the first
time and adds their counts per latency to those of earlier micro-batches;
the summary is what all counts amount to. Copies of a row are identical, so a
repeated request is found among the requests logged on the same day: a
micro-batch reads their ids, and nothing else of the history.

Exactly once: each attempt at a micro-batch writes to folders of its own and
is then committed (see ``streaming.commits``); readers take one committed
attempt per micro-batch, and nothing is overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelreel.operators import latency
from parcelreel.sources.tables import COSTAR_REQUESTS
from parcelreel.streaming import commits

REQUESTS = "request_id long, run_id string, profile string, latency_ms double, result_total long"
# What the folders of a stored request tell: its micro-batch, the attempt at it, and the day it was logged.
_PLACE = "batch_id long, attempt string, logged_on string"


def _folders(state_dir: str) -> dict[str, str]:
    root = state_dir.rstrip("/")
    return {
        "requests": f"{root}/requests", "counts": f"{root}/counts",
        "commits": f"{root}/_commits", "checkpoint": f"{root}/_checkpoint",
    }


def start(
    spark: SparkSession,
    source_glob: str,
    state_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start maintaining the summary from the request-log files under ``source_glob``."""
    f = _folders(state_dir)
    reader = spark.readStream.schema(COSTAR_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counted = reader.parquet(source_glob).where(
        (F.col("warmup") == F.lit(False)) & (F.col("status") == 200) & F.col("latency_ms").isNotNull()
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = commits.new_attempt()
        names = [c.split()[0] for c in REQUESTS.split(", ")]
        rows = batch.select(*names, F.date_format("logged_at", "yyyyMMdd").alias("logged_on")).distinct()
        days = [r["logged_on"] for r in rows.select("logged_on").distinct().collect()]
        if days and commits.exists(spark, f["requests"]):
            stored = spark.read.schema(f"{REQUESTS}, {_PLACE}").parquet(f["requests"])
            seen = stored.where(F.col("logged_on").isin(days)).join(
                commits.chosen_attempts(spark, f["commits"]).where(F.col("batch_id") != batch_id), ["batch_id", "attempt"], "left_semi"
            )
            rows = rows.join(seen.select("request_id", "logged_on"), ["request_id", "logged_on"], "left_anti")
        written = commits.attempt_path(f["requests"], batch_id, attempt)
        rows.write.partitionBy("logged_on").parquet(written)
        new = spark.read.schema(REQUESTS).parquet(written)
        latency.latency_counts(new).write.parquet(commits.attempt_path(f["counts"], batch_id, attempt))
        commits.record_commit(spark, f["commits"], batch_id, attempt)

    writer = counted.writeStream.foreachBatch(handle).option("checkpointLocation", f["checkpoint"])
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def summary(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current summary of every (run, profile), from the counts of all committed micro-batches."""
    f = _folders(state_dir)
    return latency.summary_of(commits.committed(spark, f["counts"], f["commits"]))
