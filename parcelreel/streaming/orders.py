"""Continuous pricing of order batch files as they arrive.

The source is a folder receiving files of raw order records (the columns of
``order_batches``: record_id, batch_file, line_no, received_at, body), each
file holding whole batch files. Every micro-batch validates its batch files,
quarantines faulty ones with their first fault and prices the orders of the
others exactly like the batch job.

Exactly once: the stream's checkpoint records which source files each
micro-batch covered; each attempt at a micro-batch writes to a folder of its
own and is then committed (see ``streaming.commits``), and readers take one
committed attempt per micro-batch. Nothing is overwritten or deleted. Nothing
depends on arrival time, so late records are priced like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parcelreel.plans.batches import RESULT, price_accepted, read_once
from parcelreel.streaming import commits
from parcelreel.settings import DEFAULT_TARIFF, Tariff
from parcelreel.sources import order_records as rec
from parcelreel.sources.tables import ORDER_BATCHES, spread


def _folders(state_dir: str) -> dict[str, str]:
    root = state_dir.rstrip("/")
    return {
        "results": f"{root}/results", "quarantine": f"{root}/quarantine",
        "commits": f"{root}/_commits", "checkpoint": f"{root}/_checkpoint",
    }


def start(
    spark: SparkSession,
    source_glob: str,
    state_dir: str,
    tariff: Tariff = DEFAULT_TARIFF,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start pricing the record files under ``source_glob``; state lives under ``state_dir``."""
    f = _folders(state_dir)
    reader = spark.readStream.schema(ORDER_BATCHES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(source_glob)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A few large files would leave most cores idle while orders are parsed and priced.
        read = read_once(spread(batch.select("batch_file", "line_no", "body")))
        attempt = commits.new_attempt()
        rec.first_faults(read).write.parquet(commits.attempt_path(f["quarantine"], batch_id, attempt))
        price_accepted(read, tariff).write.parquet(commits.attempt_path(f["results"], batch_id, attempt))
        commits.record_commit(spark, f["commits"], batch_id, attempt)

    writer = records.writeStream.foreachBatch(handle).option("checkpointLocation", f["checkpoint"])
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def results(spark: SparkSession, state_dir: str) -> DataFrame:
    """All priced rows committed so far, keyed by (batch_file, line_no)."""
    f = _folders(state_dir)
    return commits.committed(spark, f["results"], f["commits"]).select(*[c.name for c in RESULT.fields])


def quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rejected batch files with the line and kind of their first fault."""
    f = _folders(state_dir)
    return commits.committed(spark, f["quarantine"], f["commits"]).select("batch_file", "line_no", "fault", "item_pos")
