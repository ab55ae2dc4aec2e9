"""Exactly-once output of micro-batches without replacing or deleting files.

Each attempt at a micro-batch writes its rows under
``<table>/batch_id=<id>/attempt=<uuid>/`` (a folder nobody wrote before) and
then appends one row (batch_id, attempt) to a commits table. A replay after a
crash writes a new attempt; readers keep, per batch, the first committed
attempt and ignore everything else, so every batch counts exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_attempt() -> str:
    return uuid.uuid4().hex


def attempt_path(table: str, batch_id: int, attempt: str) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}/attempt={attempt}"


def record_commit(spark: SparkSession, commits: str, batch_id: int, attempt: str) -> None:
    """Append the commit row of a finished attempt (append never removes files)."""
    spark.createDataFrame([(batch_id, attempt)], "batch_id bigint, attempt string").coalesce(1).write.mode(
        "append"
    ).parquet(commits)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def chosen_attempts(spark: SparkSession, commits: str) -> DataFrame:
    """(batch_id, attempt): one committed attempt per micro-batch (none before the first commit)."""
    if not exists(spark, commits):
        return spark.createDataFrame([], "batch_id bigint, attempt string")
    c = spark.read.schema("batch_id bigint, attempt string").parquet(commits)
    return c.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def committed(spark: SparkSession, table: str, commits: str, extra: DataFrame | None = None) -> DataFrame:
    """Rows of ``table`` from the chosen attempts (plus ``extra`` (batch_id, attempt) pairs)."""
    rows = spark.read.parquet(table)
    keep = chosen_attempts(spark, commits)
    if extra is not None:
        keep = keep.unionByName(extra)
    return rows.join(keep, ["batch_id", "attempt"], "left_semi")
