"""Helpers shared by the text operators: reading, storing intermediate tables, bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreel.workspace import fresh_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later stages then reread a small columnar table instead of repeating the
    text pass, and a lost executor costs no more than its own tasks.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def by_batch(df: DataFrame, work: Callable[[dict[str, list]], dict[str, object]], schema: str) -> DataFrame:
    """Run ``work`` on column lists of every Arrow batch; it returns the columns of ``schema``."""
    names = df.columns
    out_schema = _arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = work({n: batch.column(i).to_pylist() for i, n in enumerate(names)})
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in out_schema], schema=out_schema)

    return df.mapInArrow(run, schema)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def hash_share(*columns: Column | str) -> Column:
    """A stable number in [0, 1) drawn from the hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit("share")), 11) / F.lit(float(1 << 53))


def class_sample(df: DataFrame, label: str, draw: Column, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every value of ``label``, never more than twice that per class on average.

    ``draw`` is a stable number in [0, 1) for each row; a class with fewer rows
    is taken whole. Classes are few, so their counts are sent to every task and
    no row moves.
    """
    sizes = df.groupBy(F.col(label).alias("_class")).agg(F.count("*").alias("_size"))
    return (
        df.join(F.broadcast(sizes), F.col(label).eqNullSafe(F.col("_class")))
        .where(draw * F.col("_size") < F.lit(per_class))
        .drop("_class", "_size")
    )
