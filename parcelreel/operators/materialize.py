"""Compute columns once per row, or whole tables once per job, whatever the optimizer would otherwise repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreel.workspace import fresh_folder


def evaluate_once(df: DataFrame) -> DataFrame:
    """Materialise every column of ``df`` in one generator step.

    The optimizer may substitute a computed column into every expression that
    uses it: a filter on it pushed below the projection, or a lambda that
    reads it once per array element. Columns produced by a generator are
    plain attributes afterwards, so each is computed exactly once per row and
    predicates on them stay above the generator.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back for several uses."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
