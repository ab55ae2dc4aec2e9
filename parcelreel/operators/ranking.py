"""Exact global positions and in-group ranks without a single-task window.

``row_number()`` over a window without ``partitionBy`` (or over a huge
partition) moves every row through one task. Here a table is range
partitioned on the sort key instead, numbered inside each partition, and
shifted by the running total of the partition sizes. The table of partition
sizes has one row per partition, so broadcasting it is bounded by the
partition count, never by the data.

The numbered rows are checkpointed to the shared checkpoint folder before the
partition sizes are taken: a range exchange samples its bounds with a seed
tied to the plan instance, so two separately planned copies of the same sort
could cut partitions differently. Numbering once and reading the stored
result in both branches keeps sizes and positions consistent, and survives
lost executors.

Equal sort keys always land in one range partition, so a single value repeated
a billion times would still fill one task; sort keys used here end in a
near-unique column to keep partitions balanced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelreel.workspace import checkpoint_root

_PID = "_rank_pid"
_LOCAL = "_rank_local"


def with_global_position(
    df: DataFrame, order: list[Column | str], name: str = "position", num_partitions: int | None = None,
    keep_partition: bool = False,
) -> DataFrame:
    """Add a 0-based position of every row in ascending ``order`` (gap-free).

    Rows with equal keys get consecutive positions in an unspecified order.
    With ``keep_partition`` the range partition of each row stays in
    ``_rank_pid``.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Without a fixed count, adaptive execution may merge small neighbouring
    # range partitions; merged partitions stay in key order.
    ranged = df.repartitionByRange(num_partitions, *cols) if num_partitions else df.repartitionByRange(*cols)
    ordered = (
        ranged
        .sortWithinPartitions(*cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("bigint"), 33))
    )
    checkpoint_root(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy(_PID).agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        _PID,
        (F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).select(_PID, F.coalesce("_offset", F.lit(0)).cast("bigint").alias("_offset"))
    out = ordered.join(F.broadcast(offsets), _PID).withColumn(name, F.col("_offset") + F.col(_LOCAL))
    return out.drop(_LOCAL, "_offset") if keep_partition else out.drop(_PID, _LOCAL, "_offset")


def with_running_total(df: DataFrame, order: list[Column | str], value: str, before: str, total: str) -> DataFrame:
    """Add the sum of ``value`` over all rows ahead of a row in ascending ``order``, and over the whole table.

    Totals run inside range partitions and are shifted by those of the
    partitions ahead, of which there is one row each.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*cols).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    ahead = (Window.unboundedPreceding, -1)
    sums = ranged.groupBy(_PID).agg(F.sum(value).alias("_sum"))
    starts = sums.select(
        _PID, F.coalesce(F.sum("_sum").over(Window.orderBy(_PID).rowsBetween(*ahead)), F.lit(0)).alias("_start"),
        F.sum("_sum").over(Window.partitionBy()).alias(total),
    )
    inside = F.coalesce(F.sum(value).over(Window.partitionBy(_PID).orderBy(*cols).rowsBetween(*ahead)), F.lit(0))
    out = ranged.withColumn("_inside", inside).join(F.broadcast(starts), _PID)
    return out.withColumn(before, F.col("_start") + F.col("_inside")).drop(_PID, "_start", "_inside")


def with_group_rank(
    df: DataFrame,
    group: list[str],
    order: list[Column | str],
    name: str = "rank0",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 0-based rank of every row inside its group, in ascending ``order``.

    One global range sort spreads even a group holding most rows over many
    tasks; the rank is the global position minus the group's first position.
    The group starts are attached per (range partition, group), a key that a
    hot group cannot skew because its rows span many partitions.
    """
    pos = with_global_position(df, [*group, *order], "_gpos", num_partitions, keep_partition=True)
    keys = [f"_gkey{i}" for i in range(len(group))]
    renamed = [F.col(g).alias(k) for g, k in zip(group, keys)]
    piece_starts = pos.groupBy(_PID, *renamed).agg(F.min("_gpos").alias("_pstart"))
    other = [f"_hkey{i}" for i in range(len(group))]
    group_starts = piece_starts.groupBy(*[F.col(k).alias(o) for k, o in zip(keys, other)]).agg(
        F.min("_pstart").alias("_gstart")
    )
    starts = piece_starts.join(group_starts, [F.col(k).eqNullSafe(F.col(o)) for k, o in zip(keys, other)]).select(
        _PID, *keys, "_gstart"
    )
    starts = starts.withColumnRenamed(_PID, "_spid")
    cond = [F.col(_PID) == F.col("_spid")] + [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group, keys)]
    return pos.join(starts, cond).select(*df.columns, (F.col("_gpos") - F.col("_gstart")).alias(name))
