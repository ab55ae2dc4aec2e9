"""Pairs of members that share a group, with hot groups split into blocks.

A plain self-join on the group key makes the task owning a group of m members
emit m*m rows; one group holding a third of the data would stall the job. Here
every group is cut into ``ceil(m / block_size)`` blocks by a hash of the
member, and each (left block, right block) combination of a group is its own
join key, so no task handles more than about block_size² candidate pairs.
Each edge is replicated once per block of its group, which is 1 for ordinary
groups.

Members take little room and their pairs a lot, so tasks sized by what they
read would have to spill what they make. Their number follows the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 512

#: Combinations of two members that a task goes through on average; fewer than half of them are pairs.
TASK_COMBINATIONS = 1_000_000


def pairs_within_groups(
    edges: DataFrame, group: str, member: str, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Rows (group, left, right) for every two distinct members of a group, left < right.

    ``edges`` must hold each (group, member) once.
    """
    sizes = edges.groupBy(group).agg(F.count("*").alias("_m"))
    combinations = sizes.agg(F.sum(F.col("_m").cast("double") * F.col("_m"))).first()[0] or 0
    tasks = int(combinations // TASK_COMBINATIONS) + 1
    blocked = (
        edges.join(sizes, group)
        .withColumn("_nb", F.ceil(F.col("_m") / F.lit(block_size)).cast("int"))
        .withColumn("_b", F.pmod(F.xxhash64(F.col(member)), F.col("_nb")).cast("int"))
    )
    fan = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    left = blocked.select(group, F.col(member).alias("left"), F.col("_b").alias("_bl"), fan.alias("_br"))
    right = blocked.select(group, F.col(member).alias("right"), fan.alias("_bl"), F.col("_b").alias("_br"))
    block = [group, "_bl", "_br"]
    return (
        left.repartition(tasks, *block).join(right.repartition(tasks, *block), block)
        .where(F.col("left") < F.col("right"))
        .select(group, "left", "right")
    )
