"""Assign rows to shards by descending a weighted tree of regions, racks and shards.

At every level a row draws one number per child from the hash of its key and
the child's name, scales it by the child's weight, and goes to the child with
the smallest result (an exponential race, so a child wins in proportion to its
weight). A draw depends on nothing but the key and that child, therefore a
changed weight moves rows into or out of that child only, and rows elsewhere
stay where they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rack:
    name: str
    shards: tuple[tuple[int, float], ...]

    @property
    def weight(self) -> float:
        return sum(w for _, w in self.shards)


@dataclass(frozen=True)
class Region:
    name: str
    racks: tuple[Rack, ...]

    @property
    def weight(self) -> float:
        return sum(r.weight for r in self.racks)


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 5) -> tuple[Region, ...]:
    """Regions of equally weighted shards numbered from 0; the last ones may be smaller."""
    racks = [
        Rack(f"rack{i // shards_per_rack}", tuple((s, 1.0) for s in range(i, min(i + shards_per_rack, shards))))
        for i in range(0, shards, shards_per_rack)
    ]
    return tuple(
        Region(f"region{i // racks_per_region}", tuple(racks[i : i + racks_per_region]))
        for i in range(0, len(racks), racks_per_region)
    )


def with_new_region(tree: tuple[Region, ...], weight: float = 1.0) -> tuple[Region, ...]:
    """The tree with one more shard in a region of its own, which takes rows only into itself."""
    shard = 1 + max(s for region in tree for rack in region.racks for s, _ in rack.shards)
    return (*tree, Region(f"region-of-{shard}", (Rack(f"rack-of-{shard}", ((shard, weight),)),)))


def _winner(key: Column, children: list[tuple[str, float, Column]]) -> Column:
    """The payload of the child that wins the weighted draw of ``key``."""
    if len(children) == 1:
        return children[0][2]
    draws = []
    for order, (name, weight, _) in enumerate(children):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(uniform) / F.lit(weight)).alias("draw"), F.lit(order).alias("order")))
    place = F.array_min(F.array(*draws))["order"]
    return F.element_at(F.array(*[payload for _, _, payload in children]), place + 1)


def shard_of(key: Column, tree: tuple[Region, ...]) -> Column:
    """The shard number of ``key``; a null key has a place like any other value."""

    def in_rack(rack: Rack) -> Column:
        return _winner(key, [(f"{rack.name}/shard{s}", w, F.lit(s)) for s, w in rack.shards if w > 0])

    def in_region(region: Region) -> Column:
        return _winner(key, [(f"{region.name}/{r.name}", r.weight, in_rack(r)) for r in region.racks if r.weight > 0])

    return _winner(key, [(r.name, r.weight, in_region(r)) for r in tree if r.weight > 0])


def assign_shards(
    docs: DataFrame, tree: tuple[Region, ...], grown: tuple[Region, ...], key: str = "doc_id", text: str = "text",
    blocks: int = 256,
) -> DataFrame:
    """(key, size, text_crc32, shard, slot, grown_shard) of every row.

    ``size`` is the text's UTF-8 bytes plus 16; a null text counts as empty.
    ``slot`` numbers the rows of a shard from 0 without gaps: rows are numbered
    inside hash blocks of a shard and shifted by the sizes of the blocks before
    them, so no task sees a whole shard. Rows repeated in full share no slot.
    ``grown_shard`` is the shard under the tree ``grown``. An empty table gives
    an empty result; other columns of ``docs`` are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias(key),
        (F.octet_length(body) + F.lit(16)).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        shard_of(F.col(key), tree).alias("shard"),
        shard_of(F.col(key), grown).alias("grown_shard"),
    ).withColumn("_block", F.pmod(F.xxhash64(key, "size", "text_crc32"), F.lit(blocks)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "_block")
        .agg(F.count("*").alias("_rows"))
        .select("shard", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy("shard", "_block").orderBy(key, "size", "text_crc32")
    # One row per shard and block: bounded by the tree and ``blocks``, not by the data.
    return (
        rows.withColumn("_place", F.row_number().over(inside))
        .join(F.broadcast(starts), ["shard", "_block"])
        .select(
            key, "size", "text_crc32", "shard",
            (F.col("_start") + F.col("_place") - 1).cast("long").alias("slot"), "grown_shard",
        )
    )
