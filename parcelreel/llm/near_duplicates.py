"""Group near-duplicate documents by SimHash fingerprints within a few bits.

Fingerprints are compared exactly. Two fingerprints that differ in at most
``k`` of 64 bits agree on at least one of ``k + 1`` segments, so each distinct
fingerprint goes to one shard per segment. Inside a shard a vantage-point tree
splits the fingerprints by their Hamming distance to a chosen one; by the
triangle inequality only those within ``k`` bits of the border can have
partners on the other side, and only these are compared across it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreel.llm.common import by_batch, stored
from parcelreel.operators.graph import smallest_reachable

LEAF = 256
#: Fingerprints of a shard that one task compares with each other; larger shards are compared in blocks.
BLOCK = 8192


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles; zero for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    spans = [words[i : len(words) - shingle + 1 + i] for i in range(shingle)] if len(words) > shingle else [[w] for w in words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*spans)), repeat(42)), np.uint64)
    bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)]
        bits += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


class Groups:
    """Groups of fingerprints joined so far; ``root[i]`` is the smallest index of i's group."""

    def __init__(self, points: np.ndarray, distance: int):
        self.points, self.distance, self.root = points, distance, np.arange(len(points))

    def unite(self, members: np.ndarray) -> None:
        roots = np.unique(self.root[members])
        if len(roots) > 1:
            self.root[np.isin(self.root, roots)] = roots[0]

    def compare(self, members: np.ndarray) -> None:
        """Join all pairs of ``members`` within the distance."""
        if len(np.unique(self.root[members])) < 2:
            return
        near = np.bitwise_count(self.points[members][:, None] ^ self.points[members]) <= self.distance
        for i in np.flatnonzero(near.sum(1) > 1):
            self.unite(members[near[i]])

    def across(self, ours: np.ndarray, theirs: np.ndarray) -> None:
        half = LEAF // 2
        for i in range(0, len(ours), half):
            for j in range(0, len(theirs), half):
                self.compare(np.concatenate([ours[i : i + half], theirs[j : j + half]]))


def link_groups(points: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the index of the first one of its group, found with a vantage-point tree."""
    groups, waiting = Groups(points, distance), [np.arange(len(points))]
    while waiting:
        some = waiting.pop()
        if len(some) <= LEAF:
            groups.compare(some)
            continue
        away = np.bitwise_count(points[some] ^ points[some[0]]).astype(np.int64)
        groups.unite(some[away <= distance])
        border = int(np.median(away))
        inner = away <= border
        if inner.all():  # many lie exactly on the border: it may go with the outer side
            inner, border = away < border, border - 1
        waiting += [some[inner], some[~inner]]
        groups.across(some[inner & (away > border - distance)], some[~inner & (away <= border + distance)])
    return groups.root


def _links(distance: int):
    """Links of each shard of a sorted partition; a shard may span several batches."""

    def of_shards(shards: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1]]))
        ends = np.concatenate([starts[1:], [len(shards)]])
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            own = points[start:end]
            root = link_groups(own.view(np.uint64), distance)
            linked = root != np.arange(len(own))
            a.append(own[linked])
            b.append(own[root[linked]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, points = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            shards = np.concatenate([shards, batch.column(0).to_numpy()])
            points = np.concatenate([points, batch.column(1).to_numpy()])
            whole = int(np.searchsorted(shards, shards[-1])) if len(shards) else 0
            if whole:
                yield of_shards(shards[:whole], points[:whole])
                shards, points = shards[whole:], points[whole:]
        if len(shards):
            yield of_shards(shards, points)

    return run


def near_links(points: DataFrame, distance: int) -> DataFrame:
    """(a, b) links that connect all distinct fingerprints ``point`` within ``distance`` bits of each other."""
    edges = [round(64 * i / (distance + 1)) for i in range(distance + 2)]
    segments = F.array(*[
        F.struct(F.lit(i).alias("i"), F.shiftrightunsigned("point", lo).bitwiseAND((1 << (hi - lo)) - 1).alias("v"))
        for i, (lo, hi) in enumerate(zip(edges, edges[1:]))
    ])
    placed = points.select("point", F.explode(segments).alias("s")).select("point", "s.i", "s.v")
    large = (
        placed.groupBy("i", "v").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
        .select("i", "v", F.ceil(F.col("n") * 2 / BLOCK).cast("int").alias("parts"))
    )
    # A large shard is cut into parts and every two parts meet in a block of their own.
    part = F.pmod(F.xxhash64("point"), F.col("parts")).cast("int")
    blocks = placed.join(large, ["i", "v"], "left").select(
        "point", "i", "v",
        F.explode(
            F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
                F.transform(
                    F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1),
                    lambda other: F.least(part, other).cast("long") * F.col("parts") + F.greatest(part, other),
                )
            )
        ).alias("block"),
    )
    shard = F.xxhash64("i", "v", "block").alias("shard")
    dealt = blocks.select(shard, "point").repartition("shard").sortWithinPartitions("shard", "point")
    return dealt.mapInArrow(_links(distance), "a long, b long").distinct()


def _fingerprint_batch(shingle: int):
    def run(columns: dict[str, list]) -> dict[str, object]:
        points = np.array([fingerprint(t, shingle) for t in columns["text"]], np.uint64).view(np.int64)
        return {"key": columns["key"], "text_hash": columns["text_hash"], "point": points}

    return run


def group_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4,
) -> DataFrame:
    """(key, text_hash, fingerprint, component_id) of every document.

    ``component_id`` is the smallest key reachable over fingerprints that
    differ in at most ``distance`` bits; ``fingerprint`` is in hexadecimal.
    Null, empty and blank texts have fingerprint zero and are linked like any
    other; null keys never name a group unless it has no other. Copies are
    compared once. Other columns of ``docs`` are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    marked = stored(
        by_batch(texts, _fingerprint_batch(shingle), f"key {kind}, text_hash long, point long"), "fingerprints"
    )
    points = marked.groupBy("point").agg(F.min("key").alias("first"))
    reached = smallest_reachable(near_links(points.select("point"), distance))
    grouped = points.join(reached, F.col("point") == F.col("node"), "left").select(
        "point", "first", F.coalesce("component", "point").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    of_point = grouped.join(names, "component").select("point", "component_id")
    return marked.join(of_point, "point").select(
        F.col("key").alias(key), "text_hash", F.lower(F.lpad(F.hex("point"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4,
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest key, then text hash.

    Rows without a key lose to others; of rows equal in key and text one stays.
    """
    groups = group_near_duplicates(docs.select(key, text), key, text, shingle, distance)
    order = F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("k"), F.col("text_hash").alias("h"))
    rows = groups.select("component_id", "fingerprint", order.alias("row")).groupBy("component_id", "fingerprint", "row")
    rows = rows.agg(F.count("*").alias("copies"))
    # Groups of rows without keys have no name and are told apart by fingerprint.
    name = F.coalesce(F.col("component_id").cast("string"), F.col("fingerprint"))
    first = rows.groupBy(name.alias("name")).agg(F.min(F.struct("row", "copies")).alias("first"))
    first = stored(first.select("first.row.k", "first.row.h", "first.copies"), "first-of-group")
    same = docs[key].eqNullSafe(first["k"]) & (F.xxhash64(docs[text]) == first["h"])
    single = docs.join(first.where("copies = 1"), same, "left_semi")
    # Only rows repeated with key and text are compared as a whole.
    return single.unionByName(docs.join(first.where("copies > 1"), same, "left_semi").dropDuplicates([key, text]))
