"""Hard negatives for contrastive training: rows of other labels that score almost as high as an anchor's positives.

Scores are exact inner products of whole-number vectors, found without a
multiplication. A row's vector is kept as bit planes: one bit of eight
components makes a byte. For every eight components, an anchor has a table of
the sums of all 256 subsets of its own values, so a plane's byte looks up that
plane's share of the score, and the shares are shifted and added.

Anchors and rows meet in cells: each cell holds one slice of the anchors and
one block of the rows, so no task sees a whole label or the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelreel.llm.common import stored

ANCHORS_PER_SLICE = 1024
ROWS_PER_BLOCK = 8192
_TILE = 1024


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """(planes, rows, groups) bytes of a (rows, 8 x groups) matrix, lowest bit first, in two's complement."""
    return np.stack([np.packbits((values >> b & 1).astype(np.uint8), axis=1, bitorder="little") for b in range(planes)])


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The matrix whose bit planes these are."""
    bits = np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64)
    weights = [1 << b for b in range(len(planes))]
    weights[-1] = -weights[-1]
    return sum(w * plane for w, plane in zip(weights, bits))


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """(groups, 256, anchors): for each eight components, the sum of every subset of each anchor's values."""
    groups = anchors.T.reshape(-1, 8, len(anchors)).astype(kind)
    sums = np.zeros((len(groups), 256, len(anchors)), kind)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit : bit + 1]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(rows, anchors) inner products, from the highest plane down: what is found so far doubles with each plane."""
    total = np.zeros((planes.shape[1], sums.shape[2]), sums.dtype)
    for b in reversed(range(len(planes))):
        total *= 2
        for group, table in enumerate(sums):
            share = table[planes[b, :, group]]
            # The highest bit of a two's complement number counts negative.
            total = total - share if b == len(planes) - 1 else np.add(total, share, out=total)
    return total


def _best(value: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, anchor) of each anchor's ``most`` highest allowed values, ties with the last of them included."""
    held = np.where(allowed, value, np.iinfo(value.dtype).min)
    if len(held) > most:
        allowed = allowed & (held >= np.partition(held, -most, axis=0)[-most])
    return np.nonzero(allowed)


def _whole_vectors(rows: DataFrame, vector: str, scale: float) -> DataFrame:
    """Rows with a label and a finite vector, their components scaled and rounded down."""
    usable = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    return rows.where(F.col("label").isNotNull() & F.coalesce(usable, F.lit(False))).withColumn(vector, whole)


def _planes_of(rows: DataFrame, planes: int, groups: int, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            sizes = np.diff(vectors.offsets.to_numpy())
            matrix = np.zeros((len(sizes), 8 * groups), np.int64)
            matrix[np.arange(8 * groups) < sizes[:, None]] = vectors.flatten().to_numpy()
            packed = bit_planes(matrix, planes).transpose(1, 0, 2).reshape(len(sizes), -1)
            columns = [*(batch.column(c) for c in ("id", "label", "is_anchor")), pa.array([r.tobytes() for r in packed], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "is_anchor", "planes"])

    return rows.mapInArrow(run, schema)


def _in_cells(anchors: DataFrame, rows: DataFrame, slices: int, blocks: int, work, schema: str) -> DataFrame:
    """Run ``work(anchors, rows)`` on every pair of an anchor slice and a row block, as Arrow tables."""
    cells = slices * blocks
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("_slice", F.pmod(F.xxhash64("id"), F.lit(slices))).withColumn("_block", every(blocks))
    right = rows.withColumn("_block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("_slice", every(slices))
    cell = (F.col("_slice") * blocks + F.col("_block")).alias("cell")
    # A stated number of partitions, since a cell is small but takes long.
    sides = [
        df.select(cell, *(F.col(c).alias(c) for c in columns)).repartition(cells, "cell")
        for df, columns in ((left, anchors.columns), (right, rows.columns))
    ]
    return sides[0].groupBy("cell").cogroup(sides[1].groupBy("cell")).applyInArrow(work, schema)


def mine(
    vectors: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
    scale: float = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    Components become ``floor(scale * x)`` and a score is the inner product
    with the anchor. An anchor's positives are the ``positives`` highest other
    rows of its label. For each positive, its ``negatives`` are the highest
    rows of other labels that score at most as high and at least
    ``least_percent`` percent as high; ranks run from 1. Ties go to the smaller
    key. All rows are scored against all anchors.

    Rows without a key, label or vector, and those with a null, infinite or NaN
    component, take no part. Missing components of shorter vectors are zero.
    Keys are whole numbers, one row each; copies of a row are treated as rows
    of their own, but never as positives of their own key. Scores are 64-bit
    numbers. Other columns are ignored, and an empty table gives no rows.
    """
    rows = vectors.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.col(vector).alias("vector"),
    )
    rows = _whole_vectors(rows, "vector", scale)
    size = rows.agg(
        F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors"), F.max(F.size("vector")).alias("length"),
        F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))).alias("largest"),
    ).first()
    groups, largest = max(-(-(size["length"] or 0) // 8), 1), size["largest"] or 0
    planes = min(largest.bit_length() + 1, 64)
    exact = np.int32 if 16 * groups * (largest + 1) ** 2 < 2**31 else np.int64
    slices, blocks = max(-(-size["anchors"] // ANCHORS_PER_SLICE), 1), max(-(-size["rows"] // ROWS_PER_BLOCK), 1)
    kind = rows.schema["label"].dataType.simpleString()
    table = stored(_planes_of(rows, planes, groups, f"id long, label {kind}, is_anchor boolean, planes binary"), "bit-planes")

    def matrix(planes_column: pa.ChunkedArray) -> np.ndarray:
        raw = np.frombuffer(b"".join(planes_column.to_pylist()), np.uint8)
        return raw.reshape(-1, planes, groups).transpose(1, 0, 2)

    def column(table: pa.Table, name: str) -> np.ndarray:
        return np.array(table[name].to_pylist())

    def found(names: list[str], parts: list[tuple], best_of: int) -> pa.Table:
        """Of each anchor (and target) the highest ``best_of`` places over all tiles."""
        anchor, target, row, score = (np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i in range(4))
        order = np.lexsort((row, -score.astype(np.int64), target, anchor))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(anchor[order]) != 0) | (np.diff(target[order]) != 0)
        first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        order = order[np.arange(len(order)) - first < best_of]
        columns = {"anchor_id": anchor, "target": target, "id": row, "score": score}
        return pa.table({n: pa.array(columns[n][order].astype(np.int64)) for n in names})

    def same_label(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        parts, a_id, a_label = [], column(anchors, "id"), column(anchors, "label")
        r_id, r_label = column(rows, "id"), column(rows, "label")
        a_values, r_planes = from_planes(matrix(anchors["planes"])), matrix(rows["planes"])
        for one in np.unique(a_label):
            mine, theirs = np.flatnonzero(a_label == one), np.flatnonzero(r_label == one)
            sums = subset_sums(a_values[mine], exact)
            for i in range(0, len(theirs), _TILE):
                tile = theirs[i : i + _TILE]
                score = scores(sums, r_planes[:, tile])
                r, a = _best(score, r_id[tile][:, None] != a_id[mine], positives)
                parts.append((a_id[mine][a], np.zeros(len(a), np.int64), r_id[tile][r], score[r, a]))
        return found(["anchor_id", "id", "score"], parts, positives)

    def other_labels(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        parts, a_id, a_label = [], column(anchors, "id"), column(anchors, "label")
        r_id, r_label, r_planes = column(rows, "id"), column(rows, "label"), matrix(rows["planes"])
        sums = subset_sums(from_planes(matrix(anchors["planes"])), exact)
        targets = np.full((positives, len(a_id)), np.iinfo(np.int64).min)
        for i, own in enumerate(anchors["targets"].to_pylist()):
            targets[: len(own), i] = own
        for i in range(0, len(r_id), _TILE):
            tile = slice(i, i + _TILE)
            score = scores(sums, r_planes[:, tile])
            other = r_label[tile][:, None] != a_label
            for limit in targets:
                # Only a positive limit leaves room between itself and a share of itself.
                lowest = -(-np.maximum(limit, 0) * least_percent // 100)
                r, a = _best(score, other & (score <= limit) & (score >= lowest) & (limit >= 0), negatives)
                parts.append((a_id[a], limit[a], r_id[tile][r], score[r, a]))
        return found(["anchor_id", "target", "id", "score"], parts, negatives)

    anchors = table.where("is_anchor").dropDuplicates(["id"]).drop("is_anchor")
    rows = table.drop("is_anchor")
    near = _in_cells(anchors, rows, slices, blocks, same_label, "anchor_id long, id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = stored(near.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= positives).drop("_place"), "positives")
    targets = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("targets"))
    far = _in_cells(anchors.join(targets, "id"), rows, slices, blocks, other_labels, "anchor_id long, target long, id long, score long")
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "id")
    far = far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    positive = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("target"))
    return positive.join(far, ["anchor_id", "target"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
        F.col("target").alias("positive_score"), F.col("score").alias("negative_score"),
    )
