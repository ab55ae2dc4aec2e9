"""Hard negatives against a plain search that multiplies all vectors, with odd rows, ties and several cells."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelreel.llm import hard_negatives as hard

SCHEMA = "vec_id long, embedding array<float>, label int, id string, planes string, cell int, score int, target int"


def usable(row) -> bool:
    return row[2] is not None and row[1] is not None and all(x is not None and math.isfinite(x) for x in row[1])


def plain(rows, length):
    """All hard negatives by full products and sorts."""
    rows = [(i, label, [math.floor(256 * x) for x in v] + [0] * (length - len(v))) for i, v, label in filter(usable, rows)]
    out = []
    for a, own, anchor in rows:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, label) for i, label, v in rows)
        for p, positive, _ in [s for s in scored if s[2] == own and s[1] != a][:5]:
            fit = [s for s in scored if s[2] != own and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("length, size", [(20, 1.0), (9, 40_000.0)])
def test_equal_to_a_plain_search(spark, monkeypatch, length, size):
    monkeypatch.setattr(hard, "ANCHORS_PER_SLICE", 9)
    monkeypatch.setattr(hard, "ROWS_PER_BLOCK", 70)
    draw = np.random.default_rng(length)
    centre = draw.normal(size=length)
    vectors = [np.float32(size * (centre + draw.normal(size=length))).tolist() for _ in range(260)]
    vectors[40:80] = [vectors[40]] * 40  # copies tie
    vectors[7], vectors[8], vectors[9] = None, [*vectors[8][:-1], None], [math.nan, *vectors[9][1:]]
    vectors[10], vectors[11], vectors[12] = [math.inf, *vectors[10][1:]], vectors[11][:5], []
    rows = [(i, v, None if i == 30 else int(draw.integers(0, 3))) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(*r, "x", "y", 1, 2, 3) for r in rows], SCHEMA)
    found = hard.mine(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, length) != []


def test_no_rows_and_no_anchors(spark):
    rows = [(None, [1.0], 1), (1, [1.0], 1), (2, [1.0], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert hard.mine(table.where("false"), F.lit(True)).count() == 0
    assert hard.mine(table, F.lit(False)).count() == 0
    assert hard.mine(table, F.lit(None).cast("boolean")).count() == 0


def test_scores_from_planes():
    draw = np.random.default_rng(1)
    a, b = draw.integers(-200, 200, (5, 24)), draw.integers(-200, 200, (11, 24))
    planes = hard.bit_planes(b, 9)
    assert (hard.from_planes(planes) == b).all()
    assert (hard.scores(hard.subset_sums(a, np.int32), planes) == b @ a.T).all()
