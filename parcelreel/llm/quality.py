"""A document quality score learned from pairwise preferences.

Every labelled good document is preferred to labelled poor ones. A
Bradley-Terry model gives each document the strength ``w . x`` of its text
features ``x`` and fits ``w`` by logistic loss on the feature differences of
such pairs. The threshold between keeping and rejecting is a quantile of the
strengths: as large a share of documents falls below it as is labelled poor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelreel.llm.common import stored

#: The score of a document whose strength lies exactly on the threshold.
THRESHOLD = 0.3
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>{}[]=_~^\\"
_STOPS = b".,;:?"


def features(text: str | None) -> list[float]:
    """Surface measures of one whole text; null and empty texts measure zero throughout."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n = len(words)
    if not n:
        return [0.0] * 12
    size = len(raw)
    share = lambda chars: (size - len(raw.translate(None, chars))) / size
    distinct = len(set(words))
    symbols, upper, shouts = share(_SYMBOLS), share(_UPPER), share(b"!")
    adjacent = sum(map(eq, words, words[1:])) / n
    return [
        1.0,
        np.log1p(n) / 10,
        np.log1p(distinct) / np.log1p(n),
        min(1.0, adjacent * 10),
        min(1.0, symbols * 20),
        min(1.0, upper * 3),
        min(1.0, shouts * 20),
        min(1.0, share(_DIGITS) * 10),
        min(1.0, share(_STOPS) * 20),
        min(1.0, size / n / 20),
        min(1.0, raw.count(b"\n") / n * 5),
        float(n < 10),
    ]


@dataclass(frozen=True)
class QualityModel:
    weights: tuple[float, ...]
    threshold: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Scores in (0, 1), higher for better texts and THRESHOLD at the threshold."""
        strength = np.array([features(t) for t in texts], float).reshape(-1, len(self.weights)) @ np.array(self.weights)
        shift = np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(strength - self.threshold + shift, -30, 30)))

    def column(self, text: Column) -> Column:
        model = self

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            return pd.Series(model.score(texts.tolist()))

        return score(text)


def preference_pairs(good: np.ndarray, poor: np.ndarray, rivals: int = 10) -> np.ndarray:
    """Feature differences of good and poor rows; every row of either kind meets at least ``rivals`` of the other."""
    draw, n = np.random.default_rng(0), max(len(good), len(poor))
    if not len(good) or not len(poor):
        return np.zeros((0, good.shape[1]))
    spread = lambda rows: np.resize(draw.permutation(len(rows)), n)
    return np.concatenate([good[spread(good)] - poor[spread(poor)] for _ in range(rivals)])


def _slopes(weights: np.ndarray):
    """Sums over a partition's groups: number of pairs, gradient and curvature of the logistic loss."""
    size = len(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            for good, poor in zip(batch.column(0), batch.column(1)):
                # Rows come in any order and are sorted, so that the same ones meet in every pass.
                sides = [np.array(side.values.flatten(), float).reshape(-1, size) for side in (good, poor)]
                pairs = preference_pairs(*[side[np.lexsort(side.T)] for side in sides])
                lost = 1 / (1 + np.exp(np.clip(pairs @ weights, -30, 30)))
                total[0] += len(pairs)
                total[1 : size + 1] -= pairs.T @ lost
                total[size + 1 :] += ((pairs * (lost * (1 - lost))[:, None]).T @ pairs).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])

    return run


def fit_preferences(groups: DataFrame, size: int, ridge: float = 1e-3) -> np.ndarray:
    """Weights that rank ``good`` feature rows above ``poor`` ones of the same group, by Newton's method."""
    w = np.zeros(size)
    for _ in range(50):
        sums = np.sum([r["sums"] for r in groups.mapInArrow(_slopes(w), "sums array<double>").collect()], axis=0)
        pairs = max(1.0, sums[0])
        gradient = ridge * w + sums[1 : size + 1] / pairs
        step = np.linalg.solve(sums[size + 1 :].reshape(size, size) / pairs + ridge * np.eye(size), gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    # Sums differ in their last digits with the order of the partitions.
    return w.round(6)


def train(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    group: int = 4096,
) -> QualityModel:
    """Fit the model on all labelled documents.

    ``labels`` holds (key, label) with label 1 for good and 0 for poor
    documents; rows with other labels or null keys are ignored. Documents are
    dealt by a hash of the key into groups of about ``group``, in which good
    ones meet poor ones; a rare class is repeated so that every group has some.
    The threshold comes from the strengths of all labelled documents, counted
    in steps of a thousandth. Without documents of both classes every document
    scores above the threshold.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    known = known.select(F.col(key).alias("_key"), F.col(label).alias("_label"))
    measure = F.pandas_udf(lambda texts: pd.Series([features(t) for t in texts]), "array<double>")
    # Texts are measured before the join, which then moves a few numbers for each.
    measured = docs.select(F.col(key).alias("_doc"), measure(F.col(text)).alias("x"))
    rows = stored(measured.join(known, F.col("_doc") == F.col("_key")).select("_key", "_label", "x"), "quality-features")
    size = len(features(None))
    sizes = {r["_label"]: r["count"] for r in rows.groupBy("_label").count().collect()}
    if len(sizes) < 2:
        return QualityModel((0.0,) * size, -10.0)
    parts = -(-sum(sizes.values()) // group)
    copies = {k: min(parts, -(-20 * parts // n)) for k, n in sizes.items()}
    repeated = F.explode(F.sequence(F.lit(1), F.when(F.col("_label") == 1, copies[1]).otherwise(copies[0])))
    dealt = rows.select("_key", "_label", "x", repeated.alias("_copy"))
    groups = dealt.groupBy(F.pmod(F.xxhash64("_key", "_copy"), F.lit(parts)).alias("_group")).agg(
        *[F.collect_list(F.when(F.col("_label") == k, F.col("x"))).alias(name) for k, name in ((1, "good"), (0, "poor"))]
    )
    weights = fit_preferences(stored(groups.select("good", "poor"), "quality-groups"), size)
    strength = sum((F.col("x")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    counts = sorted(rows.groupBy(F.round(strength, 3).alias("at")).count().collect())
    below = np.searchsorted(np.cumsum([r["count"] for r in counts]), sizes[0])
    around = [r["at"] for r in counts[max(0, below - 1) : below + 2]]
    return QualityModel(tuple(map(float, weights)), float(np.mean(around)))
