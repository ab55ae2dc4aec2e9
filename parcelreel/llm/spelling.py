"""Spelling variants: which words of a corpus are one edit away from a far more frequent one.

Two words are one insertion, deletion or replacement apart exactly if their
common prefix and common suffix together reach the longer word's length minus
one. Words are laid out as padded matrices of code points, aligned left for
prefixes and right for suffixes, and blocks of rows are compared at once.

To keep blocks apart that cannot match, the shorter word of a pair is divided
into stretches. An edit lies in one of them, so both words agree outside it:
words meet only where all but one stretch is equal. Stretches are single
letters in words of up to 64, which bounds every such group by the alphabet.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelreel.llm.common import stored

STRETCHES = 64
_CELLS = 1 << 21


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 7) -> DataFrame:
    """(word, n): how often each run of at least ``least_length`` letters A-Z, a-z or U+00C0 to U+00FF occurs.

    Only A to Z are lower-cased. A task counts its own words and hands them on
    whenever it holds half a million different ones.
    """
    runs = re.compile(rb"[a-z\xc0-\xff]{%d,}" % least_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in found]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for one in batch.column(0).to_pylist():
                # In Latin-1 every letter that counts is one byte, and all other characters become question marks.
                found.update(runs.findall((one or "").encode("latin-1", "replace").lower()))
                if len(found) > 500_000:
                    yield rows()
                    found.clear()
        yield rows()

    counted = docs.select(F.col(text)).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _stretch_start(i: Column, length: Column) -> Column:
    return F.floor(i * length / F.least(length, F.lit(STRETCHES))).cast("int")


def _meeting_places(words: DataFrame, least_length: int) -> DataFrame:
    """Each word once per stretch, as the shorter and as the longer word of a pair, keyed by all that lies outside it."""
    length = F.length("word")
    stretches = lambda shorter: F.transform(
        F.sequence(F.lit(0), F.least(shorter, F.lit(STRETCHES)) - 1), lambda i: F.struct(shorter.alias("shorter"), i.alias("stretch"))
    )
    as_longer = F.when(length > least_length, stretches(length - 1)).otherwise(F.array().cast("array<struct<shorter:int,stretch:int>>"))
    rows = words.select("word", "n", F.explode(F.concat(stretches(length), as_longer)).alias("p")).select("word", "n", "p.*")
    shorter, stretch = F.col("shorter"), F.col("stretch")
    before = F.substring("word", F.lit(1), _stretch_start(stretch, shorter))
    after = F.substring("word", _stretch_start(stretch + 1, shorter) + F.length("word") - shorter + 1, F.length("word"))
    return rows.select(F.xxhash64(shorter, stretch, before, after).alias("place"), "shorter", "stretch", "word", "n")


def _pairs(group: np.ndarray, shorter: np.ndarray, stretch: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words one edit apart in a block of whole groups, each pair once, in the stretch where the words part."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    width = int(lengths.max())
    left = np.array(words, f"<U{width}").view("<u4").reshape(len(words), width)
    columns = np.arange(width) - (width - lengths[:, None])
    # Aligned right and read from the end, so that a common suffix is a common beginning.
    right = np.where(columns >= 0, np.take_along_axis(left, np.maximum(columns, 0), 1), 0)[:, ::-1]
    pieces = np.minimum(shorter, STRETCHES)
    low, high = stretch * shorter // pieces, (stretch + 1) * shorter // pieces + (stretch + 1 == pieces)
    found = []
    a = np.arange(len(words))
    for apart in range(1, len(words)):
        a = a[a < len(words) - apart]
        a = a[group[a] == group[a + apart]]
        if not len(a):
            break
        b = a + apart
        prefix = np.argmin(left[a] == left[b], axis=1)
        suffix = np.argmin(right[a] == right[b], axis=1)
        near = prefix + suffix >= np.maximum(lengths[a], lengths[b]) - 1
        near &= (np.minimum(lengths[a], lengths[b]) == shorter[a]) & (prefix >= low[a]) & (prefix < high[a])
        found.append((a[near], b[near]))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (a[:0], a[:0])


def near_words(words: DataFrame, least_length: int = 7) -> DataFrame:
    """(word, near, near_n) for all pairs of different words that are one edit apart, in both directions.

    ``words`` has a row (word, n) for each word of at least ``least_length`` letters.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(t: pa.Table) -> pa.RecordBatch:
            group, shorter, stretch, n = (t[c].to_numpy().astype(np.int64) for c in ("place", "shorter", "stretch", "n"))
            names = t["word"].to_pylist()
            a, b = _pairs(group, shorter, stretch, names)
            a, b = np.concatenate([a, b]), np.concatenate([b, a])
            columns = [pa.array([names[i] for i in side.tolist()], pa.string()) for side in (a, b)]
            return pa.RecordBatch.from_arrays([*columns, pa.array(n[b])], ["word", "near", "near_n"])

        open_rows = None
        for batch in batches:
            held = pa.Table.from_batches([batch])
            open_rows = held if open_rows is None else pa.concat_tables([open_rows, held])
            while True:
                group = open_rows["place"].to_numpy()
                ends = np.flatnonzero(np.diff(group)) + 1  # the last group may go on in the next batch
                if not len(ends):
                    break
                # Rows come by length, so the last row of a block sets its width; a block has one group at least.
                cells = ends * (open_rows["shorter"].to_numpy()[ends - 1] + 1)
                end = int(ends[max(np.searchsorted(cells, _CELLS) - 1, 0)])
                yield rows(open_rows.slice(0, end))
                open_rows = open_rows.slice(end)
        if open_rows is not None and open_rows.num_rows:
            yield rows(open_rows)

    places = _meeting_places(words, least_length).repartition("place").sortWithinPartitions("shorter", "place")
    return places.mapInArrow(compare, "word string, near string, near_n long")


def group_variants(
    docs: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2, times: int = 10,
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word with enough letters and occurrences.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of
    them (of equally frequent ones the first in code-point order) if it occurs
    at least ``times`` times as often as the word, and ``form_n`` its count.
    ``root`` is reached by following forms to the last one; a word without a
    form is its own root. Null and empty texts have no words, and other columns
    are ignored. Without words there are no rows.
    """
    words = stored(word_counts(docs, text, least_length).where(F.col("n") >= least_count), "words")
    best = near_words(words, least_length).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    )
    form_n = -F.col("best.minus_n")
    has_form = form_n >= times * F.col("n")
    judged = stored(words.join(best, "word", "left").select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(has_form, form_n).alias("form_n"),
    ), "word-forms")
    links = judged.where(F.col("form").isNotNull()).select(F.col("word").alias("root"), F.col("form").alias("next"))
    found = judged.withColumn("root", F.coalesce("form", "word"))
    # Each form occurs ``times`` times as often as the one before, which bounds the steps to the last.
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(int(math.log(most / least_count, times) + 1e-9) - 1 if most > least_count else 0):
        found = found.join(links, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next")
    return found.select("word", "form", "root", "n", "n_near", "form_n")
