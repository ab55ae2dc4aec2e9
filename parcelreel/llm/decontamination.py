"""Find documents that contain passages of a benchmark, tolerating replaced words.

A spaced seed is a mask over a few neighbouring words that ignores some of
them. Both sides hash the words each mask keeps, at every position; equal
hashes are joined, and around each hit the two word sequences are compared.
Since the masks ignore different positions, a replaced word hides a passage
from some seeds only; together they hit every passage that counts as shared.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelreel.llm.common import by_batch, stored

#: Masks over 12 words; a 1 keeps the word, a 0 ignores it. Wherever the replaced words stand, one of the masks fits
#: between them in 13 words with one replaced, 14 with two, 15 with three, 20 with four and 25 with five. Any longer
#: passage with four in five words equal has such a part.
MASKS = (
    "100001101111", "110111100001", "111110010001", "111000101101", "001101010111", "111010100011", "110010011110",
)
SPAN = 12
#: An odd factor for each place in a mask, so that the order of words counts.
_FACTORS = np.array([xxhash.xxh64_intdigest(f"place {k}") | 1 for k in range(SPAN)], np.uint64)
#: Items shorter than the masks are sought whole, down to this many words.
SHORTEST = 5
#: Words compared on either side of the seeds found.
MARGIN = 64
FILTER_BITS = 22
_WORD = re.compile(r"\w+")

HIT = "array<struct<seed: long, at: int>>"


def text_hash(text: Column) -> Column:
    """Tells apart documents whose keys are equal or missing."""
    return F.xxhash64(text)


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the lower-cased words of a text, without punctuation."""
    return np.array([xxhash.xxh64_intdigest(w) for w in _WORD.findall((text or "").lower())], np.uint64)


def seeds(words: np.ndarray, masks: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Seed hashes of every mask at every position, and those positions."""
    found, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    scaled = words * _FACTORS[:, None]
    for mask in masks:
        n = len(words) - len(mask) + 1
        if n > 0:
            total = np.full(n, xxhash.xxh64_intdigest(mask), np.uint64)
            for at, kept in enumerate(mask):
                if kept == "1":
                    total += scaled[at, at : at + n]
            found.append(total ^ (total >> np.uint64(29)))
            places.append(np.arange(n))
    return np.concatenate(found), np.concatenate(places)


def masks_of_item(words: int) -> tuple[str, ...]:
    return MASKS if words >= SPAN else ("1" * words,) if words >= SHORTEST else ()


def best_overlap(ours: np.ndarray, theirs: np.ndarray, shift: int) -> int:
    """Most equal words in a stretch of ``ours[i + shift]`` against ``theirs[i]`` with four in five equal."""
    first, end = max(0, -shift), min(len(theirs), len(ours) - shift)
    same = ours[first + shift : end + shift] == theirs[first:end]
    gain = np.concatenate([[0], np.cumsum(np.where(same, 1, -4))])
    equal = np.concatenate([[0], np.cumsum(same)])
    # A stretch qualifies when its gain is not negative; the earliest such start has the most equal words for its end.
    start = np.searchsorted(-np.minimum.accumulate(gain), -gain)
    return int((equal - equal[start]).max())


def _signed(values: np.ndarray) -> list[int]:
    return values.view(np.int64).tolist()


def _item_batch(columns: dict[str, list]) -> dict[str, object]:
    words = [word_hashes(t) for t in columns["text"]]
    hits = [seeds(w, masks_of_item(len(w))) for w in words]
    return {
        "item": columns["item"], "item_words": [_signed(w) for w in words],
        "hits": [[{"seed": s, "at": a} for s, a in zip(_signed(h), p.tolist())] for h, p in hits],
    }


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", least_words: int = 12,
) -> DataFrame:
    """(key, text_hash, item, equal_words, item_words) for each document and benchmark item that share a passage.

    A shared passage has at least ``least_words`` equal words, four in five of
    its words equal, in the same order; an item with fewer words must occur
    whole, and items under five words are ignored, as chance alone repeats them.
    Null and empty texts share nothing. ``text_hash`` tells apart documents
    with the same or no key. Other columns are ignored.
    """
    item_type, key_type = benchmark.schema[item].dataType.simpleString(), docs.schema[key].dataType.simpleString()
    items = stored(
        by_batch(
            benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")), _item_batch,
            f"item {item_type}, item_words array<long>, hits {HIT}",
        ).withColumn("item_row", F.monotonically_increasing_id()),
        "benchmark-seeds",
    )
    # At most twice 2^FILTER_BITS values and a few lengths, however large the benchmark is.
    low = (1 << FILTER_BITS) - 1
    parts = F.array(
        F.col("seed").bitwiseAND(low), F.shiftrightunsigned("seed", FILTER_BITS).bitwiseAND(low) + F.lit(low + 1)
    )
    wanted = items.select(F.explode("hits.seed").alias("seed")).select(F.explode(parts).alias("bit"))
    bits = np.zeros(2 * (low + 1), bool)
    bits[wanted.distinct().toArrow()["bit"].to_numpy()] = True
    lengths = items.select(F.size("item_words").alias("n")).where(F.col("n").between(SHORTEST, SPAN - 1)).distinct()
    masks = MASKS + tuple("1" * r["n"] for r in lengths.collect())
    filtered = docs.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def regions(columns: dict[str, list]) -> dict[str, object]:
        maybe = np.unpackbits(filtered.value).view(bool)
        out: dict[str, list] = {c: [] for c in ("key", "text_hash", "words", "hits")}
        for k, own_hash, body in zip(columns["key"], columns["text_hash"], columns["text"]):
            words = word_hashes(body)
            found, places = seeds(words, masks)
            hit = maybe[found & np.uint64(low)]
            hit &= maybe[((found >> np.uint64(FILTER_BITS)) & np.uint64(low)) + np.uint64(low + 1)]
            if not hit.any():
                continue
            order = np.argsort(places[hit], kind="stable")
            found, places = found[hit][order], places[hit][order]
            for part in np.split(np.arange(len(places)), np.flatnonzero(np.diff(places) > 2 * MARGIN) + 1):
                start = max(0, int(places[part[0]]) - MARGIN)
                out["key"].append(k)
                out["text_hash"].append(own_hash)
                out["words"].append(_signed(words[start : int(places[part[-1]]) + SPAN + MARGIN]))
                at = (places[part] - start).tolist()
                out["hits"].append([{"seed": s, "at": a} for s, a in zip(_signed(found[part]), at)])
        return out

    near = stored(
        by_batch(
            docs.select(F.col(key).alias("key"), text_hash(F.col(text)).alias("text_hash"), F.col(text).alias("text")),
            regions,
            f"key {key_type}, text_hash long, words array<long>, hits {HIT}",
        ).withColumn("region", F.monotonically_increasing_id()),
        "benchmark-hits",
    )
    ours = near.select("region", F.explode("hits").alias("h")).select("region", "h.seed", F.col("h.at").alias("at"))
    theirs = items.select("item_row", F.explode("hits").alias("h")).select("item_row", "h.seed", F.col("h.at").alias("its"))
    lined_up = ours.join(theirs, "seed").select("region", "item_row", (F.col("at") - F.col("its")).alias("shift")).distinct()

    def compare(columns: dict[str, list]) -> dict[str, object]:
        rows = zip(columns["words"], columns["item_words"], columns["shift"])
        equal = [best_overlap(np.array(a), np.array(b), s) for a, b, s in rows]
        return {**{c: columns[c] for c in ("key", "text_hash", "item")}, "equal_words": equal,
                "item_words": [len(b) for b in columns["item_words"]]}

    compared = by_batch(
        lined_up.join(near.drop("hits"), "region").join(items.drop("hits"), "item_row")
        .select("key", "text_hash", "words", "item", "item_words", "shift"),
        compare, f"key {key_type}, text_hash long, item {item_type}, equal_words long, item_words long",
    )
    return (
        compared.where(F.col("equal_words") >= F.least(F.lit(least_words), F.col("item_words")))
        .groupBy(F.col("key").alias(key), "text_hash", F.col("item").alias(item))
        .agg(F.max("equal_words").alias("equal_words"), F.max("item_words").alias("item_words"))
    )
