"""Score texts with a probabilistic suffix tree over words, beside a plain word-frequency score.

The tree predicts the next word from the longest context it keeps: none, one or
two words before it. A context keeps those next words whose frequency diverges
from what the context one word shorter predicts; all others fall back to that
shorter context, with the probability that is left. Distributions are smoothed
towards the shorter context too. Counts cover all training texts, and the tree
grows with them.

In logarithms a text's score is therefore a sum over the words, pairs and
triples it contains: each one in the tree has a fixed gain. The gains of the
most frequent ones are sent to every task; the others are joined.

A word is a 64-bit hash. In a pair or triple a word and a context are 32-bit
hashes, side by side in one number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelreel.llm.common import stored

#: Begins and ends a text; white space never occurs in a word.
END = b"\n"
#: Pairs and triples seen less often are left to the shorter context.
LEAST_SEEN = 3
#: Pairs seen at least this often may be contexts.
LEAST_CONTEXT = 8
#: What makes up this share of all tokens is sent to every task: at most 2.5 million words, pairs and triples each.
HEAD_SHARE = 4e-7
FILTER_BITS = 27
_BLOCK_BITS = 15
_LOW = (1 << 32) - 1
_CHUNK = 1 << 21


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def hashes_of(words: list[bytes]) -> np.ndarray:
    """Hashes of a text's words and of its end."""
    return np.fromiter(map(xxhash.xxh64_intdigest, [*words, END]), np.uint64)


def folded(code: np.ndarray) -> np.ndarray:
    """A 32-bit hash of a 64-bit code; ``folded_column`` gives the same."""
    low = code & _LOW
    return (code >> 32) ^ ((low << 9 | low >> 23) & _LOW)


def folded_column(code: Column) -> Column:
    low = code.bitwiseAND(_LOW)
    turned = F.shiftleft(low, 9).bitwiseOR(F.shiftright(low, 23)).bitwiseAND(_LOW)
    return F.shiftrightunsigned(code, 32).bitwiseXOR(turned)


def pairs_of(words: np.ndarray) -> np.ndarray:
    """Every word of a text after the one before it; the first follows an end."""
    short = np.concatenate([words[-1:], words]) >> 32
    return short[:-1] << 32 | short[1:]


def triples_of(words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Every word but the first after the pair before it."""
    return folded(pairs[:-1]) << 32 | words[1:] >> 32


def filter_of(codes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that marks two places for every ``code``; by chance some others find both marked too."""
    code = F.col("code")
    swapped = F.shiftleft(code, 32).bitwiseOR(F.shiftrightunsigned(code, 32))
    places = F.array(*(F.shiftright(folded_column(c), 32 - FILTER_BITS) for c in (code, swapped)))
    blocks = codes.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", _BLOCK_BITS).alias("block")).agg(
        F.bitmap_construct_agg(F.col("place").bitwiseAND((1 << _BLOCK_BITS) - 1)).alias("bits")
    )
    bitmap = np.zeros((1 << (FILTER_BITS - _BLOCK_BITS), 1 << (_BLOCK_BITS - 3)), np.uint8)
    for row in blocks.toLocalIterator():
        bitmap[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def in_filter(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Positions of the codes that the bitmap may hold."""
    maybe = np.arange(len(codes))
    for half in (0, 32):
        own = codes[maybe]
        place = folded(own << half | own >> half) >> (32 - FILTER_BITS)
        maybe = maybe[(bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1).view(bool)]
    return maybe


def count_codes(texts: DataFrame, codes_of: Callable[[np.ndarray], tuple[np.ndarray, ...]]) -> DataFrame:
    """(kind, code, n): how often each code occurs, where ``kind`` is its array's place in what ``codes_of`` returns."""

    def summed(waiting: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        for kind, parts in enumerate(zip(*waiting)):
            codes, n = np.unique(np.concatenate(parts), return_counts=True)
            for i in range(0, len(codes), 100_000):
                part = codes[i : i + 100_000].view(np.int64)
                columns = [pa.array(np.full(len(part), kind, np.int32)), pa.array(part), pa.array(n[i : i + 100_000], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["kind", "code", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                waiting.append(codes_of(hashes_of(words_of(text.as_py()))))
                size += len(waiting[-1][0])
                if size >= _CHUNK:
                    yield from summed(waiting)
                    waiting, size = [], 0
        yield from summed(waiting)

    return texts.mapInArrow(run, "kind int, code long, n long").groupBy("kind", "code").agg(F.sum("n").alias("n"))


def diverging(grams: DataFrame, smoothing: float, divergence: float) -> tuple[DataFrame, DataFrame]:
    """The next words that contexts keep, and (context, back): the log10 factor of all other next words.

    ``grams`` holds (code, context, n, of_context, parent): a next word's count,
    its context's count and its probability after the shorter context.
    """
    own = (F.col("n") + smoothing * F.col("parent")) / (F.col("of_context") + smoothing)
    kept = stored(
        grams.select("code", "context", "n", "parent", own.alias("own"))
        .where(F.col("n") * F.abs(F.ln(F.col("own") / F.col("parent"))) >= divergence), "kept-contexts",
    )
    left = lambda share: F.greatest(1 - F.sum(share), F.lit(1e-9))
    backs = kept.groupBy("context").agg(F.log10(left("own") / left("parent")).alias("back"))
    gain = F.log10(F.col("own") / F.col("parent")) - F.col("back")
    return kept.join(backs, "context").select("code", "n", "own", gain.alias("gain")), backs


def grow_tree(texts: DataFrame, counts: DataFrame, total: float, smoothing: float, divergence: float) -> DataFrame:
    """(code, is_word, n, gain) of all words, and of the pairs and triples in the tree.

    ``counts`` holds the words (kind 0) and pairs (kind 1) of the training
    ``texts``; ``total`` turns a word's count plus a half into its probability.
    """
    words = counts.where("kind = 0").select("code", "n", F.shiftrightunsigned("code", 32).alias("context"))
    pairs = counts.where("kind = 1").select("code", "n")
    context, word = F.shiftrightunsigned("code", 32).alias("context"), F.col("code").bitwiseAND(_LOW).alias("word")
    # A word is seen at least as often as any pair that holds it.
    usual = words.where(F.col("n") >= LEAST_SEEN)
    short = usual.groupBy("context").agg(F.sum("n").alias("of_context"))
    alone = short.select(F.col("context").alias("word"), ((F.col("of_context") + 0.5) / total).alias("alone"))
    after_one, backs = diverging(
        pairs.select("code", "n", context, word).join(short, "context").join(alone, "word").withColumnRenamed("alone", "parent"),
        smoothing, divergence,
    )

    frequent = pairs.where(F.col("n") >= LEAST_CONTEXT)
    bitmap = texts.sparkSession.sparkContext.broadcast(filter_of(frequent))

    def after_frequent(hashes: np.ndarray) -> tuple[np.ndarray]:
        found = pairs_of(hashes)
        return (triples_of(hashes, found)[in_filter(bitmap.value, found[:-1])],)

    triples = count_codes(texts, after_frequent).where(F.col("n") >= LEAST_SEEN)
    contexts = (
        frequent.groupBy(folded_column(F.col("code")).alias("context")).agg(F.max(F.struct("n", "code")).alias("pair"))
        .select("context", F.col("pair.n").alias("of_context"), F.col("pair.code").alias("pair"))
    )
    shorter = F.col("pair").bitwiseAND(_LOW)
    parent = F.coalesce("own", F.col("alone") * F.pow(F.lit(10.0), F.coalesce("back", F.lit(0.0))))
    after_two, pair_backs = diverging(
        triples.select("code", "n", context, word).join(contexts, "context")
        .withColumns({"last": shorter, "suffix": F.shiftleft(shorter, 32).bitwiseOR(F.col("word"))})
        .join(after_one.select(F.col("code").alias("suffix"), "own"), "suffix", "left")
        .join(backs.withColumnRenamed("context", "last"), "last", "left")
        .join(alone, "word").withColumn("parent", parent),
        smoothing, divergence,
    )
    of_pairs = pair_backs.join(contexts, "context").select(F.col("pair").alias("code"), F.col("of_context").alias("n"), F.col("back").alias("gain"))
    grams = (
        after_one.drop("own").unionByName(after_two.drop("own")).unionByName(of_pairs)
        .groupBy("code").agg(F.max("n").alias("n"), F.sum("gain").alias("gain"))
    )
    is_word, no_gain = F.lit(True).alias("is_word"), F.lit(0.0)
    return (
        usual.join(backs, "context", "left").select("code", is_word, "n", F.coalesce("back", no_gain).alias("gain"))
        .unionByName(words.where(F.col("n") < LEAST_SEEN).select("code", is_word, "n", no_gain.alias("gain")))
        .unionByName(grams.withColumn("is_word", F.lit(False)))
    )


def _score(sent, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bitmap, codes, seen, gains = sent.value
    logs = np.log10(seen + 0.5)
    for batch in batches:
        rows = []
        for text in batch.column(1):
            words = hashes_of(words_of(text.as_py()))
            pairs = pairs_of(words)
            every = np.concatenate([words, pairs, triples_of(words, pairs)])
            maybe = in_filter(bitmap, every)
            every = every[maybe].view(np.int64)
            at = np.searchsorted(codes, every)
            at[at == len(codes)] = 0
            known = codes[at] == every if len(codes) else np.zeros(len(every), bool)
            plain = at[known & (maybe < len(words))]
            rows.append((len(words), len(plain), logs[plain].sum(), gains[at[known]].sum(), every[~known]))
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *map(pa.array, columns, kinds)], ["key", "n_tokens", "n_head", "head_logs", "head_gain", "rest"]
        )


def score_texts(
    docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text",
    smoothing: float = 20.0, divergence: float = 4.0,
) -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) of every text of ``docs``, learned from ``training``.

    Tokens are the lower-cased words and one end per text. ``base_score`` sums
    log10((c + 0.5) / (N + 0.5 (V + 1))) over them, with the token's count c
    among the N training tokens and V distinct ones; ``n_known`` tokens have
    been seen in training. ``score`` is the tree's log10 probability of the
    text; its shortest context is that word-frequency model. A context keeps a
    next word when its count times the change in log probability is at least
    ``divergence`` nats. Null texts count as empty. Without training texts
    nothing is known and both scores are zero. Other columns are ignored.
    """
    texts = training.select(text)
    counts = stored(
        count_codes(texts, lambda words: (words, pairs_of(words))).where((F.col("kind") == 0) | (F.col("n") >= LEAST_SEEN)),
        "corpus-counts",
    )
    size = counts.where("kind = 0").agg(F.sum("n"), F.count("*")).first()
    tokens = size[0] or 0
    total = tokens + 0.5 * (size[1] + 1)
    tree = stored(grow_tree(texts, counts, total, smoothing, divergence), "suffix-tree")
    head = tree.where(F.col("n") >= HEAD_SHARE * tokens).select("code", "n", "gain").toArrow().sort_by("code")
    sent = docs.sparkSession.sparkContext.broadcast((filter_of(tree), *(head[c].to_numpy() for c in ("code", "n", "gain"))))

    kind = docs.schema[key].dataType.simpleString()
    scored = stored(
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .mapInArrow(partial(_score, sent), f"key {kind}, n_tokens long, n_head long, head_logs double, head_gain double, rest array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "head-scores",
    )
    # What is not in the head: one row per text and code, joined with the tree.
    rare = (
        scored.select("row", F.explode("rest").alias("code"))
        .join(tree.where(F.col("n") < HEAD_SHARE * tokens), "code").groupBy("row")
        .agg(
            F.count_if("is_word").alias("n_rare"), F.sum("gain").alias("rare_gain"),
            F.sum(F.when(F.col("is_word"), F.log10(F.col("n") + 0.5)).otherwise(0.0)).alias("rare_logs"),
        )
    )
    joined = scored.join(rare, "row", "left").na.fill(0, ["n_rare", "rare_gain", "rare_logs"])
    known = F.col("n_head") + F.col("n_rare")
    base = (
        F.col("head_logs") + F.col("rare_logs") + (F.col("n_tokens") - known) * F.log10(F.lit(0.5))
        - F.col("n_tokens") * F.log10(F.lit(total))
    )
    return joined.select(
        F.col("key").alias(key), "n_tokens", known.alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), (base + F.col("head_gain") + F.col("rare_gain")).alias("score"),
    )
