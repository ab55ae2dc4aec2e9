"""Quality rules of single documents, and removal of lines that a host repeats across documents.

One pass over the texts measures every document and hashes its normalised
lines. Lines are then counted per host over distinct documents; lines above the
limit are removed, and documents left with too little text are rejected.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreel.llm.common import by_batch, stored

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "text_hash long, lines array<struct<line: long, words: int>>"
)


def words_in_repeated_windows(words: list[bytes], size: int = 5) -> int:
    """How many words lie in a window of ``size`` words that occurs twice or more."""
    if len(words) <= size:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], np.uint64)
    if len(seen) == len(words):
        return 0
    n = len(ids) - size + 1
    windows = np.zeros(n, np.uint64)
    for k in range(size):
        windows = (windows ^ (windows >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + n] + np.uint64(1)
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    at = np.flatnonzero(np.isin(windows, repeated))
    edge = np.zeros(len(ids) + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + size, -1)
    return int(np.count_nonzero(np.cumsum(edge)))


def measure(text: str | None) -> tuple:
    """The measures of one text; a null text has no words and no lines."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    lines: dict[int, int] = {}
    seen: set[bytes] = set()
    again = 0
    for line in raw.split(b"\n"):
        parts = line.split()
        if parts:
            again += line in seen
            seen.add(line)
            normal = b" ".join(parts).lower().translate(_DIGITS_TO_ZERO)
            key = xxhash.xxh64_intdigest(normal) - (1 << 63)
            lines[key] = lines.get(key, 0) + len(parts)
    return (
        len(words),
        len(text or "") - (len(raw) - len(raw.translate(None, SPACE))),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        again,
        words_in_repeated_windows(words),
        xxhash.xxh64_intdigest(raw) - (1 << 63),
        [{"line": k, "words": n} for k, n in lines.items()],
    )


def _measure_batch(columns: dict[str, list]) -> dict[str, object]:
    names = [part.split()[0] for part in MEASURES.split(", ") if not part.startswith("words")]
    measured = list(zip(*map(measure, columns["text"]))) or [()] * len(names)
    return {"id": columns["id"], "host": columns["host"], **dict(zip(names, measured))}


def judge_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
    least_documents: int = 20, least_left: float = 0.3,
) -> DataFrame:
    """Measures and verdict of every document.

    A line is removed when it occurs in more than ``least_documents`` documents
    of one host, however large the host is; exact copies of a text count as one
    document. A document is rejected when less than ``least_left``
    of its words remain, or when it fails the base rules: fewer than 10 words,
    or more than a fifth of its words in repeated five-word windows.

    Null texts have no words and fail; a null host is a host of its own; rows
    with repeated or null keys are judged one by one. Other columns of ``docs``
    are ignored.
    """
    id_type = docs.schema[key].dataType.simpleString()
    host_type = docs.schema[host].dataType.simpleString()
    texts = docs.select(F.col(key).alias("id"), F.col(host).alias("host"), F.col(text).alias("text"))
    # Row numbers are fixed by writing them down once.
    measured = stored(
        by_batch(texts, _measure_batch, f"id {id_type}, host {host_type}, {MEASURES}")
        .withColumn("row", F.monotonically_increasing_id()),
        "document-lines",
    )
    distinct = measured.groupBy("host", "text_hash").agg(F.min("row").alias("row"))
    common = (
        measured.join(distinct.select("row"), "row", "left_semi")
        .select("host", F.explode("lines.line").alias("line"))
        .groupBy("host", "line").agg(F.count("*").alias("_in"))
        .where(F.col("_in") > least_documents)
        .select(F.col("host").alias("_host"), F.col("line").alias("_line"))
    )
    removed = (
        measured.select("row", "host", F.explode("lines").alias("l"))
        .join(common, (F.col("l.line") == F.col("_line")) & F.col("host").eqNullSafe(F.col("_host")))
        .groupBy("row").agg(F.sum("l.words").alias("removed_words"))
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    left = F.col("n_words") - F.col("removed_words")
    return (
        measured.drop("lines", "text_hash").join(removed, "row", "left")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)).cast("long"))
        .select(
            F.col("id").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            failed.alias("base_failed"), (~failed & (left >= F.lit(least_left) * F.col("n_words"))).alias("kept"),
            "removed_words",
        )
    )
