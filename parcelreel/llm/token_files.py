"""Token ids of a corpus in files, each id in as few bits as the vocabulary needs.

A token table is a folder with two Parquet tables. ``blocks`` holds the ids of
all documents in key order: a block has whole documents, their keys, where each
ends, and the packed ids. ``index`` has one row per written part with the
number of ids before it, so that a position in the corpus leads to its part and
from there to its block. Blocks are unpacked by numpy, whole or from any id on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreel.llm.tokens import word_ids


def pack(ids: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bits of each id, one after another, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes()


def unpack(packed: bytes, width: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from the one at ``first`` on; nothing before them is read."""
    if width in (8, 16, 32):
        return np.frombuffer(packed, f"<u{width // 8}", count, first * width // 8).astype("<u4")
    at = np.arange(first, first + count, dtype=np.int64) * width
    # An id of up to 32 bits lies within five bytes.
    raw = np.frombuffer(packed[first * width // 8 : (first + count) * width // 8 + 1] + bytes(5), np.uint8)
    byte = (at >> 3) - first * width // 8
    value = sum(raw[byte + k].astype(np.uint64) << np.uint64(8 * k) for k in range(5))
    return (value >> (at & 7).astype(np.uint64) & np.uint64((1 << width) - 1)).astype("<u4")


def write_token_table(
    docs: DataFrame, folder: str, tokenizer_path: str, key: str = "doc_id", text: str = "text", end_id: int = 1,
    block_ids: int = 1 << 17,
) -> None:
    """Write the token ids of every text, each followed by ``end_id``, in ascending order of ``key``.

    ``folder`` must not exist yet. Null and empty texts are their end alone;
    rows with a null key come first, and rows that share a key follow each
    other. Other columns are ignored. A block is closed once it has
    ``block_ids`` ids, and a task holds one block and one batch of texts. An
    empty table gives an empty token table.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()
    width = max((max(word_ids(tokenizer_path).size - 1, end_id)).bit_length(), 1)
    end = np.array([end_id], "<u4").tobytes()
    names = ["part", "start", "n_ids", "width", "keys", "ends", "packed"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, start = word_ids(tokenizer_path), TaskContext.get().partitionId(), 0
        keys, ids, size, key_type = [], [], 0, pa.null()

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)
            row = [part, start, size, width, keys, ends, pack(np.frombuffer(b"".join(ids), "<u4"), width)]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(key_type), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            key_type = batch.column(0).type
            for k, found in zip(batch.column(0).to_pylist(), words.encode(batch.column(1).to_pylist())):
                keys.append(k)
                ids.append(found + end)
                size += len(found) // 4 + 1
                if size >= block_ids:
                    yield block()
                    keys, ids, start, size = [], [], start + size, 0
        if keys:
            yield block()

    schema = f"part int, start long, n_ids long, width int, keys array<{kind}>, ends array<bigint>, packed binary"
    in_order = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    in_order.mapInArrow(blocks, schema).write.option("compression", "none").parquet(f"{folder}/blocks")

    sizes = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum("n_ids").alias("n_ids")).collect()
    before, rows = 0, []
    for part, n_ids in sorted(map(tuple, sizes)):
        rows.append((part, before, n_ids))
        before += n_ids
    spark.createDataFrame(rows, "part int, ids_before long, part_ids long").coalesce(1).write.parquet(f"{folder}/index")


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    """All blocks, with ``start`` counted from the first id of the corpus."""
    index = F.broadcast(spark.read.parquet(f"{folder}/index"))
    blocks = spark.read.parquet(f"{folder}/blocks").join(index, "part")
    return blocks.withColumn("start", F.col("ids_before") + F.col("start"))


def map_documents(spark: SparkSession, folder: str, work: Callable[[np.ndarray], object], result: str) -> DataFrame:
    """Read a token table: (key, start, n_tokens) of every document, and ``work`` of its ids as a column ``result``.

    ``start`` is the number of ids of all documents before it. ``result`` is a
    name and a type, such as ``"ids array<int>"``.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    blocks = _blocks(spark, folder).select("start", "width", "keys", "ends", "packed")
    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    schema = f"key {kind}, start long, n_tokens long, {result}"
    out_schema = to_arrow_schema(StructType.fromDDL(schema))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, width, keys, ends, packed = (column[i].as_py() for column in batch.columns)
                ids, bounds = unpack(packed, width, 0, ends[-1]), [0, *ends]
                columns = [
                    keys, [start + a for a in bounds[:-1]], np.diff(bounds),
                    [work(ids[a:b]) for a, b in zip(bounds, ends)],
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, out_schema)], schema=out_schema)

    return blocks.mapInArrow(documents, schema)


def read_ids(spark: SparkSession, folder: str, start: int, count: int) -> np.ndarray:
    """The ids at positions ``start`` to ``start + count - 1`` of the corpus; fewer at its end.

    Only the blocks that hold them are fetched, and only these ids unpacked.
    """
    held = _blocks(spark, folder).where((F.col("start") < start + count) & (F.col("start") + F.col("n_ids") > start))
    parts = []
    for r in held.select("start", "n_ids", "width", "packed").orderBy("start").toLocalIterator():
        first = max(start - r["start"], 0)
        parts.append(unpack(r["packed"], r["width"], first, min(start + count - r["start"], r["n_ids"]) - first))
    return np.concatenate(parts) if parts else np.zeros(0, "<u4")
