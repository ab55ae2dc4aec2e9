"""Pack tokenised documents, in order, into training sequences of a fixed length.

Each task tokenises its documents into one stream and chooses where to cut it.
Cuts cost nothing between documents, a little at a sentence end and more inside
a sentence; unfilled room costs one per token. The cheapest set of cuts follows
from dynamic programming over the possible cut places: the best previous cut is
the smallest value in a sliding window one sequence long, kept in a monotone
queue, so the work is linear in the number of places.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreel.llm.tokens import word_ids

SENTENCE_CUT = 8
INNER_CUT = 64


def sentence_ends(path: str) -> np.ndarray:
    """Ids of tokens that end a sentence: words made of full stops, exclamation and question marks."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return np.array([i for t, i in vocabulary.items() if t.endswith("</w>") and t[:-4] and not t[:-4].strip(".!?")])


def choose_cuts(places: np.ndarray, penalties: np.ndarray, total: int, window: int) -> list[int]:
    """Cheapest cut positions in a stream of ``total`` tokens, each at most ``window`` after the one before.

    ``places`` are the allowed positions in ascending order, less than
    ``window`` apart, and ``penalties`` their costs. Room left in a sequence
    costs one per token, which makes every sequence cost ``window`` and every
    packed token save one; all cuts seen from one place have saved the same, so
    only sequences and penalties are compared. What follows the last cut is
    left open, for the tokens to come.
    """
    positions, costs = [0, *places.tolist()], [0, *penalties.tolist()]
    value, previous = [0] * len(positions), [0] * len(positions)
    queue, head = [0], 0
    for j in range(1, len(positions)):
        reach = positions[j] - window
        while positions[queue[head]] < reach:
            head += 1
        best = queue[head]
        previous[j] = best
        mine = value[j] = value[best] + window + costs[j]
        while len(queue) > head and value[queue[-1]] >= mine:
            queue.pop()
        queue.append(j)
    while positions[queue[head]] < total - window:
        head += 1
    cuts, j = [], queue[head]
    while j:
        cuts.append(positions[j])
        j = previous[j]
    return cuts[::-1]


def powers_of_two(total: int) -> list[int]:
    """Cuts that split ``total`` tokens into sequences whose lengths are falling powers of two."""
    cuts, at = [], 0
    while at < total:
        at += 1 << ((total - at).bit_length() - 1)
        cuts.append(at)
    return cuts


class Packer:
    """Packs the documents of one task; the open end of one batch starts the next."""

    columns = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")

    def __init__(self, tokenizer_path: str, window: int, end_id: int, first_sequence: int):
        self.words, self.window, self.sequence = word_ids(tokenizer_path), window, first_sequence
        self.end = np.array([end_id], "<u4").tobytes()
        ends = sentence_ends(tokenizer_path)
        self.ends_sentence = np.zeros(int(max(ends.max(initial=0), end_id)) + (1 << 17), bool)
        self.ends_sentence[ends] = True
        # Each open document: its key, the tokens packed before, its remaining ids, all its tokens.
        self.open: list[tuple[object, int, bytes, int]] = []

    def add(self, keys: list, texts: list[str | None]) -> dict[str, object]:
        for key, ids in zip(keys, self.words.encode(texts)):
            self.open.append((key, 0, ids + self.end, len(ids) // 4 + 1))
        return self._emit(last=False)

    def finish(self) -> dict[str, object]:
        return self._emit(last=True)

    def _emit(self, last: bool) -> dict[str, object]:
        keys, before, parts, all_tokens = zip(*self.open) if self.open else ((), (), (), ())
        raw = b"".join(parts)
        total = len(raw) // 4
        ends = np.cumsum([len(p) // 4 for p in parts], dtype=np.int64)
        if last:
            cuts = np.array(powers_of_two(total), np.int64)
        else:
            sentences = np.flatnonzero(self.ends_sentence[np.frombuffer(raw, "<u4")]) + 1
            inner = np.arange(self.window // 8, total, self.window // 8)
            costs = np.repeat([0, SENTENCE_CUT, INNER_CUT], [len(ends), len(sentences), len(inner)])
            places, first = np.unique(np.concatenate([ends, sentences, inner]), return_index=True)
            cuts = np.array(choose_cuts(places, costs[first], total, self.window), np.int64)
        packed = int(cuts[-1]) if len(cuts) else 0
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
        bounds = np.union1d(starts[starts < packed], np.concatenate([[0], cuts])) if packed else np.zeros(1, np.int64)
        at, to = bounds[:-1], bounds[1:]
        doc, sequence = np.searchsorted(ends, at, "right"), np.searchsorted(cuts, at, "right")
        view = memoryview(raw)
        out = {
            "key": [keys[d] for d in doc.tolist()],
            "start": at - starts[doc] + np.array(before, np.int64)[doc],
            "length": to - at,
            "ids_crc32": [zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(at.tolist(), to.tolist())],
            "doc_tokens": np.array(all_tokens, np.int64)[doc],
            "sequence_id": self.sequence + sequence,
            "offset": at - np.concatenate([[0], cuts])[sequence],
        }
        self.sequence += len(cuts)
        d = int(np.searchsorted(ends, packed, "right"))
        left = [*self.open[d:]]
        if left and packed > starts[d]:
            done = packed - int(starts[d])
            left[0] = (keys[d], before[d] + done, parts[d][4 * done :], all_tokens[d])
        self.open = left
        return out


def pack_documents(
    docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", window: int = 4096, end_id: int = 2,
) -> DataFrame:
    """One row per piece of a document: (key, start, length, ids_crc32, doc_tokens, sequence_id, offset).

    A document is its token ids and ``end_id``; null and empty texts are that
    end alone. A sequence holds at most ``window`` tokens of documents in the
    order they are read; the last ones of a task are cut at powers of two and
    need no padding. Documents are read in place, without a shuffle, and a task
    holds one batch of them. Other columns of ``docs`` are ignored; rows with
    repeated or null keys are packed one by one.
    """
    names = (key, *Packer.columns)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, key_type = Packer(tokenizer_path, window, end_id, TaskContext.get().partitionId() << 33), pa.null()

        def rows(found: dict[str, object]) -> pa.RecordBatch:
            arrays = [pa.array(found["key"], key_type), *(pa.array(found[c], pa.int64()) for c in Packer.columns)]
            return pa.RecordBatch.from_arrays(arrays, names)

        for batch in batches:
            key_type = batch.column(0).type
            yield rows(packer.add(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        if packer.open:
            yield rows(packer.finish())

    rows_schema = f"`{key}` {kind}, " + ", ".join(f"`{c}` long" for c in Packer.columns)
    return docs.select(F.col(key), F.col(text)).mapInArrow(run, rows_schema)
