"""Token ids in files: exact round trips at several widths, for whole corpora and from any position."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from parcelreel.llm import token_files
from parcelreel.workspace import fresh_folder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 31, 32])
def test_packed_ids_come_back_from_any_position(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001, dtype=np.uint64).astype("<u4")
    packed = token_files.pack(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    for first, count in ((0, 1001), (0, 0), (1, 1), (500, 300), (993, 8), (1000, 1)):
        assert (token_files.unpack(packed, width, first, count) == ids[first : first + count]).all()


@pytest.mark.parametrize("block_ids", [1, 50, 1 << 17])
def test_documents_in_key_order_with_their_exact_ids(spark, block_ids):
    texts = {9: "Last one, at the end!", 2: None, 5: "", 7: "a much longer text " * 40, 4: "SAHİBİ, 中文 été", 0: "zero"}
    rows = [(k, t, k, "x", 0) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id int, text string, start int, keys string, part int").repartition(3)
    folder = fresh_folder(spark, "token-table")
    token_files.write_token_table(docs, folder, PATH, block_ids=block_ids)
    found = token_files.map_documents(spark, folder, lambda ids: ids.tolist(), "ids array<long>").collect()
    tokenizer, at, everything = Tokenizer.from_file(PATH), 0, []
    assert len(found) == len(texts)
    for r in sorted(found, key=lambda r: r["key"]):
        ids = [*tokenizer.encode(texts[r["key"]] or "", add_special_tokens=False).ids, 1]
        assert (r["start"], r["n_tokens"], r["ids"]) == (at, len(ids), ids)
        at += len(ids)
        everything += ids
    for start, count in ((0, 3), (5, 60), (at - 2, 10), (at, 5)):
        assert token_files.read_ids(spark, folder, start, count).tolist() == everything[start : start + count]


def test_repeated_and_null_keys_and_an_empty_table(spark):
    rows = [(1, "one"), (1, "one"), (None, "none"), (None, None)]
    for docs, n in ((spark.createDataFrame(rows, "doc_id long, text string"), 4), (spark.createDataFrame([], "doc_id long, text string"), 0)):
        folder = fresh_folder(spark, "token-table")
        token_files.write_token_table(docs, folder, PATH)
        found = sorted(token_files.map_documents(spark, folder, len, "n int").collect(), key=lambda r: r["start"])
        assert len(found) == n and [r["key"] for r in found] == [None, None, 1, 1][:n]
        assert token_files.read_ids(spark, folder, 0, 100).size == sum(r["n"] for r in found)
