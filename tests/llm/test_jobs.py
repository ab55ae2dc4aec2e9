"""The jobs over a folder of text tables, and the corpus pipeline, on small tables with odd rows and clashing columns."""

from __future__ import annotations

import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from parcelreel.llm import jobs

# Per job: its columns, and whether it has one row per document.
JOBS = {
    "document_shards": ("doc_id size text_crc32 shard slot grown_shard law", True),
    "document_languages": ("doc_id held_out lang_pred score", True),
    "packed_sequences": ("doc_id start length ids_crc32 doc_tokens sequence_id offset", False),
    "personal_data_spans": ("doc_id n_email n_ip n_card n_phone base_sha256 spans", True),
    "quality_scores": ("doc_id held_out score predicted", True),
    "near_duplicate_groups": ("doc_id fingerprint component_id", True),
    "benchmark_leaks": ("doc_id item_id equal_words", False),
    "licence_notices": ("doc_id line_no family probability wording", False),
    "text_likelihoods": ("doc_id held_out n_tokens n_known train_tokens base_score score", True),
    "line_verdicts": ("doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept", True),
    "token_table_documents": ("doc_id start n_tokens ids_crc32", True),
}
HELD_OUT = {"document_languages": (3, 1), "quality_scores": (5, 0), "text_likelihoods": (5, 1)}


@pytest.mark.parametrize("name", JOBS)
def test_columns_rows_and_held_out_documents(spark, odd, name):
    columns, per_document = JOBS[name]
    found = getattr(jobs, name)(spark, odd)
    assert set(columns.split()) <= set(found.columns)
    rows = found.collect()
    ids = [r["doc_id"] for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()]
    if per_document:
        assert sorted(r["doc_id"] for r in rows) == sorted(ids)
    if name in HELD_OUT:
        parts, remainder = HELD_OUT[name]
        assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % parts == remainder) for r in rows)


@pytest.mark.parametrize("clashing", [True, False])
def test_pipeline_stages_with_clashing_columns(spark, odd, tmp_path, clashing):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
        if name == "documents" and clashing:
            table = table.withColumns({c: F.lit("x") for c in ("k", "h", "_id", "_hash", "id", "hash", "score", "component_id", "text_hash", "copies")})
        elif name == "documents":
            table = table.drop("n_chars")
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for place, (name, stage) in enumerate(corpus_pipeline.STAGES, 1):
        out = str(tmp_path / f"stage-{place}")
        stage(spark, docs, str(tmp_path)).write.parquet(out)
        docs = spark.read.parquet(out)
        if place < len(corpus_pipeline.STAGES):
            assert docs.columns == columns and 0 < docs.count() <= before
            before = docs.count()
    assert docs.select("doc_id").distinct().count() == before
