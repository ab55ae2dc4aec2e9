"""Jobs over a folder of text tables, each ``job(spark, tables_dir) -> DataFrame`` with production parameters."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreel.llm import (
    decontamination,
    language,
    licences,
    line_rules,
    near_duplicates,
    packing,
    personal_data,
    quality,
    sharding,
    suffix_tree,
    token_files,
)
from parcelreel.llm.common import read_table
from parcelreel.workspace import fresh_folder

SHARDS = 40


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names; every executor must have it."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among 40, its slot there, and its shard once a forty-first is added."""
    tree = sharding.even_tree(SHARDS)
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"), tree, sharding.with_new_region(tree))
    return placed.withColumn("law", F.lit("key"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())


def line_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it survives the removal of repeated lines."""
    return line_rules.judge_documents(read_table(spark, tables_dir, "documents"))


def held_out(parts: int, remainder: int) -> Column:
    """Documents kept from learning: those whose id has this remainder under crc32."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from four fifths of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.train(docs, read_table(spark, tables_dir, "labels").where(~held_out(5, 0)))
    scored = docs.select("doc_id", F.coalesce(held_out(5, 0), F.lit(False)).alias("held_out"), model.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group, named by its smallest document id."""
    return near_duplicates.group_near_duplicates(read_table(spark, tables_dir, "documents")).drop("text_hash")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a passage of a benchmark item, with the item."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return decontamination.find_leaks(docs, items).drop("text_hash")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the documents with a known one."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.train(docs.where(~held_out(3, 1)))
    rows = docs.select("doc_id", F.coalesce(held_out(3, 1), F.lit(False)).alias("held_out"), "text")
    return language.identify(rows, model).drop("text")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return personal_data.find_personal_data(docs, personal_data.train(docs))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents, with their families."""
    return licences.find_licences(read_table(spark, tables_dir, "documents"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a model of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    apart = docs.select("doc_id", F.coalesce(held_out(5, 1), F.lit(False)).alias("held_out"), "text")
    scored = suffix_tree.score_texts(apart.select(F.struct("doc_id", "held_out").alias("doc"), "text"), apart.where("not held_out"), "doc")
    return scored.select("doc.doc_id", "doc.held_out", *scored.columns[1:])


def token_table_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all documents as token ids and return, from the stored files, where each lies and the checksum of its ids."""
    folder = fresh_folder(spark, "token-table")
    token_files.write_token_table(read_table(spark, tables_dir, "documents"), folder, tokenizer_file())
    return token_files.map_documents(spark, folder, zlib.crc32, "ids_crc32 long").withColumnRenamed("key", "doc_id")
