"""Prepare a document table for training: score, deduplicate, decontaminate, mask, pack.

Each stage takes (spark, docs, tables_dir) and returns a table that is written
before the next one reads it. All but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreel.llm import decontamination, near_duplicates, packing, personal_data, quality
from parcelreel.llm.common import read_table, stored
from parcelreel.llm.jobs import tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model accepts. Null and empty texts are scored as texts without words; copies get equal scores."""
    model = quality.train(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(model.column(F.col("text")) >= quality.THRESHOLD)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Null and empty texts are copies of each other, and of rows that are repeated whole one stays.
    """
    return near_duplicates.keep_one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark. Null and empty texts stay; a repeated row goes or stays with its copies."""
    leaks = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct()
    same = docs["doc_id"].eqNullSafe(leaks["id"]) & (decontamination.text_hash(docs["text"]) == leaks["hash"])
    return docs.join(leaks, same, "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the kind of personal data in place of the data itself. Null and empty texts stay as they are.

    The number of characters is brought up to date where documents have it.
    """
    masked = personal_data.mask_texts(docs, personal_data.train(docs))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as pieces of training sequences; null and empty texts are an end token alone."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", drop_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table documents, storing each result for the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
