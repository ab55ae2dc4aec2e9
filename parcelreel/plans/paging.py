"""Pages of results in title id order, with the total of all pages."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreel.operators.ranking import with_global_position
from parcelreel.plans.credits import solo_creator_titles
from parcelreel.settings import DEFAULT_CATALOG, CatalogConfig
from parcelreel.workspace import fresh_folder

log = logging.getLogger(__name__)


@dataclass
class Page:
    """One page: its rows (a DataFrame) and the number of rows over all pages."""

    rows: DataFrame
    total: int
    page: int
    page_size: int


def check_page(page: int, page_size: int, cfg: CatalogConfig = DEFAULT_CATALOG) -> None:
    if page < 1:
        raise ValueError(f"page must be at least 1, got {page}")
    if not 1 <= page_size <= cfg.max_page_size:
        raise ValueError(f"page_size must be 1 to {cfg.max_page_size}, got {page_size}")


def page_of(ranked: DataFrame, page: int, page_size: int) -> Page:
    """The page of a table whose ``rank`` runs from 1 without gaps."""
    total = ranked.count()
    first = (page - 1) * page_size + 1
    rows = ranked.where(F.col("rank").between(first, first + page_size - 1)).select(
        "*", F.lit(total).cast("bigint").alias("total"), F.lit(page).alias("page"), F.lit(page_size).alias("page_size")
    )
    return Page(rows, total, page, page_size)


def store_ranked(solo: DataFrame, folder: str) -> None:
    """Write the solo-creator titles with their 0-based ``rank`` in tconst order, so that a page is a range of ranks.

    Ranking leaves the rows in order, each task with a range of its own, and so
    they are written: a page's filter skips all files and row groups but those
    that hold it, and nothing is sorted to serve it.
    """
    with_global_position(solo, ["tconst"], "rank").write.parquet(folder)


def solo_page(ranked: DataFrame, page: int = 1, page_size: int = 50, cfg: CatalogConfig = DEFAULT_CATALOG) -> Page:
    """Rows at 0-based ranks [(page-1)*size, page*size) of a table that ``store_ranked`` wrote.

    The total needs no column, so it is read from the row counts that the files carry.
    """
    check_page(page, page_size, cfg)
    total = ranked.count()
    first = (page - 1) * page_size
    rows = ranked.where(F.col("rank").between(first, first + page_size - 1)).select(
        "rank", "tconst", "primary_title", "title_type", "start_year", "person_nconst", "person_name",
        F.lit(total).cast("bigint").alias("total"), F.lit(page).alias("page"), F.lit(page_size).alias("page_size"),
    )
    return Page(rows, total, page, page_size)


def solo_creator_page(
    spark: SparkSession, tables_dir: str, page: int = 1, page_size: int = 50, cfg: CatalogConfig = DEFAULT_CATALOG
) -> DataFrame:
    """Rank the solo-creator titles of the dumps once and serve one page; its total is also logged, for an empty page."""
    check_page(page, page_size, cfg)
    folder = fresh_folder(spark, "solo-titles")
    store_ranked(solo_creator_titles(spark, tables_dir, cfg), folder)
    found = solo_page(spark.read.parquet(folder), page, page_size, cfg)
    log.info("%d solo-creator titles", found.total)
    return found.rows


def store_pages(ranked: DataFrame, folder: str, page_size: int = 50, cfg: CatalogConfig = DEFAULT_CATALOG) -> None:
    """Write one finished document per page: page, pageSize, total and its items in order.

    Without titles there is one page without items. A page holds at most
    ``page_size`` titles, and pages are written in order.
    """
    check_page(1, page_size, cfg)
    item = F.struct(
        "rank", "tconst", F.col("primary_title").alias("primaryTitle"), F.col("title_type").alias("titleType"),
        F.col("start_year").alias("startYear"),
        F.struct(F.col("person_nconst").alias("nconst"), F.col("person_name").alias("primaryName")).alias("person"),
    )
    pages = ranked.groupBy((F.floor(F.col("rank") / page_size) + 1).cast("int").alias("page")).agg(
        F.sort_array(F.collect_list(item)).alias("_items")
    )
    first = ranked.sparkSession.range(1).select(F.lit(1).alias("page"))
    documents = pages.join(first, "page", "full").select(
        "page", F.lit(page_size).alias("pageSize"), F.lit(ranked.count()).cast("bigint").alias("total"),
        F.transform(F.coalesce("_items", F.array()), lambda i: i.dropFields("rank")).alias("items"),
    )
    documents.repartitionByRange("page").sortWithinPartitions("page").write.parquet(folder)


def page_document(spark: SparkSession, folder: str, page: int) -> str:
    """The JSON document of one stored page; past the last page it has the total and no items."""
    check_page(page, 1)
    stored = spark.read.parquet(folder)
    found = stored.where(F.col("page") == page)
    beyond = stored.where(F.col("page") == 1).select(
        F.lit(page).alias("page"), "pageSize", "total", F.slice("items", 1, 0).alias("items")
    )
    document = F.to_json(F.struct("total", "page", "pageSize", "items"), {"ignoreNullFields": "false"}).alias("document")
    return (found.select(document).first() or beyond.select(document).first())["document"]


def solo_creator_page_files(
    spark: SparkSession, tables_dir: str, page_size: int = 50, out_dir: str | None = None, cfg: CatalogConfig = DEFAULT_CATALOG
) -> DataFrame:
    """Store every page of the solo-creator list and return the stored documents."""
    ranked = fresh_folder(spark, "solo-titles")
    store_ranked(solo_creator_titles(spark, tables_dir, cfg), ranked)
    target = out_dir or fresh_folder(spark, "solo-pages")
    store_pages(spark.read.parquet(ranked), target, page_size, cfg)
    return spark.read.parquet(target)
