"""Co-star jobs: pair checks, shared titles, pair statistics and graph reach."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreel.operators import costars as cs
from parcelreel.operators import graph
from parcelreel.plans.credits import Dumps
from parcelreel.plans.paging import Page, check_page, page_of
from parcelreel.settings import DEFAULT_CATALOG, CatalogConfig

log = logging.getLogger(__name__)

#: The lookup service's HTTP status for each outcome of the pair check.
HTTP_STATUS = {"malformed": 422, "unknown_actor1": 404, "unknown_actor2": 404, "same_actor": 400, "valid": 200}


def pair_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every logged actor pair."""
    d = Dumps(spark, tables_dir)
    return cs.pair_validation(d.costar_requests, d.name_basics)


def co_starring(
    spark: SparkSession, tables_dir: str, actor1: str = "nm0000001", actor2: str = "nm0000002",
    cfg: CatalogConfig = DEFAULT_CATALOG,
) -> DataFrame:
    """Titles two actors share, ranked by title id; raises InvalidPair for a bad pair."""
    d = Dumps(spark, tables_dir)
    return cs.co_starring(d.name_basics, d.title_basics, d.credits_of([a for a in (actor1, actor2) if a], cfg), actor1, actor2)


def costar_page(
    spark: SparkSession, tables_dir: str, actor1: str, actor2: str, page: int = 1, page_size: int = 50,
    cfg: CatalogConfig = DEFAULT_CATALOG,
) -> Page:
    """One page of the titles two actors share, with their total; raises InvalidPair for a bad pair."""
    check_page(page, page_size, cfg)
    return page_of(co_starring(spark, tables_dir, actor1, actor2, cfg), page, page_size)


def co_starring_page(
    spark: SparkSession, tables_dir: str, actor1: str = "nm0000001", actor2: str = "nm0000002", page: int = 1,
    page_size: int = 50, cfg: CatalogConfig = DEFAULT_CATALOG,
) -> DataFrame:
    """The rows of one page of shared titles; the total is also logged, since an empty page has no row to carry it."""
    found = costar_page(spark, tables_dir, actor1, actor2, page, page_size, cfg)
    log.info("%s and %s share %d titles", actor1, actor2, found.total)
    return found.rows


def request_log_replay(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """Logged requests answered again: expected against logged status, and totals where both succeed.

    One row per run, profile, logged status and expected status. Repeated log
    rows count once; warm-up requests count too.
    """
    d = Dumps(spark, tables_dir)
    logged = d.costar_requests.select("request_id", "run_id", "profile", "status", "result_total").distinct()
    answers = cs.co_starring_batch(d.costar_requests, d.name_basics, d.stored_edges(cfg))
    answers = answers.select("request_id", F.col("status").alias("pair_status"), "shared")
    expected = F.element_at(F.create_map(*[F.lit(x) for pair in HTTP_STATUS.items() for x in pair]), F.col("pair_status"))
    both = logged.join(answers, "request_id").withColumn("expected_status", expected)
    served = (F.col("status") == 200) & (F.col("expected_status") == 200)
    total, now = F.col("result_total"), F.col("shared")
    return both.groupBy("run_id", "profile", "status", "expected_status").agg(
        F.count("*").alias("requests"),
        F.count_if(served & (total == now)).alias("same_total"),
        F.count_if(served & (total > now)).alias("higher_total"),
        F.count_if(served & (total < now)).alias("lower_total"),
    )


def co_starring_batch(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """Validity, shared-title count and first shared title of every logged request."""
    d = Dumps(spark, tables_dir)
    return cs.co_starring_batch(d.costar_requests, d.name_basics, d.stored_edges(cfg))


def costar_pair_counts(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """Shared-title count of every pair of people who act together."""
    return cs.costar_pair_counts(Dumps(spark, tables_dir).stored_edges(cfg))


def top_costar_pairs(spark: SparkSession, tables_dir: str, k: int = 100, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """The k pairs sharing the most titles."""
    return cs.top_costar_pairs(costar_pair_counts(spark, tables_dir, cfg), k)


def costar_degree(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """Titles and distinct co-stars per credited person."""
    edges = Dumps(spark, tables_dir).stored_edges(cfg)
    return cs.costar_degree(edges, cs.costar_pair_counts(edges))


def costar_components(spark: SparkSession, tables_dir: str, cfg: CatalogConfig = DEFAULT_CATALOG) -> DataFrame:
    """Connected groups of actors linked through shared titles."""
    return graph.connected_components(Dumps(spark, tables_dir).edges(cfg))


def costar_distance(
    spark: SparkSession, tables_dir: str, source: str = "nm0000001", cfg: CatalogConfig = DEFAULT_CATALOG
) -> DataFrame:
    """Co-star hops from one actor to everyone reachable."""
    return graph.hop_distances(Dumps(spark, tables_dir).edges(cfg), source)
