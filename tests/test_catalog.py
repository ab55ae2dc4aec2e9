"""Catalog build, manifest, skip and rebuild, and verification of a corrupted catalog."""

from __future__ import annotations

import io
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from parcelreel.plans import catalog as cat
from parcelreel.plans import verification


@pytest.fixture(scope="module")
def built(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("catalog") / "c")
    counts = {r["table_name"]: r["n_rows"] for r in cat.build(spark, sf001, folder).collect()}
    return folder, counts


def test_tables_and_manifest(spark, sf001, built):
    folder, counts = built
    assert set(counts) == {"people_dimension", "titles_dimension", "solo_creator_titles", "credit_edges", "credit_postings"}
    m = cat.open_catalog(spark, folder).manifest.first()
    assert (m["reference_year"], m["max_age"], m["require_birth_year"], m["categories"]) == (2026, 100, True, ["actor", "actress"])
    assert m["ep1_total"] == counts["solo_creator_titles"] and m["n_postings"] == counts["credit_edges"]
    assert m["n_names"] == counts["people_dimension"] and m["version"]
    from parcelreel.plans import credits

    stats = credits.creator_stats(spark, sf001).first()
    assert m["ep1_loose_definition_total"] == stats["ep1_loose_definition_total"]


def test_tables_are_sorted_by_natural_id(spark, built):
    folder, _ = built
    edges = cat.open_catalog(spark, folder).table("credit_edges")
    ids = [r["nconst"] for r in edges.select("nconst", F.spark_partition_id().alias("p")).orderBy("p").collect()]
    assert ids == sorted(ids)


def test_finished_build_is_skipped_unless_forced(spark, sf001, built):
    folder, _ = built
    before = cat.open_catalog(spark, folder).manifest.first()["built_at"]
    cat.build(spark, sf001, folder)
    assert cat.open_catalog(spark, folder).manifest.first()["built_at"] == before
    cat.build(spark, sf001, folder, force=True)
    assert cat.open_catalog(spark, folder).manifest.first()["built_at"] != before


def test_unfinished_build_cannot_be_opened_and_is_rebuilt(spark, sf001, tmp_path):
    folder = str(tmp_path / "c")
    partial = os.path.join(folder, "builds", "00000000T000000000000-stopped", "people_dimension")
    spark.range(3).write.parquet(partial)
    with pytest.raises(cat.CatalogNotReady):
        cat.open_catalog(spark, folder)
    cat.build(spark, sf001, folder)
    opened = cat.open_catalog(spark, folder)
    assert opened.manifest.count() == 1 and "stopped" not in opened.folder
    assert os.path.exists(partial)


def test_missing_input_fails_before_writing(spark, tmp_path):
    folder = str(tmp_path / "c")
    with pytest.raises(FileNotFoundError):
        cat.build(spark, str(tmp_path / "nothing"), folder)
    assert not os.path.exists(folder)


def test_verification_reports_known_differences_and_corruption(spark, sf001, built, tmp_path):
    folder, _ = built
    checks = {r["check"]: r for r in verification.verification_checks(spark, sf001, folder).collect()}
    assert checks["n_names"]["ok"]
    pairs = [r for k, r in checks.items() if k.startswith("costar:")]
    assert pairs and all(r["ok"] for r in pairs)
    broken = str(tmp_path / "broken")
    shutil.copytree(folder, broken)
    build = cat.open_catalog(spark, broken).folder
    edges = spark.read.parquet(os.path.join(cat.open_catalog(spark, folder).folder, "credit_edges"))
    busiest = edges.groupBy("nconst").count().orderBy(F.desc("count")).first()["nconst"]
    # Deliberately corrupted catalog, made up for the test: the busiest actor's credits are dropped.
    edges.where(F.col("nconst") != busiest).write.mode("overwrite").parquet(os.path.join(build, "credit_edges"))
    out = io.StringIO()
    assert verification.run(spark, sf001, broken, out=out) == 1
    assert "FAIL costar:" in out.getvalue()


def test_point_lookups_use_the_sorted_tables(spark, sf001, built):
    from parcelreel.operators.costars import InvalidPair
    from parcelreel.plans import costars

    folder, _ = built
    c = cat.open_catalog(spark, folder)
    assert c.person("nm0000001").count() == 1 and c.person("nm9999999").count() == 0
    plan = c.person("nm0000001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(nconst), EqualTo(nconst,nm0000001)]" in plan
    film = c.filmography("nm0000002").first()
    assert film["n_credits"] == len(film["titles"]) > 0
    served = [tuple(r) for r in c.co_starring("nm0000001", "nm0000002").orderBy("rank").collect()]
    direct = [tuple(r) for r in costars.co_starring(spark, sf001, "nm0000001", "nm0000002").orderBy("rank").collect()]
    assert served == direct and served
    with pytest.raises(InvalidPair):
        c.co_starring("nm0000001", "nm0000001")
    page = c.solo_page(2, 10)
    assert page.total == c.manifest.first()["ep1_total"]
    assert [r["rank"] for r in page.rows.orderBy("rank").collect()] == list(range(10, 20))


def test_manifest_statistics_equal_the_stats_jobs(spark, sf001, built):
    from parcelreel.plans import credits

    folder, _ = built
    m = cat.open_catalog(spark, folder).manifest.first().asDict()
    expected = {
        **credits.dimension_stats(spark, sf001).first().asDict(),
        **{k: v for k, v in credits.creator_stats(spark, sf001).first().asDict().items() if k != "loose_titles"},
        **credits.credit_stats(spark, sf001).first().asDict(),
    }
    assert len(expected) == 10
    assert {k: m[k] for k in expected} == expected
    assert m["build_seconds"] > 0 and m["built_at"] is not None


def test_recount_uses_the_catalogs_own_settings(spark, sf001, tmp_path):
    from parcelreel.plans.catalog import catalog_build, open_catalog
    from parcelreel.plans.verification import built_with, raw_recount, stats_reconciliation
    from parcelreel.settings import CatalogConfig

    folder, cfg = str(tmp_path / "catalog"), CatalogConfig(reference_year=2000, max_age=60)
    catalog_build(spark, sf001, folder, cfg=cfg)
    assert built_with(open_catalog(spark, folder)) == cfg
    # Catalog and recount may differ over death years that are not numbers, so only the recount is compared.
    recounted = {r["metric"]: r["recount_value"] for r in stats_reconciliation(spark, sf001, folder).collect()}
    assert recounted["ep1_total"] == raw_recount(spark, sf001, cfg).first()["strict_total"]
    assert recounted["ep1_total"] != raw_recount(spark, sf001).first()["strict_total"]
