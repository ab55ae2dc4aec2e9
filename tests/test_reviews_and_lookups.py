"""Order reviews, alternative fee rules, late records, answered-again requests and lookups, on small tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from parcelreel.operators import costars as cs
from parcelreel.operators import policies
from parcelreel.operators import shipments as ship
from parcelreel.plans import catalog, costars, credits, shipping, verification
from parcelreel.settings import DEFAULT_CATALOG

from . import builders as b

UTC = dt.timezone.utc


def _write(tables, folder):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_order_warnings_name_unknown_and_contradictory_values(spark, tmp_path):
    rows = [
        b.order(0),
        b.order(1, tier="Tehran"),
        b.order(2, tier=None, pay="wallet", city="تهران"),
        b.order(3, city="تهران", tier="other"),
        b.order(4, items=[], pay=None),
    ]
    folder = _write({"shop_orders": b.orders(spark, rows)}, tmp_path)
    got = {(r.order_pos, r.warning): (r.value, r.total_shipping_fee) for r in shipping.order_warnings(spark, folder).collect()}
    assert got == {
        (1, "unknown_city_tier"): ("Tehran", 50_000),
        (2, "unknown_city_tier"): (None, 60_000),
        (2, "unknown_payment_method"): ("wallet", 60_000),
        (2, "city_tier_conflict"): (None, 60_000),
        (3, "city_tier_conflict"): ("other", 50_000),
        (4, "unknown_payment_method"): (None, None),
    }


def test_policies_charge_bulky_goods_differently(spark):
    mixed = [b.item(bulky=True), b.item(grams=2000, bulky=None)]
    apart = [b.item(bulky=True), b.item(seller="SL-2")]
    no_weight = [b.item(bulky=True), b.item(seller="SL-2", grams=None)]
    rows = [
        b.order(0, mixed),
        b.order(1, apart, member="plus"),
        b.order(2, no_weight, member="plus"),  # cannot be priced once it is not exempt
        b.order(3, no_weight),
    ]
    got = {r.policy: tuple(r)[1:] for r in policies.compare(ship.price(b.orders(spark, rows))).collect()}
    assert got == {
        "current": (2, 1, 150_000, 0, 0),
        "bulky_pays": (2, 0, 300_000, 1, 150_000),
        "bulky_voids": (2, 0, 325_000, 1, 175_000),
        "mixed_split": (2, 1, 185_000, 1, 35_000),
        "mixed_weight": (2, 1, 160_000, 1, 10_000),
    }


def test_policies_of_no_orders_are_all_zero(spark):
    rows = policies.compare(ship.price(b.orders(spark, []))).collect()
    assert [tuple(r) for r in rows] == [(p, 0, 0, 0, 0, 0) for p in policies.POLICIES]


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    """Three people; the first two share two titles, and one of them acted as themself in a third."""
    names = [("nm0000001", "Ada", "1970", None), ("nm0000002", None, None, None), ("nm0000003", "Cy", "1980", None)]
    titles = [("tt1", "movie", "One", "1999"), ("tt2", "movie", None, None), ("tt3", "short", "Three", "2001")]
    cast = [
        ("tt2", "1", "nm0000001", "actor"), ("tt2", "2", "nm0000002", "actress"), ("tt1", "1", "nm0000001", "actor"),
        ("tt1", "2", "nm0000002", "actor"), ("tt3", "1", "nm0000002", "self"), ("tt9", "1", "nm0000001", "actor"),
    ]
    logged = [(1, "nm0000001", "nm0000002"), (1, "nm0000001", "nm0000002"), (2, "nm0000002", "nm0000001"), (3, "x", "nm0000001"),
              (4, "nm0000001", "nm0000009")]
    return _write(
        {
            "name_basics": b.people(spark, names), "title_basics": b.titles(spark, titles),
            "title_crew": b.crew(spark, [("tt1", "nm0000001", "nm0000001"), ("tt2", "nm0000002", "nm0000002")]),
            "title_principals": b.principals(spark, cast), "costar_requests": b.requests(spark, logged),
        },
        tmp_path_factory.mktemp("tables"),
    )


def test_request_log_replay_counts_expected_answers(spark, small_tables):
    rows = costars.request_log_replay(spark, small_tables).collect()
    assert sorted(tuple(r)[2:] for r in rows) == [(200, 200, 2, 0, 0, 2), (200, 404, 1, 0, 0, 0), (200, 422, 1, 0, 0, 0)]


def test_costar_pages_tile_the_shared_titles(spark, small_tables):
    pages = [costars.costar_page(spark, small_tables, "nm0000002", "nm0000001", p, 1) for p in (1, 2, 3)]
    assert [[(r.rank, r.tconst, r.total) for r in p.rows.collect()] for p in pages] == [[(1, "tt1", 2)], [(2, "tt2", 2)], []]
    assert pages[2].total == 2
    with pytest.raises(ValueError):
        costars.costar_page(spark, small_tables, "nm0000002", "nm0000001", 1, 501)


def test_one_persons_credits_filter_the_scan(spark, small_tables):
    plan = credits.Dumps(spark, small_tables).credits_of(["nm0000001"])._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(nconst,nm0000001)" in plan
    assert [tuple(r) for r in credits.person_credits(spark, small_tables).orderBy("rank").collect()] == [(1, "tt1"), (2, "tt2")]


def test_point_lookup_reads_the_stored_catalog(spark, small_tables, tmp_path):
    folder = str(tmp_path / "catalog")
    with pytest.raises(catalog.CatalogNotReady):
        catalog.catalog_point_lookup(spark, small_tables, "nm0000002", folder)
    catalog.catalog_build(spark, small_tables, folder)

    def found(person):
        rows = catalog.catalog_point_lookup(spark, small_tables, person, folder).orderBy("rank").collect()
        return [(r.primary_name, r.n_credits, r.rank, r.tconst, r.primary_title, r.start_year) for r in rows]

    assert found("nm0000002") == [("", 2, 1, "tt1", "One", 1999), ("", 2, 2, "tt2", "", None)]
    assert found("nm0000003") == [("Cy", 0, 0, None, None, None)]
    assert found("nm0000009") == []


def test_settings_audit_recounts_each_catalog_by_its_own_settings(spark, small_tables):
    settings = {"strict": DEFAULT_CATALOG, "open": replace(DEFAULT_CATALOG, require_birth_year=False, categories=("actor", "self"))}
    rows = {(r.setting, r.metric): (r.catalog_value, r.ok) for r in verification.catalog_settings_audit(spark, small_tables, settings).collect()}
    assert len(rows) == 12 and all(ok for _, ok in rows.values())
    assert [rows[s, "ep1_total"][0] for s in settings] == [1, 2]
    assert [rows[s, "n_postings"][0] for s in settings] == [4, 4]


def test_builds_under_several_settings_share_the_tables_they_agree_on(spark, small_tables, tmp_path):
    settings = {
        "strict": DEFAULT_CATALOG,
        "open": replace(DEFAULT_CATALOG, require_birth_year=False),
        "self": replace(DEFAULT_CATALOG, categories=("self",)),
    }
    made = catalog.build_each(spark, small_tables, str(tmp_path / "each"), settings)
    names = [name for name, _ in catalog.TABLES]
    same = {s: [n for n in names if made[s].files(n) == made["strict"].files(n)] for s in ("open", "self")}
    assert same == {
        "open": [n for n in names if n != "solo_creator_titles"],
        "self": ["people_dimension", "titles_dimension", "solo_creator_titles"],
    }
    for setting, cfg in settings.items():
        catalog.build(spark, small_tables, str(tmp_path / setting), cfg)
        alone = catalog.open_catalog(spark, str(tmp_path / setting))
        for name in names:
            assert sorted(map(str, made[setting].table(name).collect())) == sorted(map(str, alone.table(name).collect()))


@pytest.mark.parametrize("parts", ["1", "7"])
def test_a_busy_lighter_actor_meets_everyone(spark, parts):
    """One actor of two credits is asked for with many actors of three."""
    others = [f"nm{i}" for i in range(10, 40)]
    edges = [("nm1", "tt1"), ("nm1", "tt2")] + [(o, t) for o in others for t in ("tt2", "tt3", "tt4")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        found = cs.shared_titles(
            spark.createDataFrame([("nm1", o) for o in others], "a string, b string"),
            spark.createDataFrame(edges, "nconst string, tconst string"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, found)) == [("nm1", o, "tt2") for o in others]


def test_refresh_reports_changed_keys_and_keeps_settings(spark, small_tables, tmp_path):
    newer = tmp_path / "newer"
    titles = [("tt1", "movie", "One", "1999"), ("tt2", None, "movie", None), ("tt4", "short", "Four", None)]
    changed = {
        "title_basics": b.titles(spark, titles),
        **{n: spark.read.parquet(f"{small_tables}/{n}.parquet") for n in ("name_basics", "title_crew", "title_principals")},
    }
    _write(changed, newer)
    folder = str(tmp_path / "catalog")
    catalog.catalog_build(spark, small_tables, folder, cfg=replace(DEFAULT_CATALOG, categories=("actor", "actress", "self")))
    rows = {r.table_name: tuple(r)[1:] for r in catalog.refresh(spark, str(newer), folder).collect()}
    assert rows == {
        "people_dimension": (3, 0, 0, 0),
        "titles_dimension": (3, 1, 1, 1),
        "solo_creator_titles": (1, 0, 0, 0),
        "credit_edges": (4, 0, 1, 0),
        "credit_postings": (3, 0, 0, 1),
    }
    assert catalog.open_catalog(spark, folder).manifest.first().categories == ["actor", "actress", "self"]


def test_refreshed_catalog_equals_a_full_build_and_shares_its_files(spark, sf001, tmp_path):
    newer = tmp_path / "newer"
    # One person more, with a late id; all other dumps stay as they are.
    people = spark.read.parquet(f"{sf001}/name_basics.parquet")
    one = people.limit(1).withColumn("nconst", F.lit("nm99999999"))
    dumps = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("title_basics", "title_crew", "title_principals")}
    _write({"name_basics": people.unionByName(one), **dumps}, newer)
    folder, full = str(tmp_path / "catalog"), str(tmp_path / "full")
    catalog.catalog_build(spark, sf001, folder)
    before = catalog.open_catalog(spark, folder)
    report = {r.table_name: tuple(r)[2:] for r in catalog.refresh(spark, str(newer), folder).collect()}
    assert report == {n: (int(n in ("people_dimension", "credit_postings")), 0, 0) for n, _ in catalog.TABLES}
    catalog.catalog_build(spark, str(newer), full)
    after, whole = catalog.open_catalog(spark, folder), catalog.open_catalog(spark, full)
    for name, _ in catalog.TABLES:
        assert after.table(name).exceptAll(whole.table(name)).isEmpty() and whole.table(name).exceptAll(after.table(name)).isEmpty()
    for name in ("titles_dimension", "credit_edges"):
        assert after.files(name) == before.files(name)
    assert after.lookup("nm99999999").count() == 1 and after.lookup_cost("nm99999999").count() == 3
