"""Tariff rules, the golden orders and edge cases of the pricing job, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelreel.functions.clock import business_time
from parcelreel.functions.tariff import weight_fee
from parcelreel.operators.shipments import price, priced_orders
from parcelreel.settings import DEFAULT_TARIFF

from .builders import item, order, orders


def _priced(spark, rows):
    out = priced_orders(orders(spark, rows)).orderBy("order_pos").collect()
    return {r["order_pos"]: r for r in out}


@pytest.mark.parametrize(
    "grams,fee",
    [(0, 0), (1, 0), (1000, 0), (1001, 5000), (1500, 5000), (1501, 10000), (2001, 15000), (7300, 65000)],
)
def test_weight_fee_steps(spark, grams, fee):
    df = spark.createDataFrame([(grams,)], "w bigint")
    assert df.select(weight_fee(F.col("w"), DEFAULT_TARIFF)).first()[0] == fee


@pytest.mark.parametrize(
    "text,hour",
    [
        ("2026-03-14T23:00:00+03:30", 23), ("2026-03-14T00:00:00+03:30", 0), ("2026-03-14T05:59:59+03:30", 5),
        ("2026-03-14T22:59:59+03:30", 22), ("2026-03-14T06:00:00+03:30", 6),
        ("2026-03-14T20:00:00+00:00", 23), ("2026-03-14T23:40:00", 23), ("2026-03-14T14:20:00", 14),
        ("2021-06-01T18:45:00+00:00", 23), ("2026-03-14 23:40", 23), ("2026-03-14T20:00:00Z", 23),
        ("2026-03-14T12:00:00.250-05:00", 20),
    ],
)
def test_business_hour(spark, text, hour):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(F.hour(business_time(F.col("t"), "Asia/Tehran"))).first()[0] == hour


@pytest.mark.parametrize(
    "text", ["20260314T234000", "14/03/2026 23:40", "not-a-date", "2026-13-40T25:00:00", "", None,
             "2026-02-30T10:00:00", "2026-03-14T24:00:00", "2026-03-14T10:00:00+0330", "2026-03-14T10:00:00\n"],
)
def test_unparseable_times(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(business_time(F.col("t"), "Asia/Tehran")).first()[0] is None


def test_daylight_saving_wall_time(spark):
    df = spark.createDataFrame([("2021-06-01T18:45:00+00:00",)], "t string")
    assert df.select(business_time(F.col("t"), "Asia/Tehran")).first()[0] == dt.datetime(2021, 6, 1, 23, 15)


def _rule_orders():
    """Orders made up for the tests, each with the shipment fees and total that one rule of the tariff gives."""
    light, capital, other = dict(grams=640, price=110_000), "provincial_capital", "other"
    cases = [
        ("base fee", {}, [item(**light)], [25_000], 25_000),
        ("fee per seller", {"tier": capital}, [item(seller="A", **light), item(seller="B", **light)], [35_000] * 2, 70_000),
        ("one gram over the allowance", {}, [item(grams=1001, price=90_000)], [30_000], 30_000),
        ("weight of all units", {"tier": capital}, [item(grams=510, price=45_000, qty=3)], [45_000], 45_000),
        ("plus member", {"member": "plus", "tier": other}, [item(grams=7300, price=45_000)], [0], 0),
        ("amount reaches the limit", {}, [item(grams=300, price=260_000, qty=2, discount=20_000)], [0], 0),
        ("amount just below", {}, [item(grams=300, price=260_000, qty=2, discount=20_001)], [25_000], 25_000),
        ("bulky", {"tier": capital}, [item(grams=22_000, price=310_000, bulky=True)], [150_000], 150_000),
        ("late evening", {"time": "23:05:00+03:30"}, [item(**light)], [27_500], 27_500),
        ("early morning in another zone", {"time": "02:29:59+00:00"}, [item(**light)], [27_500], 27_500),
        ("end of the night", {"time": "02:30:00+00:00"}, [item(**light)], [25_000], 25_000),
        ("cash on delivery", {"pay": "cash_on_delivery"}, [item(**light)], [35_000], 35_000),
        ("cap", {"tier": other}, [item(seller=s, grams=2100, price=50_000) for s in "PQRST"], [65_000] * 5, 200_000),
    ]
    rows = [
        order(pos, items, created_at="2026-05-02T" + given.get("time", "11:45:00+03:30"), tier=given.get("tier", "tehran"),
              member=given.get("member", "regular"), pay=given.get("pay", "online"), order_id=f"case-{pos}")
        for pos, (_, given, items, _, _) in enumerate(cases)
    ]
    return cases, rows


def test_each_rule(spark):
    cases, rows = _rule_orders()
    got = _priced(spark, rows)
    assert len(got) == len(cases)
    for pos, (rule, _, _, fees, total) in enumerate(cases):
        assert got[pos]["status"] == "ok", rule
        assert [s["shipping_fee"] for s in got[pos]["shipments"]] == fees, rule
        assert got[pos]["total_shipping_fee"] == total, rule


def test_output_invariants(spark):
    out = priced_orders(orders(spark, _rule_orders()[1])).collect()
    for r in out:
        sellers = [s["seller_id"] for s in r["shipments"]]
        assert len(sellers) == len(set(sellers)) == r["n_shipments"]
        assert 0 <= r["total_shipping_fee"] <= 200_000


def test_same_answer_after_repartitioning(spark):
    df = orders(spark, _rule_orders()[1])
    a = sorted(map(tuple, priced_orders(df).collect()), key=str)
    b = sorted(map(tuple, priced_orders(df.repartition(7, "order_id")).collect()), key=str)
    assert a == b


@pytest.mark.parametrize("tier,fee", [("tehran", 25000), ("provincial_capital", 35000), ("other", 50000),
                                      ("Tehran", 50000), (" tehran", 50000), ("", 50000), (None, 50000)])
def test_base_fee_by_exact_tier(spark, tier, fee):
    r = _priced(spark, [order(0, [item(grams=500, price=100_000)], tier=tier)])[0]
    assert r["total_shipping_fee"] == fee


@pytest.mark.parametrize("pay,fee", [("online", 0), ("Online", 10000), ("wallet", 10000), (None, 10000)])
def test_payment_fee(spark, pay, fee):
    r = _priced(spark, [order(0, [item(price=100_000)], pay=pay)])[0]
    assert r["total_shipping_fee"] == 25000 + fee


def test_threshold_is_inclusive_on_net_amount(spark):
    rows = [order(0, [item(price=500_000)]), order(1, [item(price=499_999)]),
            order(2, [item(price=300_000, qty=2, discount=60_000)])]
    got = _priced(spark, rows)
    assert got[0]["total_shipping_fee"] == 0
    assert got[1]["total_shipping_fee"] == 25000
    assert got[2]["total_shipping_fee"] == 0


def test_night_factor_leaves_payment_fee_out(spark):
    r = _priced(spark, [order(0, [item(grams=3400, price=61_000)], created_at="2026-11-09T02:15:00+03:30",
                              tier="other", pay="cash_on_delivery")])[0]
    assert r["total_shipping_fee"] == 92500


def test_bulky_at_night_with_cash_is_flat(spark):
    r = _priced(spark, [order(0, [item(grams=27_500, price=88_000, bulky=True)],
                              created_at="2026-11-09T02:15:00+03:30", tier="other", pay="cash_on_delivery")])[0]
    assert r["total_shipping_fee"] == 150000


def test_sellers_follow_first_appearance_and_duplicate_ids_stay_separate(spark):
    items = [item(seller="B"), item(seller="A"), item(seller="B"), item(seller=None), item(seller=None)]
    got = _priced(spark, [order(0, items, order_id="ORD-SAME"), order(1, [item()], order_id="ORD-SAME")])
    assert [s["seller_id"] for s in got[0]["shipments"]] == ["B", "A", None]
    assert got[1]["status"] == "ok" and got[1]["order_id"] == "ORD-SAME"


def test_errors_only_when_the_taken_branch_needs_the_value(spark):
    rows = [
        order(0, [item()], created_at="garbage", member="plus"),                    # exempt: time never read
        order(1, [item(bulky=True)], created_at="garbage"),                         # bulky: time never read
        order(2, [item()], created_at="garbage"),                                   # normal: needs the time
        order(3, [item(grams=None)]),                                               # normal: needs the weight
        order(4, [item(grams=None)], member="plus"),                                # exempt: weight never read
        order(5, [item(price=None)]),                                               # not plus: needs net amount
        order(6, []),                                                               # empty items
        (7, "ORD-7", "2026-03-14T14:20:00", "c", "tehran", "regular", "online", None),  # null items
        order(8, [item(bulky=None)]),                                               # null bulky is not bulky
        order(9, [item(bulky=True), item(seller="SL-2", grams=None)]),              # second shipment needs weight
    ]
    got = _priced(spark, rows)
    status = {k: (v["status"], v["total_shipping_fee"]) for k, v in got.items()}
    assert status == {
        0: ("ok", 0), 1: ("ok", 150000), 2: ("error", None), 3: ("error", None), 4: ("ok", 0),
        5: ("error", None), 6: ("error", None), 7: ("error", None), 8: ("ok", 25000), 9: ("error", None),
    }


def test_cap_changes_only_the_total_and_rounding_is_half_even(spark):
    df = price(orders(spark, [order(0, [item(seller=f"S{i}", grams=9000) for i in range(3)], tier="other")]))
    r = df.first()
    assert [s["shipping_fee"] for s in r["shipments"]] == [130000, 130000, 130000]
    assert r["raw_total"] == Decimal("390000.00") and r["total_shipping_fee"] == 200000 and r["capped"]
    halves = spark.createDataFrame([(Decimal("2.5"),), (Decimal("3.5"),)], "x decimal(20,2)")
    assert [x[0] for x in halves.select(F.bround("x", 0)).collect()] == [Decimal("2"), Decimal("4")]


def test_overflow_marks_the_order_instead_of_failing(spark):
    huge = 4_000_000_000_000_000_000
    got = _priced(spark, [order(0, [item(grams=huge, qty=4)]), order(1, [item(price=huge, qty=4)]), order(2)])
    assert got[0]["status"] == "error" and got[1]["status"] == "error" and got[2]["status"] == "ok"


def test_a_huge_order_is_split_in_near_linear_time(spark):
    import random
    import time

    rng = random.Random(3)
    items = [item(seller=f"S{rng.randrange(3000)}", grams=rng.randrange(2000), price=10) for _ in range(20000)]
    t0 = time.perf_counter()
    r = priced_orders(orders(spark, [order(0, items)])).first()
    assert r["n_shipments"] == len({i[1] for i in items})
    assert time.perf_counter() - t0 < 60
