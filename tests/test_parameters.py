"""Non-default tariff and catalog parameters reach the jobs."""

from __future__ import annotations

from decimal import Decimal

from parcelreel.operators import credits as cr
from parcelreel.operators.shipments import price, priced_orders
from parcelreel.settings import CatalogConfig, Tariff

from .builders import item, order, orders, people, principals, titles


def test_custom_tariff(spark):
    tariff = Tariff(
        tier_fees=(("north", 10_000),), default_base_fee=20_000, order_cap=30_000, night_factor=Decimal("1.25"),
        online_method="card", payment_fee=3_000, free_threshold=1_000_000, free_membership="gold", bulky_fee=99_000,
    )
    rows = [
        order(0, [item(price=900_000)], tier="north", pay="card"),                        # 10000
        order(1, [item(price=900_000)], tier="north", pay="online"),                      # 10000 + 3000
        order(2, [item(price=900_000), item(seller="S2", price=1)], tier="south"),        # capped 2 * 23000 at 30000
        order(3, [item(price=10)], member="gold"),                                        # free
        order(4, [item(bulky=True)], pay="card"),                                         # bulky fee, capped
        order(5, [item(price=900_000)], tier="north", pay="card", created_at="2026-03-14T23:10:00+03:30"),
    ]
    out = {r["order_pos"]: r for r in priced_orders(orders(spark, rows), tariff).collect()}
    assert {k: r["total_shipping_fee"] for k, r in out.items()} == {0: 10_000, 1: 13_000, 2: 30_000, 3: 0, 4: 30_000, 5: 12_500}
    assert out[4]["shipments"][0]["shipping_fee"] == 99_000


def test_half_even_ties_under_a_custom_night_factor(spark):
    tariff = Tariff(tier_fees=(), default_base_fee=10_002, night_factor=Decimal("1.25"), online_method="online")
    rows = [order(0, [item(), item(seller="S2")], tier="x", created_at="2026-03-14T23:10:00")]
    r = price(orders(spark, rows), tariff).first()
    assert [s["raw_fee"] for s in r["shipments"]] == [Decimal("12502.50")] * 2
    assert [s["shipping_fee"] for s in r["shipments"]] == [12502, 12502]
    assert r["total_shipping_fee"] == 25005


def test_other_zone(spark):
    tariff = Tariff(zone="UTC")
    rows = [order(0, [item()], created_at="2026-03-14T20:00:00+00:00")]
    r = price(orders(spark, rows), tariff).first()
    assert r["local_hour"] == 20 and r["night"] is False


def test_custom_categories_and_reference_year(spark):
    p = people(spark, [("nm1", "a", "1960", None), ("nm2", "b", "1990", None)])
    t = titles(spark, [("tt1", "movie", "x", "2000")])
    pr = principals(spark, [("tt1", "1", "nm1", "self"), ("tt1", "2", "nm2", "actor")])
    assert cr.credit_edges(pr, p, t).count() == 1
    assert cr.credit_edges(pr, p, t, ("actor", "self")).count() == 2
    cfg = CatalogConfig(reference_year=2080, max_age=100)
    assert [r["nconst"] for r in cr.alive_people(p, cfg).collect()] == ["nm2"]
