"""Small DataFrames built by the tests (all values are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelreel.sources.tables import COSTAR_REQUESTS, NAME_BASICS, SHOP_ORDERS, TITLE_BASICS, TITLE_CREW, TITLE_PRINCIPALS


def item(seller="SL-1", grams=420, price=73_000, qty=1, discount=0, bulky=False, item_id="lamp-3", category="lighting"):
    return (item_id, seller, category, bulky, grams, price, qty, discount)


def order(pos, items=None, created_at="2026-02-07T11:05:00+03:30", tier="tehran", member="regular",
          pay="online", order_id=None, city="Yazd"):
    items = [item()] if items is None else items
    return (pos, order_id or f"ORD-{pos}", created_at, city, tier, member, pay, items)


def orders(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SHOP_ORDERS)


def people(spark, rows):
    """rows: (nconst, name, birth, death)."""
    return spark.createDataFrame([(n, nm, b, d, None, None) for n, nm, b, d in rows], NAME_BASICS)


def titles(spark, rows):
    """rows: (tconst, type, title, start_year)."""
    return spark.createDataFrame([(t, ty, ti, ti, "0", y, None, None, None) for t, ty, ti, y in rows], TITLE_BASICS)


def crew(spark, rows):
    return spark.createDataFrame(rows, TITLE_CREW)


def principals(spark, rows):
    """rows: (tconst, ordering, nconst, category)."""
    return spark.createDataFrame([(t, o, n, c, None, None) for t, o, n, c in rows], TITLE_PRINCIPALS)


def requests(spark, rows):
    """rows: (request_id, actor1, actor2) with other columns defaulted."""
    import datetime as dt

    t = dt.datetime(2026, 8, 1)
    return spark.createDataFrame(
        [(rid, "run-1", "typical", False, a, b, t, t, 200, 1.0, 0) for rid, a, b in rows], COSTAR_REQUESTS
    )
