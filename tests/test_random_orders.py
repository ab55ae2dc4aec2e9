"""Randomised checks: pricing of generated orders and business time against zoneinfo."""

from __future__ import annotations

import datetime as dt
import random
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from parcelreel.functions.clock import business_time
from parcelreel.plans.shipping import price_orders
from parcelreel.plans.shipping_sql import PRICE_ORDERS

from .builders import item, order, orders
from .oracle import assert_same

TIERS = ["tehran", "provincial_capital", "other", "Tehran", " tehran", "", None]
MEMBERS = ["regular", "plus", "Plus", None]
PAYMENTS = ["online", "cash_on_delivery", "wallet", "Online", None]


def _time(rng: random.Random):
    day = dt.date(2021, 1, 1) + dt.timedelta(days=rng.randrange(0, 6 * 365))
    t = f"{day.isoformat()}{rng.choice('T ')}{rng.randrange(24):02d}:{rng.randrange(60):02d}"
    if rng.random() < 0.8:
        t += f":{rng.randrange(60):02d}"
    return t + rng.choice(["", "", "Z", "+03:30", "+00:00", "-05:00", "+04:30"]) if rng.random() < 0.95 else rng.choice(
        ["", None, "20260314T234000", "2026-02-30T10:00:00"]
    )


def _random_orders(seed: int, n: int):
    rng = random.Random(seed)
    rows = []
    for pos in range(n):
        items = []
        for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
            items.append(item(
                seller=rng.choice(["SL-1", "SL-2", "SL-3", "sl-1", None]),
                grams=rng.choice([0, 500, 999, 1000, 1001, 1500, 2600, 9000, 45000, None]),
                price=rng.choice([0, 90_000, 250_000, 499_999, 500_000, None]),
                qty=rng.choice([0, 1, 2, 4, None]),
                discount=rng.choice([0, 0, 40_000, 600_000, None]),
                bulky=rng.choice([False, False, True, None]),
            ))
        rows.append(order(pos, items if rng.random() < 0.97 else None, created_at=_time(rng), tier=rng.choice(TIERS),
                          member=rng.choice(MEMBERS), pay=rng.choice(PAYMENTS), order_id=f"ORD-{rng.randrange(50)}"))
    return rows


def test_random_orders_match_duckdb(spark, tmp_path):
    folder = str(tmp_path)
    orders(spark, _random_orders(7, 600)).write.parquet(folder + "/shop_orders.parquet")
    assert_same(price_orders(spark, folder), folder, PRICE_ORDERS)


def test_business_time_matches_zoneinfo(spark):
    rng = random.Random(11)
    zone = ZoneInfo("Asia/Tehran")
    texts, want = [], []
    for _ in range(400):
        instant = dt.datetime(2003, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=rng.randrange(0, 24 * 365 * 86400))
        off = rng.choice([0, 210, -300, 270, 60])
        local_text = (instant + dt.timedelta(minutes=off)).replace(tzinfo=None).isoformat()
        sign = "-" if off < 0 else "+"
        texts.append(f"{local_text}{sign}{abs(off) // 60:02d}:{abs(off) % 60:02d}")
        want.append(instant.astimezone(zone).replace(tzinfo=None))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[1] for r in df.select("i", business_time(F.col("t"), "Asia/Tehran")).orderBy("i").collect()]
    assert got == want
