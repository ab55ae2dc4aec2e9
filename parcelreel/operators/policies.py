"""What orders would cost under other rules for bulky goods.

Every policy's total is computed inside the priced order's own row, so the
comparison is one pass over the orders and one small aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelreel.functions import tariff as rules
from parcelreel.operators.materialize import evaluate_once
from parcelreel.operators.shipments import EXACT_TYPE, charged_total, exact_sum, weighed_fee
from parcelreel.settings import DEFAULT_TARIFF, Tariff

#: The rules in force, then the alternatives: bulky shipments pay in exempt
#: orders too; a bulky shipment voids the exemption; a bulky shipment's other
#: items travel as a shipment of their own; or they add their weight fee.
POLICIES = ("current", "bulky_pays", "bulky_voids", "mixed_split", "mixed_weight")


def _shipment_fees(shipment: Column, tariff: Tariff) -> Column:
    """The exact fee of one shipment under every policy."""
    now, bulky, free = shipment["exact_fee"], shipment["bulky"], F.col("free")
    bulky_fee = F.lit(tariff.bulky_fee).cast(EXACT_TYPE)
    items = F.transform(shipment["item_positions"], lambda pos: F.get(F.col("items"), pos))
    others = F.filter(items, lambda item: ~F.coalesce(item["is_bulky"], F.lit(False)))
    grams = F.aggregate(
        others, F.lit(0).cast("bigint"),
        lambda total, item: F.try_add(total, F.try_multiply(item["weight_grams"], item["quantity"])),
    )
    weight_fee = rules.weight_fee(grams, tariff)
    mixed = ~free & bulky & (F.size(others) > 0)
    fees = {
        "current": now,
        "bulky_pays": F.when(free & bulky, bulky_fee).otherwise(now),
        "bulky_voids": F.when(
            free & F.col("_any_bulky"), F.when(bulky, bulky_fee).otherwise(weighed_fee(shipment["weight_fee"], tariff))
        ).otherwise(now),
        "mixed_split": F.when(mixed, bulky_fee + weighed_fee(weight_fee, tariff)).otherwise(now),
        "mixed_weight": F.when(mixed, bulky_fee + weight_fee).otherwise(now),
    }
    return F.struct(*[fees[p].try_cast(EXACT_TYPE).alias(p) for p in POLICIES])


def compare(priced: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """(policy, orders, free_orders, total_fees, changed_orders, extra_fees) over a priced order table.

    Only orders that can be priced under every policy count, so that the rows
    compare the same orders.
    """
    ok = priced.where(F.col("status") == "ok").select(
        "items", "shipments", "free", "night", "local_time", "base_fee", "payment_fee",
        F.exists("shipments", lambda s: s["bulky"]).alias("_any_bulky"),
    )
    fees = evaluate_once(ok.select(F.transform("shipments", lambda s: _shipment_fees(s, tariff)).alias("fees")))
    totals = evaluate_once(fees.select(*[charged_total(exact_sum(F.col("fees")[p]), tariff).alias(p) for p in POLICIES]))
    current = F.col("current")
    sums = totals.dropna().agg(*[
        F.struct(
            F.lit(p).alias("policy"),
            F.count("*").alias("orders"),
            F.count_if(F.col(p) == 0).alias("free_orders"),
            F.coalesce(F.sum(p), F.lit(0)).cast("bigint").alias("total_fees"),
            F.count_if(F.col(p) != current).alias("changed_orders"),
            F.coalesce(F.sum(F.col(p) - current), F.lit(0)).cast("bigint").alias("extra_fees"),
        ).alias(p)
        for p in POLICIES
    ])
    return sums.select(F.inline(F.array(*POLICIES)))
