"""Invoices of priced orders, and what travels free of charge beside bulky goods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreel.functions import tariff as rules
from parcelreel.settings import DEFAULT_TARIFF, Tariff


def invoice_lines(results: DataFrame) -> DataFrame:
    """(order_pos, line_no, order_id, kind, seller_id, amount) of every order that has a price.

    An order has a 'shipping' line for each shipment. Where the order cap makes
    the total less than their sum, a last 'cap_discount' line holds the
    difference, so the amounts always add up to the total. An invoice is made
    from its order's row alone, without a shuffle.
    """
    fees = F.aggregate("shipments", F.lit(0).cast("bigint"), lambda total, s: total + s["shipping_fee"])
    difference = F.col("total_shipping_fee") - fees

    def line(kind: str, seller, amount):
        return F.struct(F.lit(kind).alias("kind"), seller.alias("seller_id"), amount.alias("amount"))

    shipping = F.transform("shipments", lambda s: line("shipping", s["seller_id"], s["shipping_fee"]))
    discount = F.array(line("cap_discount", F.lit(None).cast("string"), difference))
    lines = F.when(difference < 0, F.concat(shipping, discount)).otherwise(shipping)
    return results.where(F.col("status") == "ok").select("order_pos", "order_id", F.posexplode(lines).alias("line_no", "l")).select(
        "order_pos", "line_no", "order_id", "l.*"
    )


def bulky_absorption(priced: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Per seller, the weight of ordinary items in charged shipments that also have a bulky one.

    Such a shipment pays the flat bulky fee, whatever else is in it.
    ``waived_fees`` is what the ordinary items' weight alone would have cost.
    An item without a weight or quantity adds nothing.
    """
    mixed = F.filter("shipments", lambda s: (s["n_bulky_items"] > 0) & (s["n_bulky_items"] < s["n_items"]))
    charged = priced.where((F.col("status") == "ok") & ~F.col("free"))
    shipments = charged.select("items", F.explode(mixed).alias("s"))
    ordinary = F.filter(
        F.transform("s.item_positions", lambda at: F.get("items", at)), lambda item: ~F.coalesce(item["is_bulky"], F.lit(False))
    )
    weight = F.aggregate(
        ordinary, F.lit(0).cast("bigint"), lambda sum, item: sum + F.coalesce(item["weight_grams"] * item["quantity"], F.lit(0))
    )
    return shipments.select("s.seller_id", weight.alias("_grams")).groupBy("seller_id").agg(
        F.count("*").alias("mixed_shipments"), F.sum("_grams").alias("absorbed_grams"), F.max("_grams").alias("heaviest_grams"),
        F.sum(rules.weight_fee(F.col("_grams"), tariff)).alias("waived_fees"),
    )
