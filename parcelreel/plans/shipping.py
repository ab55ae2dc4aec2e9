"""Shipping jobs over the typed order feed (``shop_orders``).

Each function takes a Spark session and the folder holding the input tables
and returns a DataFrame; none of them collects data. All per-order work is
narrow (see ``operators.shipments``); only the per-seller, per-day and
duplicate-id reports shuffle, and those aggregate partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreel.functions.tariff import is_free_membership
from parcelreel.operators import invoices, policies
from parcelreel.operators import shipments as ship
from parcelreel.settings import DEFAULT_TARIFF, Tariff
from parcelreel.sources.tables import read_table, spread


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "shop_orders"))


def _priced(spark: SparkSession, tables_dir: str, tariff: Tariff) -> DataFrame:
    return ship.price(_orders(spark, tables_dir), tariff)


def price_orders(spark: SparkSession, tables_dir: str, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """One result per order: status, shipments with rounded fees and the capped total."""
    return ship.priced_orders(_orders(spark, tables_dir), tariff)


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested orders flattened to one row per line item."""
    return ship.order_lines(_orders(spark, tables_dir))


def shipment_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (order, seller) shipment in first-appearance order."""
    orders = ship.with_shipments(_orders(spark, tables_dir).select("order_pos", "items"))
    return ship.shipment_rows(orders).select(
        "order_pos", "first_pos", "shipment_no", "seller_id", "n_items", "item_positions"
    )


def shipment_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total grams per shipment; null when any weight or quantity is missing."""
    orders = ship.with_shipments(_orders(spark, tables_dir).select("order_pos", "items"))
    return ship.shipment_rows(orders).select("order_pos", "first_pos", "seller_id", "weight_grams")


def shipment_bulky(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a shipment holds a bulky item, and how many it holds."""
    orders = ship.with_shipments(_orders(spark, tables_dir).select("order_pos", "items"))
    return ship.shipment_rows(orders).select("order_pos", "first_pos", "seller_id", "bulky", "n_bulky_items")


def weight_fee(spark: SparkSession, tables_dir: str, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Weight surcharge of each shipment."""
    return ship.shipment_rows(_priced(spark, tables_dir, tariff)).select(
        "order_pos", "first_pos", "weight_grams", "weight_fee"
    )


def shipment_fee(spark: SparkSession, tables_dir: str, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Unrounded and rounded fee of each shipment before the order cap."""
    return ship.shipment_rows(_priced(spark, tables_dir, tariff)).select(
        "order_pos", "first_pos", "seller_id", "raw_fee", "shipping_fee"
    )


def base_fee(spark: SparkSession, tables_dir: str, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Base fee of each order from its exact city tier."""
    from parcelreel.functions.tariff import base_fee as fee

    return _orders(spark, tables_dir).select("order_pos", "city_tier", fee(F.col("city_tier"), tariff).alias("base_fee"))


def payment_fee(spark: SparkSession, tables_dir: str, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Payment surcharge of each order."""
    from parcelreel.functions.tariff import payment_fee as fee

    return _orders(spark, tables_dir).select(
        "order_pos", "payment_method", fee(F.col("payment_method"), tariff).alias("payment_fee")
    )


def business_time(spark: SparkSession, tables_dir: str, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """created_at converted to business wall time, with a parse flag."""
    from parcelreel.functions.clock import business_time as to_local

    local = to_local(F.col("created_at"), tariff.zone)
    return _orders(spark, tables_dir).select(
        "order_pos", "created_at", local.isNotNull().alias("parsed"), local.alias("local_time")
    )


def night_orders(spark: SparkSession, tables_dir: str, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Local hour and night flag of each order."""
    from parcelreel.functions.clock import business_time as to_local, is_night

    local = to_local(F.col("created_at"), tariff.zone)
    return _orders(spark, tables_dir).select(
        "order_pos",
        F.hour(local).alias("local_hour"),
        is_night(local, tariff.night_start_hour, tariff.night_end_hour).alias("night"),
    )


def order_net_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net amount and item count of every order that has items."""
    return (
        _orders(spark, tables_dir)
        .where(ship.has_items(F.col("items")))
        .select("order_pos", F.size("items").alias("n_items"), ship.net_amount_of(F.col("items")).alias("net_amount"))
    )


def free_shipping(spark: SparkSession, tables_dir: str, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Whether each order with items ships free, by membership or net amount."""
    member = is_free_membership(F.col("membership"), tariff)
    amounts = _orders(spark, tables_dir).where(ship.has_items(F.col("items"))).select(
        "order_pos", ship.net_amount_of(F.col("items")).alias("net_amount"), member.alias("is_plus")
    )
    return amounts.withColumn("free", F.col("is_plus") | (F.col("net_amount") >= tariff.free_threshold))


def order_total_cap(spark: SparkSession, tables_dir: str, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Unrounded sum, capped rounded total and cap flag of every priceable order."""
    return _priced(spark, tables_dir, tariff).where(F.col("status") == "ok").select(
        "order_pos", "n_shipments", "raw_total", "total_shipping_fee", "capped"
    )


def shipping_summary(spark: SparkSession, tables_dir: str, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """One row of totals over all priced orders."""
    return summarize(ship.priced_orders(_orders(spark, tables_dir), tariff))


def summarize(results: DataFrame) -> DataFrame:
    """Orders, zero-total orders, sum of totals and unpriceable orders of a result table."""
    ok = F.col("status") == "ok"
    return results.agg(
        F.count_if(ok).alias("orders"),
        F.count_if(ok & (F.col("total_shipping_fee") == 0)).alias("free_orders"),
        F.coalesce(F.sum(F.when(ok, F.col("total_shipping_fee"))), F.lit(0).cast("bigint")).alias("total_fees"),
        F.count_if(F.col("status") == "error").alias("error_orders"),
    )


def duplicate_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids found on two or more orders, with their feed positions."""
    return (
        _orders(spark, tables_dir)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count("*").alias("n_orders"), F.sort_array(F.collect_list("order_pos")).alias("order_positions"))
        .where(F.col("n_orders") >= 2)
    )


def seller_shipping_fees(spark: SparkSession, tables_dir: str, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Per seller: shipments, charged and bulky-charged shipments and rounded fees.

    A hot seller is harmless here: the aggregate is partial per task before
    the shuffle, so each task ships one row per seller it saw.
    """
    priced = _priced(spark, tables_dir, tariff).where(F.col("status") == "ok")
    rows = ship.shipment_rows(priced, "free")
    bulky_charged = (~F.col("free")) & F.col("bulky")
    return rows.groupBy("seller_id").agg(
        F.count("*").alias("shipments"),
        F.count_if(F.col("shipping_fee") > 0).alias("charged_shipments"),
        F.count_if(bulky_charged).alias("bulky_shipments"),
        F.sum("shipping_fee").alias("fees"),
    )


def daily_shipping_report(spark: SparkSession, tables_dir: str, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Per local business date: orders, free orders, night orders and capped totals."""
    priced = _priced(spark, tables_dir, tariff).where(F.col("status") == "ok")
    return priced.groupBy(F.to_date("local_time").alias("business_date")).agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("total_shipping_fee") == 0).alias("free_orders"),
        F.count_if(F.col("night")).alias("night_orders"),
        F.sum("total_shipping_fee").alias("total_fees"),
    )


def order_warnings(spark: SparkSession, tables_dir: str, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Orders with unknown or contradictory data that pricing accepts, with what they are charged.

    One row per order and warning: an unknown city tier or payment method, or
    a city whose tier should be another one.
    """
    tier, method = F.col("city_tier"), F.col("payment_method")

    def unless(fine: Column, warning: str, value: Column) -> Column:
        return F.when(~F.coalesce(fine, F.lit(False)), F.struct(F.lit(warning).alias("warning"), value.alias("value")))

    warnings = [
        unless(tier.isin(*tariff.known_tiers), "unknown_city_tier", tier),
        unless(method.isin(*tariff.known_payment_methods), "unknown_payment_method", method),
        *[
            F.when(F.col("destination_city") == city, unless(tier == right, "city_tier_conflict", tier))
            for city, right in tariff.tier_of_city
        ],
    ]
    doubtful = _orders(spark, tables_dir).withColumn("_warnings", F.array_compact(F.array(*warnings)))
    priced = ship.price(doubtful.where(F.size("_warnings") > 0), tariff)
    return priced.select("order_pos", "order_id", "total_shipping_fee", F.explode("_warnings").alias("w")).select(
        "order_pos", "w.warning", "order_id", "w.value", "total_shipping_fee"
    )


def shipping_policy_comparison(spark: SparkSession, tables_dir: str, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Income from shipping under each alternative rule for bulky goods, against the current rules."""
    return policies.compare(_priced(spark, tables_dir, tariff), tariff)


def order_invoices(spark: SparkSession, tables_dir: str, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Invoice lines of every priced order, the order cap as a discount line of its own."""
    return invoices.invoice_lines(price_orders(spark, tables_dir, tariff))


def bulky_absorption(spark: SparkSession, tables_dir: str, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Per seller, the weight that ships at no charge beside bulky goods."""
    return invoices.bulky_absorption(_priced(spark, tables_dir, tariff), tariff)
