"""Shipment split and pricing of nested orders.

An order is one row whose ``items`` array holds all of its line items, so every
per-order and per-shipment quantity is computed inside that row with Spark's
higher-order array functions. Pricing therefore needs no shuffle at all: it is
a map-only plan that scales with the number of orders and is immune to hot
sellers, whose items are spread over many orders. Within an order, items are
sorted by seller once, so the work per order is O(k log k) in its item count. Per-seller and per-day
reports aggregate the priced rows afterwards with partial (map-side)
aggregation.

Shipments are the distinct ``seller_id`` values of an order (all null sellers
forming one shipment) in order of each seller's first item.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelreel.functions import clock, tariff as rules
from parcelreel.operators.materialize import evaluate_once
from parcelreel.settings import DEFAULT_TARIFF, Tariff

# Published unrounded fees; the exact type carries enough scale for any factor.
FEE_TYPE = "decimal(20,2)"
EXACT_TYPE = "decimal(30,10)"


def _bigint(v: int) -> Column:
    return F.lit(v).cast("bigint")


def with_shipments(orders: DataFrame, items: str = "items", name: str = "shipments") -> DataFrame:
    """Add the array of shipment structs of every order, in first-appearance order.

    Fields: shipment_no (1-based), seller_id, first_pos, n_items,
    item_positions, weight_grams (null when any weight or quantity is null,
    or when the total does not fit 64 bits), n_bulky_items and bulky (a null
    is_bulky counts as false).

    The items are tagged with their position and sorted by (seller, position);
    each seller's items then form one contiguous run, found where the seller
    changes. The sorted array and the run starts are materialised as columns
    first, because a lambda that refers to an array expression re-evaluates it
    for every element; with them as columns the work per order is O(k log k)
    for k items.
    """
    n = F.size(items)
    tagged = F.transform(
        F.col(items), lambda it, pos: F.struct(it["seller_id"].alias("s"), pos.alias("pos"), it.alias("it"))
    )
    df = evaluate_once(orders.withColumn("_sorted", F.array_sort(tagged)))
    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    sorted_items = F.col("_sorted")
    starts = F.filter(
        positions,
        lambda j: (j == 0) | ~F.get(sorted_items, j)["s"].eqNullSafe(F.get(sorted_items, j - 1)["s"]),
    )
    df = evaluate_once(df.withColumn("_starts", starts))
    run_starts = F.col("_starts")
    runs = F.transform(
        run_starts,
        lambda lo, g: F.slice(sorted_items, lo + 1, F.coalesce(F.get(run_starts, g + 1), n) - lo),
    )

    def summary(run: Column) -> Column:
        n_bulky = F.size(F.filter(run, lambda e: e["it"]["is_bulky"]))
        weight = F.aggregate(
            run,
            _bigint(0),
            lambda acc, e: F.try_add(acc, F.try_multiply(e["it"]["weight_grams"], e["it"]["quantity"])),
        )
        return F.struct(
            F.get(run, 0)["pos"].alias("first_pos"),
            F.get(run, 0)["s"].alias("seller_id"),
            F.size(run).alias("n_items"),
            F.transform(run, lambda e: e["pos"]).alias("item_positions"),
            weight.alias("weight_grams"),
            n_bulky.alias("n_bulky_items"),
        )

    by_first_item = F.array_sort(F.transform(runs, summary))
    shipments = F.transform(
        by_first_item,
        lambda sh, i: F.struct(
            (i + 1).alias("shipment_no"),
            sh["seller_id"].alias("seller_id"),
            sh["first_pos"].alias("first_pos"),
            sh["n_items"].alias("n_items"),
            sh["item_positions"].alias("item_positions"),
            sh["weight_grams"].alias("weight_grams"),
            sh["n_bulky_items"].alias("n_bulky_items"),
            (sh["n_bulky_items"] > 0).alias("bulky"),
        ),
    )
    return evaluate_once(df.withColumn(name, shipments).drop("_sorted", "_starts"))


def net_amount_of(items: Column) -> Column:
    """Sum of unit_price * quantity - discount; null when any of them is null.

    Arithmetic that would overflow 64 bits gives null instead of failing the
    whole job, so such an order is reported as unpriceable.
    """
    return F.aggregate(
        items,
        _bigint(0),
        lambda acc, it: F.try_add(acc, F.try_subtract(F.try_multiply(it["unit_price"], it["quantity"]), it["discount"])),
    )


def has_items(items: Column) -> Column:
    return F.coalesce(F.size(items) > 0, F.lit(False))


def weighed_fee(weight_fee: Column, tariff: Tariff) -> Column:
    """Exact fee of a normal shipment of a priced order: base and weight fee, dearer at night, plus payment.

    Null when the weight fee or the business time is missing.
    """
    # The night factor keeps its exact decimal value; fees are rounded half to even from the exact value.
    factor = F.when(F.col("night"), F.lit(Decimal(tariff.night_factor))).otherwise(F.lit(Decimal(1)))
    fee = F.try_add(F.col("base_fee"), weight_fee).cast("decimal(20,0)") * factor + F.col("payment_fee")
    return F.when(weight_fee.isNotNull() & F.col("local_time").isNotNull(), fee).try_cast(EXACT_TYPE)


def exact_sum(fees: Column) -> Column:
    """Sum of exact fees; null when one is null or the sum does not fit."""
    return F.aggregate(fees, F.lit(0).cast(EXACT_TYPE), lambda acc, fee: F.try_add(acc, fee).try_cast(EXACT_TYPE))


def charged_total(exact_total: Column, tariff: Tariff) -> Column:
    """The rounded order total, capped; null when the total is."""
    rounded = F.bround(exact_total, 0).try_cast("bigint")
    return F.when(rounded > tariff.order_cap, _bigint(tariff.order_cap)).otherwise(rounded)


def price(orders: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Attach every pricing stage to an order table.

    Input: one row per order with ``order_pos`` (or any unique key), the order
    fields and ``items``. Added columns: local_time, parsed, local_hour, night,
    net_amount, is_plus, free, base_fee, payment_fee, shipments (with
    weight_fee, raw_fee and shipping_fee per shipment), status ('ok'/'error'),
    n_shipments, raw_total, total_shipping_fee and capped.

    The priority is exemption, then bulky, then the weight/night/payment
    formula. A value that the taken branch needs and that is null or
    unparseable makes that shipment's fee null and the order an 'error';
    values of branches not taken never matter.
    """
    # The destination city never affects the price (the tier does), so it is not read.
    df = (
        orders.drop("destination_city")
        .withColumn("local_time", clock.business_time(F.col("created_at"), tariff.zone))
        .withColumn("parsed", F.col("local_time").isNotNull())
        .withColumn("local_hour", F.hour("local_time"))
        .withColumn("night", clock.is_night(F.col("local_time"), tariff.night_start_hour, tariff.night_end_hour))
        .withColumn("net_amount", F.when(has_items(F.col("items")), net_amount_of(F.col("items"))))
        .withColumn("is_plus", rules.is_free_membership(F.col("membership"), tariff))
        .withColumn("free", F.col("is_plus") | (F.col("net_amount") >= tariff.free_threshold))
        .withColumn("base_fee", rules.base_fee(F.col("city_tier"), tariff))
        .withColumn("payment_fee", rules.payment_fee(F.col("payment_method"), tariff))
    )
    # Materialise the order-level values the per-shipment lambda reads, so they
    # are computed once per order rather than once per shipment.
    df = with_shipments(evaluate_once(df), name="_base_shipments")

    def fee(s: Column) -> Column:
        wfee = rules.weight_fee(s["weight_grams"], tariff)
        exact = (
            F.when(F.col("free").isNull(), F.lit(None))
            .when(F.col("free"), F.lit(0))
            .when(s["bulky"], F.lit(tariff.bulky_fee))
            .otherwise(weighed_fee(wfee, tariff))
        ).try_cast(EXACT_TYPE)
        kept = ["shipment_no", "seller_id", "first_pos", "n_items", "item_positions",
                "weight_grams", "n_bulky_items", "bulky"]
        return F.struct(
            *[s[k].alias(k) for k in kept],
            wfee.alias("weight_fee"),
            exact.alias("exact_fee"),
            exact.try_cast(FEE_TYPE).alias("raw_fee"),
            F.bround(exact, 0).try_cast("bigint").alias("shipping_fee"),
        )

    df = df.withColumn("shipments", F.transform(F.col("_base_shipments"), fee)).drop("_base_shipments")
    ok = has_items(F.col("items")) & ~F.exists(F.col("shipments"), lambda s: s["exact_fee"].isNull())
    exact_total = exact_sum(F.col("shipments")["exact_fee"])
    rounded = F.bround(F.col("_exact_total"), 0).try_cast("bigint")
    priced = (
        df.withColumn("status", F.when(ok, F.lit("ok")).otherwise(F.lit("error")))
        .withColumn("_exact_total", F.when(ok, exact_total))
        .withColumn("raw_total", F.col("_exact_total").try_cast(FEE_TYPE))
        .withColumn("n_shipments", F.when(ok, F.size("shipments")))
        .withColumn("total_shipping_fee", F.when(ok, charged_total(F.col("_exact_total"), tariff)))
        .withColumn("capped", F.when(ok, rounded > tariff.order_cap))
        .drop("_exact_total")
    )
    return evaluate_once(priced)


def result_shipments(shipments: Column) -> Column:
    """The published shipment list: seller and rounded fee, in shipment order."""
    return F.transform(
        shipments, lambda s: F.struct(s["seller_id"].alias("seller_id"), s["shipping_fee"].alias("shipping_fee"))
    )


def priced_orders(orders: DataFrame, tariff: Tariff = DEFAULT_TARIFF, keys: tuple[str, ...] = ("order_pos",)) -> DataFrame:
    """One published result per order: key columns, order_id, status, shipments, total."""
    p = price(orders, tariff)
    ok = F.col("status") == "ok"
    return p.select(
        *keys,
        "order_id",
        "status",
        F.when(ok, F.col("n_shipments")).alias("n_shipments"),
        F.when(ok, result_shipments(F.col("shipments"))).alias("shipments"),
        F.when(ok, F.col("total_shipping_fee")).alias("total_shipping_fee"),
    )


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per line item with its 0-based ``item_pos``; empty orders give none."""
    return orders.select(
        "order_pos", F.posexplode("items").alias("item_pos", "item"),
        "order_id", "created_at", "city_tier", "membership", "payment_method",
    ).select(
        "order_pos", F.col("item_pos").cast("int").alias("item_pos"), "order_id", "created_at",
        "city_tier", "membership", "payment_method", "item.*",
    )


def shipment_rows(priced: DataFrame, *cols: str) -> DataFrame:
    """Flatten the per-order shipments array of a priced table to one row per shipment."""
    return priced.select("order_pos", *cols, F.explode("shipments").alias("s")).select(
        "order_pos", *cols, "s.*"
    )
