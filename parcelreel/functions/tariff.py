"""Tariff rules as Column expressions: base, weight and payment fees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelreel.settings import Tariff


def base_fee(city_tier: Column, tariff: Tariff) -> Column:
    """Base fee of a shipment by exact city tier; unknown or null tiers pay the default."""
    fee_map = F.create_map(*[x for tier, fee in tariff.tier_fees for x in (F.lit(tier), F.lit(fee).cast("bigint"))])
    return F.coalesce(F.try_element_at(fee_map, city_tier), F.lit(tariff.default_base_fee).cast("bigint"))


def weight_fee(weight_grams: Column, tariff: Tariff) -> Column:
    """A step fee for every started step above the free allowance; null weight stays null."""
    allowance = F.lit(tariff.weight_allowance_grams).cast("bigint")
    extra = F.greatest(F.try_subtract(weight_grams, allowance), F.lit(0).cast("bigint"))
    steps = F.ceil(extra / F.lit(tariff.weight_step_grams))
    return F.when(weight_grams.isNotNull(), F.try_multiply(steps, F.lit(tariff.weight_step_fee).cast("bigint")))


def payment_fee(payment_method: Column, tariff: Tariff) -> Column:
    """Zero for exactly the online method, the payment fee for anything else or null."""
    return F.when(payment_method == tariff.online_method, F.lit(0).cast("bigint")).otherwise(
        F.lit(tariff.payment_fee).cast("bigint")
    )


def is_free_membership(membership: Column, tariff: Tariff) -> Column:
    """Membership that ships free, compared exactly; null is not free."""
    return F.coalesce(membership == tariff.free_membership, F.lit(False))
