"""Parameters of the shipping tariff and of the credits catalog."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Tariff:
    """Shipping tariff; the defaults are the marketplace's published rules."""

    zone: str = "Asia/Tehran"
    # Base fee per shipment by exact city tier; any other tier pays the default.
    tier_fees: tuple[tuple[str, int], ...] = (("tehran", 25_000), ("provincial_capital", 35_000))
    default_base_fee: int = 50_000
    weight_allowance_grams: int = 1_000
    weight_step_grams: int = 500
    weight_step_fee: int = 5_000
    free_threshold: int = 500_000
    free_membership: str = "plus"
    bulky_fee: int = 150_000
    night_start_hour: int = 23
    night_end_hour: int = 6
    night_factor: Decimal = Decimal("1.1")
    online_method: str = "online"
    payment_fee: int = 10_000
    order_cap: int = 200_000
    # Values that orders should carry; pricing accepts any other text silently.
    known_tiers: tuple[str, ...] = ("tehran", "provincial_capital", "other")
    known_payment_methods: tuple[str, ...] = ("online", "cash_on_delivery")
    tier_of_city: tuple[tuple[str, str], ...] = (("تهران", "tehran"),)


@dataclass(frozen=True)
class CatalogConfig:
    """Credits catalog parameters; the reference year is pinned, never the clock."""

    reference_year: int = 2026
    max_age: int = 100
    require_birth_year: bool = True
    categories: tuple[str, ...] = ("actor", "actress")
    default_page_size: int = 50
    max_page_size: int = 500

    @property
    def min_birth_year(self) -> int:
        return self.reference_year - self.max_age


DEFAULT_TARIFF = Tariff()
DEFAULT_CATALOG = CatalogConfig()
