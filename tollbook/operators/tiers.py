"""Wholesale volume tiers: the tier a provider's monthly volume reaches applies to the whole month."""

from pyspark.sql import DataFrame

from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.functions.dates import month_start
from tollbook.functions.money import total, cast_full_precision
from tollbook.model.rules import IS_VALID_PAYMENT

PROVIDER_MONTH_KEY = ["payment_system_id", "pricing_month"]


def with_pricing_month(payments: DataFrame) -> DataFrame:
    """Add `pricing_month`, the month whose volume each payment counts towards."""
    return with_columns(payments, pricing_month=month_start("created_at"))


def aggregate_monthly_volumes(payments: DataFrame, **aggregates: str) -> DataFrame:
    """Compute valid volume and any extra `aggregates` per provider-month, across all merchants."""
    grouped = with_pricing_month(payments.filter(IS_VALID_PAYMENT)).groupBy(
        *PROVIDER_MONTH_KEY
    )
    return grouped.agg(
        *aliased_columns(monthly_volume=total("sum(amount)"), **aggregates)
    )


def aggregate_provider_bands(tiers: DataFrame) -> DataFrame:
    """Collect each provider's rate card into a `bands` array, sorted by minimum volume, then id."""
    band_struct = """struct(min_monthly_volume, volume_tier_id, max_monthly_volume, tier_name,
                     provider_cost_rate)"""
    return tiers.groupBy("payment_system_id").agg(
        *aliased_columns(bands=f"sort_array(collect_list({band_struct}))")
    )


def matching_tier_expr(volume: str, bands: str = "bands") -> str:
    """Build an expression for the first band struct with minimum <= volume < maximum, or null."""
    return f"""get(filter({bands}, band -> band.min_monthly_volume <= {volume}
                          AND ({volume} < band.max_monthly_volume) IS NOT FALSE), 0)"""


def tier_cost_expr(volume: str, bands: str = "bands") -> str:
    """Build an expression for the whole volume's unrounded cost at its tier; null without a tier."""
    return cast_full_precision(
        f"{volume} * {matching_tier_expr(volume, bands)}.provider_cost_rate"
    )


def next_tier_expr(volume: str, bands: str = "bands") -> str:
    """Build an expression for the first band struct whose minimum exceeds the volume, or null."""
    return f"get(filter({bands}, band -> band.min_monthly_volume > {volume}), 0)"


def assign_tiers(
    volumes: DataFrame, tiers: DataFrame, volume: str = "monthly_volume"
) -> DataFrame:
    """Add the provider's `bands`, the `tier` matching the volume, and the `next_tier`."""
    with_bands = volumes.join(
        aggregate_provider_bands(tiers), "payment_system_id", "left"
    )
    return with_columns(
        with_bands, tier=matching_tier_expr(volume), next_tier=next_tier_expr(volume)
    )


def compute_monthly_tiers(payments: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return the `assign_tiers` output for provider-months with valid payments and a matching tier."""
    return assign_tiers(aggregate_monthly_volumes(payments), tiers).filter(
        "tier IS NOT NULL"
    )
