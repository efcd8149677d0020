"""Reports on the wholesale tiers reached by actual volumes, regardless of the tier assumed at booking."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import aliased_columns
from tollbook.functions.money import rate_to_percent, total
from tollbook.operators.months import with_previous_month
from tollbook.operators.tiers import PROVIDER_MONTH_KEY, compute_monthly_tiers
from tollbook.plans.reports.summaries import get_payment_groups
from tollbook.sources.tables import Source, read_table, read_tables


def load_ledger_tiers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ledger's provider-months that have valid payments and a matching tier."""
    payments, tiers = read_tables(
        spark, source, "payments", "payment_system_volume_tiers"
    )
    return compute_monthly_tiers(get_payment_groups(source, payments), tiers)


def provider_tier_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each provider's monthly volume, tier, cost rate and discount against its market rate."""
    providers = read_table(spark, source, "payment_systems")
    discount = rate_to_percent("base_market_fee_rate - tier.provider_cost_rate")
    return (
        load_ledger_tiers(spark, source)
        .join(providers, "payment_system_id")
        .selectExpr(
            "pricing_month",
            "payment_system_name",
            "monthly_volume",
            "tier.tier_name",
            "tier.min_monthly_volume AS tier_min_volume",
            "tier.max_monthly_volume AS tier_max_volume",
            f"{rate_to_percent('base_market_fee_rate')} AS market_fee_rate_pct",
            f"{rate_to_percent('tier.provider_cost_rate')} AS provider_cost_rate_pct",
            f"{discount} AS wholesale_discount_vs_market_pct_points",
        )
        .orderBy("pricing_month", "payment_system_name")
    )


def tier_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the month count and the min and max monthly volume for each provider and tier."""
    providers = read_table(spark, source, "payment_systems")
    return (
        load_ledger_tiers(spark, source)
        .join(providers, "payment_system_id")
        .groupBy("payment_system_name", "tier.tier_name")
        .agg(
            *aliased_columns(
                months_in_tier="count(*)",
                min_monthly_volume="min(monthly_volume)",
                max_monthly_volume="max(monthly_volume)",
            )
        )
        .orderBy("payment_system_name", "tier_name")
    )


def tier_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the months in which a provider changed tier, with the previous and new rates."""
    provider_months = with_previous_month(
        load_ledger_tiers(spark, source),
        "pricing_month",
        ["monthly_volume", "tier"],
        by="payment_system_id",
    )
    return provider_months.filter(
        "tier.volume_tier_id <> previous.tier.volume_tier_id"
    ).selectExpr(
        *PROVIDER_MONTH_KEY,
        "previous.monthly_volume AS previous_volume",
        "monthly_volume",
        "previous.tier.tier_name AS previous_tier_name",
        "tier.tier_name",
        "previous.tier.provider_cost_rate AS previous_cost_rate",
        "tier.provider_cost_rate",
    )


def tier_headroom(spark: SparkSession, source: Source) -> DataFrame:
    """Return each provider-month's shortfall to the next tier and volume above its current tier's minimum."""
    return load_ledger_tiers(spark, source).selectExpr(
        *PROVIDER_MONTH_KEY,
        "monthly_volume",
        "tier.tier_name",
        "tier.provider_cost_rate",
        f"{total('monthly_volume - tier.min_monthly_volume')} AS cushion",
        "next_tier.tier_name AS next_tier_name",
        "next_tier.provider_cost_rate AS next_cost_rate",
        f"{total('next_tier.min_monthly_volume - monthly_volume')} AS volume_to_next_tier",
    )
