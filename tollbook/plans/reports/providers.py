"""Payment activity and financial KPIs by provider."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.columns import aliased_columns
from tollbook.functions.money import percent, rate_to_percent, total
from tollbook.operators.measures import (
    FEE_COLUMNS,
    select_measures,
    join_summary_to_dimension,
)
from tollbook.plans.reports.summaries import summarize_ledger
from tollbook.sources.tables import Source, read_table

_PROVIDER_KEY = ["payment_system_id"]


def provider_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return activity, success rate, fees and margin for every provider, even without payments."""
    providers = read_table(spark, source, "payment_systems")
    summary = summarize_ledger(spark, source, _PROVIDER_KEY, all_attempts=True)
    return select_measures(
        join_summary_to_dimension(providers, summary, _PROVIDER_KEY),
        "payment_system_id",
        "payment_system_name",
        "provider_type",
        f"{rate_to_percent('base_market_fee_rate')} AS base_market_fee_rate_pct",
        "all_attempts",
        "successful_payments",
        "transacting_accounts",
        "success_rate_pct",
        "gross_payment_volume",
        "average_payment_amount",
        *FEE_COLUMNS,
        "weighted_client_fee_rate_pct",
        "weighted_provider_cost_rate_pct",
        "weighted_platform_margin_rate_pct",
    ).orderBy(F.desc_nulls_last("gross_payment_volume"), "payment_system_id")


def provider_volume_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return each provider's share of the valid volume processed by known providers."""
    providers = read_table(spark, source, "payment_systems")
    volumes = summarize_ledger(spark, source, _PROVIDER_KEY, distinct=[]).join(
        providers, _PROVIDER_KEY
    )
    share = percent("gross_payment_volume", total("sum(gross_payment_volume) OVER ()"))
    return volumes.selectExpr(
        "payment_system_name",
        "gross_payment_volume",
        f"{share} AS payment_volume_share_pct",
    ).orderBy(F.desc("gross_payment_volume"), "payment_system_name")


def revenue_by_provider(spark: SparkSession, source: Source) -> DataFrame:
    """Return merchant revenue, average payment, commission and commission rate by provider."""
    providers = read_table(spark, source, "payment_systems")
    return select_measures(
        summarize_ledger(spark, source, _PROVIDER_KEY).join(providers, _PROVIDER_KEY),
        "payment_system_name AS payment_system",
        "successful_payments",
        "unique_clients",
        "gross_revenue",
        "aov",
        "total_commission",
        "net_revenue",
        "avg_ecr",
    ).orderBy(F.desc("gross_revenue"), "payment_system")


def provider_revenue_all_attempts(spark: SparkSession, source: Source) -> DataFrame:
    """Return attempted volume and booked revenue by provider, regardless of payment status."""
    return (
        read_table(spark, source, "payments")
        .groupBy(*_PROVIDER_KEY)
        .agg(
            *aliased_columns(
                gmv=total("sum(amount)"), revenue=total("sum(platform_fee_amount)")
            )
        )
        .orderBy(F.desc("revenue"), "payment_system_id")
    )
