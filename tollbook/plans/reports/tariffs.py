"""Payment activity, financial KPIs and subscriber counts by tariff."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import aliased_columns
from tollbook.functions.money import rate_to_percent
from tollbook.operators.measures import (
    FEE_COLUMNS,
    select_measures,
    join_summary_to_dimension,
)
from tollbook.operators.versions import get_latest_subscriptions
from tollbook.plans.reports.summaries import summarize_ledger
from tollbook.sources.tables import Source, read_table, read_tables


def tariff_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return KPIs by the tariff recorded on each payment, including tariffs with no payments."""
    tariffs = read_table(spark, source, "tariffs")
    distinct_measures = ["transacting_accounts", "payment_systems_used"]
    summary = summarize_ledger(spark, source, ["tariff_id"], distinct_measures)
    return select_measures(
        join_summary_to_dimension(tariffs, summary, ["tariff_id"]),
        "tariff_id",
        "tariff_name",
        "monthly_price",
        "successful_payments",
        *distinct_measures,
        "gross_payment_volume",
        "average_payment_amount",
        *FEE_COLUMNS,
        "risk_surcharge_revenue",
        "weighted_base_client_fee_rate_pct",
        "weighted_effective_client_fee_rate_pct",
        "weighted_provider_cost_rate_pct",
        "weighted_platform_margin_rate_pct",
    ).orderBy("tariff_id")


def tariff_provider_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compare listed rates with actual activity and margin for each tariff and provider pair."""
    conditions, tariffs, providers = read_tables(
        spark, source, "tariff_payment_conditions", "tariffs", "payment_systems"
    )
    join_keys = ["tariff_id", "payment_system_id"]
    listed_rates = conditions.join(tariffs, "tariff_id").join(
        providers, "payment_system_id"
    )
    matrix = join_summary_to_dimension(
        listed_rates, summarize_ledger(spark, source, join_keys), join_keys
    )
    return select_measures(
        matrix.orderBy("tariff_id", "payment_system_name"),
        "tariff_name",
        "payment_system_name",
        f"{rate_to_percent('client_fee_rate')} AS base_client_fee_rate_pct",
        f"{rate_to_percent('discount_from_market_rate')} AS discount_from_market_pct_points",
        "successful_payments",
        "transacting_accounts",
        "gross_payment_volume",
        "weighted_risk_surcharge_rate_pct",
        "weighted_provider_cost_rate_pct",
        "weighted_platform_margin_rate_pct",
        "platform_transaction_revenue",
    )


def latest_tariff_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count merchants by the tariff and status of their latest subscription."""
    subscriptions, tariffs = read_tables(spark, source, "subscriptions", "tariffs")
    return (
        get_latest_subscriptions(subscriptions)
        .groupBy("tariff_id", "status")
        .agg(*aliased_columns(accounts="count(*)"))
        .join(tariffs, "tariff_id")
        .orderBy("tariff_id", "status")
        .selectExpr(
            "tariff_name", "monthly_price", "status AS subscription_status", "accounts"
        )
    )
