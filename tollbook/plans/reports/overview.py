"""Platform-wide summary reports."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.functions.money import round_to_cents, percent
from tollbook.model.rules import IS_VALID_PAYMENT
from tollbook.operators.measures import DISTINCT_IDS, FEE_COLUMNS, select_measures
from tollbook.operators.selection import exact_median
from tollbook.plans.reports.summaries import get_payment_groups, summarize_ledger
from tollbook.sources.tables import Source, read_table


def headline_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of platform-wide KPIs, including the exact median payment amount."""
    median = exact_median(
        read_table(spark, source, "payments").filter(IS_VALID_PAYMENT), "amount"
    )
    return select_measures(
        summarize_ledger(spark, source, [], list(DISTINCT_IDS)),
        "successful_payments",
        *DISTINCT_IDS,
        "gross_payment_volume",
        "average_payment_amount",
        f"{round_to_cents('NULL' if median is None else str(median))} AS median_payment_amount",
        *FEE_COLUMNS,
        "merchant_net_volume",
        "weighted_client_fee_rate_pct",
        "weighted_provider_cost_rate_pct",
        "weighted_platform_margin_rate_pct",
    )


def status_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and share of all payments by status and deletion flag."""
    payments = read_table(spark, source, "payments")
    groups = get_payment_groups(source, payments)
    counts = groups.groupBy("status", "is_deleted").agg(
        *aliased_columns(payment_count="sum(payment_count)")
    )
    shares = with_columns(
        counts,
        share_of_all_payments_pct=percent(
            "payment_count", "sum(payment_count) OVER ()"
        ),
    )
    return shares.orderBy(
        ["payment_count", "status", "is_deleted"], ascending=[False, True, True]
    )
