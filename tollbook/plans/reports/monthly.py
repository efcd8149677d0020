"""Monthly platform reports. Window functions run on monthly aggregates, not individual payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.functions.money import percent, total
from tollbook.operators.measures import FEE_COLUMNS, select_measures, with_payment_month
from tollbook.plans.reports.summaries import get_payment_groups, summarize_ledger
from tollbook.sources.tables import Source, read_table


def monthly_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly payment activity, success rate, fees, weighted rates and running totals."""
    return select_measures(
        summarize_ledger(spark, source, ["payment_month"], all_attempts=True),
        "payment_month",
        "all_attempts",
        "successful_payments",
        "transacting_accounts",
        "success_rate_pct",
        "gross_payment_volume",
        "average_payment_amount",
        *FEE_COLUMNS,
        "merchant_net_volume",
        "risk_surcharge_revenue",
        "weighted_client_fee_rate_pct",
        "weighted_provider_cost_rate_pct",
        "weighted_platform_margin_rate_pct",
        f"{_cumulative_sum_expr('gross_payment_volume')} AS cumulative_gross_payment_volume",
        f"{_cumulative_sum_expr('platform_transaction_revenue')} AS cumulative_platform_revenue",
    ).orderBy("payment_month")


def _cumulative_sum_expr(measure: str) -> str:
    return total(f"sum({measure}) OVER (ORDER BY payment_month)")


def monthly_status_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return each status's share of non-deleted payments per month."""
    groups = get_payment_groups(source, read_table(spark, source, "payments"))
    by_month_status = with_payment_month(groups.filter("NOT is_deleted")).groupBy(
        "payment_month", "status"
    )
    counts = by_month_status.agg(*aliased_columns(payment_count="sum(payment_count)"))
    month_total = "sum(payment_count) OVER (PARTITION BY payment_month)"
    shares = with_columns(
        counts, monthly_status_share_pct=percent("payment_count", month_total)
    )
    return shares.orderBy("payment_month", F.desc("payment_count"), "status")


def revenue_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return merchant gross revenue, commission and net revenue by month."""
    return select_measures(
        summarize_ledger(spark, source, ["payment_month"]),
        "date_format(payment_month, 'yyyy-MM') AS payment_month",
        "successful_payments",
        "unique_clients",
        "gross_revenue",
        "total_commission",
        "net_revenue",
    ).orderBy("payment_month")
