"""Monthly merchant statements."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import with_columns
from tollbook.functions.dates import month_start
from tollbook.functions.money import total, sum_or_zero
from tollbook.operators.measures import aggregate_payment_totals, roll_up
from tollbook.sources.releases import publishing
from tollbook.sources.tables import Source, read_tables

_STATEMENT_KEY = ["account_id", "statement_month"]
_MONEY_COLUMNS = [
    "gross_payment_volume",
    "total_client_fees",
    "merchant_net_volume",
    "refunded_amount",
]


def build_statements(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build one row per known account and month with non-deleted payments. Refunds are not subtracted."""
    non_deleted = with_columns(
        payments.filter("NOT is_deleted"), statement_month=month_start("created_at")
    )
    provider_totals = aggregate_payment_totals(
        non_deleted,
        [*_STATEMENT_KEY, "payment_system_id"],
        refunded_amount="sum(amount) FILTER (WHERE status = 'refunded')",
    )
    # Repartition by account once so the join, rollup and running total share the partitioning.
    matched_totals = provider_totals.repartition("account_id").join(
        accounts.select("account_id"), "account_id"
    )
    monthly_totals = roll_up(
        matched_totals,
        _STATEMENT_KEY,
        payment_systems_used="count_if(successful_payments > 0)",
        refunded_amount="sum(refunded_amount)",
    ).selectExpr(
        *_STATEMENT_KEY,
        "all_attempts AS attempts",
        "successful_payments",
        "payment_systems_used",
        *(f"{sum_or_zero(name)} AS {name}" for name in _MONEY_COLUMNS),
    )
    running_total = "sum(merchant_net_volume) OVER (PARTITION BY account_id ORDER BY statement_month)"
    return with_columns(monthly_totals, cumulative_net_volume=total(running_total))


def merchant_monthly_statements(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish every merchant's monthly statement across all providers, partitioned by month."""
    statements = build_statements(*read_tables(spark, source, "payments", "accounts"))
    with publishing(spark, output) as release:
        rebalanced = statements.hint("rebalance", "statement_month")
        return release.write("merchant_statements", rebalanced, by="statement_month")
