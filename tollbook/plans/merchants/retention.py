"""Merchant cohort retention, churn and revenue lost to churn."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import with_columns, aliased_columns, union_all
from tollbook.functions.dates import (
    FIRST_MONTH,
    LAST_MONTH,
    date_literal,
    month_start,
    month_range,
    months_apart,
)
from tollbook.functions.money import percent, total, sum_or_zero
from tollbook.model.rules import IS_VALID_PAYMENT
from tollbook.operators.measures import aggregate_payment_totals, with_payment_month
from tollbook.operators.months import fill_missing_months
from tollbook.sources.tables import Source, read_table, read_tables


def _aggregate_monthly_revenue(payments: DataFrame) -> DataFrame:
    """Aggregate platform `revenue` for each account and month with valid payments."""
    valid_payments = with_payment_month(
        payments.filter(f"{IS_VALID_PAYMENT} AND account_id IS NOT NULL")
    )
    return aggregate_payment_totals(
        valid_payments, ["account_id", "payment_month"]
    ).selectExpr(
        "account_id", "payment_month", "platform_transaction_revenue AS revenue"
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute merchant and revenue retention by first-payment month and age, including inactive months."""
    monthly_revenue = with_columns(
        _aggregate_monthly_revenue(read_table(spark, source, "payments")),
        cohort_month="min(payment_month) OVER (PARTITION BY account_id)",
    )
    activity = monthly_revenue.groupBy("cohort_month", "payment_month").agg(
        *aliased_columns(
            active_accounts="count(*)", platform_revenue=total("sum(revenue)")
        )
    )
    cohort_window = "OVER (PARTITION BY cohort_month ORDER BY payment_month)"
    cohorts = with_columns(
        fill_missing_months(activity, "payment_month", by="cohort_month"),
        cohort_accounts=f"first(active_accounts) {cohort_window}",
        first_revenue=f"first(platform_revenue) {cohort_window}",
    )
    return cohorts.selectExpr(
        "cohort_month",
        f"{months_apart('cohort_month', 'payment_month')} AS months_since",
        "cohort_accounts",
        "active_accounts",
        "platform_revenue",
        f"{percent('active_accounts', 'cohort_accounts')} AS account_retention_pct",
        f"{percent('platform_revenue', 'first_revenue')} AS revenue_retention_pct",
    )


def monthly_account_churn(
    spark: SparkSession,
    source: Source,
    *,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Report new accounts, closed accounts and lost annual revenue per month and company size."""
    accounts, payments = read_tables(spark, source, "accounts", "payments")
    first_month_expr, last_month_expr = (
        month_start(date_literal(month)) for month in (first_month, last_month)
    )
    lifetimes = accounts.filter(
        "closed_at IS NULL OR closed_at > created_at"
    ).selectExpr(
        "account_id",
        "company_size",
        f"{month_start('created_at')} AS opened_in",
        f"{month_start('closed_at')} AS closed_in",
    )
    closures = lifetimes.filter("closed_in IS NOT NULL").withColumnRenamed(
        "closed_in", "churn_month"
    )
    in_trailing_year = (
        "payment_month >= add_months(churn_month, -12) AND payment_month < churn_month"
    )
    union_inputs = [
        lifetimes.selectExpr(
            "company_size", "opened_in AS churn_month", "true AS opens"
        ),
        with_columns(closures, closes="true", was_open="opened_in < churn_month"),
        _aggregate_monthly_revenue(payments)
        .join(closures, "account_id")
        .filter(in_trailing_year),
        with_columns(
            lifetimes.select("company_size").distinct(),
            churn_month=f"explode({month_range(first_month_expr, last_month_expr)})",
        ),
    ]
    monthly_totals = (
        union_all(union_inputs)
        .groupBy("churn_month", "company_size")
        .agg(
            *aliased_columns(
                new_accounts="count_if(opens)",
                closed_accounts="count_if(closes)",
                churned="count_if(was_open)",
                lost_revenue=sum_or_zero("sum(revenue)"),
            )
        )
    )
    net_growth = "new_accounts - closed_accounts"
    closing_count = (
        f"sum({net_growth}) OVER (PARTITION BY company_size ORDER BY churn_month)"
    )
    return (
        with_columns(
            monthly_totals, opening_accounts=f"{closing_count} - ({net_growth})"
        )
        .filter(
            f"churn_month >= {first_month_expr} AND churn_month <= {last_month_expr}"
        )
        .selectExpr(
            "churn_month",
            "company_size",
            "opening_accounts",
            "new_accounts",
            "closed_accounts",
            f"{percent('churned', 'opening_accounts')} AS churn_rate_pct",
            "lost_revenue",
        )
    )
