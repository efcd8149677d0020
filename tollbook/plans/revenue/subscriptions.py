"""Subscription revenue, and total platform revenue including the transaction margin."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import (
    with_columns,
    first_matching_label,
    aliased_columns,
    union_all,
)
from tollbook.functions.dates import (
    FIRST_MONTH,
    LAST_MONTH,
    date_literal,
    month_start,
    month_range,
)
from tollbook.functions.money import ratio, total, sum_or_zero
from tollbook.operators.measures import aggregate_payment_totals, with_payment_month
from tollbook.operators.months import fill_missing_months
from tollbook.operators.periods import PERIOD_COLUMNS, join_effective_period
from tollbook.sources.tables import Source, read_tables

# Conditions that classify a change in an account's monthly price. The first match applies.
_MRR_MOVEMENT_CONDITIONS = {
    "new_mrr": "old_price = 0",
    "lost_mrr": "price = 0",
    "expansion_mrr": "price > old_price",
    "contraction_mrr": "true",
}


def total_platform_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute transaction margin plus subscription fees (prorated by day) per ledger month."""
    payments, subscriptions, tariffs = read_tables(
        spark, source, "payments", "subscriptions", "tariffs"
    )
    monthly_totals = aggregate_payment_totals(
        with_payment_month(payments), ["payment_month"]
    )
    margins = monthly_totals.selectExpr(
        "payment_month AS revenue_month",
        f"{sum_or_zero('platform_transaction_revenue')} AS margin",
    )
    # Represent each period as a positive price delta at its start and a negative one at its end,
    # so it needs only two rows regardless of how many months it spans.
    price_changes = (
        subscriptions.filter("valid_from < paid_till")
        .join(tariffs, "tariff_id")
        .selectExpr(
            "monthly_price", "stack(2, valid_from, 1, paid_till, -1) AS (time, sign)"
        )
        .selectExpr(
            f"{month_start('time')} AS revenue_month",
            "sign * monthly_price AS change",
            "day(time) - 1 AS days_before",
        )
    )
    monthly_summary = (
        union_all([fill_missing_months(margins, "revenue_month"), price_changes])
        .groupBy("revenue_month")
        .agg(
            *aliased_columns(
                transaction_revenue=total("sum(margin)"),
                change=sum_or_zero("sum(change)"),
                days_not_in_effect=sum_or_zero("sum(change * days_before)"),
            )
        )
    )
    days_in_month = "day(last_day(revenue_month))"
    closing_mrr = total("sum(change) OVER (ORDER BY revenue_month)")
    prorated_fees = ratio(
        f"{closing_mrr} * {days_in_month} - days_not_in_effect",
        days_in_month,
        2,
        precision=28,
    )
    return (
        with_columns(monthly_summary, subscription_revenue=prorated_fees)
        .filter("transaction_revenue IS NOT NULL")
        .selectExpr(
            "revenue_month",
            "transaction_revenue",
            "subscription_revenue",
            f"{total('transaction_revenue + subscription_revenue')} AS total_revenue",
        )
    )


def subscription_revenue_movements(
    spark: SparkSession,
    source: Source,
    *,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Split changes in monthly recurring revenue (MRR) into new, expansion, contraction and lost.

    Each account's month-end price is compared with its price at the end of the previous month.
    """
    subscriptions, tariffs = read_tables(spark, source, "subscriptions", "tariffs")
    first, last = (
        month_start(date_literal(month)) for month in (first_month, last_month)
    )
    periods = subscriptions.join(tariffs, "tariff_id", "left").select(
        *PERIOD_COLUMNS, "monthly_price"
    )
    # An account's price can only change in months where one of its periods starts or ends.
    month_ends = (
        subscriptions.selectExpr(
            "account_id", "stack(2, valid_from, paid_till) AS time"
        )
        .selectExpr(
            "account_id",
            f"greatest({month_start('time')}, add_months({first}, -1)) AS revenue_month",
        )
        .filter(f"revenue_month <= {last}")
        .distinct()
        .selectExpr(
            "*",
            "add_months(revenue_month, 1)::TIMESTAMP_NTZ - INTERVAL 1 MICROSECOND AS instant",
        )
    )
    prices = with_columns(
        join_effective_period(
            month_ends, periods, at="instant", event_id="revenue_month"
        ),
        price="coalesce(monthly_price, 0)",
        old_price=(
            "coalesce(lag(monthly_price) OVER (PARTITION BY account_id ORDER BY revenue_month), 0)"
        ),
    )
    price_changes = prices.selectExpr(
        "revenue_month",
        "price - old_price AS change",
        f"{first_matching_label(_MRR_MOVEMENT_CONDITIONS)} AS movement",
    )
    calendar = spark.sql(f"SELECT explode({month_range(first, last)}) AS revenue_month")
    sum_exprs = {
        name: f"sum(change) FILTER (WHERE movement = '{name}')"
        for name in _MRR_MOVEMENT_CONDITIONS
    }
    monthly_movements = (
        union_all([price_changes, calendar])
        .groupBy("revenue_month")
        .agg(
            *aliased_columns(
                **{name: sum_or_zero(expr) for name, expr in sum_exprs.items()}
            )
        )
    )
    net_change = total(" + ".join(_MRR_MOVEMENT_CONDITIONS))
    return (
        with_columns(
            monthly_movements,
            closing_mrr=total(f"sum({net_change}) OVER (ORDER BY revenue_month)"),
        )
        .filter(f"revenue_month >= {first}")
        .selectExpr(
            "revenue_month",
            f"{total(f'closing_mrr - {net_change}')} AS opening_mrr",
            "new_mrr",
            "expansion_mrr",
            "contraction_mrr",
            "lost_mrr",
            "closing_mrr",
        )
    )
