"""Compare merchants' observed payment activity with their risk profiles."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.functions.money import ratio, total
from tollbook.model.rules import IS_VALID_PAYMENT
from tollbook.operators.measures import aggregate_payment_totals
from tollbook.sources.tables import Source, read_tables


def risk_surcharge_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each merchant's risk surcharge covers its expected chargeback loss."""
    payments, profiles = read_tables(spark, source, "payments", "account_risk_profiles")
    exposure = with_columns(
        aggregate_payment_totals(
            payments.filter(IS_VALID_PAYMENT), ["account_id"]
        ).join(profiles, "account_id"),
        risk_surcharge_revenue=total("surcharges"),
        loss=total("gross_payment_volume * chargeback_rate"),
    )
    return exposure.selectExpr(
        "account_id",
        "risk_level",
        "gross_payment_volume",
        "risk_surcharge_revenue",
        "loss AS expected_chargeback_loss",
        "risk_surcharge_revenue >= loss AS is_covered",
        f"{total('platform_transaction_revenue - loss')} AS risk_adjusted_revenue",
    )


def refund_rate_monitor(
    spark: SparkSession,
    source: Source,
    *,
    window_days: int = 90,
    min_payments: int = 10,
) -> DataFrame:
    """Flag the days on which a merchant's trailing refund rate exceeds twice its expected rate."""
    payments, profiles = read_tables(spark, source, "payments", "account_risk_profiles")
    daily_counts = (
        payments.filter("NOT is_deleted AND status IN ('succeeded', 'refunded')")
        .groupBy("account_id", *aliased_columns(alert_date="CAST(created_at AS DATE)"))
        .agg(
            *aliased_columns(
                settled="count(*)", refunded="count_if(status = 'refunded')"
            )
        )
    )

    def rolling_sum_expr(column: str) -> str:
        # Subtracting two running totals is O(1) per row; a sliding frame would be re-summed each row.
        sum_prefix = f"sum({column}) OVER (PARTITION BY account_id ORDER BY alert_date RANGE BETWEEN"
        running_total = f"{sum_prefix} UNBOUNDED PRECEDING AND CURRENT ROW)"
        total_before_window = (
            f"{sum_prefix} UNBOUNDED PRECEDING AND {window_days} PRECEDING)"
        )
        return f"{running_total} - coalesce({total_before_window}, 0)"

    observed_rate = ratio("refunded_payments", "settled_payments", 6, precision=7)
    return (
        with_columns(
            daily_counts,
            settled_payments=rolling_sum_expr("settled"),
            refunded_payments=rolling_sum_expr("refunded"),
        )
        .filter(f"settled_payments >= {min_payments}")
        .join(profiles, "account_id")
        .filter("refunded_payments > 2 * refund_rate * settled_payments")
        .selectExpr(
            "account_id",
            "alert_date",
            "settled_payments",
            "refunded_payments",
            f"{observed_rate} AS observed_refund_rate",
            "refund_rate AS expected_refund_rate",
        )
    )
