"""Approximate aggregates using mergeable sketches, so shuffle size does not grow with row count."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import clamp, aliased_columns
from tollbook.functions.money import round_to_cents, total
from tollbook.model.rules import IS_VALID_PAYMENT
from tollbook.operators.measures import with_payment_month
from tollbook.sources.tables import Source, read_table

_QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}


def approx_active_accounts(
    spark: SparkSession, source: Source, *, sketch_bits: int = 13
) -> DataFrame:
    """Estimate the distinct merchants active in the trailing 30 days, per provider and day.

    Daily HyperLogLog sketches are merged over the window. With 13 bits their standard error is
    about 1.2%; each additional bit doubles their size and divides the error by 1.4.
    """
    daily_sketches = (
        read_table(spark, source, "payments")
        .filter(f"{IS_VALID_PAYMENT} AND account_id IS NOT NULL")
        .groupBy(
            "payment_system_id",
            *aliased_columns(activity_date="CAST(created_at AS DATE)"),
        )
        .agg(
            *aliased_columns(
                payments="count(*)",
                accounts=f"hll_sketch_agg(account_id, {sketch_bits})",
            )
        )
    )
    window = "OVER (PARTITION BY payment_system_id ORDER BY activity_date RANGE 29 PRECEDING)"
    return daily_sketches.selectExpr(
        "payment_system_id",
        "activity_date",
        f"sum(payments) {window} AS payments_30d",
        f"hll_sketch_estimate(hll_union_agg(accounts) {window}) AS active_accounts_30d",
    )


def approx_amount_quantiles(
    spark: SparkSession, source: Source, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate the p50, p90 and p99 payment amounts per provider and month.

    The relative rank error is at most `1 / accuracy`.
    """
    valid_payments = with_payment_month(
        read_table(spark, source, "payments").filter(IS_VALID_PAYMENT)
    )
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    monthly_stats = valid_payments.groupBy("payment_system_id", "payment_month").agg(
        *aliased_columns(
            successful_payments="count(*)",
            estimates=f"percentile_approx(DOUBLE(amount), array({probabilities}), {accuracy})",
            smallest="min(amount)",
            largest="max(amount)",
        )
    )
    # The sketch stores doubles, which lose precision past 15 digits, so clamp to the observed range.
    quantile_exprs = (
        f"{round_to_cents(clamp(total(f'estimates[{index}]'), 'smallest', 'largest'))} AS {name}"
        for index, name in enumerate(_QUANTILES)
    )
    return monthly_stats.selectExpr(
        "* EXCEPT (estimates, smallest, largest)", *quantile_exprs
    )
