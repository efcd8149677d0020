"""Month-over-month transaction revenue analysis. Only consecutive calendar months are compared."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.functions.money import ratio, total, sum_or_zero
from tollbook.operators.months import with_previous_month
from tollbook.operators.tiers import assign_tiers, aggregate_monthly_volumes
from tollbook.plans.reports.summaries import summarize_ledger
from tollbook.sources.tables import Source, read_tables

# Metric name -> (numerator, denominator, change unit), defined over monthly totals.
_METRICS = {
    "revenue": ("platform_transaction_revenue", "1", "percent"),
    "volume": ("gross_payment_volume", "1", "percent"),
    "accounts": ("transacting_accounts", "1", "percent"),
    "payments_per_account": ("successful_payments", "transacting_accounts", "percent"),
    "average_payment": ("gross_payment_volume", "successful_payments", "percent"),
    "margin_rate": (
        "100 * platform_transaction_revenue",
        "gross_payment_volume",
        "points",
    ),
    "client_rate": ("100 * total_client_fees", "gross_payment_volume", "points"),
    "provider_rate": ("100 * total_provider_cost", "gross_payment_volume", "points"),
}


def monthly_driver_tree(spark: SparkSession, source: Source) -> DataFrame:
    """Return the month-over-month change in revenue and its seven drivers.

    Metrics are kept as exact fractions until the final step to avoid intermediate rounding.
    """
    stack_args = ", ".join(
        f"'{metric}', {_to_hundredths(numerator)}, {_to_hundredths(denominator)}, '{unit}'"
        for metric, (numerator, denominator, unit) in _METRICS.items()
    )
    metrics = summarize_ledger(spark, source, ["payment_month"]).selectExpr(
        "payment_month",
        f"stack({len(_METRICS)}, {stack_args}) AS (metric, above, below, change_unit)",
    )
    change_numerator = "above * previous.below - previous.above * below"
    percent_change = ratio(
        f"100 * ({change_numerator})", "previous.above * below", 2, precision=27
    )
    point_change = ratio(change_numerator, "previous.below * below", 3, precision=28)
    return with_previous_month(
        metrics, "payment_month", ["above", "below"], "metric"
    ).selectExpr(
        "payment_month",
        "metric",
        f"{ratio('previous.above', 'previous.below', 3, precision=28)} AS previous_value",
        f"{ratio('above', 'below', 3, precision=28)} AS current_value",
        f"""CASE WHEN change_unit = 'points' THEN {point_change}
                 WHEN previous.below <> 0 THEN {percent_change} END AS change""",
        "change_unit",
    )


def _to_hundredths(expr: str) -> str:
    """Scale a numerator or denominator to integer hundredths so products keep all 38 digits."""
    return f"CAST(100 * {expr} AS DECIMAL(38,0))"


def revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each month's revenue change into a volume effect and a margin effect.

    The volume effect is the volume change at the previous month's margin. The margin effect is the
    residual.
    """
    return build_monthly_bridge(spark, source).select(
        "payment_month", "revenue_change", "volume_effect", "margin_effect"
    )


def build_monthly_bridge(
    spark: SparkSession, source: Source, distinct: Sequence[str] = ()
) -> DataFrame:
    """Build `revenue_bridge` rows with monthly totals and prior-month totals in `previous`."""
    monthly_totals = summarize_ledger(
        spark, source, ["payment_month"], distinct
    ).select(
        "payment_month",
        *aliased_columns(
            volume="gross_payment_volume", revenue="platform_transaction_revenue"
        ),
        "successful_payments",
        *distinct,
    )
    volume_effect_numerator = "(volume - previous.volume) * previous.revenue"
    effects = with_columns(
        with_previous_month(
            monthly_totals, "payment_month", monthly_totals.columns[1:]
        ),
        revenue_change=total("revenue - previous.revenue"),
        volume_effect=ratio(
            volume_effect_numerator, "previous.volume", 2, precision=28
        ),
    )
    return with_columns(effects, margin_effect=total("revenue_change - volume_effect"))


def provider_margin_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose the monthly margin effect by provider into tier, other cost, price and mix effects.

    `shifted_volume` is the provider's volume in excess of its previous-month share. Each month's
    rows sum to the `margin_effect` of `revenue_bridge`, up to rounding. A provider with no volume
    in the previous month has no baseline rates, so its entire effect is attributed to mix.
    """
    payments, tiers = read_tables(
        spark, source, "payments", "payment_system_volume_tiers"
    )
    fee_aggregates = {
        "cost": "sum(payment_system_fee_amount)",
        "revenue": "sum(platform_fee_amount)",
    }
    next_month = "add_months(pricing_month, 1)"
    stacked_months = assign_tiers(
        aggregate_monthly_volumes(payments, **fee_aggregates), tiers
    ).selectExpr(
        "*",
        "monthly_volume AS volume",
        f"stack(2, pricing_month, true, {next_month}, false) AS (payment_month, now)",
    )
    period_aggregates = {
        f"{prefix}{name}": sum_or_zero(f"sum({name}) FILTER (WHERE {period_filter})")
        for prefix, period_filter in {"": "now", "old_": "NOT now"}.items()
        for name in ["volume", *fee_aggregates]
    }
    rate_expr = "max(tier.provider_cost_rate) FILTER (WHERE {})".format
    comparison = stacked_months.groupBy("payment_month", "payment_system_id").agg(
        *aliased_columns(
            **period_aggregates,
            rate_cut=f"{rate_expr('NOT now')} - {rate_expr('now')}",
            has_payments="bool_or(now)",
        )
    )
    month_window = "OVER (PARTITION BY payment_month)"
    comparable_months = with_columns(
        comparison,
        has_payments=f"bool_or(has_payments) {month_window}",
        **{
            f"all_{name}": total(f"sum({name}) {month_window}")
            for name in period_aggregates
        },
    ).filter("has_payments AND all_old_volume <> 0")

    def scale_by_ratio(expr: str, numerator: str, denominator: str) -> str:
        return ratio(f"{expr} * {numerator}", denominator, 2, precision=28)

    effects = with_columns(
        comparable_months,
        shifted_volume=total(
            f"volume - {scale_by_ratio('old_volume', 'all_volume', 'all_old_volume')}"
        ),
        tier_effect=sum_or_zero("IF(old_volume = 0, 0, volume * rate_cut)"),
        cost_effect=sum_or_zero(
            f"{scale_by_ratio('old_cost', 'volume', 'old_volume')} - cost"
        ),
        own_effect=sum_or_zero(
            f"revenue - {scale_by_ratio('old_revenue', 'volume', 'old_volume')}"
        ),
    )
    baseline_revenue = scale_by_ratio("old_revenue", "all_volume", "all_old_volume")
    shifted_revenue = scale_by_ratio(
        "shifted_volume", "all_old_revenue", "all_old_volume"
    )
    return with_columns(
        effects,
        margin_effect=total(f"revenue - {baseline_revenue} - {shifted_revenue}"),
    ).select(
        "payment_month",
        "payment_system_id",
        "shifted_volume",
        "margin_effect",
        "tier_effect",
        *aliased_columns(
            other_cost_effect=total("cost_effect - tier_effect"),
            price_effect=total("own_effect - cost_effect"),
            mix_effect=total("margin_effect - own_effect"),
        ),
    )
