"""Forecast each provider's monthly volume mid-month, while traffic can still be rerouted."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import clamp, with_columns
from tollbook.functions.money import total, sum_or_zero
from tollbook.operators.months import fill_missing_months
from tollbook.operators.tiers import (
    PROVIDER_MONTH_KEY,
    assign_tiers,
    aggregate_monthly_volumes,
)
from tollbook.sources.tables import Source, read_tables

OBSERVED_DAYS = 15

_RECENT_MONTHS_WINDOW = """OVER (PARTITION BY payment_system_id ORDER BY pricing_month
                          ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)"""
_PRIOR_MONTHS_WINDOW = """OVER (ORDER BY pricing_month
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def month_end_volume_forecast(
    spark: SparkSession, source: Source, *, year: int = 2025
) -> DataFrame:
    """Forecast each provider's month-end volume and tier as of day 15, for each month of `year`.

    The remaining volume is a weighted average of two projections: the month-to-date run rate and
    the trailing three-month run rate. The weight is fitted by least squares on all providers'
    earlier months, so no data after a forecast's day 15 leaks into it.
    """
    payments, tiers = read_tables(
        spark, source, "payments", "payment_system_volume_tiers"
    )
    first_month = f"DATE '{year}-01-01'"
    last_month = f"DATE '{year}-12-01'"
    volumes = aggregate_monthly_volumes(
        payments.filter(f"created_at < add_months({last_month}, 1)"),
        volume_to_date=sum_or_zero(
            f"sum(amount) FILTER (WHERE day(created_at) <= {OBSERVED_DAYS})"
        ),
    )
    months = fill_missing_months(
        volumes, "pricing_month", by="payment_system_id", last=last_month
    )

    days_in_month = "day(last_day(pricing_month))"
    days_left = f"({days_in_month} - {OBSERVED_DAYS})"
    trailing_rate = f"DOUBLE(sum(monthly_volume) {_RECENT_MONTHS_WINDOW}) / sum({days_in_month}) {_RECENT_MONTHS_WINDOW}"
    projections = with_columns(
        months,
        rest="DOUBLE(monthly_volume - volume_to_date)",
        at_own_pace=f"DOUBLE(volume_to_date) / {OBSERVED_DAYS} * {days_left}",
        at_recent_pace=f"{trailing_rate} * {days_left}",
        trading_since="min(pricing_month) OVER (PARTITION BY payment_system_id)",
    )
    delta = "(at_own_pace - at_recent_pace)"
    weight = f"""try_divide(sum({delta} * (rest - at_recent_pace)) {_PRIOR_MONTHS_WINDOW},
                            sum({delta} * {delta}) {_PRIOR_MONTHS_WINDOW})"""
    remaining_volume = (
        f"at_recent_pace + {clamp(f'coalesce({weight}, 0.5)', 0, 1)} * {delta}"
    )
    forecasts = with_columns(
        projections,
        forecast_volume=total(f"volume_to_date + {total(remaining_volume)}"),
    ).filter(f"trading_since < {first_month} AND pricing_month >= {first_month}")
    return assign_tiers(forecasts, tiers, "forecast_volume").selectExpr(
        *PROVIDER_MONTH_KEY,
        "volume_to_date",
        "monthly_volume AS actual_volume",
        "forecast_volume",
        "tier.volume_tier_id AS forecast_tier_id",
    )
