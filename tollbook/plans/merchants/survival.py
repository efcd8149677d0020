"""Survival analysis of tariff spells, the continuous periods a merchant spends on one tariff.

Using only completed spells would underestimate durations, since the long ones are still open.
Open spells are therefore right-censored (Kaplan-Meier), and upgrade, downgrade and closure are
treated as competing risks (Aalen-Johansen).
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollbook.functions.columns import (
    with_columns,
    first_matching_label,
    aliased_columns,
)
from tollbook.functions.dates import epoch_micros, timestamp_literal
from tollbook.operators.periods import PERIOD_COLUMNS, resolve_overlapping_periods
from tollbook.operators.sequences import Sequences, running_max, running_min
from tollbook.operators.skew import lookup_join
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import Source, read_tables

_MICROS_PER_DAY = 86_400_000_000
_CURVE_KEY = ["company_size", "tariff_id"]

# Events that end a spell, in order of precedence. A spell that matches none is censored.
_END_EVENT_CONDITIONS = {
    "closure": "paid_till = closed_at",
    "upgrade": "next.valid_from = paid_till AND next.monthly_price > monthly_price",
    "downgrade": "next.valid_from = paid_till AND next.monthly_price < monthly_price",
}
_REPORTED_EVENTS = ["upgrade", "downgrade", "closure"]
_AS_OF = datetime(2026, 7, 1)

# Allow for floating-point error when comparing a product of doubles with 0.5.
_MEDIAN_THRESHOLD = 0.5 + 1e-12


def tariff_survival(
    spark: SparkSession, source: Source, *, as_of: datetime = _AS_OF
) -> DataFrame:
    """Estimate survival and each end event's cumulative incidence by company size and tariff.

    Each row covers the spells of one duration in days, rounded up, and its probabilities include
    that day. A spell that is open at `as_of`, lapses, or is followed by a tariff of the same price
    is censored; it is still at risk on its last day.
    """
    tables = read_tables(spark, source, "accounts", "subscriptions", "tariffs")
    event_count_exprs = {
        f"{event}s": f"count_if(ending = '{event}')" for event in _REPORTED_EVENTS
    }
    event_table = build_tariff_spells(*tables, as_of).groupBy(
        *_CURVE_KEY, "duration_days"
    )
    event_table = event_table.agg(
        *aliased_columns(
            spells="count(*)", **event_count_exprs, censored="count_if(ending IS NULL)"
        )
    )

    # Window partitions stay small because each curve has at most one row per day.
    curve_window = Window.partitionBy(*_CURVE_KEY).orderBy("duration_days")
    at_risk = F.sum("spells").over(
        Window.partitionBy(*_CURVE_KEY).orderBy(F.desc("duration_days"))
    )
    survival_probability = F.product(
        F.expr("(at_risk - spells + censored) / at_risk")
    ).over(curve_window)
    curves = event_table.withColumn("at_risk", at_risk).withColumn(
        "stay_probability", survival_probability
    )
    curves = curves.withColumn(
        "arrived", F.lag("stay_probability", 1, 1.0).over(curve_window)
    )
    cumulative_incidences = (
        F.sum(F.expr(f"arrived * {event}s / at_risk"))
        .over(curve_window)
        .alias(f"{event}_probability")
        for event in _REPORTED_EVENTS
    )
    return curves.select(
        *_CURVE_KEY,
        "duration_days",
        "at_risk",
        *event_count_exprs,
        "censored",
        "stay_probability",
        *cumulative_incidences,
    )


def tariff_stay_lengths(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = _AS_OF,
    horizon_days: int = 730,
) -> DataFrame:
    """Estimate median and restricted mean spell duration and days lost per event, by size and tariff.

    `median_days` is null if estimated survival stays above 0.5. `expected_days` is the area under
    the `tariff_survival` curve up to `horizon_days`, or up to the longest observed spell if that
    is shorter, with Greenwood's standard error. Expected days and days lost sum to that horizon.
    """
    if horizon_days < 1:
        raise ValueError("the horizon must be at least one day")
    descending_window = (
        f"OVER (PARTITION BY {', '.join(_CURVE_KEY)} ORDER BY duration_days DESC)"
    )
    curves = with_columns(
        tariff_survival(spark, source, as_of=as_of),
        day=f"least(duration_days, {horizon_days})",
        ended=" + ".join(f"{event}s" for event in _REPORTED_EVENTS),
    )
    steps = with_columns(
        curves, width=f"coalesce(lag(day) {descending_window} - day, 0)"
    )
    areas = with_columns(
        steps, area_after=f"sum(stay_probability * width) {descending_window}"
    )
    variance_term = (
        "try_divide(area_after * area_after * ended / at_risk, at_risk - ended)"
    )
    return areas.groupBy(*_CURVE_KEY).agg(
        *aliased_columns(
            stays="max(at_risk)",
            ended_stays="sum(ended)",
            median_days=f"min(duration_days) FILTER (WHERE stay_probability <= {_MEDIAN_THRESHOLD!r}D)",
            horizon_days="max(day)",
            expected_days="min(day) + max(area_after)",
            expected_days_error=f"sqrt(coalesce(sum({variance_term}), 0))",
            **{
                f"days_lost_to_{event}": f"sum({event}_probability * width)"
                for event in _REPORTED_EVENTS
            },
        )
    )


def build_tariff_spells(
    accounts: DataFrame, subscriptions: DataFrame, tariffs: DataFrame, as_of: datetime
) -> DataFrame:
    """Merge renewals and overlaps into one row per spell of a known account on a known tariff.

    An account is observed until it closes or until `as_of`. Each spell has `duration_days` and an
    `ending`, which is null if the spell is censored.
    """
    periods = resolve_overlapping_periods(
        subscriptions.select(*PERIOD_COLUMNS, "tariff_id")
    )
    periods = materialize(periods, "stretches")
    for lookup in (
        accounts.select("account_id", "company_size", "closed_at"),
        tariffs.select("tariff_id", "monthly_price"),
    ):
        join_keys = lookup.columns[:1]
        spread_by = "account_id, valid_from"
        periods = lookup_join(periods, lookup, join_keys, spread_by=spread_by)
    observed_periods = with_columns(
        periods, paid_till=f"least(paid_till, closed_at, {timestamp_literal(as_of)})"
    )

    is_spell_start = "NOT previous <=> struct(valid_from AS paid_till, tariff_id)"
    spell_continues = "next.valid_from = paid_till AND next.tariff_id = tariff_id"
    final_periods = (
        Sequences.of(
            observed_periods.filter("valid_from < paid_till"),
            ["account_id"],
            ["valid_from"],
        )
        .preceding(previous=running_max("struct(paid_till, tariff_id)"))
        .preceding(opened_at=running_max(f"IF({is_spell_start}, valid_from, NULL)"))
        .following(next=running_min("struct(valid_from, tariff_id, monthly_price)"))
        .rows()
        .filter(f"({spell_continues}) IS NOT TRUE")
    )
    duration_micros = f"{epoch_micros('paid_till')} - {epoch_micros(f'IF({is_spell_start}, valid_from, opened_at)')}"
    duration_days = f"int(({duration_micros} - 1) DIV {_MICROS_PER_DAY} + 1)"
    outcome_columns = aliased_columns(
        duration_days=duration_days, ending=first_matching_label(_END_EVENT_CONDITIONS)
    )
    return final_periods.select("account_id", *_CURVE_KEY, *outcome_columns)
