"""Provider month-end close: tier history and invoice adjustments for late payments and refunds.

A booked payment is effective from its creation until the feed records a version of it, and each
version is effective until the next. A late-arriving payment therefore adds to its month's existing
ledger volume. Only valid payments with a non-null, non-negative amount are included.
"""

from pyspark.sql import DataFrame, SparkSession

from tollbook.errors import OptionError
from tollbook.functions.columns import with_columns, aliased_columns, union_all
from tollbook.functions.dates import month_start
from tollbook.functions.money import total, sum_or_zero
from tollbook.model.rules import IS_VALID_PAYMENT
from tollbook.operators.history import (
    period_window_expr,
    build_signed_changelog,
    build_volume_history,
)
from tollbook.operators.tiers import PROVIDER_MONTH_KEY, with_pricing_month
from tollbook.plans.ledger.upserts import find_overlap
from tollbook.plans.pricing.steps import HAS_USABLE_AMOUNT
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import Source, read_tables

_COUNTS_TOWARD_VOLUME = f"{IS_VALID_PAYMENT} AND {HAS_USABLE_AMOUNT}"
_FACT_COLUMNS = [*PROVIDER_MONTH_KEY, "amount"]
_PREVIOUS_VOLUME = total("monthly_volume - volume_change")


def provider_invoices(
    spark: SparkSession, source: Source, *, grace_days: int = 5
) -> DataFrame:
    """Compute each provider's invoice at month close and the adjustments at later closes.

    A month closes `grace_days` after it ends, using data recorded before the `closes_on` date.
    Later changes are billed at the next close, so late-arriving versions never alter an existing
    line. Lines that close after the end of the feed are still provisional.

    `amount_due` is the `volume_cost` of the volume change at the current rate, plus the
    `tier_true_up` on previously billed volume. A month's lines sum to its final cost, rounded once.
    Nothing is due for a month while it has no matching tier.
    """
    if grace_days < 0:
        raise OptionError("a month cannot close before it ends")
    next_close_month = month_start(f"date_sub(CAST(recorded_at AS DATE), {grace_days})")
    close_history = _load_volume_history(
        spark, source, f"greatest(pricing_month, {next_close_month})"
    )
    costs = with_columns(
        close_history,
        cost=sum_or_zero("monthly_volume * tier.provider_cost_rate"),
        recosted=sum_or_zero(f"{_PREVIOUS_VOLUME} * tier.provider_cost_rate"),
    )
    return with_columns(
        costs, billed=sum_or_zero(period_window_expr("lag(cost)"))
    ).select(
        *PROVIDER_MONTH_KEY,
        *aliased_columns(
            closes_on=f"date_add(add_months(period, 1), {grace_days})",
            line_type="IF(period = pricing_month, 'invoice', 'adjustment')",
        ),
        *("payments_change", "volume_change", "monthly_volume"),
        *("tier.volume_tier_id", "tier.provider_cost_rate"),
        *aliased_columns(
            volume_cost=total("cost - recosted"),
            tier_true_up=total("recosted - billed"),
            amount_due=total("cost - billed"),
        ),
    )


def tier_crossings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days on which a provider-month moved to a higher or lower tier.

    Tiers are compared at the end of each day. `left_on` is the date of the next crossing, or null
    for the current tier. `tier_true_up` is the cost change from applying the new rate to the volume
    as of the previous day; it is null unless both the previous and the new tier exist.
    """
    daily_history = _load_volume_history(spark, source, "CAST(recorded_at AS DATE)")
    crossings = with_columns(daily_history, previous=period_window_expr("lag(tier)"))
    crossings = crossings.filter(
        "tier.volume_tier_id IS DISTINCT FROM previous.volume_tier_id"
    )
    rate_change = "(tier.provider_cost_rate - previous.provider_cost_rate)"
    return crossings.select(
        *PROVIDER_MONTH_KEY,
        *aliased_columns(
            entered_on="period", left_on=period_window_expr("lead(period)")
        ),
        *("successful_payments", "monthly_volume"),
        *("tier.volume_tier_id", "tier.provider_cost_rate"),
        *aliased_columns(
            previous_tier_id="previous.volume_tier_id",
            tier_true_up=total(f"{_PREVIOUS_VOLUME} * {rate_change}"),
            after_month_end="period >= add_months(pricing_month, 1)",
        ),
    )


def _load_volume_history(
    spark: SparkSession, source: Source, period_expr: str
) -> DataFrame:
    ledger, feed, tiers = read_tables(
        spark, source, "payments", "payment_attempts", "payment_system_volume_tiers"
    )
    versions = with_pricing_month(feed.fillna({"is_deleted": False}))
    changelogs = [
        build_signed_changelog(versions, _COUNTS_TOWARD_VOLUME, _FACT_COLUMNS),
        _build_ledger_changelog(ledger, feed),
    ]
    return build_volume_history(union_all(changelogs), tiers, period_expr)


def _build_ledger_changelog(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Emit an insert when each booked payment is created and a retraction when the feed replaces it."""
    booked = with_pricing_month(ledger.filter(_COUNTS_TOWARD_VOLUME)).select(
        "payment_id", "created_at", *_FACT_COLUMNS
    )
    first_versions = feed.groupBy("payment_id").agg(
        *aliased_columns(replaced_at="min(updated_at)")
    )
    first_versions = materialize(first_versions, "first-versions")
    replaced, _ = find_overlap(booked, first_versions)
    insert_columns = aliased_columns(sign="1", recorded_at="created_at")
    retraction_columns = aliased_columns(
        sign="-1", recorded_at="greatest(created_at, replaced_at)"
    )
    retractions = replaced.join(first_versions, "payment_id").select(
        *_FACT_COLUMNS, *retraction_columns
    )
    return booked.select(*_FACT_COLUMNS, *insert_columns).unionByName(retractions)
