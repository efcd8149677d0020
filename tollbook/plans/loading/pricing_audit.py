"""Reconcile a delivery's monthly pricing records against its own payments and tiers."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import (
    with_columns,
    first_matching_label,
    aliased_columns,
)
from tollbook.functions.dates import month_start
from tollbook.functions.money import sum_or_zero
from tollbook.model.rules import IS_VALID_PAYMENT
from tollbook.model.schemas import MONTHLY_PRICING
from tollbook.operators.skew import lookup_join
from tollbook.plans.loading.records import cast_records
from tollbook.sources.scratch import materialize, materialize_with_cleanup
from tollbook.sources.tables import Source, read_table

_TIERS_TABLE = "payment_system_volume_tiers"
_PROVIDER_KEY = ["delivery_no", "payment_system_id"]
_MONTH_KEY = [*_PROVIDER_KEY, "pricing_month"]

# The first matching check is reported. A comparison with null counts as a mismatch.
_AUDIT_CHECKS = {
    "missing": "pricing_records = 0",
    "repeated": "pricing_records > 1",
    "no_tier": "due IS NULL",
    "wrong_tier": "(stated.volume_tier_id = due.volume_tier_id) IS NOT TRUE",
    "wrong_rate": "(stated.provider_cost_rate = due.provider_cost_rate) IS NOT TRUE",
    "wrong_volume": "(stated.monthly_volume = actual_volume) IS NOT TRUE",
    "ok": "true",
}


def delivered_pricing_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each delivered provider-month's stated volume, tier and rate with expected values.

    All parseable records are included, even duplicates and those from rejected deliveries. If a
    month has several pricing records, the first supplies the stated values. `mismatched_payments`
    counts valid payments that reference a different pricing record or cost rate.
    """
    records = read_table(spark, source, "csv_records")
    return materialize_with_cleanup(spark, lambda: _audit(records), "pricing-audit")


def _audit(records: DataFrame) -> DataFrame:
    typed = with_columns(
        cast_records(records, [MONTHLY_PRICING, "payments", _TIERS_TABLE]).drop(
            "record_text"
        ),
        pricing_month=month_start("coalesce(pricing_month, DATE(created_at))"),
    )
    typed = materialize(typed, "typed")
    typed = typed.filter("unreadable IS NULL AND payment_system_id IS NOT NULL")
    is_pricing_record = f"target_table = '{MONTHLY_PRICING}'"
    auditable = typed.filter(
        f"pricing_month IS NOT NULL AND ({is_pricing_record} OR {IS_VALID_PAYMENT})"
    )

    pricing_struct = (
        "struct(monthly_pricing_id, monthly_volume, volume_tier_id, provider_cost_rate)"
    )
    months = auditable.groupBy(*_MONTH_KEY).agg(
        *aliased_columns(
            pricing_records=f"count_if({is_pricing_record})",
            stated=f"min_by({pricing_struct}, record_id) FILTER (WHERE {is_pricing_record})",
            actual_volume=sum_or_zero("sum(amount)"),
            payments=f"count_if({IS_VALID_PAYMENT})",
        )
    )
    months = materialize(months, "months")

    join_keys = [*_MONTH_KEY, "monthly_pricing_id", "provider_cost_rate"]
    payment_counts = (
        auditable.filter(IS_VALID_PAYMENT)
        .groupBy(*join_keys)
        .agg(*aliased_columns(matching="count(*)"))
    )
    return (
        months.select("*", "stated.monthly_pricing_id", "stated.provider_cost_rate")
        .join(payment_counts, join_keys, "left")
        .join(
            _find_expected_tiers(
                typed.filter(f"target_table = '{_TIERS_TABLE}'"), months
            ),
            _MONTH_KEY,
            "left",
        )
        .select(
            *_MONTH_KEY,
            "pricing_records",
            *aliased_columns(
                stated_volume="stated.monthly_volume",
                stated_tier_id="stated.volume_tier_id",
                stated_cost_rate="stated.provider_cost_rate",
                actual_volume="actual_volume",
                due_tier_id="due.volume_tier_id",
                due_cost_rate="due.provider_cost_rate",
                mismatched_payments="payments - coalesce(matching, 0)",
                finding=first_matching_label(_AUDIT_CHECKS),
            ),
        )
    )


def _find_expected_tiers(tiers: DataFrame, months: DataFrame) -> DataFrame:
    """Match monthly volumes to delivered tiers, breaking ties by lowest minimum, then record id."""
    matching_tiers = lookup_join(
        tiers.drop("pricing_month"),
        months.select(*_MONTH_KEY, "actual_volume"),
        _PROVIDER_KEY,
        spread_by="record_id",
        where="min_monthly_volume <= actual_volume"
        " AND (actual_volume < max_monthly_volume) IS NOT FALSE",
    )
    expected_tier = (
        "min_by((volume_tier_id, provider_cost_rate), (min_monthly_volume, record_id))"
    )
    return matching_tiers.groupBy(*_MONTH_KEY).agg(*aliased_columns(due=expected_tier))
