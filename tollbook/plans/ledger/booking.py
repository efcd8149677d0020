"""Booking job: price the feed and upsert it into the ledger that downstream reports read."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.errors import DataError
from tollbook.functions.columns import (
    with_columns,
    first_matching_label,
    aliased_columns,
)
from tollbook.model.rules import CONSISTENCY_CHECKS
from tollbook.model.schemas import MODEL_SCHEMAS, RAW_PAYMENT_COLUMNS
from tollbook.operators.counting import ConditionCounter
from tollbook.operators.numbering import get_next_id, with_row_numbers
from tollbook.operators.skew import lookup_join
from tollbook.operators.tiers import PROVIDER_MONTH_KEY, with_pricing_month
from tollbook.operators.versions import get_latest_versions
from tollbook.plans.ledger.restatement import compute_restated_months
from tollbook.plans.ledger.upserts import find_overlap
from tollbook.plans.pricing.steps import (
    HAS_USABLE_AMOUNT,
    attach_client_rate,
    require_unique_rates,
    split_fees,
    build_subscription_terms,
)
from tollbook.sources.partitions import write_book_table
from tollbook.sources.releases import publishing
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import (
    Source,
    conform_to_schema,
    read_tables,
    with_generated_columns,
)

_PRICING_COLUMNS = ["monthly_pricing_id", "provider_cost_rate"]

# Reasons for rejecting a payment version, in priority order. The first match is reported.
_REJECT_REASONS = {
    "bad_amount": f"NOT {HAS_USABLE_AMOUNT}",
    "no_tier": "monthly_pricing_id IS NULL",
    "no_subscription": "tariff_id IS NULL",
    "missing_rate": "client_fee_rate IS NULL",
    "fee_below_cost": "client_fee_rate < provider_cost_rate",
    "rate_too_large": "client_fee_rate >= 1",
}


def book_feed_into_ledger(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Price the feed, upsert it into the ledger, and reprice every affected provider-month.

    Publishes the full updated ledger as `payments`, partitioned by month, with `booked_versions`,
    `booked_monthly_pricing` and `rejected_versions`. A rejected version does not replace the
    existing row, but still counts towards its month's tier. Returns the ledger with each row's
    `booking_action`: `inserted`, `replaced`, `repriced` at its month's new cost rate, or `kept`.
    """
    ledger, feed, tiers = read_tables(
        spark, source, "payments", "payment_attempts", "payment_system_volume_tiers"
    )
    subscriptions, profiles, conditions = read_tables(
        spark,
        source,
        "subscriptions",
        "account_risk_profiles",
        "tariff_payment_conditions",
    )
    require_unique_rates(profiles, conditions)

    with publishing(spark, output) as release:
        max_ids = _get_max_ids(ledger)
        next_payment_id = get_next_id(max_ids, "payment_id")
        # New pricing records get unused ids, so the pricing id identifies rows priced by this run.
        next_pricing_id = get_next_id(max_ids, "monthly_pricing_id")
        is_newly_priced = f"monthly_pricing_id >= {next_pricing_id}"

        versions = with_pricing_month(
            get_latest_versions(feed).select(*RAW_PAYMENT_COLUMNS)
        )
        versions = materialize(versions, "versions")
        incoming = versions.filter("amount IS NOT NULL")
        months, _, already_booked = compute_restated_months(
            ledger, incoming, tiers, next_id=next_payment_id
        )
        pricing_records = release.write(
            "booked_monthly_pricing", _build_pricing_records(months, next_pricing_id)
        )
        prices = pricing_records.filter("volume_tier_id IS NOT NULL").select(
            *PROVIDER_MONTH_KEY, *_PRICING_COLUMNS
        )

        terms = build_subscription_terms(subscriptions, profiles)
        with_rates = attach_client_rate(versions, terms, conditions)
        with_rates = lookup_join(with_rates, prices, PROVIDER_MONTH_KEY, "left")
        validated = materialize(
            with_columns(with_rates, reason=first_matching_label(_REJECT_REASONS)),
            "assessed",
        )
        rejected = validated.filter("reason IS NOT NULL").select(
            *RAW_PAYMENT_COLUMNS, "reason"
        )
        release.write("rejected_versions", rejected)

        accepted = validated.filter("reason IS NULL")
        actions = release.write(
            "booked_versions", _classify_booking_actions(accepted, already_booked)
        )
        replacements = materialize(
            actions.filter("booking_action = 'replaced'"), "replacing"
        )
        retained = find_overlap(ledger, replacements, next_payment_id).kept
        merged = conform_to_schema(split_fees(accepted), "payments").unionByName(
            _reprice(retained, prices)
        )
        violations = ConditionCounter(
            {
                name: f"{is_newly_priced} AND {check}"
                for name, check in CONSISTENCY_CHECKS.items()
            }
        )
        booked = write_book_table(release, "payments", merged, violations.watch)
        if any(violations.counts.values()):
            raise DataError(
                f"the booked payments do not reconcile: {violations.counts}"
            )

    return _with_booking_action(booked, actions, is_newly_priced, next_payment_id)


def _get_max_ids(ledger: DataFrame) -> DataFrame:
    """Materialize the maximum payment id and pricing id as one row, using a single scan."""
    max_id_aggs = aliased_columns(
        payment_id="max(payment_id)", monthly_pricing_id="max(monthly_pricing_id)"
    )
    return materialize(ledger.agg(*max_id_aggs), "highest-ids").coalesce(1)


def _build_pricing_records(months: DataFrame, first_id: int) -> DataFrame:
    affected_months = months.filter("is_touched").selectExpr(
        *PROVIDER_MONTH_KEY,
        "restated_volume AS monthly_volume",
        "volume_tier_id",
        "provider_cost_rate",
    )
    numbered = with_row_numbers(
        affected_months, PROVIDER_MONTH_KEY, "monthly_pricing_id", first_id
    )
    return numbered.select("monthly_pricing_id", *affected_months.columns)


def _classify_booking_actions(
    accepted: DataFrame, already_booked: DataFrame
) -> DataFrame:
    existing = already_booked.selectExpr("payment_id", "'replaced' AS booking_action")
    return (
        accepted.select("payment_id")
        .join(existing, "payment_id", "left")
        .fillna("inserted")
    )


def _with_booking_action(
    booked: DataFrame, actions: DataFrame, is_newly_priced: str, next_payment_id: int
) -> DataFrame:
    """Add `booking_action`. Unchanged and new rows are identified by id range and skip the join."""
    is_new = f"payment_id >= {next_payment_id}"
    classified_by_id = with_columns(
        booked.filter(f"NOT ({is_newly_priced}) OR {is_new}"),
        booking_action=f"IF({is_new}, 'inserted', 'kept')",
    )
    unclassified = booked.filter(
        f"{is_newly_priced} AND (NOT ({is_new}) OR payment_id IS NULL)"
    )
    joined = unclassified.join(actions.filter(f"NOT ({is_new})"), "payment_id", "left")
    return classified_by_id.unionByName(joined.fillna({"booking_action": "repriced"}))


def _reprice(booked: DataFrame, prices: DataFrame) -> DataFrame:
    """Reprice booked rows at their month's new rate, leaving them unchanged if there is none."""
    with_original = with_columns(
        booked, as_booked=f"struct({', '.join(booked.columns)})"
    ).drop(*_PRICING_COLUMNS)
    priced = lookup_join(
        with_pricing_month(with_original), prices, PROVIDER_MONTH_KEY, "left"
    )
    repriced = with_generated_columns(split_fees(priced), "payments")
    return repriced.selectExpr(
        *(
            f"IF(monthly_pricing_id IS NULL, as_booked.{name}, {name}) AS {name}"
            for name in MODEL_SCHEMAS["payments"]
        )
    )
