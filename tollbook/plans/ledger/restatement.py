"""Restate provider costs after changes. One late payment can change a provider-month's tier."""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import with_columns, aliased_columns, union_all
from tollbook.functions.dates import date_literal
from tollbook.functions.money import round_to_cents, total, sum_or_zero
from tollbook.model.rules import IS_VALID_PAYMENT
from tollbook.model.schemas import RAW_PAYMENT_COLUMNS
from tollbook.operators.tiers import (
    PROVIDER_MONTH_KEY,
    assign_tiers,
    with_pricing_month,
)
from tollbook.operators.versions import get_latest_versions
from tollbook.plans.ledger.upserts import find_overlap
from tollbook.sources.partitions import PartitionedTable
from tollbook.sources.releases import Draft, Release, publishing
from tollbook.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    new_scratch_path,
)
from tollbook.sources.tables import Source, read_tables

RESTATED_PAYMENTS_TABLE = "restated_payments"
RESTATED_PRICING_TABLE = "restated_monthly_pricing"

_RESTATEMENT_COLUMNS = [
    "booked_volume",
    "restated_volume",
    "booked_cost",
    "volume_tier_id",
    "provider_cost_rate",
]


def restate_touched_months(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    months_per_step: int = 12,
) -> DataFrame:
    """Recompute costs for the provider-months affected by new, late or changed feed payments.

    Results are upserted into `restated_payments` and `restated_monthly_pricing` in batches of
    `months_per_step` calendar months. Each provider-month stores a digest of its payments and rate,
    so a restarted run skips those whose digest is unchanged and processes the rest.
    """
    output = output or new_scratch_path(spark, "trial")
    return materialize_with_cleanup(
        spark,
        lambda: _restate(spark, source, output, months_per_step),
        "touched-months",
    )


def compute_restated_months(
    ledger: DataFrame,
    incoming: DataFrame,
    tiers: DataFrame,
    prior_restatements: DataFrame | None = None,
    next_id: int | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the affected date range's provider-months, merged raw payments and replaced rows.

    Months that gain or lose a payment version are flagged `is_touched`. Months in
    `prior_restatements` are included even if they no longer have any payments. The replaced rows
    are materialized, so using them does not rescan the ledger. See `find_overlap` for `next_id`.
    """
    prior_restatements = (
        incoming.filter("false") if prior_restatements is None else prior_restatements
    ).select(*PROVIDER_MONTH_KEY)
    replaced, unchanged = find_overlap(with_pricing_month(ledger), incoming, next_id)
    replaced = materialize(replaced, "replaced")
    unchanged = unchanged.filter(
        _month_range_predicate(
            "created_at",
            _collect_pricing_months(
                union_all([incoming, replaced, prior_restatements])
            ),
        )
    )
    months = materialize(
        _compare_months(incoming, replaced, unchanged, prior_restatements, tiers),
        "months",
    )
    return months, unchanged.select(*incoming.columns).unionByName(incoming), replaced


def _restate(
    spark: SparkSession, source: Source, output: str, months_per_step: int
) -> DataFrame:
    ledger, feed, tiers = read_tables(
        spark, source, "payments", "payment_attempts", "payment_system_volume_tiers"
    )
    versions = (
        get_latest_versions(feed)
        .filter("amount IS NOT NULL")
        .select(*RAW_PAYMENT_COLUMNS)
    )
    incoming = materialize(with_pricing_month(versions), "incoming")
    current_release = Release(spark, output)
    months, restated, _ = compute_restated_months(
        ledger, incoming, tiers, current_release.get(RESTATED_PRICING_TABLE)
    )

    pending = _find_pending_months(months, current_release)
    for batch in batched(_collect_pricing_months(pending), months_per_step):
        with publishing(spark, output) as release:
            payments = restated.filter(_month_range_predicate("created_at", batch))
            _upsert_restated_costs(
                release,
                payments,
                pending.filter(_month_range_predicate("pricing_month", batch)),
            )

    pricing = Release(spark, output).get(
        RESTATED_PRICING_TABLE, with_columns(months, restated_cost=total("NULL"))
    )
    affected = pricing.join(
        months.filter("is_touched"), PROVIDER_MONTH_KEY, "left_semi"
    )
    return affected.select(*PROVIDER_MONTH_KEY, *_RESTATEMENT_COLUMNS, "restated_cost")


def _collect_pricing_months(df: DataFrame) -> list[date]:
    return sorted(month for (month,) in df.select("pricing_month").distinct().collect())


def _month_range_predicate(column: str, months: Sequence[date]) -> str:
    """Build a range filter spanning `months` (sorted ascending) to allow predicate pushdown."""
    if not months:
        return "false"
    first = date_literal(months[0])
    last = date_literal(months[-1])
    return f"{column} >= {first} AND {column} < add_months({last}, 1)"


def _find_pending_months(months: DataFrame, release: Release) -> DataFrame:
    """Return affected provider-months not yet stored, plus stored ones whose digest is stale."""
    if RESTATED_PRICING_TABLE not in release:
        return months.filter("is_touched")
    digests = release[RESTATED_PRICING_TABLE].selectExpr(
        *PROVIDER_MONTH_KEY, "digest AS stored_digest"
    )
    joined = months.join(digests, PROVIDER_MONTH_KEY, "left")
    return materialize(
        joined.filter("coalesce(digest <> stored_digest, is_touched)"), "pending"
    )


def _compare_months(
    incoming: DataFrame,
    replaced: DataFrame,
    unchanged: DataFrame,
    prior_restatements: DataFrame,
    tiers: DataFrame,
) -> DataFrame:
    """Compare provider-months before and after the merge, flagging any that gain or lose a row."""
    booked_columns = [*incoming.columns, "payment_system_fee_amount", "true AS before"]
    combined = union_all(
        [
            unchanged.selectExpr(*booked_columns, "true AS after"),
            replaced.selectExpr(*booked_columns, "false AS after"),
            incoming.selectExpr("*", "false AS before", "true AS after"),
            prior_restatements.selectExpr("*", "false AS before", "false AS after"),
        ]
    )
    months = combined.groupBy(*PROVIDER_MONTH_KEY).agg(
        *aliased_columns(
            is_touched="bool_or(before <> after)",
            booked_volume=_valid_total_expr("amount", "before"),
            restated_volume=_valid_total_expr("amount", "after"),
            booked_cost=_valid_total_expr("payment_system_fee_amount", "before"),
            content=f"bit_xor(xxhash64({', '.join(RAW_PAYMENT_COLUMNS)})) FILTER (WHERE after)",
        )
    )
    tiered = assign_tiers(months, tiers, "restated_volume").select("*", "tier.*")
    digest_expr = f"xxhash64(content, {', '.join(_RESTATEMENT_COLUMNS)})"
    return tiered.selectExpr(
        *PROVIDER_MONTH_KEY,
        *_RESTATEMENT_COLUMNS,
        "is_touched",
        f"{digest_expr} AS digest",
    )


def _valid_total_expr(column: str, condition: str) -> str:
    return sum_or_zero(
        f"sum({column}) FILTER (WHERE {condition} AND {IS_VALID_PAYMENT})"
    )


def _upsert_restated_costs(
    release: Draft, payments: DataFrame, months: DataFrame
) -> None:
    """Upsert the given provider-months and their payments at the restated cost rate."""
    with_rates = payments.join(
        months.select(*PROVIDER_MONTH_KEY, "provider_cost_rate"), PROVIDER_MONTH_KEY
    )
    fee_expr = round_to_cents(f"IF({IS_VALID_PAYMENT}, amount, 0) * provider_cost_rate")
    restated = PartitionedTable(
        RESTATED_PAYMENTS_TABLE, PROVIDER_MONTH_KEY, "pricing_month"
    ).upsert(
        release,
        with_columns(with_rates, payment_system_fee_amount=fee_expr),
        replaces=months,
    )
    costs = restated.groupBy(*PROVIDER_MONTH_KEY).agg(
        *aliased_columns(cost="sum(payment_system_fee_amount)")
    )
    pricing = months.join(costs, PROVIDER_MONTH_KEY, "left").selectExpr(
        *PROVIDER_MONTH_KEY,
        *_RESTATEMENT_COLUMNS,
        f"IF(volume_tier_id IS NULL, NULL, {sum_or_zero('cost')}) AS restated_cost",
        "digest",
    )
    pricing_table = PartitionedTable(
        RESTATED_PRICING_TABLE, PROVIDER_MONTH_KEY, "year(pricing_month)"
    )
    pricing_table.upsert(release, pricing, replaces=months)
