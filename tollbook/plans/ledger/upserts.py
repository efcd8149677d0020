"""Merge new and changed payments from the feed into a copy of the ledger's raw columns."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tollbook.errors import DataError
from tollbook.functions.columns import with_columns, first_matching_label
from tollbook.functions.dates import month_start
from tollbook.model.schemas import RAW_PAYMENT_COLUMNS
from tollbook.operators.numbering import (
    get_next_id,
    with_row_numbers,
    build_id_range_predicate,
)
from tollbook.operators.skew import broadcast_if_small
from tollbook.operators.versions import get_latest_versions
from tollbook.sources.releases import publishing
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import Source, read_tables

_VALUE_COLUMNS = [name for name in RAW_PAYMENT_COLUMNS if name != "payment_id"]
_MONTH_EXPR = month_start("created_at")


class LedgerOverlap(NamedTuple):
    """Ledger rows split by whether the feed contains a version of the same payment."""

    replaced: DataFrame
    kept: DataFrame


def find_overlap(
    ledger: DataFrame, incoming: DataFrame, next_id: int | None = None
) -> LedgerOverlap:
    """Split the ledger into rows with and without a matching payment id in `incoming`.

    `incoming` must have one row per payment. Most feed ids are higher than any ledger id, and the
    rest are usually few enough to broadcast, which avoids shuffling the ledger. Pass `next_id`, the
    ledger's next available payment id, to skip the scan that computes it.
    """
    if next_id is None:
        next_id = get_next_id(ledger, "payment_id")
    update_candidates = incoming.filter(f"payment_id < {next_id}")
    candidate_ids = broadcast_if_small(update_candidates.select("payment_id"))
    pruned_ledger = ledger.filter(
        build_id_range_predicate(update_candidates, "payment_id")
    )
    return LedgerOverlap(
        replaced=pruned_ledger.join(candidate_ids, "payment_id", "left_semi"),
        kept=ledger.join(candidate_ids, "payment_id", "left_anti"),
    )


def merge_versions(ledger: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the incoming versions into the raw ledger and add a `merge_action` column."""
    replaced, unchanged = find_overlap(ledger.select(*RAW_PAYMENT_COLUMNS), incoming)
    values_expr = f"struct({', '.join(_VALUE_COLUMNS)})"
    action_expr = first_matching_label(
        {
            "inserted": "booked IS NULL",
            "unchanged": f"booked = {values_expr}",
            "updated": "true",
        }
    )
    upserted = incoming.join(
        replaced.selectExpr("payment_id", f"{values_expr} AS booked"),
        "payment_id",
        "left",
    ).selectExpr(*RAW_PAYMENT_COLUMNS, f"{action_expr} AS merge_action")
    return with_columns(unchanged, merge_action="'unchanged'").unionByName(upserted)


def merge_attempts_into_ledger(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the feed's new payments, status changes, refunds and soft deletes into the ledger.

    Publishes `merged_ledger`. If a payment's latest version has a null amount, it is written to
    `quarantined_versions` instead of being merged.
    """
    ledger, feed = read_tables(spark, source, "payments", "payment_attempts")
    with publishing(spark, output) as release:
        versions = materialize(get_latest_versions(feed), "versions")
        release.write("quarantined_versions", versions.filter("amount IS NULL"))
        merged = merge_versions(ledger, versions.filter("amount IS NOT NULL"))
        return release.write_partitions("merged_ledger", merged, _MONTH_EXPR)


def append_payments_with_ids(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append new feed payments with sequential ids starting after the ledger's highest id.

    The first run copies the source ledger to `appended_ledger`. Appended rows keep their feed id in
    `source_payment_id`, so later runs add only missing feed payments and newly booked rows. Raises
    `DataError` if a newly booked id conflicts with an appended row's assigned id or feed id.
    Returns all rows appended so far and records `next_payment_id` in `release.notes`.
    """
    payments, feed = read_tables(spark, source, "payments", "payment_attempts")
    columns = ["payment_id", "source_payment_id", *_VALUE_COLUMNS]
    with publishing(spark, output) as release:
        ledger = booked = with_columns(
            payments, source_payment_id="BIGINT(NULL)"
        ).select(*columns)
        if "appended_ledger" in release:
            booked = _find_newly_booked_rows(booked, release["appended_ledger"])
            ledger = release["appended_ledger"].unionByName(booked)

        existing_ids = ledger.selectExpr(
            "coalesce(source_payment_id, payment_id) AS payment_id"
        )
        ids_in_range = existing_ids.filter(build_id_range_predicate(feed, "payment_id"))
        new_payments = get_latest_versions(feed).join(
            ids_in_range, "payment_id", "left_anti"
        )
        numbered = with_row_numbers(
            new_payments.selectExpr("payment_id AS source_payment_id", *_VALUE_COLUMNS),
            ["created_at", "source_payment_id"],
            "payment_id",
            start=get_next_id(ledger, "payment_id"),
        )
        ledger = release.append(
            "appended_ledger", booked.unionByName(numbered), _MONTH_EXPR
        )
        release.notes["next_payment_id"] = get_next_id(ledger, "payment_id")
    return ledger.filter("source_payment_id IS NOT NULL")


def _find_newly_booked_rows(booked: DataFrame, target: DataFrame) -> DataFrame:
    """Return booked rows missing from `target`, raising if an id conflicts with an appended row."""
    new_rows = booked.join(
        target.filter("source_payment_id IS NULL"), "payment_id", "left_anti"
    )
    new_rows = materialize(new_rows, "newly-booked")
    appended = target.filter("source_payment_id IS NOT NULL")
    used_ids = appended.selectExpr(
        "stack(2, payment_id, source_payment_id) AS payment_id"
    )
    [(conflicting_id,)] = (
        new_rows.join(used_ids, "payment_id", "left_semi")
        .selectExpr("min(payment_id)")
        .collect()
    )
    if conflicting_id is not None:
        raise DataError(
            f"payment {conflicting_id} was booked after it, or its id, had been appended"
        )
    return new_rows
