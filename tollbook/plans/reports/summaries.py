"""Ledger aggregates by month, provider, tariff and account, reusable across reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import with_columns, aliased_columns, union_all
from tollbook.model.rules import CONSISTENCY_CHECKS, IS_VALID_PAYMENT
from tollbook.operators.bitmaps import bitmap_agg_expr, bitmap_block_expr
from tollbook.operators.measures import (
    aggregate_payment_blocks,
    aggregate_payment_totals,
    roll_up_blocks,
    with_payment_month,
)
from tollbook.session import run_steps_concurrently
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import Source, read_table

_SHARED_CELLS = "shared_payment_cells"
_SHARED_BITMAPS = "shared_account_bitmaps"
_SHARED_ACCOUNTS = "shared_account_totals"

_MONTH_KEY = ["payment_month"]
_ROUTE_KEY = ["payment_system_id", "tariff_id"]
_GRAIN = [*_MONTH_KEY, *_ROUTE_KEY, "status", "is_deleted", *CONSISTENCY_CHECKS]


def with_shared_totals(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return `tables` plus payment and account aggregates materialized for reuse across reports.

    The payment aggregates are not grouped by account, so they stay small for any merchant count.
    """
    payments = with_payment_month(tables["payments"])
    aggregates = aggregate_payment_blocks(
        with_columns(payments, **CONSISTENCY_CHECKS), _GRAIN, ["payment_systems_used"]
    )
    aggregates, bitmaps, account_totals = run_steps_concurrently(
        payments.sparkSession,
        lambda: materialize(aggregates, "cells"),
        lambda: materialize(_build_account_bitmaps(payments), "bitmaps"),
        lambda: materialize(get_account_totals(tables, payments), "accounts"),
    )
    return {
        **tables,
        _SHARED_CELLS: aggregates,
        _SHARED_BITMAPS: bitmaps,
        _SHARED_ACCOUNTS: account_totals,
    }


def _has_shared_totals(source: Source) -> bool:
    return isinstance(source, Mapping) and _SHARED_CELLS in source


def _build_account_bitmaps(payments: DataFrame) -> DataFrame:
    """Build bitmaps of transacting accounts by month and, separately, by provider and tariff."""
    block_col = "transacting_accounts_block"
    valid_payments = with_columns(
        payments.filter(IS_VALID_PAYMENT),
        **{block_col: bitmap_block_expr("account_id")},
    )
    grouped = valid_payments.groupingSets(
        [[*_MONTH_KEY, block_col], [*_ROUTE_KEY, block_col]],
        *_MONTH_KEY,
        *_ROUTE_KEY,
        block_col,
    )
    return grouped.agg(
        *aliased_columns(
            transacting_accounts=bitmap_agg_expr("account_id"),
            by_month="grouping(payment_month) = 0",
        )
    )


def summarize_ledger(
    spark: SparkSession,
    source: Source,
    group_cols: Sequence[str],
    distinct: Sequence[str] = ("transacting_accounts",),
    all_attempts: bool = False,
) -> DataFrame:
    """Compute totals and distinct counts by any of `payment_month`, `payment_system_id`, `tariff_id`.

    Uses shared totals, if available, when grouping by month alone or by provider and/or tariff.
    Otherwise scans the ledger once. Unless `all_attempts` is set, only valid payments are read and
    only groups containing them are returned.
    """
    by_month = set(group_cols) <= set(_MONTH_KEY)
    if _has_shared_totals(source) and (by_month or set(group_cols) <= set(_ROUTE_KEY)):
        aggregates = source[_SHARED_CELLS].filter(
            "true" if all_attempts else "successful_payments > 0"
        )
        if "transacting_accounts" in distinct:
            aggregates = union_all(
                [aggregates, source[_SHARED_BITMAPS].filter(f"by_month = {by_month}")]
            )
        return roll_up_blocks(aggregates, group_cols, distinct, are_finer=True)
    payments = with_payment_month(read_table(spark, source, "payments"))
    aggregates = aggregate_payment_blocks(
        payments if all_attempts else payments.filter(IS_VALID_PAYMENT),
        group_cols,
        distinct,
    )
    return roll_up_blocks(aggregates, group_cols, distinct, are_finer=len(distinct) > 1)


def get_payment_groups(
    source: Source, payments: DataFrame, **flag_exprs: str
) -> DataFrame:
    """Return rows for further aggregation, each representing `payment_count` payments.

    With shared totals, payments in a row have the same `created_at` month, provider, tariff, status,
    deletion flag and `flag_exprs` values, and `amount` is their valid volume. `flag_exprs` must be a
    subset of `CONSISTENCY_CHECKS`. Without shared totals, there is one row per payment.
    """
    if not _has_shared_totals(source):
        return with_columns(payments, payment_count="1", **flag_exprs)
    return source[_SHARED_CELLS].selectExpr(
        "payment_month AS created_at",
        *_ROUTE_KEY,
        "status",
        "is_deleted",
        "gross_payment_volume AS amount",
        "all_attempts AS payment_count",
        *flag_exprs,
    )


def get_account_totals(source: Source, payments: DataFrame) -> DataFrame:
    """Return the count, volume, fees and surcharges of valid payments per account."""
    if _has_shared_totals(source):
        return source[_SHARED_ACCOUNTS]
    totals = aggregate_payment_totals(payments.filter(IS_VALID_PAYMENT), ["account_id"])
    return totals.drop("all_attempts", "merchant_net_volume", "listed_fees")
