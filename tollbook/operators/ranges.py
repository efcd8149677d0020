"""Aggregate payments over time ranges without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tollbook.functions.columns import aliased_columns, union_all
from tollbook.functions.money import total
from tollbook.operators.sequences import Sequences, running_min, running_sum
from tollbook.operators.skew import lookup_join
from tollbook.sources.scratch import materialize


def aggregate_payments_in_ranges(
    ranges: DataFrame, payments: DataFrame, key_cols: Sequence[str], range_id_col: str
) -> DataFrame:
    """Aggregate the payments matching each range's key where `starts_at <= created_at < ends_at`.

    Adds `payments_within`, `volume_within`, `payments_before` and `next_payment_at`, the first
    payment at or after the start. Range boundaries are unioned with the payments, and running
    totals are differenced at the boundaries, so the work is linear even if many ranges overlap.
    """
    boundaries = ranges.selectExpr(
        *key_cols,
        "struct(*) AS range",
        f"{range_id_col} AS id",
        "0 AS is_payment",
        "stack(2, starts_at, -1, ends_at, 1) AS (time, sign)",
    )
    matched_payments = lookup_join(
        payments, ranges.select(*key_cols).distinct(), key_cols, "left_semi"
    )
    events = matched_payments.selectExpr(
        *key_cols, "payment_id AS id", "1 AS is_payment", "created_at AS time", "amount"
    )
    timeline = materialize(union_all([boundaries, events]), "timeline")
    boundary_totals = (
        Sequences.of(timeline, key_cols, ["time", "is_payment", "id", "sign"])
        .preceding(payments=running_sum("is_payment"), volume=running_sum("amount"))
        .following(next_payment_at=running_min("IF(is_payment = 1, time, NULL)"))
        .rows()
        .filter("is_payment = 0")
    )
    aggregates = {
        "payments_within": "sum(sign * payments)",
        "volume_within": total("sum(sign * volume)"),
        "payments_before": "min(payments)",
        "next_payment_at": "min(next_payment_at)",
    }
    return (
        boundary_totals.groupBy("range")
        .agg(*aliased_columns(**aggregates))
        .select("range.*", *aggregates)
    )
