"""Replay a feed of record versions to reconstruct its totals at any point in time.

This produces the same signed deltas as a stream would, timestamped by `updated_at` instead of by
batch. The result does not depend on delivery order or on a stream having run at the time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.functions.money import total
from tollbook.operators.sequences import Sequences, running_min
from tollbook.operators.tiers import PROVIDER_MONTH_KEY, assign_tiers
from tollbook.sources.scratch import materialize


def build_signed_changelog(
    attempts: DataFrame, predicate: str, columns: Sequence[str]
) -> DataFrame:
    """Build a changelog of `columns` for the payment versions that match `predicate`.

    Each version emits `sign` 1 with its own timestamp as `recorded_at`, and a retraction (-1) when
    the next version supersedes it. Summing up to any time gives the versions current at that time.
    Repeated deliveries are deduplicated, and payments with many versions are split across tasks.
    """
    facts = aliased_columns(
        facts=f"IF({predicate}, struct({', '.join(columns)}), NULL)"
    )
    versions = attempts.select("payment_id", "updated_at", *facts).distinct()
    sequences = Sequences.of(
        materialize(versions, "versions"), ["payment_id"], ["updated_at"]
    )
    validity_intervals = sequences.following(
        replaced_at=running_min("updated_at")
    ).rows()
    unpivot_expr = "stack(2, 1, updated_at, -1, replaced_at) AS (sign, recorded_at)"
    changes = validity_intervals.filter("facts IS NOT NULL").selectExpr(
        "facts.*", unpivot_expr
    )
    return changes.filter("recorded_at IS NOT NULL")


def build_volume_history(
    changes: DataFrame, tiers: DataFrame, period_expr: str
) -> DataFrame:
    """Snapshot each provider-month at the end of every period in which its totals changed.

    `changes` holds signed amounts, and `period_expr` must be non-decreasing in `recorded_at`.
    Each row has the period's `payments_change` and `volume_change`, and the resulting
    `successful_payments`, `monthly_volume` and `tier`. The tier is null if no payments remain.
    """
    sums = aliased_columns(
        payments_change="sum(sign)", volume_change=total("sum(sign * amount)")
    )
    deltas = changes.groupBy(
        *PROVIDER_MONTH_KEY, *aliased_columns(period=period_expr)
    ).agg(*sums)
    running_totals = with_columns(
        deltas.filter("payments_change <> 0 OR volume_change <> 0"),
        successful_payments=period_window_expr("sum(payments_change)"),
        monthly_volume=total(period_window_expr("sum(volume_change)")),
    )
    tier = aliased_columns(tier="IF(successful_payments > 0, tier, NULL)")
    return assign_tiers(running_totals, tiers).select(*running_totals.columns, *tier)


def period_window_expr(function: str) -> str:
    """Build a window expression over a provider-month's periods. The calendar bounds its size."""
    return f"{function} OVER (PARTITION BY {', '.join(PROVIDER_MONTH_KEY)} ORDER BY period)"
