"""Point-in-time lookup of the providers a merchant had enabled for each payment."""

from datetime import datetime

from pyspark.sql import DataFrame

from tollbook.functions.columns import array, aliased_columns
from tollbook.functions.dates import timestamp_literal
from tollbook.operators.periods import join_effective_period
from tollbook.operators.sequences import Sequences, running_max, running_sum
from tollbook.sources.scratch import materialize

_END_OF_TIME = f"{timestamp_literal(datetime.max)} + INTERVAL 1 DAY"


def get_active_provider_ids(providers: DataFrame) -> list[int]:
    """Return the sorted active provider ids. The list stays small regardless of payment volume."""
    active = providers.filter("is_active").select("payment_system_id")
    return sorted(provider_id for (provider_id,) in active.collect())


def filter_provider_ids_expr(condition: str, provider_ids: list[int]) -> str:
    """Build a SQL array of the ids matching `condition`, a template of `{id}` and index `{place}`."""
    predicates = (
        condition.format(id=f"{provider_id}L", place=i)
        for i, provider_id in enumerate(provider_ids)
    )
    matches = array(
        f"IF({predicate}, {provider_id}L, NULL)"
        for predicate, provider_id in zip(predicates, provider_ids)
    )
    return f"array_compact(CAST({matches} AS ARRAY<BIGINT>))"


def with_enabled_providers(
    payments: DataFrame, account_providers: DataFrame, provider_ids: list[int]
) -> DataFrame:
    """Add `enabled`: the `provider_ids` enabled for the account at `created_at`, or null if none.

    Each merchant's possibly overlapping periods are first merged into one timeline of provider
    sets, so payments need a single join and are never duplicated per provider.
    """
    end_expr = f"coalesce(disabled_at, {_END_OF_TIME})"
    boundaries = account_providers.filter(f"enabled_at < {end_expr}").selectExpr(
        "account_id",
        "payment_system_id",
        f"stack(2, enabled_at, 1, {end_expr}, -1) AS (time, step)",
    )
    delta_exprs = {
        f"step_{i}": f"sum(IF(payment_system_id = {provider_id}L, step, 0))"
        for i, provider_id in enumerate(provider_ids)
    }
    deltas = boundaries.groupBy("account_id", "time").agg(
        *aliased_columns(edges="count(*)", **delta_exprs)
    )
    open_counts = {
        f"open_{i}": running_sum(delta_col) for i, delta_col in enumerate(delta_exprs)
    }
    sequences = Sequences.of(deltas, ["account_id"], ["time"])
    timeline = sequences.preceding(valid_from=running_max("time"), **open_counts).rows()
    timeline = timeline.select(
        "account_id",
        "valid_from",
        *aliased_columns(
            paid_till="time",
            subscription_id="monotonically_increasing_id()",
            enabled=filter_provider_ids_expr("open_{place} > 0", provider_ids),
        ),
    )
    return join_effective_period(
        payments, materialize(timeline.filter("size(enabled) > 0"), "enabled")
    )
