"""Point-in-time join of events to their account's effective subscription period.

Most accounts have only a few periods, which are collected into one row, resolved and joined to the
events. That join would be quadratic for hot accounts with many periods, so they use a separate,
fully distributed path that gives the same result.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tollbook import settings
from tollbook.functions.columns import with_columns, aliased_columns, union_all
from tollbook.operators.numbering import with_row_numbers
from tollbook.operators.sequences import Sequences, running_max, running_min
from tollbook.operators.skew import lookup_join, row_bytes_expr
from tollbook.sources.scratch import materialize

PERIOD_COLUMNS = ["account_id", "subscription_id", "valid_from", "paid_till"]

_ACCOUNT_KEY = ["account_id"]


class _PeriodSkewSplit(NamedTuple):
    """Periods split into regular (`usual`) and hot (`crowded`) accounts.

    `most` is the maximum period count per account, and `size` is the total size in bytes.
    """

    most: int
    size: int
    usual: DataFrame
    crowded: DataFrame | None = None
    crowded_accounts: DataFrame | None = None


def join_effective_period(
    events: DataFrame,
    periods: DataFrame,
    at: str = "created_at",
    event_id: str = "payment_id",
) -> DataFrame:
    """Join each event to the terms of its account's period where `valid_from <= at < paid_till`.

    The terms are the columns of `periods` not in `PERIOD_COLUMNS`; they are null if no period is
    in effect. Overlaps are resolved by latest start, then highest id. Every event is returned
    exactly once. `event_id` must be unique within an account.
    """
    term_cols = periods.drop(*PERIOD_COLUMNS).columns
    split = _split_periods_by_skew(periods)

    def join_intervals(events_df: DataFrame) -> DataFrame:
        return lookup_join(
            events_df,
            _build_disjoint_intervals(split.usual, term_cols),
            _ACCOUNT_KEY,
            "left",
            spread_by=event_id,
            where=f"_from <= {at} AND {at} < _till",
            # Resolving overlaps at most doubles the number of periods.
            lookup_bytes=2 * split.size,
        ).drop("_from", "_till")

    if split.crowded is None:
        return join_intervals(events)
    regular_events, hot_events = _split_by_hot_accounts(
        events, split.crowded_accounts, event_id
    )
    changes = _build_terms_changelog(split.crowded, term_cols, split.most)
    hot_joined = _as_of_join_changes(hot_events, changes, at, event_id)
    return join_intervals(regular_events).unionByName(hot_joined)


def resolve_overlapping_periods(periods: DataFrame) -> DataFrame:
    """Split periods into disjoint intervals, each with the terms of its effective period.

    Intervals have `account_id`, `valid_from` and `paid_till`. Adjacent ones may have equal terms.
    """
    flagged = with_columns(periods, _in_force="true")
    term_cols = flagged.drop(*PERIOD_COLUMNS).columns
    split = _split_periods_by_skew(flagged)
    intervals = _build_disjoint_intervals(split.usual, term_cols)
    if split.crowded is not None:
        changes = materialize(
            _build_terms_changelog(split.crowded, term_cols, split.most), "changes"
        )
        with_end_times = Sequences.of(changes, _ACCOUNT_KEY, ["edge"]).following(
            _till=running_min("time")
        )
        hot_intervals = with_end_times.rows().filter("terms._in_force AND time < _till")
        intervals = intervals.union(
            hot_intervals.select(*_ACCOUNT_KEY, "time", "_till", "terms.*")
        )
    return intervals.toDF(*_ACCOUNT_KEY, "valid_from", "paid_till", *term_cols).drop(
        "_in_force"
    )


def _split_periods_by_skew(periods: DataFrame) -> _PeriodSkewSplit:
    periods = periods.filter("valid_from < paid_till")
    threshold = settings.get_max_periods_per_account(periods.sparkSession)
    account_stats = periods.groupBy(*_ACCOUNT_KEY).agg(
        *aliased_columns(periods="count(*)", size=f"sum({row_bytes_expr(periods)})")
    )
    [(max_periods, total_bytes)] = (
        account_stats.selectExpr("max(periods)", "sum(size)").fillna(0).collect()
    )
    if max_periods <= threshold:
        return _PeriodSkewSplit(max_periods, total_bytes, periods)
    hot_accounts = account_stats.filter(f"periods > {threshold}").selectExpr(
        *_ACCOUNT_KEY, "true AS _crowded"
    )
    hot_accounts = materialize(hot_accounts, "crowded")
    return _PeriodSkewSplit(
        max_periods,
        total_bytes,
        *_split_by_hot_accounts(periods, hot_accounts, "subscription_id"),
        hot_accounts,
    )


def _build_disjoint_intervals(periods: DataFrame, term_cols: list[str]) -> DataFrame:
    """Split the periods of regular accounts into disjoint intervals with their effective terms."""
    period_struct = (
        f"struct(valid_from, subscription_id, paid_till, {', '.join(term_cols)})"
    )
    grouped = periods.groupBy(*_ACCOUNT_KEY).agg(
        *aliased_columns(periods=f"collect_list({period_struct})")
    )
    boundaries = with_columns(
        grouped, edges="sort_array(array_union(periods.valid_from, periods.paid_till))"
    )
    intervals = boundaries.selectExpr(
        *_ACCOUNT_KEY,
        """inline(transform(edges, (edge, i) -> named_struct(
            '_from', edge,
            '_till', get(edges, i + 1),
            'winner', array_max(filter(periods, p -> p.valid_from <= edge AND edge < p.paid_till))
        )))""",
    )
    covered = intervals.filter("winner IS NOT NULL")
    return covered.selectExpr(
        *_ACCOUNT_KEY, "_from", "_till", *(f"winner.{name}" for name in term_cols)
    )


def _split_by_hot_accounts(
    df: DataFrame, hot_accounts: DataFrame, id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows of regular accounts and the rows of hot accounts."""
    flagged = lookup_join(df, hot_accounts, _ACCOUNT_KEY, "left", spread_by=id_col)
    regular_df = flagged.filter("_crowded IS NULL")
    return regular_df.drop("_crowded"), flagged.filter("_crowded").drop("_crowded")


def _build_terms_changelog(
    periods: DataFrame, term_cols: list[str], max_periods: int
) -> DataFrame:
    """Return the effective `terms` after each period boundary, with `edge` as the sequence number.

    Uses a segment tree stored as a table, where node (`cell`) width doubles at each level. A period
    is assigned to the first and last node it fully covers at every level; together these cover it
    exactly. Each node keeps its latest-starting period, and each boundary takes the latest across
    the nodes that contain it.
    """
    boundaries = with_row_numbers(
        periods.selectExpr(
            "*", "stack(2, valid_from, true, paid_till, false) AS (time, opens)"
        ),
        [*_ACCOUNT_KEY, "time", "opens", "subscription_id"],
        "edge",
    )
    level_expr = f"explode(sequence(0, {(2 * max_periods).bit_length()})) AS level"
    tree_nodes = (
        boundaries.groupBy("subscription_id")
        .agg(*aliased_columns(opening="min(edge)", closing="max(edge)"))
        .selectExpr("*", level_expr)
        .selectExpr(
            "*",
            "shiftright(opening - 1, level) + 1 AS low",
            "shiftright(closing, level) - 1 AS high",
        )
        .filter("low <= high")
        .selectExpr("opening", "level", "stack(2, low, high) AS cell")
        .groupBy("level", "cell")
        .agg(*aliased_columns(opening="max(opening)"))
    )
    boundary_nodes = boundaries.selectExpr(
        *_ACCOUNT_KEY, "time", "edge", level_expr
    ).selectExpr("*", "shiftright(edge, level) AS cell")
    tree_nodes = materialize(tree_nodes, "claims")
    effective_periods = (
        lookup_join(
            boundary_nodes, tree_nodes, ["level", "cell"], "left", spread_by="edge"
        )
        .groupBy(*_ACCOUNT_KEY, "time", "edge")
        .agg(*aliased_columns(opening="max(opening)"))
    )
    period_starts = boundaries.filter("opens").selectExpr("edge AS opening", *term_cols)
    return lookup_join(
        materialize(effective_periods, "winners"),
        period_starts,
        ["opening"],
        "left",
        spread_by="edge",
    ).selectExpr(
        *_ACCOUNT_KEY, "time", "edge", f"struct({', '.join(term_cols)}) AS terms"
    )


def _as_of_join_changes(
    events: DataFrame, changes: DataFrame, at: str, event_id: str
) -> DataFrame:
    """Join each event to the latest change at or before it, using a union and a forward fill."""
    event_rows = events.selectExpr(
        *_ACCOUNT_KEY, f"{at} AS time", f"{event_id} AS event_id", "struct(*) AS event"
    )
    timeline = materialize(union_all([changes, event_rows]), "events-and-changes")
    return (
        Sequences.of(timeline, _ACCOUNT_KEY, ["time", "event_id", "edge"])
        .preceding(change=running_max("struct(edge, terms)"))
        .rows()
        .filter("edge IS NULL")
        .select("event.*", "change.terms.*")
    )
