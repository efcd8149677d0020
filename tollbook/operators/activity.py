"""Exact activity, retention, migration and churn counts from id bitmaps.

The input has one row per group, date and `block` of ids, with the bitmap in `members`. Set
operations are bitwise operations within a block, so a window partition holds only one block's
history, regardless of id cardinality or skew.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tollbook.errors import OptionError
from tollbook.functions.columns import array, with_columns, aliased_columns
from tollbook.operators.bitmaps import bitmap_count_expr, bitmap_union_expr

# `now` and `before` are a group's members in the current and previous month; `all_now` and
# `all_before` are the same across all groups. `ever` holds members seen in any earlier month, and
# `shared` holds members of more than one group in the current month.
_FLOW_BITMAP_EXPRS = {
    "active": "now",
    "retained": "now & before",
    "new": "now & ~ever",
    "returned": "now & ever & ~all_before",
    "won": "now & ~before & all_before",
    "lost": "before & ~now & all_now",
    "lapsed": "before & ~all_now",
    "exclusive": "now & ~shared",
}


def compute_rolling_distinct_counts(
    bitmaps_df: DataFrame, group_col: str, date_col: str, windows: Mapping[str, int]
) -> DataFrame:
    """Count distinct members over trailing N-day windows (current day included), one column each.

    A group has a row for every day on which any count is positive. A count changes only when an
    active day enters or leaves a window. These deltas are summed across blocks before being shifted
    to their effective dates, so the bitmaps are sorted only once for all windows. Multiple bitmaps
    for the same group, day and block are unioned.
    """
    if min(windows.values(), default=0) < 1:
        raise OptionError("a window must be at least one day long")
    day_offsets = array(map(str, sorted({0, *windows.values()})))
    events_df = with_columns(
        _count_window_entries_and_exits(bitmaps_df, group_col, date_col, windows),
        delay=f"explode({day_offsets})",
    )
    delta_exprs = {
        name: f"sum(CASE delay WHEN 0 THEN {name}_in WHEN {days} THEN -{name}_out ELSE 0 END)"
        for name, days in windows.items()
    }
    deltas = events_df.groupBy(
        group_col, *aliased_columns(**{date_col: f"date_add({date_col}, delay)"})
    )
    deltas = deltas.agg(*aliased_columns(**delta_exprs))

    group_window = f"OVER (PARTITION BY {group_col} ORDER BY {date_col})"
    running_totals = {name: f"sum({name}) {group_window}" for name in windows}
    intervals_df = with_columns(
        deltas,
        **running_totals,
        days=f"datediff(lead({date_col}) {group_window}, {date_col})",
    )
    intervals_df = intervals_df.filter(f"{max(windows, key=windows.get)} > 0")
    dates_expr = (
        f"explode(transform(sequence(0, days - 1), i -> date_add({date_col}, i)))"
    )
    return intervals_df.select(
        group_col, *aliased_columns(**{date_col: dates_expr}), *windows
    )


def _count_window_entries_and_exits(
    bitmaps_df: DataFrame, group_col: str, date_col: str, windows: Mapping[str, int]
) -> DataFrame:
    """Count the members that start or end an active period, per group, day and window.

    For an N-day window, `<window>_in` counts that day's members with no activity in the previous N
    days, and `<window>_out` counts those with none in the following N days.
    """
    block_window = f"PARTITION BY {group_col}, block ORDER BY {date_col}"

    def union_over_range(start: str, end: str) -> str:
        window_spec = f"{block_window} RANGE BETWEEN {start} AND {end}"
        return f"coalesce({bitmap_union_expr('members')} OVER ({window_spec}), 0L)"

    range_exprs = {}
    for name, days in windows.items():
        range_exprs[f"{name}_in"] = union_over_range(f"{days} PRECEDING", "1 PRECEDING")
        range_exprs[f"{name}_out"] = union_over_range(
            "1 FOLLOWING", f"{days} FOLLOWING"
        )
    windowed_df = with_columns(
        bitmaps_df,
        **range_exprs,
        that_day=union_over_range("CURRENT ROW", "CURRENT ROW"),
        is_first_of_day=f"{date_col} IS DISTINCT FROM lag({date_col}) OVER ({block_window})",
    )
    count_exprs = {
        name: bitmap_count_expr(f"that_day & ~{name}") for name in range_exprs
    }
    return (
        windowed_df.filter("is_first_of_day")
        .groupBy(group_col, date_col)
        .agg(*aliased_columns(**count_exprs))
    )


def compute_monthly_flows(
    bitmaps_df: DataFrame, group_col: str, month_col: str, unit: str
) -> DataFrame:
    """Count month-over-month member flows per group, in columns named `<flow>_<unit>`.

    `active` members are `retained`, `won` from other groups, `returned` after being inactive in all
    groups, or `new`. The previous month's other members are `lost` to other groups or `lapsed` in
    all groups. `exclusive` members belong to exactly one group. A null group marks the total across
    groups, so the input must not contain null groups. A group has a row for each active month and
    for the month after.
    """
    stack_expr = (
        f"stack(2, {month_col}, members, 0L, add_months({month_col}, 1), 0L, members)"
    )
    monthly_df = bitmaps_df.selectExpr(
        group_col, "block", f"{stack_expr} AS ({month_col}, now, before)"
    )
    monthly_df = monthly_df.groupBy(group_col, "block", month_col)
    monthly_df = monthly_df.agg(
        *aliased_columns(
            now=bitmap_union_expr("now"), before=bitmap_union_expr("before")
        )
    )

    month_window = f"PARTITION BY block, {month_col}"
    preceding_frame = (
        f"ORDER BY {group_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    preceding_union = (
        f"{bitmap_union_expr('now')} OVER ({month_window} {preceding_frame})"
    )
    windowed_df = with_columns(
        with_columns(monthly_df.repartition("block"), seen=preceding_union),
        all_now=f"{bitmap_union_expr('now')} OVER ({month_window})",
        all_before=f"{bitmap_union_expr('before')} OVER ({month_window})",
        shared=f"coalesce({bitmap_union_expr('now & seen')} OVER ({month_window}), 0)",
        ever=f"{bitmap_union_expr('before')} OVER (PARTITION BY block ORDER BY {month_col})",
    )
    # Duplicate the first group's row in each block and month to produce the total across groups.
    with_totals_df = with_columns(
        with_columns(
            windowed_df,
            is_total="explode(IF(seen IS NULL, array(false, true), array(false)))",
        ),
        **{group_col: f"IF(is_total, NULL, {group_col})"},
        now="IF(is_total, all_now, now)",
        before="IF(is_total, all_before, before)",
    )
    count_exprs = {
        f"{flow}_{unit}": bitmap_count_expr(expr)
        for flow, expr in _FLOW_BITMAP_EXPRS.items()
    }
    return with_totals_df.groupBy(group_col, month_col).agg(
        *aliased_columns(**count_exprs)
    )
