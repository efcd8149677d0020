"""Operators on tables with one row per calendar month, or per key and month.

Window sizes are bounded by the number of months, regardless of the underlying payment volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tollbook.functions.columns import with_columns
from tollbook.functions.dates import month_range


def _month_window_clause(month_col: str, by: str | None) -> str:
    return (
        f"OVER (PARTITION BY {by} ORDER BY {month_col})"
        if by
        else f"OVER (ORDER BY {month_col})"
    )


def with_previous_month(
    df: DataFrame, month_col: str, columns: Sequence[str], by: str | None = None
) -> DataFrame:
    """Add the prior month's `columns` as the struct `previous`, dropping rows with no prior month."""
    lag_expr = f"lag(struct({month_col}, {', '.join(columns)})) {_month_window_clause(month_col, by)}"
    return with_columns(df, previous=lag_expr).filter(
        f"add_months(previous.{month_col}, 1) = {month_col}"
    )


def fill_missing_months(
    df: DataFrame, month_col: str, by: str | None = None, last: str | None = None
) -> DataFrame:
    """Zero-fill the missing months between each key's first month and `last`.

    `last` defaults to the latest month in the table. The input must have no rows after it.
    """
    measures = [name for name in df.columns if name not in (month_col, by)]
    gap_end_expr = (
        f"add_months(lead({month_col}) {_month_window_clause(month_col, by)}, -1)"
    )
    spans = with_columns(
        df, _until=f"coalesce({gap_end_expr}, {last or f'max({month_col}) OVER ()'})"
    )
    return with_columns(
        spans, _month=f"explode({month_range(month_col, '_until')})"
    ).selectExpr(
        *([by] if by else []),
        f"_month AS {month_col}",
        *(f"IF(_month = {month_col}, {name}, 0) AS {name}" for name in measures),
    )
