"""Helpers for using SQL expressions with the DataFrame API."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_columns(**exprs: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for `select`, `groupBy` and `agg`."""
    return [F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]


def with_columns(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def quoted(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array(exprs: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(exprs)})"


def case_by_key(key: str, exprs: Mapping[str, object]) -> str:
    """Build a CASE that maps the string in `key` to its expression, or to null if unmatched."""
    branches = " ".join(
        f"WHEN {quoted(text)} THEN {expr}" for text, expr in exprs.items()
    )
    return f"CASE {key} {branches} END"


def first_matching_label(conditions: Mapping[str, str]) -> str:
    """Return the label of the first true condition, or null if none is true."""
    branches = " ".join(
        f"WHEN {cond} THEN {quoted(label)}" for label, cond in conditions.items()
    )
    return f"CASE {branches} END"


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Return an array with the labels of all true conditions."""
    labels = array(
        f"IF({cond}, {quoted(label)}, NULL)" for label, cond in conditions.items()
    )
    return f"array_compact({labels})"


def clamp(value: str, lower: object, upper: object) -> str:
    """Clamp the value to the inclusive range from `lower` to `upper`."""
    return f"least(greatest({value}, {lower}), {upper})"
