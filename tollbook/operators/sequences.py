"""Skew-tolerant running aggregates over ordered rows.

A window function sorts all rows of a key in one task, so only regular keys use a plain window. Hot
keys are range-partitioned into blocks that are scanned in parallel, then combined with the partial
aggregates of the other blocks, using one summary row per block.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from tollbook import settings
from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.operators.skew import find_hot_keys
from tollbook.sources.scratch import materialize


class RunningAggregate(NamedTuple):
    """An aggregate function, its input expression, and a template to merge two partial results."""

    function: str
    value: str
    combine: str


def running_sum(expr: str) -> RunningAggregate:
    """Define a running sum of `expr`, which is 0 for an empty frame."""
    return RunningAggregate("sum", expr, "coalesce({0}, 0) + coalesce({1}, 0)")


def running_max(expr: str) -> RunningAggregate:
    """Define a running maximum of `expr`, which is null for an empty frame."""
    return RunningAggregate("max", expr, "greatest({0}, {1})")


def running_min(expr: str) -> RunningAggregate:
    """Define a running minimum of `expr`, which is null for an empty frame."""
    return RunningAggregate("min", expr, "least({0}, {1})")


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by key and ordered within each key. Create with `Sequences.of`."""

    key: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    blocks: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
    ) -> "Sequences":
        """Create one sequence per key, sorted by `order_by`, which must have no ties."""
        hot_keys = find_hot_keys(df, key_cols)
        if hot_keys is None:
            return cls(key_cols, order_by, df, None)
        num_partitions = settings.get_shuffle_partitions(df.sparkSession)
        hot_df = df.filter(hot_keys.condition).repartitionByRange(
            num_partitions, *key_cols, *order_by
        )
        blocks = with_columns(
            hot_df, _key=f"struct({', '.join(key_cols)})", _block="spark_partition_id()"
        )
        # Range bounds are non-deterministic, so materialize to keep block assignments stable.
        return cls(
            key_cols,
            order_by,
            df.filter(f"NOT {hot_keys.condition}"),
            materialize(blocks, "blocks"),
        )

    def preceding(self, **aggregates: RunningAggregate) -> "Sequences":
        """Add aggregates over all preceding rows of the key, excluding the current row."""
        return self._scan("ASC", aggregates)

    def following(self, **aggregates: RunningAggregate) -> "Sequences":
        """Add aggregates over all following rows of the key, excluding the current row."""
        return self._scan("DESC", aggregates)

    def rows(self) -> DataFrame:
        """Return all rows with the aggregate columns added so far."""
        if self.blocks is None:
            return self.ordinary
        return self.ordinary.unionByName(self.blocks.drop("_key", "_block"))

    def _scan(
        self, direction: str, aggregates: dict[str, RunningAggregate]
    ) -> "Sequences":
        window = _running_window_clause(self.key, self.order, direction)
        output_exprs = {
            name: combine.format(f"{function}({value}) {window}", "NULL")
            for name, (function, value, combine) in aggregates.items()
        }
        blocks = (
            None if self.blocks is None else self._scan_blocks(direction, aggregates)
        )
        return replace(
            self, ordinary=with_columns(self.ordinary, **output_exprs), blocks=blocks
        )

    def _scan_blocks(
        self, direction: str, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        within_block = _running_window_clause(["_key", "_block"], self.order, direction)
        across_blocks = _running_window_clause(["_key"], ["_block"], direction)
        summary_exprs = {}
        carry_exprs = {}
        output_exprs = {}
        for name, (function, value, combine) in aggregates.items():
            carry_col = f"_carried_{name}"
            summary_exprs[carry_col] = f"{function}({value})"
            carry_exprs[carry_col] = f"{function}({carry_col}) {across_blocks}"
            output_exprs[name] = combine.format(
                f"{function}({value}) {within_block}", carry_col
            )
        summaries = self.blocks.groupBy("_key", "_block").agg(
            *aliased_columns(**summary_exprs)
        )
        joined = self.blocks.join(
            with_columns(summaries, **carry_exprs), ["_key", "_block"]
        )
        return with_columns(joined, **output_exprs).drop(*carry_exprs)


def _running_window_clause(
    key_cols: Sequence[str], order_by: Sequence[str], direction: str
) -> str:
    sort_order = ", ".join(f"{column} {direction}" for column in order_by)
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {sort_order} {frame})"
