"""Count rows that fail data quality checks, with one scan per table for any number of checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation

from tollbook.functions.columns import aliased_columns, quoted


class ConditionCounter:
    """Counts the rows matching each condition during a write, without an extra pass."""

    def __init__(self, conditions: Mapping[str, str]):
        self._counters = _counters(conditions)
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the counters to `df` as observed metrics. Write the result exactly once.

        Do not shuffle afterwards: tasks upstream of a shuffle rerun when an executor is lost and
        would double-count their rows. Spark counts each write task exactly once.
        """
        return df.observe(self._observation, *self._counters)

    @property
    def counts(self) -> dict[str, int]:
        """The counts by condition name. Blocks until the write completes."""
        return self._observation.get


def count_conditions(
    df: DataFrame, conditions: Mapping[str, str], weight: str | None = None
) -> DataFrame:
    """Return one row with a count of matches per condition, optionally weighted by `weight`."""
    return df.agg(*_counters(conditions, weight))


def _counters(conditions: Mapping[str, str], weight: str | None = None) -> list[Column]:
    def count_expr(condition: str) -> str:
        return (
            f"coalesce(sum(IF({condition}, {weight}, 0)), 0)"
            if weight
            else f"count_if({condition})"
        )

    return aliased_columns(
        **{name: count_expr(condition) for name, condition in conditions.items()}
    )


def unpivot_counts(counts_df: DataFrame, label_col: str, value_col: str) -> DataFrame:
    """Unpivot a single row of counts into one row per count."""
    pairs = ", ".join(f"{quoted(name)}, {name}" for name in counts_df.columns)
    return counts_df.selectExpr(
        f"stack({len(counts_df.columns)}, {pairs}) AS ({label_col}, {value_col})"
    )


def count_orphans(
    child_df: DataFrame, parent_df: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    """Return one row with the count of child rows whose join key is null or has no parent."""
    orphans_df = (
        child_df.groupBy(join_key).count().join(parent_df, join_key, "left_anti")
    )
    return orphans_df.selectExpr(f"coalesce(sum(count), 0) AS {output_col}")


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys that occur more than once, with their `count`. Nulls are treated as equal."""
    return df.groupBy(*key_cols).count().filter("count > 1")
