"""Assign consecutive ids and look up the range of ids in use."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.sources.scratch import materialize


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from `start`, sorted by `order_by`, which must have no ties.

    Rows are numbered within each partition of a distributed sort; only per-partition statistics
    are collected, to compute the global offsets. The sorted rows are materialized first, so the
    numbering stays stable if an executor is lost later.
    """
    locally_numbered = with_columns(
        df.orderBy(*order_by),
        _partition="spark_partition_id()",
        _n="monotonically_increasing_id()",
    )
    materialized = materialize(locally_numbered, "numbered")
    stats = (
        materialized.groupBy("_partition")
        .agg(*aliased_columns(first="min(_n)", size="count(*)"))
        .collect()
    )

    offsets = [0] * (1 + max((partition for partition, _, _ in stats), default=0))
    for partition, first_id, row_count in sorted(stats):
        offsets[partition] = start - first_id
        start += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_partition]"
    return with_columns(materialized, **{output_col: f"_n + {offset_expr}"}).drop(
        "_partition", "_n"
    )


def get_next_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum id plus one, or 1 for an empty table."""
    return df.selectExpr(f"coalesce(max({id_col}), 0)").collect()[0][0] + 1


def build_id_range_predicate(df: DataFrame, id_col: str) -> str:
    """Build a predicate matching ids between the minimum and maximum in `df`, inclusive.

    Ids increase over time, so applying it before a join lets the scan skip older files.
    """
    [(min_id, max_id)] = df.selectExpr(f"min({id_col})", f"max({id_col})").collect()
    return (
        "false" if min_id is None else f"{id_col} >= {min_id} AND {id_col} <= {max_id}"
    )
