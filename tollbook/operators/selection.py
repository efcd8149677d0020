"""Exact order statistics without sorting or collecting the rows."""

from collections.abc import Callable
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame

from tollbook.functions.columns import aliased_columns

# Each pass after the first splits the target bucket into this many equal-width buckets.
_HISTOGRAM_BUCKETS = 50_000

Number = int | Decimal
# (min, max, count) for each bucket, in ascending order.
Histogram = list[tuple[Number, Number, int]]


def _log_bucket_expr(expr: str) -> str:
    """Bucket on a log scale for the first pass, whose range is unknown. 22,000 buckets span 64 bits."""
    return f"signum(DOUBLE({expr})) * floor(256 * log1p(abs(DOUBLE({expr}))))"


def _collect_histogram(values: DataFrame, bucket_expr: str) -> Histogram:
    bucket_stats = values.groupBy(*aliased_columns(bucket=bucket_expr)).agg(
        *aliased_columns(least="min(value)", greatest="max(value)", size="count(*)")
    )
    return sorted(bucket_stats.drop("bucket").collect())


def _search_buckets(
    values: DataFrame, buckets: Histogram, ranks: list[int]
) -> list[Number]:
    results, offset = [], 0
    for min_value, max_value, count in buckets:
        local_ranks = [
            rank - offset for rank in ranks if offset < rank <= offset + count
        ]
        offset += count
        if min_value == max_value or all(rank in (1, count) for rank in local_ranks):
            results += [min_value if rank == 1 else max_value for rank in local_ranks]
        else:
            bucket_values = values.filter(
                f"value >= {min_value} AND value <= {max_value}"
            )
            bucket_expr = f"floor({_HISTOGRAM_BUCKETS} * DOUBLE(value - ({min_value})) / {max_value - min_value})"
            results += _search_buckets(
                bucket_values,
                _collect_histogram(bucket_values, bucket_expr),
                local_ranks,
            )
    return results


def find_values_at_ranks(
    df: DataFrame, expr: str, ranks_fn: Callable[[int], list[int]]
) -> list[Number]:
    """Return the values of an integer or money expression at the given ranks, smallest first.

    `ranks_fn` maps the non-null count to ascending 1-based ranks; out-of-range ranks are skipped.
    Each pass builds a bounded histogram with map-side aggregation, and the next pass searches
    only the bucket that contains the rank.
    """
    values = df.selectExpr(f"{expr} AS value").filter("value IS NOT NULL")
    buckets = _collect_histogram(values, _log_bucket_expr("value"))
    return _search_buckets(
        values, buckets, ranks_fn(sum(count for _, _, count in buckets))
    )


def exact_median(df: DataFrame, amount_col: str) -> Decimal | None:
    """Return the median of a money column rounded to cents, or None if there are no values."""
    middle_values = find_values_at_ranks(
        df, amount_col, lambda n: [(n + 1) // 2, n // 2 + 1]
    )
    if not middle_values:
        return None
    return (sum(middle_values) / 2).quantize(Decimal("0.01"), ROUND_HALF_UP)
