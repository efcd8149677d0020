"""Deterministic sampling based on the seed and ids, independent of row order and partitioning."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame

from tollbook.errors import DataError
from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.operators.numbering import with_row_numbers
from tollbook.operators.selection import find_values_at_ranks

_DRAWS_PER_TASK = 20_000_000
_RANDOM_BITS = 63
_RANDOM_RANGE = 1 << _RANDOM_BITS


def sample_exactly(
    df: DataFrame, key_col: str, size_fn: Callable[[int], int], seed: int
) -> DataFrame:
    """Sample `size_fn(row count)` rows without replacement. `key_col` must hold unique integers.

    Selects the rows with the smallest hashes, which is a simple filter once the cutoff hash is
    known. XXH64 is one-to-one on 64-bit integers, so there are no ties.
    """
    hash_expr = f"xxhash64({seed}L, CAST({key_col} AS BIGINT))"
    cutoff = find_values_at_ranks(
        df, hash_expr, lambda count: [min(size_fn(count), count)]
    )
    return df.filter(f"{hash_expr} <= {cutoff[0]}L" if cutoff else "false")


def count_weighted_draws(
    df: DataFrame,
    key_col: str,
    weight_col: str,
    size_fn: Callable[[int], int],
    seed: int,
) -> DataFrame:
    """Make `size_fn(row count)` independent draws with replacement; add each row's `draws` count.

    `key_col` must be unique and `weight_col` an integer, such as an amount in cents. Rows with a
    non-positive weight are never drawn. Raises `DataError` if the total weight overflows a long.

    Each weight is decomposed into power-of-two chunks, one per set bit, giving at most 63 chunk
    sizes. With the chunks numbered by size, a random `ticket` maps to its chunk arithmetically,
    so the draws are aggregated before being joined back to the rows.
    """
    bits_expr = f"sequence(0, length(bin({weight_col})) - 1)"
    chunks = df.filter(f"{weight_col} > 0").select(
        key_col,
        *aliased_columns(
            _digit=f"explode(filter({bits_expr}, digit -> getbit({weight_col}, digit) = 1))"
        ),
    )
    chunks = with_row_numbers(chunks, ["_digit", key_col], "_position", start=0)
    when_clauses = []
    total_weight = 0
    chunk_offset = 0
    for bit, num_chunks in sorted(chunks.groupBy("_digit").count().collect()):
        position_expr = f"{chunk_offset}L + shiftright(ticket - {total_weight}L, {bit})"
        total_weight += num_chunks << bit
        chunk_offset += num_chunks
        when_clauses.append(f"WHEN ticket < {total_weight}L THEN {position_expr}")
    if not when_clauses:
        return with_columns(df, draws="0L")
    if total_weight >= _RANDOM_RANGE:
        raise DataError(
            f"the weights add up to {total_weight}, which is more than a long holds"
        )

    spark = df.sparkSession
    num_draws = size_fn(df.count())
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_draws // _DRAWS_PER_TASK
    )
    draw_counts = (
        spark.range(0, num_draws, numPartitions=num_partitions)
        .select(*aliased_columns(ticket=_uniform_int_expr(total_weight, seed)))
        .groupBy(*aliased_columns(_position=f"CASE {' '.join(when_clauses)} END"))
        .count()
        .join(chunks, "_position")
        .groupBy(key_col)
        .agg(*aliased_columns(draws="sum(count)"))
    )
    return df.drop("draws").join(draw_counts, key_col, "left").fillna(0, ["draws"])


def _uniform_int_expr(upper_bound: int, seed: int) -> str:
    """Build an expression for a uniform random integer in `[0, upper_bound)` for each `id`.

    Rejection sampling avoids modulo bias, which favours low values by up to 2x for large bounds.
    """
    remainder = _RANDOM_RANGE % upper_bound
    max_attempts = ceil(_RANDOM_BITS / (_RANDOM_BITS - remainder.bit_length()))
    candidates = [
        f"shiftrightunsigned(xxhash64({seed}L, id, {attempt}), 1)"
        for attempt in range(max_attempts)
    ]
    when_clauses = " ".join(
        f"WHEN {expr} <= {_RANDOM_RANGE - remainder - 1}L THEN {expr}"
        for expr in candidates
    )
    return f"CASE {when_clauses} ELSE {candidates[0]} END % {upper_bound}L"
