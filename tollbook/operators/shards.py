"""Shard columns for joining bucketed tables without shuffling them.

A shard is a key plus a salt; only hot keys have more than one. A table bucketed by shard joins on
its key without a shuffle: only the other side is shuffled, replicated once per shard. The sharding
layout is stored in the shard column's metadata, so it survives projections and filters.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.functions.columns import with_columns

SHARD_COLUMN = "_shard"


def with_shards(
    df: DataFrame, key_col: str, num_shards_expr: str, spread_by: str
) -> DataFrame:
    """Add the shard column. `num_shards_expr` gives the number of shards for each row's key."""
    shard = F.expr(
        _shard_expr(key_col, f"pmod(xxhash64({spread_by}), {num_shards_expr})")
    )
    return df.select(
        "*",
        shard.alias(SHARD_COLUMN, metadata={"key": key_col, "pieces": num_shards_expr}),
    )


def get_shard_columns(df: DataFrame) -> list[str]:
    """Return the columns a projection must keep for a bucketed join; empty if `df` is unsharded."""
    return [name for name in df.columns if name == SHARD_COLUMN]


def is_sharded_by(df: DataFrame, key_cols: Sequence[str]) -> bool:
    """Return whether `df` is sharded by exactly `key_cols`."""
    return SHARD_COLUMN in df.columns and [
        df.schema[SHARD_COLUMN].metadata.get("key")
    ] == list(key_cols)


def replicate_to_shards(lookup: DataFrame, sharded: DataFrame) -> DataFrame:
    """Replicate each lookup row per shard of its key in `sharded`, replacing the key with the shard."""
    layout = sharded.schema[SHARD_COLUMN].metadata
    shards_expr = f"transform(sequence(0, {layout['pieces']} - 1), i -> {_shard_expr(layout['key'], 'i')})"
    return with_columns(lookup, **{SHARD_COLUMN: f"explode({shards_expr})"}).drop(
        layout["key"]
    )


def _shard_expr(key_col: str, salt_expr: str) -> str:
    """Concatenate the key and salt, since Spark prunes buckets only for a single bucketing column."""
    return f"concat(coalesce(string({key_col}), ''), '/', {salt_expr})"
