"""Hot key detection and skew-tolerant joins."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tollbook import settings
from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.operators.shards import SHARD_COLUMN, replicate_to_shards, is_sharded_by

_BUCKETS_PER_PARTITION = 16
_MAX_BUCKETS = 65536
_SLOT_BYTES = "8L"


@dataclass(frozen=True)
class HotKeys:
    """The skewed hash buckets of a key, with the number of salt values each one needs."""

    bucket: str
    pieces: dict[int, int]

    @property
    def condition(self) -> str:
        """SQL predicate matching rows whose key hashes to a skewed bucket."""
        return f"{self.bucket} IN ({', '.join(map(str, self.pieces))})"

    @property
    def pieces_of_row(self) -> str:
        """SQL expression for the number of salt values for a row's key: 1 unless the key is hot."""
        entries = ", ".join(
            f"{bucket}, {num_salts}" for bucket, num_salts in self.pieces.items()
        )
        return f"IF({self.condition}, map({entries})[{self.bucket}], 1)"


def find_hot_keys(
    df: DataFrame, key_cols: Sequence[str], num_partitions: int | None = None
) -> HotKeys | None:
    """Find keys large enough to fill half a shuffle partition, or return None if there are none.

    Rows are counted by hash bucket rather than by key. This reads only the key columns, keeps the
    shuffle small, and bounds the collected result regardless of key cardinality.
    """
    spark = df.sparkSession
    num_partitions = num_partitions or settings.get_shuffle_partitions(spark)
    num_buckets = min(num_partitions * _BUCKETS_PER_PARTITION, _MAX_BUCKETS)
    bucket_expr = f"CAST(pmod(xxhash64({', '.join(key_cols)}), {num_buckets}) AS INT)"
    counts = dict(df.groupBy(*aliased_columns(_bucket=bucket_expr)).count().collect())
    mean_count = sum(counts.values()) / num_buckets
    threshold = max(
        settings.get_hot_key_threshold(spark), mean_count * _BUCKETS_PER_PARTITION / 2
    )
    sorted_buckets = sorted(counts, key=counts.get, reverse=True)
    salt_counts = {
        bucket: ceil(counts[bucket] / mean_count)
        for bucket in sorted_buckets
        if counts[bucket] > threshold
    }
    return HotKeys(bucket_expr, salt_counts) if salt_counts else None


def row_bytes_expr(df: DataFrame) -> str:
    """Build an expression for a row's in-memory size in bytes, including nested values."""
    return _fields_bytes_expr("", df.schema)


def measure_bytes(df: DataFrame) -> int:
    """Return the in-memory size of `df` in bytes. Triggers a Spark job."""
    return (
        df.agg(*aliased_columns(size=f"coalesce(sum({row_bytes_expr(df)}), 0)"))
        .collect()[0]
        .size
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size fits the threshold; otherwise `df` is shuffled."""
    can_broadcast = measure_bytes(df) <= settings.get_broadcast_threshold(
        df.sparkSession
    )
    return F.broadcast(df) if can_broadcast else df


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str = "payment_id",
    where: str = "true",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    A lookup table within Spark's broadcast threshold is broadcast; its size is measured unless
    `lookup_bytes` gives an upper bound. A larger one is shuffled, with hot keys salted by the hash
    of the `spread_by` columns, which is deterministic across task retries. Facts already sharded
    by the join key are not shuffled.

    `how` is inner, left, left_semi or left_anti; `where` is an additional join condition.
    """
    if lookup_bytes is None:
        lookup_bytes = measure_bytes(lookup)
    if lookup_bytes <= settings.get_broadcast_threshold(facts.sparkSession):
        return _join(facts, F.broadcast(lookup), on, how, where)

    if is_sharded_by(facts, on):
        replicated = replicate_to_shards(lookup.dropna(subset=list(on)), facts)
        return _join(facts, replicated, [SHARD_COLUMN], how, where)
    hot_keys = find_hot_keys(facts, on)
    if hot_keys is None:
        return _join(facts, lookup, on, how, where)
    salted = with_columns(
        facts,
        _salt=f"CAST(pmod(xxhash64({spread_by}), {hot_keys.pieces_of_row}) AS INT)",
    )
    replicated = with_columns(
        lookup, _salt=f"explode(sequence(0, {hot_keys.pieces_of_row} - 1))"
    )
    return _join(salted, replicated, [*on, "_salt"], how, where).drop("_salt")


def _join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, where: str
) -> DataFrame:
    key_aliases = {name: f"_lookup_{name}" for name in on}
    condition = " AND ".join(
        [*(f"{name} = {key_aliases[name]}" for name in on), f"({where})"]
    )
    joined = facts.join(lookup.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())


def _fields_bytes_expr(prefix: str, schema: StructType) -> str:
    size_exprs = (
        _value_bytes_expr(f"{prefix}`{field.name}`", field.dataType) for field in schema
    )
    return " + ".join([_SLOT_BYTES, *size_exprs])


def _value_bytes_expr(expr: str, data_type: DataType) -> str:
    """Build an expression for a value's size: a fixed-width slot plus any variable-length data."""
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = f"octet_length({expr})"
        case StructType():
            payload_bytes = _fields_bytes_expr(f"{expr}.", data_type)
        case ArrayType():
            item_bytes = _value_bytes_expr("item", data_type.elementType)
            payload_bytes = f"aggregate({expr}, {_SLOT_BYTES}, (so_far, item) -> so_far + {item_bytes})"
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _value_bytes_expr(f"map_entries({expr})", ArrayType(entry_type))
        case _:
            return _SLOT_BYTES
    return f"{_SLOT_BYTES} + coalesce({payload_bytes}, 0)"
