"""Payments and subscriptions bucketed by account and sorted by time within each account.

Single-account reads scan only the matching buckets. Joins on the account avoid shuffling the
ledger, regardless of the size of the other side. Hot accounts are sharded across many buckets to
limit skew, so even the largest merchant is spread over all tasks.
"""

from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.errors import StorageError
from tollbook.functions.columns import quoted
from tollbook.model.schemas import ID, to_ddl, primary_key
from tollbook.operators.shards import SHARD_COLUMN, replicate_to_shards, with_shards
from tollbook.operators.skew import find_hot_keys
from tollbook.sources.files import Folder
from tollbook.sources.releases import Draft, Release
from tollbook.sources.tables import Source, has_table, create_literal_table, read_table

# Tables bucketed by account, mapped to the timestamp column that sorts each account's rows.
TIME_COLUMNS = {"payments": "created_at", "subscriptions": "valid_from"}

_BUCKETS = "account_buckets"


class AccountHistory(NamedTuple):
    """One account's payments and subscriptions, each sorted by time and then primary key."""

    payments: DataFrame
    subscriptions: DataFrame


def by_account(table: str) -> str:
    """Return the name of a table's account-bucketed copy."""
    return f"{table}_by_account"


def write_by_account(
    draft: Draft, table: str, df: DataFrame, num_buckets: int
) -> DataFrame:
    """Replace `<table>_by_account` with `df`, writing one sorted file per bucket."""
    hot_keys = find_hot_keys(df, ["account_id"], num_buckets)
    sharded = with_shards(
        df,
        "account_id",
        hot_keys.pieces_of_row if hot_keys else "1",
        primary_key(table),
    )

    def save(folder: str) -> None:
        location = Folder(draft.spark, folder).uri
        writer = sharded.repartition(num_buckets, SHARD_COLUMN).write.sortBy(
            SHARD_COLUMN, TIME_COLUMNS[table]
        )
        writer.bucketBy(num_buckets, SHARD_COLUMN).saveAsTable(
            _make_catalog_name(location), "parquet", path=location
        )

    draft.notes.setdefault(_BUCKETS, {})[table] = num_buckets
    return draft.write_with(by_account(table), sharded.schema, save)


def open_account_ledger(release: Release) -> dict[str, DataFrame]:
    """Return a release's account-bucketed tables, if any, for use as overrides of another source.

    Each table is returned under its original name without the shard column, and under its bucketed
    name with the shard column for shard-aware jobs.
    """
    tables = {}
    for table, num_buckets in release.notes.get(_BUCKETS, {}).items():
        tables[by_account(table)] = bucketed = _open_bucketed_table(
            release, table, num_buckets
        )
        tables[table] = bucketed.drop(SHARD_COLUMN)
    return tables


def payments_by_account(spark: SparkSession, source: Source) -> DataFrame:
    """Read payments, preferring the account-bucketed table with its shard column if available."""
    name = by_account("payments")
    return read_table(
        spark, source, name if has_table(spark, source, name) else "payments"
    )


def read_account_history(
    spark: SparkSession, folder: str, account_id: int | None
) -> AccountHistory:
    """Read one account's history using bucket pruning. None selects rows with a null account."""
    tables = open_account_ledger(Release(spark, folder))
    if not tables:
        raise StorageError(f"{folder} keeps no tables by account")
    account_df = create_literal_table(spark, {"account_id": ID}, [(account_id,)])

    def read_history(table: str) -> DataFrame:
        df = tables[by_account(table)]
        shards = [shard for (shard,) in replicate_to_shards(account_df, df).collect()]
        history_df = df.filter(F.col(SHARD_COLUMN).isin(shards)).drop(SHARD_COLUMN)
        return history_df.orderBy(TIME_COLUMNS[table], primary_key(table))

    return AccountHistory(*map(read_history, AccountHistory._fields))


def _make_catalog_name(location: str) -> str:
    return f"tollbook_{sha256(location.encode()).hexdigest()[:24]}"


def _open_bucketed_table(release: Release, table: str, num_buckets: int) -> DataFrame:
    """Read a table, registering it if needed, as Spark only gets bucket specs from the catalog."""
    spark = release.spark
    stored_df = release[by_account(table)]
    [location] = (
        Folder(spark, folder).uri for folder in release.folders(by_account(table))
    )
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {_make_catalog_name(location)} ({to_ddl(dict(stored_df.dtypes))}) USING parquet
        CLUSTERED BY ({SHARD_COLUMN}) SORTED BY ({SHARD_COLUMN}, {TIME_COLUMNS[table]}) INTO {num_buckets} BUCKETS
        LOCATION {quoted(location)}""")
    return spark.table(_make_catalog_name(location)).withMetadata(
        SHARD_COLUMN, stored_df.schema[SHARD_COLUMN].metadata
    )
