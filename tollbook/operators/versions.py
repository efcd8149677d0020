"""Deduplicate versioned records, such as payment versions in the feed, to their latest state."""

from pyspark.sql import DataFrame

from tollbook.functions.columns import aliased_columns


def get_latest_versions(attempts: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return each payment's latest version by `updated_at`, defaulting `is_deleted` to false.

    `extra_aggs` adds aggregates over all versions. Using an aggregation instead of a window reduces
    a payment with millions of duplicates before the shuffle, and supports streaming DataFrames.
    """
    version_struct = """struct(account_id, payment_system_id, created_at, amount, status,
                        coalesce(is_deleted, false) AS is_deleted, updated_at)"""
    latest = attempts.groupBy("payment_id").agg(
        *aliased_columns(version=f"max_by({version_struct}, updated_at)", **extra_aggs)
    )
    return latest.select("payment_id", "version.*", *extra_aggs)


def get_latest_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return the `tariff_id` and `status` of each account's most recently started subscription."""
    latest_expr = (
        "max_by(struct(tariff_id, status), struct(valid_from, subscription_id))"
    )
    per_account = subscriptions.groupBy("account_id").agg(
        *aliased_columns(latest=latest_expr)
    )
    return per_account.select("account_id", "latest.*")
