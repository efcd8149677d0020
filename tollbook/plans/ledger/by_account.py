"""Bucket the ledger by merchant and report volume and revenue per subscription period."""

from pyspark.sql import DataFrame, SparkSession

from tollbook import settings
from tollbook.errors import DataError
from tollbook.functions.columns import with_columns, aliased_columns, union_all
from tollbook.functions.money import sum_or_zero
from tollbook.operators.measures import aggregate_payment_totals
from tollbook.operators.periods import PERIOD_COLUMNS, join_effective_period
from tollbook.session import run_concurrently
from tollbook.sources.account_ledger import (
    TIME_COLUMNS,
    open_account_ledger,
    payments_by_account,
    write_by_account,
)
from tollbook.sources.releases import publishing
from tollbook.sources.tables import Source, read_table


def publish_account_ledger(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Publish payments and subscriptions bucketed by merchant, and return their period earnings.

    `buckets` sets the number of files and of downstream join tasks. It defaults to the number of
    shuffle partitions. Nothing is published unless the written row counts match the source.
    """
    buckets = buckets or settings.get_shuffle_partitions(spark)
    with publishing(spark, output) as release:

        def write_and_verify(table: str) -> None:
            source_df = read_table(spark, source, table)
            written_df = write_by_account(release, table, source_df, buckets)
            if (expected := source_df.count()) != (actual := written_df.count()):
                raise DataError(
                    f"{table} has {expected} rows, but {actual} were stored"
                )

        run_concurrently(spark, write_and_verify, TIME_COLUMNS)
    return period_earnings(spark, open_account_ledger(release))


def period_earnings(spark: SparkSession, source: Source) -> DataFrame:
    """Return payment counts, volume and revenue per subscription period, including empty periods.

    Each payment is counted once. Payments outside any period are grouped into one row per account
    with a null `subscription_id`.
    """
    subscriptions = read_table(spark, source, "subscriptions")
    periods = with_columns(
        subscriptions.select(*PERIOD_COLUMNS), period_id="subscription_id"
    )
    period_totals = aggregate_payment_totals(
        join_effective_period(payments_by_account(spark, source), periods),
        ["account_id", "period_id"],
        first_payment_at="min(created_at)",
        last_payment_at="max(created_at)",
    )
    combined = union_all(
        [subscriptions, period_totals.withColumnRenamed("period_id", "subscription_id")]
    )
    return combined.groupBy("account_id", "subscription_id").agg(
        *aliased_columns(
            tariff_id="max(tariff_id)",
            all_attempts="coalesce(sum(all_attempts), 0)",
            first_payment_at="min(first_payment_at)",
            last_payment_at="max(last_payment_at)",
            successful_payments="coalesce(sum(successful_payments), 0)",
            gross_payment_volume=sum_or_zero("sum(gross_payment_volume)"),
            platform_transaction_revenue=sum_or_zero(
                "sum(platform_transaction_revenue)"
            ),
        )
    )
