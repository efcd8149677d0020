"""Streaming aggregations that need no retractions, so they are kept in Spark's state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook import settings
from tollbook.functions.columns import with_columns, aliased_columns, union_all
from tollbook.functions.dates import month_start
from tollbook.functions.money import percent
from tollbook.model.rules import IS_VALID_PAYMENT
from tollbook.operators.measures import select_measures, with_payment_month
from tollbook.operators.versions import get_latest_versions
from tollbook.sources.partitions import PartitionedTable
from tollbook.sources.tables import Source
from tollbook.streaming.live_tables import PAYMENT_STATUS
from tollbook.streaming.runner import StreamOptions, maintain_tables, read_stream

_VERSION_KEY = ["payment_id", "updated_at"]


def _deduplicate_stream(stream: DataFrame, key_columns: list[str]) -> DataFrame:
    """Deduplicate a stream by key, no matter how late a duplicate arrives.

    Streaming `dropDuplicates` does no partial aggregation before its shuffle, so a salted pass
    runs first to spread a hot key's rows across all tasks.
    """
    num_partitions = settings.get_shuffle_partitions(stream.sparkSession)
    salted = with_columns(stream, _salt=f"spark_partition_id() % {num_partitions}")
    return (
        salted.dropDuplicates([*key_columns, "_salt"])
        .drop("_salt")
        .dropDuplicates(key_columns)
    )


def _upsert_changes(
    changes: DataFrame, output: str | None, pace: StreamOptions, table: PartitionedTable
) -> DataFrame:
    """Upsert each micro-batch's changed rows into the table."""
    return maintain_tables(changes, output, pace, table.upsert)[table.name]


def stream_payment_status(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain `payment_status`: each payment's latest version, handling duplicates and late data."""
    versions = _deduplicate_stream(
        read_stream(spark, source, "payment_attempts", pace), _VERSION_KEY
    )
    statuses = get_latest_versions(
        versions, first_updated_at="min(updated_at)", versions="count(*)"
    )
    release = maintain_tables(
        statuses, output, pace, PAYMENT_STATUS.record, PAYMENT_STATUS.name
    )
    return PAYMENT_STATUS.read(release)


def stream_monthly_kpis(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the dashboard's `monthly_figures` as payments are booked, including late arrivals."""
    payments = with_payment_month(read_stream(spark, source, "payments", pace))
    # Streaming does not support distinct counts, so deduplicate accounts per month and count them.
    monthly_accounts = payments.filter(IS_VALID_PAYMENT).selectExpr(
        "payment_month", "account_id AS newcomer"
    )
    monthly_totals = (
        union_all(
            [payments, _deduplicate_stream(monthly_accounts, monthly_accounts.columns)]
        )
        .groupBy("payment_month")
        .agg(
            *aliased_columns(
                all_attempts="count(status)",
                successful_payments=f"count_if({IS_VALID_PAYMENT})",
                transacting_accounts="count(newcomer)",
                gross_payment_volume=f"sum(IF({IS_VALID_PAYMENT}, amount, NULL))",
                platform_transaction_revenue=f"sum(IF({IS_VALID_PAYMENT}, platform_fee_amount, NULL))",
            )
        )
    )
    kpis = select_measures(
        monthly_totals, *monthly_totals.columns, "weighted_platform_margin_rate_pct"
    )
    table = PartitionedTable(
        "monthly_figures", ["payment_month"], "year(payment_month)"
    )
    return _upsert_changes(kpis, output, pace, table)


def stream_provider_health(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain `provider_health`: provider failure rates in 1-hour windows sliding by 15 minutes.

    A window raises an alert when it has at least three failures and a failure rate of 50% or more.
    """
    outcomes = (
        read_stream(spark, source, "payment_attempts", pace)
        .filter("status IN ('succeeded', 'failed') AND is_deleted IS NOT TRUE")
        .select(*_VERSION_KEY, "payment_system_id", "status")
    )
    window_counts = (
        _deduplicate_stream(outcomes, _VERSION_KEY)
        .groupBy(
            "payment_system_id", F.window("updated_at", "60 minutes", "15 minutes")
        )
        .agg(
            *aliased_columns(
                outcomes="count(*)", failures="count_if(status = 'failed')"
            )
        )
        .selectExpr(
            "payment_system_id", "window.start AS window_start", "outcomes", "failures"
        )
    )
    health = with_columns(
        window_counts,
        failure_rate_pct=percent("failures", "outcomes"),
        alert="failures >= 3 AND 2 * failures >= outcomes",
    )
    key_columns = ["payment_system_id", "window_start"]
    table = PartitionedTable(
        "provider_health", key_columns, month_start("window_start")
    )
    return _upsert_changes(health, output, pace, table)
