"""Payment failure analysis on the ledger: provider outages and recovery through retries."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import first_matching_label, aliased_columns
from tollbook.functions.money import total
from tollbook.operators.sequences import Sequences, running_max, running_sum
from tollbook.sources.tables import Source, read_table

_TIME_ORDER_COLUMNS = ["created_at", "payment_id"]
_SORT_KEY = f"struct({', '.join(_TIME_ORDER_COLUMNS)})"


def provider_failure_streaks(
    spark: SparkSession, source: Source, *, min_length: int = 3
) -> DataFrame:
    """Detect provider outages as streaks of consecutive failed payments.

    Uses gaps and islands: failures share a streak exactly when the same number of non-failed
    payments precedes them. That count is computed per day in parallel and offset by the total for
    earlier days, so no task has to sort a provider's whole history.
    """
    attempts = (
        read_table(spark, source, "payments")
        .filter("NOT is_deleted")
        .selectExpr(
            "payment_system_id",
            "CAST(created_at AS DATE) AS day",
            *_TIME_ORDER_COLUMNS,
            "IF(status = 'failed', 0, 1) AS breaks_run",
            "account_id",
            "amount",
        )
    )
    provider_day_key = ["payment_system_id", "day"]
    daily_breaks = attempts.groupBy(*provider_day_key).agg(
        *aliased_columns(breaks="sum(breaks_run)")
    )
    offsets = daily_breaks.selectExpr(
        *provider_day_key,
        "sum(breaks) OVER (PARTITION BY payment_system_id ORDER BY day) - breaks AS before_day",
    )
    failures = (
        Sequences.of(attempts, provider_day_key, _TIME_ORDER_COLUMNS)
        .preceding(within_day=running_sum("breaks_run"))
        .rows()
        .filter("breaks_run = 0")
    )
    return (
        failures.join(offsets, provider_day_key)
        .groupBy("payment_system_id", *aliased_columns(run="before_day + within_day"))
        .agg(
            *aliased_columns(
                first_payment_id=f"min_by(payment_id, {_SORT_KEY})",
                started_at="min(created_at)",
                ended_at="max(created_at)",
                failed_payments="count(*)",
                accounts_affected="count(DISTINCT account_id)",
                failed_amount=total("sum(amount)"),
            )
        )
        .filter(f"failed_payments >= {min_length}")
        .drop("run")
    )


def failover_recovery(
    spark: SparkSession, source: Source, *, retry_minutes: int = 30
) -> DataFrame:
    """Group each failed payment with its retries into a chain and report the recovery outcome.

    A retry is the merchant's next payment of the same amount, within `retry_minutes` of a failure.
    """
    attempts = (
        read_table(spark, source, "payments")
        .filter("NOT is_deleted AND account_id IS NOT NULL")
        .selectExpr(
            "account_id",
            "amount",
            *_TIME_ORDER_COLUMNS,
            "payment_system_id",
            "status = 'failed' AS failed",
            "status = 'succeeded' AS succeeded",
        )
    )
    within_retry_window = (
        f"created_at <= previous.created_at + INTERVAL {retry_minutes} MINUTES"
    )
    is_retry = f"(previous.failed AND {within_retry_window}) IS TRUE"
    chain_start_flag = f"IF({is_retry}, 0, 1)"
    chain_attempts = (
        Sequences.of(attempts, ["account_id", "amount"], _TIME_ORDER_COLUMNS)
        .preceding(previous=running_max("struct(created_at, payment_id, failed)"))
        .preceding(earlier_chains=running_sum(chain_start_flag))
        .rows()
        .filter(f"failed OR {is_retry}")
    )
    attempt_struct = "struct(created_at, payment_id, payment_system_id, succeeded)"
    chains = chain_attempts.groupBy(
        "account_id",
        "amount",
        *aliased_columns(chain=f"earlier_chains + {chain_start_flag}"),
    ).agg(
        *aliased_columns(
            attempts="count(*)",
            head=f"min({attempt_struct})",
            tail=f"max({attempt_struct})",
        )
    )
    outcome_conditions = {
        "not_recovered": "NOT tail.succeeded",
        "same_provider": "head.payment_system_id = tail.payment_system_id",
        "other_provider": "true",
    }
    return chains.selectExpr(
        "head.payment_id AS first_payment_id",
        "account_id",
        "amount",
        "attempts",
        "head.payment_system_id AS first_payment_system_id",
        "tail.payment_system_id AS last_payment_system_id",
        f"{first_matching_label(outcome_conditions)} AS outcome",
    )
