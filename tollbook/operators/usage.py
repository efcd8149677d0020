"""Provider usage aggregates per merchant."""

from pyspark.sql import DataFrame

from tollbook.functions.columns import aliased_columns
from tollbook.functions.money import total
from tollbook.model.rules import IS_VALID_PAYMENT

# Sort key for an account's providers. `~id` reverses the id order, so ties go to the lowest id.
PROVIDER_RANK = "struct(volume, ~payment_system_id)"


def aggregate_provider_usage(payments: DataFrame, /, **aggregates: str) -> DataFrame:
    """Compute valid payment `volume` and any extra `aggregates` per account and provider."""
    grouped = payments.filter(IS_VALID_PAYMENT).groupBy(
        "account_id", "payment_system_id"
    )
    return grouped.agg(*aliased_columns(volume=total("sum(amount)"), **aggregates))


def get_primary_providers(usage: DataFrame, **aggregates: str) -> DataFrame:
    """Return each account's highest-volume provider and its volume from `aggregate_provider_usage`."""
    return usage.groupBy("account_id").agg(
        *aliased_columns(
            primary_payment_system_id=f"max_by(payment_system_id, {PROVIDER_RANK})",
            primary_volume="max(volume)",
            **aggregates,
        )
    )
