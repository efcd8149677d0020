"""Reproducible random samples of merchants for audits, outreach and load planning."""

from fractions import Fraction
from math import floor

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import case_by_key
from tollbook.operators.sampling import count_weighted_draws, sample_exactly
from tollbook.sources.tables import Source, read_table

# Expected traffic for each company size, relative to a small merchant.
TRAFFIC_WEIGHTS = {"small": 1, "medium": 4, "large": 14}


def sample_accounts(
    spark: SparkSession,
    source: Source,
    *,
    share: Fraction = Fraction(1, 5),
    seed: int = 42,
) -> DataFrame:
    """Sample an exact fraction of merchants, rounded down, uniformly and without replacement."""
    accounts = read_table(spark, source, "accounts").select(
        "account_id", "created_at", "business_segment", "company_size", "account_status"
    )
    return sample_exactly(
        accounts, "account_id", lambda count: floor(count * share), seed
    )


def weighted_account_sample(
    spark: SparkSession, source: Source, *, draws_per_account: int = 40, seed: int = 42
) -> DataFrame:
    """Count each merchant's draws in a sample with replacement, weighted by company size."""
    eligible_accounts = (
        read_table(spark, source, "accounts")
        .selectExpr(
            "account_id",
            "company_size",
            f"{case_by_key('company_size', TRAFFIC_WEIGHTS)} AS weight",
        )
        .filter("weight IS NOT NULL")
    )
    return count_weighted_draws(
        eligible_accounts,
        "account_id",
        "weight",
        lambda count: count * draws_per_account,
        seed,
    )
