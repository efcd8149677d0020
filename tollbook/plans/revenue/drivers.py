"""Shapley attribution of revenue changes to the volume drivers in the driver tree.

Volume = accounts * payments per account * payment size. Each driver's marginal contribution depends
on the order in which the drivers change, so it is averaged over all permutations.
"""

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from math import comb, prod

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.columns import aliased_columns
from tollbook.functions.money import TOTAL_TYPE, total
from tollbook.plans.revenue.changes import build_monthly_bridge
from tollbook.sources.shipping import ship_package
from tollbook.sources.tables import Source


def revenue_driver_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each month's revenue change to account count, payment frequency and payment size.

    The three effects split the `volume_effect` of `revenue_bridge`. Payment size absorbs the
    rounding residual, so together with the margin effect they sum exactly to the revenue change.
    They are null if `volume_effect` is null or either month has no known accounts.
    """
    ship_package(spark)
    bridge = build_monthly_bridge(spark, source, ["transacting_accounts"])
    # Use a UDF because exact fractions exceed Spark's 38-digit precision. Input is one row per month.
    effects_udf = F.udf(_compute_driver_effects, f"ARRAY<{TOTAL_TYPE}>", useArrow=True)
    current = F.struct("volume", "successful_payments", "transacting_accounts")
    return bridge.withColumn("effects", effects_udf("previous", current)).select(
        "payment_month",
        "revenue_change",
        "volume_effect",
        *aliased_columns(
            accounts_effect="effects[0]",
            frequency_effect="effects[1]",
            payment_size_effect=total("volume_effect - effects[0] - effects[1]"),
        ),
        "margin_effect",
    )


def compute_shapley_values(
    before: Sequence[Fraction], after: Sequence[Fraction]
) -> list[Fraction]:
    """Return each factor's Shapley value. The values sum to the change in the factors' product."""
    num_factors, shapley_values = len(before), []
    for index in range(num_factors):
        other_indices = [i for i in range(num_factors) if i != index]
        weight = sum(
            Fraction(
                prod((after if i in coalition else before)[i] for i in other_indices)
            )
            / (num_factors * comb(num_factors - 1, size))
            for size in range(num_factors)
            for coalition in combinations(other_indices, size)
        )
        shapley_values.append((after[index] - before[index]) * weight)
    return shapley_values


def _compute_driver_effects(previous: Row, current: Row) -> list[Decimal] | None:
    """Compute the account count and payment frequency effects at the previous month's margin."""
    if not (
        previous.volume
        and previous.transacting_accounts
        and current.transacting_accounts
    ):
        return None
    margin = Fraction(previous.revenue) / Fraction(previous.volume)
    accounts_effect, frequency_effect, _ = compute_shapley_values(
        _compute_drivers(previous), _compute_drivers(current)
    )
    return [
        _round_to_cents(accounts_effect * margin),
        _round_to_cents(frequency_effect * margin),
    ]


def _compute_drivers(totals: Row) -> list[Fraction]:
    account_count = Fraction(totals.transacting_accounts)
    payment_count = totals.successful_payments
    return [
        account_count,
        payment_count / account_count,
        Fraction(totals.volume) / payment_count,
    ]


def _round_to_cents(value: Fraction) -> Decimal:
    """Round to two decimal places, with ties rounded away from zero."""
    cents = int(abs(value) * 100 + Fraction(1, 2))
    return Decimal(f"{cents if value > 0 else -cents}E-2")
