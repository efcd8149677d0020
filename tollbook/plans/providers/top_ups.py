"""Find volume transfers that would have moved a provider into a cheaper tier."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import with_columns
from tollbook.functions.money import total, cast_full_precision
from tollbook.operators.tiers import PROVIDER_MONTH_KEY, matching_tier_expr
from tollbook.plans.providers.tier_reports import load_ledger_tiers
from tollbook.sources.tables import Source, read_table


def tier_top_up_moves(spark: SparkSession, source: Source) -> DataFrame:
    """Find the best donor to cover each provider's shortfall to its next tier, if the net gain is positive.

    Volume is valued at the provider's market rate minus its tier's cost rate. The gain is net of the
    donor's loss, which may include dropping a tier. Each row assumes that no other move is made.
    """
    providers = read_table(spark, source, "payment_systems")
    provider_struct = (
        "struct(payment_system_id, monthly_volume, base_market_fee_rate, bands)"
    )
    # A month has one row per listed provider, so `peers` does not grow with the ledger.
    provider_months = with_columns(
        load_ledger_tiers(spark, source).join(providers, "payment_system_id"),
        own=provider_struct,
        peers=f"collect_list({provider_struct}) OVER (PARTITION BY pricing_month)",
        shifted_volume=total("next_tier.min_monthly_volume - monthly_volume"),
    )
    gain = f"{_incremental_value_expr('own', 'shifted_volume')} + {_incremental_value_expr('donor', '-shifted_volume')}"
    best_donor = f"""array_max(transform(
        filter(peers, donor -> donor.payment_system_id <> payment_system_id
                               AND donor.monthly_volume >= shifted_volume),
        donor -> named_struct('gain', {gain}, 'inverted_id', ~donor.payment_system_id)))"""
    return (
        with_columns(provider_months, best=best_donor)
        .filter("best.gain > 0")
        .selectExpr(
            *PROVIDER_MONTH_KEY,
            "~best.inverted_id AS donor_payment_system_id",
            "shifted_volume",
            f"{total('best.gain')} AS gain",
        )
    )


def _incremental_value_expr(provider: str, volume_delta: str) -> str:
    """Build SQL for a provider-month's change in value after adding `volume_delta`; null if no tier matches."""

    def value_expr(volume: str) -> str:
        cost_rate = (
            f"{matching_tier_expr(volume, f'{provider}.bands')}.provider_cost_rate"
        )
        return cast_full_precision(
            f"{volume} * ({provider}.base_market_fee_rate - {cost_rate})"
        )

    current_volume = f"{provider}.monthly_volume"
    return f"({value_expr(total(f'{current_volume} + {volume_delta}'))} - {value_expr(current_volume)})"
