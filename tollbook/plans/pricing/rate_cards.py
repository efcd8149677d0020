"""Expand compact rate offers into the tier and condition tables used for pricing."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.model.schemas import RATE
from tollbook.operators.numbering import with_row_numbers
from tollbook.sources.tables import Source, read_table, read_tables


def index_tariffs(tariffs: DataFrame) -> DataFrame:
    """Return each tariff's zero-based position in an offer's `client_rates` array."""
    return tariffs.selectExpr(
        "tariff_id", "row_number() OVER (ORDER BY tariff_id) - 1 AS position"
    )


def expand_volume_tiers(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each provider's offered tier floors and cost rates into volume tiers."""
    tiers = read_table(spark, source, "rate_offers").selectExpr(
        "*", "posexplode(tier_floors) AS (position, floor)"
    )
    complete_tiers = tiers.filter(
        "floor IS NOT NULL AND get(cost_rates, position) IS NOT NULL"
    )
    numbered = with_row_numbers(
        complete_tiers, ["payment_system_id", "position"], "volume_tier_id"
    )
    return numbered.selectExpr(
        "volume_tier_id",
        "payment_system_id",
        "concat('Tier ', position + 1) AS tier_name",
        "floor AS min_monthly_volume",
        "get(tier_floors, position + 1) AS max_monthly_volume",
        "get(cost_rates, position) AS provider_cost_rate",
    )


def expand_tariff_conditions(spark: SparkSession, source: Source) -> DataFrame:
    """Explode offered client rates into tariff conditions with their discount from the market rate."""
    offers, tariffs, providers = read_tables(
        spark, source, "rate_offers", "tariffs", "payment_systems"
    )
    rates = offers.selectExpr(
        "payment_system_id", "posexplode(client_rates) AS (position, rate)"
    )
    conditions = (
        rates.filter("rate IS NOT NULL")
        .join(index_tariffs(tariffs), "position")
        .join(providers, "payment_system_id")
        .selectExpr(
            "tariff_id",
            "payment_system_id",
            "rate AS client_fee_rate",
            f"CAST(base_market_fee_rate - rate AS {RATE}) AS discount_from_market_rate",
        )
    )
    numbered = with_row_numbers(
        conditions, ["payment_system_id", "tariff_id"], "condition_id"
    )
    return numbered.select("condition_id", *conditions.columns)
