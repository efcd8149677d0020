"""Provider cost reconciliation and what-if analysis for the ledger's payments."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.functions.money import round_to_cents, total, cast_full_precision
from tollbook.model.rules import IS_VALID_PAYMENT
from tollbook.operators.tiers import (
    PROVIDER_MONTH_KEY,
    assign_tiers,
    aggregate_monthly_volumes,
    with_pricing_month,
)
from tollbook.plans.pricing.rate_cards import index_tariffs
from tollbook.plans.providers.tier_reports import load_ledger_tiers
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import Source, read_tables


def graduated_provider_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compare provider cost under graduated (per-band) rates with one rate for the whole volume."""
    band_volume = (
        "least(monthly_volume, band.max_monthly_volume) - band.min_monthly_volume"
    )
    band_cost = f"greatest({band_volume}, 0) * band.provider_cost_rate"
    accumulated_cost = cast_full_precision(f"cost + {band_cost}")
    graduated_cost = f"aggregate(bands, {cast_full_precision('0')}, (cost, band) -> {accumulated_cost})"
    costs = load_ledger_tiers(spark, source).selectExpr(
        *PROVIDER_MONTH_KEY,
        "monthly_volume",
        f"{total('monthly_volume * tier.provider_cost_rate')} AS whole_volume_cost",
        f"{total(graduated_cost)} AS graduated_cost",
    )
    return with_columns(
        costs, cost_difference=total("graduated_cost - whole_volume_cost")
    )


def _with_monthly_terms(payments: DataFrame, monthly_terms: DataFrame) -> DataFrame:
    """Join each valid payment to the volume-based terms of its provider-month.

    Fees are rounded per payment, so the ledger is scanned a second time. Materializing the terms
    first gives Spark the size statistics to broadcast them and avoid shuffling the ledger.
    """
    valid_payments = with_pricing_month(payments.filter(IS_VALID_PAYMENT))
    return valid_payments.join(
        materialize(monthly_terms, "monthly-terms"), PROVIDER_MONTH_KEY
    )


def provider_cost_true_up(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile booked provider cost with the cost at the tier each month actually reached."""
    payments, tiers = read_tables(
        spark, source, "payments", "payment_system_volume_tiers"
    )
    monthly_terms = assign_tiers(aggregate_monthly_volumes(payments), tiers).selectExpr(
        *PROVIDER_MONTH_KEY,
        "tier.volume_tier_id",
        "tier.provider_cost_rate AS due_rate",
    )
    booked_cost = "sum(payment_system_fee_amount)"
    due_cost = f"sum({round_to_cents('amount * due_rate')})"
    return (
        _with_monthly_terms(payments, monthly_terms)
        .groupBy(*PROVIDER_MONTH_KEY)
        .agg(
            *aliased_columns(
                monthly_volume=total("sum(amount)"),
                volume_tier_id="max(volume_tier_id)",
                booked_cost=total(booked_cost),
                due_cost=total(due_cost),
                true_up=total(f"{due_cost} - {booked_cost}"),
                payments_at_other_rate="sum(CAST(provider_cost_rate <> due_rate AS INT))",
            )
        )
    )


def rate_offer_what_if(spark: SparkSession, source: Source) -> DataFrame:
    """Compute platform revenue with the whole ledger repriced under the providers' new offers.

    Falls back to the booked rate where an offer does not specify one.
    """
    payments, offers, tariffs = read_tables(
        spark, source, "payments", "rate_offers", "tariffs"
    )
    reached_tier_indices = (
        "transform(tier_floors, (floor, i) -> IF(floor <= monthly_volume, i, NULL))"
    )
    monthly_terms = (
        aggregate_monthly_volumes(payments)
        .join(offers, "payment_system_id")
        .selectExpr(
            *PROVIDER_MONTH_KEY,
            "client_rates",
            f"get(cost_rates, array_max({reached_tier_indices})) AS cost_rate",
        )
    )
    client_rate = (
        "coalesce(get(client_rates, position) + risk_surcharge_rate, client_fee_rate)"
    )
    cost_rate = "coalesce(cost_rate, provider_cost_rate)"
    booked_revenue = "sum(platform_fee_amount)"
    offered_revenue = (
        f"sum({round_to_cents(f'amount * ({client_rate} - {cost_rate})')})"
    )
    return (
        _with_monthly_terms(payments, monthly_terms)
        .join(index_tariffs(tariffs), "tariff_id", "left")
        .groupBy(*PROVIDER_MONTH_KEY)
        .agg(
            *aliased_columns(
                monthly_volume=total("sum(amount)"),
                booked_revenue=total(booked_revenue),
                offered_revenue=total(offered_revenue),
                revenue_change=total(f"{offered_revenue} - {booked_revenue}"),
            )
        )
    )
