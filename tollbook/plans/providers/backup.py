"""Failover stress test: simulate a month-long outage of a single provider."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.functions.money import total, sum_or_zero, cast_full_precision
from tollbook.model.rules import IS_VALID_PAYMENT
from tollbook.operators.bitmaps import (
    bitmap_agg_expr,
    bitmap_block_expr,
    bitmap_count_expr,
)
from tollbook.operators.enablement import (
    get_active_provider_ids,
    with_enabled_providers,
)
from tollbook.operators.skew import lookup_join
from tollbook.operators.tiers import (
    PROVIDER_MONTH_KEY,
    aggregate_provider_bands,
    tier_cost_expr,
    with_pricing_month,
)
from tollbook.plans.pricing.steps import get_listed_rates
from tollbook.sources.account_ledger import payments_by_account
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import Source, read_table, read_tables


def provider_loss_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the stranded traffic and revenue change if a provider were down for a month.

    Each row is an independent scenario. A valid payment fails over to the cheapest other active
    provider of the same type that its merchant had enabled and that lists its tariff, ignoring
    capacity. Its client fee is unchanged; with no eligible backup it is stranded and the fee is
    lost. A backup provider is costed at the tier for its new total volume. The revenue change is
    null if any of the volumes involved has no matching tier.
    """
    failover_traffic = materialize(_compute_failover_traffic(spark, source), "moves")
    bands = aggregate_provider_bands(
        read_table(spark, source, "payment_system_volume_tiers")
    )
    stranded_filter = "FILTER (WHERE receiver IS NULL)"
    provider_months = failover_traffic.groupBy(*PROVIDER_MONTH_KEY).agg(
        *aliased_columns(
            monthly_volume=total("sum(volume)"),
            stranded_accounts="sum(stranded_accounts)",
            stranded_volume=sum_or_zero(f"sum(volume) {stranded_filter}"),
            lost_client_fees=sum_or_zero(f"sum(fees) {stranded_filter}"),
        )
    )

    rerouted = failover_traffic.filter("receiver IS NOT NULL").selectExpr(
        "payment_system_id AS gone",
        "receiver AS payment_system_id",
        "pricing_month",
        "volume",
    )
    baseline_volume = sum_or_zero("monthly_volume")
    cost_increase = cast_full_precision(
        f"{tier_cost_expr(total(f'{baseline_volume} + volume'))} - {tier_cost_expr(baseline_volume)}"
    )
    backup_volumes = rerouted.join(provider_months, PROVIDER_MONTH_KEY, "left").join(
        bands, "payment_system_id", "left"
    )
    failover_costs = (
        with_columns(backup_volumes, rise=cost_increase, payment_system_id="gone")
        .groupBy(*PROVIDER_MONTH_KEY)
        .agg(
            *aliased_columns(
                rise=cast_full_precision("sum(rise)"),
                lacks_tier="bool_or(rise IS NULL)",
            )
        )
    )
    revenue_change = (
        f"{tier_cost_expr('monthly_volume')} - coalesce(rise, 0) - lost_client_fees"
    )
    scenarios = provider_months.join(failover_costs, PROVIDER_MONTH_KEY, "left").join(
        bands, "payment_system_id", "left"
    )
    return scenarios.select(
        *provider_months.columns,
        *aliased_columns(
            revenue_change=total(f"IF(lacks_tier, NULL, {revenue_change})")
        ),
    )


def _compute_failover_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate traffic by provider-month and backup provider (`receiver`, null if there is none)."""
    providers, conditions, account_providers = read_tables(
        spark,
        source,
        "payment_systems",
        "tariff_payment_conditions",
        "account_providers",
    )
    providers_by_rate = (
        "sort_array(collect_list((listed_rate, payment_system_id))).payment_system_id"
    )
    backups = (
        get_listed_rates(conditions)
        .join(providers.filter("is_active"), "payment_system_id")
        .groupBy("provider_type", "tariff_id")
        .agg(*aliased_columns(backups=providers_by_rate))
        .join(providers, "provider_type")
        .select("payment_system_id", "tariff_id", "backups")
    )
    payments = payments_by_account(spark, source).filter(IS_VALID_PAYMENT)
    payments = with_enabled_providers(
        payments, account_providers, get_active_provider_ids(providers)
    )
    is_eligible_backup = (
        "backup -> backup <> payment_system_id AND array_contains(enabled, backup)"
    )
    routed = with_columns(
        lookup_join(payments, backups, ["payment_system_id", "tariff_id"], "left"),
        receiver=f"get(filter(backups, {is_eligible_backup}), 0)",
    )
    stranded_account_id = "IF(receiver IS NULL, account_id, NULL)"
    partial_aggs = aliased_columns(
        volume="sum(amount)",
        fees="sum(client_fee_amount)",
        accounts=bitmap_agg_expr(stranded_account_id),
    )
    final_aggs = aliased_columns(volume=total("sum(volume)"), fees=total("sum(fees)"))
    return (
        with_pricing_month(routed)
        .groupBy(
            *PROVIDER_MONTH_KEY,
            "receiver",
            *aliased_columns(block=bitmap_block_expr(stranded_account_id)),
        )
        .agg(*partial_aggs)
        .groupBy(*PROVIDER_MONTH_KEY, "receiver")
        .agg(
            *final_aggs,
            *aliased_columns(stranded_accounts=bitmap_count_expr("accounts")),
        )
        .join(providers, "payment_system_id", "left_semi")
    )
