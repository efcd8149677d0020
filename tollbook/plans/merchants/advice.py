"""Tariff and provider recommendations based on each merchant's payment history."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.functions.dates import months_apart
from tollbook.functions.money import ratio, total, cast_full_precision
from tollbook.model.rules import IS_VALID_PAYMENT
from tollbook.operators.measures import aggregate_payment_totals, with_payment_month
from tollbook.operators.ranges import aggregate_payments_in_ranges
from tollbook.operators.usage import get_primary_providers, aggregate_provider_usage
from tollbook.plans.pricing.steps import get_listed_rates
from tollbook.sources.tables import Source, read_tables

_LATEST_BOOKING = "max(struct(created_at, payment_id, tariff_id))"


def alternative_providers(spark: SparkSession, source: Source) -> DataFrame:
    """List the providers each merchant could request: all except its primary provider."""
    accounts, payments, providers = read_tables(
        spark, source, "accounts", "payments", "payment_systems"
    )
    # The array holds one ID per provider, regardless of the number of merchants and payments.
    provider_ids = providers.selectExpr("collect_list(payment_system_id)").scalar()
    alternatives_expr = (
        "explode(array_except(on_offer, array(primary_payment_system_id)))"
    )
    return (
        accounts.join(
            get_primary_providers(aggregate_provider_usage(payments)),
            "account_id",
            "left",
        )
        .withColumn("on_offer", provider_ids)
        .selectExpr(
            "account_id",
            f"{alternatives_expr} AS payment_system_id",
            "primary_payment_system_id",
        )
    )


def checkout_request_adoption(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each merchant that requested a provider used it, within 90 days or later."""
    requests, payments = read_tables(spark, source, "checkout_requests", "payments")
    adoption_windows = requests.selectExpr(
        "request_id",
        "account_id",
        "requested_payment_system_id AS payment_system_id",
        "status",
        "created_at AS starts_at",
        "created_at + INTERVAL 90 DAYS AS ends_at",
    )
    join_keys = ["account_id", "payment_system_id"]
    return aggregate_payments_in_ranges(
        adoption_windows, payments.filter(IS_VALID_PAYMENT), join_keys, "request_id"
    ).selectExpr(
        "request_id",
        "account_id",
        "payment_system_id AS requested_payment_system_id",
        "status",
        "payments_before > 0 AS used_before",
        "next_payment_at AS first_payment_at",
        "payments_within AS payments_90d",
        "volume_within AS volume_90d",
    )


def tariff_break_even(spark: SparkSession, source: Source) -> DataFrame:
    """Find the monthly volume at which a tariff's discount covers its price, and how often it is met."""
    conditions, tariffs, payments = read_tables(
        spark, source, "tariff_payment_conditions", "tariffs", "payments"
    )
    break_even_expr = ratio(
        "monthly_price", "greatest(discount_from_market_rate, 0)", 2, precision=28
    )
    offers = conditions.join(tariffs, "tariff_id").selectExpr(
        "tariff_id",
        "payment_system_id",
        "monthly_price",
        "discount_from_market_rate",
        f"{break_even_expr} AS break_even_volume",
    )
    merchant_months = aggregate_payment_totals(
        with_payment_month(
            payments.filter(f"{IS_VALID_PAYMENT} AND account_id IS NOT NULL")
        ),
        ["payment_system_id", "account_id", "payment_month"],
    )
    offer_keys = ["tariff_id", "payment_system_id"]
    break_even_counts = (
        merchant_months.join(offers, "payment_system_id")
        .groupBy(*offer_keys)
        .agg(
            *aliased_columns(
                seen="count(*)",
                reached="count_if(gross_payment_volume >= break_even_volume)",
            )
        )
    )
    return offers.join(break_even_counts, offer_keys, "left").selectExpr(
        *offers.columns,
        "coalesce(seen, 0) AS merchant_months",
        "IF(break_even_volume IS NULL, NULL, coalesce(reached, 0)) AS merchant_months_reaching",
    )


def tariff_recommendation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each merchant's current tariff with the active tariff that would have cost it least.

    The cost is the tariff's price for every month from the first payment to the last, plus its
    listed rates applied to the volume. It is null if a provider the merchant used has no rate.
    """
    payments, tariffs, conditions = read_tables(
        spark, source, "payments", "tariffs", "tariff_payment_conditions"
    )
    usage = aggregate_provider_usage(
        payments.filter("account_id IS NOT NULL"),
        since="min(created_at)",
        latest=_LATEST_BOOKING,
    )
    account_window = "OVER (PARTITION BY account_id)"
    month_span = months_apart(
        f"min(since) {account_window}", f"max(latest.created_at) {account_window}"
    )
    provider_volumes = usage.selectExpr(
        "account_id",
        "payment_system_id",
        "volume",
        f"1 + {month_span} AS billed_months",
        f"(max(latest) {account_window}).tariff_id AS current_tariff_id",
        f"count(*) {account_window} AS providers_used",
    )
    merchant_keys = ["account_id", "billed_months", "current_tariff_id"]
    has_all_rates = "count(listed_rate) = max(providers_used)"
    fees_expr = cast_full_precision(
        f"IF({has_all_rates}, sum(volume * listed_rate), NULL)"
    )
    tariff_costs = with_columns(
        provider_volumes.join(get_listed_rates(conditions), "payment_system_id", "left")
        .groupBy(*merchant_keys, "tariff_id")
        .agg(*aliased_columns(fees=fees_expr))
        .join(tariffs, "tariff_id", "left"),
        cost=total("billed_months * monthly_price + fees"),
    )
    recommendations = tariff_costs.groupBy(*merchant_keys).agg(
        *aliased_columns(
            current_cost="max(cost) FILTER (WHERE tariff_id = current_tariff_id)",
            best="min(struct(cost, tariff_id)) FILTER (WHERE is_active AND cost IS NOT NULL)",
        )
    )
    return recommendations.selectExpr(
        *merchant_keys,
        "current_cost",
        "best.tariff_id AS best_tariff_id",
        "best.cost AS best_cost",
        f"{total('current_cost - best.cost')} AS saving",
    )


def provider_recommendation(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend a cheaper, at least equally reliable provider of the same type as a merchant's primary."""
    payments, providers, conditions = read_tables(
        spark, source, "payments", "payment_systems", "tariff_payment_conditions"
    )
    usage = aggregate_provider_usage(
        payments.filter("account_id IS NOT NULL"), latest=_LATEST_BOOKING
    )
    merchants = get_primary_providers(usage, tariff_id="max(latest).tariff_id")
    switches = _find_best_switches(payments, providers, conditions)
    return merchants.join(
        switches, ["tariff_id", "primary_payment_system_id"]
    ).selectExpr(
        "account_id",
        "tariff_id",
        "primary_payment_system_id",
        "primary_volume",
        "recommended_payment_system_id",
        f"{total('primary_volume * rate_reduction')} AS fee_saving",
    )


def _find_best_switches(
    payments: DataFrame, providers: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Find the best alternative per tariff and provider, since it does not depend on the merchant."""
    offers = (
        aggregate_payment_totals(payments, ["payment_system_id"])
        .join(providers, "payment_system_id")
        .join(get_listed_rates(conditions), "payment_system_id")
    )
    offer_struct = "struct(listed_rate, payment_system_id, is_active, successful_payments, all_attempts)"
    with_candidates = with_columns(
        offers,
        rivals=f"collect_list({offer_struct}) OVER (PARTITION BY tariff_id, provider_type)",
    )
    best_candidate_expr = """array_min(filter(rivals, rival ->
        rival.is_active AND rival.listed_rate < listed_rate
        AND CAST(rival.successful_payments AS DECIMAL(19,0)) * all_attempts
            >= CAST(successful_payments AS DECIMAL(19,0)) * rival.all_attempts))"""
    return (
        with_columns(with_candidates, best=best_candidate_expr)
        .filter("best IS NOT NULL")
        .selectExpr(
            "tariff_id",
            "payment_system_id AS primary_payment_system_id",
            "best.payment_system_id AS recommended_payment_system_id",
            "listed_rate - best.listed_rate AS rate_reduction",
        )
    )
