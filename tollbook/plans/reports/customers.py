"""Financial KPIs by merchant, segment and risk level.

Payments are aggregated per account before joining to account tables, so a high-volume merchant
contributes a single row to each join and does not cause skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.columns import case_by_key, aliased_columns
from tollbook.functions.money import percent, rate_to_percent, ratio, total
from tollbook.model.rules import IS_VALID_PAYMENT
from tollbook.operators.measures import (
    FEE_COLUMNS,
    aggregate_payment_totals,
    roll_up,
    select_measures,
)
from tollbook.operators.usage import (
    PROVIDER_RANK,
    get_primary_providers,
    aggregate_provider_usage,
)
from tollbook.plans.reports.summaries import get_account_totals
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import Source, read_tables

_ACCOUNT_ATTRIBUTES = [
    "account_id",
    "email",
    "region",
    "business_segment",
    "company_size",
]


def account_main_provider(spark: SparkSession, source: Source) -> DataFrame:
    """Return the known provider with the highest valid payment volume for each merchant."""
    payments, providers = read_tables(spark, source, "payments", "payment_systems")
    usage = aggregate_provider_usage(payments, payments="count(*)").join(
        providers, "payment_system_id"
    )
    primary_providers = get_primary_providers(
        usage,
        payment_system=f"max_by(payment_system_name, {PROVIDER_RANK})",
        payment_count=f"max_by(payments, {PROVIDER_RANK})",
    )
    return primary_providers.selectExpr(
        "account_id", "payment_system", "payment_count", "primary_volume AS revenue"
    ).orderBy(F.desc("revenue"), "account_id")


def _build_top_n_predicate(totals: DataFrame, measure: str, top: int) -> str:
    """Build a SQL predicate for the top N accounts by `measure`, breaking ties by lowest ID.

    Ranking needs only one monetary column, so other measures can be computed for just these IDs.
    """
    top_accounts = (
        totals.orderBy(F.desc(measure), "account_id").limit(top).select("account_id")
    )
    ids = ", ".join(str(account_id) for (account_id,) in top_accounts.collect())
    return f"account_id IN ({ids})" if ids else "false"


def top_clients_by_volume(
    spark: SparkSession, source: Source, *, top: int = 20
) -> DataFrame:
    """Return the top merchants by valid volume, with primary provider and share of total volume."""
    payments, accounts, providers = read_tables(
        spark, source, "payments", "accounts", "payment_systems"
    )
    account_totals = aggregate_payment_totals(
        payments.filter(IS_VALID_PAYMENT), ["account_id"]
    ).join(accounts, "account_id")
    volumes = materialize(
        account_totals.select("account_id", "gross_payment_volume"), "volumes"
    )
    is_top_account = _build_top_n_predicate(volumes, "gross_payment_volume", top)

    usage = aggregate_provider_usage(
        payments.filter(is_top_account),
        payments="count(*)",
        fees="sum(client_fee_amount)",
    )
    known_provider_rank = f"IF(payment_system_name IS NOT NULL, {PROVIDER_RANK}, NULL)"
    clients = (
        usage.join(providers, "payment_system_id", "left")
        .groupBy("account_id")
        .agg(
            *aliased_columns(
                main_payment_system=f"max_by(payment_system_name, {known_provider_rank})",
                successful_payments="sum(payments)",
                gross_payment_volume=total("sum(volume)"),
                total_client_fees=total("sum(fees)"),
            )
        )
        .join(accounts.filter(is_top_account), "account_id")
        .withColumn(
            "all_volume",
            volumes.selectExpr(total("sum(gross_payment_volume)")).scalar(),
        )
    )
    return select_measures(
        clients.orderBy(F.desc("gross_payment_volume"), "account_id"),
        *_ACCOUNT_ATTRIBUTES,
        "main_payment_system",
        "successful_payments",
        "gross_revenue",
        "total_commission",
        "net_revenue",
        f"{percent('gross_payment_volume', 'all_volume')} AS revenue_share_pct",
    )


def top_customers_by_revenue(
    spark: SparkSession, source: Source, *, top: int = 100
) -> DataFrame:
    """Return the top merchants by platform revenue, with attributes, risk profile and KPIs."""
    payments, accounts, profiles = read_tables(
        spark, source, "payments", "accounts", "account_risk_profiles"
    )
    valid_payments = payments.filter(IS_VALID_PAYMENT)

    def join_account_details(totals: DataFrame) -> DataFrame:
        return totals.join(accounts, "account_id").join(profiles, "account_id")

    revenue_col = "platform_transaction_revenue"
    is_top_account = _build_top_n_predicate(
        join_account_details(get_account_totals(source, payments)), revenue_col, top
    )
    route_totals = aggregate_payment_totals(
        valid_payments.filter(is_top_account),
        ["account_id", "payment_system_id", "tariff_id"],
        first_payment_at="min(created_at)",
        last_payment_at="max(created_at)",
    )
    top_accounts = roll_up(
        route_totals,
        ["account_id"],
        payment_systems_used="count(DISTINCT payment_system_id)",
        tariffs_used="count(DISTINCT tariff_id)",
        first_payment_at="min(first_payment_at)",
        last_payment_at="max(last_payment_at)",
    )
    return select_measures(
        join_account_details(top_accounts).orderBy(F.desc(revenue_col), "account_id"),
        *_ACCOUNT_ATTRIBUTES,
        "account_status",
        "risk_level",
        "risk_score",
        f"{rate_to_percent('chargeback_rate')} AS chargeback_rate_pct",
        f"{rate_to_percent('refund_rate')} AS refund_rate_pct",
        "successful_payments",
        "payment_systems_used",
        "tariffs_used",
        "first_payment_at",
        "last_payment_at",
        "gross_payment_volume",
        "average_payment_amount",
        *FEE_COLUMNS,
        "risk_surcharge_revenue",
        "merchant_net_volume",
        "weighted_platform_margin_rate_pct",
    )


def segment_size_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return volume, revenue and margin by business segment and company size."""
    payments, accounts = read_tables(spark, source, "payments", "accounts")
    merchants = get_account_totals(source, payments).join(accounts, "account_id")
    group_cols = ["business_segment", "company_size"]
    return select_measures(
        roll_up(merchants, group_cols, transacting_accounts="count(*)"),
        *group_cols,
        "transacting_accounts",
        "successful_payments",
        "gross_payment_volume",
        "platform_transaction_revenue",
        "weighted_platform_margin_rate_pct",
        "average_payment_amount",
    ).orderBy(F.desc("gross_payment_volume"), *group_cols)


def risk_level_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return profile averages and KPIs by risk level, splitting revenue into surcharge and base."""
    payments, profiles = read_tables(spark, source, "payments", "account_risk_profiles")
    account_totals = get_account_totals(source, payments)
    average_exprs = {
        "average_risk_score": ratio("sum(risk_score)", "count(*)", 4, precision=7),
        "average_chargeback_rate_pct": percent("sum(chargeback_rate)", "count(*)", 3),
        "average_refund_rate_pct": percent("sum(refund_rate)", "count(*)", 3),
        "configured_risk_surcharge_pct": percent(
            "sum(risk_surcharge_rate)", "count(*)", 3
        ),
    }
    risk_level_summary = roll_up(
        profiles.join(account_totals, "account_id", "left"),
        ["risk_level"],
        accounts_in_profile="count(*)",
        transacting_accounts="count(successful_payments)",
        **average_exprs,
    )
    severity = F.expr(case_by_key("risk_level", {"low": 1, "medium": 2, "high": 3}))
    return select_measures(
        risk_level_summary,
        "risk_level",
        "accounts_in_profile",
        "nullif(transacting_accounts, 0) AS transacting_accounts",
        "nullif(successful_payments, 0) AS successful_payments",
        *average_exprs,
        "gross_payment_volume",
        "average_payment_amount",
        *FEE_COLUMNS,
        "risk_surcharge_revenue",
        "base_margin_revenue",
        "weighted_effective_client_fee_rate_pct",
        "weighted_provider_cost_rate_pct",
        "weighted_platform_margin_rate_pct",
    ).orderBy(severity.asc_nulls_last(), "risk_level")
