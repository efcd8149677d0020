"""Reconcile booked rates and fees with each other and with the rate cards."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import (
    with_columns,
    first_matching_label,
    aliased_columns,
)
from tollbook.functions.money import round_to_cents, total
from tollbook.model.rules import (
    CONSISTENCY_CHECKS,
    MONEY_TOLERANCE,
    RATE_TOLERANCE,
    IS_VALID_PAYMENT,
)
from tollbook.model.schemas import RATE
from tollbook.operators.counting import count_conditions
from tollbook.operators.ranges import aggregate_payments_in_ranges
from tollbook.operators.sequences import Sequences, running_max
from tollbook.operators.shards import get_shard_columns
from tollbook.plans.pricing.steps import (
    attach_client_rate,
    get_listed_rates,
    build_subscription_terms,
)
from tollbook.plans.reports.summaries import get_payment_groups
from tollbook.sources.account_ledger import payments_by_account
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import Source, read_table, read_tables


def formula_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Count payments whose stored fees, net amount or margin rate do not match the pricing formulas."""
    payment_groups = get_payment_groups(
        source, read_table(spark, source, "payments"), **CONSISTENCY_CHECKS
    )
    return count_conditions(
        payment_groups, {name: name for name in CONSISTENCY_CHECKS}, "payment_count"
    )


def surcharge_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each booked client rate equals the listed rate plus the booked risk surcharge."""
    payments, conditions = read_tables(
        spark, source, "payments", "tariff_payment_conditions"
    )
    payments_with_rates = payments.join(
        get_listed_rates(conditions), ["tariff_id", "payment_system_id"]
    )
    rate_errors = payments_with_rates.selectExpr(
        "abs(listed_rate + risk_surcharge_rate - client_fee_rate) AS error"
    )
    return rate_errors.agg(
        *aliased_columns(
            checked_rows="count(*)",
            invalid_risk_surcharge_rows=f"count_if(error > {RATE_TOLERANCE})",
            maximum_rate_difference=f"CAST(max(error) AS {RATE})",
        )
    )


def fee_allocation_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compare total client fees with provider cost plus platform revenue across all valid payments."""
    charged_fees = "sum(client_fee_amount)"
    allocated_fees = "(sum(payment_system_fee_amount) + sum(platform_fee_amount))"
    totals = aliased_columns(
        total_client_fees=total(charged_fees),
        provider_cost_plus_platform_revenue=total(allocated_fees),
        rounding_difference=total(f"{charged_fees} - {allocated_fees}"),
    )
    return read_table(spark, source, "payments").filter(IS_VALID_PAYMENT).agg(*totals)


def booked_fee_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Reprice valid booked payments and return those that are unpriceable or have the wrong tariff or fee."""
    payments = payments_by_account(spark, source)
    subscriptions, risk_profiles, conditions = read_tables(
        spark,
        source,
        "subscriptions",
        "account_risk_profiles",
        "tariff_payment_conditions",
    )
    booked_payments = payments.filter(IS_VALID_PAYMENT).selectExpr(
        *get_shard_columns(payments),
        "payment_id",
        "account_id",
        "payment_system_id",
        "created_at",
        "amount",
        "tariff_id AS booked_tariff_id",
        "client_fee_amount AS booked_fee",
    )
    payments_with_rates = attach_client_rate(
        booked_payments,
        build_subscription_terms(subscriptions, risk_profiles),
        conditions,
    )
    repriced_payments = with_columns(
        payments_with_rates, due_fee=round_to_cents("amount * client_fee_rate")
    )
    finding_predicates = {
        "unpriceable": "due_fee IS NULL",
        "wrong_tariff": "booked_tariff_id <> tariff_id",
        "wrong_fee": f"abs(booked_fee - due_fee) > {MONEY_TOLERANCE}",
    }
    return repriced_payments.selectExpr(
        "payment_id",
        "account_id",
        "booked_tariff_id",
        "tariff_id AS due_tariff_id",
        "booked_fee",
        "due_fee",
        f"{round_to_cents('booked_fee - due_fee')} AS overcharge",
        f"{first_matching_label(finding_predicates)} AS finding",
    ).filter("finding IS NOT NULL")


def subscription_gaps_and_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps and overlaps in each account's subscription periods and count the affected payments."""
    subscriptions, payments = read_tables(spark, source, "subscriptions", "payments")
    periods = subscriptions.filter("valid_from < paid_till").select(
        "subscription_id", "account_id", "valid_from", "paid_till"
    )
    gaps_and_overlaps = (
        Sequences.of(periods, ["account_id"], ["valid_from", "subscription_id"])
        .preceding(covered_till=running_max("paid_till"))
        .rows()
        .filter("valid_from <> covered_till")
        .selectExpr(
            "subscription_id",
            "account_id",
            "IF(valid_from > covered_till, 'gap', 'overlap') AS kind",
            "least(valid_from, covered_till) AS starts_at",
            "greatest(valid_from, least(covered_till, paid_till)) AS ends_at",
        )
    )
    ranges_with_counts = aggregate_payments_in_ranges(
        materialize(gaps_and_overlaps, "seams"),
        payments,
        ["account_id"],
        "subscription_id",
    )
    return ranges_with_counts.selectExpr(
        *gaps_and_overlaps.columns, "payments_within AS payments_affected"
    )
