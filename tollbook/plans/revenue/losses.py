"""Platform costs from chargeback, dispute and fraud cases."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import with_columns, aliased_columns, union_all
from tollbook.functions.dates import month_start, months_apart
from tollbook.functions.money import percent, total, sum_or_zero
from tollbook.model.rules import IS_VALID_PAYMENT
from tollbook.operators.measures import aggregate_payment_totals, with_payment_month
from tollbook.operators.months import fill_missing_months
from tollbook.operators.skew import broadcast_if_small
from tollbook.sources.tables import Source, read_tables

_COST_AGGREGATES = {
    "cases": "coalesce(sum(cases), 0)",
    "fees": sum_or_zero("sum(fees)"),
    "losses": sum_or_zero("sum(losses)"),
}


def compute_case_costs(disputes: DataFrame) -> DataFrame:
    """Return each case's `cases`, `fees` and `losses` entries, dated by `cost_at` and `cost_month`.

    The handling fee is incurred when a case opens. A case whose status is exactly `lost` also incurs
    any amount not recovered from the merchant, dated at `resolved_at`, or `opened_at` if that is null.
    """
    fee_entry = f"opened_at, 1L, {total('dispute_fee')}, NULL"
    loss = total("greatest(disputed_amount - coalesce(recovered_amount, 0), 0)")
    loss_entry = f"coalesce(resolved_at, opened_at), 0L, NULL, {loss}"
    stack_expr = (
        f"stack(2, {fee_entry}, {loss_entry}) AS (cost_at, cases, fees, losses)"
    )
    cost_entries = disputes.selectExpr("payment_id", "case_type", "status", stack_expr)
    incurred_costs = cost_entries.filter("cases = 1 OR status = 'lost'").drop("status")
    return with_columns(incurred_costs, cost_month=month_start("cost_at"))


def risk_loss_development(spark: SparkSession, source: Source) -> DataFrame:
    """Compare cumulative dispute costs with surcharge revenue by payment month and risk level.

    Each cohort of valid payments is tracked through the ledger's last month, including months with
    no activity. Costs dated before the payment month are assigned to the payment month.
    """
    payments, profiles, disputes = read_tables(
        spark, source, "payments", "account_risk_profiles", "payment_disputes"
    )
    valid_payments = with_payment_month(payments.filter(IS_VALID_PAYMENT))
    group_cols = ["payment_month", "account_id"]
    payment_costs = (
        compute_case_costs(disputes)
        .groupBy("payment_id", "cost_month")
        .agg(*aliased_columns(**_COST_AGGREGATES))
    )
    account_costs = (
        valid_payments.join(broadcast_if_small(payment_costs), "payment_id")
        .groupBy(
            *group_cols, *aliased_columns(month="greatest(cost_month, payment_month)")
        )
        .agg(*aliased_columns(**_COST_AGGREGATES))
    )
    payment_aggregates = {
        "volume": "sum(gross_payment_volume)",
        "surcharges": "sum(surcharges)",
    }
    cohort_totals = (
        union_all(
            [
                with_columns(
                    aggregate_payment_totals(valid_payments, group_cols),
                    month="payment_month",
                ),
                account_costs,
            ]
        )
        .join(profiles, "account_id", "left")
        .groupBy("month", *aliased_columns(cohort="struct(payment_month, risk_level)"))
        .agg(*aliased_columns(**payment_aggregates, **_COST_AGGREGATES))
    )
    observed_totals = with_columns(
        cohort_totals, last="max(cohort.payment_month) OVER ()"
    ).filter("month <= last")

    cumulative_sum_expr = "sum({}) OVER (PARTITION BY cohort ORDER BY month)".format
    cumulative_totals = fill_missing_months(
        observed_totals.drop("last"), "month", by="cohort"
    ).select(
        "cohort.*",
        *aliased_columns(
            months_since=months_apart("cohort.payment_month", "month"),
            gross_payment_volume=total(cumulative_sum_expr("volume")),
            risk_surcharge_revenue=total(cumulative_sum_expr("surcharges")),
            cumulative_cases=cumulative_sum_expr("cases"),
            cumulative_fees=total(cumulative_sum_expr("fees")),
            cumulative_losses=total(cumulative_sum_expr("losses")),
        ),
    )
    return with_columns(
        cumulative_totals,
        loss_rate_pct=percent("cumulative_losses", "gross_payment_volume", 3),
        surcharge_left=total(
            "risk_surcharge_revenue - cumulative_fees - cumulative_losses"
        ),
    )
