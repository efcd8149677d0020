"""Monthly profit and loss statements based on expected or actual costs."""

from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import clamp, with_columns, aliased_columns, union_all
from tollbook.functions.dates import month_start
from tollbook.functions.money import percent, total, sum_or_zero
from tollbook.operators.measures import aggregate_payment_totals, with_payment_month
from tollbook.plans.revenue.losses import compute_case_costs
from tollbook.plans.revenue.subscriptions import total_platform_revenue
from tollbook.sources.tables import Source, read_tables

_REVENUE_COLUMNS = ["transaction_revenue", "subscription_revenue", "total_revenue"]
_IS_SALES = "(category IN ('sales', 'account_management')) IS TRUE"

# Unrecognized case types count as `other_dispute_losses`, and categories as `operating_costs`.
_ACTUAL_COSTS = {
    "chargeback_losses": "sum(losses) FILTER (WHERE case_type = 'chargeback')",
    "fraud_losses": "sum(losses) FILTER (WHERE case_type = 'fraud')",
    "other_dispute_losses": "sum(losses) FILTER (WHERE case_type NOT IN ('chargeback', 'fraud'))",
    "dispute_fees": "sum(fees)",
    "operating_costs": f"sum(amount) FILTER (WHERE NOT ({_IS_SALES} OR category <=> 'tax'))",
    "sales_costs": f"sum(amount) FILTER (WHERE {_IS_SALES})",
    "taxes": "sum(amount) FILTER (WHERE category = 'tax')",
}


@dataclass(frozen=True)
class CostAssumptions:
    """Cost model inputs supplied by finance. The defaults are placeholders, not measured values."""

    # Share of chargeback volume that cannot be recovered from the merchant.
    unrecovered_chargeback_share: Decimal = Decimal("0.10")
    # Handling cost per disputed payment.
    fee_per_dispute: Decimal = Decimal("1500.00")
    # Share of volume lost to fraud at a risk score of 1; scales linearly with the score.
    fraud_rate_at_full_risk: Decimal = Decimal("0.002")
    # Infrastructure cost per attempt, support cost per active merchant, and monthly overhead.
    cost_per_attempt: Decimal = Decimal("5.00")
    cost_per_active_account: Decimal = Decimal("300.00")
    fixed_monthly_cost: Decimal = Decimal("0.00")
    # Fallback values for merchants without a risk profile.
    default_chargeback_rate: Decimal = Decimal("0.01")
    default_risk_score: Decimal = Decimal("0.25")


def platform_profit_and_loss(
    spark: SparkSession, source: Source, *, costs: CostAssumptions = CostAssumptions()
) -> DataFrame:
    """Compute monthly net profit after expected chargeback, dispute, fraud and operating costs.

    Costs are estimated by applying merchant risk profiles and `costs` to actual payment activity.
    """
    payments, profiles = read_tables(spark, source, "payments", "account_risk_profiles")
    account_totals = aggregate_payment_totals(
        with_payment_month(payments), ["payment_month", "account_id"]
    )

    chargeback_rate = clamp(
        f"coalesce(chargeback_rate, {costs.default_chargeback_rate:f})", 0, 1
    )
    risk_score = clamp(f"coalesce(risk_score, {costs.default_risk_score:f})", 0, 1)
    chargeback_volume = _exact_sum(f"gross_payment_volume * {chargeback_rate}")
    dispute_count = _exact_sum(f"successful_payments * {chargeback_rate}")
    risk_weighted_volume = _exact_sum(f"gross_payment_volume * {risk_score}")
    cost_exprs = {
        "chargeback_losses": f"{chargeback_volume} * {costs.unrecovered_chargeback_share:f}",
        "dispute_fees": f"{dispute_count} * {costs.fee_per_dispute:f}",
        "fraud_losses": f"{risk_weighted_volume} * {costs.fraud_rate_at_full_risk:f}",
        "operating_costs": (
            f"sum(all_attempts) * {costs.cost_per_attempt:f}"
            f" + count(account_id) * {costs.cost_per_active_account:f}"
        ),
    }
    monthly_costs = (
        account_totals.join(profiles, "account_id", "left")
        .groupBy(*aliased_columns(revenue_month="payment_month"))
        .agg(*aliased_columns(**cost_exprs))
    )

    fixed_costs = {"operating_costs": f"{costs.fixed_monthly_cost:f}"}
    revenue = total_platform_revenue(spark, source)
    statement = with_columns(
        revenue.join(monthly_costs, "revenue_month", "left"),
        **{
            name: total(f"coalesce({name}, 0) + {fixed_costs.get(name, 0)}")
            for name in cost_exprs
        },
    )
    return _with_net_profit(statement, cost_exprs)


def actual_profit_and_loss(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly net profit after actual dispute, operating and sales costs, and taxes.

    All disputes and expenses are included, so a month outside the ledger appears if it has costs.
    """
    disputes, expenses = read_tables(
        spark, source, "payment_disputes", "operating_expenses"
    )
    entries = union_all(
        [
            total_platform_revenue(spark, source),
            compute_case_costs(disputes).withColumnRenamed(
                "cost_month", "revenue_month"
            ),
            with_columns(expenses, revenue_month=month_start("incurred_at")),
        ]
    )
    sum_exprs = {name: f"sum({name})" for name in _REVENUE_COLUMNS} | _ACTUAL_COSTS
    totals = aliased_columns(
        **{name: sum_or_zero(expr) for name, expr in sum_exprs.items()}
    )
    return _with_net_profit(
        entries.groupBy("revenue_month").agg(*totals), _ACTUAL_COSTS
    )


def _with_net_profit(statement: DataFrame, cost_columns: Iterable[str]) -> DataFrame:
    total_costs = total(" + ".join(cost_columns))
    net_profit = total(f"total_revenue - {total_costs}")
    return with_columns(
        statement,
        total_costs=total_costs,
        net_profit=net_profit,
        net_margin_pct=percent(net_profit, "total_revenue"),
    ).orderBy("revenue_month")


def _exact_sum(expr: str) -> str:
    """Build a sum at scale 8, leaving enough precision to multiply it before rounding."""
    return f"CAST(sum({expr}) AS DECIMAL(28,8))"
