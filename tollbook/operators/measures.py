"""Payment measure definitions shared by all reports.

Totals are additive, so they can be pre-aggregated per account before a join and rolled up after it.
Rates are ratios of totals, never averages of rates, and are rounded only when a report selects them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tollbook.functions.columns import array, with_columns, aliased_columns
from tollbook.functions.dates import month_start
from tollbook.functions.money import percent, ratio, total, cast_full_precision
from tollbook.model.rules import IS_VALID_PAYMENT
from tollbook.operators.bitmaps import (
    bitmap_agg_expr,
    bitmap_block_expr,
    bitmap_count_expr,
    bitmap_union_expr,
)

# Maps each total to the expression summed over valid payments.
_MONEY_TOTALS = {
    "gross_payment_volume": "amount",
    "total_client_fees": "client_fee_amount",
    "total_provider_cost": "payment_system_fee_amount",
    "platform_transaction_revenue": "platform_fee_amount",
    "merchant_net_volume": "merchant_net_amount",
}
_UNROUNDED_TOTALS = {
    "surcharges": "amount * risk_surcharge_rate",
    "listed_fees": "amount * (client_fee_rate - risk_surcharge_rate)",
}
_COUNT_COLUMNS = ["all_attempts", "successful_payments"]

# Maps each distinct count to the id column counted over valid payments.
DISTINCT_IDS = {
    "transacting_accounts": "account_id",
    "payment_systems_used": "payment_system_id",
}
FEE_COLUMNS = [
    "total_client_fees",
    "total_provider_cost",
    "platform_transaction_revenue",
]


def _volume_pct_expr(numerator: str) -> str:
    return percent(numerator, "gross_payment_volume", 3)


_DERIVED_MEASURES = {
    "success_rate_pct": percent("successful_payments", "all_attempts"),
    "average_payment_amount": ratio("gross_payment_volume", "successful_payments", 2),
    "risk_surcharge_revenue": total("surcharges"),
    "base_margin_revenue": total("platform_transaction_revenue - surcharges"),
    "weighted_client_fee_rate_pct": _volume_pct_expr("total_client_fees"),
    "weighted_effective_client_fee_rate_pct": _volume_pct_expr("total_client_fees"),
    "weighted_base_client_fee_rate_pct": _volume_pct_expr("listed_fees"),
    "weighted_risk_surcharge_rate_pct": _volume_pct_expr("surcharges"),
    "weighted_provider_cost_rate_pct": _volume_pct_expr("total_provider_cost"),
    "weighted_platform_margin_rate_pct": _volume_pct_expr(
        "platform_transaction_revenue"
    ),
    # Merchant-facing equivalents: revenue is the payment volume and commission is the client fee.
    "unique_clients": "transacting_accounts",
    "gross_revenue": "gross_payment_volume",
    "total_commission": "total_client_fees",
    "net_revenue": total("gross_payment_volume - total_client_fees"),
    "aov": ratio("gross_payment_volume", "successful_payments", 2),
    "avg_ecr": percent("total_client_fees", "gross_payment_volume"),
}


def with_payment_month(payments: DataFrame) -> DataFrame:
    """Add `payment_month`, the reporting month of each payment."""
    return with_columns(payments, payment_month=month_start("created_at"))


def aggregate_payment_totals(
    payments: DataFrame, by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute all totals per group. Sums are null without valid payments; unused ones are pruned."""
    return payments.groupBy(*by).agg(
        *aliased_columns(
            all_attempts="count(*)",
            successful_payments=f"count_if({IS_VALID_PAYMENT})",
            **{
                name: total(_valid_sum_expr(expr))
                for name, expr in _MONEY_TOTALS.items()
            },
            **{
                name: cast_full_precision(_valid_sum_expr(expr))
                for name, expr in _UNROUNDED_TOTALS.items()
            },
            **aggregates,
        )
    )


def _valid_sum_expr(expr: str) -> str:
    return f"sum({expr}) FILTER (WHERE {IS_VALID_PAYMENT})"


def roll_up(totals: DataFrame, by: Sequence[str], **aggregates: str) -> DataFrame:
    """Roll up whichever `aggregate_payment_totals` columns are present to a coarser grain."""
    sum_exprs = {
        **{name: f"coalesce(sum({name}), 0)" for name in _COUNT_COLUMNS},
        **{name: total(f"sum({name})") for name in _MONEY_TOTALS},
        **{name: cast_full_precision(f"sum({name})") for name in _UNROUNDED_TOTALS},
    }
    available_sums = {
        name: expr for name, expr in sum_exprs.items() if name in totals.columns
    }
    return totals.groupBy(*by).agg(*aliased_columns(**available_sums, **aggregates))


def aggregate_payment_blocks(
    payments: DataFrame, by: Sequence[str], distinct_counts: Sequence[str]
) -> DataFrame:
    """Compute totals per group and id block, with a bitmap for each of `distinct_counts`."""
    blocks = {
        f"{name}_block": bitmap_block_expr(DISTINCT_IDS[name])
        for name in distinct_counts
    }
    bitmaps = {
        name: f"{bitmap_agg_expr(DISTINCT_IDS[name])} FILTER (WHERE {IS_VALID_PAYMENT})"
        for name in distinct_counts
    }
    return aggregate_payment_totals(
        with_columns(payments, **blocks), [*by, *blocks], **bitmaps
    )


def roll_up_blocks(
    block_totals: DataFrame,
    by: Sequence[str],
    distinct_counts: Sequence[str],
    are_finer: bool,
) -> DataFrame:
    """Roll up the output of `aggregate_payment_blocks` into totals and exact distinct counts.

    Set `are_finer` if the input grain is finer than one row per group and block, so that each
    block's bitmaps are merged first. This explodes each row into one row per distinct count,
    keeping the totals only on the first.
    """
    if are_finer and distinct_counts:
        blocks = array(f"{name}_block" for name in distinct_counts)
        position_by_measure = dict.fromkeys(
            [*_COUNT_COLUMNS, *_MONEY_TOTALS, *_UNROUNDED_TOTALS], 0
        )
        position_by_measure |= {name: pos for pos, name in enumerate(distinct_counts)}
        exploded = with_columns(
            block_totals.selectExpr("*", f"posexplode({blocks}) AS (owner, block)"),
            **{
                name: f"IF(owner = {pos}, {name}, NULL)"
                for name, pos in position_by_measure.items()
            },
        )
        block_totals = roll_up(
            exploded,
            [*by, "owner", "block"],
            **{n: bitmap_union_expr(n) for n in distinct_counts},
        )
    return roll_up(
        block_totals, by, **{name: bitmap_count_expr(name) for name in distinct_counts}
    )


def join_summary_to_dimension(
    dimension: DataFrame, summary: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join a summary onto a dimension. Unmatched rows get counts of 0 and null sums."""
    count_cols = [
        name
        for name in summary.columns
        if name in _COUNT_COLUMNS or name in DISTINCT_IDS
    ]
    return dimension.join(summary, list(on), "left").fillna(0, count_cols)


def select_measures(summary: DataFrame, *columns: str) -> DataFrame:
    """Select a report's columns, computing derived measures from the totals."""
    return summary.selectExpr(
        *(
            (
                f"{_DERIVED_MEASURES[name]} AS {name}"
                if name in _DERIVED_MEASURES
                else name
            )
            for name in columns
        )
    )
