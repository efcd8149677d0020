"""KPI cube for the revenue dashboard."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.functions.money import total
from tollbook.model.rules import IS_VALID_PAYMENT
from tollbook.operators.measures import (
    aggregate_payment_totals,
    roll_up,
    select_measures,
    with_payment_month,
)
from tollbook.sources.releases import publishing
from tollbook.sources.tables import Source, read_tables

# Dimensions that can have multiple values per account, mapped to their bit in `rolled_up`.
_PAYMENT_DIMENSIONS = {"payment_month": 8, "payment_system_id": 4, "tariff_id": 2}
_DIMENSIONS = [*_PAYMENT_DIMENSIONS, "business_segment"]
_ALL_PAYMENT_BITS = sum(_PAYMENT_DIMENSIONS.values())


def dashboard_cube(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish a cube of core KPIs by month, provider, tariff and segment, including subtotals.

    `rolled_up` is a bitmask of the aggregated dimensions, with values 8, 4, 2 and 1 respectively.
    """
    payments, accounts = read_tables(spark, source, "payments", "accounts")
    with publishing(spark, output) as release:
        return release.write("dashboard_cube", build_kpi_cube(payments, accounts))


def build_kpi_cube(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate valid payments over all 16 grouping sets, with exact distinct merchant counts.

    A cube with a distinct count would shuffle every payment 16 times. Instead, one pre-aggregated
    row is flagged per account and group. The flags are additive, so only totals are cubed.
    """
    valid_payments = with_payment_month(payments.filter(IS_VALID_PAYMENT))
    totals = aggregate_payment_totals(
        valid_payments, ["account_id", *_PAYMENT_DIMENSIONS]
    )
    totals = totals.join(
        accounts.select("account_id", "business_segment"), "account_id", "left"
    )

    predicates = _first_cell_predicates()
    flagged = with_columns(
        totals,
        **{f"first_{level}": predicate for level, predicate in predicates.items()},
    )
    count_exprs = {
        f"accounts_{level}": f"count_if(first_{level})" for level in predicates
    }
    cube = (
        roll_up(flagged, _DIMENSIONS, **count_exprs)
        .cube(*_DIMENSIONS)
        .agg(
            *aliased_columns(
                rolled_up="CAST(grouping_id() AS INT)",
                successful_payments="sum(successful_payments)",
                gross_payment_volume=total("sum(gross_payment_volume)"),
                platform_transaction_revenue=total("sum(platform_transaction_revenue)"),
                **{name: f"sum({name})" for name in count_exprs},
            )
        )
    )
    when_clauses = " ".join(
        f"WHEN {level} THEN accounts_{level}" for level in predicates
    )
    return select_measures(
        cube,
        "rolled_up",
        *_DIMENSIONS,
        "successful_payments",
        f"CASE rolled_up & {_ALL_PAYMENT_BITS} {when_clauses} END AS transacting_accounts",
        "gross_payment_volume",
        "platform_transaction_revenue",
        "weighted_platform_margin_rate_pct",
    )


def _first_cell_predicates() -> dict[int, str]:
    """Map each cube level to a SQL predicate matching the first row per account and group.

    Each subset of the three dimensions is a prefix of one of their rotations, so only three window
    sorts are needed.
    """
    dimensions = list(_PAYMENT_DIMENSIONS)
    predicates = {}
    for offset in range(len(dimensions)):
        order_cols = dimensions[offset:] + dimensions[:offset]
        window = f"OVER (PARTITION BY account_id ORDER BY {', '.join(order_cols)})"
        for prefix_length in range(len(order_cols) + 1):
            level = sum(
                _PAYMENT_DIMENSIONS[name] for name in order_cols[prefix_length:]
            )
            group_cols = ["account_id", *order_cols[:prefix_length]]
            matches_previous = " AND ".join(
                f"{name} <=> lag({name}) {window}" for name in group_cols
            )
            predicates.setdefault(
                level, f"account_id IS NOT NULL AND NOT ({matches_previous})"
            )
    return predicates
