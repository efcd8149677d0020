from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction
from itertools import permutations
from math import prod

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support.results import rows_of
from tests.support.tables import read_rows
from tollbook.plans.revenue.changes import revenue_bridge
from tollbook.plans.revenue.drivers import (
    revenue_driver_attribution,
    compute_shapley_values,
)


def brute_force_shapley_values(before: list, after: list) -> list[Fraction]:
    orderings = list(permutations(range(len(before))))
    contributions = [Fraction(0)] * len(before)
    for ordering in orderings:
        values = list(before)
        for factor_index in ordering:
            prev_product, values[factor_index] = prod(values), after[factor_index]
            contributions[factor_index] += Fraction(prod(values) - prev_product) / len(
                orderings
            )
    return contributions


@given(st.lists(st.tuples(st.fractions(), st.fractions()), min_size=1, max_size=4))
def test_shapley_values_match_brute_force_and_sum_to_total_change(factors):
    before, after = zip(*factors)
    assert compute_shapley_values(before, after) == brute_force_shapley_values(
        before, after
    )
    assert sum(compute_shapley_values(before, after)) == prod(after) - prod(before)


def test_attribution_matches_hand_calculated_example(spark, book):
    # 1 account x 1 payment x 100 becomes 2 x 3 x 50, with a prior-month margin of 6%.
    jan_payment = {
        "created_at": "2024-01-01",
        "amount": "100",
        "platform_fee_amount": "6",
    }
    feb_payment = {
        "created_at": "2024-02-01",
        "amount": "50",
        "platform_fee_amount": "2",
    }
    source = book(
        payments=[jan_payment, *3 * [feb_payment, feb_payment | {"account_id": 2}]]
    )
    expected = (date(2024, 2, 1), 6, 12, Decimal("8.5"), 13, Decimal("-9.5"), -6)
    assert rows_of(revenue_driver_attribution(spark, source)) == [expected]


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_effects_match_brute_force_and_sum_to_revenue_change(spark, request, data):
    source_dir = request.getfixturevalue(data)
    payments_by_month = defaultdict(list)
    for row in read_rows(source_dir, "payments"):
        if row["status"] == "succeeded" and not row["is_deleted"]:
            payments_by_month[
                12 * row["created_at"].year + row["created_at"].month
            ].append(row)

    def compute_monthly_totals(month_index: int) -> tuple:
        rows = payments_by_month[month_index]
        columns = ("amount", "platform_fee_amount")
        amount_totals = (Fraction(sum(row[name] for row in rows)) for name in columns)
        return (
            len({row["account_id"] for row in rows} - {None}),
            len(rows),
            *amount_totals,
        )

    result_df = revenue_driver_attribution(spark, source_dir)
    bridge_df = revenue_bridge(spark, source_dir)
    assert rows_of(result_df, *bridge_df.columns) == rows_of(bridge_df)
    for month_start, revenue_change, _, *effects, margin_effect in result_df.collect():
        prev_totals, current_totals = (
            compute_monthly_totals(12 * month_start.year + month_start.month - lag)
            for lag in (1, 0)
        )
        if not (prev_totals[0] and current_totals[0] and prev_totals[2]):
            assert effects == [None, None, None]
            continue
        contributions = brute_force_shapley_values(
            *(
                [accounts, Fraction(payments, accounts), volume / payments]
                for accounts, payments, volume, _ in (prev_totals, current_totals)
            )
        )
        with localcontext(prec=99, rounding=ROUND_HALF_UP):
            exact_effects = (
                contribution * prev_totals[3] / prev_totals[2]
                for contribution in contributions[:2]
            )
            assert effects[:2] == [
                round(Decimal(x.numerator) / x.denominator, 2) for x in exact_effects
            ]
        assert sum(effects) + margin_effect == revenue_change
