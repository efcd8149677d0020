"""Verify margin attribution by provider against the same formulas in exact rational arithmetic."""

from collections import defaultdict
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest

from tests.support.results import in_order, rows_of, run_sql
from tests.support.tables import read_rows
from tollbook.catalog import get_reference_sql
from tollbook.plans.providers.tier_reports import tier_changes
from tollbook.plans.revenue.changes import provider_margin_attribution, revenue_bridge

MONEY_COLUMNS = ["amount", "payment_system_fee_amount", "platform_fee_amount"]


def round_to_cents(value: Fraction) -> Fraction:
    return Fraction(int(100 * value + Fraction(1 if value > 0 else -1, 2)), 100)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_effects_match_formulas_and_reconcile_with_revenue_bridge(spark, request, data):
    source_dir = request.getfixturevalue(data)
    zero_totals = np.array(3 * [Fraction(0)])
    monthly_totals = defaultdict(dict)
    for row in read_rows(source_dir, "payments"):
        if row["status"] == "succeeded" and not row["is_deleted"]:
            month = monthly_totals[row["created_at"].date().replace(day=1)]
            provider = row["payment_system_id"]
            month[provider] = month.get(provider, zero_totals) + [
                Fraction(row[name]) for name in MONEY_COLUMNS
            ]
    _, tier_change_rows = run_sql(source_dir, get_reference_sql(tier_changes))
    rate_reductions = {
        (month, provider): Fraction(prev_rate - rate)
        for provider, month, *_, prev_rate, rate in tier_change_rows
    }

    expected = []
    for month, *_, bridge_margin_effect in (
        revenue_bridge(spark, source_dir).dropna().collect()
    ):
        current_totals = monthly_totals[month]
        prev_totals = monthly_totals[(month - timedelta(1)).replace(day=1)]
        prev_total_volume, _, prev_total_revenue = sum(prev_totals.values())
        growth_factor = sum(current_totals.values())[0] / prev_total_volume
        prev_margin_rate = prev_total_revenue / prev_total_volume
        total_margin_effect = 0
        for provider in current_totals | prev_totals:
            volume, cost, revenue = current_totals.get(provider, zero_totals)
            prev_volume, prev_cost, prev_revenue = prev_totals.get(
                provider, zero_totals
            )
            volume_shift = volume - round_to_cents(prev_volume * growth_factor)
            margin_effect = (
                revenue
                - round_to_cents(prev_revenue * growth_factor)
                - round_to_cents(volume_shift * prev_margin_rate)
            )
            tier_effect = other_cost_effect = price_effect = 0
            if prev_volume:
                tier_effect = round_to_cents(
                    volume * rate_reductions.get((month, provider), 0)
                )
                other_cost_effect = (
                    round_to_cents(prev_cost * volume / prev_volume)
                    - cost
                    - tier_effect
                )
                price_effect = (
                    revenue
                    - round_to_cents(prev_revenue * volume / prev_volume)
                    - tier_effect
                    - other_cost_effect
                )
            mix_effect = margin_effect - tier_effect - other_cost_effect - price_effect
            expected.append(
                (
                    month,
                    provider,
                    volume_shift,
                    margin_effect,
                    tier_effect,
                    other_cost_effect,
                    price_effect,
                    mix_effect,
                )
            )
            total_margin_effect += margin_effect
        assert (
            abs(total_margin_effect - Fraction(bridge_margin_effect))
            < len(current_totals | prev_totals) * (2 + abs(prev_margin_rate)) / 100
        )
    assert rows_of(provider_margin_attribution(spark, source_dir)) == in_order(expected)
