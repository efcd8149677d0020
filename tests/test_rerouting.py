from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import permutations, product
from random import Random

import pytest

from tests.support.results import rows_of
from tests.support.tables import read_rows
from tests.support.worked_book import table
from tollbook.plans.providers.rerouting import (
    SearchConfig,
    rerouting_gains,
    tier_aware_rerouting,
)
from tollbook.sources.releases import Release
from tollbook.sources.tables import read_model

ANY_PROVIDER_SEARCH = SearchConfig(any_provider=True)
CENT = Decimal("0.01")


def get_cost_rate(tiers: list[dict], provider: int, volume: Decimal) -> Decimal | None:
    matching_tiers = [
        (tier["min_monthly_volume"], tier["volume_tier_id"], tier["provider_cost_rate"])
        for tier in tiers
        if tier["payment_system_id"] == provider
        and tier["min_monthly_volume"] <= volume
        and (tier["max_monthly_volume"] is None or volume < tier["max_monthly_volume"])
    ]
    return min(matching_tiers)[2] if matching_tiers else None


class ReferenceRerouter:
    """Pure-Python reference for rerouting. A plan maps some of one market's flows to providers."""

    def __init__(self, folder: str):
        def read_tuples(name: str) -> list[tuple]:
            return [tuple(row.values()) for row in read_rows(folder, name)]

        self.tiers = read_rows(folder, "payment_system_volume_tiers")
        self.capacity = dict(read_tuples("provider_capacity"))
        provider_types = {row[0]: row[2] for row in read_tuples("payment_systems")}
        active_providers = [row[0] for row in read_tuples("payment_systems") if row[-1]]
        fee_rates = {
            row[1:3]: row[3] for row in read_tuples("tariff_payment_conditions")
        }
        periods = defaultdict(list)
        times = defaultdict(list)
        for _, *key, start, end in read_tuples("account_providers"):
            periods[*key].append((start, end or datetime.max))

        self.volumes = defaultdict(int)
        self.booked = defaultdict(int)
        for row in read_rows(folder, "payments"):
            if row["status"] == "succeeded" and not row["is_deleted"]:
                month = row["created_at"].date().replace(day=1)
                flow = (
                    month,
                    row["account_id"],
                    row["tariff_id"],
                    row["payment_system_id"],
                )
                self.volumes[flow] += row["amount"]
                self.booked[month, flow[-1]] += row["amount"]
                times[flow].append(row["created_at"])

        self.cuts, self.markets = {}, defaultdict(list)
        for flow, volume in self.volumes.items():
            month, account, tariff, current = flow
            self.cuts[flow] = {current: 0} | {
                target: fee_rates[tariff, current] - fee_rates[tariff, target]
                for target in active_providers
                if volume > 0
                and provider_types[target] == provider_types.get(current)
                and fee_rates.get((tariff, target), 99)
                <= fee_rates.get((tariff, current), -99)
                and all(
                    any(a <= ts < b for a, b in periods[account, target])
                    for ts in times[flow]
                )
            }
            self.markets[month, provider_types.get(current)].append(flow)

    def gain(self, plan: dict) -> Decimal | None:
        """Return the plan's margin gain, or None if the plan is infeasible."""
        volume_deltas, gain = defaultdict(int), 0
        for flow, provider in plan.items():
            if provider != flow[-1]:
                volume_deltas[flow[0], provider] += self.volumes[flow]
                volume_deltas[flow[0], flow[-1]] -= self.volumes[flow]
                gain -= self.volumes[flow] * self.cuts[flow][provider]
        for (month, provider), delta in volume_deltas.items():
            before, limit = self.booked[month, provider], self.capacity.get(provider)
            old, new = (
                get_cost_rate(self.tiers, provider, before + d) for d in (0, delta)
            )
            if None in (old, new) or (
                limit is not None and before + delta > max(before, limit)
            ):
                return None
            gain += before * old - (before + delta) * new
        return gain

    def assert_sound(self, release: Release) -> dict[tuple, tuple[Decimal, Decimal]]:
        """Assert the routing plan's invariants; return each market's gain and published bound."""
        rows = release["routing_plan"].collect()
        assert (
            len(rows) == len(self.volumes)
            and {r[:4]: r.volume for r in rows} == self.volumes
        )
        routes = {row[:4]: row.new_payment_system_id for row in rows}
        results = {}
        assert all(provider in self.cuts[flow] for flow, provider in routes.items())
        for report in release["rerouting_gains"].collect():
            flows = [
                flow for flow in self.markets[report[:2]] if len(self.cuts[flow]) > 1
            ]
            plan = {flow: routes[flow] for flow in flows if routes[flow] != flow[-1]}
            gain = self.gain(plan)
            assert abs(gain - report.gain) <= CENT / 2 and report.moved_flows == len(
                plan
            )
            for flow in flows:
                move_gains = (
                    self.gain(plan | {flow: provider}) for provider in self.cuts[flow]
                )
                assert all((move_gain or 0) <= gain + CENT for move_gain in move_gains)
            for source, target in permutations(
                {p for flow in flows for p in self.cuts[flow]}, 2
            ):
                queue = [
                    flow
                    for flow in flows
                    if flow[-1] == source and target in self.cuts[flow]
                ]
                queue.sort(
                    key=lambda flow: (-self.volumes[flow], self.cuts[flow][target])
                )
                prefix_plans = (
                    dict.fromkeys(queue[:k], target) for k in range(len(queue) + 1)
                )
                assert all(
                    (self.gain(prefix_plan) or 0) <= gain
                    for prefix_plan in prefix_plans
                )
            results[report[:2]] = gain, report.gain_bound
        assert results.keys() == {
            market for market in self.markets if market[1] is not None
        }
        return results


def generate_random_markets(
    seed: int, months: int, merchants: int
) -> dict[str, list[dict]]:
    """Generate tables for three providers with tiers and capacities scaled to monthly volume."""
    rng = Random(seed)
    providers = [1, 2, 3]
    expected_volume = 100 * merchants
    return {
        "payments": [
            {
                "created_at": date(2000 + month // 12, 1 + month % 12, 1),
                "account_id": month * merchants + merchant,
                "tariff_id": rng.choice([1, 2]),
                "payment_system_id": rng.choice(providers),
                "amount": rng.randint(100, 20_000) * CENT,
            }
            for month, merchant in product(range(months), range(merchants))
        ],
        "payment_systems": [{}, {}, {}],
        "payment_system_volume_tiers": [
            {
                "payment_system_id": provider,
                "min_monthly_volume": expected_volume * tier // 5,
                "max_monthly_volume": expected_volume * (tier + 1) // 5,
                "provider_cost_rate": Decimal(200 - 12 * tier + rng.randint(0, 14))
                / 10_000,
            }
            for provider, tier in product(providers, range(4))
        ],
        "tariff_payment_conditions": [
            {"tariff_id": tariff, "payment_system_id": provider}
            | {"client_fee_rate": rng.choice(["0.03", "0.03", "0.0295", "0.029"])}
            for tariff, provider in product([1, 2], providers)
        ],
        "provider_capacity": [
            {"monthly_capacity": expected_volume * 13 // 20},
            {"monthly_capacity": None},
        ],
        "account_providers": [
            {
                "account_id": account,
                "payment_system_id": provider,
                "enabled_at": "2000-01-01",
            }
            for account, provider in product(range(months * merchants), providers)
            if rng.random() < 0.8
        ],
    }


def test_brute_force_optimum_lies_between_gain_and_upper_bound(spark, book, output):
    source = book(**generate_random_markets(seed=1, months=60, merchants=8))
    rerouting_gains(spark, source, output)
    reference = ReferenceRerouter(source)
    total_gain = 0
    total_optimum = 0
    for market, (gain, bound) in reference.assert_sound(Release(spark, output)).items():
        flows = reference.markets[market]
        plans = product(*(reference.cuts[flow] for flow in flows))
        optimum = max(reference.gain(dict(zip(flows, plan))) or 0 for plan in plans)
        assert gain <= optimum <= bound + CENT / 2
        total_gain = total_gain + gain
        total_optimum = total_optimum + optimum
    assert total_optimum > 0 and total_gain >= total_optimum * Decimal("0.99")


def test_gain_is_near_upper_bound_when_most_flows_are_batched(spark, book, output):
    source = book(**generate_random_markets(seed=2, months=2, merchants=1200))
    tier_aware_rerouting(spark, source, output, search=SearchConfig(lone_flows=8))
    results = ReferenceRerouter(source).assert_sound(Release(spark, output)).values()
    assert all(0 < bound * Decimal("0.99") <= gain for gain, bound in results)


def test_empty_account_providers_blocks_rerouting_but_missing_table_allows_it(
    spark, book
):
    tables = generate_random_markets(seed=1, months=5, merchants=8) | {
        "account_providers": []
    }
    source = book(**tables)
    is_rerouted = "new_payment_system_id <> payment_system_id"
    assert tier_aware_rerouting(spark, source).filter(is_rerouted).isEmpty()
    assert (
        not tier_aware_rerouting(spark, read_model(spark, source))
        .filter(is_rerouted)
        .isEmpty()
    )


def test_finds_optimal_assignment_for_small_market(spark, book, output):
    flows = [(1, 900), (2, 100), (2, 500), (3, 40)]
    tier_rows = [
        (1, 0, 1000, "0.02"),
        (1, 1000, None, "0.015"),
        (2, 0, 500, "0.025"),
        (2, 500, None, "0.01"),
    ]
    bound_columns = ["min_monthly_volume", "max_monthly_volume"]
    tier_columns = ["payment_system_id", *bound_columns, "provider_cost_rate"]
    source = book(
        payments=[
            {"account_id": n, "payment_system_id": provider, "amount": amount}
            for n, (provider, amount) in enumerate(flows)
        ],
        payment_systems=[{}, {}, {}, {"is_active": False}, {"provider_type": "other"}],
        payment_system_volume_tiers=[
            *(dict(zip(tier_columns, row, strict=True)) for row in tier_rows),
            {"payment_system_id": 3, "provider_cost_rate": "0.029"},
            {"payment_system_id": 4},
            {"payment_system_id": 5},
        ],
        tariff_payment_conditions=[
            {"payment_system_id": provider} for provider in range(1, 6)
        ],
    )
    tiers = read_rows(source, "payment_system_volume_tiers")

    def cost(assignment: tuple[int, ...]) -> Decimal:
        loads = defaultdict(int)
        for provider, (_, amount) in zip(assignment, flows, strict=True):
            loads[provider] += amount
        return sum(
            load * get_cost_rate(tiers, provider, load)
            for provider, load in loads.items()
        )

    rerouted_df = tier_aware_rerouting(
        spark, source, output, search=ANY_PROVIDER_SEARCH
    )
    plan = rows_of(rerouted_df, "account_id", "new_payment_system_id")
    assert tuple(provider for _, provider in plan) == min(
        product([1, 2, 3], repeat=4), key=cost
    )
    monthly_df = Release(spark, output)["rerouted_months"].filter(
        "payment_system_id <= 2"
    )
    assert [row[2:] for row in rows_of(monthly_df)] == [
        (1, 900, 1, 18, 0, 1, 0),
        (2, 600, 4, 6, 1540, 4, Decimal("15.4")),
    ]


def test_reroutes_one_small_merchant_among_hundreds_to_reach_next_tier(
    strained_spark, book
):
    # Provider 2 can lose 40 in volume and keep its tier, and only one merchant has exactly that.
    amounts = [25, 30, 40, *300 * [100]]
    merchants = enumerate(amounts)
    tiers = table(f"""
        payment_system_id min_monthly_volume  max_monthly_volume  provider_cost_rate
        1                 0                   100000              0.020
        1                 100000              -                   0.019
        2                 0                   {sum(amounts) - 40} 0.030
        2                 {sum(amounts) - 40} -                   0.010
    """)
    source = book(
        payments=[
            {"account_id": None, "amount": 99_960},
            *(
                {"account_id": n, "payment_system_id": 2, "amount": a}
                for n, a in merchants
            ),
        ],
        payment_systems=[{}, {}],
        payment_system_volume_tiers=tiers,
        tariff_payment_conditions=[
            {"payment_system_id": provider} for provider in (1, 2)
        ],
    )
    plan_df = tier_aware_rerouting(
        strained_spark, source, search=SearchConfig(True, lone_flows=5)
    )
    moved_df = plan_df.filter("new_payment_system_id <> payment_system_id")
    assert rows_of(moved_df, "volume", "new_payment_system_id") == [(40, 1)]


def test_search_continues_until_no_move_improves_gain(spark, book):
    providers = [{"payment_system_id": provider} for provider in range(1, 15)]
    high_cost_tiers = [
        provider | {"provider_cost_rate": "0.1"} for provider in providers[1:]
    ]
    source = book(
        payments=[provider | {"amount": "100"} for provider in providers],
        payment_systems=providers,
        payment_system_volume_tiers=[{}, *high_cost_tiers],
        tariff_payment_conditions=providers,
    )
    plan_df = tier_aware_rerouting(spark, source, search=ANY_PROVIDER_SEARCH)
    assert rows_of(plan_df, "new_payment_system_id") == 14 * [(1,)]


@pytest.mark.parametrize(
    ("data", "session"), [("sample", "spark"), ("awkward", "strained_spark")]
)
def test_plan_is_feasible_complete_and_increases_margin(request, output, data, session):
    folder, spark = map(request.getfixturevalue, (data, session))
    tier_aware_rerouting(spark, folder, output)
    results = ReferenceRerouter(folder).assert_sound(Release(spark, output)).values()
    assert all(0 <= gain <= bound + CENT / 2 for gain, bound in results)
    # No flow in the `awkward` dataset has a feasible move with a positive gain.
    assert (sum(gain for gain, _ in results) > 0) == (data == "sample")
