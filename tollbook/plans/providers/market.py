"""Assign a market's traffic lots to its providers and bound the optimality gap.

Lagrangian relaxation replaces the constraint that a provider's load equals its assigned traffic
with a price (Lagrange multiplier) per provider. Each lot then goes to the cheapest provider, and
each provider takes the load that minimizes its reduced cost. For any prices, the two subproblem
costs sum to a lower bound on the optimal cost. Prices rise where assigned traffic exceeds the
chosen load. Tiers make costs discontinuous, so the relaxation is tightened by branch and bound on
tiers, and the tiers it selects most often guide the search for feasible assignments.

Volumes are integer cents and rates integer millionths, so assignment costs are compared exactly.
"""

import heapq
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count, pairwise, permutations
from typing import NamedTuple

import numpy as np

# Higher limits give a tighter bound, but the bound is always valid. Prices have converged when the
# lower bound can improve by only a small fraction of the gap, or the gap is under a tenth of a cent.
_PRICE_ITERATIONS = 40
_MAX_BRANCHINGS = 32
_CONVERGENCE_THRESHOLD = 0.01
_TOLERANCE = 100_000

# Maps a provider and candidate loads to each load's cost and feasibility.
CostFunction = Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]


class CostStep(NamedTuple):
    """An inclusive load range from `low` to `high`, charged at a single `rate`."""

    low: int
    high: int
    rate: int


class Relaxation(NamedTuple):
    """A lower bound (`floor`) on assignment cost within given steps, and the `prices` yielding it.

    `picks` holds the step index selected for each provider in the second half of the iterations.
    """

    floor: float
    prices: np.ndarray
    picks: np.ndarray


def build_cost_steps(
    bands: Sequence[tuple[int, int | None, int]], min_load: int, max_load: int
) -> list[CostStep]:
    """Build cost steps for the loads from `min_load` to `max_load` that have a matching tier.

    Where bands overlap, the first takes precedence.
    """
    edges = {edge for *bounds, _ in bands for edge in bounds} - {None}
    steps = []
    breakpoints = sorted(edge for edge in edges if min_load < edge <= max_load)
    for low, stop in pairwise([min_load, *breakpoints, max_load + 1]):
        rates = [
            rate
            for start, end, rate in bands
            if start <= low and (end is None or low < end)
        ]
        steps += [CostStep(low, stop - 1, rate) for rate in rates[:1]]
    return steps


@dataclass
class Market:
    """An assignment problem over lot `volumes` and providers with `fixed` loads and cost `steps`.

    `allowed` and `cuts` are lot-by-provider matrices: whether the lot may be assigned to the
    provider, and the resulting reduction in the rate that merchants pay.
    """

    volumes: np.ndarray
    allowed: np.ndarray
    cuts: np.ndarray
    fixed: np.ndarray
    steps: list[list[CostStep]]

    def __post_init__(self):
        rates = [
            abs(step.rate) for provider_steps in self.steps for step in provider_steps
        ]
        # The penalty per cent outside a target step must exceed any saving from moving that cent.
        self._penalty = 2 * (max(rates) + int(self.cuts.max())) + 1
        max_cost = 8 * self._penalty * (sum(self.volumes) + sum(abs(self.fixed)))
        dtype = np.int64 if max_cost < 2**63 else object
        self.volumes, self.fixed = self.volumes.astype(dtype), self.fixed.astype(dtype)
        self._tables = [
            np.array(provider_steps, dtype).T for provider_steps in self.steps
        ]
        self._smallest_first = self.volumes.argsort(kind="stable")
        # Lots with identical choices are equivalent in the relaxation, so pre-aggregate them.
        choices = np.where(self.allowed, self.cuts, np.inf)
        self._choices, group_ids = np.unique(choices, axis=0, return_inverse=True)
        self._traffic = np.bincount(group_ids, self.volumes.astype(float))

    def solve(self, *initial_assignments: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the best assignment found and an upper bound on its optimality gap.

        An assignment maps each lot to a provider; the initial ones must be feasible. The result
        costs no more than any of them and cannot be improved by moving a single lot.
        """
        best = min(
            (
                self._improve(initial, self._tier_costs)
                for initial in initial_assignments
            ),
            key=self.cost,
        )
        visited = set()
        leaf_bounds = []
        tiebreaker = count()
        open_nodes = [(-np.inf, next(tiebreaker), self.steps)]
        for _ in range(_MAX_BRANCHINGS):
            if not open_nodes or self.cost(best) - open_nodes[0][0] < _TOLERANCE:
                break
            parent_bound, _, steps = heapq.heappop(open_nodes)
            lower_bound, prices, step_history = self._relax(steps, self.cost(best))
            target_steps = tuple(
                provider_steps[np.bincount(history).argmax()]
                for provider_steps, history in zip(steps, step_history.T)
            )
            if (
                self.cost(best) - lower_bound >= _TOLERANCE
                and target_steps not in visited
            ):
                visited.add(target_steps)
                best = min(
                    [best, *self._plans_within(target_steps, best, prices)],
                    key=self.cost,
                )
            if not (branches := _branch_on_provider(steps, step_history)):
                leaf_bounds.append(max(lower_bound, parent_bound))
            for branch in branches:
                heapq.heappush(
                    open_nodes,
                    (max(lower_bound, parent_bound), next(tiebreaker), branch),
                )
        global_bound = min(
            [*leaf_bounds, *(lower_bound for lower_bound, *_ in open_nodes)]
        )
        return best, max(
            self.cost(best) - global_bound + 1e-12 * abs(global_bound), 0.0
        )

    def cost(self, assignment: np.ndarray) -> int:
        """Return an assignment's total cost: provider charges plus lost merchant fees."""
        loads = self._loads(assignment)
        provider_cost = sum(
            self._tier_costs(provider, loads[[provider]])[0][0]
            for provider in range(len(loads))
        )
        return int(
            provider_cost
            + self.volumes @ self.cuts[np.arange(len(assignment)), assignment]
        )

    def _loads(self, assignment: np.ndarray) -> np.ndarray:
        loads = self.fixed.copy()
        np.add.at(loads, assignment, self.volumes)
        return loads

    def _tier_costs(
        self, provider: int, loads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lows, highs, rates = self._tables[provider]
        step_indices = lows.searchsorted(loads, "right") - 1
        return loads * rates[step_indices], (step_indices >= 0) & (
            loads <= highs[step_indices]
        )

    def _improve(self, assignment: np.ndarray, cost_fn: CostFunction) -> np.ndarray:
        """Run a greedy local search, applying the best move until none reduces the cost."""
        assignment = assignment.copy()
        while True:
            loads = self._loads(assignment)
            provider_pairs = permutations(range(len(loads)), 2)
            moves = (
                self._best_move(assignment, loads, cost_fn, *pair)
                for pair in provider_pairs
            )
            saving, to_provider, lots = max(moves, key=lambda move: move[0])
            if saving <= 0:
                return assignment
            assignment[lots] = to_provider

    def _best_move(
        self,
        assignment: np.ndarray,
        loads: np.ndarray,
        cost_fn: CostFunction,
        from_provider: int,
        to_provider: int,
    ) -> tuple[int, int, np.ndarray]:
        """Return the saving, destination and lots of the best move between two providers.

        Candidates are sorted by lost fee rate. A move is a single lot or a prefix of that order.
        """
        candidates = self._smallest_first
        candidates = candidates[
            (assignment[candidates] == from_provider)
            & self.allowed[candidates, to_provider]
        ]
        if not len(candidates):
            return 0, to_provider, candidates
        candidates = candidates[
            (
                self.cuts[candidates, to_provider]
                - self.cuts[candidates, from_provider]
            ).argsort(kind="stable")
        ]
        volumes = self.volumes[candidates]
        lost_fees = volumes * (
            self.cuts[candidates, to_provider] - self.cuts[candidates, from_provider]
        )
        moved_volumes, lost_fees = (
            np.concatenate([[0], values, values.cumsum()])
            for values in (volumes, lost_fees)
        )
        (from_costs, from_feasible), (to_costs, to_feasible) = (
            cost_fn(from_provider, loads[from_provider] - moved_volumes),
            cost_fn(to_provider, loads[to_provider] + moved_volumes),
        )
        total_costs = from_costs + to_costs + lost_fees
        savings = np.where(from_feasible & to_feasible, total_costs[0] - total_costs, 0)
        best_index = savings.argmax()
        lots = (
            candidates[best_index - 1 : best_index]
            if best_index <= len(candidates)
            else candidates[: best_index - len(candidates)]
        )
        return savings[best_index], to_provider, lots

    def _relax(self, steps: list[list[CostStep]], upper_bound: int) -> Relaxation:
        """Maximize the lower bound until it converges or reaches `upper_bound`, a known feasible cost.

        Uses the ellipsoid method: each iteration's excess traffic rules out half of the ellipsoid
        containing the optimal prices. This converges quickly where plain subgradient steps zigzag.
        """
        num_providers = len(steps)
        max_steps = max(map(len, steps))
        fixed_loads = self.fixed.astype(float)
        padded_steps = [
            provider_steps + provider_steps[-1:] * (max_steps - len(provider_steps))
            for provider_steps in steps
        ]
        lows, highs, rates = np.array(padded_steps, float).transpose(2, 0, 1)
        prices = rates.mean(axis=1)
        axes = np.eye(num_providers) * self._penalty * num_providers
        step_history = []
        lower_bound, best_prices = -np.inf, prices
        for _ in range(_PRICE_ITERATIONS * num_providers * num_providers):
            unit_costs = self._choices + prices
            reduced_costs = rates - prices[:, None]
            assigned_loads = fixed_loads + np.bincount(
                unit_costs.argmin(axis=1), self._traffic, num_providers
            )
            loads = np.where(reduced_costs < 0, highs, lows)
            step_history.append((reduced_costs * loads).argmin(axis=1))
            chosen_loads = loads[range(num_providers), step_history[-1]]
            chosen_reduced_costs = reduced_costs[range(num_providers), step_history[-1]]
            dual_value = (
                self._traffic @ unit_costs.min(axis=1)
                + prices @ fixed_loads
                + chosen_reduced_costs @ chosen_loads
            )
            if dual_value > lower_bound:
                lower_bound, best_prices = dual_value, prices

            scaled_subgradient = (assigned_loads - chosen_loads) @ axes
            max_improvement = np.sqrt(scaled_subgradient @ scaled_subgradient)
            if (
                upper_bound - lower_bound < _TOLERANCE
                or max_improvement
                < _CONVERGENCE_THRESHOLD * (upper_bound - lower_bound)
            ):
                break
            direction = axes @ scaled_subgradient / max_improvement
            prices = prices + direction / (num_providers + 1)
            contraction = np.outer(direction, scaled_subgradient / max_improvement) * (
                1 - np.sqrt((num_providers - 1) / (num_providers + 1))
            )
            axes = (
                (axes - contraction)
                * num_providers
                / np.sqrt(num_providers * num_providers - 1)
            )
        return Relaxation(
            lower_bound, best_prices, np.array(step_history[len(step_history) // 2 :])
        )

    def _plans_within(
        self,
        target_steps: Sequence[CostStep],
        incumbent: np.ndarray,
        prices: np.ndarray,
    ) -> list[np.ndarray]:
        """Find feasible assignments by local search, penalizing loads outside `target_steps`.

        Starts from both the incumbent and the assignment implied by `prices`.
        """

        def penalized_cost(provider: int, loads: np.ndarray) -> tuple[np.ndarray, bool]:
            low, high, rate = target_steps[provider]
            return (
                loads * rate + self._penalty * abs(loads - loads.clip(low, high)),
                True,
            )

        def is_feasible(assignment: np.ndarray) -> bool:
            loads = self._loads(assignment)
            return all(
                self._tier_costs(provider, loads[[provider]])[1][0]
                for provider in range(len(loads))
            )

        relaxed_assignment = np.where(self.allowed, self.cuts + prices, np.inf).argmin(
            axis=1
        )
        assignments = filter(
            is_feasible,
            (
                self._improve(initial, penalized_cost)
                for initial in (incumbent, relaxed_assignment)
            ),
        )
        return [
            self._improve(assignment, self._tier_costs) for assignment in assignments
        ]


def _branch_on_provider(
    steps: list[list[CostStep]], step_history: np.ndarray
) -> list[list[list[CostStep]]]:
    """Branch by splitting the steps of the provider whose selected step varied most.

    Returns an empty list if every provider has only one step left.
    """
    provider = max(
        range(len(steps)), key=lambda i: (step_history[:, i].std(), len(steps[i]))
    )
    provider_steps = steps[provider]
    split_index = min(
        int(step_history[:, provider].mean()) + 1, len(provider_steps) - 1
    )
    subsets = (
        [provider_steps[:split_index], provider_steps[split_index:]]
        if split_index
        else []
    )
    return [[*steps[:provider], subset, *steps[provider + 1 :]] for subset in subsets]
