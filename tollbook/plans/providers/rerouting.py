"""Reroute merchants' monthly traffic between providers to increase platform margin.

The unit of routing is a flow: one merchant's traffic for a month, provider and tariff. Providers of
the same type in the same month form an independent market. Moving a flow changes two providers'
volumes, and therefore the cost of all their other traffic.

1. A single sort finds each market's best bulk move: the k largest flows from one provider to another.
2. Flows are aggregated into lots. The lot count depends on the rate cards and barely on ledger size.
   Each market's lots are assigned using Lagrangian relaxation; see `market`.
3. A single pass evaluates every flow against every other provider. In markets that can still improve,
   the flows with the highest gain become single-flow lots, and the search repeats from step 2.
"""

from dataclasses import dataclass
from decimal import Decimal
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tollbook import settings
from tollbook.functions.columns import with_columns, aliased_columns, union_all
from tollbook.functions.money import percent, total, sum_or_zero, cast_full_precision
from tollbook.model.rules import IS_VALID_PAYMENT
from tollbook.operators.enablement import (
    get_active_provider_ids,
    filter_provider_ids_expr,
    with_enabled_providers,
)
from tollbook.operators.sequences import Sequences, running_sum
from tollbook.operators.skew import lookup_join
from tollbook.operators.tiers import (
    PROVIDER_MONTH_KEY,
    aggregate_provider_bands,
    matching_tier_expr,
    tier_cost_expr,
    with_pricing_month,
)
from tollbook.plans.pricing.steps import get_listed_rates
from tollbook.plans.providers.market import Market, build_cost_steps
from tollbook.sources.account_ledger import payments_by_account
from tollbook.sources.releases import Release, publishing
from tollbook.sources.scratch import materialize
from tollbook.sources.shipping import ship_package
from tollbook.sources.tables import Source, has_table, read_table, read_tables

_MARKET_KEY = ["pricing_month", "provider_type"]
_FLOW_KEY = ["pricing_month", "account_id", "tariff_id", "payment_system_id"]
_VOLUME_DESC_SORT_KEY = "struct(-volume AS size, cut, account_id, tariff_id)"
_GAIN_ASC_SORT_KEY = f"struct(gain, volume, {', '.join(_FLOW_KEY)})"
_CENTS, _MILLIONTHS = 100, 1_000_000


@dataclass(frozen=True)
class SearchConfig:
    """Search options: whether to allow providers that are not enabled, and the assignment granularity.

    Each round assigns `lone_flows` flows per market individually and the rest in lots. A higher value
    may find a slightly better plan in fewer rounds; the plan's guarantees hold for any value.
    """

    any_provider: bool = False
    lone_flows: int = 1000

    def __post_init__(self):
        if self.lone_flows < 1:
            raise ValueError("at least one flow of a market must be placed on its own")


def tier_aware_rerouting(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Assign merchants' monthly traffic to providers to increase margin, accounting for tier changes.

    A flow with positive volume may move, unsplit, to an active provider of the same type whose listed
    rate is no higher. Both providers must have a tier before and after, and no final volume may exceed
    both its booked value and `provider_capacity`. The gain is cost savings minus lost fees. In the
    final plan, moving any single flow gains at most one cent.

    `account_providers` must enable the new provider for every payment in the flow. This check is skipped
    only if the source lacks that table or `any_provider` is set; an empty table enables no providers.

    Returns `routing_plan`, with one row per flow. It is published together with `rerouted_months`
    (each provider-month before and after rerouting) and `rerouting_gains`.
    """
    return _reroute(spark, source, output, search)["routing_plan"]


def rerouting_gains(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the rerouting gain and its upper bound for each month and provider type.

    The bound holds even if flows could be split, so no feasible plan may be able to reach it.
    """
    return _reroute(spark, source, output, search)["rerouting_gains"]


def _reroute(
    spark: SparkSession, source: Source, output: str | None, search: SearchConfig
) -> Release:
    with publishing(spark, output) as release:
        flows = materialize(
            _build_merchant_flows(spark, source, search.any_provider), "flows"
        )
        booked = materialize(_build_provider_months(flows, source), "booked")
        markets = _build_markets(booked, "monthly_volume")
        movable_flows = materialize(
            _find_movable_flows(flows, markets, source), "movable"
        )
        routed_flows, gaps = _optimize_routing(
            _with_best_bulk_moves(movable_flows, markets), booked, search.lone_flows
        )

        moved_flows = routed_flows.filter("carrier <> payment_system_id")
        plan = flows.join(moved_flows.select(*_FLOW_KEY, "carrier"), _FLOW_KEY, "left")
        new_provider_cols = aliased_columns(
            new_payment_system_id="coalesce(carrier, payment_system_id)"
        )
        release.write(
            "routing_plan", plan.select(*_FLOW_KEY, "volume", *new_provider_cols)
        )
        provider_months = release.write(
            "rerouted_months",
            _compare_before_and_after(_apply_moves(booked, moved_flows)),
        )
        release.write(
            "rerouting_gains", _summarize_gains(provider_months, moved_flows, gaps)
        )
    return release


def _build_merchant_flows(
    spark: SparkSession, source: Source, any_provider: bool
) -> DataFrame:
    """Return each flow's `volume` and the providers `enabled` for all of its payments."""
    payments = payments_by_account(spark, source).filter(IS_VALID_PAYMENT)
    provider_ids = get_active_provider_ids(read_table(spark, source, "payment_systems"))
    is_enabled = "account_id IS NOT NULL"
    if has_table(spark, source, "account_providers") and not any_provider:
        enabled_periods = read_table(spark, source, "account_providers")
        payments = with_enabled_providers(payments, enabled_periods, provider_ids)
        is_enabled = "bool_and(array_contains(enabled, {id}) IS TRUE)"
    agg_cols = aliased_columns(
        volume=total("sum(amount)"),
        enabled=filter_provider_ids_expr(is_enabled, provider_ids),
    )
    return with_pricing_month(payments).groupBy(*_FLOW_KEY).agg(*agg_cols)


def _build_provider_months(flows: DataFrame, source: Source) -> DataFrame:
    """Return `monthly_volume`, `bands` and `ceiling` for every provider in each market with traffic."""
    spark = flows.sparkSession
    providers, tiers = read_tables(
        spark, source, "payment_systems", "payment_system_volume_tiers"
    )
    provider_terms = providers.join(
        aggregate_provider_bands(tiers), "payment_system_id", "left"
    )
    if has_table(spark, source, "provider_capacity"):
        capacity = read_table(spark, source, "provider_capacity")
        provider_terms = provider_terms.join(capacity, "payment_system_id", "left")
    else:
        provider_terms = with_columns(provider_terms, monthly_capacity=total("NULL"))
    provider_volumes = flows.groupBy(*PROVIDER_MONTH_KEY).agg(
        *aliased_columns(load="sum(volume)")
    )
    markets = (
        provider_volumes.join(providers, "payment_system_id")
        .select(*_MARKET_KEY)
        .distinct()
    )
    provider_months = markets.join(provider_terms, "provider_type").join(
        provider_volumes, PROVIDER_MONTH_KEY, "left"
    )
    volume = sum_or_zero("load")
    max_volume = total(f"IF(monthly_capacity < {volume}, {volume}, monthly_capacity)")
    return provider_months.select(
        *_MARKET_KEY,
        "payment_system_id",
        "bands",
        *aliased_columns(monthly_volume=volume, ceiling=max_volume),
    )


def _build_markets(provider_months: DataFrame, volume_col: str) -> DataFrame:
    """Return one row per market with a map of eligible `providers`: those whose booked volume has a tier."""
    map_entry = (
        f"struct(payment_system_id, struct({volume_col} AS load, ceiling, bands))"
    )
    by_market = provider_months.filter(
        f"{matching_tier_expr('monthly_volume')} IS NOT NULL"
    ).groupBy(*_MARKET_KEY)
    agg_cols = aliased_columns(providers=f"map_from_entries(collect_list({map_entry}))")
    return materialize(by_market.agg(*agg_cols), "markets")


def _find_movable_flows(
    flows: DataFrame, markets: DataFrame, source: Source
) -> DataFrame:
    """Return flows with an alternative provider. `cuts` maps each eligible provider to its rate reduction."""
    providers, conditions = read_tables(
        flows.sparkSession, source, "payment_systems", "tariff_payment_conditions"
    )
    rate_map_expr = (
        "map_from_entries(collect_list((payment_system_id, listed_rate)) {})".format
    )
    rate_cards = with_columns(
        get_listed_rates(conditions).join(providers, "payment_system_id"),
        rates=rate_map_expr("OVER (PARTITION BY tariff_id, provider_type)"),
    ).select("payment_system_id", "tariff_id", "provider_type", "listed_rate", "rates")
    flows_with_rates = lookup_join(
        flows, rate_cards, ["payment_system_id", "tariff_id"], spread_by="account_id"
    )
    is_eligible = """(key, rate) -> providers[key] IS NOT NULL AND rate <= listed_rate
                 AND (key = payment_system_id OR array_contains(enabled, key))"""
    rate_cuts = f"transform_values(map_filter(rates, {is_eligible}), (_, rate) -> listed_rate - rate)"
    return (
        _join_on_market(flows_with_rates.filter("volume > 0"), markets)
        .select(
            *_FLOW_KEY,
            "provider_type",
            "volume",
            *aliased_columns(carrier="payment_system_id", cuts=rate_cuts),
        )
        .filter("size(cuts) > 1 AND cuts[carrier] IS NOT NULL")
    )


def _join_on_market(
    flows: DataFrame, market_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    return lookup_join(flows, market_lookup, _MARKET_KEY, how, spread_by="account_id")


def _move_gain_expr(target: str, moved_volume: str, lost_fees: str) -> str:
    """Build SQL for the gain from moving volume from `carrier` to `target`; null if the move is not allowed."""

    def savings_expr(provider: str, volume_delta: str) -> str:
        volume = f"providers[{provider}].load"
        bands = f"providers[{provider}].bands"
        return f"({tier_cost_expr(volume, bands)} - {tier_cost_expr(total(f'{volume} {volume_delta}'), bands)})"

    cost_savings = f"{savings_expr('carrier', f'- {moved_volume}')} + {savings_expr(target, f'+ {moved_volume}')}"
    exceeds_capacity = (
        f"providers[{target}].load + {moved_volume} > providers[{target}].ceiling"
    )
    gain = cast_full_precision(f"{cost_savings} - {cast_full_precision(lost_fees)}")
    return f"IF({target} = carrier OR {exceeds_capacity}, NULL, {gain})"


def _with_best_bulk_moves(flows: DataFrame, markets: DataFrame) -> DataFrame:
    """Apply each market's best move of the k largest flows from one provider to another, if profitable."""
    candidates = flows.selectExpr("*", "explode(cuts) AS (taker, cut)").filter(
        "taker <> carrier"
    )
    candidates = with_columns(
        candidates.drop("cuts"),
        turn=_VOLUME_DESC_SORT_KEY,
        lost=cast_full_precision("volume * cut"),
    )
    sequences = Sequences.of(
        candidates, ["pricing_month", "carrier", "taker"], ["turn"]
    )
    prefix_sums = sequences.preceding(
        ahead=running_sum("volume"), lost_ahead=running_sum("lost")
    ).rows()
    gain = _move_gain_expr(
        "taker", total("volume + ahead"), f"lost + {cast_full_precision('lost_ahead')}"
    )
    profitable = (
        with_columns(_join_on_market(prefix_sums, markets), gain=gain)
        .filter("gain > 0")
        .groupBy(*_MARKET_KEY)
    )
    best_moves = materialize(
        profitable.agg(*aliased_columns(best="max((gain, carrier, taker, turn))")),
        "bulk-moves",
    )
    should_move = f"carrier = best.carrier AND cut IS NOT NULL AND {_VOLUME_DESC_SORT_KEY} <= best.turn"
    flows_with_moves = with_columns(
        _join_on_market(flows, best_moves, "left"), cut="cuts[best.taker]"
    )
    return with_columns(
        flows_with_moves, carrier=f"IF({should_move}, best.taker, carrier)"
    ).drop("best", "cut")


def _optimize_routing(
    flows: DataFrame, booked: DataFrame, num_single_flow_lots: int
) -> tuple[DataFrame, DataFrame]:
    """Return the flows with their final `carrier`, and each market's optimality gaps from every round."""
    flows = materialize(with_columns(flows, gain="0"), "routed")
    converged_flows = []
    gaps = []
    for round_no in count():
        flows_with_lots = _with_lots(flows, num_single_flow_lots, round_no)
        lots = materialize(_assign_lots(flows_with_lots, booked), "lots")
        gaps.append(lots.select(*_MARKET_KEY, "gap"))
        assignments = lots.select("lot", "carrier")
        markets = _build_markets(_apply_moves(booked, lots), "load")
        assigned_flows = lookup_join(
            flows_with_lots.drop("carrier"),
            assignments,
            ["lot"],
            spread_by="account_id",
        )

        gain = _move_gain_expr(
            "taker", "volume", "volume * (cuts[taker] - cuts[carrier])"
        )
        best_gain = (
            f"greatest(array_max(transform(map_keys(cuts), taker -> {gain})), 0)"
        )
        flows = with_columns(
            _join_on_market(assigned_flows, markets), gain=best_gain
        ).drop("lot", "providers")
        flows = materialize(flows, "routed")
        unconverged_markets = (
            flows.filter("gain > 0.01").select(*_MARKET_KEY).distinct()
        )
        if unconverged_markets.isEmpty():
            return union_all([*converged_flows, flows]), union_all(gaps)
        converged_flows.append(_join_on_market(flows, unconverged_markets, "left_anti"))
        flows = _join_on_market(flows, unconverged_markets, "left_semi")


def _with_lots(flows: DataFrame, num_single_flow_lots: int, round_no: int) -> DataFrame:
    """Add a `lot` ID to each flow. A market's top flows by gain, then volume, each get their own lot.

    The remaining flows with the same routing options are hashed into lots holding about 1/2, 1/4, 1/8
    and so on of the group, so that lots can be combined to approximate almost any fraction.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(_MARKET_KEY)} ORDER BY promise DESC)"
    ranked = with_columns(
        flows.select(*_MARKET_KEY, *aliased_columns(promise=_GAIN_ASC_SORT_KEY)),
        place=rank_expr,
    )
    top_flows = ranked.filter(f"place <= {num_single_flow_lots}").groupBy(*_MARKET_KEY)
    thresholds = materialize(
        top_flows.agg(*aliased_columns(bar="min(promise)")), "bars"
    )
    hash_bucket = f"length(bin(xxhash64({round_no}, account_id)))"
    lot_suffix = f"IF({_GAIN_ASC_SORT_KEY} >= bar, 'account ' || account_id, 'share ' || {hash_bucket})"
    eligible_ids = "array_join(sort_array(map_keys(cuts)), ',')"
    lot_id = f"concat_ws(' ', pricing_month, payment_system_id, tariff_id, carrier, {eligible_ids}, {lot_suffix})"
    return with_columns(_join_on_market(flows, thresholds), lot=lot_id).drop("bar")


def _assign_lots(flows: DataFrame, booked: DataFrame) -> DataFrame:
    """Return each lot with its new `carrier` and its market's optimality `gap`."""
    ship_package(flows.sparkSession)
    lots = flows.groupBy(*_MARKET_KEY, "lot", "payment_system_id", "carrier")
    lots = lots.agg(*aliased_columns(volume=total("sum(volume)"), cuts="first(cuts)"))
    num_partitions = settings.get_shuffle_partitions(flows.sparkSession)
    by_market = (
        df.repartition(num_partitions, *_MARKET_KEY).groupBy(*_MARKET_KEY)
        for df in (lots, booked)
    )
    schema = with_columns(lots.drop("cuts"), gap="0D").schema
    return next(by_market).cogroup(next(by_market)).applyInArrow(_solve_market, schema)


def _solve_market(lots: pa.Table, booked: pa.Table) -> pa.Table:
    lots = lots.sort_by("lot")
    assigned_ids, gap = lots["carrier"], 0.0
    if len(lots):
        provider_ids, market = _build_market_model(lots.to_pylist(), booked.to_pylist())
        plan, gap = market.solve(
            *map(provider_ids.searchsorted, (assigned_ids, lots["payment_system_id"]))
        )
        assigned_ids = provider_ids[plan]
    solution_cols = {
        "carrier": assigned_ids,
        "gap": np.full(len(lots), gap / _CENTS / _MILLIONTHS),
    }
    return pa.table(
        {name: lots[name] for name in lots.column_names if name != "cuts"}
        | solution_cols
    )


def _build_market_model(
    lots: list[dict], booked: list[dict]
) -> tuple[np.ndarray, Market]:
    """Return the sorted IDs of the lots' eligible providers and a `Market` scaled to integer units."""

    def to_scaled_int(value: Decimal | None, scale: int = _CENTS) -> int | None:
        return None if value is None else int(value * scale)

    cuts_by_lot = [dict(lot["cuts"]) for lot in lots]
    provider_ids = sorted(set().union(*cuts_by_lot))
    volumes = np.array([to_scaled_int(lot["volume"]) for lot in lots], object)
    original_ids = np.array([lot["payment_system_id"] for lot in lots])
    allowed = np.array(
        [[provider_id in cuts for provider_id in provider_ids] for cuts in cuts_by_lot]
    )
    rate_cuts = np.array(
        [
            [
                to_scaled_int(cuts.get(provider_id, 0), _MILLIONTHS)
                for provider_id in provider_ids
            ]
            for cuts in cuts_by_lot
        ]
    )

    providers = {row["payment_system_id"]: row for row in booked}
    fixed_volumes = []
    cost_steps = []
    for provider_id, eligible_mask in zip(provider_ids, allowed.T):
        min_volume = to_scaled_int(providers[provider_id]["monthly_volume"]) - sum(
            volumes[original_ids == provider_id]
        )
        max_volume = min(
            {
                min_volume + sum(volumes[eligible_mask]),
                to_scaled_int(providers[provider_id]["ceiling"]),
            }
            - {None}
        )
        bands = [
            (to_scaled_int(low), to_scaled_int(high), to_scaled_int(rate, _MILLIONTHS))
            for low, _, high, _, rate in map(
                dict.values, providers[provider_id]["bands"]
            )
        ]
        fixed_volumes.append(min_volume)
        cost_steps.append(build_cost_steps(bands, min_volume, max_volume))
    return np.array(provider_ids), Market(
        volumes, allowed, rate_cuts, np.array(fixed_volumes, object), cost_steps
    )


def _apply_moves(booked: DataFrame, moves: DataFrame) -> DataFrame:
    """Add `load`, each provider-month's volume after moving the given traffic to its `carrier`."""
    unpivot_expr = "stack(2, carrier, volume, payment_system_id, -volume) AS (payment_system_id, shift)"
    volume_deltas = moves.selectExpr("pricing_month", unpivot_expr).groupBy(
        *PROVIDER_MONTH_KEY
    )
    provider_months = booked.join(
        volume_deltas.agg(*aliased_columns(shift="sum(shift)")),
        PROVIDER_MONTH_KEY,
        "left",
    )
    return with_columns(
        provider_months, load=total(f"monthly_volume + {sum_or_zero('shift')}")
    )


def _compare_before_and_after(provider_months: DataFrame) -> DataFrame:
    metrics = {}
    for suffix, volume_col in {"before": "monthly_volume", "after": "load"}.items():
        metrics[f"volume_{suffix}"] = volume_col
        metrics[f"volume_tier_id_{suffix}"] = (
            f"{matching_tier_expr(volume_col)}.volume_tier_id"
        )
        metrics[f"cost_{suffix}"] = tier_cost_expr(volume_col)
    return provider_months.select(
        *_MARKET_KEY, "payment_system_id", *aliased_columns(**metrics)
    )


def _summarize_gains(
    provider_months: DataFrame, moved_flows: DataFrame, gaps: DataFrame
) -> DataFrame:
    """Aggregate gains by market. Cost never rises between rounds, so the smallest gap bounds the final plan."""
    cost_savings = cast_full_precision(
        f"coalesce(sum({cast_full_precision('cost_before - cost_after')}), 0)"
    )
    lost_fees = cast_full_precision(
        f"coalesce(sum({cast_full_precision('volume * cuts[carrier]')}), 0)"
    )
    agg_cols = aliased_columns(
        moved_flows="count(carrier)",
        moved_volume=sum_or_zero("sum(volume)"),
        cost_saved=total(cost_savings),
        fees_given_up=total(lost_fees),
        gain=total(f"{cost_savings} - {lost_fees}"),
        gain_bound=total(
            f"{cost_savings} - {lost_fees} + {cast_full_precision('coalesce(min(gap), 0)')}"
        ),
    )
    markets = (
        union_all([provider_months, moved_flows, gaps])
        .groupBy(*_MARKET_KEY)
        .agg(*agg_cols)
    )
    return with_columns(
        markets, gap_pct=f"coalesce({percent('gain_bound - gain', 'gain_bound')}, 0)"
    )
