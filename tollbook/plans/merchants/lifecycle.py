"""Merchant lifecycle analysis: subscription periods and tariff transitions."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.functions.dates import timestamp_literal
from tollbook.functions.money import percent
from tollbook.operators.sequences import Sequences, running_max
from tollbook.operators.versions import get_latest_subscriptions
from tollbook.sources.tables import Source, read_table, read_tables


def split_account_periods(
    spark: SparkSession,
    source: Source,
    *,
    cuts: Sequence[Decimal] = (Decimal("0.3"), Decimal("0.7")),
    as_of: datetime = datetime(2026, 7, 1),
) -> DataFrame:
    """Split each account's lifetime into consecutive periods at the given fractions, in whole seconds.

    Open accounts end at `as_of`. Lifetimes too short to give every period a second are excluded.
    """
    period_fractions = [end - start for start, end in pairwise([0, *cuts, 1])]
    if min(period_fractions) <= 0:
        raise ValueError("cuts must ascend and lie between 0 and 1")

    accounts = with_columns(
        read_table(spark, source, "accounts"),
        ends_at=f"coalesce(closed_at, {timestamp_literal(as_of)})",
    )
    lifetimes = with_columns(accounts, seconds="CAST(ends_at - created_at AS BIGINT)")
    split_points = (
        f"created_at + INTERVAL 1 SECOND * floor(seconds * {cut:f})" for cut in cuts
    )
    period_exprs = (
        f"{period_no}, {start}, {end}"
        for period_no, (start, end) in enumerate(
            pairwise(["created_at", *split_points, "ends_at"]), start=1
        )
    )
    is_active = f"period_no = {len(period_fractions)} AND account_status = 'active'"
    return (
        lifetimes.filter(f"seconds >= {ceil(1 / min(period_fractions))}")
        .selectExpr(
            "account_id",
            "account_status",
            f"stack({len(period_fractions)}, {', '.join(period_exprs)}) AS (period_no, valid_from, paid_till)",
        )
        .selectExpr(
            "* EXCEPT (account_status)",
            f"IF({is_active}, 'active', 'expired') AS status",
        )
    )


def count_transitions(subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count known accounts' subscription periods by company size, previous tariff and new tariff."""
    periods = subscriptions.select(
        "account_id", "valid_from", "subscription_id", "tariff_id"
    )
    transition_exprs = {
        "from_tariff_id": "previous.tariff_id",
        "to_tariff_id": "tariff_id",
    }
    return (
        Sequences.of(periods, ["account_id"], ["valid_from", "subscription_id"])
        .preceding(
            previous=running_max("struct(valid_from, subscription_id, tariff_id)")
        )
        .rows()
        .groupBy("account_id", *aliased_columns(**transition_exprs))
        .count()
        .join(accounts, "account_id")
        .groupBy("company_size", *transition_exprs)
        .agg(*aliased_columns(transitions="sum(count)"))
    )


_FROM_TARIFF_TOTAL = "sum(transitions) OVER (PARTITION BY company_size, from_tariff_id)"


def tariff_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute counts and shares of initial tariffs and tariff transitions by company size."""
    transitions = count_transitions(
        *read_tables(spark, source, "subscriptions", "accounts")
    )
    return with_columns(
        transitions, share_pct=percent("transitions", _FROM_TARIFF_TOTAL)
    )


def tariff_mix_projection(
    spark: SparkSession, source: Source, *, renewals: int = 12
) -> DataFrame:
    """Project the number of active merchants on each tariff over the next renewals, by company size.

    Uses a Markov chain with the observed transition probabilities. Each company size has a small
    transition matrix, so the chain is iterated within one row instead of running a job per renewal.
    """
    subscriptions, accounts, tariffs = read_tables(
        spark, source, "subscriptions", "accounts", "tariffs"
    )
    matched_subscriptions = subscriptions.join(tariffs, "tariff_id", "left_semi")
    transitions = count_transitions(matched_subscriptions, accounts).filter(
        "from_tariff_id IS NOT NULL"
    )
    probabilities = with_columns(
        transitions, chance=f"transitions / {_FROM_TARIFF_TOTAL}"
    ).selectExpr("company_size", "struct(from_tariff_id, to_tariff_id, chance) AS move")
    active_counts = (
        get_latest_subscriptions(matched_subscriptions)
        .join(accounts.filter("account_status = 'active'"), "account_id")
        .groupBy("company_size", "tariff_id")
        .agg(*aliased_columns(holding="struct(tariff_id, CAST(count(*) AS DOUBLE))"))
        .drop("tariff_id")
    )
    prices = tariffs.selectExpr(
        "map_from_entries(collect_list(struct(tariff_id, monthly_price)))"
    )
    markov_chains = (
        active_counts.unionByName(probabilities, allowMissingColumns=True)
        .groupBy("company_size")
        .agg(
            *aliased_columns(
                today="map_from_entries(collect_list(holding))",
                moves="sort_array(collect_list(move))",
            )
        )
        .filter("size(today) > 0")
        .withColumn("prices", prices.scalar())
    )

    initial_mix_expr = (
        "transform_values(prices, (tariff, price) -> coalesce(today[tariff], 0D))"
    )
    # Sum each tariff's inflows. A tariff with no observed outgoing transitions is an absorbing state.
    next_mix_expr = """transform_values(mixes[done], (tariff, held) -> aggregate(
        filter(moves, move -> move.to_tariff_id = tariff),
        IF(array_contains(moves.from_tariff_id, tariff), 0D, held),
        (inflow, move) -> inflow + mixes[done][move.from_tariff_id] * move.chance))"""
    mixes_expr = f"""aggregate(slice(sequence(0, {renewals}), 1, {renewals}), array({initial_mix_expr}),
                          (mixes, done) -> array_append(mixes, {next_mix_expr}))"""
    return (
        markov_chains.selectExpr(
            "company_size", "prices", f"posexplode({mixes_expr}) AS (renewal, mix)"
        )
        .selectExpr("*", "explode(mix) AS (tariff_id, expected_accounts)")
        .selectExpr(
            "company_size",
            "renewal",
            "tariff_id",
            "expected_accounts",
            "expected_accounts * prices[tariff_id] AS expected_mrr",
        )
    )
