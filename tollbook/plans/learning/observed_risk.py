"""Price merchant risk from observed disputes instead of the sign-up assessment.

Most merchants have too few payments for a reliable dispute rate. Each rate therefore gets a beta
prior centred on the peer group's rate, which is updated with the merchant's own history (empirical
Bayes). The prior strength is estimated by maximizing the marginal likelihood over all merchants.
The ledger is scanned once; every later step aggregates account-level data.
"""

from datetime import datetime
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.beta import central_interval, log_beta
from tollbook.functions.columns import array, clamp, with_columns, aliased_columns
from tollbook.functions.dates import epoch_micros, timestamp_literal
from tollbook.model.rules import IS_VALID_PAYMENT
from tollbook.model.schemas import RATE
from tollbook.operators.skew import broadcast_if_small, lookup_join
from tollbook.plans.pricing.risk_scoring import SURCHARGES
from tollbook.plans.revenue.losses import compute_case_costs
from tollbook.sources.releases import publishing
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import Source, read_table, read_tables

# Peer group hierarchy, from coarsest to finest. Each group's rate is shrunk towards its parent's,
# with a pseudo-count of `_PEER_CASES` disputes.
PEER_GROUP_COLUMNS = ["risk_level", "business_segment", "company_size"]
_PEER_CASES = 5
# Cap on a single merchant's weight in its group's rate, measured in payments.
_MAX_WEIGHT = 50
# Candidate prior strengths: the peer rate's weight, in disputes, against a merchant's own history.
_PRIOR_CASES_GRID = [2 ** (exponent / 3) for exponent in range(-3, 28)]
_CREDIBLE_LEVEL = 0.9
_MICROS_PER_DAY = 86_400_000_000
_COUNT_COLUMNS = ["past_payments", "past_disputed", "later_payments", "later_disputed"]
_RATE_COLUMNS = [
    "dispute_rate",
    "rate_low",
    "rate_high",
    "expected_loss_rate",
    "proposed_surcharge_rate",
]


def reprice_observed_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: datetime = datetime(2025, 1, 1),
    reporting_days: int = 60,
) -> DataFrame:
    """Estimate each merchant's dispute rate from data before the cutoff and propose a surcharge.

    The rate has a 90% credible interval. Expected loss is the rate times the cost per unit of
    disputed amount, and the nearest standard surcharge is proposed. Disputes are reported with a
    lag, so an undisputed payment younger than `reporting_days` is weighted in proportion to its age.

    Publishes the result as `observed_risk`, the model as `dispute_model`, its holdout log loss
    alongside the sign-up assessment's as `dispute_model_quality`, and `account_risk_profiles`
    with the proposed surcharges, to overlay on the source tables in a pricing run.
    """
    with publishing(spark, output) as release:
        history = materialize(
            _records(spark, source, cutoff, reporting_days), "records"
        )
        peer_rates = _with_peer_rates(history)
        prior_cases = _estimate_prior_cases(peer_rates)
        cost_ratio = _compute_dispute_cost_ratio(history)
        model_df = with_columns(
            peer_rates, prior_cases=f"{prior_cases!r}D", cost_ratio=f"{cost_ratio!r}D"
        )
        param_columns = [*PEER_GROUP_COLUMNS, "peer_rate", "prior_cases", "cost_ratio"]
        release.write(
            "dispute_model",
            model_df.groupBy(*param_columns).agg(*aliased_columns(accounts="count(*)")),
        )
        release.notes["dispute_cutoff"] = cutoff.isoformat()

        scored = _score_accounts(model_df)
        result = release.write(
            "observed_risk",
            scored.select("account_id", *_COUNT_COLUMNS, *_RATE_COLUMNS),
        )
        release.write("dispute_model_quality", _evaluate_predictors(scored))
        profiles = read_table(spark, source, "account_risk_profiles")
        repriced = with_columns(
            profiles.join(result, "account_id", "left"),
            risk_surcharge_rate="coalesce(proposed_surcharge_rate, risk_surcharge_rate)",
        )
        release.write("account_risk_profiles", repriced.select(*profiles.columns))
    return result


def _records(
    spark: SparkSession, source: Source, cutoff: datetime, lag_days: int
) -> DataFrame:
    """Return accounts opened before the cutoff, with attributes and pre- and post-cutoff counts."""
    accounts, payments, disputes, profiles = read_tables(
        spark,
        source,
        "accounts",
        "payments",
        "payment_disputes",
        "account_risk_profiles",
    )
    cutoff_expr = timestamp_literal(cutoff)
    dispute_aggs = aliased_columns(
        was_known=f"bool_or(cases = 1 AND cost_at < {cutoff_expr})",
        known_cost=f"sum(IF(cost_at < {cutoff_expr}, coalesce(fees, losses), NULL))",
    )
    cases = (
        compute_case_costs(disputes.dropna(subset="payment_id"))
        .groupBy("payment_id")
        .agg(*dispute_aggs)
    )
    is_before_cutoff = f"created_at < {cutoff_expr}"
    is_disputed = f"created_at < {cutoff_expr} AND was_known"
    age_micros = f"({epoch_micros(cutoff_expr)} - {epoch_micros('created_at')})"
    exposure_weight = f"least({age_micros} / {max(lag_days * _MICROS_PER_DAY, 1)}, 1)"
    account_aggs = aliased_columns(
        past_payments=f"count_if({is_before_cutoff})",
        past_disputed=f"count_if({is_disputed})",
        later_payments=f"count_if(NOT {is_before_cutoff})",
        later_disputed=f"count_if(NOT {is_before_cutoff} AND was_known IS NOT NULL)",
        exposure=f"sum(CASE WHEN {is_disputed} THEN 1 WHEN {is_before_cutoff} THEN {exposure_weight} END)",
        disputed_amount=f"sum(amount) FILTER (WHERE {is_disputed})",
        disputed_cost=f"sum(known_cost) FILTER (WHERE {is_disputed})",
    )
    enriched = payments.filter(IS_VALID_PAYMENT).join(
        broadcast_if_small(cases), "payment_id", "left"
    )
    history = (
        accounts.filter(is_before_cutoff)
        .join(enriched.groupBy("account_id").agg(*account_aggs), "account_id", "left")
        .join(profiles, "account_id", "left")
        .fillna(0, [*_COUNT_COLUMNS, "exposure"])
    )
    level_at_cutoff = f"IF(assessed_at < {cutoff_expr}, risk_level, NULL)"
    level_columns = aliased_columns(
        sign_up_level="risk_level", risk_level=level_at_cutoff
    )
    return history.select(
        *(
            "account_id",
            "business_segment",
            "company_size",
            *level_columns,
            "chargeback_rate",
        ),
        *(*_COUNT_COLUMNS, "exposure", "disputed_amount", "disputed_cost"),
    )


def _with_peer_rates(history: DataFrame) -> DataFrame:
    """Add the `peer_rate` of each account's finest peer group. Null is a valid grouping value."""
    weight = f"{_MAX_WEIGHT} / (exposure + {_MAX_WEIGHT})"
    count_aggs = aliased_columns(
        cases=f"sum({weight} * past_disputed)", trials=f"sum({weight} * exposure)"
    )
    groups = materialize(
        history.groupBy(*PEER_GROUP_COLUMNS).agg(*count_aggs), "peer-groups"
    )
    [(cases, trials)] = (
        groups.selectExpr("sum(cases)", "sum(trials)").fillna(0).collect()
    )

    with_rates = with_columns(groups, peer_rate=f"{(cases + 1) / (trials + 2)!r}D")
    smoothed_rate = (
        f"(sum(cases) + {_PEER_CASES}) / (sum(trials) + {_PEER_CASES} / max(peer_rate))"
    )
    for depth in range(1, len(PEER_GROUP_COLUMNS) + 1):
        peer_key = f"struct({', '.join(PEER_GROUP_COLUMNS[:depth])})"
        rates = (
            with_columns(with_rates, peers=peer_key)
            .groupBy("peers")
            .agg(*aliased_columns(peer_rate=smoothed_rate))
        )
        members = history if depth == len(PEER_GROUP_COLUMNS) else groups
        with_rates = _join_group_stats(
            with_columns(members, peers=peer_key), rates, "peers"
        )
    return with_rates


def _join_group_stats(df: DataFrame, stats: DataFrame, join_key: str) -> DataFrame:
    stats = materialize(stats, "group-figures")
    return lookup_join(df, stats, [join_key], spread_by=", ".join(df.columns[:3])).drop(
        join_key
    )


def _with_beta_parameters(accounts: DataFrame) -> DataFrame:
    """Add the beta shape parameters: `prior_others` for the prior, `a` and `b` for the posterior."""
    prior = with_columns(
        accounts, prior_others="prior_cases * (1 - peer_rate) / peer_rate"
    )
    undisputed = "exposure - past_disputed"
    return with_columns(
        prior, a="prior_cases + past_disputed", b=f"prior_others + {undisputed}"
    )


def _estimate_prior_cases(peer_rates: DataFrame) -> float:
    """Grid-search the prior strength by maximum marginal likelihood, in a single aggregation."""
    grid_expr = f"explode({array(f'{cases!r}D' for cases in _PRIOR_CASES_GRID)})"
    candidates = _with_beta_parameters(
        with_columns(peer_rates.filter("exposure > 0"), prior_cases=grid_expr)
    )
    log_likelihood_expr = (
        f"sum({log_beta('a', 'b')} - {log_beta('prior_cases', 'prior_others')})"
    )
    log_likelihoods = dict(
        candidates.groupBy("prior_cases")
        .agg(*aliased_columns(fit=log_likelihood_expr))
        .collect()
    )
    return max(_PRIOR_CASES_GRID, key=lambda cases: log_likelihoods.get(cases, 0))


def _compute_dispute_cost_ratio(history: DataFrame) -> float:
    """Return fees and losses per unit of disputed amount, or 0 unless both totals are positive."""
    totals = history.selectExpr("sum(disputed_cost)", "sum(disputed_amount)").fillna(0)
    [(cost, amount)] = totals.collect()
    return float(cost / amount) if cost > 0 and amount > 0 else 0.0


def _score_accounts(model_df: DataFrame) -> DataFrame:
    lower_bound, upper_bound = central_interval("a", "b", _CREDIBLE_LEVEL)
    scored = with_columns(
        with_columns(_with_beta_parameters(model_df), dispute_rate="a / (a + b)"),
        rate_low=f"least({lower_bound}, dispute_rate)",
        rate_high=f"greatest({upper_bound}, dispute_rate)",
        expected_loss_rate="dispute_rate * cost_ratio",
    )
    surcharges = sorted(map(Decimal, SURCHARGES.values()))
    when_clauses = (
        f"WHEN expected_loss_rate <= {(low + high) / 2} THEN {low}"
        for low, high in pairwise(surcharges)
    )
    surcharge_expr = (
        f"CAST(CASE {' '.join(when_clauses)} ELSE {surcharges[-1]} END AS {RATE})"
    )
    return with_columns(scored, proposed_surcharge_rate=surcharge_expr)


def _evaluate_predictors(scored: DataFrame) -> DataFrame:
    """Compute the holdout mean log loss and expected and observed disputes per `predictor`."""
    scored = with_columns(scored, level="struct(sign_up_level)")
    level_aggs = aliased_columns(
        level_rate="(sum(past_disputed) + 1) / (sum(past_payments) + 2)"
    )
    predictors = {
        "observed_record": "dispute_rate",
        "sign_up_level": "level_rate",
        "sign_up_chargeback_rate": "double(coalesce(chargeback_rate, level_rate))",
    }
    stack_args = ", ".join(
        f"'{name}', {clamp(expr, 1e-9, 1 - 1e-9)}" for name, expr in predictors.items()
    )
    loss_expr = "-later_disputed * ln(chance) - (later_payments - later_disputed) * log1p(-chance)"
    return (
        _join_group_stats(scored, scored.groupBy("level").agg(*level_aggs), "level")
        .selectExpr(
            *_COUNT_COLUMNS,
            f"stack({len(predictors)}, {stack_args}) AS (predictor, chance)",
        )
        .groupBy("predictor")
        .agg(
            *aliased_columns(
                log_loss=f"try_divide(sum({loss_expr}), sum(later_payments))",
                expected_cases="sum(chance * later_payments)",
                observed_cases="sum(later_disputed)",
            )
        )
    )
