"""Predict payment failures from features known in advance, and recommend more reliable providers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import clamp, with_columns, aliased_columns
from tollbook.functions.dates import timestamp_literal
from tollbook.operators.periods import join_effective_period
from tollbook.operators.skew import lookup_join
from tollbook.plans.learning.logistic import LogisticModel, evaluate
from tollbook.sources.releases import Draft, publishing
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import Source, read_tables

# Amount and risk are binned so identical examples aggregate into one weighted row, keeping the
# training set small and exact at any ledger size. A score outside [0, 1] is treated as missing.
_VALID_RISK_SCORE = "IF(risk_score >= 0 AND risk_score <= 1, risk_score, NULL)"
_FEATURES = {
    "size": f"round(2 * ln({clamp('CAST(amount AS DOUBLE)', 1, 1e12)})) / 2",
    "night": "IF(hour(created_at) < 6, 1, 0)",
    "evening": "IF(hour(created_at) >= 18, 1, 0)",
    "risk": f"coalesce(round(CAST({_VALID_RISK_SCORE} AS DOUBLE) * 40) / 4, 0)",
    "risk_unknown": f"IF({_VALID_RISK_SCORE} IS NULL, 1, 0)",
}

# Pseudo-count of failures that smooths each provider's rate towards the platform's overall rate.
_PRIOR_FAILURES = 3

_CUTOFF = datetime(2025, 7, 1)
_SCORE_COLUMNS = ["payment_id", "payment_system_id", "failed", "failure_probability"]


def payment_failure_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: datetime = _CUTOFF,
) -> DataFrame:
    """Train on payments before the cutoff and predict the failure probability of the rest.

    The features are provider, amount, time of day and merchant risk. Publishes `failure_scores`,
    `failure_model` and `provider_failure_effects`, and records holdout metrics as
    `failure_quality` in the release notes.
    """
    with publishing(spark, output) as release:
        _, holdout = _fit_and_score(release, source, cutoff)
        scores = release.write("failure_scores", holdout.select(*_SCORE_COLUMNS))
        release.notes["failure_quality"] = evaluate(
            scores, "failed", "failure_probability"
        )
    return scores


def success_routing_advice(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: datetime = _CUTOFF,
) -> DataFrame:
    """Recommend the enabled provider least likely to fail each payment at or after the cutoff.

    An alternative must be active, of the same type, seen in training by `payment_failure_model` and
    enabled for the merchant at payment time. Ties prefer the original provider, then the lowest id.
    Publishes the model, `routing_advice` and `advised_changes` (expected additional successes per
    merchant and provider change). Records `failure_quality` in the release notes.
    """
    providers, account_providers = read_tables(
        spark, source, "payment_systems", "account_providers"
    )
    with publishing(spark, output) as release:
        model, holdout = _fit_and_score(release, source, cutoff)
        holdout = materialize(holdout, "scores")
        alternatives = materialize(
            _find_alternative_providers(providers, release["provider_failure_effects"]),
            "rivals",
        )
        candidates = lookup_join(
            holdout.drop("provider_effect"), alternatives, ["payment_system_id"]
        )
        lower_risk = with_columns(candidates, chance=model.probability).filter(
            "chance < failure_probability"
        )
        by_payment = _filter_enabled_alternatives(
            lower_risk, account_providers
        ).groupBy("payment_id")
        advice = holdout.join(
            by_payment.agg(*aliased_columns(best="min((chance, rival))")),
            "payment_id",
            "left",
        )
        advice_columns = aliased_columns(
            advised_payment_system_id="coalesce(best.rival, payment_system_id)",
            advised_failure_probability="coalesce(best.chance, failure_probability)",
        )
        advice = release.write(
            "routing_advice",
            advice.select(*_SCORE_COLUMNS, *advice_columns, "account_id"),
        )

        uplift_expr = "sum(failure_probability - advised_failure_probability)"
        changes = (
            advice.filter("advised_payment_system_id <> payment_system_id")
            .groupBy("account_id", "payment_system_id", "advised_payment_system_id")
            .agg(
                *aliased_columns(
                    payments="count(*)", expected_additional_successes=uplift_expr
                )
            )
        )
        release.write("advised_changes", changes)
        release.notes["failure_quality"] = evaluate(
            advice, "failed", "failure_probability"
        )
    return advice.drop("account_id")


def _find_alternative_providers(providers: DataFrame, effects: DataFrame) -> DataFrame:
    """Pair each provider with every active, same-type alternative that has a `provider_effect`."""
    eligible = providers.filter("is_active").join(effects, "payment_system_id")
    alternatives = eligible.selectExpr(
        "provider_type", "payment_system_id AS rival", "provider_effect"
    )
    pairs = providers.join(alternatives, "provider_type").filter(
        "rival <> payment_system_id"
    )
    return pairs.select("payment_system_id", "rival", "provider_effect")


def _filter_enabled_alternatives(
    candidates: DataFrame, account_providers: DataFrame
) -> DataFrame:
    """Keep candidates whose alternative provider (`rival`) was enabled at payment time.

    Effective periods are per account and provider, so the join uses that pair as a composite key.
    """
    composite_key = "named_struct('account', account_id, 'provider', {})".format
    periods = account_providers.select(
        *aliased_columns(
            account_id=composite_key("payment_system_id"),
            subscription_id="account_provider_id",
            valid_from="enabled_at",
            paid_till=f"coalesce(disabled_at, {timestamp_literal(datetime.max)} + INTERVAL 1 DAY)",
            is_enabled="true",
        )
    )
    events = with_columns(candidates, account_id=composite_key("rival"))
    events = events.select("payment_id", "account_id", "created_at", "chance", "rival")
    return join_effective_period(events, periods).filter("is_enabled")


def _fit_and_score(
    release: Draft, source: Source, cutoff: datetime
) -> tuple[LogisticModel, DataFrame]:
    """Fit and publish the model, and return it with the holdout set's features and scores."""
    spark = release.spark
    payments, profiles = read_tables(spark, source, "payments", "account_risk_profiles")
    completed = payments.filter(
        "NOT is_deleted AND status IN ('succeeded', 'refunded', 'failed')"
    )
    features_df = with_columns(
        lookup_join(
            completed,
            profiles.select("account_id", "risk_score"),
            ["account_id"],
            "left",
        ),
        failed="status = 'failed'",
        **_FEATURES,
    )
    is_before_cutoff = f"created_at < {timestamp_literal(cutoff)}"
    weighted_examples = (
        features_df.filter(is_before_cutoff)
        .groupBy("payment_system_id", *_FEATURES, *aliased_columns(label="INT(failed)"))
        .agg(*aliased_columns(weight="count(*)"))
    )

    train_df = materialize(weighted_examples, "examples")
    effects = release.write(
        "provider_failure_effects", _compute_provider_effects(train_df)
    )
    model = LogisticModel.fit(
        train_df.join(effects, "payment_system_id"), [*_FEATURES, "provider_effect"]
    )
    release.write("failure_model", model.to_table(spark))
    holdout = features_df.filter(f"NOT ({is_before_cutoff})").join(
        effects, "payment_system_id", "left"
    )
    holdout = holdout.fillna(0, ["provider_effect"])
    return model, with_columns(holdout, failure_probability=model.probability)


def _compute_provider_effects(train_df: DataFrame) -> DataFrame:
    """Compute each provider's smoothed log ratio of failures to those expected at the overall rate."""
    provider_totals = train_df.groupBy("payment_system_id").agg(
        *aliased_columns(attempts="sum(weight)", failures="sum(weight * label)")
    )
    expected = "attempts * (sum(failures) OVER () / sum(attempts) OVER ())"
    effect_expr = (
        f"ln((failures + {_PRIOR_FAILURES}) / ({expected} + {_PRIOR_FAILURES}))"
    )
    return provider_totals.selectExpr(
        "payment_system_id", f"{effect_expr} AS provider_effect"
    )
