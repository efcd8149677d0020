"""Predict merchant churn from the decline in payment activity before an account closes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import clamp, with_columns, aliased_columns
from tollbook.functions.dates import date_literal, month_start, months_apart
from tollbook.plans.learning.logistic import LogisticModel, evaluate
from tollbook.sources.releases import publishing
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import Source, read_tables

HORIZON_MONTHS = 6

_LOOKBACK_MONTHS = [1, 2, 3, 6, 12]


def _activity_ratio_expr(months: int) -> str:
    """Build SQL for the log ratio of recent payments to those expected at the 12-month rate."""
    expected = f"payments_12 * least({months}, age) / least(12, age)"
    return f"ln((payments_{months} + 0.5) / ({expected} + 0.5))"


_FEATURES = {
    **{
        f"pace_{months}": _activity_ratio_expr(months)
        for months in _LOOKBACK_MONTHS[:-1]
    },
    "traffic": "log1p(payments_12)",
    "idle": "IF(payments_3 = 0, 1, 0)",
    "tenure": "log1p(age)",
    "small": "IF(company_size = 'small', 1, 0)",
    "large": "IF(company_size = 'large', 1, 0)",
    "risk": f"10 * {clamp('IF(assessed_at < as_of, risk_score, 0)', 0, 0.5)}",
}


def churn_prediction(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: date = date(2026, 1, 1),
) -> DataFrame:
    """Predict each open merchant's probability of churning within six months of the cutoff.

    The cutoff is the first day of a month. Predictions use only data known before it; `churned`
    holds the actual outcome. Publishes `churn_scores` and `churn_model`, and records metrics
    against those outcomes as `churn_quality` in the release notes.
    """
    tables = read_tables(spark, source, "accounts", "payments", "account_risk_profiles")
    cutoff_expr = month_start(date_literal(cutoff))
    with publishing(spark, output) as release:
        snapshots = materialize(
            _build_account_snapshots(*tables, cutoff_expr), "snapshots"
        )
        train_df = with_columns(
            snapshots.filter(f"as_of < {cutoff_expr}"), label="INT(churned)", weight="1"
        )
        model = LogisticModel.fit(train_df, list(_FEATURES))
        release.write("churn_model", model.to_table(spark))

        scores = snapshots.filter(f"as_of = {cutoff_expr}").selectExpr(
            "account_id", "churned", f"{model.probability} AS churn_probability"
        )
        scores = release.write("churn_scores", scores)
        release.notes["churn_quality"] = evaluate(
            scores, "churned", "churn_probability"
        )
    return scores


def _build_account_snapshots(
    accounts: DataFrame, payments: DataFrame, profiles: DataFrame, cutoff_expr: str
) -> DataFrame:
    """Build point-in-time features and churn labels for the accounts open at each snapshot date.

    Snapshot dates step back from the cutoff by the prediction horizon, over the full history. All
    snapshots before the cutoff therefore have known labels, and their label windows leave no gaps.
    """
    lookback_steps = max(_LOOKBACK_MONTHS) // HORIZON_MONTHS
    last_step = f"(months_ago - 1) DIV {HORIZON_MONTHS}"
    snapshot_steps = f"sequence({last_step} - {lookback_steps - 1}, {last_step})"
    count_aggs = {
        f"payments_{months}": f"sum(IF(months_ago <= step * {HORIZON_MONTHS} + {months}, count, 0))"
        for months in _LOOKBACK_MONTHS
    }
    activity = (
        payments.filter(f"NOT is_deleted AND created_at < {cutoff_expr}")
        .groupBy(
            "account_id",
            *aliased_columns(months_ago=months_apart("created_at", cutoff_expr)),
        )
        .count()
        .selectExpr("*", f"explode({snapshot_steps}) AS step")
        .groupBy("account_id", "step")
        .agg(*aliased_columns(**count_aggs))
    )
    lifetime_steps = (
        f"sequence(0, {months_apart('created_at', cutoff_expr)} DIV {HORIZON_MONTHS})"
    )
    snapshots = (
        accounts.filter(f"created_at < {cutoff_expr}")
        .join(profiles, "account_id", "left")
        .selectExpr("*", f"explode({lifetime_steps}) AS step")
        .join(activity, ["account_id", "step"], "left")
        .fillna(0, list(count_aggs))
        .selectExpr(
            "*", f"add_months({cutoff_expr}, INT(-step * {HORIZON_MONTHS})) AS as_of"
        )
        .filter("created_at < as_of AND (closed_at IS NULL OR closed_at >= as_of)")
        .selectExpr("*", "datediff(as_of, CAST(created_at AS DATE)) / 30.4D AS age")
    )
    return snapshots.selectExpr(
        "account_id",
        "as_of",
        f"(closed_at < add_months(as_of, {HORIZON_MONTHS})) IS TRUE AS churned",
        *(f"CAST({expr} AS DOUBLE) AS {name}" for name, expr in _FEATURES.items()),
    )
