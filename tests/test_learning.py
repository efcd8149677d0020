"""Test approximations against exact results and models against holdout outcomes."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.support.results import rows_of, run_sql
from tests.support.tables import read_rows
from tollbook.catalog import JOBS_BY_CATEGORY
from tollbook.errors import DataError
from tollbook.functions.columns import with_columns
from tollbook.plans.learning.churn import churn_prediction
from tollbook.plans.learning.clusters import merchant_behaviour_clusters
from tollbook.plans.learning.failures import (
    payment_failure_model,
    success_routing_advice,
)
from tollbook.plans.learning.forecast import month_end_volume_forecast
from tollbook.plans.learning.logistic import LogisticModel
from tollbook.plans.learning.scorecard import fit_risk_scorecard
from tollbook.plans.learning.sketches import (
    approx_active_accounts,
    approx_amount_quantiles,
)
from tollbook.sources.releases import Release
from tollbook.sources.tables import create_literal_table, read_model


@pytest.fixture(scope="module")
def large_sample(sample_root):
    return str(sample_root / "sf0.1")


def read_valid_payments(data_dir: str) -> list[dict]:
    columns, rows = run_sql(
        data_dir,
        """SELECT account_id, payment_system_id, created_at, amount
           FROM payments WHERE status = 'succeeded' AND NOT is_deleted""",
    )
    return [dict(zip(columns, row, strict=True)) for row in rows]


def area_under_roc(scores: list[tuple[bool, float]]) -> float:
    positives = np.array([score for label, score in scores if label])[:, None]
    negatives = np.array([score for label, score in scores if not label])
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


@pytest.mark.parametrize(
    "job", JOBS_BY_CATEGORY["Estimates and models"], ids=lambda job: job.__name__
)
def test_empty_input_returns_empty_result(spark, empty, job):
    assert job(spark, empty).isEmpty()


@pytest.mark.parametrize("job", [churn_prediction, payment_failure_model])
def test_edge_case_rows_get_valid_probabilities(spark, awkward, job):
    probabilities = [row[-1] for row in job(spark, awkward).collect()]
    assert probabilities and all(0 <= probability <= 1 for probability in probabilities)


def test_approx_active_accounts_are_within_five_percent(spark, large_sample):
    daily_accounts = defaultdict(list)
    for row in read_valid_payments(large_sample):
        if row["account_id"] is not None:
            daily_accounts[row["payment_system_id"], row["created_at"].date()].append(
                row["account_id"]
            )

    estimates = rows_of(approx_active_accounts(spark, large_sample))
    assert [row[:2] for row in estimates] == sorted(daily_accounts)
    for provider, day, payment_count, account_count in estimates:
        window = [
            a
            for lag in range(30)
            for a in daily_accounts.get((provider, day - timedelta(lag)), [])
        ]
        assert payment_count == len(window)
        assert account_count == pytest.approx(len(set(window)), rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, large_sample):
    monthly_amounts = defaultdict(list)
    for row in read_valid_payments(large_sample):
        month = row["created_at"].date().replace(day=1)
        monthly_amounts[row["payment_system_id"], month].append(row["amount"])

    estimates = rows_of(approx_amount_quantiles(spark, large_sample))
    assert [row[:2] for row in estimates] == sorted(monthly_amounts)
    for provider, month, count, *quantiles in estimates:
        amounts = sorted(monthly_amounts[provider, month])
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for level, estimate in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            assert bisect_left(amounts, estimate) <= (level + 0.005) * count + 1
            assert bisect_right(amounts, estimate) >= (level - 0.005) * count - 1


@pytest.mark.parametrize("data", ["sample", "large_sample"])
def test_forecast_outperforms_previous_month_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    volumes = defaultdict(int)
    for row in read_valid_payments(data_dir):
        volumes[
            row["payment_system_id"], row["created_at"].date().replace(day=1)
        ] += row["amount"]

    error = naive_error = 0
    forecasts = month_end_volume_forecast(spark, data_dir).collect()
    for provider, month, _, actual, forecast, _ in forecasts:
        assert actual == volumes[provider, month]
        error += abs(forecast - actual)
        naive_error += abs(
            volumes[provider, (month - timedelta(1)).replace(day=1)] - actual
        )
    assert error < naive_error


def test_forecast_ignores_payments_after_mid_month(spark, sample):
    tables = read_model(spark, sample)
    truncated_tables = tables | {
        "payments": tables["payments"].filter("created_at < '2025-06-16'")
    }
    full_rows, truncated_rows = (
        rows_of(month_end_volume_forecast(spark, source).drop("actual_volume"))
        for source in (tables, truncated_tables)
    )
    assert len(full_rows) == len(truncated_rows)
    assert [row for row in full_rows if row[1] <= date(2025, 6, 1)] == [
        row for row in truncated_rows if row[1] <= date(2025, 6, 1)
    ]


def test_churn_model_meets_auc_threshold_and_is_saved(spark, large_sample, output):
    scores = rows_of(
        churn_prediction(spark, large_sample, output), "churned", "churn_probability"
    )
    assert area_under_roc(scores) >= 0.75

    release = Release(spark, output)
    reported_auc = release.notes["churn_quality"]["area_under_roc"]
    assert reported_auc == pytest.approx(area_under_roc(scores), abs=0.002)
    assert LogisticModel.from_table(release["churn_model"]).weights


def test_account_closure_years_before_cutoff_affects_fit(spark, book):
    def predict_churn(closed_at: str | None) -> float:
        accounts = [
            {"created_at": "2021-06-01", "closed_at": day} for day in (None, closed_at)
        ]
        return rows_of(churn_prediction(spark, book(accounts=accounts)))[0][-1]

    assert predict_churn("2022-03-01") != pytest.approx(predict_churn("2021-06-02"))


def test_churn_scores_ignore_data_after_cutoff(spark, sample):
    tables = read_model(spark, sample)
    scores = rows_of(churn_prediction(spark, tables))
    assert area_under_roc([row[1:] for row in scores]) >= 0.6

    future_payments_df = with_columns(
        tables["payments"], created_at="TIMESTAMP_NTZ '2026-01-01 00:00:00'"
    )
    modified_tables = tables | {
        "accounts": with_columns(
            tables["accounts"],
            closed_at="IF(closed_at < '2026-01-01', closed_at, NULL)",
            account_status="'unknown'",
        ),
        "payments": tables["payments"].union(future_payments_df),
    }
    modified_scores = rows_of(churn_prediction(spark, modified_tables))
    assert [row[0] for row in modified_scores] == [row[0] for row in scores]
    assert [row[2] for row in modified_scores] == pytest.approx(
        [row[2] for row in scores], abs=1e-9
    )


def test_failure_model_predicts_without_holdout_label_leakage(spark, sample, output):
    tables = read_model(spark, sample)
    scores = rows_of(payment_failure_model(spark, tables, output))
    metrics = Release(spark, output).notes["failure_quality"]
    assert area_under_roc([row[2:] for row in scores]) >= 0.62
    assert metrics["observed_share"] == pytest.approx(
        np.mean([row[2] for row in scores])
    )
    assert np.mean([row[3] for row in scores]) == pytest.approx(
        metrics["observed_share"], rel=0.3
    )

    failed_status_expr = (
        "IF(created_at >= '2025-07-01' AND status = 'succeeded', 'failed', status)"
    )
    modified_tables = tables | {
        "payments": with_columns(tables["payments"], status=failed_status_expr)
    }
    modified_scores = rows_of(payment_failure_model(spark, modified_tables))
    assert [row[3] for row in modified_scores] == pytest.approx(
        [row[3] for row in scores], abs=1e-9
    )


def test_logistic_fit_is_stable_with_large_sample_weights(spark):
    probabilities = {size: 1 / (1 + np.exp(3 - 0.5 * size)) for size in range(5)}
    examples = [
        (size, label, round(1e10 * (probability if label else 1 - probability)))
        for size, probability in probabilities.items()
        for label in (0, 1)
    ]
    train_df = create_literal_table(
        spark, {"size": "INT", "label": "INT", "weight": "BIGINT"}, examples
    )
    model = LogisticModel.fit(train_df, ["size"])
    assert (model.intercept, model.weights["size"]) == pytest.approx(
        (-3, 0.5), abs=0.001
    )


@pytest.mark.parametrize(
    "pairs",
    [
        None,
        [("a", "x"), ("a", "x")],
        [("a", "x"), ("a", "y"), ("", "x"), ("", "y"), ("", "y"), ("apart", "alone")],
    ],
    ids=["sample", "one pair", "weights not unique"],
)
def test_scorecard_matches_least_squares_fit(spark, sample, book, output, pairs):
    source = sample
    if pairs:
        source = book(
            accounts=[{"business_segment": a, "company_size": b} for a, b in pairs],
            account_risk_profiles=[
                {"account_id": n, "risk_score": f"0.{n**3}"} for n in range(1, 7)
            ],
        )
    profiles = read_rows(source, "account_risk_profiles")
    scores = {row["account_id"]: row["risk_score"] for row in profiles}
    examples = [
        (row["business_segment"], row["company_size"], float(scores[row["account_id"]]))
        for row in read_rows(source, "accounts")
        if row["account_id"] in scores
        and None not in (row["business_segment"], row["company_size"])
    ]
    categories = sorted(
        {(factor, row[factor]) for row in examples for factor in (0, 1)}
    )
    design_matrix = np.array(
        [[row[factor] == value for factor, value in categories] for row in examples],
        float,
    )
    predictions = (
        design_matrix @ np.linalg.lstsq(design_matrix, [row[2] for row in examples])[0]
    )
    expected = {
        row[:2]: value for row, value in zip(examples, predictions, strict=True)
    }

    result = fit_risk_scorecard(spark, source, output).collect()
    fitted_scores = {row[:2]: row.fitted_score for row in result}
    assert fitted_scores == pytest.approx(expected, abs=1e-8)
    weights = dict(Release(spark, output)["scorecard_weights"].collect())
    for (segment, size), score in fitted_scores.items():
        terms = ["constant", f"business_segment={segment}", f"company_size={size}"]
        assert sum(weights[term] for term in terms) == pytest.approx(score)


def test_clusters_are_compact_and_deterministic(spark, sample):
    tables = read_model(spark, sample)
    merchants = rows_of(merchant_behaviour_clusters(spark, tables))
    repartitioned_tables = tables | {"payments": tables["payments"].repartition(5)}
    assert (
        rows_of(merchant_behaviour_clusters(spark, repartitioned_tables)) == merchants
    )

    _, counts, volumes, providers, labels = np.array(merchants, float).T
    points = np.column_stack([np.log(counts), np.log(volumes / counts), providers])
    points = (points - points.mean(0)) / points.std(0)
    assert set(labels) == {0, 1, 2, 3, 4}
    centroids = np.array([points[labels == label].mean(0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert np.choose(labels.astype(int), distances.T).sum() <= 0.3 * (points**2).sum()
    assert (distances.argmin(1) == labels).mean() >= 0.95


def test_single_merchant_forms_one_cluster(spark, book):
    source = book(payments=[{"amount": "2"}, {"amount": "3"}, {"payment_system_id": 2}])
    assert rows_of(merchant_behaviour_clusters(spark, source)) == [(1, 2, 5, 1, 0)]


@pytest.mark.parametrize(
    ("data", "session"), [("large_sample", "spark"), ("awkward", "strained_spark")]
)
def test_routing_recommends_eligible_provider_with_lowest_failure_risk(
    request, output, data, session
):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(data)
    recommendations = success_routing_advice(spark, data_dir, output).collect()
    _, candidates = run_sql(
        data_dir,
        """WITH decided AS (
               FROM payments WHERE NOT is_deleted AND status IN ('succeeded', 'refunded', 'failed')
           ), records AS (
               SELECT payment_system_id, avg((status = 'failed')::INT) AS share,
                      min(created_at) < '2025-07-01' AS is_known
               FROM decided GROUP BY ALL
           )
           SELECT p.payment_id, r.payment_system_id, r.share
           FROM decided p, records r
           WHERE p.created_at >= '2025-07-01'
             AND (r.payment_system_id = p.payment_system_id OR EXISTS (
               FROM account_providers e
               JOIN payment_systems rival USING (payment_system_id)
               JOIN payment_systems own USING (provider_type)
               WHERE own.payment_system_id = p.payment_system_id AND e.account_id = p.account_id
                 AND e.payment_system_id = r.payment_system_id AND rival.is_active AND r.is_known
                 AND enabled_at <= p.created_at AND (p.created_at < disabled_at) IS NOT FALSE))""",
    )
    failure_rates = defaultdict(dict)
    for payment_id, provider, failure_rate in candidates:
        failure_rates[payment_id][provider] = failure_rate
    assert sorted(row.payment_id for row in recommendations) == sorted(failure_rates)

    actual_gain = max_gain = predicted_gain = 0
    for (
        payment_id,
        current,
        _,
        current_prob,
        recommended,
        recommended_prob,
    ) in recommendations:
        assert (
            recommended_prob == current_prob
            if recommended == current
            else recommended_prob < current_prob
        )
        actual_gain += (
            failure_rates[payment_id][current] - failure_rates[payment_id][recommended]
        )
        max_gain += failure_rates[payment_id][current] - min(
            failure_rates[payment_id].values()
        )
        predicted_gain += current_prob - recommended_prob
    assert data == "awkward" or actual_gain >= 0.8 * max_gain > 0
    changes = Release(spark, output)["advised_changes"].collect()
    assert sum(row.expected_additional_successes for row in changes) == pytest.approx(
        predicted_gain
    )


def test_scorecard_raises_instead_of_truncating_when_max_terms_exceeded(spark, book):
    source = book(
        accounts=[{"business_segment": segment} for segment in "abc"],
        account_risk_profiles=[{"account_id": n} for n in (1, 2, 3)],
    )
    with pytest.raises(DataError, match="over 3 different"):
        fit_risk_scorecard(spark, source, max_terms=3)
    assert fit_risk_scorecard(spark, source, max_terms=4).count() == 3
