"""Fit the risk scorecard's weights to analyst-assigned risk scores."""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from tollbook.errors import DataError
from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.sources.releases import publishing
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import Source, create_literal_table, read_tables

_FACTORS = ["business_segment", "company_size"]
_INTERCEPT = "constant"


def fit_risk_scorecard(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    max_terms: int = 100_000,
) -> DataFrame:
    """Fit a linear regression of assessed risk scores on business segment and company size.

    Returns the observed and fitted mean per (segment, size) group and publishes `scorecard_weights`.
    Least squares on accounts equals weighted least squares on the group means, so accounts are
    read once. The alphabetically first segment and size are the baseline, with a weight of 0.
    The weights must fit on one machine, so more than `max_terms` categories raises `DataError`.
    """
    accounts, profiles = read_tables(spark, source, "accounts", "account_risk_profiles")
    group_means = (
        accounts.dropna(subset=_FACTORS)
        .join(profiles, "account_id")
        .groupBy(*_FACTORS)
        .agg(
            *aliased_columns(
                accounts="count(*)", mean_score="DOUBLE(sum(risk_score)) / count(*)"
            )
        )
    )
    terms = ", ".join(f"'{factor}=' || {factor}" for factor in _FACTORS)
    weights, predictions = _fit(
        materialize(with_columns(group_means, terms=f"array({terms})"), "pairs"),
        max_terms,
    )
    with publishing(spark, output) as release:
        schema = {"term": "STRING", "weight": "DOUBLE"}
        release.write(
            "scorecard_weights", create_literal_table(spark, schema, weights.items())
        )
    return predictions.select(*group_means.columns, "fitted_score")


def _fit(group_means: DataFrame, max_terms: int) -> tuple[dict[str, float], DataFrame]:
    vocabulary = group_means.selectExpr(
        "posexplode(terms) AS (factor, term)"
    ).distinct()
    categories = vocabulary.take(max_terms + 1)
    if len(categories) > max_terms:
        raise DataError(
            f"the accounts have over {max_terms} different segments and sizes"
        )
    if not categories:
        return {}, with_columns(group_means, fitted_score="mean_score")
    terms = sorted(term for _, term in categories)
    baselines = set(dict(sorted(categories, reverse=True)).values())
    # A single group has only baseline terms. The regression needs a feature, so use an all-zero one.
    feature_terms = [term for term in terms if term not in baselines] or [_INTERCEPT]

    one_hot = CountVectorizerModel.from_vocabulary(
        feature_terms, "terms", "features"
    ).transform(group_means)
    model = LinearRegression(
        labelCol="mean_score",
        weightCol="accounts",
        predictionCol="fitted_score",
        tol=1e-15,
        maxIter=1000,
    ).fit(one_hot)
    weights = dict.fromkeys(terms, 0.0) | dict(
        zip(feature_terms, model.coefficients.tolist())
    )
    return weights | {_INTERCEPT: model.intercept}, model.transform(one_hot)
