"""Logistic regression helpers shared by the classifiers: fit, persist, score and evaluate."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import aliased_columns
from tollbook.sources.tables import create_literal_table

_INTERCEPT = "(intercept)"
_SCORE_BINS = 10_000

# L2 regularization strength. It is divided by the example count, so it weakens with more data.
_PRIOR_STRENGTH = 5


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "LogisticModel":
        """Fit a model to rows with a `label` of 0 or 1 and a sample `weight`.

        If either class is missing, return an intercept-only model at the smoothed base rate.
        """
        class_totals = dict(train_df.groupBy("label").sum("weight").collect())
        negatives = class_totals.get(0, 0)
        positives = class_totals.get(1, 0)
        if not (negatives and positives):
            return cls(log((positives + 0.5) / (negatives + 0.5)), {})
        regression = LogisticRegression(
            weightCol="weight", regParam=_PRIOR_STRENGTH / (negatives + positives)
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        model = regression.fit(assembler.transform(train_df))
        weights = model.coefficients.toArray().tolist()
        return cls(model.intercept, dict(zip(features, weights, strict=True)))

    @classmethod
    def from_table(cls, table: DataFrame) -> "LogisticModel":
        """Load a model from a table produced by `to_table`."""
        weights = dict(table.select("feature", "weight").collect())
        return cls(weights.pop(_INTERCEPT), weights)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per feature weight, plus one for the intercept."""
        rows = [(_INTERCEPT, self.intercept), *self.weights.items()]
        return create_literal_table(
            spark, {"feature": "STRING", "weight": "DOUBLE"}, rows
        )

    @property
    def probability(self) -> str:
        """SQL expression for the predicted probability, so that scoring is a plain projection."""
        terms = "".join(
            f" + {weight!r}D * {name}" for name, weight in self.weights.items()
        )
        return f"1 / (1 + exp(-({self.intercept!r}D{terms})))"


def evaluate(
    scored: DataFrame, label_col: str, probability_col: str
) -> dict[str, float | None]:
    """Compute the ROC AUC and the predicted and observed positive rates.

    Probabilities are binned at a width of 0.0001 to avoid a global sort and bound the rows collected.
    """
    histogram = scored.groupBy(
        *aliased_columns(step=f"floor({probability_col} * {_SCORE_BINS})")
    ).agg(
        *aliased_columns(
            rows="count(*)",
            positives=f"count_if({label_col})",
            expected=f"sum({probability_col})",
        )
    )
    negatives = positives = expected = concordant_pairs = 0
    for score_bin in sorted(histogram.collect()):
        bin_negatives = score_bin.rows - score_bin.positives
        concordant_pairs += score_bin.positives * (negatives + bin_negatives / 2)
        negatives += bin_negatives
        positives += score_bin.positives
        expected += score_bin.expected
    row_count = negatives + positives
    pair_count = negatives * positives
    return {
        "rows": row_count,
        "area_under_roc": concordant_pairs / pair_count if pair_count else None,
        "observed_share": positives / row_count if row_count else None,
        "predicted_share": expected / row_count if row_count else None,
    }
