"""Risk scorecard that determines each merchant's surcharge."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import (
    case_by_key,
    clamp,
    with_columns,
    first_matching_label,
)
from tollbook.operators.numbering import with_row_numbers
from tollbook.sources.releases import publishing
from tollbook.sources.tables import Source, conform_to_schema, read_table

# The risk score is the sum of the segment weight, the size weight and the analyst's adjustment.
SEGMENT_WEIGHTS = {
    "saas": "0.05",
    "education": "0.08",
    "services": "0.10",
    "retail": "0.12",
    "other": "0.14",
    "ecommerce": "0.16",
    "entertainment": "0.19",
    "travel": "0.27",
}
SIZE_WEIGHTS = {"small": "0.05", "medium": "0.00", "large": "-0.03"}
SCORE_RANGE = ("0.01", "0.55")

# Values derived from the score: risk level, surcharge and expected loss rates.
RISK_LEVELS = {
    "low": "risk_score < 0.13",
    "medium": "risk_score < 0.25",
    "high": "true",
}
SURCHARGES = {"low": "0.0000", "medium": "0.0015", "high": "0.0040"}
CHARGEBACK_RATE = clamp("risk_score * 0.055", "0.0001", "0.04")
REFUND_RATE = clamp("risk_score * 0.16", "0.001", "0.12")

_SEGMENT_WEIGHT = case_by_key("business_segment", SEGMENT_WEIGHTS)
_SIZE_WEIGHT = case_by_key("company_size", SIZE_WEIGHTS)
_UNSCORED_REASON = first_matching_label(
    {
        "unknown_segment": f"{_SEGMENT_WEIGHT} IS NULL",
        "unknown_size": f"{_SIZE_WEIGHT} IS NULL",
    }
)


def apply_scorecard(accounts: DataFrame) -> DataFrame:
    """Build a risk profile for every account whose segment and size are on the scorecard."""
    score_expr = f"{_SEGMENT_WEIGHT} + {_SIZE_WEIGHT} + coalesce(risk_adjustment, 0)"
    scores = accounts.filter(f"{_UNSCORED_REASON} IS NULL").selectExpr(
        "account_id",
        f"{clamp(score_expr, *SCORE_RANGE)} AS risk_score",
        "created_at AS assessed_at",
    )
    profiles = with_columns(
        with_row_numbers(scores, ["account_id"], "risk_profile_id"),
        risk_level=first_matching_label(RISK_LEVELS),
        risk_surcharge_rate=case_by_key(first_matching_label(RISK_LEVELS), SURCHARGES),
        chargeback_rate=CHARGEBACK_RATE,
        refund_rate=REFUND_RATE,
    )
    return conform_to_schema(profiles, "account_risk_profiles")


def score_risk_profiles(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Score every merchant, and publish its risk level, expected loss rates and surcharge.

    Accounts that the scorecard does not cover are written to `unscored_accounts`.
    """
    accounts = read_table(spark, source, "accounts")
    unscored = with_columns(accounts, reason=_UNSCORED_REASON).filter(
        "reason IS NOT NULL"
    )
    with publishing(spark, output) as release:
        release.write("unscored_accounts", unscored)
        return release.write("account_risk_profiles", apply_scorecard(accounts))
