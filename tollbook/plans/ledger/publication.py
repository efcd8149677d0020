"""Validate and publish the ledger, quarantining rows that violate a constraint."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import (
    all_matching_labels,
    with_columns,
    aliased_columns,
    union_all,
)
from tollbook.functions.money import sum_or_zero
from tollbook.model.rules import IS_VALID_PAYMENT, breaks, value_rules
from tollbook.model.schemas import MODEL_SCHEMAS
from tollbook.operators.measures import with_payment_month
from tollbook.operators.skew import lookup_join
from tollbook.sources.releases import publishing
from tollbook.sources.tables import Source, conform_to_schema, read_tables

QUARANTINE_TABLE = "quarantined_payments"


def with_rule_violations(
    payments: DataFrame, accounts: DataFrame, providers: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Add a `broken_rules` column listing the constraints that each payment violates."""

    def build_key_lookup(parent: DataFrame, key: str) -> DataFrame:
        return parent.selectExpr(key, f"true AS known_{key}")

    joined = (
        lookup_join(
            payments, build_key_lookup(accounts, "account_id"), ["account_id"], "left"
        )
        .join(
            build_key_lookup(providers, "payment_system_id"),
            "payment_system_id",
            "left",
        )
        .join(build_key_lookup(tariffs, "tariff_id"), "tariff_id", "left")
    )
    violations = {
        "unknown_account": "known_account_id IS NULL",
        "unknown_provider": "known_payment_system_id IS NULL",
        "unknown_tariff": "known_tariff_id IS NULL",
    } | {name: breaks(rule) for name, rule in value_rules("payments").items()}
    return joined.selectExpr(
        *payments.columns, f"{all_matching_labels(violations)} AS broken_rules"
    )


def publish_checked_ledger(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the ledger in its declared schema, partitioned by month, and return monthly totals.

    Invalid rows are written to `quarantined_payments` along with the rules they violate.
    """
    payments, *dimensions = read_tables(
        spark, source, "payments", "accounts", "payment_systems", "tariffs"
    )
    validated = with_payment_month(
        with_rule_violations(conform_to_schema(payments, "payments"), *dimensions)
    )
    columns = [*MODEL_SCHEMAS["payments"], "payment_month"]
    with publishing(spark, output) as release:
        release.write_routed(
            validated.hint("rebalance", "payment_month"),
            f"IF(size(broken_rules) = 0, 'payments', '{QUARANTINE_TABLE}')",
            {"payments": columns, QUARANTINE_TABLE: [*columns, "broken_rules"]},
            by="payment_month",
        )

    valid_filter = f"FILTER (WHERE is_published AND {IS_VALID_PAYMENT})"
    return (
        union_all(
            [
                with_columns(release["payments"], is_published="true"),
                release[QUARANTINE_TABLE],
            ]
        )
        .groupBy("payment_month")
        .agg(
            *aliased_columns(
                published_rows="count(is_published)",
                quarantined_rows="count_if(is_published IS NULL)",
                gross_payment_volume=sum_or_zero(f"sum(amount) {valid_filter}"),
                platform_transaction_revenue=sum_or_zero(
                    f"sum(platform_fee_amount) {valid_filter}"
                ),
            )
        )
    )
