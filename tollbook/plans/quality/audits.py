"""Routine completeness and sanity checks for the dataset."""

from collections.abc import Collection, Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from tollbook.errors import DataError
from tollbook.functions.columns import aliased_columns, union_all
from tollbook.model.rules import breaks, value_rules
from tollbook.model.schemas import MODEL_SCHEMAS
from tollbook.operators.counting import (
    unpivot_counts,
    count_conditions,
    count_orphans,
    find_duplicate_keys,
)
from tollbook.plans.reports.summaries import get_payment_groups
from tollbook.sources.tables import (
    Source,
    create_literal_table,
    read_model,
    read_table,
    read_tables,
)

_ACCOUNT_NULL_CHECKS = {
    "null_email": "email IS NULL",
    "null_region": "region IS NULL",
    "null_segment": "business_segment IS NULL",
    "null_company_size": "company_size IS NULL",
}
_PAYMENT_CHECKS = {
    "negative_amounts": "amount < 0",
    "negative_commissions": "client_fee_amount < 0",
    "commission_above_amount": "client_fee_amount > amount",
    "null_account_id": "account_id IS NULL",
}
_DATE_CHECKS = {
    "invalid_subscription_dates": breaks(
        value_rules("subscriptions")["dates_in_order"]
    ),
}

# Invariants that must hold before export, expressed as predicates that match violating rows.
_INVARIANTS = {
    "payments": {
        "no_null_in_payments": " OR ".join(
            f"{name} IS NULL" for name in MODEL_SCHEMAS["payments"]
        ),
        "rate_covers_cost": "client_fee_rate < provider_cost_rate",
        "platform_fee_not_negative": "platform_fee_amount < 0",
    },
    "subscriptions": {"periods_positive": "paid_till <= valid_from"},
}


class Expectations:
    """Data quality expectations for a dataset. Counts can be collected in any pass and evaluated later.

    Every account needs a risk profile, every tariff needs a condition for every provider, and no table
    may be empty; `expected_rows` overrides these with exact counts per table. Violations of the
    invariants and the per-table `extra_checks` must not exceed the `tolerated` counts (zero by default).
    """

    def __init__(
        self,
        tables: Collection[str],
        expected_rows: Mapping[str, int] = MappingProxyType({}),
        extra_checks: Mapping[str, dict[str, str]] = MappingProxyType({}),
        tolerated: Mapping[str, int] = MappingProxyType({}),
    ):
        self._faults = {
            table: _INVARIANTS.get(table, {}) | extra_checks.get(table, {})
            for table in tables
        }
        self._allowed = {
            check: 0 for checks in self._faults.values() for check in checks
        }
        if unknown := ", ".join(sorted(set(expected_rows) - set(tables))):
            raise ValueError(f"row counts expected for unknown tables: {unknown}")
        if unknown := ", ".join(sorted(set(tolerated) - set(self._allowed))):
            raise ValueError(f"offenders tolerated for unknown checks: {unknown}")
        self._allowed |= tolerated
        self._exact = {
            f"rows_{table}": row_count for table, row_count in expected_rows.items()
        }

    def conditions(self, table: str) -> dict[str, str]:
        """Return the row predicates to count for a table, keyed by expectation name."""
        return {f"rows_{table}": "true"} | self._faults[table]

    def judge(
        self, spark: SparkSession, observed_counts: Mapping[str, int], strict: bool
    ) -> tuple[DataFrame, bool]:
        """Return each expectation's result and whether all passed. If `strict`, raise `DataError` on failure."""
        tariff_provider_pairs = (
            observed_counts["rows_tariffs"] * observed_counts["rows_payment_systems"]
        )
        expected_counts = {
            "rows_account_risk_profiles": observed_counts["rows_accounts"],
            "rows_tariff_payment_conditions": tariff_provider_pairs,
        } | self._exact

        def meets_expectation(name: str, count: int) -> bool:
            if name in self._allowed:
                return count <= self._allowed[name]
            return (
                count == expected_counts[name] if name in expected_counts else count > 0
            )

        results = [
            (name, count, meets_expectation(name, count))
            for name, count in observed_counts.items()
        ]
        failures = [
            f"{name} ({count})" for name, count, passed in results if not passed
        ]
        if strict and failures:
            raise DataError(f"expectations failed: {', '.join(failures)}")
        schema = {"expectation": "STRING", "observed": "BIGINT", "passed": "BOOLEAN"}
        return create_literal_table(spark, schema, results), not failures


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in every stored table to confirm that a load is complete."""

    def count_rows(table: str, df: DataFrame) -> DataFrame:
        count_expr = "count(*)"
        if table == "payments":
            df = get_payment_groups(source, df)
            count_expr = "coalesce(sum(payment_count), 0)"
        return df.selectExpr(f"'{table}' AS table_name", f"{count_expr} AS row_count")

    return union_all(
        count_rows(table, df) for table, df in read_model(spark, source).items()
    ).orderBy("table_name")


def duplicate_emails(spark: SparkSession, source: Source) -> DataFrame:
    """Find emails shared by multiple accounts, using exact matching."""
    duplicates = find_duplicate_keys(read_table(spark, source, "accounts"), ["email"])
    return duplicates.withColumnRenamed("count", "duplicate_count")


def account_null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls in each descriptive account column."""
    return count_conditions(read_table(spark, source, "accounts"), _ACCOUNT_NULL_CHECKS)


def payment_sanity(spark: SparkSession, source: Source) -> DataFrame:
    """Count payments of any status with an invalid amount or fee, or a null account ID."""
    return count_conditions(read_table(spark, source, "payments"), _PAYMENT_CHECKS)


def payments_without_account(spark: SparkSession, source: Source) -> DataFrame:
    """Count payments with a null or unknown account ID."""
    payments, accounts = read_tables(spark, source, "payments", "accounts")
    return count_orphans(payments, accounts, "account_id", "payments_without_account")


def subscriptions_without_account(spark: SparkSession, source: Source) -> DataFrame:
    """Count subscriptions that reference an unknown account."""
    subscriptions, accounts = read_tables(spark, source, "subscriptions", "accounts")
    return count_orphans(
        subscriptions, accounts, "account_id", "subscriptions_without_account"
    )


def subscriptions_without_tariff(spark: SparkSession, source: Source) -> DataFrame:
    """Count subscriptions that reference an unknown tariff."""
    subscriptions, tariffs = read_tables(spark, source, "subscriptions", "tariffs")
    return count_orphans(
        subscriptions, tariffs, "tariff_id", "subscriptions_without_tariff"
    )


def invalid_subscription_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Count subscriptions that were purchased after they started, or do not end after they start."""
    return count_conditions(read_table(spark, source, "subscriptions"), _DATE_CHECKS)


def data_quality_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return violation counts for the null, payment sanity, orphan and date checks in one report.

    Each table is read once. Counts are aggregated by account ID, which also identifies orphaned rows.
    """
    accounts, payments, subscriptions, tariffs = read_tables(
        spark, source, "accounts", "payments", "subscriptions", "tariffs"
    )
    tariffs = tariffs.selectExpr("tariff_id", "true AS has_tariff").distinct()
    # Flag every payment and subscription as an orphan; the flags only count if no account matches.
    orphan_checks = ["payments_without_account", "subscriptions_without_account"]
    tariff_checks = {"subscriptions_without_tariff": "has_tariff IS NULL"}
    subscriptions = subscriptions.join(tariffs, "tariff_id", "left")
    table_checks = [
        (accounts, {"accounts": "true"} | _ACCOUNT_NULL_CHECKS),
        (payments, _PAYMENT_CHECKS | {"payments_without_account": "true"}),
        (
            subscriptions,
            {"subscriptions_without_account": "true"} | tariff_checks | _DATE_CHECKS,
        ),
    ]
    flags = union_all(
        df.select("account_id", *aliased_columns(**checks))
        for df, checks in table_checks
    )
    check_names = flags.drop("account_id", "accounts").columns
    counts_by_account = flags.groupBy("account_id").agg(
        *aliased_columns(
            **{name: f"count_if({name})" for name in ["accounts", *check_names]}
        )
    )
    count_exprs = {
        name: f"IF(accounts = 0, {name}, 0)" if name in orphan_checks else name
        for name in check_names
    }
    totals = aliased_columns(
        **{name: f"coalesce(sum({expr}), 0)" for name, expr in count_exprs.items()}
    )
    return unpivot_counts(counts_by_account.agg(*totals), "check_name", "violations")


def dataset_expectations(
    spark: SparkSession,
    source: Source,
    *,
    expected_rows: Mapping[str, int] = MappingProxyType({}),
    strict: bool = False,
) -> DataFrame:
    """Validate row counts and invariants before export, returning a pass/fail result for each.

    Every account needs a risk profile, every tariff needs a condition for every provider, and no table
    may be empty. `expected_rows` overrides these with exact counts per table. With `strict`, a failed
    expectation raises `DataError`.
    """
    tables = read_model(spark, source)
    expectations = Expectations(tables, expected_rows)
    count_dfs = (
        count_conditions(tables[table], expectations.conditions(table))
        for table in tables
    )
    observed_counts = dict(
        union_all(
            unpivot_counts(df, "expectation", "observed") for df in count_dfs
        ).collect()
    )
    results, _ = expectations.judge(spark, observed_counts, strict)
    return results
