"""Count violations of the constraints declared on stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import aliased_columns, union_all
from tollbook.model.rules import (
    breaks,
    foreign_keys,
    keys,
    required_rules,
    row_rules,
    value_rules,
)
from tollbook.model.schemas import primary_key
from tollbook.operators.counting import (
    unpivot_counts,
    count_conditions,
    find_duplicate_keys,
)
from tollbook.sources.tables import Source, create_literal_table, read_model, read_table


def payment_check_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing account IDs and violations of each value rule in the payments table."""
    rules = {"account_id": required_rules("payments")["account_id"]} | value_rules(
        "payments"
    )
    violation_predicates = {name: breaks(rule) for name, rule in rules.items()}
    counts = count_conditions(
        read_table(spark, source, "payments"), violation_predicates
    )
    return unpivot_counts(counts, "rule", "violations")


def dimension_check_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows that violate required-field, length or value rules in every table except payments."""
    count_dfs = []
    for table, df in read_model(spark, source).items():
        if table != "payments":
            violation_predicates = {
                rule_type: " OR ".join(map(breaks, rules.values())) or "false"
                for rule_type, rules in row_rules(table).items()
            }
            counts = unpivot_counts(
                count_conditions(df, violation_predicates), "rule", "violations"
            )
            count_dfs.append(counts.selectExpr(f"'{table}' AS table_name", "*"))
    return union_all(count_dfs)


def stored_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count the duplicate values and affected rows for each primary and unique key."""
    return union_all(
        find_duplicate_keys(df.dropna(subset=key_cols), key_cols).selectExpr(
            f"'{table}' AS table_name",
            f"'{rule}' AS rule",
            "count(*) AS repeated_keys",
            "coalesce(sum(count), 0) AS violations",
        )
        for table, df in read_model(spark, source).items()
        for rule, key_cols in keys(table).items()
    )


def foreign_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count orphaned rows and distinct missing parent IDs for each foreign key.

    Each column is pre-aggregated by ID, so hot keys do not skew the single join against all parent IDs.
    """
    tables = read_model(spark, source)
    relationships = [
        (table, *key)
        for table in tables
        for key in foreign_keys(table)
        if key.parent in tables
    ]
    reference_counts = union_all(
        tables[table]
        .groupBy(*aliased_columns(id=column))
        .count()
        .selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS rule",
            f"'{parent}' AS parent",
            "*",
        )
        for table, column, parent in relationships
    )
    parent_ids = union_all(
        tables[parent].selectExpr(
            f"'{parent}' AS parent", f"{primary_key(parent)} AS id"
        )
        for parent in sorted({parent for _, _, parent in relationships})
    )
    orphans = (
        reference_counts.join(
            parent_ids.selectExpr("*", "true AS found"), ["parent", "id"], "left"
        )
        .filter("id IS NOT NULL AND found IS NULL")
        .select("table_name", "rule", "count")
    )
    all_foreign_keys = create_literal_table(
        spark,
        {"table_name": "STRING", "rule": "STRING"},
        [relationship[:2] for relationship in relationships],
    )
    return (
        union_all([orphans, all_foreign_keys])
        .groupBy("table_name", "rule")
        .agg(
            *aliased_columns(
                violations="coalesce(sum(count), 0)", missing_keys="count(count)"
            )
        )
    )
