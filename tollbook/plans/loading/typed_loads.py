"""Load a single table's records from all deliveries, and check deliveries for duplicate keys."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import (
    with_columns,
    first_matching_label,
    aliased_columns,
)
from tollbook.model.rules import keys
from tollbook.model.schemas import (
    GENERATED_COLUMNS,
    INPUT_SCHEMAS,
    MODEL_SCHEMAS,
    get_delivery_schema,
)
from tollbook.plans.loading.records import (
    count_records_per_key,
    extract_key_occurrences,
    cast_records,
)
from tollbook.sources.releases import publishing
from tollbook.sources.tables import Source, read_table, with_generated_columns


def load_table_csv(
    spark: SparkSession,
    source: Source,
    output: str | None,
    table: str,
    allow_empty_fields: bool,
) -> DataFrame:
    """Publish a table's typed records as `loaded_<table>` without enforcing business rules.

    Records that cannot be loaded are written to `quarantined_<table>_records` with the reason.
    """
    typed = with_generated_columns(
        cast_records(read_table(spark, source, "csv_records"), [table]), table
    )
    columns = [name for name in MODEL_SCHEMAS[table] if name in typed.columns]
    reason = "unreadable"
    if not allow_empty_fields:
        null_checks = {
            f"empty:{name}": f"{name} IS NULL" for name in get_delivery_schema(table)
        }
        null_checks |= {
            f"too_large:{name}": f"{name} IS NULL"
            for name in GENERATED_COLUMNS
            if name in columns
        }
        reason = f"coalesce(unreadable, {first_matching_label(null_checks)})"
    validated = with_columns(typed, reason=reason).drop("unreadable")

    output_table = f"loaded_{table}"
    quarantine_table = f"quarantined_{table}_records"
    with publishing(spark, output) as release:
        release.write_routed(
            with_columns(
                validated, record_text="IF(reason IS NULL, NULL, record_text)"
            ),
            f"IF(reason IS NULL, '{output_table}', '{quarantine_table}')",
            {
                output_table: ["record_id", "delivery_no", *columns],
                quarantine_table: [*INPUT_SCHEMAS["csv_records"], "reason"],
            },
        )
    return release[output_table]


def load_payments_csv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load delivered payments, rounding off floating-point error and deriving the margin rate."""
    return load_table_csv(spark, source, output, "payments", allow_empty_fields=False)


def load_accounts_csv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load delivered merchants, preserving quoted commas, quotes, line breaks and Unicode."""
    return load_table_csv(spark, source, output, "accounts", allow_empty_fields=True)


def key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate primary and unique keys in each delivery before it is loaded."""
    records = read_table(spark, source, "csv_records")
    occurrences = extract_key_occurrences(
        cast_records(records, list(MODEL_SCHEMAS)), with_foreign_keys=False
    )
    duplicates = (
        count_records_per_key(occurrences)
        .filter("holders > 1")
        .groupBy(
            "delivery_no", *aliased_columns(table_name="key_table", rule="key_name")
        )
        .agg(*aliased_columns(repeated_keys="count(*)", violations="sum(holders)"))
    )
    declared_keys = [
        f"'{table}', '{rule}'" for table in MODEL_SCHEMAS for rule in keys(table)
    ]
    all_keys = (
        records.select("delivery_no")
        .distinct()
        .selectExpr(
            "*",
            f"stack({len(declared_keys)}, {', '.join(declared_keys)}) AS (table_name, rule)",
        )
    )
    return all_keys.join(duplicates, all_keys.columns, "left").fillna(0)
