"""Atomically reload all ten model tables from a CSV delivery."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.errors import DataError
from tollbook.functions.columns import with_columns, aliased_columns, union_all
from tollbook.model.schemas import MODEL_SCHEMAS, get_delivery_schema, primary_key
from tollbook.operators.skew import lookup_join
from tollbook.plans.loading.records import (
    KEY_VALUE_COLUMNS,
    row_violations_expr,
    count_records_per_key,
    extract_key_occurrences,
    cast_records,
)
from tollbook.session import run_concurrently
from tollbook.sources.partitions import write_book_table
from tollbook.sources.releases import Draft, publishing
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import Source, conform_to_schema, read_table
from tollbook.sources.views import register_views


def reload_model_from_csv(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    no_views: bool = False,
) -> DataFrame:
    """Validate full CSV exports against all constraints and publish the latest valid one.

    Each delivery is a full snapshot, so only the highest-numbered accepted one is written. Existing
    tables are unchanged if none is accepted or a newer one is already live. In either case,
    `load_report` and `refused_records` are published and the report is returned. `release.notes`
    records the `live_delivery` and each table's next available id.

    After publishing, the ten tables are registered as session views under the same names. Views are
    unchanged if the load is rejected or interrupted, on a dry run, or if `no_views` is set.
    """
    records = read_table(spark, source, "csv_records")
    validated = with_columns(
        cast_records(records, list(MODEL_SCHEMAS)),
        faults=f"IF(unreadable IS NULL, {row_violations_expr()}, array(unreadable))",
    )
    with publishing(spark, output) as release:
        staged = materialize(validated.drop("record_text"), "typed-records")
        violations = materialize(_faults(staged), "faults")
        rejected = release.write(
            "refused_records", records.join(violations, "record_id")
        )
        report = _build_load_report(
            records, rejected, release.notes.get("live_delivery")
        )
        report = release.write("load_report", report)
        if live_rows := report.filter("is_live").collect():
            expected_counts = {row.table_name: row.records for row in live_rows}
            _replace_tables(release, staged, live_rows[0].delivery_no, expected_counts)
    if live_rows and output and not no_views:
        register_views({table: release[table] for table in MODEL_SCHEMAS})
    return report


def _faults(staged: DataFrame) -> DataFrame:
    """Return one row per rejected record, with its `reasons` and an `is_readable` flag."""
    occurrences = extract_key_occurrences(staged, with_foreign_keys=True)
    invalid_keys = materialize(
        count_records_per_key(occurrences).filter("holders <> 1"), "offending-keys"
    )
    # A duplicate key rejects the records that define it; a missing key, those that reference it.
    key_violations = lookup_join(
        occurrences,
        invalid_keys,
        KEY_VALUE_COLUMNS,
        spread_by="record_id",
        where="holds = (holders > 1)",
    )
    row_violations = staged.selectExpr(
        "record_id", "unreadable", "explode(faults) AS fault"
    )
    return (
        union_all([row_violations, key_violations.select("record_id", "fault")])
        .groupBy("record_id")
        .agg(
            *aliased_columns(
                is_readable="count(unreadable) = 0",
                reasons="sort_array(collect_list(fault))",
            )
        )
    )


def _build_load_report(
    records: DataFrame, rejected: DataFrame, live_delivery_no: int | None
) -> DataFrame:
    """Return record counts per delivery and table, with each delivery's acceptance status."""
    tables = ", ".join(f"'{table}'" for table in MODEL_SCHEMAS)
    combined = union_all(
        [
            records.selectExpr(
                "delivery_no", "target_table", "record_no <> 1 AS is_data"
            ),
            rejected.select("delivery_no", "target_table", "is_readable"),
        ]
    )
    count_exprs = {
        "records": "count_if(is_data)",
        "unreadable_records": "count_if(NOT is_readable)",
        "violating_records": "count_if(is_readable)",
    }
    # Explode over all ten table names so that tables with no records still get a row.
    counts = (
        combined.groupBy("delivery_no", "target_table")
        .agg(*aliased_columns(**count_exprs))
        .selectExpr("*", f"explode(array({tables})) AS table_name")
        .groupBy("delivery_no", "table_name")
        .agg(
            *aliased_columns(
                **{
                    name: f"sum(IF(target_table = table_name, {name}, 0))"
                    for name in count_exprs
                }
            )
        )
    )
    delivery_window = "OVER (PARTITION BY delivery_no)"
    has_no_errors = f"sum(unreadable_records + violating_records) {delivery_window} = 0"
    report = with_columns(
        counts, accepted=f"sum(records) {delivery_window} > 0 AND {has_no_errors}"
    )
    is_recent = (
        "true" if live_delivery_no is None else f"delivery_no >= {live_delivery_no}"
    )
    latest_accepted = f"max(IF(accepted AND {is_recent}, delivery_no, NULL)) OVER ()"
    return with_columns(report, is_live=f"delivery_no <=> {latest_accepted}")


def _replace_tables(
    release: Draft, staged: DataFrame, delivery_no: int, expected_counts: dict[str, int]
) -> None:
    def write_table(table: str) -> DataFrame:
        df = staged.filter(f"delivery_no = {delivery_no} AND target_table = '{table}'")
        df = conform_to_schema(df.selectExpr(*get_delivery_schema(table)), table)
        return write_book_table(release, table, df)

    table_stats = union_all(
        df.selectExpr(
            f"'{table}' AS table",
            "count(*) AS row_count",
            f"coalesce(max({primary_key(table)}), 0) AS highest_id",
        )
        for table, df in run_concurrently(
            release.spark, write_table, MODEL_SCHEMAS
        ).items()
    ).collect()
    actual_counts = {row.table: row.row_count for row in table_stats}
    if actual_counts != expected_counts:
        raise DataError(f"delivered {expected_counts} rows but stored {actual_counts}")
    release.notes["live_delivery"] = delivery_no
    release.notes["next_ids"] = {row.table: row.highest_id + 1 for row in table_stats}
