"""Export the dataset to CSV and verify the round trip with control totals."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tollbook.errors import DataError
from tollbook.functions.columns import aliased_columns
from tollbook.functions.money import TOTAL_TYPE, sum_or_zero
from tollbook.model.schemas import TIME, get_delivery_schema
from tollbook.operators.counting import ConditionCounter
from tollbook.plans.quality.audits import Expectations
from tollbook.session import run_concurrently
from tollbook.sources.csv_files import read_csv, write_csv
from tollbook.sources.releases import publishing
from tollbook.sources.tables import Source, create_literal_table, read_model

_CONTROL_COLUMNS = {
    "table_name": "STRING",
    "row_count": "BIGINT",
    "null_cells": "BIGINT",
    "text_chars": "BIGINT",
    "decimal_total": TOTAL_TYPE,
    "latest_timestamp": TIME,
}


def build_control_totals(df: DataFrame) -> list[Column]:
    """Build string-typed aggregates to detect data loss. Empty strings count as null, as in CSV."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    money_columns = [name for name, dtype in df.dtypes if dtype.endswith(",2)")]
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    non_null_counts = [
        f"count_if({name} <> '')" if name in string_columns else f"count({name})"
        for name in df.columns
    ]
    max_timestamps = ", ".join(f"max({name})" for name in timestamp_columns)
    metrics = {
        "row_count": "count(*)",
        "null_cells": f"{len(non_null_counts)} * count(*) - ({' + '.join(non_null_counts)})",
        "text_chars": _sum_all_expr([f"length({name})" for name in string_columns]),
        "decimal_total": sum_or_zero(_sum_all_expr(money_columns)),
        "latest_timestamp": f"array_max(array({max_timestamps}))",
    }
    return aliased_columns(
        **{name: f"string({expr})" for name, expr in metrics.items()}
    )


def _sum_all_expr(exprs: list[str]) -> str:
    return " + ".join(f"coalesce(sum({expr}), 0)" for expr in exprs) or "0"


def export_model_csv(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_delivery: bool = False,
    gated: bool = False,
) -> DataFrame:
    """Export each table to a CSV directory and return the control totals of the written files.

    The directories are published as `<table>.csv` attachments only if all totals match the source
    tables. `as_delivery` writes only the columns that the loader expects. If `gated` is set, a
    dataset that fails `dataset_expectations` raises `DataError`. Each source table is scanned once,
    because totals and expectations are observed during the write.
    """
    tables = read_model(spark, source)
    observed_counts = {}
    expectations = Expectations(tables)
    with publishing(spark, output) as release:

        def export_table(table: str) -> tuple:
            counter = ConditionCounter(expectations.conditions(table))
            observation = Observation()
            df = counter.watch(tables[table])
            path = release.attach(f"{table}.csv")
            if as_delivery:
                df = df.selectExpr(*get_delivery_schema(table))
            write_csv(df.observe(observation, *build_control_totals(df)), path)
            observed_counts.update(counter.counts)
            [actual] = (
                read_csv(spark, path, df.schema)
                .agg(*build_control_totals(df))
                .collect()
            )
            if (expected := observation.get) != actual.asDict():
                raise DataError(
                    f"{table} does not survive the export: {expected} became {actual}"
                )
            return (table, *actual)

        totals = run_concurrently(spark, export_table, tables)
        expectations.judge(spark, observed_counts, strict=gated)
    totals_df = create_literal_table(
        spark, dict.fromkeys(_CONTROL_COLUMNS, "STRING"), totals.values()
    )
    return totals_df.select(
        *(totals_df[name].cast(dtype) for name, dtype in _CONTROL_COLUMNS.items())
    )
