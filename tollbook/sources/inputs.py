"""Combine input folders and manually maintained JSON files into one source."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tollbook.model.schemas import LEDGER_SUMMARY_SCHEMAS, TABLE_SCHEMAS, to_ddl
from tollbook.sources.account_ledger import by_account, open_account_ledger
from tollbook.sources.files import Folder, read_text
from tollbook.sources.releases import Release
from tollbook.sources.tables import (
    Source,
    conform_to_schema,
    create_literal_table,
    read_table,
)
from tollbook.streaming.live_tables import read_live_tables


def open_inputs(spark: SparkSession, paths: Sequence[str]) -> Source:
    """Merge Parquet folders, published releases and JSON files of small tables into one source.

    Earlier paths take precedence, so a proposed rate card can override the stored one. A ledger
    summary is used only if it is listed before every ledger, as it may otherwise be stale.
    """
    tables = {}
    for path in reversed(paths):
        previous_ledger = tables.get("payments")
        if path.endswith(".json"):
            loaded_tables = tables_from_config(
                spark, json.loads(read_text(spark, path), parse_float=str)
            )
        elif release := Release(spark, path):
            tables |= open_account_ledger(release)
            loaded_tables = {
                table: release[table] for table in TABLE_SCHEMAS if table in release
            }
            loaded_tables |= read_live_tables(release)
        elif len(paths) == 1:
            return path
        else:
            table_names = [
                table
                for table in TABLE_SCHEMAS
                if Folder(spark, path).has(f"{table}.parquet")
            ]
            loaded_tables = {
                table: read_table(spark, path, table) for table in table_names
            }
        # Overriding a table also invalidates any account-bucketed copy loaded so far.
        stale_names = set(map(by_account, loaded_tables))
        tables = {
            name: df for name, df in tables.items() if name not in stale_names
        } | loaded_tables
        if tables.get("payments") is not previous_ledger:
            tables = {
                name: df
                for name, df in tables.items()
                if name not in LEDGER_SUMMARY_SCHEMAS
            }
    return tables


def tables_from_config(
    spark: SparkSession, config: Mapping[str, list[dict]]
) -> dict[str, DataFrame]:
    """Build small reference tables, such as tariffs or rate offers, from JSON rows by table name."""
    tables = {}
    for table, rows in config.items():
        json_df = create_literal_table(
            spark, {"row": "STRING"}, [(json.dumps(row),) for row in rows]
        )
        parse_expr = f"from_json(row, '{to_ddl(TABLE_SCHEMAS[table])}', map('mode', 'FAILFAST')) AS row"
        input_columns = {f"row.{name}" for row in rows for name in row} or {"row.*"}
        tables[table] = conform_to_schema(
            json_df.selectExpr(parse_expr).select(*input_columns), table
        )
    return tables
