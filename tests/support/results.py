"""Helpers for collecting results and comparing them with reference SQL run on DuckDB."""

import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tests.support.tables import STORED_TABLES


def in_order(rows) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return in_order((result.select(*columns) if columns else result).collect())


def run_sql(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a source directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in STORED_TABLES:
            path = Path(source_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{file_pattern}'")
        relation = connection.sql(sql)
        return relation.columns, relation.fetchall()


def assert_matches_sql(
    columns: list[str], rows: list, source_dir: str, sql: str
) -> None:
    """Assert that the columns and rows match the query, including row order if it has ORDER BY."""
    expected_columns, expected_rows = run_sql(source_dir, sql)
    normalize_order = list if re.search(r"^ORDER BY", sql, re.MULTILINE) else in_order
    assert columns == expected_columns
    assert normalize_order(map(tuple, rows)) == [
        tuple(
            pytest.approx(value, 1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in normalize_order(expected_rows)
    ]
