"""Helpers for writing small test tables from partial rows, with defaults for omitted columns."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tollbook.model import schemas
from tollbook.model.rules import OPTIONAL_COLUMNS

_DERIVED_TABLES = {schemas.MONTHLY_PRICING, *schemas.LEDGER_SUMMARY_SCHEMAS}
STORED_TABLES = [
    table for table in schemas.TABLE_SCHEMAS if table not in _DERIVED_TABLES
]

# Maps each schema type to its Arrow type, a converter for test values, and a default value.
_TYPES = {
    schemas.ID: (pa.int64(), int, 1),
    "INT": (pa.int32(), int, 1),
    schemas.TEXT: (pa.string(), str, "text"),
    schemas.FLAG: (pa.bool_(), bool, False),
    schemas.DATE: (
        pa.date32(),
        lambda value: date.fromisoformat(str(value)),
        "2024-01-01",
    ),
    schemas.TIME: (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
        "2024-01-15",
    ),
    schemas.MONEY: (pa.decimal128(18, 2), Decimal, 0),
    schemas.PRICE: (pa.decimal128(14, 2), Decimal, 0),
    schemas.RATE: (pa.decimal128(7, 6), Decimal, 0),
    schemas.SCORE: (pa.decimal128(7, 4), Decimal, 0),
}
_DEFAULTS = {
    "status": "succeeded",
    "is_active": True,
    "valid_from": "2020-01-01",
    "paid_till": "2030-01-01",
    "enabled_at": "2020-01-01",
} | dict.fromkeys([*OPTIONAL_COLUMNS, "disabled_at"])


def build_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema. IDs default to the 1-based row number."""
    schema = schemas.TABLE_SCHEMAS[table]
    assert all(row.keys() <= schema.keys() for row in rows)
    id_column = next(iter(schema))
    rows = [
        {id_column: row_number} | row for row_number, row in enumerate(rows, start=1)
    ]
    return pa.table(
        {
            name: _build_arrow_column(name, data_type, rows)
            for name, data_type in schema.items()
        }
    )


def _build_arrow_column(name: str, data_type: str, rows: list[dict]) -> pa.Array:
    is_array = data_type.startswith("ARRAY<")
    arrow_type, convert, default = _TYPES[
        data_type.removeprefix("ARRAY<").removesuffix(">")
    ]

    def cast_value(value):
        if isinstance(value, list):
            return [cast_value(element) for element in value]
        return None if value is None else convert(value)

    default = None if is_array else _DEFAULTS.get(name, default)
    values = [cast_value(row.get(name, default)) for row in rows]
    return pa.array(values, pa.list_(arrow_type) if is_array else arrow_type)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write a complete source directory, with empty tables for any that are omitted."""
    for table in STORED_TABLES:
        append_file(folder, table, tables.pop(table, []))
    assert not tables
    return str(folder)


def append_file(folder: Path | str, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table to simulate an incremental feed."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(table_dir.iterdir())):04d}.parquet"
    # Spark ignores underscore-prefixed files, so writing and then renaming prevents partial reads.
    pq.write_table(build_arrow_table(table, rows), table_dir / f"_{filename}")
    (table_dir / f"_{filename}").rename(table_dir / filename)


def read_rows(folder: str, table: str) -> list[dict]:
    """Read all rows of a stored table as dicts."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()
