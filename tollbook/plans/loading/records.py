"""Parse, cast and validate delivered CSV records.

Records from multiple tables are processed in a single scan, using a wide DataFrame with the union
of their columns. Each record populates only the columns of its target table.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tollbook.functions.columns import (
    all_matching_labels,
    array,
    case_by_key,
    with_columns,
    aliased_columns,
    quoted,
)
from tollbook.functions.csv_text import is_simple_record, split_record, cast_field
from tollbook.model.rules import breaks, foreign_keys, keys, row_rules
from tollbook.model.schemas import FLAG, MODEL_SCHEMAS, TEXT, get_delivery_schema
from tollbook.sources.tables import create_literal_table

# Identifies a single value of a table's key within a delivery.
KEY_VALUE_COLUMNS = ["delivery_no", "key_table", "key_name", "key_value"]


def _case_by_table_expr(
    build_expr: Callable[[str], object], tables: Iterable[str] = MODEL_SCHEMAS
) -> str:
    """Build a CASE expression that selects the expression for each record's target table."""
    return case_by_key("target_table", {table: build_expr(table) for table in tables})


def cast_records(records: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Parse the given tables' data records into typed columns, mapping fields by position.

    `unreadable` contains the parse error, or null if the record parsed successfully.
    """
    schemas = {table: get_delivery_schema(table) for table in tables}
    column_types, positions = {}, {}
    for table, schema in schemas.items():
        column_types |= schema
        for position, name in enumerate(schema):
            positions.setdefault(name, {})[table] = position

    data_records = records.filter(
        f"record_no <> 1 AND target_table IN ({', '.join(map(quoted, tables))})"
    )
    fields = split_record(
        "record_text",
        kinds=_case_by_table_expr(
            lambda table: array(map(quoted, schemas[table].values())), tables
        ),
        plain=_case_by_table_expr(
            lambda table: is_simple_record("record_text", schemas[table].values()),
            tables,
        ),
    )
    cast_exprs = {
        name: cast_field(
            f"get(fields, {case_by_key('target_table', positions[name])})", dtype
        )
        for name, dtype in column_types.items()
    }
    typed = with_columns(
        with_columns(data_records, fields=fields),
        filled="transform(fields, field -> field <> '')",
        **cast_exprs,
    )

    null_columns = _case_by_table_expr(
        lambda table: array(
            f"IF({name} IS NULL, '{name}', NULL)" for name in schemas[table]
        ),
        tables,
    )
    malformed_columns = f"zip_with(filled, {null_columns}, (is_filled, name) -> IF(is_filled, name, NULL))"
    parse_error = f"""
        CASE
            WHEN filled IS NULL THEN 'broken_quoting'
            WHEN size(filled) <> {_case_by_table_expr(lambda table: len(schemas[table]), tables)}
                THEN 'field_count'
            ELSE 'malformed:' || array_min({malformed_columns})
        END"""
    return typed.selectExpr(
        *records.columns, *column_types, f"{parse_error} AS unreadable"
    )


def row_violations_expr() -> str:
    """Build an expression listing a typed record's required-field, length and value violations."""

    def build_table_violations(table: str) -> str:
        return all_matching_labels(
            {
                f"{rule_type}:{name}": breaks(rule)
                for rule_type, rules in row_rules(table).items()
                for name, rule in rules.items()
            }
        )

    return _case_by_table_expr(build_table_violations)


class _KeyOccurrence(NamedTuple):
    """Columns of a record that form a primary or unique key, or reference one as a foreign key."""

    columns: list[str]
    key_table: str
    key_name: str
    holds: bool
    fault: str


def extract_key_occurrences(typed: DataFrame, with_foreign_keys: bool) -> DataFrame:
    """Return one row per primary, unique and (optionally) foreign key of each parseable record.

    `holds` is true for primary and unique keys and false for foreign keys. `fault` is the violation
    label to report if the value is duplicated or orphaned. Keys containing a null are skipped.
    """
    occurrences = {table: [] for table in MODEL_SCHEMAS}
    for table, table_keys in occurrences.items():
        for name, columns in keys(table).items():
            table_keys.append(
                _KeyOccurrence(columns, table, name, True, f"repeated:{name}")
            )
        for column, parent in foreign_keys(table) if with_foreign_keys else ():
            table_keys.append(
                _KeyOccurrence(
                    [column], parent, "primary_key", False, f"orphan:{column}"
                )
            )

    def build_key_expr(occurrence: _KeyOccurrence) -> str:
        return " || ':' || ".join(f"STRING({name})" for name in occurrence.columns)

    key_values = _case_by_table_expr(
        lambda table: array(map(build_key_expr, occurrences[table]))
    )
    key_metadata = create_literal_table(
        typed.sparkSession,
        {"target_table": TEXT, "place": "INT"}
        | {"key_table": TEXT, "key_name": TEXT, "holds": FLAG, "fault": TEXT},
        [
            (table, position, *occurrence[1:])
            for table in MODEL_SCHEMAS
            for position, occurrence in enumerate(occurrences[table])
        ],
    )
    return (
        typed.selectExpr(
            "record_id",
            "delivery_no",
            "target_table",
            f"posexplode(IF(unreadable IS NULL, {key_values}, NULL)) AS (place, key_value)",
        )
        .filter("key_value IS NOT NULL")
        .join(key_metadata, ["target_table", "place"])
    )


def count_records_per_key(occurrences: DataFrame) -> DataFrame:
    """Count the records that define each key value as `holders`. Any count but 1 is a violation."""
    return occurrences.groupBy(*KEY_VALUE_COLUMNS).agg(
        *aliased_columns(holders="count_if(holds)")
    )
