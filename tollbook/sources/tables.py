"""Read a job's input tables and conform DataFrames to their declared schemas."""

from collections.abc import Iterable, Mapping
from os import PathLike

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tollbook.errors import StorageError
from tollbook.functions.columns import with_columns
from tollbook.model.schemas import (
    COLUMN_DEFAULTS,
    GENERATED_COLUMNS,
    MODEL_SCHEMAS,
    MONTHLY_PRICING,
    TABLE_SCHEMAS,
    to_ddl,
)
from tollbook.sources.files import Folder

# A folder containing `<table>.parquet` files or folders, or a mapping of table names to DataFrames.
# A published `Release` is such a mapping, so one job's output can be the next one's source.
Source = str | PathLike | Mapping[str, DataFrame]


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a table from the source. Files are read with the declared schema."""
    if not isinstance(source, Mapping):
        return spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(
            f"{source}/{table}.parquet"
        )
    if table not in source:
        raise StorageError(f"the source has no table {table}")
    return source[table]


def read_tables(spark: SparkSession, source: Source, *tables: str) -> list[DataFrame]:
    """Read several tables from the source, in the order given."""
    return [read_table(spark, source, table) for table in tables]


def has_table(spark: SparkSession, source: Source, table: str) -> bool:
    """Return whether the source contains a table. Used to check for optional inputs."""
    if isinstance(source, Mapping):
        return table in source
    return Folder(spark, source).has(f"{table}.parquet")


def read_model(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Read all tables of the data model. Monthly pricing is optional because it can be derived.

    Files are listed eagerly, so every query on the result sees the same snapshot.
    """
    has_pricing = has_table(spark, source, MONTHLY_PRICING)
    table_names = [
        table for table in MODEL_SCHEMAS if table != MONTHLY_PRICING or has_pricing
    ]
    return {table: read_table(spark, source, table) for table in table_names}


def create_literal_table(
    spark: SparkSession, columns: dict[str, str], rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast `df` to a table's schema, defaulting missing columns and adding generated ones."""
    columns = TABLE_SCHEMAS[table]
    input_columns = set(df.columns)
    typed_df = df.selectExpr(
        *(
            f"CAST({name if name in input_columns else COLUMN_DEFAULTS.get(name, name)} AS {data_type}) AS {name}"
            for name, data_type in columns.items()
            if name not in GENERATED_COLUMNS
        )
    )
    return with_generated_columns(typed_df, table).selectExpr(*columns)


def with_generated_columns(df: DataFrame, table: str) -> DataFrame:
    """Add a table's generated columns. Values that cannot be cast to the column type are null."""
    columns = TABLE_SCHEMAS[table]
    generated_exprs = {
        name: f"try_cast({expr} AS {columns[name]})"
        for name, expr in GENERATED_COLUMNS.items()
        if name in columns
    }
    return with_columns(df, **generated_exprs)
