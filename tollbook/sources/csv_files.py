"""Lossless reading and writing of RFC 4180 CSV files (UTF-8, with a header)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tollbook.model.schemas import to_ddl, get_delivery_schema
from tollbook.sources.tables import conform_to_schema

# By default, Spark escapes quotes with a backslash and trims whitespace on write.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files to a new folder. Nulls and empty strings both become empty fields."""
    writer = df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.csv(folder, emptyValue="", lineSep="\n")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files, matching columns by position. A malformed record fails the job.

    Fields may contain line breaks, so each file is read by one task. This suits the many part files
    that `write_csv` produces; for a single large or untrusted file, use the delivery loader.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    # If unset, charToEscapeQuoteEscaping defaults to NUL, and a NUL next to a quote is dropped.
    return reader.csv(
        path, multiLine=True, mode="FAILFAST", charToEscapeQuoteEscaping='"'
    )


def read_table_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read CSV files with a table's delivery schema and conform them to its declared schema."""
    return conform_to_schema(
        read_csv(spark, path, to_ddl(get_delivery_schema(table))), table
    )
