"""Expose the library's expressions and reports as SQL functions and views for analysts to reuse."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from logging import LogRecord

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.dates import month_start
from tollbook.functions.money import TOTAL_TYPE, percent
from tollbook.model.rules import IS_VALID_PAYMENT
from tollbook.model.schemas import FLAG, TEXT, TIME
from tollbook.sources.tables import Source

Reports = Mapping[str, Callable[[SparkSession, Source], DataFrame]]

_NOT_FOUND = "TABLE_OR_VIEW_NOT_FOUND"
_SQL_FUNCTIONS = {
    f"is_valid_payment(status {TEXT}, is_deleted {FLAG})": IS_VALID_PAYMENT,
    f"month_of(moment {TIME})": month_start("moment"),
    f"share_pct(part {TOTAL_TYPE}, whole {TOTAL_TYPE})": percent("part", "whole"),
    f"weighted_rate_pct(fees {TOTAL_TYPE}, volume {TOTAL_TYPE})": percent(
        "fees", "volume", 3
    ),
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register report expressions as temporary SQL functions, which Spark inlines into queries."""
    for signature, expr in _SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {expr}")


def sql_with_reports(
    spark: SparkSession,
    statement: str,
    parameters: dict,
    source: Source,
    reports: Reports,
) -> DataFrame:
    """Run a SQL statement, resolving unknown table or view names against `reports`.

    Building a report can scan the ledger, so each is built lazily from `source` when Spark fails to
    resolve its name. It is registered as a temporary view, which later statements can reuse.
    """
    unregistered = dict(reports)
    while True:
        try:
            with _suppress_missing_table_logs():
                return spark.sql(statement, parameters)
        except AnalysisException as error:
            if (name := _get_missing_table_name(error)) not in unregistered:
                raise
        unregistered.pop(name)(spark, source).createTempView(name)


@contextmanager
def _suppress_missing_table_logs() -> Iterator[None]:
    """Suppress table-not-found log messages.

    PySpark logs errors before raising them, so every report lookup would look like a failure.
    """

    def should_log(record: LogRecord) -> bool:
        return _NOT_FOUND not in record.getMessage()

    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    logger.addFilter(should_log)
    try:
        yield
    finally:
        logger.removeFilter(should_log)


def _get_missing_table_name(error: AnalysisException) -> str | None:
    if error.getCondition() != _NOT_FOUND:
        return None
    return error.getMessageParameters()["relationName"].strip("`").lower()
