"""Run user-supplied SQL scripts against the published tables."""

import re
from collections import ChainMap
from collections.abc import Mapping
from importlib import resources
from types import MappingProxyType

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tollbook.errors import StatementError, StorageError, TollbookError
from tollbook.functions.sql_text import split_statements
from tollbook.model.schemas import MODEL_SCHEMAS
from tollbook.plans.loading.reload import reload_model_from_csv
from tollbook.plans.loading.sql_names import (
    Reports,
    register_sql_functions,
    sql_with_reports,
)
from tollbook.sources.files import read_text
from tollbook.sources.releases import Release, publishing
from tollbook.sources.scratch import new_scratch_path
from tollbook.sources.tables import Source, create_literal_table
from tollbook.sources.views import register_views, create_isolated_session
from tollbook.streaming.live_tables import read_live_tables

LOG_TABLE = "statement_log"
EXAMPLE_SCRIPT = resources.files(__package__) / "scripts" / "payment_details.sql"

_RESULT_TABLE_PATTERN = re.compile(r"statement_\d+")
_LOG_COLUMNS = {
    "statement_no": "INT",
    "line": "INT",
    "statement": "STRING",
    "error": "STRING",
}
# Types that a query can return but Parquet does not support.
_STORED_AS_TEXT = ("void", "interval")


def name_tables(spark: SparkSession, folder: str) -> Release:
    """Register the tables of a folder's current release as views and return the release.

    If the loader has not accepted a delivery there yet, the ten model tables are empty. Also
    registers the SQL functions `is_valid_payment`, `month_of`, `share_pct` and `weighted_rate_pct`.
    """
    release = Release(spark, folder)
    if not release:
        raise StorageError(f"nothing has been published to {folder}")
    missing_tables = (
        MODEL_SCHEMAS.keys() - release.keys() if "load_report" in release else ()
    )
    empty_tables = {
        table: create_literal_table(spark, MODEL_SCHEMAS[table], [])
        for table in missing_tables
    }
    register_views({**empty_tables, **release, **read_live_tables(release)})
    register_sql_functions(spark)
    return release


def run_sql(
    spark: SparkSession,
    folder: str,
    script: str,
    output: str | None = None,
    parameters: Mapping[str, object] = MappingProxyType({}),
    reports: Reports = MappingProxyType({}),
) -> list[DataFrame]:
    """Run a script's statements in order against one release of a folder and return their results.

    `:name` marks a bind parameter, whose value is never parsed as SQL. The script runs in an
    isolated session, so it may define views and settings, and concurrent loads do not affect it.
    It can query the `reports` on that release as tables, unless a table or view shadows them.

    Results are published as `statement_1`, `statement_2` and so on, replacing those of an earlier
    run, and `statement_log` lists the statements. The first failing statement raises
    `StatementError` after the preceding results have been published.
    """
    session = create_isolated_session(spark)
    results = []
    log_rows = []
    failure = None
    # Spark would otherwise expand `${...}` inside string literals.
    session.conf.set("spark.sql.variable.substitute", "false")
    source_release = name_tables(session, folder)
    tables = ChainMap(read_live_tables(source_release), source_release)
    with publishing(spark, output) as release:
        for name in list(filter(_RESULT_TABLE_PATTERN.fullmatch, release)):
            release.drop(name)
        for statement in split_statements(script):
            try:
                result = sql_with_reports(
                    session, statement.text, dict(parameters), tables, reports
                )
                results.append(
                    release.write(
                        f"statement_{statement.number}",
                        _make_parquet_compatible(result),
                    )
                )
            except (PySparkException, Py4JJavaError, TollbookError) as error:
                failure = error
            log_rows.append((*statement, failure and str(failure)))
            if failure:
                break
        release.write(LOG_TABLE, create_literal_table(spark, _LOG_COLUMNS, log_rows))
        release.notes["queried"] = {
            "folder": str(folder),
            "release": source_release.number,
            "delivery": source_release.notes.get("live_delivery"),
        }
    if failure:
        raise StatementError(statement.number, statement.line, failure) from failure
    return results


def run_sql_on_loaded_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    sql_file: str | None = None,
    parameters: Mapping[str, str] = MappingProxyType({}),
) -> DataFrame:
    """Load the CSV deliveries, run a SQL file against the live tables, and return its last result.

    The model tables and the results are published to the same folder. The default script details
    every non-deleted payment matching the `status` parameter, which defaults to `succeeded`.
    """
    if sql_file is None:
        script = EXAMPLE_SCRIPT.read_text("utf-8")
        parameters = {"status": "succeeded", **parameters}
    elif not split_statements(script := read_text(spark, sql_file)):
        raise StorageError(f"{sql_file} holds no statement")
    folder = output or new_scratch_path(spark, "trial")
    reload_model_from_csv(spark, source, folder, no_views=output is None)
    return run_sql(spark, folder, script, folder, parameters)[-1]


def _make_parquet_compatible(df: DataFrame) -> DataFrame:
    """Cast types Parquet cannot store to string and suffix duplicate columns with their position."""
    if not df.columns:
        return df.selectExpr("'' AS result")
    column_exprs = {}
    for position, (name, dtype) in enumerate(df.dtypes, start=1):
        while name.lower() in map(str.lower, column_exprs):
            name = f"{name}_{position}"
        column_exprs[name] = (
            f"string(_{position})" if dtype in _STORED_AS_TEXT else f"_{position}"
        )
    renamed = df.toDF(*(f"_{position}" for position in range(1, len(column_exprs) + 1)))
    return renamed.selectExpr(*column_exprs.values()).toDF(*column_exprs)
