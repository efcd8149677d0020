"""Write-audit-publish: validate the dataset in the same pass that writes it."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import with_columns
from tollbook.model.rules import CONSISTENCY_CHECKS
from tollbook.operators.counting import ConditionCounter
from tollbook.plans.quality.audits import Expectations
from tollbook.session import run_concurrently
from tollbook.sources.partitions import write_book_table
from tollbook.sources.releases import Draft
from tollbook.sources.scratch import new_scratch_path
from tollbook.sources.tables import Source, read_model


def publish_gated_book(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    expected_rows: Mapping[str, int] = MappingProxyType({}),
    tolerated: Mapping[str, int] = MappingProxyType({}),
    strict: bool = False,
) -> DataFrame:
    """Publish the full dataset if it passes its expectations and formula checks, reading each table once.

    The checks from `dataset_expectations` and `formula_reconciliation` are counted as rows are written.
    `tolerated` sets the number of known violations allowed per check. Returns each check's result and a
    `published` flag; the results are published with the dataset as `expectations`. If any check fails,
    readers still see the previous release, and `DataError` is raised if `strict` is set.
    """
    tables = read_model(spark, source)
    expectations = Expectations(
        tables, expected_rows, {"payments": CONSISTENCY_CHECKS}, tolerated
    )
    draft = Draft(spark, output or new_scratch_path(spark, "trial"))

    def write_and_count(table: str) -> dict[str, int]:
        counter = ConditionCounter(expectations.conditions(table))
        write_book_table(draft, table, tables[table], counter.watch)
        return counter.counts

    all_counts = run_concurrently(spark, write_and_count, tables).values()
    observed_counts = {
        name: count
        for table_counts in all_counts
        for name, count in table_counts.items()
    }
    results, all_passed = expectations.judge(spark, observed_counts, strict)
    if all_passed:
        draft.write("expectations", results)
        draft.commit()
    return with_columns(results, published=str(all_passed))
