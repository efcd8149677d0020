"""Test physical plan properties that timing on small datasets cannot reveal."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.tables import STORED_TABLES
from tests.support.worked_book import EXAMPLE_TABLES
from tollbook.catalog import JOBS, JOBS_BY_CATEGORY
from tollbook.sources.tables import read_table

BATCH_JOBS = [
    name for name, job in JOBS.items() if job not in JOBS_BY_CATEGORY["Streams"]
]
# The only Python operators allowed. Each runs on aggregates, either for a month or a market's lots.
PYTHON_OPERATORS = {
    "revenue_driver_attribution": {"ArrowEvalPython"},
    "tier_aware_rerouting": {"FlatMapCoGroupsInArrow"},
    "rerouting_gains": {"FlatMapCoGroupsInArrow"},
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cross_join_forced_broadcast_or_unexpected_python_operator(
    strained_spark, empty, plan_of, monkeypatch, name
):
    """Check the plans of a job's intermediate writes as well as its final result."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    plans = plan_of(JOBS[name](strained_spark, empty))
    operators = re.findall(r"\w*(?:Cartesian|Broadcast|Python|Pandas|Arrow)\w*", plans)
    assert set(operators) == PYTHON_OPERATORS.get(name, set())


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("headline_kpis", 3),
        ("monthly_kpis", 1),
        ("tariff_kpis", 1),
        ("data_quality_audit", 1),
        ("publish_gated_book", 1),
        ("export_model_csv", 1),
        ("publish_kpi_packs", 7),
        ("book_feed_into_ledger", 4),
        ("reprice_observed_risk", 1),
        ("provider_loss_impact", 1),
        ("active_accounts", 1),
        ("provider_merchant_flows", 1),
    ],
)
def test_no_redundant_ledger_scans(spark, book, name, most):
    # Closely spaced amounts force a second pass to compute the median.
    payments = [{"amount": f"1000.0{cents}"} for cents in range(5)]
    input_dir = book(**EXAMPLE_TABLES | {"payments": payments})
    source = {table: read_table(spark, input_dir, table) for table in STORED_TABLES}
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    ledger_df = source["payments"]
    JOBS[name](
        spark, source | {"payments": ledger_df.mapInArrow(count_rows, ledger_df.schema)}
    ).collect()
    assert rows_read.value == most * len(payments)


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, sample, plan_of):
    plan = plan_of(JOBS["revenue_bridge"](spark, sample))
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan)
    expected_columns = {
        "created_at",
        "amount",
        "platform_fee_amount",
        "status",
        "is_deleted",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == expected_columns
    assert re.search(r"PushedFilters: .*EqualTo\(status,succeeded\)", plan)
