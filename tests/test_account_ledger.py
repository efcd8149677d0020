import re
import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.results import assert_matches_sql, in_order, rows_of
from tests.support.tables import read_rows
from tollbook.catalog import JOBS, get_reference_sql
from tollbook.cli import main
from tollbook.errors import DataError
from tollbook.plans.ledger import by_account
from tollbook.plans.ledger.by_account import period_earnings, publish_account_ledger
from tollbook.plans.quality.reconciliation import booked_fee_audit
from tollbook.sources.account_ledger import (
    TIME_COLUMNS,
    read_account_history,
    write_by_account,
)
from tollbook.sources.inputs import open_inputs
from tollbook.sources.releases import Release

NUM_BUCKETS = 16


@pytest.fixture(scope="module")
def store(strained_spark, awkward, tmp_path_factory):
    """Publish the edge-case data by account, then drop catalog entries to mimic a new session."""
    store_dir = str(tmp_path_factory.mktemp("store"))
    publish_account_ledger(strained_spark, awkward, store_dir, buckets=NUM_BUCKETS)
    for table in strained_spark.catalog.listTables(pattern="tollbook_*"):
        strained_spark.sql(f"DROP TABLE {table.name}")
    return store_dir


def get_plan_lines(df, capsys) -> list[tuple[int, str]]:
    df.explain()
    nodes = re.findall(r"^([ :+-]*)(\w.*)$", capsys.readouterr().out, re.MULTILINE)
    return [(len(indent), node) for indent, node in nodes]


@pytest.mark.parametrize("table", TIME_COLUMNS)
def test_store_preserves_all_rows_and_columns(spark, awkward, store, table):
    stored_df = open_inputs(spark, [store])[table]
    source_rows = read_rows(awkward, table)
    assert stored_df.columns == list(source_rows[0])
    assert rows_of(stored_df) == in_order(row.values() for row in source_rows)


@pytest.mark.parametrize("account", [1, -3, 99, None, 12345])
def test_account_history_is_sorted_by_timestamp(spark, awkward, store, account):
    for (table, time_column), history_df in zip(
        TIME_COLUMNS.items(), read_account_history(spark, store, account)
    ):
        account_rows = [
            row for row in read_rows(awkward, table) if row["account_id"] == account
        ]
        assert [row.asDict() for row in history_df.collect()] == sorted(
            account_rows, key=lambda row: row[time_column]
        )


def test_non_skewed_account_lookup_reads_one_file(spark, store, output):
    shutil.copytree(store, output)
    account_df = Release(spark, output)["payments_by_account"].filter("account_id = 5")
    [(account_file, row_count)] = (
        account_df.groupBy(F.input_file_name()).count().collect()
    )
    # Corrupt all other files so that scanning any of them fails.
    for file in Path(output).glob("data/*/payments_by_account/*.parquet"):
        if not account_file.endswith(file.name):
            file.write_bytes(b"damaged")
    assert len(read_account_history(spark, output, 5).payments.collect()) == row_count


def test_hot_account_is_distributed_across_buckets(spark, store):
    payments_df = Release(spark, store)["payments_by_account"]
    assert len(payments_df.inputFiles()) <= NUM_BUCKETS
    rows_per_file = Counter(
        payments_df.filter("account_id = 1").selectExpr("input_file_name()").collect()
    )
    assert (
        len(rows_per_file) > NUM_BUCKETS / 2
        and max(rows_per_file.values()) < rows_per_file.total() / 4
    )


@pytest.mark.parametrize("job", [period_earnings, booked_fee_audit])
def test_bucketed_join_to_periods_does_not_shuffle_payments(
    spark, awkward, store, capsys, job
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", 2 * NUM_BUCKETS)
    plan = get_plan_lines(job(session, open_inputs(session, [store, awkward])), capsys)

    [scan_index] = [
        i for i, (_, node) in enumerate(plan) if re.match("FileScan.*created_at", node)
    ]
    depth, scan = plan[scan_index]
    assert "Bucketed: true" in scan
    for indent, node in reversed(plan[:scan_index]):
        if indent < depth:
            depth = indent
            assert not node.startswith("Exchange")
            if "Join" in node:
                break
    assert node.startswith("SortMergeJoin [_shard")


@pytest.mark.parametrize("name", ["booked_fee_audit", "provider_loss_impact"])
def test_downstream_jobs_on_store_match_reference_sql(
    strained_spark, awkward, store, name
):
    result_df = JOBS[name](
        strained_spark, open_inputs(strained_spark, [store, awkward])
    )
    assert_matches_sql(
        result_df.columns, result_df.collect(), awkward, get_reference_sql(JOBS[name])
    )


def test_ledger_overlay_overrides_bucketed_payments(spark, book, store):
    source = open_inputs(spark, [book(payments=[{}]), store])
    assert rows_of(period_earnings(spark, source), "account_id", "all_attempts") == [
        (1, 1)
    ]


def test_rerun_overwrites_store_unless_row_count_check_fails(
    spark, book, output, monkeypatch, capsys
):
    for amount in ("11", "22"):
        publish_account_ledger(spark, book(payments=[{"amount": amount}]), output)

    def write_with_missing_row(draft, table, df, buckets):
        return write_by_account(draft, table, df.offset(1), buckets)

    monkeypatch.setattr(by_account, "write_by_account", write_with_missing_row)
    with pytest.raises(DataError, match="2 rows, but 1"):
        publish_account_ledger(spark, book(payments=[{}, {}]), output)
    assert rows_of(read_account_history(spark, output, 1).payments, "amount") == [(22,)]
    assert (
        main(["account", "1", "--input", output]) == 0
        and "22.00" in capsys.readouterr().out
    )
