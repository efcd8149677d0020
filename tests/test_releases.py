from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support.delivery import build_delivery
from tests.support.results import rows_of
from tests.support.worked_book import EXAMPLE_TABLES
from tollbook.catalog import JOBS
from tollbook.errors import StorageError
from tollbook.plans.ledger import restatement
from tollbook.sources.partitions import PartitionedTable
from tollbook.sources.releases import Draft, Release, publishing
from tollbook.sources.scratch import (
    get_application_folder,
    materialize,
    materialize_with_cleanup,
    new_scratch_path,
)


def create_range_df(spark, first_id: int, last_id: int, label: str):
    return spark.range(first_id, last_id + 1, numPartitions=1).selectExpr(
        "id", f"'{label}' AS label"
    )


def test_rerun_overwrites_its_tables_and_preserves_others(spark, output):
    with publishing(spark, output) as first:
        first.write("replaced", create_range_df(spark, 1, 2, "old"))
        first.write("kept", create_range_df(spark, 1, 1, "old"))
        first.notes["author"] = "first"
    with publishing(spark, output) as second:
        second.write("replaced", create_range_df(spark, 3, 3, "new"))

    current = Release(spark, output)
    assert rows_of(current["replaced"]) == [(3, "new")]
    assert rows_of(current["kept"]) == [(1, "old")]
    assert current.notes == {"author": "first"}
    assert rows_of(first["replaced"]) == [(1, "old"), (2, "old")]


def test_interrupted_run_publishes_nothing(spark, output):
    with publishing(spark, output) as release:
        release.write("table", create_range_df(spark, 1, 1, "old"))
    with pytest.raises(InterruptedError), publishing(spark, output) as release:
        release.write("table", create_range_df(spark, 2, 2, "new"))
        raise InterruptedError
    assert rows_of(Release(spark, output)["table"]) == [(1, "old")]


def test_second_concurrent_commit_fails(spark, output):
    slow_draft = Draft(spark, output)
    fast_draft = Draft(spark, output)
    fast_draft.commit()
    with pytest.raises(StorageError):
        slow_draft.commit()


def test_upserts_and_appends_are_readable_as_plain_parquet(spark, output):
    table = PartitionedTable("table", ["id"], "id DIV 3")
    # Each step is (first id to write, last id to write, last id to delete).
    steps = [(1, 9, 9), (2, 2, 4), (4, 4, 6), (5, 5, 5), (7, 7, 8), (1, 1, 1)]
    expected = {}
    for label, (first_id, last_id, last_deleted_id) in zip(
        "abcdef", steps, strict=True
    ):
        with publishing(spark, output) as release:
            deletes_df = (
                create_range_df(spark, first_id, last_deleted_id, "")
                if last_deleted_id > last_id
                else None
            )
            table.upsert(
                release, create_range_df(spark, first_id, last_id, label), deletes_df
            )
            release.append("log", create_range_df(spark, 1, 1, label))
        expected = {
            key: value
            for key, value in expected.items()
            if not first_id <= key <= last_deleted_id
        }
        expected |= dict.fromkeys(range(first_id, last_id + 1), label)
        assert rows_of(Release(spark, output)["table"]) == sorted(expected.items())

    assert rows_of(release["log"]) == [(1, label) for label in "abcdef"]
    for name in release:
        assert rows_of(spark.read.parquet(*release.folders(name))) == rows_of(
            release[name]
        )
    [unchanged_partition_dir] = release.folders("table", ["3"])
    assert "/data/0000000001-" in unchanged_partition_dir


def test_write_routed_creates_empty_table_when_no_rows_match(spark, output):
    with publishing(spark, output) as release:
        release.write_routed(
            create_range_df(spark, 1, 2, "a"),
            "'all'",
            {"all": ["id"], "none": ["label"]},
        )
    assert rows_of(release["all"]) == [(1,), (2,)]
    assert release["none"].columns == ["label"] and release["none"].isEmpty()


def test_intermediate_tables_stay_in_checkpoint_dir_until_job_ends(spark, output):
    unscoped_df = materialize(create_range_df(spark, 1, 1, "a"), "test")
    with publishing(spark, output) as release:
        scoped_df = materialize(unscoped_df, "test")
        [file] = [Path(urlparse(uri).path) for uri in scoped_df.inputFiles()]
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
        release.write("table", scoped_df)
    assert not file.exists()
    assert rows_of(release["table"]) == rows_of(unscoped_df) == [(1, "a")]


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    result_df = materialize_with_cleanup(
        spark, lambda: materialize(create_range_df(spark, 1, 1, "a"), "step"), "end"
    )
    assert rows_of(result_df) == [(1, "a")]
    assert not list(Path(get_application_folder(spark)).glob("**/step-*"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("price_payments", "payments"),
        ("price_load_and_report", "payments"),
        ("book_feed_into_ledger", "payments"),
        ("publish_checked_ledger", "payments"),
        ("reload_model_from_csv", "payments"),
        ("merge_attempts_into_ledger", "merged_ledger"),
        ("append_payments_with_ids", "appended_ledger"),
        ("restate_touched_months", restatement.RESTATED_PAYMENTS_TABLE),
    ],
)
def test_ledger_partition_read_matches_month_filter(spark, book, output, job, table):
    february_record = (
        "10,1,2,4,8,2024-02-02 00:00:00,100,0.028,0.02,0,2.8,2,0.8,97.2,succeeded,False"
    )
    feed = [{"created_at": day, "amount": "10"} for day in ("2024-01-31", "2024-02-01")]
    tables = EXAMPLE_TABLES | {
        "payment_attempts": feed,
        "csv_records": build_delivery(1, payments=[february_record]),
    }
    JOBS[job](spark.newSession(), book(**tables), output)

    release = Release(spark, output)
    partition_df = release.read(table, [date(2024, 2, 1)])
    expected = rows_of(release[table].filter("month(created_at) = 2"))
    assert (
        rows_of(partition_df) == expected and 0 < len(expected) < release[table].count()
    )
    assert all("=2024-02-01/" in file for file in partition_df.inputFiles())
    assert release.read(table, ["1999-01-01"]).isEmpty()


def test_partition_read_fails_on_unpartitioned_table(spark, output):
    with publishing(spark, output) as release:
        release.write("table", create_range_df(spark, 1, 2, "a"))
    with pytest.raises(StorageError, match="not stored in partitions"):
        release.read("table", ["1"])
