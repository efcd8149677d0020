"""A stream's final table is independent of arrival order, batching, restarts and crashes."""

import gc
import shutil
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import datetime, timedelta
from time import monotonic, sleep

import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tests.support.results import rows_of
from tests.support.tables import append_file
from tollbook.errors import StorageError
from tollbook.sources.releases import Release
from tollbook.streaming.monitors import (
    stream_monthly_kpis,
    stream_payment_status,
    stream_provider_health,
)
from tollbook.streaming.runner import StreamOptions, read_stream
from tollbook.streaming.sightings import stream_account_activity
from tollbook.streaming.state import (
    IDS_PER_ROW,
    LATEST_IF_MARKED,
    Version,
    compute_signed_changes,
)
from tollbook.streaming.stuck_payments import build_pending_rule, stream_stuck_pending
from tollbook.streaming.totals import stream_merchant_balances, stream_tier_tracker

PAYMENT_STREAMS = [
    stream_payment_status,
    stream_tier_tracker,
    stream_merchant_balances,
    stream_stuck_pending,
]
LEDGER_STREAMS = [stream_monthly_kpis, stream_account_activity]
RATE_TABLES = {
    "subscriptions": [{}],
    "account_risk_profiles": [{}],
    "tariff_payment_conditions": [{"client_fee_rate": "0.03"}],
}


def for_each_stream(spark, scenario) -> None:
    """Run `scenario` for each payment stream in its own session.

    The streams run concurrently because small micro-batches leave most cores idle.
    """

    def run(stream) -> None:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "2")
        scenario(session, stream)

    with ThreadPoolExecutor(len(PAYMENT_STREAMS)) as pool:
        list(pool.map(run, PAYMENT_STREAMS))


def test_late_arriving_version_retracts_alert(spark, book, output):
    pending = {"payment_id": 1, "status": "pending", "updated_at": "2024-01-01"}
    source = book(
        payment_attempts=[pending, {"payment_id": 2, "updated_at": "2024-01-03"}]
    )
    assert rows_of(stream_stuck_pending(spark, source, output), "payment_id") == [(1,)]

    append_file(
        source, "payment_attempts", [{"payment_id": 1, "updated_at": "2024-01-02"}]
    )
    assert stream_stuck_pending(spark, source, output).isEmpty()


def test_advancing_event_time_triggers_alert_without_rewriting_others(
    spark, book, output
):
    old = {"payment_id": 1, "status": "pending", "updated_at": "2024-01-01"}
    recent = {"payment_id": 10**6, "status": "pending", "updated_at": "2024-01-05"}
    source = book(payment_attempts=[old, recent])
    assert rows_of(stream_stuck_pending(spark, source, output), "payment_id") == [(1,)]
    [folder] = Release(spark, output).folders("stuck_payments_changes")

    append_file(
        source, "payment_attempts", [old, {"payment_id": 2, "updated_at": "2024-01-07"}]
    )
    assert rows_of(stream_stuck_pending(spark, source, output), "payment_id") == [
        (1,),
        (10**6,),
    ]
    assert folder in Release(spark, output).folders("stuck_payments_changes")


def test_hot_key_versions_are_pruned_before_shuffle(spark, book, output):
    timestamps = (datetime(2024, 1, 1) + timedelta(seconds=n) for n in range(30_000))
    source = book(
        payment_attempts=[{"payment_id": 1, "updated_at": ts} for ts in timestamps]
    )
    stream_df = read_stream(spark, source, "payment_attempts", StreamOptions())
    version_count = spark.sparkContext.accumulator(0)

    def keep_latest(versions: list) -> list:
        version_count.add(len(versions))
        return versions[-1:]

    changes_df = compute_signed_changes(
        stream_df, LATEST_IF_MARKED._replace(keep=keep_latest), "true", "struct(status)"
    )
    writer = (
        changes_df.writeStream.outputMode("update")
        .trigger(availableNow=True)
        .format("noop")
    )
    writer.start(checkpointLocation=output).awaitTermination()
    assert 30_000 < version_count.value < 30_010


@pytest.mark.parametrize("step", [1, IDS_PER_ROW], ids=["dense_ids", "sparse_ids"])
def test_state_rows_without_output_do_not_accumulate_in_python_memory(
    spark, book, output, step
):
    session, num_state_rows = spark.newSession(), 200
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
    ids = range(0, num_state_rows * IDS_PER_ROW, step)
    source = book(payment_attempts=[{"payment_id": key} for key in ids])
    live_dataframe_count = spark.sparkContext.accumulator(0)
    signs = []

    def count_live_dataframes(versions: list) -> list:
        if versions[0].payment_id == ids[-1]:
            gc.collect()
            live_dataframe_count.add(
                sum(type(obj) is pd.DataFrame for obj in gc.get_objects())
            )
        return []

    stream_df = read_stream(session, source, "payment_attempts", StreamOptions())
    rule = LATEST_IF_MARKED._replace(decide=count_live_dataframes)
    writer = compute_signed_changes(
        stream_df, rule, "true", "struct(status)"
    ).writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda batch_df, _: signs.extend(rows_of(batch_df, "sign"))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=output
    ).awaitTermination()
    assert 0 < live_dataframe_count.value < num_state_rows / 4
    assert signs == [(0,)] * num_state_rows


@given(st.dictionaries(st.integers(-40, 40), st.booleans()), st.integers(0, 12))
def test_pruning_versions_does_not_change_pending_rule_result(events, timeout):
    rule = build_pending_rule(timeout)
    retained = []
    all_versions = []
    for event_time, is_pending in events.items():
        version = Version(1, event_time, is_pending, "")
        all_versions = sorted([*all_versions, version])
        retained = sorted(rule.keep(sorted([*retained, version])))
        assert rule.decide(retained) == rule.decide(all_versions)
        assert len(retained) <= 1 + 2 * (80 // max(timeout, 1) + 2)


def test_restart_with_different_parameters_is_rejected(spark, book, output):
    source = book(payment_attempts=[{}])
    stream_stuck_pending(spark, source, output)
    with pytest.raises(StorageError, match="after 24 hours"):
        stream_stuck_pending(spark, source, output, hours=1)


def test_mismatched_tables_and_checkpoint_are_rejected(spark, book, tmp_path):
    source = book(payment_attempts=[{}])
    own_dir = tmp_path / "own"
    other_dir = tmp_path / "other"
    for folder in (own_dir, other_dir):
        stream_tier_tracker(spark, source, str(folder))
    for case, (tables, checkpoint) in enumerate(
        [(own_dir, None), (None, own_dir), (own_dir, other_dir)]
    ):
        mixed_dir = tmp_path / f"mixed-{case}"
        if tables:
            shutil.copytree(
                tables, mixed_dir, ignore=shutil.ignore_patterns("checkpoint")
            )
        if checkpoint:
            shutil.copytree(checkpoint / "checkpoint", mixed_dir / "checkpoint")
        with pytest.raises(StorageError, match="does not belong"):
            stream_tier_tracker(spark, source, str(mixed_dir))


def test_refunding_only_payment_removes_balance_row(spark, book, output):
    source = book(payment_attempts=[{"amount": "100"}], **RATE_TABLES)
    assert rows_of(stream_merchant_balances(spark, source, output)) == [
        (1, 1, 0, 100, 3, 97)
    ]

    refund = {"amount": "100", "status": "refunded", "updated_at": "2024-02-01"}
    append_file(source, "payment_attempts", [refund])
    assert stream_merchant_balances(spark, source, output).isEmpty()


def test_refund_reverses_original_credit_after_rate_change(spark, book, output):
    source = book(payment_attempts=[{"amount": "100"}], **RATE_TABLES)
    stream_merchant_balances(spark, source, output)

    append_file(source, "subscriptions", [{"subscription_id": 2, "tariff_id": 2}])
    append_file(
        source,
        "tariff_payment_conditions",
        [{"tariff_id": 2, "client_fee_rate": "0.5"}],
    )
    refund = {"amount": "100", "status": "refunded", "updated_at": "2024-02-01"}
    append_file(source, "payment_attempts", [refund, {"amount": "10"}])
    assert rows_of(stream_merchant_balances(spark, source, output)) == [
        (1, 1, 0, 10, 5, 5)
    ]


def test_source_without_files_returns_empty_table(spark, tmp_path, output):
    (tmp_path / "payment_attempts.parquet").mkdir()
    assert stream_provider_health(spark, str(tmp_path), output).isEmpty()

    append_file(tmp_path, "payment_attempts", [{}])
    assert stream_provider_health(spark, str(tmp_path), output).count() == 4


@pytest.mark.parametrize(
    ("stream", "totals"),
    [
        (stream_tier_tracker, ["successful_payments", "monthly_volume"]),
        (stream_merchant_balances, ["priced_payments", "gross_payment_volume"]),
    ],
)
def test_polling_stream_processes_new_files_until_stopped(
    spark, book, output, stream, totals
):
    source = book(payment_attempts=[{"amount": "5"}], **RATE_TABLES)

    def wait_for_release(number: int) -> None:
        deadline = monotonic() + 120
        while Release(spark, output).number < number:
            assert monotonic() < deadline and not future.done()
            sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream, spark, source, output, pace=StreamOptions(poll_seconds=1)
        )
        try:
            wait_for_release(1)
            append_file(source, "payment_attempts", [{"payment_id": 2, "amount": "7"}])
            wait_for_release(2)
            spark.streams.active[0].processAllAvailable()
        finally:
            while not wait([future], timeout=0.2).done:
                for query in spark.streams.active:
                    query.stop()
    assert rows_of(future.result(), *totals) == [(2, 12)]
