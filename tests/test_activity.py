from datetime import date, timedelta
from random import Random

import pytest

from tests.support.results import assert_matches_sql, in_order, rows_of
from tests.support.tables import append_file
from tests.support.worked_book import table
from tollbook.catalog import REPORTS, get_reference_sql
from tollbook.cli import main
from tollbook.errors import StorageError
from tollbook.model.schemas import ACCOUNT_ACTIVITY
from tollbook.operators.activity import compute_rolling_distinct_counts
from tollbook.plans.loading.user_sql import run_sql
from tollbook.plans.merchants.activity import (
    active_accounts,
    provider_merchant_flows,
    publish_account_activity,
)
from tollbook.sources.inputs import open_inputs
from tollbook.sources.releases import Release
from tollbook.streaming.runner import StreamOptions
from tollbook.streaming.sightings import stream_account_activity

# Merchant 1 adds a provider and drops its first; 2 is inactive in February; 3 is new in February.
QUARTER_PAYMENTS = table("""
    account_id payment_system_id created_at
    1          1                 2024-01-31T23:59:59
    2          1                 2024-01-10
    1          1                 2024-02-01
    1          2                 2024-02-29T23:59:59
    3          2                 2024-02-10
    1          2                 2024-03-01
    2          2                 2024-03-10
""")


def test_merchant_flows_count_retention_acquisition_and_churn(spark, book):
    flows = rows_of(provider_merchant_flows(spark, book(payments=QUARTER_PAYMENTS)))
    # Counts by provider and month: active, retained, new, returned, won, lost, lapsed, exclusive.
    assert {(provider, month.month): counts for provider, month, *counts in flows} == {
        (1, 1): [2, 0, 2, 0, 0, 0, 0, 2],
        (1, 2): [1, 1, 0, 0, 0, 0, 1, 0],
        (1, 3): [0, 0, 0, 0, 0, 1, 0, 0],
        (2, 2): [2, 0, 1, 0, 1, 0, 0, 1],
        (2, 3): [2, 1, 0, 1, 0, 0, 1, 2],
        (None, 1): [2, 0, 2, 0, 0, 0, 0, 2],
        (None, 2): [2, 1, 1, 0, 0, 0, 1, 1],
        (None, 3): [2, 1, 0, 1, 0, 0, 1, 2],
    }


def test_custom_windows_match_set_counts_for_sparse_and_extreme_ids(spark, book):
    rng, windows = Random(3), [2, 90, 3]
    account_ids = [-(2**63), -65, -64, -1, 0, 62, 63, 64, 127, 10**12, 2**63 - 1]
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(400)]
    events = [
        (rng.choice(account_ids), rng.choice(days[:40] + days[-40:]))
        for _ in range(150)
    ]
    source = book(
        payments=[
            {"account_id": account_id, "created_at": day} for account_id, day in events
        ]
    )

    def count_active_accounts(day: date, window: int) -> int:
        return len(
            {
                account_id
                for account_id, event_day in events
                if 0 <= (day - event_day).days < window
            }
        )

    last_day = max(day for _, day in events)
    assert rows_of(active_accounts(spark, source, windows=windows)) == in_order(
        (provider, day, *(count_active_accounts(day, window) for window in windows))
        for provider in (1, None)
        for day in days
        if day <= last_day and count_active_accounts(day, max(windows))
    )
    flows_df = provider_merchant_flows(spark, source)
    assert_matches_sql(
        flows_df.columns,
        flows_df.collect(),
        source,
        get_reference_sql(provider_merchant_flows),
    )


def test_rolling_counts_do_not_duplicate_bitmaps_per_window(spark):
    def get_max_output_rows(node) -> int:
        metric = node.metrics().get("numOutputRows")
        children = node.children()
        child_row_counts = (
            get_max_output_rows(children.apply(i)) for i in range(children.size())
        )
        return max(
            [metric.get().value() if metric.isDefined() else 0, *child_row_counts]
        )

    session, num_blocks = spark.newSession(), 5000
    session.conf.set("spark.sql.adaptive.enabled", "false")
    bitmaps_df = session.range(num_blocks).selectExpr(
        "id % 2 AS provider", "DATE '2024-01-01' AS day", "id AS block", "3L AS members"
    )
    counts_df = compute_rolling_distinct_counts(
        bitmaps_df, "provider", "day", {"daily": 1, "weekly": 7, "monthly": 30}
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (
            provider,
            date(2024, 1, day),
            num_blocks * (day <= 1),
            num_blocks * (day <= 7),
            num_blocks,
        )
        for provider in (0, 1)
        for day in range(1, 31)
    ]
    assert (
        get_max_output_rows(counts_df._jdf.queryExecution().executedPlan())
        == num_blocks
    )


@pytest.mark.parametrize("windows", [[], [7, 0]])
def test_rejects_missing_or_zero_length_windows(spark, empty, windows):
    with pytest.raises(ValueError, match="one day"):
        active_accounts(spark, empty, windows=windows)


def test_reports_require_only_the_activity_store(spark, awkward, output):
    publish_account_activity(spark, awkward, output)
    for report in (active_accounts, provider_merchant_flows):
        result_df = report(spark, open_inputs(spark, [output]))
        assert_matches_sql(
            result_df.columns, result_df.collect(), awkward, get_reference_sql(report)
        )


def test_refresh_overwrites_only_selected_months_including_empty_ones(
    spark, book, output
):
    publish_account_activity(spark, book(payments=QUARTER_PAYMENTS), output)
    january_partition, *_ = Release(spark, output).folders(ACCOUNT_ACTIVITY)

    restated_source = book(payments=[*QUARTER_PAYMENTS[:2], QUARTER_PAYMENTS[-2]])
    refresh_args = ["--output", output, "--months", "2024-02-01", "2024-03-15"]
    assert (
        main(["publish_account_activity", "--input", restated_source, *refresh_args])
        == 0
    )
    release = Release(spark, output)
    assert release.folders(ACCOUNT_ACTIVITY)[0] == january_partition
    result_df = active_accounts(spark, release)
    assert_matches_sql(
        result_df.columns,
        result_df.collect(),
        restated_source,
        get_reference_sql(active_accounts),
    )


def test_incremental_refresh_requires_existing_store(spark, empty, output):
    with pytest.raises(StorageError, match="all months"):
        publish_account_activity(spark, empty, output, months=[date(2024, 1, 1)])
    assert not Release(spark, output)


def test_ledger_overlay_overrides_activity_store(spark, book, output):
    publish_account_activity(spark, book(payments=QUARTER_PAYMENTS), output)
    ledger_dir = book(payments=[{}])
    assert (
        provider_merchant_flows(spark, open_inputs(spark, [ledger_dir, output])).count()
        == 2
    )
    assert (
        provider_merchant_flows(spark, open_inputs(spark, [output, ledger_dir])).count()
        == 8
    )


def test_streaming_store_handles_duplicate_and_out_of_order_payments(
    spark, book, output
):
    source = book()
    for payment in [*reversed(QUARTER_PAYMENTS), *QUARTER_PAYMENTS[:3]]:
        append_file(source, "payments", [payment])
    stream_account_activity(
        spark, source, output, pace=StreamOptions(files_per_batch=1)
    )
    release = Release(spark, output)
    # Nine batches were compacted into one partition; each later batch wrote only its own row.
    assert list(release.notes["account_activity_changes"].values()) == [
        len(QUARTER_PAYMENTS),
        1,
        1,
    ]

    [flows_df] = run_sql(
        spark, output, "SELECT * FROM provider_merchant_flows", reports=REPORTS
    )
    active_accounts_df = active_accounts(spark, open_inputs(spark, [output]))
    for report, result_df in [
        (provider_merchant_flows, flows_df),
        (active_accounts, active_accounts_df),
    ]:
        assert_matches_sql(
            result_df.columns, result_df.collect(), source, get_reference_sql(report)
        )
