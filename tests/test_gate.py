"""Tests for data quality checks whose counts are collected during the write."""

import pytest
from pyspark import TaskContext

from tests.support.results import rows_of
from tollbook.errors import DataError
from tollbook.operators.counting import ConditionCounter
from tollbook.plans.ledger import booking
from tollbook.plans.loading.export import export_model_csv
from tollbook.plans.quality.gate import publish_gated_book
from tollbook.sources.partitions import write_book_table
from tollbook.sources.releases import Release, publishing
from tollbook.sources.tables import read_table

VALID_PAYMENT = {"platform_margin_rate": "0"}
UNBALANCED_PAYMENT = VALID_PAYMENT | {"amount": "5"}
OTHER_TABLES = dict.fromkeys(
    [
        *(
            "accounts",
            "payment_systems",
            "payment_system_volume_tiers",
            "tariffs",
            "subscriptions",
        ),
        *("tariff_payment_conditions", "account_risk_profiles", "checkout_requests"),
    ],
    [{}],
)


def test_failed_check_blocks_publishing_unless_within_tolerance(spark, book, output):
    check_results_df = publish_gated_book(
        spark, book(payments=[VALID_PAYMENT], **OTHER_TABLES), output
    )
    assert set(rows_of(check_results_df, "passed", "published")) == {(True, True)}

    invalid_source = book(payments=[VALID_PAYMENT, UNBALANCED_PAYMENT], **OTHER_TABLES)
    failed_checks_df = publish_gated_book(spark, invalid_source, output).filter(
        "NOT passed"
    )
    assert rows_of(failed_checks_df) == [("invalid_merchant_net_rows", 1, False, False)]
    with pytest.raises(DataError, match=r"invalid_merchant_net_rows \(1\)"):
        publish_gated_book(spark, invalid_source, output, strict=True)
    assert Release(spark, output)["payments"].count() == 1

    publish_gated_book(
        spark, invalid_source, output, tolerated={"invalid_merchant_net_rows": 1}
    )
    release = Release(spark, output)
    assert release.read("payments", ["2024-01-01"]).count() == 2
    assert set(release) == {*OTHER_TABLES, "payments", "expectations"}


def test_gated_export_rejects_dataset_with_failed_expectations(spark, book, output):
    source = book(
        payments=[VALID_PAYMENT | {"platform_fee_amount": "-1"}], **OTHER_TABLES
    )
    with pytest.raises(DataError, match="platform_fee_not_negative"):
        export_model_csv(spark, source, output, gated=True)
    assert not Release(spark, output).attachments


def test_booking_with_unreconciled_fees_is_not_published(
    spark, book, output, monkeypatch
):
    original_split_fees = booking.split_fees
    monkeypatch.setattr(
        booking,
        "split_fees",
        lambda df: original_split_fees(df).replace(5, 4, "merchant_net_amount"),
    )
    source = book(payment_attempts=[{"amount": "5"}], **OTHER_TABLES)
    with pytest.raises(DataError, match="'invalid_merchant_net_rows': 1"):
        booking.book_feed_into_ledger(spark, source, output)
    assert not Release(spark, output)


def test_retried_write_task_does_not_double_count_rows(spark, awkward, output):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    def count_and_inject_failure(df):
        return counter.watch(df).mapInArrow(fail_first_attempt, df.schema)

    payments_df = read_table(spark, awkward, "payments")
    counter = ConditionCounter({"rows": "true"})
    with publishing(spark, output) as release:
        stored_df = write_book_table(
            release, "payments", payments_df, count_and_inject_failure
        )
    assert counter.counts["rows"] == stored_df.count() == payments_df.count()
