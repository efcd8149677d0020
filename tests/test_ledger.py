from datetime import date
from decimal import Decimal

import pytest

from tests.support.results import in_order, rows_of
from tests.support.tables import append_file
from tests.support.worked_book import EXAMPLE_TABLES
from tollbook.errors import DataError
from tollbook.plans.ledger import booking, restatement
from tollbook.plans.ledger.booking import book_feed_into_ledger
from tollbook.plans.ledger.publication import publish_checked_ledger
from tollbook.plans.ledger.restatement import restate_touched_months
from tollbook.plans.ledger.upserts import (
    append_payments_with_ids,
    merge_attempts_into_ledger,
)
from tollbook.plans.reports.monthly import monthly_kpis
from tollbook.sources.releases import Draft, Release
from tollbook.sources.tables import read_table

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))

TIERS = [
    {"max_monthly_volume": "150", "provider_cost_rate": "0.03"},
    {"min_monthly_volume": "150", "provider_cost_rate": "0.02"},
]


def test_merge_is_idempotent(spark, book, output):
    source = book(
        payments=[{"account_id": None}, {}, {}],
        payment_attempts=[
            {"account_id": None, "is_deleted": None},
            {"status": "refunded"},
            {"amount": None, "status": "failed"},
            {"amount": "7"},
        ],
    )
    merged_df = merge_attempts_into_ledger(spark, source, output)
    assert rows_of(merged_df, "payment_id", "status", "merge_action") == [
        (1, "succeeded", "unchanged"),
        (2, "refunded", "updated"),
        (3, "succeeded", "unchanged"),
        (4, "succeeded", "inserted"),
    ]
    assert rows_of(Release(spark, output)["quarantined_versions"], "payment_id") == [
        (3,)
    ]

    feed_df = read_table(spark, source, "payment_attempts")
    rerun_df = merge_attempts_into_ledger(
        spark, {"payments": merged_df, "payment_attempts": feed_df}, output
    )
    assert rows_of(rerun_df) == [(*row[:-1], "unchanged") for row in rows_of(merged_df)]


def test_incremental_append_adds_only_new_payments(spark, book, output):
    source = book(
        payments=[{"payment_id": 10}],
        payment_attempts=[
            {"payment_id": 10},
            {"payment_id": 70},
            {"payment_id": 80, "created_at": JANUARY},
        ],
    )
    first_df = append_payments_with_ids(spark, source, output)
    assert rows_of(first_df, "payment_id", "source_payment_id") == [(11, 80), (12, 70)]

    # Source ID 11 and the generated ledger ID 11 refer to different payments.
    append_file(source, "payment_attempts", [{"payment_id": 11}, {"payment_id": 70}])
    second_df = append_payments_with_ids(spark, source, output)
    assert rows_of(second_df, "payment_id", "source_payment_id") == [
        (11, 80),
        (12, 70),
        (13, 11),
    ]
    release = Release(spark, output)
    assert release["appended_ledger"].count() == 4
    assert release.notes["next_payment_id"] == 14


def test_append_includes_newly_booked_payments_and_raises_on_id_collision(
    spark, book, output
):
    source = book(payments=[{"payment_id": 10}], payment_attempts=[{"payment_id": 70}])
    append_payments_with_ids(spark, source, output)
    append_file(source, "payments", [{"payment_id": 12}, {"payment_id": 90}])
    append_file(source, "payment_attempts", [{"payment_id": 90}, {"payment_id": 95}])
    appended_df = append_payments_with_ids(spark, source, output)
    assert rows_of(appended_df, "payment_id", "source_payment_id") == [
        (11, 70),
        (91, 95),
    ]
    ledger_df = Release(spark, output)["appended_ledger"]
    assert rows_of(ledger_df, "payment_id") == [(10,), (11,), (12,), (90,), (91,)]

    append_file(source, "payments", [{"payment_id": 91}])
    with pytest.raises(DataError, match="payment 91"):
        append_payments_with_ids(spark, source, output)


def test_late_payment_crossing_tier_threshold_updates_reports(
    spark, book, output, monkeypatch
):
    source = book(**EXAMPLE_TABLES)
    book_feed_into_ledger(spark, source, output)
    original_split_fees = booking.split_fees
    monkeypatch.setattr(
        booking,
        "split_fees",
        lambda df: original_split_fees(df).replace(0, 1, "platform_fee_amount"),
    )
    with pytest.raises(DataError, match="do not reconcile"):
        book_feed_into_ledger(spark, source, output)

    release = Release(spark, output)
    report_df = monthly_kpis(spark, release)
    revenues = rows_of(report_df, "payment_month", "platform_transaction_revenue")
    assert revenues == [(JANUARY, 4), (FEBRUARY, Decimal("10.60")), (MARCH, None)]
    assert release["payments"].dtypes == read_table(spark, source, "payments").dtypes
    assert rows_of(release.read("payments", [str(MARCH)]), "payment_id") == [(7,)]
    rejected = rows_of(release["rejected_versions"], "payment_id", "reason")
    assert rejected == [(5, "bad_amount"), (9, "no_subscription")]
    volumes = rows_of(
        release["booked_monthly_pricing"], "monthly_pricing_id", "monthly_volume"
    )
    assert volumes == [(2, 400), (3, 1000), (4, Decimal("110.50"))]


@pytest.mark.parametrize(
    ("payments", "expected"),
    [
        ([], [(1, "inserted")]),
        (
            [{}, {}, {"payment_id": 1}, {"payment_id": None}, {"created_at": MARCH}],
            [
                (1, "replaced"),
                (1, "replaced"),
                (2, "repriced"),
                (5, "kept"),
                (None, "repriced"),
            ],
        ),
    ],
)
def test_booking_actions_with_null_duplicate_and_skipped_ids(
    spark, book, payments, expected
):
    source = book(
        payments=payments,
        payment_attempts=[
            {"payment_id": 1},
            {"payment_id": 2, "amount": "-1"},
            {"payment_id": 3, "amount": "10"},
            {"payment_id": 6},
            {"payment_id": None},
        ],
        subscriptions=[{}],
        account_risk_profiles=[{}],
        tariff_payment_conditions=[{"client_fee_rate": "0.05"}],
        payment_system_volume_tiers=TIERS,
    )
    added_rows = [(3, "inserted"), (6, "inserted"), (None, "repriced")]
    booked_df = book_feed_into_ledger(spark, source)
    assert rows_of(booked_df, "payment_id", "booking_action") == in_order(
        expected + added_rows
    )


def test_interrupted_restatement_resumes_with_remaining_months(
    spark, book, output, monkeypatch
):
    source = book(
        payments=[
            {"created_at": month, "amount": "100"}
            for month in (JANUARY, FEBRUARY, MARCH)
        ],
        payment_attempts=[{"payment_id": 2, "created_at": JANUARY, "amount": "50"}],
        payment_system_volume_tiers=TIERS,
    )
    original_commit = Draft.commit

    def commit_once(draft: Draft) -> None:
        if draft.number > 1:
            raise InterruptedError
        original_commit(draft)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "commit", commit_once)
        restate_touched_months(spark, source, output, months_per_step=1)
    assert rows_of(
        Release(spark, output)[restatement.RESTATED_PRICING_TABLE], "pricing_month"
    ) == [(JANUARY,)]

    result_df = restate_touched_months(spark, source, output, months_per_step=1)
    assert rows_of(result_df, "pricing_month", "restated_volume", "restated_cost") == [
        (JANUARY, 150, 3),
        (FEBRUARY, 0, 0),
    ]
    release = Release(spark, output)
    assert release.number == 2
    restated_fees = rows_of(
        release[restatement.RESTATED_PAYMENTS_TABLE],
        "payment_id",
        "payment_system_fee_amount",
    )
    assert restated_fees == [(1, 2), (2, 1)]


def test_redated_payment_is_removed_from_previously_restated_month(spark, book, output):
    source = book(
        payments=[{"created_at": JANUARY, "amount": "100"}],
        payment_attempts=[{"payment_id": 2, "created_at": JANUARY, "amount": "50"}],
        payment_system_volume_tiers=TIERS,
    )
    restate_touched_months(spark, source, output)
    redated_payment = {
        "payment_id": 2,
        "created_at": MARCH,
        "amount": "50",
        "updated_at": MARCH,
    }
    append_file(source, "payment_attempts", [redated_payment])

    assert rows_of(restate_touched_months(spark, source, output), "pricing_month") == [
        (MARCH,)
    ]
    restated_df = Release(spark, output)[restatement.RESTATED_PAYMENTS_TABLE]
    assert rows_of(
        restated_df, "payment_id", "pricing_month", "payment_system_fee_amount"
    ) == [
        (1, JANUARY, 3),
        (2, MARCH, Decimal("1.50")),
    ]


def test_publish_partitions_ledger_by_month_and_quarantines_invalid_rows(
    spark, book, output
):
    rates = {
        "client_fee_rate": "0.03",
        "provider_cost_rate": "0.02",
        "platform_margin_rate": "0.5",
    }
    source = book(
        payments=[
            rates,
            {"created_at": MARCH},
            {"account_id": None, "amount": "-1"},
            {"tariff_id": 9},
        ],
        accounts=[{}],
        payment_systems=[{}],
        tariffs=[{}],
    )
    publish_checked_ledger(spark, source, output)
    release = Release(spark, output)
    stored_df = release["payments"].selectExpr("*", "input_file_name() AS file")
    [(payment_id, margin, file_path)] = rows_of(
        stored_df.filter("payment_month = '2024-01-01'"),
        "payment_id",
        "platform_margin_rate",
        "file",
    )
    assert (payment_id, margin) == (
        1,
        Decimal("0.01"),
    ) and "payment_month=2024-01-01" in file_path
    assert rows_of(release["quarantined_payments"], "payment_id", "broken_rules") == [
        (3, ["unknown_account", "amount"]),
        (4, ["unknown_tariff"]),
    ]
