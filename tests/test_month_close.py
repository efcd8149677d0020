from datetime import date, datetime
from decimal import Decimal

from tests.support.awkward import generate_edge_case_tables
from tests.support.results import rows_of
from tests.support.worked_book import table
from tollbook.cli import main
from tollbook.functions.columns import aliased_columns
from tollbook.operators.tiers import PROVIDER_MONTH_KEY
from tollbook.plans.providers.month_close import provider_invoices, tier_crossings
from tollbook.streaming.totals import stream_tier_tracker

# January reaches the cheaper tier, drops out on a refund exactly at month close, and re-enters it
# on a late-arriving payment. One payment version is duplicated.
JANUARY_TABLES = {
    "payment_attempts": table("""
        payment_id amount status    updated_at
        3          70     succeeded 2024-03-20
        2          50     refunded  2024-02-06
        1          60     succeeded 2024-01-15
        2          50     pending   2024-01-15
        2          50     succeeded 2024-01-17
        2          50     succeeded 2024-01-17
    """),
    "payment_system_volume_tiers": table("""
        min_monthly_volume max_monthly_volume provider_cost_rate
        0                  100                0.2
        100                -                  0.1
    """),
}


def test_late_changes_are_billed_at_next_close(spark, book):
    invoices_df = provider_invoices(spark, book(**JANUARY_TABLES))
    amount_columns = ["volume_change", "volume_cost", "tier_true_up", "amount_due"]
    assert rows_of(
        invoices_df, "closes_on", "line_type", "volume_tier_id", *amount_columns
    ) == [
        (date(2024, 2, 6), "invoice", 2, 110, 11, 0, 11),
        (date(2024, 3, 6), "adjustment", 1, -50, -10, 11, 1),
        (date(2024, 4, 6), "adjustment", 2, 70, 7, -6, 1),
    ]


def test_longer_grace_period_includes_refund_in_invoice(spark, book):
    invoices_df = provider_invoices(spark, book(**JANUARY_TABLES), grace_days=6)
    expected = [(date(2024, 2, 7), 12), (date(2024, 4, 7), 1)]
    assert rows_of(invoices_df, "closes_on", "amount_due") == expected


def test_rejects_negative_grace_days(spark, empty, capsys):
    assert main(["provider_invoices", "--input", empty, "--grace-days", "-1"]) == 1
    assert "before it ends" in capsys.readouterr().err


def test_tier_crossings_track_entry_exit_and_reentry(spark, book):
    crossings_df = tier_crossings(spark, book(**JANUARY_TABLES))
    columns = [
        "entered_on",
        "left_on",
        "volume_tier_id",
        "tier_true_up",
        "after_month_end",
    ]
    assert rows_of(crossings_df, *columns) == [
        (date(2024, 1, 15), date(2024, 1, 17), 1, None, False),
        (date(2024, 1, 17), date(2024, 2, 6), 2, -6, False),
        (date(2024, 2, 6), date(2024, 3, 20), 1, 11, True),
        (date(2024, 3, 20), None, 2, -6, True),
    ]


def test_reassigned_payment_credits_old_provider_month_and_bills_new_one(spark, book):
    update = {
        "payment_system_id": 2,
        "created_at": "2024-02-01",
        "updated_at": "2024-02-10",
    }
    versions = [
        {"payment_id": 1, "amount": "10.05"} | change for change in ({}, update)
    ]
    tiers = [{"payment_system_id": key, "provider_cost_rate": "0.1"} for key in (1, 2)]
    source = book(payment_attempts=versions, payment_system_volume_tiers=tiers)
    invoices_df = provider_invoices(spark, source)
    cost = Decimal("1.01")
    assert rows_of(
        invoices_df, "payment_system_id", "closes_on", "volume_tier_id", "amount_due"
    ) == [
        (1, date(2024, 2, 6), 1, cost),
        (1, date(2024, 3, 6), None, -cost),
        (2, date(2024, 3, 6), 2, cost),
    ]


def test_late_versions_adjust_existing_ledger_volume(spark, book):
    feed = table("""
        payment_id amount status    updated_at
        3          10     succeeded 2024-02-20
        2          30     refunded  2024-03-20
    """)
    ledger = [{"amount": "80"}, {"amount": "30"}]
    invoices_df = provider_invoices(
        spark, book(**JANUARY_TABLES | {"payment_attempts": feed}, payments=ledger)
    )
    assert rows_of(
        invoices_df, "closes_on", "monthly_volume", "volume_tier_id", "amount_due"
    ) == [
        (date(2024, 2, 6), 110, 2, 11),
        (date(2024, 3, 6), 120, 2, 1),
        (date(2024, 4, 6), 90, 1, 6),
    ]


def test_closed_invoice_lines_are_immutable_and_match_stream_totals_at_close(
    spark, book
):
    tables = generate_edge_case_tables(seed=21) | {"payments": []}
    cutoff = datetime(2024, 4, 6)
    past_attempts = [
        row for row in tables["payment_attempts"] if row["updated_at"] < cutoff
    ]
    past_source = book(**tables | {"payment_attempts": past_attempts})
    full_source = book(**tables)
    is_closed = f"closes_on <= DATE '{cutoff.date()}'"
    closed_df = provider_invoices(spark, full_source).filter(is_closed)
    assert (
        rows_of(closed_df)
        == rows_of(provider_invoices(spark, past_source).filter(is_closed))
        != []
    )

    billed_df = closed_df.groupBy(*PROVIDER_MONTH_KEY).sum(
        "payments_change", "volume_change", "amount_due"
    )
    cost = aliased_columns(
        cost="coalesce(round(monthly_volume * provider_cost_rate, 2), 0)"
    )
    tracker_df = stream_tier_tracker(spark, past_source).filter(
        "pricing_month <= DATE '2024-03-01'"
    )
    tracker_df = tracker_df.select(
        *PROVIDER_MONTH_KEY, "successful_payments", "monthly_volume", *cost
    )
    assert [row for row in rows_of(billed_df) if any(row[2:])] == rows_of(tracker_df)
