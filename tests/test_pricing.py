from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support.results import rows_of
from tollbook.errors import DataError
from tollbook.model.schemas import MONTHLY_PRICING, get_delivery_schema
from tollbook.plans.pricing import run
from tollbook.plans.pricing.risk_scoring import score_risk_profiles
from tollbook.plans.pricing.run import (
    monthly_pricing,
    price_load_and_report,
    price_payments,
)
from tollbook.plans.quality.reconciliation import booked_fee_audit
from tollbook.sources.releases import Release
from tollbook.streaming.totals import stream_merchant_balances

FEE_COLUMNS = [
    name for name in get_delivery_schema("payments") if name.endswith("_amount")
]

PRICING_TABLES = {
    "subscriptions": [{"paid_till": "2024-06-01"}, {"account_id": 2}],
    "account_risk_profiles": [{"risk_surcharge_rate": "0.004"}],
    "tariff_payment_conditions": [
        {"payment_system_id": 1, "client_fee_rate": "0.025"},
        {"payment_system_id": 2, "client_fee_rate": "0.021"},
        {"payment_system_id": 3, "client_fee_rate": "0.001"},
    ],
    "payment_system_volume_tiers": [
        {"payment_system_id": 1, "provider_cost_rate": "0.025"},
        {
            "payment_system_id": 2,
            "provider_cost_rate": "0.014",
            "max_monthly_volume": "100",
        },
        {"payment_system_id": 3, "provider_cost_rate": "0.006"},
    ],
}
PAYMENT_FEED = [
    {"amount": "1000000"},
    {"amount": "1.00", "payment_system_id": 2},
    {"amount": "50", "status": "refunded", "is_deleted": None},
    {"amount": None},
    {"amount": "100", "payment_system_id": 2, "created_at": "2024-02-01"},
    {"amount": "1", "created_at": "2024-06-01"},
    {"amount": "1", "account_id": 2},
    {"amount": "1", "payment_system_id": 3},
    {"amount": "1", "created_at": "2024-03-01", "status": "failed"},
]


def test_pricing_splits_fees_and_quarantines_invalid_payments(spark, book, output):
    priced_df = price_payments(
        spark, book(payment_attempts=PAYMENT_FEED, **PRICING_TABLES), output
    )
    assert rows_of(priced_df, "payment_id", *FEE_COLUMNS) == [
        (1, 29_000, 25_000, 4_000, 971_000),
        (2, Decimal("0.03"), Decimal("0.01"), Decimal("0.01"), Decimal("0.98")),
        (3, 0, 0, 0, 0),
    ]
    release = Release(spark, output)
    assert rows_of(release["pricing_rejects"], "payment_id", "reason") == [
        (4, "bad_amount"),
        (5, "no_tier"),
        (6, "no_subscription"),
        (7, "missing_rate"),
        (8, "fee_below_cost"),
        (9, "missing_rate"),
    ]
    assert rows_of(release["months_without_tier"]) == [(2, date(2024, 2, 1), 100)]
    assert rows_of(release[MONTHLY_PRICING], "monthly_pricing_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert all(
        "payment_month=2024-01-01" in file for file in release["payments"].inputFiles()
    )


def test_rate_overflow_does_not_fail_jobs(spark, book, output):
    overrides = {"account_risk_profiles": [{"risk_surcharge_rate": "9.975"}]}
    source = book(
        payments=[{"amount": "2"}],
        payment_attempts=[{"amount": "2"}],
        **PRICING_TABLES | overrides,
    )
    assert rows_of(booked_fee_audit(spark, source), "due_fee") == [(20,)]
    assert rows_of(stream_merchant_balances(spark, source), "payout_balance") == [
        (-18,)
    ]
    assert price_payments(spark, source, output).isEmpty()
    assert rows_of(Release(spark, output)["pricing_rejects"], "reason") == [
        ("rate_too_large",)
    ]


def test_include_idle_prices_zero_volume_month_at_lowest_tier(spark, book):
    source = book(payment_attempts=PAYMENT_FEED[-1:], **PRICING_TABLES)
    pricing_df = monthly_pricing(spark, source, include_idle=True)
    assert rows_of(pricing_df) == [(1, 1, date(2024, 3, 1), 0, 1, Decimal("0.025"))]


def test_strict_mode_fails_without_publishing(spark, book, output):
    with pytest.raises(DataError, match="bad_amount"):
        price_payments(
            spark,
            book(payment_attempts=PAYMENT_FEED[:4], **PRICING_TABLES),
            output,
            strict=True,
        )
    assert not Release(spark, output)


@pytest.mark.parametrize(
    "table", ["account_risk_profiles", "tariff_payment_conditions"]
)
def test_duplicate_rates_raise_data_error(spark, book, table):
    source = book(
        payment_attempts=PAYMENT_FEED,
        **PRICING_TABLES | {table: 2 * PRICING_TABLES[table]},
    )
    with pytest.raises(DataError, match=table):
        price_payments(spark, source)


def test_pipeline_can_be_rerun_after_failed_load(spark, book, output, monkeypatch):
    source = book(payment_attempts=PAYMENT_FEED, **PRICING_TABLES)
    with monkeypatch.context() as patch:
        original_read = run.read_table_csv
        patch.setattr(
            run, "read_table_csv", lambda *args: original_read(*args).limit(1)
        )
        with pytest.raises(DataError, match="changed between export and load"):
            price_load_and_report(spark, source, output)
    assert not Release(spark, output)

    report_df = price_load_and_report(spark, source, output)
    assert rows_of(report_df, "all_attempts", "total_client_fees") == [
        (3, Decimal("29000.03"))
    ]
    release = Release(spark, output)
    margins = rows_of(release["payments"], "payment_id", "platform_margin_rate")
    assert margins == [
        (1, Decimal("0.004")),
        (2, Decimal("0.011")),
        (3, Decimal("0.004")),
    ]
    for table in ("payments", MONTHLY_PRICING):
        files = Path(release.attachments[f"{table}.csv"]).glob("*.csv")
        headers = {file.read_text().split("\n")[0] for file in files}
        assert headers == {",".join(get_delivery_schema(table))}


def test_accounts_with_unknown_segment_or_size_are_quarantined(spark, book, output):
    accounts = [
        {"business_segment": "Travel", "company_size": "small"},
        {"business_segment": "education", "company_size": "small"},
        {"business_segment": "saas", "company_size": None},
    ]
    profiles_df = score_risk_profiles(spark, book(accounts=accounts), output)
    assert rows_of(profiles_df, "risk_profile_id", "account_id", "risk_level") == [
        (1, 2, "medium")
    ]
    unscored_rows = rows_of(
        Release(spark, output)["unscored_accounts"], "account_id", "reason"
    )
    assert unscored_rows == [(1, "unknown_segment"), (3, "unknown_size")]
