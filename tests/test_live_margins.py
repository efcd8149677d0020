from decimal import Decimal

from tests.support.results import rows_of
from tests.support.tables import append_file
from tests.support.worked_book import parse_cells
from tollbook.sources.releases import Release
from tollbook.streaming.live_tables import read_live_tables
from tollbook.streaming.margins import stream_provider_margins
from tollbook.streaming.runner import StreamOptions

# Merchants pay 3%. The provider charges 2% if monthly volume is below 1000, else 1% if below 5000.
RATE_TABLES = {
    "subscriptions": [{}],
    "account_risk_profiles": [{}],
    "tariff_payment_conditions": [{"client_fee_rate": "0.03"}],
    "payment_system_volume_tiers": [
        {
            "min_monthly_volume": low,
            "max_monthly_volume": high,
            "provider_cost_rate": rate,
        }
        for low, high, rate in [(0, 1000, "0.02"), (1000, 5000, "0.01")]
    ],
}
METRIC_COLUMNS = [
    "successful_payments",
    "held_payments",
    "monthly_volume",
    "platform_transaction_revenue",
]


def assert_journal(spark, output: str, expected: str) -> None:
    journal_df = read_live_tables(Release(spark, output))["margin_journal"]
    assert rows_of(journal_df, "release_no", "entry", "amount") == [
        (int(release_no), entry, Decimal(amount))
        for release_no, entry, amount in parse_cells(expected)
    ]


def test_tier_upgrade_and_downgrade_reprice_entire_month(spark, book, output):
    source = book(**RATE_TABLES, payment_attempts=[{"payment_id": 1, "amount": "900"}])
    append_file(source, "payment_attempts", [{"payment_id": 2, "amount": "200"}])
    refund = {
        "payment_id": 2,
        "amount": "200",
        "status": "refunded",
        "updated_at": "2024-03-01",
    }
    held_payment = {"payment_id": 3, "amount": "50", "account_id": None}
    append_file(
        source,
        "payment_attempts",
        [refund, held_payment, {"payment_id": 4, "amount": "-7"}],
    )

    margins_df = stream_provider_margins(
        spark, source, output, pace=StreamOptions(files_per_batch=1)
    )
    assert rows_of(margins_df, *METRIC_COLUMNS) == [(2, 1, 950, 8)]
    assert_journal(
        spark,
        output,
        """
        1 client_fees    27
        1 provider_cost -18
        2 client_fees     6
        2 provider_cost  -2
        2 tier_true_up    9
        3 client_fees    -6
        3 provider_cost   3
        3 tier_true_up  -11
        """,
    )


def test_month_with_no_payments_or_no_matching_tier_accrues_no_cost(
    spark, book, output
):
    source = book(**RATE_TABLES, payment_attempts=[{"amount": "100"}])
    stream_provider_margins(spark, source, output)
    corrected_payment = {
        "amount": "6000",
        "created_at": "2024-02-01",
        "updated_at": "2024-02-02",
    }
    append_file(source, "payment_attempts", [corrected_payment])

    assert rows_of(stream_provider_margins(spark, source, output), *METRIC_COLUMNS) == [
        (1, 0, 6000, None)
    ]
    assert_journal(
        spark,
        output,
        """
        1 client_fees     3
        1 provider_cost  -2
        2 client_fees    -3
        2 client_fees   180
        2 provider_cost   2
        """,
    )
