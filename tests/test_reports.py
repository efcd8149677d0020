"""Test reports and analyses: worked examples, options and publishing."""

from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.results import rows_of, run_sql
from tests.support.worked_book import EXAMPLE_TABLES
from tollbook.catalog import JOBS, get_reference_sql
from tollbook.errors import DataError
from tollbook.model.schemas import MODEL_SCHEMAS
from tollbook.plans.merchants.advice import tariff_break_even
from tollbook.plans.merchants.lifecycle import split_account_periods
from tollbook.plans.merchants.statements import merchant_monthly_statements
from tollbook.plans.providers.costing import graduated_provider_cost
from tollbook.plans.quality.audits import dataset_expectations
from tollbook.plans.reports.dashboard import dashboard_cube
from tollbook.plans.reports.packs import REPORT_PACKS, publish_kpi_packs
from tollbook.plans.reports.summaries import summarize_ledger, with_shared_totals
from tollbook.plans.revenue.changes import monthly_driver_tree, revenue_bridge
from tollbook.plans.revenue.profit import CostAssumptions, platform_profit_and_loss
from tollbook.sources.releases import Release
from tollbook.sources.tables import read_model


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_kpi_packs_publish_all_reports_in_full(spark, request, output, data):
    input_dir = request.getfixturevalue(data)
    publish_log = publish_kpi_packs(spark, input_dir, output).collect()
    release = Release(spark, output)
    assert len(publish_log) == len(release) == 16
    for pack, report, row_count, volume_total in publish_log:
        columns, rows = run_sql(input_dir, get_reference_sql(JOBS[report]))
        volumes = [
            dict(zip(columns, row, strict=True)).get("gross_payment_volume")
            for row in rows
        ]
        volumes = [volume for volume in volumes if volume is not None]
        assert JOBS[report] in REPORT_PACKS[pack] and release[report].columns == columns
        assert (row_count, volume_total) == (
            len(rows),
            sum(volumes) if volumes else None,
        )


@pytest.fixture
def damaged(book):
    """Build a dataset with duplicate rows and nulls injected into every ledger column."""
    rng, tables = Random(5), generate_edge_case_tables(seed=11)
    payments = [
        {"payment_id": i // 2}
        | row
        | {rng.choice(list(MODEL_SCHEMAS["payments"])): None}
        for i, row in enumerate(tables["payments"])
    ]
    lookup_tables = ["accounts", "account_risk_profiles", "tariff_payment_conditions"]
    tables |= {table: tables[table] + tables[table][:5] for table in lookup_tables}
    return book(**tables | {"payments": payments + payments[:50]})


def test_pack_reports_match_standalone_reports(spark, damaged, output):
    publish_kpi_packs(spark, damaged, output)
    for name, pack_df in Release(spark, output).items():
        standalone_df = JOBS[name](spark, damaged)
        assert (pack_df.dtypes, rows_of(pack_df)) == (
            standalone_df.dtypes,
            rows_of(standalone_df),
        ), name


def test_shared_totals_fall_back_to_ledger_for_finer_grain(spark, damaged):
    tables = read_model(spark, damaged)
    group_by = ["payment_month", "tariff_id"]
    summary_df = summarize_ledger(spark, with_shared_totals(tables), group_by)
    assert rows_of(summary_df) == rows_of(summarize_ledger(spark, tables, group_by))


def test_pack_is_not_published_if_any_report_fails(spark, awkward, output, monkeypatch):
    def broken_report(spark, source):
        raise DataError("broken")

    monkeypatch.setitem(
        REPORT_PACKS, "monthly", [*REPORT_PACKS["monthly"], broken_report]
    )
    with pytest.raises(DataError, match="broken"):
        publish_kpi_packs(spark, awkward, output, pack="monthly")
    assert not Release(spark, output)


def test_attributes_margin_driven_revenue_growth(spark, book):
    months = [
        ("2023-08-01", "4047841345.58", "17579554.88"),
        ("2023-09-01", "4336316035.71", "22318248.81"),
    ]
    columns = ["created_at", "amount", "platform_fee_amount"]
    source = book(payments=[dict(zip(columns, month, strict=True)) for month in months])
    effects = rows_of(revenue_bridge(spark, source), "volume_effect", "margin_effect")
    assert effects == [(Decimal("1252829.89"), Decimal("3485864.04"))]

    # The rounded rates differ by 0.081, the exact ones by 0.080.
    margin_df = monthly_driver_tree(spark, source).filter("metric = 'margin_rate'")
    [margin_row] = rows_of(margin_df, "previous_value", "current_value", "change")
    assert margin_row == (Decimal("0.434"), Decimal("0.515"), Decimal("0.080"))


def test_graduated_pricing_charges_each_tier_at_its_own_rate(spark, book):
    tiers = [
        (0, 10**8, "0.050"),
        (10**8, 5 * 10**8, "0.047"),
        (5 * 10**8, None, "0.044"),
    ]
    columns = ["min_monthly_volume", "max_monthly_volume", "provider_cost_rate"]
    source = book(
        payments=[{"amount": "595202678.64"}],
        payment_system_volume_tiers=[
            dict(zip(columns, tier, strict=True)) for tier in tiers
        ],
    )
    costs = rows_of(
        graduated_provider_cost(spark, source), "whole_volume_cost", "graduated_cost"
    )
    assert costs == [(Decimal("26188917.86"), Decimal("27988917.86"))]


def test_revenue_changes_are_exact_at_very_large_volumes(spark, book):
    amount = Decimal("8000000000000000")
    february_payment = {
        "created_at": "2024-02-01",
        "amount": amount,
        "platform_fee_amount": amount / 250,
    }
    source = book(
        payments=[
            {"amount": amount, "platform_fee_amount": amount / 200},
            february_payment,
            february_payment,
        ]
    )
    [bridge_row] = rows_of(revenue_bridge(spark, source))
    assert bridge_row == (
        date(2024, 2, 1),
        amount * 3 / 1000,
        amount / 200,
        -amount / 500,
    )
    changes = dict(rows_of(monthly_driver_tree(spark, source), "metric", "change"))
    assert (changes["revenue"], changes["volume"]) == (60, 100)
    assert changes["margin_rate"] == Decimal("-0.1")


def test_tariff_breaks_even_when_discount_covers_monthly_price(spark, book):
    source = book(
        tariffs=[{"monthly_price": "20000"}],
        tariff_payment_conditions=[{"discount_from_market_rate": "0.003"}],
        payments=[{"amount": "6666666.67"}, {"amount": "6666666.66", "account_id": 2}],
    )
    [row] = tariff_break_even(spark, source).collect()
    assert row[-3:] == (Decimal("6666666.67"), 2, 1)


def test_profit_and_loss_uses_custom_cost_assumptions(spark, book):
    source = book(
        payments=[
            {"amount": "10000", "platform_fee_amount": "400"},
            {"status": "failed"},
        ],
        account_risk_profiles=[{"risk_score": "0.5", "chargeback_rate": "0.02"}],
        subscriptions=[{}],
        tariffs=[{"monthly_price": "600"}],
    )
    costs = CostAssumptions(
        fee_per_dispute=Decimal(50), fixed_monthly_cost=Decimal("1E+2")
    )
    [row] = rows_of(platform_profit_and_loss(spark, source, costs=costs))
    assert row == (
        date(2024, 1, 1),
        400,
        600,
        1000,
        20,
        1,
        10,
        410,
        441,
        559,
        Decimal("55.9"),
    )


def test_expected_losses_avoid_intermediate_rounding(spark, book):
    source = book(
        payments=[{"amount": "1000000000"}],
        account_risk_profiles=[{"chargeback_rate": "0.000104", "risk_score": "0.0001"}],
    )
    losses = rows_of(
        platform_profit_and_loss(spark, source), "chargeback_losses", "fraud_losses"
    )
    assert losses == [(10_400, 200)]


def test_statements_are_partitioned_by_month(spark, book, output):
    merchant_monthly_statements(spark, book(**EXAMPLE_TABLES), output)
    [table_dir] = Release(spark, output).folders("merchant_statements")
    january_df = spark.read.parquet(f"{table_dir}/statement_month=2024-01-01")
    assert rows_of(january_df, "account_id", "gross_payment_volume") == [
        (1, 400),
        (2, 600),
    ]


def test_dashboard_cube_overwrites_previous_output(spark, book, output):
    for amount in (5, 7):
        dashboard_cube(spark, book(payments=[{"amount": amount}]), output)
    assert rows_of(
        Release(spark, output)["dashboard_cube"], "gross_payment_volume"
    ) == 16 * [(7,)]


def test_expectations_check_exact_row_counts_and_raise_in_strict_mode(spark, book):
    source = book(accounts=[{}, {}], tariffs=[{}])
    result_df = dataset_expectations(
        spark, source, expected_rows={"accounts": 3, "payments": 0}
    )
    passed = dict(rows_of(result_df, "expectation", "passed"))
    assert (
        passed["rows_payments"]
        and passed["rows_tariffs"]
        and not passed["rows_accounts"]
    )
    with pytest.raises(DataError, match="rows_account_risk_profiles"):
        dataset_expectations(spark, source, strict=True)


def test_splits_account_lifetime_at_custom_fractions(spark, book):
    source = book(accounts=[{"created_at": "2024-03-10", "account_status": "active"}])
    noon = datetime(2024, 3, 10, 12)
    midnight = datetime(2024, 3, 11)
    periods_df = split_account_periods(
        spark, source, cuts=[Decimal("0.5")], as_of=midnight
    )
    assert rows_of(periods_df, "paid_till", "status") == [
        (noon, "expired"),
        (midnight, "active"),
    ]
    with pytest.raises(ValueError):
        split_account_periods(spark, source, cuts=[Decimal("0.7"), Decimal("0.3")])
