import json
from decimal import Decimal

import pytest

from tests.support.delivery import VALID_DELIVERY
from tests.support.results import rows_of
from tollbook.catalog import JOBS
from tollbook.cli import main
from tollbook.sources.releases import Release

pytestmark = pytest.mark.usefixtures("spark")


def test_lists_all_jobs(capsys):
    assert main(["list"]) == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_loads_csv_files_and_runs_report(spark, tmp_path, output, capsys):
    for table, records in VALID_DELIVERY.items():
        (tmp_path / f"{table}.csv").write_bytes(
            "\n".join(["header", *records]).encode()
        )
    assert main(["load", "--csv", str(tmp_path), "--output", output]) == 0
    assert main(["table_row_counts", "--input", output, "--output", output]) == 0
    row_counts = rows_of(Release(spark, output)["table_row_counts"])
    assert dict(row_counts) == {
        table: len(records) for table, records in VALID_DELIVERY.items()
    }

    capsys.readouterr()
    assert main(["show", output]) == 0
    assert json.loads(capsys.readouterr().out)["notes"]["live_delivery"] == 1


def test_passes_cli_options_to_job(book, capsys):
    source = book(payments=[{}], accounts=[{"created_at": "2024-01-01"}])
    cost_args = ["--fixed-monthly-cost", "7000"]
    assert main(["platform_profit_and_loss", "--input", source, *cost_args]) == 0
    assert "7305.00" in capsys.readouterr().out
    split_args = ["--cuts", "0.25", "0.5", "--as-of", "2024-01-02"]
    assert main(["split_account_periods", "--input", source, *split_args]) == 0
    assert "2024-01-01 06:00:00" in capsys.readouterr().out


def test_json_rate_card_overrides_source_tables(spark, book, tmp_path, output):
    source = book(payments=[{"amount": "1000", "tariff_id": 5}], rate_offers=[{}])
    offer = {
        "tier_floors": [0, 500],
        "cost_rates": [0.02, 0.0151],
        "client_rates": [0.03],
    }
    rate_card = {
        "rate_offers": [{"payment_system_id": 1} | offer],
        "tariffs": [
            {
                "tariff_id": 5,
                "tariff_name": "A",
                "monthly_price": 9.9,
                "description": "",
            }
        ],
    }
    rate_card_path = tmp_path / "card.json"
    rate_card_path.write_text(json.dumps(rate_card))
    assert (
        main(
            [
                "rate_offer_what_if",
                "--input",
                str(rate_card_path),
                source,
                "--output",
                output,
            ]
        )
        == 0
    )
    result_df = Release(spark, output)["rate_offer_what_if"]
    assert rows_of(result_df, "offered_revenue") == [(Decimal("14.90"),)]


def test_failed_quality_gate_exits_with_error(awkward, capsys):
    gate_args = [
        "dataset_expectations",
        "--input",
        awkward,
        "--strict",
        "--expected-rows",
        "tariffs=9",
    ]
    assert main(gate_args) == 1
    assert "rows_tariffs (4)" in capsys.readouterr().err
