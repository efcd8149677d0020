"""Check job results and schemas against hand-computed values for the dataset in `worked_book.py`.

An example in `worked/` starts with `== job [with variant] [where condition]`. Each following line
describes one column: its name, its type and its value in each row, with `-` for null.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support.results import in_order, rows_of
from tests.support.tables import write_tables
from tests.support.worked_book import (
    EXAMPLE_TABLES,
    TABLES_WITH_INVALID_ROWS,
    parse_cells,
    table,
)
from tollbook.catalog import JOBS

TITLE_PATTERN = re.compile(r"(\w+)(?: with (\w+))?(?: where (.+))?")
EXAMPLES = dict(
    example.removeprefix("== ").split("\n", 1)
    for file in sorted(Path(__file__).parent.glob("worked/*.txt"))
    for example in file.read_text().split("\n\n")
)

VARIANTS = {
    "faults": TABLES_WITH_INVALID_ROWS,
    "backup": {"account_providers": [{"account_id": 1, "payment_system_id": 2}]},
    "reliable_beta": {"payments": EXAMPLE_TABLES["payments"][:5]},
    "renewals": {"subscriptions": [{"tariff_id": tariff} for tariff in (1, 2, 2, 1)]},
    "refunds": {
        "payments": 9 * [{"created_at": "2024-01-01"}]
        + [
            {"created_at": day, "status": "refunded"}
            for day in ("2024-03-30", "2024-03-31")
        ]
    },
    "seams": {"subscriptions": table("""
            valid_from paid_till
            2024-01-01 2024-02-01
            2024-02-04 2024-04-01
            2024-03-01 2024-03-15
        """)},
    "retries": {"payments": table("""
            account_id payment_system_id amount created_at       status    is_deleted
            1          1                 10     2024-01-01T10:00 failed    false
            1          1                 20     2024-01-01T10:00 failed    false
            1          1                 10     2024-01-01T10:10 succeeded true
            -          1                 5      2024-01-01T10:20 failed    false
            1          1                 10     2024-01-01T10:30 failed    false
            1          1                 20     2024-01-01T10:31 succeeded false
            1          2                 10     2024-01-01T10:40 succeeded false
            2          1                 10     2024-01-01T11:00 failed    false
            2          1                 10     2024-01-01T11:01 failed    false
            2          1                 10     2024-01-01T11:02 succeeded false
        """)},
}

PARSERS_BY_TYPE = {
    "string": str,
    "boolean": {"true": True, "false": False}.get,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by title."""
    folders = {
        variant: write_tables(
            tmp_path_factory.mktemp("worked"), **EXAMPLE_TABLES | tables
        )
        for variant, tables in (VARIANTS | {None: {}}).items()
    }

    def run_example(title: str):
        job, variant, condition = TITLE_PATTERN.fullmatch(title).groups()
        result_df = JOBS[job](spark, folders[variant]).filter(condition or "true")
        return result_df.dtypes, rows_of(result_df)

    items = (item for item in request.session.items if item.module is request.module)
    pool = ThreadPoolExecutor(4)
    titles = [item.callspec.params["title"] for item in items]
    yield {title: pool.submit(run_example, title) for title in titles}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("title", EXAMPLES)
def test_job_output_matches_worked_example(results, title):
    columns = parse_cells(EXAMPLES[title])
    expected_values = (
        [cell and PARSERS_BY_TYPE.get(dtype, Decimal)(cell) for cell in cells]
        for _, dtype, *cells in columns
    )
    dtypes, rows = results[title].result()
    assert dtypes == [(name, dtype) for name, dtype, *_ in columns]
    assert rows == in_order(zip(*expected_values, strict=True))
