from datetime import datetime
from fractions import Fraction
from math import sqrt

import pytest

from tests.support.results import rows_of
from tests.support.worked_book import parse_cells, table
from tollbook.plans.merchants.survival import tariff_stay_lengths, tariff_survival

AS_OF = datetime(2024, 2, 10)


def write_survival_tables(book) -> str:
    closures = {3: "2024-01-10T01:00", 7: "2024-01-31"}
    return book(
        tariffs=[{"monthly_price": price} for price in ("0", "10", "20", "10")],
        accounts=[{"closed_at": closures.get(n)} for n in range(1, 9)],
        # Eight accounts start on tariff 2. Day 10: an upgrade, a lapse and a closure. Day 20: an
        # upgrade after a renewal, a downgrade via an overlapping subscription, and a same-price
        # switch. Day 30: a closure on the day of a scheduled upgrade. Day 40: one is still active.
        subscriptions=table("""
            account_id tariff_id valid_from paid_till
            1          2         2024-01-01 2024-01-11
            1          3         2024-01-11 2025-01-01
            2          2         2024-01-01 2024-01-11
            2          3         2024-01-12 2025-01-01
            3          2         2024-01-01 2025-01-01
            4          2         2024-01-01 2024-01-05
            4          2         2024-01-05 2024-01-21
            4          3         2024-01-21 2025-01-01
            5          2         2024-01-01 2025-01-01
            5          1         2024-01-21 2025-01-01
            6          2         2024-01-01 2024-01-21
            6          4         2024-01-21 2025-01-01
            7          2         2024-01-01 2024-01-31
            7          3         2024-01-31 2025-01-01
            8          2         2024-01-01 2025-01-01
            99         2         2024-01-01 2024-01-02
        """),
    )


def test_survival_curves_with_ties_match_hand_computed_values(spark, book):
    expected = parse_cells("""
        10  8  1 0 1 1   3/4   1/8   0     1/8
        20  5  1 1 0 1   9/20  11/40 3/20  1/8
        30  2  0 0 1 0   9/40  11/40 3/20  7/20
        40  1  0 0 0 1   9/40  11/40 3/20  7/20
    """)
    curves_df = tariff_survival(spark, write_survival_tables(book), as_of=AS_OF).filter(
        "tariff_id = 2"
    )
    assert [row[2:] for row in rows_of(curves_df)] == [
        pytest.approx([float(Fraction(cell)) for cell in row]) for row in expected
    ]


def test_survival_and_cumulative_incidences_sum_to_one(spark, awkward):
    totals = [sum(row[-4:]) for row in tariff_survival(spark, awkward).collect()]
    assert totals and totals == pytest.approx([1] * len(totals))


def test_restricted_mean_durations_match_hand_computed_areas_under_curves(spark, book):
    durations_df = tariff_stay_lengths(
        spark, write_survival_tables(book), as_of=AS_OF, horizon_days=35
    )
    std_error = sqrt(13.125**2 * 2 / (8 * 6) + 5.625**2 * 2 / (5 * 3) + 1.125**2 / 2)
    stats_by_tariff = {row[1]: row[2:] for row in rows_of(durations_df)}
    assert stats_by_tariff[2] == pytest.approx(
        (8, 5, 20, 35, 23.125, std_error, 5.375, 2.25, 4.25)
    )
    assert stats_by_tariff[4] == (1, 0, None, 20, 20, 0, 0, 0, 0)


def test_uncensored_durations_give_sample_mean_and_standard_error(spark, book):
    source = book(
        tariffs=[{}],
        accounts=[{"closed_at": f"2020-01-{1 + days:02d}"} for days in (2, 4, 6, 12)],
        subscriptions=[{"account_id": account} for account in range(1, 5)],
    )
    [row] = rows_of(tariff_stay_lengths(spark, source))
    assert row[2:] == pytest.approx(
        (4, 4, 4, 12, 6, sqrt(16 + 4 + 0 + 36) / 4, 0, 0, 6)
    )
