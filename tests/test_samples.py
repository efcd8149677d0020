from collections import Counter
from fractions import Fraction
from math import sqrt

import numpy as np
import pytest

from tests.support.results import rows_of
from tests.support.tables import read_rows
from tollbook.errors import DataError
from tollbook.operators.sampling import count_weighted_draws
from tollbook.plans.merchants.samples import sample_accounts, weighted_account_sample
from tollbook.sources.tables import create_literal_table, read_table


def read_repartitioned_accounts(spark, folder: str) -> dict:
    return {"accounts": read_table(spark, folder, "accounts").repartition(7)}


def test_sample_has_exact_size_and_is_uniform_and_deterministic(spark, sample_root):
    folder = str(sample_root / "sf0.1")
    ids = sorted(row["account_id"] for row in read_rows(folder, "accounts"))
    sampled = rows_of(sample_accounts(spark, folder))
    sampled_ids = {row[0] for row in sampled}

    assert len(sampled) == len(sampled_ids) == len(ids) // 5
    for decile in np.array_split(ids, 10):
        assert abs(len(sampled_ids & set(decile)) - len(decile) / 5) <= 2 * sqrt(
            len(decile)
        )
    assert (
        rows_of(sample_accounts(spark, read_repartitioned_accounts(spark, folder)))
        == sampled
    )
    assert rows_of(sample_accounts(spark, folder, seed=43)) != sampled


def test_sample_size_is_rounded_down(spark, book):
    source = book(accounts=4 * [{"company_size": None}])
    assert sample_accounts(spark, source).isEmpty()
    assert sample_accounts(spark, source, share=Fraction(1)).count() == 4


def test_weighted_draws_match_expected_total_and_distribution(spark, sample):
    result = rows_of(weighted_account_sample(spark, sample))
    assert (
        rows_of(
            weighted_account_sample(spark, read_repartitioned_accounts(spark, sample))
        )
        == result
    )

    sizes = Counter(row["company_size"] for row in read_rows(sample, "accounts"))
    assert Counter(row[1:3] for row in result) == {
        (size, weight): sizes[size]
        for size, weight in [("small", 1), ("medium", 4), ("large", 14)]
    }
    weights, draws = np.array([row[2:] for row in result]).T
    assert draws.sum() == 40 * len(result)
    expected = weights / weights.sum() * draws.sum()
    chi_squared = ((draws - expected) ** 2 / expected).sum()
    assert abs(chi_squared - len(result)) < 4 * sqrt(2 * len(result))


def test_weighted_sample_is_empty_without_eligible_accounts(spark, book):
    assert weighted_account_sample(
        spark, book(accounts=[{"company_size": "Small"}])
    ).isEmpty()


def draws_by_weight(spark, weights: list[int | None], num_draws: int) -> list[int]:
    df = create_literal_table(
        spark, {"id": "BIGINT", "weight": "BIGINT"}, list(enumerate(weights))
    )
    draws_df = count_weighted_draws(df, "id", "weight", lambda _: num_draws, seed=1)
    return [count for _, count in rows_of(draws_df, "id", "draws")]


@pytest.mark.parametrize(
    "weights",
    [
        pytest.param(
            [*range(100, 600), 90_000], id="all different, and one holds a third"
        ),
        pytest.param([1 << 61, 1 << 62], id="three quarters of what a long holds"),
    ],
)
def test_draw_counts_are_proportional_to_weights(strained_spark, weights):
    *draws, zero, negative, null = draws_by_weight(
        strained_spark, [*weights, 0, -5, None], 300_000
    )
    assert (sum(draws), zero, negative, null) == (300_000, 0, 0, 0)
    expected = np.array(weights, float) / sum(weights) * 300_000
    chi_squared = ((draws - expected) ** 2 / expected).sum()
    assert abs(chi_squared - len(weights)) < 4 * sqrt(2 * len(weights))


def test_total_weight_overflow_raises_data_error(spark):
    with pytest.raises(DataError, match="add up"):
        draws_by_weight(spark, [1 << 62, 1 << 62], 1)
