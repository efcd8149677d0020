from decimal import Decimal
from fractions import Fraction
from math import floor
from random import Random

import pytest

from tollbook.functions.money import TOTAL_TYPE, percent, ratio
from tollbook.sources.tables import create_literal_table


def round_half_up(value: Fraction, scale: int) -> Decimal:
    unscaled = floor(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)


@pytest.mark.parametrize("scale", [2, 3])
def test_ratio_matches_exact_quotient_rounded_once(spark, scale):
    rng = Random(scale)

    def generate_amount(digits: int) -> Decimal:
        return Decimal(rng.randint(-(10**digits), 10**digits)).scaleb(-2)

    magnitudes = 300 * [(2, 1), (9, 3), (18, 2), (26, 24)]
    pairs = [
        (generate_amount(a_digits), generate_amount(b_digits))
        for a_digits, b_digits in magnitudes
    ]
    quotients_df = create_literal_table(
        spark, {"a": TOTAL_TYPE, "b": TOTAL_TYPE}, pairs
    ).selectExpr("a", "b", ratio("a", "b", scale, precision=28))
    for a, b, quotient in quotients_df.collect():
        assert quotient == (
            round_half_up(Fraction(a) / Fraction(b), scale) if b else None
        )


def test_quotient_just_below_midpoint_is_not_rounded_up(spark):
    mean_expr = ratio(f"CAST(100 AS {TOTAL_TYPE})", "20001L", 2)
    assert spark.sql(f"SELECT {mean_expr}").first()[0] == 0


def test_ties_round_away_from_zero(spark):
    row = spark.sql(f"SELECT {percent('1', '800')}, {percent('-1', '800')}").first()
    assert tuple(row) == (Decimal("0.13"), Decimal("-0.13"))
