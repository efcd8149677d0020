"""Exact money arithmetic. Every result is rounded once, half away from zero."""

from tollbook.model.schemas import MONEY

TOTAL_TYPE = "DECIMAL(28,2)"


def round_to_cents(value: str) -> str:
    """Round a single payment amount to cents."""
    return f"CAST({value} AS {MONEY})"


def total(value: str) -> str:
    """Round an aggregated amount to cents."""
    return f"CAST({value} AS {TOTAL_TYPE})"


def sum_or_zero(value: str) -> str:
    """Round an aggregated amount to cents, coalescing the null from an empty sum to 0."""
    return total(f"coalesce({value}, 0)")


def cast_full_precision(value: str) -> str:
    """Cast an amount times a rate, keeping all eight decimals and headroom for four additions.

    Spark silently reduces the scale of a result whose precision could exceed 38 digits.
    """
    return f"CAST({value} AS DECIMAL(34,8))"


def ratio(dividend: str, divisor: str, scale: int, precision: int = 18) -> str:
    """Return the exact quotient rounded to `scale` decimal places, or null if the divisor is 0.

    Decimal division already rounds, so double rounding could make the last digit wrong. Integer
    division instead truncates at one extra decimal place, which never crosses a rounding tie.
    """
    a, b = f"({dividend})", f"({divisor})"
    step = "0." + "0" * scale + "1"
    truncated = f"{a} div {b} + (({a} % {b}) div ({b} * {step})) * {step}"
    return f"CAST(IF({b} = 0, NULL, {truncated}) AS DECIMAL({precision},{scale}))"


def percent(part: str, whole: str, scale: int = 2) -> str:
    """Return `part` as a percentage of `whole`."""
    return ratio(f"100 * ({part})", whole, scale)


def rate_to_percent(rate: str) -> str:
    """Convert a fractional rate to a percentage with three decimal places."""
    return f"CAST(100 * ({rate}) AS DECIMAL(18,3))"
