"""Spark SQL expressions for the beta distribution, used for rates estimated from counts."""

from math import log, pi
from statistics import NormalDist

_SHIFT = 4


def log_gamma(value: str) -> str:
    """Approximate the log-gamma of a positive column to within 1e-6 using Stirling's series."""
    x = f"({value} + {_SHIFT}D)"
    correction = f"(1 - pow({x}, -2) / 30) / 12 / {x}"
    series = f"({x} - 0.5D) * ln({x}) - {x} + {log(2 * pi) / 2}D + {correction}"
    return f"({series} - ln({' * '.join(f'({value} + {step}D)' for step in range(_SHIFT))}))"


def log_beta(a: str, b: str) -> str:
    """Return the logarithm of the beta function."""
    return f"({log_gamma(a)} + {log_gamma(b)} - {log_gamma(f'({a} + {b})')})"


def central_interval(a: str, b: str, mass: float) -> tuple[str, str]:
    """Return the bounds of a beta distribution's equal-tailed interval with probability `mass`.

    Uses Paulson's cube-root approximation, or the leading term of the tail series for a shape
    parameter <= 1. For shape parameters >= 0.5, each tail of a 90% interval holds 4.4% to 5.6%.
    """
    tail_prob = (1 - mass) / 2
    return _lower_bound(a, b, tail_prob), f"(1 - {_lower_bound(b, a, tail_prob)})"


def _lower_bound(a: str, b: str, tail_prob: float) -> str:
    z = NormalDist().inv_cdf(1 - tail_prob)
    var_a = f"(1D / 9 / {a})"
    var_b = f"least(1D / 9 / {b}, 1D / 3)"
    mean_a = f"greatest(1 - {var_a}, 0)"
    mean_b = f"(1 - {var_b})"
    constant_term = f"greatest(pow({mean_a}, 2) - {z * z}D * {var_a}, 0)"
    sqrt_term = f"sqrt({var_a} * pow({mean_b}, 2) + {var_b} * {constant_term})"
    odds = f"({a} / {b} * pow({constant_term} / ({mean_a} * {mean_b} + {z}D * {sqrt_term}), 3))"
    leading_term = f"exp((ln({tail_prob}D * {a}) + {log_beta(a, b)}) / {a})"
    return f"IF({a} <= 1, {leading_term}, {odds} / (1 + {odds}))"
