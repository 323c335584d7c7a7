"""Percentages, exact products of counts, and the log-gamma and digamma functions, which Spark lacks."""

import math

# The asymptotic series below are accurate for large arguments, so arguments are first shifted up by this amount.
_GAMMA_SHIFT = 6


def percent(part: str, total: str, places: int, *, half_even: bool = False) -> str:
    """Return 100 * part / total rounded to `places` decimals, or null if `total` is 0.

    Integer arithmetic makes ties exact: 1 of 16 is 6.3, or 6.2 with `half_even`.
    """
    scaled = f"({part} * {100 * 10**places}L)"
    divisor = f"nullif({total}, 0)"
    quotient = f"({scaled} DIV {divisor})"
    round_tie_up = f"{quotient} % 2" if half_even else "1"
    return f"(({quotient} + IF(2 * ({scaled} % {divisor}) + {round_tie_up} > {divisor}, 1, 0)) / {10**places}D)"


def exact_product(left: str, right: str) -> str:
    """Multiply two counts as decimals, since the product can overflow bigint in a large store."""
    return f"(CAST({left} AS decimal(18,0)) * CAST({right} AS decimal(18,0)))"


def log_gamma(x: str) -> str:
    """Approximate the log-gamma function for x > 0 using Stirling's series."""
    z = f"({x} + {_GAMMA_SHIFT}D)"
    series = f"({z} - 0.5D) * ln({z}) - {z} + {math.log(2 * math.pi) / 2}D + 1 / (12 * {z}) - 1 / (360 * pow({z}, 3))"
    rising_factorial = " * ".join(f"({x} + {step}D)" for step in range(_GAMMA_SHIFT))
    return f"({series} - ln({rising_factorial}))"


def digamma(x: str) -> str:
    """Approximate the digamma function, the derivative of `log_gamma`, for x > 0."""
    z = f"({x} + {_GAMMA_SHIFT}D)"
    series = (
        f"ln({z}) - 1 / (2 * {z}) - 1 / (12 * pow({z}, 2)) + 1 / (120 * pow({z}, 4))"
    )
    recurrence_terms = " - ".join(
        f"1 / ({x} + {step}D)" for step in range(_GAMMA_SHIFT)
    )
    return f"({series} - {recurrence_terms})"
