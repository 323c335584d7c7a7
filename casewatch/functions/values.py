"""Parse feed strings into typed values. Malformed input yields null and never fails a job, regardless of ANSI mode."""

from casewatch.functions.text import WHITESPACE

_DATE_PATTERN = rf"^{WHITESPACE}*+(?!0000)(\d{{4}})(-?)(1[0-2]|0?[1-9])\2(3[01]|[12]\d|0?[1-9]){WHITESPACE}*+\z"
_NUMBER_PATTERN = rf"(?i)^{WHITESPACE}*+([+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)){WHITESPACE}*+\z"

# Values outside this range are effectively zero or overflow, and an extreme exponent would be costly to expand.
_TINY, _HUGE = 1e-20, 1e20


def to_date(text: str) -> str:
    """Parse a yyyyMMdd or yyyy-MM-dd date, allowing single-digit months and days."""
    return f"IF({text} RLIKE r'{_DATE_PATTERN}', try_cast(regexp_replace({text}, r'{_DATE_PATTERN}', '$1-$3-$4') AS date), NULL)"


def to_flag(text: str) -> str:
    """Return true for exactly '1', null for null and false otherwise."""
    return f"({text} = '1')"


def decode(code: str, labels: dict[str, str]) -> str:
    """Map a code to its label, or null if the code is not in `labels`."""
    cases = " ".join(f"WHEN '{key}' THEN '{label}'" for key, label in labels.items())
    return f"CASE {code} {cases} END"


def extract_numeric_text(text: str) -> str:
    """Extract a decimal number or infinity as a string; null if the text is not numeric."""
    return f"nullif(regexp_extract({text}, r'{_NUMBER_PATTERN}', 1), '')"


def is_non_negative(numeric_text: str) -> str:
    """Check whether an `extract_numeric_text` result is non-null and non-negative."""
    return f"((try_cast({numeric_text} AS double) >= 0) IS TRUE)"


def to_non_negative_decimal(numeric_text: str, decimal_type: str) -> str:
    """Cast an `extract_numeric_text` result to `decimal_type`, rounding half up; null if negative or on overflow."""
    as_double = f"try_cast({numeric_text} AS double)"
    return (
        f"try_cast(CASE WHEN {as_double} < 0 THEN NULL WHEN {as_double} < {_TINY} THEN '0' "
        f"WHEN {as_double} < {_HUGE} THEN {numeric_text} END AS {decimal_type})"
    )


def overflows(numeric_text: str, decimal_type: str) -> str:
    """Check whether an `extract_numeric_text` result is non-negative but too large for `decimal_type`."""
    return f"({is_non_negative(numeric_text)} AND {to_non_negative_decimal(numeric_text, decimal_type)} IS NULL)"
