"""Strict parsing of untrusted JSON using Spark's variant type.

Unlike a struct schema, a variant can distinguish a missing key from a null or a value of the wrong type.
`with_parsed_document` adds the variant column `document`, and the other functions extract typed values from it by
paths such as `.patient.drug`. This module also works around several quirks of Spark's parser:

* It ignores trailing content after the first value. The text is therefore wrapped in an array with a sentinel,
  which is only reached if the text is exactly one value.
* It normalises numbers, turning the code `1.0` into `1`. All numbers except short integers are quoted first.
* It rejects a document with duplicate keys. It is configured to keep the last value instead.
* It rejects a document with a value that is nested too deeply. Such values are encoded as strings, and only
  their brackets are validated.
"""

import secrets

from pyspark.sql import DataFrame

# This sentinel cannot occur in the input, as it is randomly generated per process and never written out.
_MARKER = secrets.token_hex(12)

_LOSSY_NUMBER_PATTERN = r"\d(?:[.eE][\deE+-]++\s*+[,}\]]|\d{18})"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_BEFORE_NUMBER_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|-?\d{{1,18}}+(?![\d.eE]))*+)'
)
_NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"

# If the parser (whose own depth limit is 1,000) rejects the text, values beyond this depth are stringified.
_MAX_NESTING_DEPTH = 200
_BRACKET_OR_CONTENT_PATTERN = (
    rf'\G(?:[\[\]{{}}]|(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)++)'
)

# How `with_parsed_document` handles the numbers that Spark would normalise.
NUMBERS_AS_VALUES = None  # cheapest; use when the original formatting doesn't matter
NUMBERS_AS_TEXT = ""  # `text_at` returns them verbatim
NUMBERS_RESTORABLE = f"{_MARKER}="  # `to_json_text` returns them verbatim


def with_parsed_document(
    df: DataFrame, text: str, number_mode: str | None = NUMBERS_AS_TEXT
) -> DataFrame:
    """Add `document`, which is null for null or invalid JSON. Also configures the session to allow duplicate keys.

    Parsing is wrapped in a single-row generator, because Spark would inline a plain expression into every
    downstream filter and parse the text once for each.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = f"""concat('[', {text}, ',"{_MARKER}"]')"""
    quoted = f"""regexp_replace({wrapped}, r'{_BEFORE_NUMBER_PATTERN}{_NUMBER_PATTERN}', '$1"{number_mode or ""}$2"')"""
    if number_mode is not NUMBERS_AS_VALUES:
        wrapped = f"IF({wrapped} RLIKE r'{_LOSSY_NUMBER_PATTERN}', {quoted}, {wrapped})"
    candidate = f"coalesce(try_parse_json({wrapped}), try_parse_json({_stringify_deep_nesting(quoted)}))"
    is_valid = f"try_variant_get(candidate, '$[1]', 'string') = '{_MARKER}'"
    return df.selectExpr(
        "*",
        f"explode_outer(filter(array({candidate}), candidate -> {is_valid})) AS document",
    )


def value_at(path: str, schema: str) -> str:
    """Extract the value at `path` as the given type. Any missing, null or wrongly typed part becomes null."""
    return f"try_variant_get(document, '$[0]{path}', '{schema}')"


def text_at(path: str) -> str:
    """Extract the value at `path` as a string. Numbers and booleans are returned verbatim."""
    return value_at(path, "string")


def is_object(path: str = "") -> str:
    return f"({value_at(path, 'struct<>')} IS NOT NULL)"


def is_present(path: str) -> str:
    """Check whether the key exists, even if its value is JSON null."""
    return f"({value_at(path, 'variant')} IS NOT NULL)"


def entries_at(path: str, schema: str) -> str:
    """Extract the array at `path`. A single object becomes a one-element array, and anything else an empty one."""
    return f"coalesce({value_at(path, f'array<{schema}>')}, array_compact(array({value_at(path, schema)})))"


def filter_strings(variants: str) -> str:
    """Return the string elements of a variant array, or an empty array for null."""
    strings = f"filter({variants}, element -> schema_of_variant(element) = 'STRING')"
    return f"coalesce(CAST({strings} AS array<string>), array())"


def to_json_text(variant: str) -> str:
    """Serialise part of a document parsed with `NUMBERS_RESTORABLE` back to JSON."""
    parts = f"""split(text, '"{_MARKER}<|>{_MARKER}"')"""
    decoded = f"array_join(transform({parts}, (part, n) -> IF(n % 2 = 0, part, string(unhex(part)))), '')"
    restored = f"""regexp_replace({decoded}, '"{NUMBERS_RESTORABLE}([^"]++)"', '$1')"""
    return f"transform(array(to_json({variant})), text -> IF(contains(text, '{_MARKER}'), {restored}, text))[0]"


def _stringify_deep_nesting(text: str) -> str:
    """Replace arrays and objects beyond `_MAX_NESTING_DEPTH` with marked hex strings; null if there are none."""
    is_opening = "tokens[at] IN ('[', '{')"
    is_closing = "tokens[at] IN (']', '}')"
    split_points = f"""aggregate(
        sequence(0, size(tokens) - 1),
        struct(0 AS depth, array(0) AS cuts),
        (state, at) -> struct(
            state.depth + int({is_opening}) - int({is_closing}) AS depth,
            CASE WHEN state.depth = {_MAX_NESTING_DEPTH} AND {is_opening} THEN concat(state.cuts, array(at))
                 WHEN state.depth = {_MAX_NESTING_DEPTH + 1} AND {is_closing} THEN concat(state.cuts, array(at + 1))
                 ELSE state.cuts END AS cuts)).cuts"""
    part = "array_join(slice(tokens, cut + 1, coalesce(get(cuts, n + 1), size(tokens)) - cut), '')"
    parts = f"""transform(cuts, (cut, n) -> IF(n % 2 = 0, {part}, '"{_MARKER}<' || hex({part}) || '>{_MARKER}"'))"""
    joined = f"transform(array({split_points}), cuts -> IF(size(cuts) > 1, array_join({parts}, ''), NULL))[0]"
    tokens = f"regexp_extract_all({text}, r'{_BRACKET_OR_CONTENT_PATTERN}', 0)"
    return f"transform(array({tokens}), tokens -> IF(size(tokens) > {2 * _MAX_NESTING_DEPTH}, {joined}, NULL))[0]"
