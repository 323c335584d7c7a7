"""Table-driven and property-based tests for column expressions."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casewatch.functions import arithmetic, documents, text, values
from casewatch.functions.quarters import quarter_number, quarter_start
from tests.support import feed_model as model
from tests.support.datasets import collect_dicts

INFINITY = Decimal("Infinity")
property_test_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, expression, inputs, data_type="string"):
    """Evaluate a SQL expression for each input, exposed as column `x`."""
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return [row["y"] for row in collect_dicts(df.selectExpr(f"{expression} AS y"))]


def parse_ages(spark, inputs):
    number = values.extract_numeric_text("x")
    age = values.to_non_negative_decimal(number, "decimal(5,1)")
    overflow = values.overflows(number, "decimal(5,1)")
    struct_expr = f"struct({age} AS age, {overflow} AS over)"
    return [
        INFINITY if result["over"] else result["age"]
        for result in evaluate(spark, struct_expr, inputs)
    ]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_date_parsing(any_mode):
    cases = {
        **dict.fromkeys(
            ["20230115", " 20230115\u00a0", "2023-01-15\n"], date(2023, 1, 15)
        ),
        "2023-1-5": date(2023, 1, 5),
        "202311": date(2023, 1, 1),
        "2023111": date(2023, 11, 1),
        "2023110": date(2023, 1, 10),
        "20240229": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2023",
                "202301",
                "20230229",
                "00000101",
                "2023-0115",
                "2023-01-15T10:00",
                "",
                None,
            ]
        ),
    }
    assert evaluate(any_mode, values.to_date("x"), cases) == list(cases.values())


def test_measure_parsing(any_mode):
    cases = {
        " 45 ": Decimal(45),
        "0": Decimal(0),
        "1e2": Decimal(100),
        "45.25": Decimal("45.3"),
        ".05": Decimal("0.1"),
        "9999.94": Decimal("9999.9"),
        "1e-999999999": Decimal(0),
        "0.04" + "9" * 60: Decimal(0),
        **dict.fromkeys(["9999.95", "inf", "+INFINITY", "1e999999999999"], INFINITY),
        **dict.fromkeys(
            ["-1", "-inf", "nan", "5d", "0x1p3", "1_000", "7,5", ".", "", None]
        ),
    }
    assert parse_ages(any_mode, cases) == list(cases.values())


@property_test_settings
@given(
    st.lists(
        st.from_regex(r"[0-2][0-9]{3}-?[0-3]?[0-9]-?[0-3]?[0-9] ?", fullmatch=True),
        min_size=80,
        max_size=80,
    )
)
def test_date_parsing_matches_reference_model(spark, inputs):
    assert evaluate(spark, values.to_date("x"), inputs) == [
        model.parse_date(value) for value in inputs
    ]


@property_test_settings
@given(st.lists(st.text("0599.e+- ", max_size=7), min_size=200, max_size=200))
def test_measure_parsing_matches_reference_model(spark, inputs):
    assert parse_ages(spark, inputs) == [
        model.parse_measure(value, 1) for value in inputs
    ]


json_numbers = st.from_regex(
    r"(0|-?[1-9][0-9]{0,45})(\.[0-9]{1,25})?([eE][+-]?[0-9]{1,3})?", fullmatch=True
).map(model.JsonNumber)
edge_case_text = st.text('a1.e"\\,]}: é\n\U0001f48a', max_size=8)
json_values = st.recursive(
    st.none() | st.booleans() | json_numbers | edge_case_text,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(edge_case_text, children, max_size=3),
    max_leaves=6,
)


@property_test_settings
@given(st.lists(json_values, min_size=25, max_size=25))
def test_json_parsing_is_strict_and_preserves_number_literals(spark, samples):
    valid_json = [
        model.serialize_json(value, whitespace)
        for value in samples
        for whitespace in ("", " ")
    ]
    payloads = (
        valid_json
        + [payload[:-1] for payload in valid_json]
        + [payload + "]" for payload in valid_json]
    )
    df = spark.createDataFrame([(payload,) for payload in payloads], "x string")
    parsed_df = documents.with_parsed_document(df, "x", documents.NUMBERS_RESTORABLE)
    rows = collect_dicts(
        parsed_df.selectExpr(
            f"{documents.to_json_text(documents.value_at('', 'variant'))} AS y"
        )
    )
    assert [model.parse_json(row["y"]) for row in rows] == [
        model.parse_json(payload) for payload in payloads
    ]


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            text.normalize_name("x"),
            {
                " Tamixol \t ACID\u2003": "tamixol acid",
                " \u00a0": "",
                "": None,
                None: None,
            },
        ),
        (
            text.words("x"),
            {"VELOR-XR (5mg)": "velor xr 5mg", "Éko_ゾ": "éko ゾ", "--": ""},
        ),
        (
            text.has_phrase("x", "'a b'"),
            {"x a b": True, "xa b a b c": True, "a b2": False, "a x b": False},
        ),
        (
            text.title_case("x"),
            {
                "DRUG-INDUCED  itch ": "Drug-Induced  Itch ",
                "crohn's": "Crohn'S",
                "2b ゾAB": "2B ゾab",
            },
        ),
        (
            text.extract_label_name("x"),
            {"Velor (velorine)": "Velor", " Plain ": "Plain", "(a)": ""},
        ),
        (
            text.extract_label_class("x"),
            {"Velor ( velorine ) (oral)": "velorine", "Plain": "", "A (b) c": "b c"},
        ),
        (
            text.extract_label_generic("x"),
            {
                "Velor ( VELORINE ) (oral)": "velorine",
                "A (b) c": "b",
                "Plain": None,
                "A ( )": None,
            },
        ),
        (
            values.to_flag("x"),
            {"1": True, "2": False, "": False, "1.0": False, None: None},
        ),
        (
            quarter_start(quarter_number("date(x)")),
            {"2023-12-31": date(2023, 10, 1), "2024-04-01": date(2024, 4, 1)},
        ),
    ],
    ids=[
        "name",
        "words",
        "whole word",
        "title",
        "label name",
        "label class",
        "label generic",
        "flag",
        "quarter",
    ],
)
def test_string_expressions(spark, expression, cases):
    assert evaluate(spark, expression, cases) == list(cases.values())


def test_percent_rounds_ties_exactly(spark):
    pairs = [
        (count, total)
        for total in (3, 16, 400, 2000, 8 * 10**13)
        for count in (0, 1, 3, 5, 7, 5 * 10**12)
    ]
    exact_tenths = [Fraction(1000 * count, total) for count, total in pairs]

    def evaluate_percent(**options):
        return evaluate(
            spark,
            arithmetic.percent("x[0]", "x[1]", 1, **options),
            [*pairs, (0, 0)],
            "array<long>",
        )

    assert evaluate_percent() == [
        math.floor(value + Fraction(1, 2)) / 10 for value in exact_tenths
    ] + [None]
    assert evaluate_percent(half_even=True) == [
        round(value) / 10 for value in exact_tenths
    ] + [None]


def test_exact_product_preserves_precision_for_large_counts(spark):
    assert evaluate(
        spark, arithmetic.exact_product("x", "x + 2"), [10**12 - 1], "long"
    ) == [10**24 - 1]


def test_log_gamma_and_digamma(spark):
    inputs = [0.001, 0.5, 1.0, 7.3, 1e6]
    log_gammas = evaluate(spark, arithmetic.log_gamma("x"), inputs, "double")
    assert log_gammas == pytest.approx(list(map(math.lgamma, inputs)), abs=1e-6)
    euler_gamma = 0.5772156649015329
    digammas = evaluate(spark, arithmetic.digamma("x"), [0.5, 1.0], "double")
    assert digammas == pytest.approx([-euler_gamma - math.log(4), -euler_gamma])
