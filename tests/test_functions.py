"""Tests for column expressions on edge cases where Spark's built-in functions behave differently."""

import random
from datetime import date, datetime, timedelta
from math import inf

import pytest
from pyspark.sql.functions import expr

from tests.support import delivered
from viewmere.functions import numbers, parsing, text, times
from viewmere.functions.fingerprints import row_fingerprint
from viewmere.functions.sql import literal, named_exprs, quoted


@pytest.fixture
def evaluate(frame):
    """Return a helper that maps each value of column ``x`` to an expression's result."""
    return lambda expression, values, data_type="string": dict(
        frame(f"x {data_type}", list(values)).select("x", expression).collect()
    )


def test_literals_round_trip(spark):
    values = [
        None,
        True,
        -3,
        0.1,
        1e-300,
        -inf,
        "it's \\n ${x} `é`",
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30),
        ["a"],
        {"k": 1},
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quoting_escapes_special_characters_in_column_names(spark):
    name = "a.b `c`, d"
    assert spark.range(1).select(*named_exprs(**{name: "7"})).selectExpr(
        quoted(name)
    ).first().asDict() == {name: 7}


def test_parse_number_accepts_only_decimal_and_scientific_notation(evaluate):
    expected = {" 12 ": 12.0, "+12": 12.0, "1e2": 100.0, "-.5": -0.5, "5.": 5.0}
    expected |= dict.fromkeys(
        [
            "abc",
            "NaN",
            "inf",
            "12d",
            "1,5",
            "0x1p3",
            "12\n",
            "\t12",
            ".",
            "",
            "١٢",
            None,
        ]
    )
    assert evaluate(parsing.parse_number("x"), expected) == expected


def test_parse_integer_preserves_precision(evaluate):
    expected = {
        "9007199254740993": 9007199254740993,
        "2001.0": 2001,
        "2e3": 2000,
        "2.5": None,
        "1e30": None,
    }
    assert evaluate(parsing.parse_integer("x"), expected) == expected


def test_parse_bit_and_parse_boolean(evaluate):
    assert evaluate(parsing.parse_bit("x"), ["1.0", "0", "2", "true"]) == {
        "1.0": 1,
        "0": 0,
        "2": None,
        "true": None,
    }
    expected = {"True": True, " FALSE": False, "1": True, "0.0": False, "yes": None}
    assert evaluate(parsing.parse_boolean("x"), expected) == expected


def test_parse_timestamp_accepts_only_valid_values_in_supported_formats(evaluate):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        " 01/05/2024 ": datetime(2024, 1, 5),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T23:59:59": datetime(2024, 3, 10, 23, 59, 59),
    }
    expected |= dict.fromkeys(
        [
            "2023-02-29",
            "13/01/2024",
            "2024",
            "2024-1-5",
            "2024-01-05 10:00",
            "0000-01-01",
            "now",
        ]
    )
    expected |= dict.fromkeys(
        ["2024-01-05 24:00:00", "2024-01-05 10:00:00.5", "2024-01-05T10:00:00Z"]
    )
    assert evaluate(parsing.parse_timestamp("x"), expected) == expected


def test_parse_timestamp_accepts_fractional_seconds_when_enabled(evaluate):
    expected = {"2024-01-05 10:00:00.5": datetime(2024, 1, 5, 10, 0, 0, 500_000)}
    assert (
        evaluate(parsing.parse_timestamp("x", fractional_seconds=True), expected)
        == expected
    )


def test_parsers_match_python_reference_on_fuzzed_input(evaluate):
    # Synthetic inputs: valid values with one character replaced or deleted.
    rng = random.Random(3)
    fuzzed = set()
    for value in [
        "2024-02-29",
        "12/31/2025",
        "2024-10-30 23:59:50",
        "-12.5e+3",
        "007",
    ] * 200:
        pos = rng.randrange(len(value))
        fuzzed.add(
            value[:pos] + rng.choice([*"0123456789 +-./:eT", ""]) + value[pos + 1 :]
        )
    assert evaluate(parsing.parse_number("x"), fuzzed) == {
        value: delivered.number(value) for value in fuzzed
    }
    assert evaluate(parsing.parse_timestamp("x"), fuzzed) == {
        value: delivered.time(value) for value in fuzzed
    }


def test_whole_days_between_floors_and_ignores_dst(evaluate):
    start = datetime(2024, 3, 10, 2, 30)
    offsets = [
        timedelta(hours=hours, microseconds=us)
        for hours in (-48, -24, -2, 0, 2, 24)
        for us in (-1, 0, 1)
    ]
    expected = {start + offset: offset.days for offset in offsets} | {None: None}
    assert (
        evaluate(
            times.whole_days_between(literal(start), "x"), expected, "timestamp_ntz"
        )
        == expected
    )


def test_hour_start_ignores_dst_gap(evaluate):
    expected = {datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 2)}
    assert evaluate(times.hour_start("x"), expected, "timestamp_ntz") == expected


def test_clamp_preserves_null(evaluate):
    expected = {-1.0: 0.0, 0.5: 0.5, 2.0: 1.0, None: None}
    assert evaluate(numbers.clamp("x", 0.0, 1.0), expected, "double") == expected


def test_ratios_are_zero_for_invalid_denominators(evaluate):
    assert evaluate(numbers.safe_divide("1", "x"), [4, 0, None], "int") == {
        4: 0.25,
        0: 0.0,
        None: 0.0,
    }
    assert evaluate(numbers.share_of_max("1", "x"), [4, 0, -4, None], "int") == {
        4: 0.25,
        0: 0.0,
        -4: 0.0,
        None: 0.0,
    }


def test_normalize_query_lowercases_and_collapses_whitespace(evaluate):
    expected = {
        " Best\t\r\n DRAMA ": "best drama",
        " \n": None,
        "a\N{NO-BREAK SPACE}b": "a\N{NO-BREAK SPACE}b",
    }
    assert evaluate(text.normalize_query("x"), expected) == expected


def test_words_tokenizes_unicode_text(evaluate):
    expected = {
        "So-so, Café 最高\N{THUMBS UP SIGN}!": [
            "so",
            "so",
            "café",
            "最高",
            "\N{THUMBS UP SIGN}",
        ]
    }
    assert evaluate(text.words("x"), expected) == expected


def test_row_fingerprint_distinguishes_null_positions_and_column_boundaries(frame):
    df = frame(
        "a string, b string",
        [
            ("x", None),
            (None, "x"),
            ("x", ""),
            ("", "x"),
            ("xy", "z"),
            ("x", "yz"),
            ("x", None),
        ],
    )
    df = df.withColumn("nested", expr("map('a', a)"))
    assert df.select(*row_fingerprint(df.schema)).distinct().count() == 6
