from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martsmith.functions import numbers, text, times
from tests.support import evaluate_expression, create_df, settings


def assert_expression_results(spark, data_type, expression, expected):
    assert (
        dict(zip(expected, evaluate_expression(spark, data_type, expression, expected)))
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_decimal_numbers(spark, ansi):
    valid_cases = {
        "2": 2.0,
        " 3 ": 3.0,
        "-1.50": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1e3": 1000.0,
    }
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            " ",
            ".",
            "NaN",
            "Infinity",
            "1e400",
            "1,5",
            "$2",
            "2d",
            "0x10",
            "1\n",
            "٣",
        ]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_results(
            spark, "string", numbers.parse_number("value"), valid_cases | invalid_cases
        )


def test_parse_flag_is_true_only_for_nonzero_integers(spark):
    expected = {
        "1": True,
        "-2": True,
        " 01 ": True,
        "0": False,
        "00": False,
        "1.0": False,
        "yes": False,
        None: False,
    }
    assert_expression_results(spark, "string", numbers.parse_flag("value"), expected)


def test_to_money_rounds_half_away_from_zero(spark):
    expected = {
        1.005: Decimal("1.01"),
        -0.125: Decimal("-0.13"),
        float("inf"): None,
        1e30: None,
        None: None,
    }
    assert_expression_results(spark, "double", numbers.to_money("value"), expected)


def test_rounded_ratio_avoids_double_rounding(spark):
    cases = {
        (1, 8): "0.13",
        (-1, 8): "-0.13",
        (1, -8): "-0.13",
        (1_249_999_999, 10_000_000_000): "0.12",
        (801, 200): "4.01",
    }
    df = create_df(spark, "a bigint, b bigint", [*cases, (1, 0), (None, 1)])
    ratios = [row[0] for row in df.select(numbers.rounded_ratio("a", "b")).collect()]
    assert ratios == [*map(Decimal, cases.values()), None, None]


def test_label_range_includes_both_bounds(spark):
    expected = {49.0: "low", 50.0: "mid", 500.0: "mid", 500.5: "high", None: "Unknown"}
    assert_expression_results(
        spark,
        "double",
        numbers.label_range(F.col("value"), 50, 500, ("low", "mid", "high")),
        expected,
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_parse_time_accepts_three_strict_formats_in_any_time_zone(spark, zone):
    valid_cases = {
        "2018-03-14 10:15:00": datetime(2018, 3, 14, 10, 15),
        "20180314 10:15:00": datetime(2018, 3, 14, 10, 15),
        "2018-03-14": datetime(2018, 3, 14),
        "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
    }
    malformed = [
        None,
        "",
        "pending",
        "14/03/2018",
        "20180314",
        "2018-3-14",
        " 2018-03-14",
        "2018-03-14\n",
    ]
    invalid = [
        "2018-02-30 10:15:00",
        "2018-03-14 24:00:00",
        "2018-03-14 23:59:60",
        "0000-01-01",
        "2018-03-14T10:15:00",
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_expression_results(
            spark,
            "string",
            times.parse_time("value"),
            valid_cases | dict.fromkeys(malformed + invalid),
        )
        assert_expression_results(
            spark,
            "string",
            times.date_key(times.parse_time("value")),
            {"2017-10-15": 20171015, "soon": -1},
        )


def test_parse_date_returns_null_for_invalid_dates(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "2025-02-29": None,
        "2024-02-29 10:00:00": None,
        "today": None,
    }
    assert_expression_results(spark, "string", times.parse_date("value"), expected)


def test_strip_and_normalize_handle_unicode_whitespace(spark):
    padded = " \t a   b\n"
    assert_expression_results(
        spark, "string", text.strip("value"), {padded: "a   b", "  ": "", None: None}
    )
    assert_expression_results(
        spark,
        "string",
        text.normalize_whitespace("value"),
        {padded: "a b", "  ": "", None: ""},
    )


def test_code_to_label(spark):
    expected = {
        "credit_card": "Credit Card",
        "PIX2go": "Pix2Go",
        "à_vista": "À Vista",
        "_": " ",
        "": "",
    }
    assert_expression_results(spark, "string", text.code_to_label("value"), expected)


def test_tokenize(spark):
    expected = {
        "Don't a1b  STOP_me 42!": ["dont", "ab", "stop_me"],
        "Café café x² ٣": ["café", "cafe", "x²"],
        "a b　c\n": ["a", "b", "c"],
        "ΟΔΟΣ 𝐀 😀": ["οδος", "𝐀"],
        "... 123": [],
        None: None,
    }
    assert_expression_results(spark, "string", text.tokenize("value"), expected)


def test_count_items(spark):
    arrays = [["b", "a", "b", "c", "b", "a"], ["a"], []]
    item_counts = evaluate_expression(
        spark, "array<string>", text.count_items("value"), arrays
    )
    assert [list(map(tuple, counts)) for counts in item_counts] == [
        sorted(Counter(items).items()) for items in arrays
    ]


def test_normalize_email(spark):
    # These addresses are synthetic test data.
    malformed = [
        "a@b",
        "a@@b.example",
        "@b.example",
        "a b@c.example",
        "a@b..example",
        "a@.example",
        "a@b.example\n",
        "",
        None,
    ]
    expected = {
        "Ana@School.EXAMPLE": "Ana@school.example",
        "a.b@c.d.example": "a.b@c.d.example",
    }
    assert_expression_results(
        spark,
        "string",
        text.normalize_email("value"),
        expected | dict.fromkeys(malformed),
    )
