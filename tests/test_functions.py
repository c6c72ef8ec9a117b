"""Tests for scalar expressions, using synthetic malformed text and known statistical values."""

import sys
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from gridhouse.functions import kinds
from gridhouse.functions.racing import GRID_BINS, REFUELLING_ERAS, decade, status_group
from gridhouse.functions.statistics import correlation_p_value
from gridhouse.functions.text import cleaned, literal, marker_to_null, normalised_name
from gridhouse.model import CALENDAR_START_DATE, LAP_TIME, CALENDAR_END_DATE
from gridhouse.operators.frames import create_small_dataframe


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, settings):
    """Return an assertion helper for SQL expressions over ``x``, with ANSI mode on and off."""
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_evaluates_to(
        expression: str, expected: dict, data_type: str = "string"
    ) -> None:
        input_df = create_small_dataframe(
            spark, [(x,) for x in expected], f"x {data_type}"
        )
        assert dict(input_df.selectExpr("x", expression).collect()) == expected

    return assert_evaluates_to


def expect_nulls(*texts) -> dict:
    return dict.fromkeys((None, "", "\\N", *texts))


def test_normalises_headers_to_column_names():
    headers = [" Driver Id ", "A (x)", " (LINE NO) ", "raceId"]
    assert list(map(normalised_name, headers)) == [
        "driver_id",
        "a_x",
        "line_no",
        "raceid",
    ]


def test_cleaning_trims_before_matching_null_markers(check):
    unchanged = {
        text: text
        for text in ("Nan", "null", "NA", "None more", "a \n b", "😀", "\u200bx")
    }
    check(
        cleaned("x"),
        {**expect_nulls("None", "NULL", "NaN", "nan", " \\N\t", "  "), **unchanged},
    )


def test_cleaning_trims_all_unicode_whitespace(check):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    ]
    check(cleaned("x"), {f"{char}É 😀{char * 2}": "É 😀" for char in whitespace})


def test_marker_to_null_requires_exact_match(check):
    check(marker_to_null("x"), {**expect_nulls("NaN"), " \\N": " \\N", " 1 ": " 1 "})


def test_literal_escapes_quotes_and_backslashes(check):
    check(f"x = {literal(chr(39) + chr(92))}", {"'\\": True, "'": False})


def test_integer_parsing(check):
    invalid = expect_nulls("3.7", "12th", "4,5", "1 2", "3.", ".0", "1e2", "٣", "-")
    valid = {"3": 3, " 3.00 ": 3, "+007": 7, "-32768": -32768, "32767": 32767}
    check(kinds.SMALLINT.read("x"), {**invalid, **valid, "32768": None})
    check(kinds.LONG.read("x"), {"9007199254740993.0": 2**53 + 1, str(2**63): None})


def test_distinguishes_overflow_from_malformed_input(check):
    check(
        kinds.SMALLINT.readable("x"),
        {"99999": True, "3.0": True, "3.7": False, None: False},
    )
    check(
        kinds.SMALLINT.over_limit("x"),
        {"99999": True, "3.0": False, "3.7": False, None: False},
    )
    check(
        LAP_TIME.over_limit("x"),
        {"9" * 50 + ":00": True, "1:02:03": False, "1:02": False},
    )
    check(
        kinds.TextParser(2).over_limit("x"),
        {"😀😀 ": False, "abc": True, "None": False},
    )


def test_decimals_round_once_and_half_away_from_zero(check):
    cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.004" + "9" * 40: "1.00",
        "999.994": "999.99",
    }
    expected = {text: Decimal(value) for text, value in cases.items()}
    check(
        kinds.DecimalParser("decimal(5,2)").read("x"),
        {**expected, **expect_nulls("999.995", "9" * 60, "NaN")},
    )


def test_number_parsing_applies_no_rounding_or_range_check(check):
    check(
        kinds.number("x"),
        {"3.7": 3.7, "99999": 99999.0, **expect_nulls("Infinity", "1e2", "1d")},
    )


def test_strict_and_lenient_durations_differ_only_in_extra_colons(check):
    shared = {
        "1:23.5": 83.5,
        " 23.5\t": 23.5,
        "1.5:-30": 60.0,
        **expect_nulls("1:", ":5", "1 :2", "abc"),
    }
    check(kinds.seconds("x", lenient=False), {**shared, "1:02:03": None})
    check(
        kinds.seconds("x", lenient=True),
        {**shared, "1:02:03": 1.0, "2::x": 2.0, "x:1:2": None},
    )


def test_warehouse_durations_use_exact_decimal_rounding(check):
    below_midpoint = "1:21.23454" + "9" * 30
    expected = {"1:21.23455": Decimal("81.2346"), below_midpoint: Decimal("81.2345")}
    check(
        LAP_TIME.read("x"),
        {**expected, **expect_nulls("999999.99995", "9" * 30 + ":1")},
    )


def test_date_parsing_rejects_invalid_dates(check):
    valid = {" 2024-02-29 ": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)}
    check(
        kinds.DATE.read("x"),
        {**valid, **expect_nulls("2023-02-29", "1991-7-4", "0000-01-01", "2020")},
    )


def test_date_keys_are_null_outside_calendar_range(check):
    expected = {
        CALENDAR_START_DATE: 1,
        CALENDAR_END_DATE: 27394,
        **expect_nulls("1949-12-31", "2025-01-01"),
    }
    check(
        kinds.DateKeyParser(CALENDAR_START_DATE, CALENDAR_END_DATE).read("x"), expected
    )


def test_time_of_day_parsing(check):
    invalid = expect_nulls("24:00:00", "9:00:00", "14:05")
    check(kinds.TIME_OF_DAY.read("x"), {"23:59:59\n": "23:59:59", **invalid})


def test_status_group_uses_first_matching_rule(check):
    expected = {
        "Unfinished repair": "Finished",
        "Disqualified after collision": "Other",
        "Suspension hurt in COLLISION": "Accident",
        "Engine fire": "Mechanical",
        "+1 Lap": "Other",
    }
    check(status_group("x"), expected)


def test_bins_include_upper_bound(check):
    expected = {
        None: None,
        -1: None,
        0: None,
        1: "P1",
        3: "P2-3",
        4: "P4-5",
        30: "P21+",
        31: None,
    }
    check(GRID_BINS.label(GRID_BINS.number("x")), expected, "int")
    check(
        REFUELLING_ERAS.number("x"),
        {1949: None, 1993: 1, 1994: 2, 2011: 3, 2025: None},
        "int",
    )


def test_decades_round_down(check):
    check(decade("x"), {1950: 1950, 1999: 1990, -1: -10}, "int")


def integrated_p_value(r: float, n: int) -> float:
    """Compute a two-sided p-value by numerically integrating the tail of the distribution of r.

    In terms of the angle asin(r), the density is proportional to cos(angle) ** (n - 3).
    """
    nodes, weights = np.polynomial.legendre.leggauss(300)
    end = min(np.pi / 2, 12 / np.sqrt(n))

    def integrate_tail(start: float) -> float:
        angles = start + (nodes + 1) / 2 * (end - start)
        return (
            (end - start)
            * weights
            @ np.exp((n - 3) / 2 * np.log1p(-np.sin(angles) ** 2))
        )

    return integrate_tail(min(np.arcsin(abs(r)), end)) / integrate_tail(0)


def test_p_values_match_numerical_integration_across_sample_sizes(spark):
    sizes = (3, 4, 5, 6, 7, 24, 999, 1002, 1003, 50_000, 10**12)
    cases = [
        (t / (t * t + n - 2) ** 0.5, n)
        for n in sizes
        for t in (0, 0.3, -1, 1.96, 4, 7, 30)
    ]
    df = create_small_dataframe(spark, cases, "r double, n bigint")
    for r, n, p in df.selectExpr("*", correlation_p_value("r", "n")).collect():
        assert p == pytest.approx(integrated_p_value(r, n), abs=1e-11), (r, n)


def test_p_value_of_perfect_and_undefined_correlations(check):
    check(correlation_p_value("x", "9"), {1.0: 0.0, -1.0: 0.0, None: None}, "double")
