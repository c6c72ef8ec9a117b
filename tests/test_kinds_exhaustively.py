"""Tests for number and duration parsers against Python references on generated strings."""

import re
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest

from gridhouse.functions.kinds import SMALLINT, DurationParser, DecimalParser
from gridhouse.operators.frames import create_small_dataframe

PIECES = [
    "",
    "0",
    "7",
    "59",
    "999",
    ".0",
    ".995",
    ".00005",
    ".",
    ":",
    "-",
    "+",
    " ",
    "\xa0",
    "x",
]
TEXTS = sorted({"".join(tokens) for tokens in product(PIECES, repeat=4)})
TEXTS += [
    f"{text}:{suffix}"
    for text in TEXTS[::40]
    for suffix in ("59.99995", "-0.00005", "2:3", " 1")
]


def number(text: str) -> Decimal | None:
    return Decimal(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None


def whole(text: str) -> Decimal | None:
    value = number(text)
    return value if value is not None and value % 1 == 0 else None


def strict(text: str) -> Decimal | None:
    parts = [number(part) for part in text.split(":")]
    if None in parts or len(parts) > 2:
        return None
    return parts[0] * 60 + parts[1] if len(parts) == 2 else parts[0]


def lenient(text: str) -> Decimal | None:
    return number(text.split(":")[0]) if text.count(":") > 1 else strict(text)


@pytest.mark.parametrize(
    ("kind", "rule", "lowest", "highest"),
    [
        (SMALLINT, whole, "-32768", "32767"),
        (DecimalParser("decimal(5,2)"), number, "-999.99", "999.99"),
        (DurationParser("decimal(10,4)"), strict, "-999999.9999", "999999.9999"),
        (
            DurationParser("decimal(8,4)", lenient=True),
            lenient,
            "-9999.9999",
            "9999.9999",
        ),
    ],
    ids=["whole", "fixed", "strict", "lenient"],
)
def test_value_validity_and_overflow_match_reference(
    spark, kind, rule, lowest, highest
):
    input_df = create_small_dataframe(spark, [(text,) for text in TEXTS], "x string")
    parsed_df = input_df.selectExpr(
        "x", kind.read("x"), kind.readable("x"), kind.over_limit("x")
    )
    for text, *actual in parsed_df.collect():
        exact = rule(text.strip())
        if exact is None:
            assert actual == [None, False, False], text
            continue
        rounded = exact.quantize(Decimal(highest), ROUND_HALF_UP)
        in_range = Decimal(lowest) <= rounded <= Decimal(highest)
        assert actual == [rounded if in_range else None, True, not in_range], text


@pytest.mark.parametrize("rule", [strict, lenient])
def test_standard_duration_format_and_variants_match_reference(spark, rule):
    prefixes = ["", "0:", "9:", "10:", ":", "-", "1", "1:2:"]
    suffixes = ["", "\n", "5", ":1"]
    texts = map(
        "".join,
        product(prefixes, ["00.000", "07.050", "99.999", "7.123", "12.34"], suffixes),
    )
    parse_expr = DurationParser("decimal(8,4)", lenient=rule is lenient).read("x")
    df = create_small_dataframe(
        spark, [(text,) for text in texts], "x string"
    ).selectExpr("x", parse_expr)
    for text, actual in df.collect():
        exact = rule(text.strip())
        assert actual == (
            None if exact is None or abs(exact) >= 10_000 else exact
        ), text
