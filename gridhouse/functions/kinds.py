"""Parsers that build SQL expressions to convert raw text columns to typed values.

Parsing never raises and ignores surrounding whitespace. Malformed text and numbers that overflow
their type parse to null; audits use ``readable`` and ``over_limit`` to distinguish the two cases.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from gridhouse.functions.text import (
    cleaned,
    matches_pattern,
    is_missing,
    trim_whitespace,
)

_INTEGER_PATTERN = "[+-]?[0-9]++"
_WHOLE_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(?:\.0++)?"
_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LAP_TIME_PATTERN = r"^(?:[0-9]:)?[0-9]{2}\.[0-9]{3}\z"
_TIME_OF_DAY_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Exact durations use the largest scale at which minutes * 60 + seconds fits in 38 digits.
# Extra digits are truncated so that values are rounded only once, to the target column's scale.
_EXACT_DIGITS, _EXACT_SCALE = 34, 26
_EXACT_PART_PATTERN = rf"({_INTEGER_PATTERN}(?:\.[0-9]{{1,{_EXACT_SCALE}}})?)[0-9]*+"


def number(text: str) -> str:
    """Parse a plain decimal number as a double, without rounding or range checks."""
    return f"double({_normalize_numeric_text(text, _NUMBER_PATTERN, trim_whitespace(text))})"


def parse_plain_integer(text: str, data_type: str) -> str:
    """Parse an integer with no fractional part, such as an ID."""
    return f"try_cast({_normalize_numeric_text(text, _INTEGER_PATTERN, trim_whitespace(text))} AS {data_type})"


def seconds(text: str, *, lenient: bool) -> str:
    """Parse a ``seconds`` or ``minutes:seconds`` duration into seconds, as a double.

    Text with multiple colons parses to null or, if ``lenient``, the number before the first colon.
    """
    return _parse_duration(text, lenient, "DOUBLE", f"({_NUMBER_PATTERN})")


def parse_exact_seconds(text: str, *, lenient: bool) -> str:
    """Parse a duration like ``seconds``, but with decimal arithmetic."""
    return _parse_duration(
        text, lenient, f"DECIMAL({_EXACT_DIGITS}, {_EXACT_SCALE})", _EXACT_PART_PATTERN
    )


def _normalize_numeric_text(text: str, pattern: str, normalized: str) -> str:
    """Return all-digit text as is (fast path), ``normalized`` if it matches, or else null."""
    is_all_digits = f"{text} != '' AND trim(LEADING '0123456789' FROM {text}) = ''"
    return f"if({is_all_digits}, {text}, if({matches_pattern(text, pattern)}, {normalized}, NULL))"


def _parse_duration(text: str, lenient: bool, data_type: str, part_pattern: str) -> str:
    def extract_group(pattern: str) -> str:
        return rf"get(regexp_extract_all({text}, r'(?sU)^\s*+{pattern}', 1), 0)"

    minutes_part = extract_group(rf"{part_pattern}:[^:]*+\z")
    end_pattern = r"(?:\s*\z|:.*:)" if lenient else r"\s*\z"
    seconds_part = extract_group(
        f"(?:{_NUMBER_PATTERN}:(?!.*:))?{part_pattern}{end_pattern}"
    )
    return (
        f"(try_cast({seconds_part} AS {data_type})"
        f" + try_cast(coalesce({minutes_part}, '0') AS {data_type}) * 60BD)"
    )


class ColumnParser(ABC):
    """Base class for parsing a source column into a Spark type."""

    data_type: str

    @abstractmethod
    def read(self, text: str) -> str:
        """Return the typed value, or null if the text is missing, malformed or out of range."""

    def readable(self, text: str) -> str | None:
        """Return a predicate for well-formed text, or None if any format is accepted."""
        return None

    def over_limit(self, text: str) -> str | None:
        """Return a predicate for well-formed text that is too long or large; None if unbounded."""
        return None


@dataclass(frozen=True)
class PassthroughParser(ColumnParser):
    """Casts a column that is already typed in the source."""

    data_type: str

    def read(self, text: str) -> str:
        return f"CAST({text} AS {self.data_type})"


@dataclass(frozen=True)
class TextParser(ColumnParser):
    """Cleans text expected to have at most ``limit`` code points. Longer text is not truncated."""

    limit: int
    data_type = "string"

    def read(self, text: str) -> str:
        return cleaned(text)

    def over_limit(self, text: str) -> str:
        return (
            f"length({trim_whitespace(text)}) > {self.limit} AND NOT {is_missing(text)}"
        )


class _NumericParser(ColumnParser):
    def over_limit(self, text: str) -> str:
        return f"{self.read(text)} IS NULL AND {self.readable(text)}"


@dataclass(frozen=True)
class IntegerParser(_NumericParser):
    """Parses an integer that fits ``limit_type``. A zero fraction, as in ``3.0``, is accepted."""

    data_type: str
    limit_type: str

    def read(self, text: str) -> str:
        digits = _normalize_numeric_text(
            text,
            _WHOLE_NUMBER_PATTERN,
            f"substring_index({trim_whitespace(text)}, '.', 1)",
        )
        return f"CAST(try_cast({digits} AS {self.limit_type}) AS {self.data_type})"

    def readable(self, text: str) -> str:
        return matches_pattern(text, _WHOLE_NUMBER_PATTERN)


@dataclass(frozen=True)
class DecimalParser(_NumericParser):
    """Parses a number into a decimal type, rounding half away from zero."""

    data_type: str

    def read(self, text: str) -> str:
        return f"try_cast({_normalize_numeric_text(text, _NUMBER_PATTERN, trim_whitespace(text))} AS {self.data_type})"

    def readable(self, text: str) -> str:
        return matches_pattern(text, _NUMBER_PATTERN)


@dataclass(frozen=True)
class DurationParser(_NumericParser):
    """Parses a duration (see ``seconds``) into decimal seconds, rounding half away from zero."""

    data_type: str
    lenient: bool = False

    def read(self, text: str) -> str:
        # Fast path: nearly all times are m:ss.fff or ss.fff and need no high-precision decimals.
        minutes = f"ascii(lpad({text}, 8, '0')) - ascii('0')"
        fast_path = f"try_cast(substr({text}, -6) AS DECIMAL(5, 3)) + ({minutes}) * 60"
        return (
            f"if(rlike({text}, r'{_LAP_TIME_PATTERN}'), try_cast({fast_path} AS {self.data_type}),"
            f" try_cast({parse_exact_seconds(text, lenient=self.lenient)} AS {self.data_type}))"
        )

    def readable(self, text: str) -> str:
        extra_colons = "|:.*:.*" if self.lenient else ""
        return matches_pattern(
            text, f"{_NUMBER_PATTERN}(?::{_NUMBER_PATTERN}{extra_colons})?"
        )


class DateParser(ColumnParser):
    """Parses a valid calendar date in ``yyyy-MM-dd`` format."""

    data_type = "date"

    def read(self, text: str) -> str:
        return f"try_cast(if({matches_pattern(text, _DATE_PATTERN)}, {trim_whitespace(text)}, NULL) AS DATE)"

    def readable(self, text: str) -> str:
        return f"{self.read(text)} IS NOT NULL"


@dataclass(frozen=True)
class DateKeyParser(ColumnParser):
    """Parses a date into its 1-based key within a date range, or null if it is out of range."""

    first_day: str
    last_day: str
    data_type = "bigint"

    def read(self, text: str) -> str:
        parsed_date = DATE.read(text)
        start_date = f"DATE '{self.first_day}'"
        in_range = f"{parsed_date} BETWEEN {start_date} AND DATE '{self.last_day}'"
        return (
            f"CASE WHEN {in_range} THEN datediff({parsed_date}, {start_date}) + 1L END"
        )

    def readable(self, text: str) -> str:
        return DATE.readable(text)


class TimeOfDayParser(ColumnParser):
    """Validates a time of day in ``HH:mm:ss`` format and returns it as a string."""

    data_type = "string"

    def read(self, text: str) -> str:
        return f"if({self.readable(text)}, {trim_whitespace(text)}, NULL)"

    def readable(self, text: str) -> str:
        return matches_pattern(text, _TIME_OF_DAY_PATTERN)


SMALLINT = IntegerParser("int", "smallint")
INT = IntegerParser("int", "int")
LONG = IntegerParser("bigint", "bigint")
DATE = DateParser()
TIME_OF_DAY = TimeOfDayParser()
