"""SQL expressions for cleaning raw text."""

import re

# Strings that represent a missing value in the source files.
MISSING_MARKERS = ("\\N", "None", "", "NULL", "NaN", "nan")
_MISSING_MARKER_PATTERN = "|".join(map(re.escape, MISSING_MARKERS))

# Additional missing-value markers written by spreadsheets and numeric libraries.
TOOL_MARKERS = (
    "null",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Characters with the Unicode White_Space property.
_ASCII_SPACE = "\t\n\v\f\r "
_NON_ASCII_SPACE = (
    "\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def matches_pattern(text: str, pattern: str) -> str:
    """Check whether the text fully matches ``pattern``, ignoring surrounding Unicode whitespace."""
    return rf"(rlike({text}, r'(?sU)^\s*+(?:{pattern})\s*\z') IS TRUE)"


def trim_whitespace(text: str) -> str:
    """Trim surrounding Unicode whitespace. ASCII text uses a shorter character list for speed."""
    is_ascii = f"octet_length({text}) = length({text})"
    return f"btrim({text}, if({is_ascii}, '{_ASCII_SPACE}', '{_ASCII_SPACE}{_NON_ASCII_SPACE}'))"


def is_missing(text: str) -> str:
    """Check whether the text is null or, after trimming, a missing-value marker."""
    return f"({text} IS NULL OR {matches_pattern(text, _MISSING_MARKER_PATTERN)})"


def cleaned(text: str) -> str:
    """Trim surrounding Unicode whitespace and replace missing-value markers with null."""
    return f"if({matches_pattern(text, _MISSING_MARKER_PATTERN)}, NULL, {trim_whitespace(text)})"


def marker_to_null(text: str, markers: tuple[str, ...] = MISSING_MARKERS) -> str:
    """Replace exact matches of ``markers`` with null, without trimming whitespace."""
    return (
        f"CASE WHEN {text} NOT IN ({', '.join(map(literal, markers))}) THEN {text} END"
    )


def normalised_name(header: str) -> str:
    """Trim and lowercase a header, replace spaces with underscores and remove parentheses."""
    return header.strip().lower().translate(str.maketrans(" ", "_", "()"))
