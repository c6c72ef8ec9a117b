"""Cleaning rules for each dataset."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from gridhouse.functions.kinds import TIME_OF_DAY, DATE, number, seconds
from gridhouse.functions.text import TOOL_MARKERS, cleaned, marker_to_null, quoted
from gridhouse.operators.selection import first_per_key, deduplicate
from gridhouse.sources.csv import LINE_NUMBER

_SOURCE_SUFFIX = "_source"


@dataclass(frozen=True)
class DerivedColumn:
    """A column added during cleaning if the dataset contains all of its ``inputs``."""

    name: str
    inputs: tuple[str, ...]
    value: str


@dataclass(frozen=True)
class Cleaner:
    """Cleaning rules for one dataset. By default, only string columns are cleaned.

    Attributes:
        trim: whether to trim whitespace; null markers are converted to null either way.
        first_line_per: key column to deduplicate on, keeping the first row in file order.
        drop_repeats: whether to drop rows that are duplicates after cleaning.
        converted: string columns to parse into typed values, mapped to their parsers.
        added: derived columns, computed after type conversion.
    """

    trim: bool = True
    first_line_per: str | None = None
    drop_repeats: bool = False
    converted: Mapping[str, Callable[[str], str]] = field(default_factory=dict)
    added: tuple[DerivedColumn, ...] = ()

    @property
    def drops_rows(self) -> bool:
        return self.drop_repeats or self.first_line_per is not None

    @property
    def source_text_columns(self) -> list[str]:
        """Names of the columns that preserve the original strings of the converted columns."""
        return [name + _SOURCE_SUFFIX for name in self.converted]

    def kept_rows(
        self, raw_df: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        """Apply the deduplication rule, if any. Strings are cleaned only for ``drop_repeats``."""
        if self.drop_repeats:
            return deduplicate(self.tidy_text(raw_df), raw_df.columns, num_partitions)
        if self.first_line_per:
            return first_per_key(raw_df, [self.first_line_per], LINE_NUMBER)
        return raw_df

    def tidy_text(self, df: DataFrame) -> DataFrame:
        """Clean the string columns not in ``converted``, leaving all other columns unchanged."""
        clean_fn = cleaned if self.trim else marker_to_null
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        return _replace_existing_columns(
            df, {c: clean_fn(quoted(c)) for c in string_cols if c not in self.converted}
        )

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Apply all cleaning rules and return the clean table.

        The original string of each converted column is preserved as ``<name>_source``: a double
        cannot represent every long or decimal, and that precision loss must not reach the warehouse.
        """
        deduped_df = self.kept_rows(raw_df)
        df = deduped_df if self.drop_repeats else self.tidy_text(deduped_df)
        source_exprs = [
            f"`{c}` AS {c}{_SOURCE_SUFFIX}"
            for c in raw_df.columns
            if c in self.converted
        ]
        derived_exprs = [
            f"{c.value} AS {c.name}"
            for c in self.added
            if set(c.inputs) <= set(raw_df.columns)
        ]
        parse_exprs = {
            name: parse(quoted(name)) for name, parse in self.converted.items()
        }
        return _replace_existing_columns(
            df.selectExpr("*", *source_exprs), parse_exprs
        ).selectExpr("*", *derived_exprs)

    def for_csv(self, clean_df: DataFrame) -> DataFrame:
        """Format a clean table for CSV: numbers keep their source digits, with no exponent."""
        double_cols = [
            c
            for c, dtype in clean_df.dtypes
            if c in self.converted and dtype == "double"
        ]
        format_exprs = {
            c: f"nvl2(`{c}`, {cleaned(c + _SOURCE_SUFFIX)}, NULL)" for c in double_cols
        }
        return _replace_existing_columns(clean_df, format_exprs).drop(
            *self.source_text_columns
        )

    def source_columns(self, clean_df: DataFrame) -> DataFrame:
        """Project a clean table back to the schema of its raw dataset."""
        restored_df = _replace_existing_columns(
            clean_df, dict(zip(self.converted, self.source_text_columns))
        )
        return restored_df.drop(
            *self.source_text_columns, *(column.name for column in self.added)
        )


def nullify_tool_markers(df: DataFrame) -> DataFrame:
    """Replace strings that exactly match one of ``TOOL_MARKERS`` with null, without trimming."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return _replace_existing_columns(
        df, {name: marker_to_null(quoted(name), TOOL_MARKERS) for name in string_cols}
    )


def _replace_existing_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Replace columns with the given SQL expressions, ignoring names that are not in ``df``."""
    return df.selectExpr(
        *(f"{exprs.get(c, quoted(c))} AS {quoted(c)}" for c in df.columns)
    )


def _derive_seconds_column(name: str, source_col: str) -> DerivedColumn:
    return DerivedColumn(name, (source_col,), seconds(quoted(source_col), lenient=True))


CLEANERS = {
    "races": Cleaner(
        converted={"date": DATE.read, "time": TIME_OF_DAY.read},
        added=(
            DerivedColumn("date_text", ("date",), "date_format(`date`, 'dd/MM/yyyy')"),
            DerivedColumn("year_round", ("year", "round"), "concat(year, '_', round)"),
        ),
    ),
    "drivers": Cleaner(
        first_line_per="driverid",
        added=(
            DerivedColumn(
                "full_name", ("forename", "surname"), "concat(forename, ' ', surname)"
            ),
        ),
    ),
    "constructors": Cleaner(first_line_per="constructorid"),
    "circuits": Cleaner(first_line_per="circuitid"),
    "results": Cleaner(
        converted=dict.fromkeys(
            ("points", "laps", "positionorder", "milliseconds", "fastestlap", "rank"),
            number,
        )
    ),
    "pit_stops": Cleaner(
        drop_repeats=True, added=(_derive_seconds_column("pit_duration_s", "duration"),)
    ),
    "lap_times": Cleaner(
        trim=False,
        drop_repeats=True,
        added=(_derive_seconds_column("lap_time_s", "time"),),
    ),
    "qualifying": Cleaner(
        trim=False,
        drop_repeats=True,
        added=tuple(
            _derive_seconds_column(f"{session}_s", session)
            for session in ("q1", "q2", "q3")
        ),
    ),
}


def get_cleaner(dataset: str) -> Cleaner:
    """Return the cleaner registered for a dataset, or the default cleaner."""
    return CLEANERS.get(dataset, Cleaner())
