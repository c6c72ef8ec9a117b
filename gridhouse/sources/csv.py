"""CSV datasets with a header and RFC 4180 quoting. Records are never silently dropped or altered."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from gridhouse.functions.text import normalised_name, quoted
from gridhouse.operators.frames import aggregate
from gridhouse.operators.running import add_running_totals

LINE_NUMBER = "line_no"
MULTILINE_SETTING = "spark.gridhouse.csv.multiline"

# Quotes are escaped by doubling, so backslashes are literal. Surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Disable quoting and use a Unicode noncharacter as the delimiter, so Spark returns lines unparsed.
_RAW_LINE_OPTIONS = {**_CSV_OPTIONS, "sep": chr(0xFDD0), "quote": "", "escape": ""}
_MULTILINE_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
}

_QUOTED_FIELD_PATTERN = '"((?:[^"]++|"")*+)"'
_SPLIT_FIELDS_EXPR = rf"""
    if(contains(line, '"'),
       regexp_extract_all(',' || line, r'\G,((?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+)', 1),
       split(line, ','))"""
_QUOTE_COUNT_EXPR = """(octet_length(line) - octet_length(replace(line, '"')))"""
_POSITION_COLUMNS = {
    "_file": "_metadata.file_path",
    "_offset": "_metadata.file_block_start",
    "_row": "monotonically_increasing_id()",
}


class MalformedCsvError(ValueError):
    """Raised when a CSV file contains a record that cannot be parsed reliably."""


@dataclass(frozen=True)
class CsvDataset:
    """A CSV file or a folder of CSV files.

    By default each line is one record, so files are splittable and a corrupt line cannot affect
    other lines. A line is malformed if it has an ``open_quote`` (as on the first and last lines of
    a multiline value) or ``surplus_fields``. Missing trailing fields are null.

    With ``multiline``, quoted values may contain line breaks. Each file is then read by a single
    task, and any parse error fails the job because the next record boundary is unknown.
    """

    spark: SparkSession
    path: str
    multiline: bool = False

    @cached_property
    def columns(self) -> list[str]:
        """The normalised column names from the header."""
        return [normalised_name(header) for header in self._header(_CSV_OPTIONS)]

    def rows(
        self, *, numbered: bool = False, skip_malformed: bool = False
    ) -> DataFrame:
        """Return the records as string columns. Malformed records fail the job unless skipped.

        If ``numbered`` is set and the dataset has no ``line_no`` column, add one that numbers the
        records in order of file name and position in the file.
        """
        position_columns = (
            _POSITION_COLUMNS if numbered and LINE_NUMBER not in self.columns else {}
        )
        position_exprs = [
            f"{expr} AS {name}" for name, expr in position_columns.items()
        ]
        if self.multiline:
            self.require_well_formed()
            parsed_df = self._read(_MULTILINE_OPTIONS).selectExpr("*", *position_exprs)
        else:
            parsed_df = self._accepted(position_exprs, skip_malformed).selectExpr(
                *(_unquote(f"get(accepted, {i})") for i in range(len(self.columns))),
                *position_columns,
            )
        df = parsed_df.toDF(*self.columns, *position_columns)
        if not position_columns:
            return df
        return add_running_totals(
            df, [], list(position_columns), **{LINE_NUMBER: "1"}
        ).drop(*position_columns)

    def malformed(self) -> DataFrame:
        """Return the ``file``, raw ``line`` and error type (``fault``) of each malformed line."""
        return (
            self._lines([]).filter("fault IS NOT NULL").select("file", "line", "fault")
        )

    def require_well_formed(self) -> None:
        """Raise ``MalformedCsvError`` on a malformed line or, if ``multiline``, unbalanced quotes."""
        if self.multiline:
            lines_df = self.spark.read.text(self.path).selectExpr(
                "_metadata.file_path AS file", "value AS line"
            )
            quote_counts_df = aggregate(
                lines_df, ["file"], quotes=f"sum({_QUOTE_COUNT_EXPR})"
            )
            errors_df = quote_counts_df.filter("quotes % 2 = 1").selectExpr(
                "file", "'open_quote' AS fault"
            )
        else:
            errors_df = self.malformed()
        if first_error := errors_df.first():
            raise MalformedCsvError(f"{first_error.fault} in {first_error.file}")

    def _header(self, options: dict) -> list[str]:
        return self.spark.read.options(**options).csv(self.path).columns

    def _read(self, options: dict) -> DataFrame:
        schema = StructType(
            [StructField(name, StringType()) for name in self._header(options)]
        )
        return self.spark.read.options(**options, enforceSchema=False).csv(
            self.path, schema
        )

    def _lines(self, extra_exprs: list[str]) -> DataFrame:
        """Split each ``line`` into ``fields``, using a generator so the split is evaluated once."""
        raw_df = self._read(_RAW_LINE_OPTIONS)
        line_expr = f"{quoted(raw_df.columns[0])} AS line"
        error_type_expr = f"""
            CASE WHEN contains(line, '"') AND ({_QUOTE_COUNT_EXPR} % 2 = 1 OR array_join(fields, ',') != line)
                 THEN 'open_quote'
                 WHEN size(fields) > {len(self.columns)} THEN 'surplus_fields' END"""
        return (
            raw_df.selectExpr(line_expr, "_metadata.file_path AS file", *extra_exprs)
            .selectExpr("*", f"explode_outer(array({_SPLIT_FIELDS_EXPR})) AS fields")
            .selectExpr("*", f"{error_type_expr} AS fault")
        )

    def _accepted(self, extra_exprs: list[str], skip_malformed: bool) -> DataFrame:
        lines_df = self._lines(extra_exprs)
        if skip_malformed:
            return lines_df.filter("fault IS NULL").withColumnRenamed(
                "fields", "accepted"
            )
        hint = f"If values hold line breaks, set {MULTILINE_SETTING}=true."
        raise_expr = f"raise_error(fault || ' in ' || file || ': ' || left(line, 200) || '. {hint}')"
        # Wrap the check in a generator so the optimizer cannot prune it or push a filter below it.
        validated_expr = (
            f"explode_outer(array(if(fault IS NULL, fields, {raise_expr})))"
        )
        return lines_df.selectExpr("*", f"{validated_expr} AS accepted")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files readable by ``CsvDataset``, overwriting ``path``."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def _unquote(field: str) -> str:
    unquoted = f"""replace(regexp_replace({field}, '^{_QUOTED_FIELD_PATTERN}', '$1'), '""', '"')"""
    return f"""nullif(if(startswith({field}, '"'), {unquoted}, {field}), '')"""
