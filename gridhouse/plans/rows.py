"""Parse source rows into the typed columns of a warehouse table."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridhouse.model import (
    DIM_DATE,
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    DerivedField,
    Table,
)


class MissingColumnsError(ValueError):
    """Raised when a dataset is missing columns required to build its table."""


def require_columns(table: Table, df: DataFrame) -> None:
    """Raise ``MissingColumnsError`` if ``df`` lacks a non-optional source column of ``table``."""
    required_cols = [
        name for field in table.fields if not field.optional for name in field.inputs
    ]
    required_cols += [lookup.source for lookup in table.links]
    if missing := [name for name in required_cols if name not in df.columns]:
        raise MissingColumnsError(
            f"{table.name} needs {', '.join(missing)} in {table.dataset}."
        )


def parse_source_rows(
    table: Table,
    df: DataFrame,
    key_exprs: Mapping[str, str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Parse the fields of ``table`` from source rows and compute its derived columns.

    ``key_exprs`` holds a SQL expression for each externally supplied column: the surrogate key,
    foreign keys and columns denormalised from the race. Any it does not list are omitted.
    ``extra_cols`` are appended unchanged.
    """
    require_columns(table, df)
    exprs = {**key_exprs, **{name: name for name in extra_cols}}
    for field in table.fields:
        has_inputs = set(field.inputs) <= set(df.columns)
        exprs[field.name] = (
            field.value if has_inputs else f"CAST(NULL AS {field.data_type})"
        )
    derived = {
        column.name: column.value
        for column in table.columns
        if isinstance(column, DerivedField)
    }
    return df.selectExpr(
        *(f"{expr} AS `{name}`" for name, expr in exprs.items())
    ).selectExpr(
        *(
            f"{derived[name]} AS `{name}`" if name in derived else f"`{name}`"
            for name in (*table.types, *extra_cols)
            if name in derived or name in exprs
        )
    )


def build_date_dimension(spark: SparkSession) -> DataFrame:
    """Return the date dimension: one row per day in the calendar range, with keys from 1."""
    num_days = (
        date.fromisoformat(CALENDAR_END_DATE) - date.fromisoformat(CALENDAR_START_DATE)
    ).days + 1
    return parse_source_rows(
        DIM_DATE, spark.range(1, num_days + 1, numPartitions=1), {DIM_DATE.key: "id"}
    )
