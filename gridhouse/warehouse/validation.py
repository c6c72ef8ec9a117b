"""Validate the warehouse's not-null, foreign key and natural key uniqueness constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.cleaning.rules import get_cleaner
from gridhouse.functions.text import quoted
from gridhouse.model import DIM_RACE, RaceField, Table
from gridhouse.operators.frames import aggregate
from gridhouse.operators.running import add_running_totals
from gridhouse.plans.rows import require_columns, parse_source_rows
from gridhouse.runtime.scratch import Materializer, materialize


@dataclass(frozen=True)
class Checked:
    """Source rows with their resolved foreign keys and ``reasons``, which is empty for valid rows.

    Rejection reasons are comma-separated: ``race``, ``driver``, ``constructor`` and ``status`` for
    an unresolved foreign key, ``date`` for a race outside the date dimension, the name of a
    required source column that is null, and ``repeated_id`` for a duplicate natural key.
    """

    table: Table
    source_columns: list[str]
    rows: DataFrame

    def stored(self, store: Materializer) -> "Checked":
        """Materialize the rows, so reading both valid and invalid rows runs the lookups once."""
        return replace(self, rows=store(self.rows))

    def rejected(self) -> DataFrame:
        """Return the invalid rows with all their source columns and their rejection reasons."""
        columns = [quoted(name) for name in self.source_columns]
        invalid_df = self.rows.filter("reasons != ''").selectExpr(*columns, "reasons")
        # Rebalance to avoid small files: each task of a large fact table has few invalid rows.
        return invalid_df.hint("rebalance") if self.table.is_fact else invalid_df

    def accepted(self, last_key: int = 0) -> DataFrame:
        """Return the valid rows in the target table's schema.

        Dimensions get consecutive surrogate keys after ``last_key``. A fact uses its natural key
        or, if it has none, a hash of its source row. Fact keys need no coordination between tasks
        and are deterministic across loads, appends and streams.
        """
        table = self.table
        df = self.rows.filter("reasons = ''")
        if not table.key_order:
            return self._typed(df, self._fact_key)
        keyed_df = add_running_totals(
            df, [], [table.key_order, table.natural_id.source], _key="1"
        )
        return self._typed(keyed_df, f"_key + {last_key}")

    def judged(self) -> DataFrame:
        """Return all fact rows, typed. Invalid rows have a null year and a ``rejected`` struct."""
        rejected_expr = (
            f"if(reasons = '', NULL, struct({self._source_row}, reasons)) AS rejected"
        )
        df = self.rows.withColumn("_year", F.expr("if(reasons = '', _year, NULL)"))
        return self._typed(
            df.selectExpr("*", rejected_expr), self._fact_key, "rejected"
        )

    @property
    def _source_row(self) -> str:
        return ", ".join(map(quoted, self.source_columns))

    @property
    def _fact_key(self) -> str:
        natural_id = self.table.natural_id
        return (
            natural_id.value
            if natural_id
            else f"md5(to_json(struct({self._source_row})))"
        )

    def _typed(self, df: DataFrame, key_expr: str, *passthrough: str) -> DataFrame:
        lookup_columns = [*self.table.links, *_get_race_columns(self.table)]
        keys = {column.name: f"_{column.name}" for column in lookup_columns}
        return parse_source_rows(
            self.table, df, {self.table.key: key_expr, **keys}, passthrough
        )


def validate_rows(
    table: Table,
    source_df: DataFrame,
    dimensions: Mapping[Table, DataFrame],
    *,
    unique_ids: bool = True,
    store: Materializer = materialize,
) -> Checked:
    """Resolve foreign keys against ``dimensions`` and record each row's constraint violations.

    With ``unique_ids``, all rows that share a natural key are rejected, as there is no way to tell
    which is correct. Disable it for deliveries with several versions of a row. The duplicate ids
    are materialized first, so Spark knows they are small and joins them without a shuffle.
    """
    require_columns(table, source_df)
    df, violations = source_df, {}
    # Join small dimensions first, so they run in the scan's whole-stage codegen. The last join's
    # stage also casts the columns, is too large for codegen, and copies each row at every step.
    for link in reversed(table.links):
        dimension = link.dimension
        lookup_columns = [
            link,
            *(_get_race_columns(table) if dimension is DIM_RACE else []),
        ]
        lookup_df = dimensions[dimension].selectExpr(
            f"{dimension.natural_id.name} AS {link.source}",
            *(f"{column.name} AS _{column.name}" for column in lookup_columns),
        )
        df = df.join(lookup_df, link.source, "left")
    for link in table.links:
        if link.required:
            violations[link.dimension.name.removeprefix("dim_")] = (
                f"_{link.name} IS NULL"
            )
        if link.dimension is DIM_RACE:
            violations["date"] = "_race_key IS NOT NULL AND _date_key IS NULL"
    for field in table.fields:
        if field.required:
            violations[field.source] = f"{field.value} IS NULL"
    if (
        unique_ids
        and table.natural_id
        and not get_cleaner(table.dataset).first_line_per
    ):
        natural_id = table.natural_id.source
        duplicate_ids_df = aggregate(source_df, [natural_id], _rows="count(*)").filter(
            "_rows > 1"
        )
        df = df.join(store(duplicate_ids_df), natural_id, "left")
        violations["repeated_id"] = "_rows IS NOT NULL"
    reasons = ", ".join(
        f"if({expr}, '{name}', NULL)" for name, expr in violations.items()
    )
    annotated_df = df.selectExpr("*", f"concat_ws(',', {reasons}) AS reasons")
    return Checked(table, source_df.columns, annotated_df)


def get_failing_column(table: Table, reason: str) -> str:
    """Map a rejection reason to the source column that failed validation."""
    columns = {
        link.dimension.name.removeprefix("dim_"): link.source for link in table.links
    }
    if reason == "repeated_id":
        return table.natural_id.source
    return columns.get("race" if reason == "date" else reason, reason)


def _get_race_columns(table: Table) -> list[RaceField]:
    return [column for column in table.columns if isinstance(column, RaceField)]
