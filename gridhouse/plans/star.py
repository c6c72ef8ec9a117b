"""The star schema as lazy DataFrames, backed by either the warehouse or raw files."""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from gridhouse.cleaning.rules import get_cleaner
from gridhouse.model import DIM_DATE, FACT_QUALIFYING, TABLES, Table
from gridhouse.operators.selection import deduplicate
from gridhouse.plans.relations import render_sql
from gridhouse.plans.rows import build_date_dimension, parse_source_rows
from gridhouse.runtime.threads import parallel_map
from gridhouse.sources.raw import RawArchive
from gridhouse.sources.warehouse import Warehouse

_TABLES_BY_NAME = {table.name: table for table in TABLES}


class Star:
    """Query interface to the star schema. Each table is opened once, on first use."""

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[Table], DataFrame],
        loaded: bool,
    ):
        self.spark = spark
        self._open_table = open_table
        self._loaded = loaded
        self._opened: dict[Table, DataFrame] = {}
        self._opening = Lock()

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> "Star":
        """Return a star schema backed by the loaded warehouse tables."""
        return cls(warehouse.spark, warehouse.read, loaded=True)

    @classmethod
    def from_raw(cls, archive: RawArchive) -> "Star":
        """Return a star schema that cleans and parses raw datasets on read and writes nothing.

        Natural keys replace surrogate keys and are assumed to be unique, which a load would
        validate. Fact tables still contain rows with orphaned foreign keys; the relations in
        ``gridhouse.plans.relations`` filter those out.
        """
        return cls(
            archive.spark,
            lambda table: _build_table_from_raw(archive, table),
            loaded=False,
        )

    def tables(self, tables: Sequence[Table]) -> dict[Table, DataFrame]:
        """Return a DataFrame for each of the given tables."""
        with self._opening:
            unopened = [
                table for table in dict.fromkeys(tables) if table not in self._opened
            ]
            self._opened.update(
                zip(unopened, parallel_map(self.spark, self._open_table, unopened))
            )
        return {table: self._opened[table] for table in tables}

    def sql(self, query: str) -> DataFrame:
        """Return the DataFrame for a query with ``{name}`` table and relation placeholders."""
        referenced_tables = []

        def register_table(name: str) -> str:
            referenced_tables.append(_TABLES_BY_NAME[name])
            return f"{{{name}}}"

        rendered_sql = render_sql(query, register_table, loaded=self._loaded)
        dfs = {table.name: df for table, df in self.tables(referenced_tables).items()}
        return self.spark.sql(rendered_sql, **dfs)

    def entries(self) -> DataFrame:
        """Return each valid result with its race, driver, constructor and status."""
        return self.sql("SELECT * FROM {entries}")


Source = str | Star


def open_star(spark: SparkSession, source: Source) -> Star:
    """Open a warehouse or raw directory as a ``Star``; return an existing ``Star`` unchanged."""
    if isinstance(source, Star):
        return source
    warehouse = Warehouse(spark, source)
    if warehouse.current_load() is not None:
        return Star.from_warehouse(warehouse)
    return Star.from_raw(RawArchive(spark, source))


def _build_table_from_raw(archive: RawArchive, table: Table) -> DataFrame:
    if table is DIM_DATE:
        return build_date_dimension(archive.spark)
    raw_df = archive.read(table.dataset)
    num_partitions = archive.grouping_tasks(table.dataset)
    key_exprs = {lookup.name: lookup.source for lookup in table.links}
    if table.natural_id:
        key_exprs[table.key] = table.natural_id.source
    if table is FACT_QUALIFYING:
        # Rows sharing an id are exact duplicates. Deduplicating by id allows column pruning.
        df = deduplicate(
            parse_source_rows(table, raw_df, key_exprs),
            [table.natural_id.name],
            num_partitions,
        )
    else:
        df = parse_source_rows(
            table,
            get_cleaner(table.dataset).kept_rows(raw_df, num_partitions),
            key_exprs,
        )
    return df.filter(table.is_complete)
