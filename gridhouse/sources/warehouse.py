"""Warehouse storage: a folder with the nine star schema tables and their quarantined rows."""

import json
from collections.abc import Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridhouse.model import TABLES, Table
from gridhouse.runtime import files
from gridhouse.runtime.scratch import create_scratch_folder
from gridhouse.runtime.threads import parallel_map
from gridhouse.sources.schemas import (
    register_external_table,
    list_attached_schemas,
    refresh_table,
)
from gridhouse.sources.tables import ACCEPTED_PARTITION, StoredTable, TableNotReadyError

_LOADS_DIR = "loads"
_PUBLISHED_DIR = "published"


class KeysChangedError(ValueError):
    """Raised when a partial load would change surrogate keys that other tables reference."""


@dataclass(frozen=True)
class Warehouse:
    """The warehouse tables stored under one location.

    Each load writes to its own folder and, once complete, publishes a manifest that maps each
    table to its load. Readers see the previous state until then, or if the load fails. When
    ``staged`` is set, this is a view of the in-progress load, whose completed tables take
    precedence over the published ones. Concurrent writers are not supported.
    """

    spark: SparkSession
    location: str
    staged: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, location: str | None) -> "Warehouse":
        """Return the warehouse at ``location``, or a new one in scratch space."""
        return cls(spark, location or create_scratch_folder(spark, "warehouse"))

    def begin_load(self, origin: str = "") -> "Warehouse":
        """Return a staged view of a new load, or resume the latest if unpublished from ``origin``."""
        loads = self._listed(_LOADS_DIR)
        if (
            origin
            and loads
            and _parse_origin(loads[-1]) == origin
            and loads[-1] != self.current_load()
        ):
            return replace(self, staged=loads[-1])
        load = f"{int(loads[-1].partition('_')[0]) + 1 if loads else 1:06}_{origin or uuid4().hex}"
        files.make_folder(self.spark, files.join(self.location, _LOADS_DIR, load))
        return replace(self, staged=load)

    def publish(self) -> None:
        """Commit the staged load, carrying over published tables that it did not rewrite."""
        load_by_table = {
            table: load for table in TABLES if (load := self._holder(table))
        }
        staged_tables = [
            table for table, load in load_by_table.items() if load == self.staged
        ]
        for table in load_by_table.keys() - staged_tables:
            for dimension in set(table.linked).intersection(staged_tables):
                self._require_same_keys(table, dimension)
        manifest = json.dumps(
            {table.name: load for table, load in load_by_table.items()}
        )
        files.write_text(
            self.spark, files.join(self.location, _PUBLISHED_DIR, self.staged), manifest
        )
        for schema in list_attached_schemas(self.spark, self.location):
            self.attach(schema, staged_tables)

    def current_load(self) -> str | None:
        """Return the name of the latest published load, or None if there is none."""
        return self._published()[0]

    def superseded_loads(self) -> list[str]:
        """Return the folders of earlier loads that hold no current table and may be deleted."""
        current_load, load_by_table = self._published()
        older_loads = [
            load for load in self._listed(_LOADS_DIR) if load < (current_load or "")
        ]
        return [
            files.join(self.location, _LOADS_DIR, n)
            for n in older_loads
            if n not in load_by_table.values()
        ]

    def stored(self, table: Table) -> StoredTable:
        """Return the ``StoredTable`` that backs a loaded table."""
        if not (load := self._holder(table)):
            raise TableNotReadyError(
                f"No load of {self.location} has stored {table.name}."
            )
        return self._in_load(load, table)

    def quarantine(self, name: str) -> StoredTable:
        """Return the quarantine table for the named delivery or audit."""
        return StoredTable(self.spark, files.join(self.location, "quarantine", name))

    def rejected(self, table: Table) -> DataFrame:
        """Return the rows quarantined while loading a table, with their rejection reasons."""
        return self.stored(table).rejects().read()

    def missing(
        self, tables: Iterable[Table], origin: str | None = None
    ) -> list[Table]:
        """Return the tables that are not loaded or, if ``origin`` is given, not loaded from it."""
        load_by_table = {table: self._holder(table) for table in tables}
        return [
            t
            for t, load in load_by_table.items()
            if not load or origin not in (None, _parse_origin(load))
        ]

    def require_loaded(self, tables: Iterable[Table]) -> None:
        """Raise ``TableNotReadyError`` if any of the tables is not loaded."""
        if missing := ", ".join(table.name for table in self.missing(tables)):
            raise TableNotReadyError(
                f"No load of {self.location} has stored {missing}."
            )

    def read(self, table: Table) -> DataFrame:
        """Read a loaded table."""
        return self.stored(table).read()

    def read_all(self, tables: Iterable[Table]) -> dict[Table, DataFrame]:
        """Read several tables in parallel."""
        tables = list(tables)
        return dict(zip(tables, parallel_map(self.spark, self.read, tables)))

    def target(self, table: Table) -> StoredTable:
        """Return the write target for a table in the staged load."""
        if not self.staged:
            raise ValueError("Tables are written within a load; call begin_load first.")
        return self._in_load(self.staged, table)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table."""
        self.stored(table).append(df.select(*table.types))
        self._show_changes(table)

    def replace_seasons(
        self, table: Table, df: DataFrame, seasons: Sequence[int]
    ) -> None:
        """Overwrite the given season partitions of a fact table with ``df``."""
        self.stored(table).replace_partitions(df, seasons)
        self._show_changes(table)

    def recover(self, table: Table) -> None:
        """Complete an interrupted ``replace_seasons``."""
        if self.stored(table).recover():
            self._show_changes(table)

    def load_copy(self, source: "Warehouse", origin: str = "") -> None:
        """Copy all tables from ``source``, resuming an interrupted copy with the same origin."""
        source.require_loaded(TABLES)
        load = self.begin_load(origin)
        pending_tables = [table for table in TABLES if not load.target(table).exists()]
        parallel_map(
            self.spark,
            lambda t: load.target(t).copy_from(source.stored(t)),
            pending_tables,
        )
        load.publish()

    def load_empty(self, tables: Sequence[Table]) -> None:
        """Write and publish empty versions of the given tables."""
        load = self.begin_load()

        def write_empty_table(table: Table) -> None:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in table.types.items()
            )
            empty_df = self.spark.range(0).selectExpr(*null_exprs).limit(0)
            load.target(table).replace(empty_df, partition_by=table.partition_column)

        parallel_map(self.spark, write_empty_table, tables)
        load.publish()

    def attach(self, schema: str, tables: Sequence[Table]) -> None:
        """Register tables in a catalog schema at their current storage locations."""
        parallel_map(
            self.spark,
            lambda t: register_external_table(self.stored(t), schema, t),
            tables,
        )

    def _show_changes(self, table: Table) -> None:
        for schema in list_attached_schemas(self.spark, self.location):
            refresh_table(self.spark, schema, table)

    def _require_same_keys(self, table: Table, dimension: Table) -> None:
        published_df = replace(self, staged=None).read(dimension)
        join_keys = [dimension.key, dimension.natural_id.name]
        changed_df = published_df.join(self.read(dimension), join_keys, "left_anti")
        if not self.read(table).join(changed_df, dimension.key, "left_semi").isEmpty():
            raise KeysChangedError(
                f"The keys of {dimension.name} changed; load {table.name} with it."
            )

    def _holder(self, table: Table) -> str | None:
        if self.staged and self.target(table).exists():
            return self.staged
        return self._published()[1].get(table.name)

    def _published(self) -> tuple[str | None, dict[str, str]]:
        """Return the name and manifest of the latest load with a fully written manifest."""
        for load in reversed(self._listed(_PUBLISHED_DIR)):
            with suppress(json.JSONDecodeError):
                path = files.join(self.location, _PUBLISHED_DIR, load)
                return load, json.loads(files.read_text(self.spark, path))
        return None, {}

    def _in_load(self, load: str, table: Table) -> StoredTable:
        path = files.join(
            self.location, _LOADS_DIR, load, table.name, ACCEPTED_PARTITION
        )
        return StoredTable(self.spark, path)

    def _listed(self, subfolder: str) -> list[str]:
        folder = files.join(self.location, subfolder)
        return (
            files.list_names(self.spark, folder)
            if files.exists(self.spark, folder)
            else []
        )


def _parse_origin(load: str) -> str:
    return load.partition("_")[2]
