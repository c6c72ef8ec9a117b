"""Parquet tables that use a manifest to detect incomplete writes."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from secrets import randbelow
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridhouse.runtime import files
from gridhouse.runtime.scratch import create_scratch_folder

# Path suffix of a table that is written together with its rejected rows.
ACCEPTED_PARTITION = "accepted=true"

_MANIFEST_FILE = "_manifest.json"
_REVISION_FILE = "_revision.json"
_PENDING_FILE = "_pending.json"
_ATTEMPT_ID_SETTING = "mapreduce.job.application.attempt.id"


class TableNotReadyError(RuntimeError):
    """Raised when a table is missing, partially written or out of sync with related tables."""


@dataclass(frozen=True)
class StoredTable:
    """A Parquet folder with a manifest that stores the schema and is written last.

    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def stamp(self) -> str | None:
        """Return the stamp from the manifest, or None if the table was never fully written."""
        manifest = self._note(_MANIFEST_FILE)
        return manifest and manifest["stamp"]

    def restamp(self, stamp: str) -> None:
        """Update the stamp of a fully written table."""
        self._leave_note(_MANIFEST_FILE, {**self._manifest(), "stamp": stamp})

    def revision(self) -> str:
        """Return a token that changes before every append or partition overwrite."""
        return (self._note(_REVISION_FILE) or {}).get("token", "")

    def exists(self) -> bool:
        """Return whether the table has been fully written."""
        return self.stamp() is not None

    def read(self) -> DataFrame:
        """Read the table using the schema in its manifest."""
        manifest = self._manifest()
        if self._note(_PENDING_FILE):
            raise TableNotReadyError(
                f"An update of {self.path} has not finished; run it again."
            )
        schema = StructType.fromJson(manifest["schema"])
        rows = self.spark.read.schema(schema).parquet(self.path)
        return rows.select(schema.names) if manifest["partition_by"] else rows

    def replace(
        self, rows: DataFrame, *, partition_by: str | None = None, stamp: str = ""
    ) -> None:
        """Overwrite the table with ``rows``. ``stamp`` identifies the source run or input."""
        self._overwrite(_repartition_for_write(rows, partition_by), partition_by, stamp)

    def replace_and_set_aside(self, rows: DataFrame, *, partition_by: str) -> None:
        """Overwrite the table with accepted rows and quarantine non-null ``rejected`` structs.

        Rows are computed and written once, partitioned by validation result, so the table path
        must end in ``ACCEPTED_PARTITION``. Only rejected rows are reread, to populate ``rejects``.
        """
        base_path = self.path.removesuffix(ACCEPTED_PARTITION)
        flagged_df = rows.selectExpr("*", "rejected IS NULL AS accepted")
        writer = _repartition_for_write(flagged_df, partition_by).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            base_path, mode="overwrite", partitionBy=["accepted", partition_by]
        )
        written_df = self.spark.read.schema(flagged_df.schema).parquet(base_path)
        self.rejects().replace(written_df.filter("NOT accepted").select("rejected.*"))
        self._complete(rows.drop("rejected"), partition_by, "")

    def rejects(self) -> "StoredTable":
        """Return the sibling quarantine table that holds this table's rejected rows."""
        return StoredTable(
            self.spark, self.path.removesuffix(ACCEPTED_PARTITION) + "quarantine"
        )

    def copy_from(self, source: "StoredTable") -> None:
        """Overwrite this table with a copy of ``source``, without a shuffle."""
        self._overwrite(
            source.read(), source._manifest()["partition_by"], source.stamp()
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, which must have the same columns as the table."""
        # Use a random attempt ID so the commit ignores task output left by a killed job.
        attempt_id = 1 + randbelow(2**31 - 1)
        partition_col = self._manifest()["partition_by"]
        self._leave_note(_REVISION_FILE, {"token": uuid4().hex})
        writer = _repartition_for_write(rows, partition_col).write.option(
            _ATTEMPT_ID_SETTING, attempt_id
        )
        writer.parquet(self.path, mode="append", partitionBy=partition_col)

    def replace_partitions(self, rows: DataFrame, partitions: Sequence[int]) -> None:
        """Overwrite the given partitions with ``rows``, leaving the others untouched.

        The rows may derive from the table itself. They are staged and marked as pending before
        any partition changes, so ``recover`` can complete an interrupted update.
        """
        staging = files.ManagedFolder(self.spark, self.path, "_staged")
        staged_path = files.join(staging.name, "rows")
        StoredTable(self.spark, files.join(self.path, staged_path)).replace(rows)
        self._leave_note(_REVISION_FILE, {"token": uuid4().hex})
        self._leave_note(
            _PENDING_FILE, {"staged": staged_path, "partitions": list(partitions)}
        )
        self.recover()
        staging.remove()

    def recover(self) -> bool:
        """Complete any pending ``replace_partitions`` and return whether there was one."""
        pending = self._note(_PENDING_FILE)
        if not pending:
            return False
        partition_col = self._manifest()["partition_by"]
        staged_df = StoredTable(
            self.spark, files.join(self.path, pending["staged"])
        ).read()
        writer = _repartition_for_write(staged_df, partition_col).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=partition_col)
        written_partitions = {
            row[0] for row in staged_df.select(partition_col).distinct().collect()
        }
        for empty_partition in set(pending["partitions"]) - written_partitions:
            partition_path = files.join(self.path, f"{partition_col}={empty_partition}")
            staged_df.drop(partition_col).limit(0).write.mode("overwrite").parquet(
                partition_path
            )
        self._leave_note(_PENDING_FILE, None)
        return True

    def _overwrite(self, rows: DataFrame, partition_by: str | None, stamp: str) -> None:
        writer = rows.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.path, mode="overwrite", partitionBy=partition_by)
        self._complete(rows, partition_by, stamp)

    def _complete(self, rows: DataFrame, partition_by: str | None, stamp: str) -> None:
        manifest = {
            "stamp": stamp,
            "partition_by": partition_by,
            "schema": rows.schema.jsonValue(),
        }
        self._leave_note(_MANIFEST_FILE, manifest)

    def _manifest(self) -> dict:
        manifest = self._note(_MANIFEST_FILE)
        if not manifest:
            raise TableNotReadyError(
                f"There is no completely written table at {self.path}."
            )
        return manifest

    def _note(self, filename: str) -> dict | None:
        try:
            return json.loads(
                files.read_text(self.spark, files.join(self.path, filename)) or "null"
            )
        except json.JSONDecodeError:
            return None

    def _leave_note(self, filename: str, metadata: dict | None) -> None:
        files.write_text(
            self.spark, files.join(self.path, filename), json.dumps(metadata)
        )


def publish(
    rows: DataFrame, folder: str | None, name: str, *, partition_by: str | None = None
) -> DataFrame:
    """Write rows to table ``name`` in ``folder`` (scratch space if None) and read them back."""
    spark = rows.sparkSession
    table = StoredTable(
        spark, files.join(folder or create_scratch_folder(spark, "output"), name)
    )
    table.replace(rows, partition_by=partition_by)
    return table.read()


def _repartition_for_write(rows: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance so small partitions produce one file each and large ones split across tasks."""
    return rows.hint("rebalance", partition_by) if partition_by else rows
