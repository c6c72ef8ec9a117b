"""Shared streaming helpers: the file source, query startup and a per-batch output log."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridhouse.runtime import files
from gridhouse.runtime.scratch import Materializer, workspace
from gridhouse.sources.raw import declared_schema
from gridhouse.sources.tables import StoredTable
from gridhouse.sources.warehouse import Warehouse


def read_deliveries(
    spark: SparkSession, folder: str, dataset: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, with the dataset's declared schema."""
    reader = spark.readStream.schema(declared_schema(dataset))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def get_stream_folder(warehouse: Warehouse, name: str) -> str:
    """Return the folder for a stream's checkpoint and output.

    The folder is scoped to the warehouse's current load, so after a full reload the stream
    starts over instead of resuming from state that refers to stale rows and keys.
    """
    return files.join(
        warehouse.location, "streams", f"{name}-{warehouse.current_load()}"
    )


def start(
    stream_df: DataFrame,
    folder: str,
    handler: Callable[[DataFrame, int, Materializer], None],
    *,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handler(df, batch_id, materialize)`` on each micro-batch, checkpointing in ``folder``.

    A batch may be replayed after a restart, so ``handler`` must be idempotent. DataFrames passed
    to ``materialize`` are retained until the batch ends. ``every`` is the trigger interval;
    without it, the query processes all available input and stops.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(spark) as materialize:
            handler(batch_df, batch_id, materialize)

    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", files.join(folder, "checkpoint"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


@dataclass(frozen=True)
class BatchLog:
    """Output rows partitioned by batch ID. Rewriting a batch overwrites its partition."""

    spark: SparkSession
    folder: str
    schema: str

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch's rows to its partition."""
        StoredTable(self.spark, files.join(self.folder, f"batch={batch_id}")).replace(
            rows
        )

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch`` partition column."""
        files.make_folder(self.spark, self.folder)
        return self.spark.read.schema(f"{self.schema}, batch bigint").parquet(
            self.folder
        )
