"""Streaming ingestion of race results into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridhouse.model import FACT_RESULTS
from gridhouse.plans.star import Star
from gridhouse.runtime import files
from gridhouse.runtime.scratch import Materializer
from gridhouse.runtime.session import tuned_for_loading
from gridhouse.sources.raw import declared_schema
from gridhouse.sources.tables import StoredTable
from gridhouse.sources.warehouse import Warehouse
from gridhouse.streaming.batches import BatchLog, start, get_stream_folder
from gridhouse.streaming.buckets import DEFAULT_BUCKETS, BucketedTable
from gridhouse.warehouse.incremental import stored_versions
from gridhouse.warehouse.validation import validate_rows

_STREAM_NAME = "results"


def start_results_load(
    results: DataFrame,
    warehouse: Warehouse,
    *,
    every: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Validate a stream of raw results, append the valid ones and quarantine the others.

    Results whose ID is already in the fact table are skipped. This keeps IDs unique and makes
    batch replays idempotent, even after a partial append. Rows are never dropped for being late.
    The fact table must already be loaded, but may be empty.

    Instead of scanning the fact table, a batch reads only the affected ``buckets`` of an ID index.
    The index is rebuilt if it is out of sync with the fact table, e.g. after a crash or a merge.
    """
    dimensions = warehouse.read_all(FACT_RESULTS.linked)
    fact_table = warehouse.stored(FACT_RESULTS)
    folder = get_stream_folder(warehouse, _STREAM_NAME)
    id_index = BucketedTable(
        StoredTable(fact_table.spark, files.join(folder, "ids")),
        ("result_id",),
        buckets,
    )

    def append_batch(
        batch_df: DataFrame, batch_id: int, materialize: Materializer
    ) -> None:
        if id_index.table.stamp() != fact_table.revision():
            id_index.fill(fact_table.read().select("result_id"), fact_table.revision())
        validation = validate_rows(
            FACT_RESULTS, batch_df, dimensions, store=materialize
        ).stored(materialize)
        rejected_results(warehouse).write(batch_id, validation.rejected())
        valid_df = validation.accepted()
        if affected_buckets := id_index.touched_by(valid_df):
            existing_df = materialize(
                stored_versions(id_index.read(affected_buckets), valid_df)
            )
            warehouse.append(
                FACT_RESULTS, valid_df.join(existing_df, "result_id", "left_anti")
            )
            id_index.upsert(valid_df.select("result_id"), affected_buckets)
            id_index.table.restamp(fact_table.revision())

    with tuned_for_loading(results.sparkSession):
        return start(results, folder, append_batch, every=every)


def rejected_results(warehouse: Warehouse) -> BatchLog:
    """Return the quarantine log for the results stream."""
    folder = files.join(get_stream_folder(warehouse, _STREAM_NAME), "quarantine")
    return BatchLog(
        warehouse.spark, folder, f"{declared_schema('results')}, reasons string"
    )


def race_totals(warehouse: Warehouse) -> DataFrame:
    """Aggregate the stored results per race to monitor ingestion progress."""
    return Star.from_warehouse(warehouse).sql("""
        SELECT race_id, year, results, classified, podiums, total_points
        FROM (SELECT race_key, count(*) AS results, count(finish_position) AS classified,
                     count_if(is_podium) AS podiums,
                     CAST(sum(points) AS DECIMAL(18, 2)) AS total_points
              FROM {fact_results} GROUP BY race_key)
        JOIN {dim_race} USING (race_key)""")
