"""Streaming pit stop totals per race and driver, handling late and duplicate records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridhouse.cleaning.rules import get_cleaner
from gridhouse.model import DIM_DRIVER, DIM_RACE, FACT_PIT_STOPS
from gridhouse.operators.frames import aggregate, create_small_dataframe
from gridhouse.plans.relations import MEAN_PIT_DURATION
from gridhouse.plans.rows import parse_source_rows
from gridhouse.runtime import files
from gridhouse.runtime.scratch import Materializer
from gridhouse.runtime.session import temporary_settings
from gridhouse.sources.tables import StoredTable
from gridhouse.sources.warehouse import Warehouse
from gridhouse.streaming.batches import start, get_stream_folder
from gridhouse.streaming.buckets import DEFAULT_BUCKETS, BucketedTable

_STREAM_NAME = "pit_totals"
_CAR_KEY = ("race_id", "driver_id")
_TOTALS_SCHEMA = """race_id bigint, driver_id bigint, total_stops bigint, avg_duration_s double,
    total_pit_time_s decimal(18,4), min_stop_s decimal(8,4), max_stop_s decimal(8,4),
    last_lap int"""

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_pit_totals(
    stops: DataFrame,
    warehouse: Warehouse,
    *,
    every: str | None = None,
    state_partitions: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Maintain pit stop totals per race and driver, for dated races and known drivers only.

    Rows are cleaned, then deduplicated across batches. Stops can arrive arbitrarily late, so there
    is no watermark and state is kept on disk instead. ``state_partitions`` is fixed on the first
    run and defaults to the session's shuffle partition count. Totals are stored as one row per
    race and driver, hashed into ``buckets`` by race; a batch rewrites only the affected buckets.
    """
    spark = stops.sparkSession
    totals_table = BucketedTable(_get_totals_table(warehouse), _CAR_KEY, buckets)
    if not totals_table.table.exists():
        totals_table.fill(create_small_dataframe(spark, [], _TOTALS_SCHEMA))
    races_df = warehouse.read(DIM_RACE).filter("date_key IS NOT NULL")
    drivers_df = warehouse.read(DIM_DRIVER)
    natural_keys = {link.name: link.source for link in FACT_PIT_STOPS.links}
    deduplicated_df = get_cleaner(FACT_PIT_STOPS.dataset).kept_rows(stops)
    totals_df = aggregate(
        parse_source_rows(FACT_PIT_STOPS, deduplicated_df, natural_keys).filter(
            FACT_PIT_STOPS.is_complete
        ),
        ["race_key AS race_id", "driver_key AS driver_id"],
        total_stops="count(*)",
        avg_duration_s=MEAN_PIT_DURATION,
        total_pit_time_s="sum(pit_duration_s)",
        min_stop_s="min(pit_duration_s)",
        max_stop_s="max(pit_duration_s)",
        last_lap="max(lap_number)",
    )

    def upsert_totals(
        batch_df: DataFrame, batch_id: int, materialize: Materializer
    ) -> None:
        # Materialize first, because joins inside a stateful query cannot split skewed keys.
        dated_df = materialize(batch_df).join(races_df, "race_id", "left_semi")
        totals_table.upsert(
            dated_df.join(drivers_df, "driver_id", "left_semi"),
            totals_table.touched_by(dated_df),
        )

    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in _ROCKSDB_STATE_SETTINGS.items()
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with temporary_settings(spark, settings):
        folder = get_stream_folder(warehouse, _STREAM_NAME)
        return start(
            totals_df, folder, upsert_totals, every=every, output_mode="update"
        )


def current_pit_totals(warehouse: Warehouse) -> DataFrame:
    """Return the latest pit stop totals per race and driver."""
    totals_df = _get_totals_table(warehouse).read()
    return totals_df.select(totals_df.columns[:-1])


def _get_totals_table(warehouse: Warehouse) -> StoredTable:
    return StoredTable(
        warehouse.spark,
        files.join(get_stream_folder(warehouse, _STREAM_NAME), "totals"),
    )
