"""Clean the raw data and load the warehouse in one resumable job."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridhouse.cleaning.jobs import CleanFolder
from gridhouse.model import FACT_QUALIFYING, LOADED_DATASETS, TABLES, Table
from gridhouse.plans.star import Star
from gridhouse.runtime.threads import parallel_map
from gridhouse.sources.raw import RawArchive
from gridhouse.sources.warehouse import Warehouse
from gridhouse.warehouse.load import load_tables

log = logging.getLogger(__name__)


def refresh(
    archive: RawArchive,
    clean: CleanFolder,
    warehouse: Warehouse,
    *,
    stop_after: Table = TABLES[-1],
    rebuild: bool = False,
) -> dict[str, int]:
    """Refresh the clean tables, then the warehouse, from a raw archive.

    Each completed table is tagged with the archive's fingerprint. Tables with a matching
    fingerprint are skipped, so an interrupted run resumes with the missing tables, while a change
    to the raw files reloads everything. ``rebuild`` forces a full refresh. ``stop_after`` ends the
    run early, to spread a refresh over several maintenance windows; readers see the previous state
    until it completes. Returns the row count of each table.
    """
    spark = warehouse.spark
    version = uuid4().hex if rebuild else archive.fingerprint(LOADED_DATASETS)
    stale = [
        dataset
        for dataset in LOADED_DATASETS
        if clean.table(dataset).stamp() != version
    ]
    parallel_map(spark, lambda dataset: clean.write(archive, dataset, version), stale)

    tables = TABLES[: TABLES.index(stop_after) + 1]
    loaded = load_tables(
        warehouse, clean.offered, tables, origin=version, publish=tables == TABLES
    )
    counts = parallel_map(spark, lambda table: loaded.read(table).count(), tables)
    counts_by_table = {table.name: count for table, count in zip(tables, counts)}
    log.info("Rows in %s: %s", warehouse.location, counts_by_table)
    return counts_by_table


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return per-season counts and sums of the fact tables, to reconcile a load with its source."""
    return Star.from_warehouse(warehouse).sql("""
        SELECT year, coalesce(races, 0) AS races, coalesce(results, 0) AS results,
               coalesce(qualifying_rows, 0) AS qualifying_rows, coalesce(pit_stops, 0) AS pit_stops,
               CAST(points AS DECIMAL(18, 2)) AS total_points,
               CAST(pit_time AS DECIMAL(20, 4)) AS total_pit_time_s
        FROM (SELECT year, count(DISTINCT race_key) AS races, count(*) AS results,
                     sum(points) AS points
              FROM {fact_results} GROUP BY year)
        FULL JOIN (SELECT year, count(*) AS qualifying_rows
                   FROM {fact_qualifying} GROUP BY year) USING (year)
        FULL JOIN (SELECT year, count(*) AS pit_stops, sum(pit_duration_s) AS pit_time
                   FROM {fact_pit_stops} GROUP BY year) USING (year)""")


def refresh_warehouse(
    spark: SparkSession,
    raw_dir: str,
    clean_dir: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Simulate a restart: stop before the last fact table, resume and return the control totals."""
    archive = RawArchive(spark, raw_dir)
    clean_folder = CleanFolder.at(spark, clean_dir)
    warehouse = Warehouse.at(spark, location)
    refresh(archive, clean_folder, warehouse, stop_after=FACT_QUALIFYING)
    refresh(archive, clean_folder, warehouse)
    return compute_control_totals(warehouse)
