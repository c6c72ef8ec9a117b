"""Incrementally load a delivery, such as a new season, without changing existing rows or keys."""

from pyspark.sql import DataFrame

from gridhouse.model import SOURCED_TABLES, Table, group_by_dependency_level
from gridhouse.plans.rows import require_columns
from gridhouse.plans.star import Star
from gridhouse.runtime import files
from gridhouse.runtime.scratch import workspace
from gridhouse.runtime.session import tuned_for_loading
from gridhouse.runtime.threads import parallel_map
from gridhouse.sources.warehouse import Warehouse
from gridhouse.warehouse.load import DatasetReader
from gridhouse.warehouse.validation import validate_rows


def append_delivery(warehouse: Warehouse, reader: DatasetReader, name: str) -> None:
    """Append the new rows from a delivery of all eight datasets, dimensions before facts.

    Rows with existing ids are left unchanged, and new ids get the next surrogate keys in the order
    a full load would use. Invalid rows go to ``quarantine/<name>/<table>``. Rows that are already
    stored are skipped, so the job is idempotent and safe to rerun after an interruption.
    """
    inputs = {table: reader(table.dataset) for table in SOURCED_TABLES}
    for table, df in inputs.items():
        require_columns(table, df)

    def append_new_rows(table: Table) -> None:
        warehouse.recover(table)
        target_df = warehouse.read(table)
        df = inputs[table]
        last_key = 0
        if not table.is_fact:
            ids_df = target_df.selectExpr(
                f"{table.natural_id.name} AS {table.natural_id.source}"
            )
            df = df.join(ids_df, table.natural_id.source, "left_anti").select(
                df.columns
            )
            last_key = target_df.selectExpr(f"coalesce(max({table.key}), 0)").first()[0]
        with workspace(warehouse.spark) as store:
            validated = validate_rows(
                table, df, warehouse.read_all(table.linked), store=store
            )
            validated = validated.stored(store)
            warehouse.quarantine(files.join(name, table.name)).replace(
                validated.rejected()
            )
            new_df = validated.accepted(last_key)
            if table.is_fact:
                existing_keys_df = target_df.select(table.key).join(
                    new_df, table.key, "left_semi"
                )
                new_df = new_df.join(store(existing_keys_df), table.key, "left_anti")
            warehouse.append(table, new_df)

    with tuned_for_loading(warehouse.spark):
        for level in group_by_dependency_level(SOURCED_TABLES):
            parallel_map(warehouse.spark, append_new_rows, level)


def count_facts_per_car(warehouse: Warehouse) -> DataFrame:
    """Return each fact table's row count per race and driver, with natural and surrogate keys."""
    return Star.from_warehouse(warehouse).sql("""
        SELECT race_id, driver_id, race_key, driver_key, results, qualifying_rows, pit_stops
        FROM (SELECT race_key, driver_key, count_if(fact = 'result') AS results,
                     count_if(fact = 'qualifying') AS qualifying_rows,
                     count_if(fact = 'stop') AS pit_stops
              FROM (SELECT race_key, driver_key, 'result' AS fact FROM {fact_results}
                    UNION ALL SELECT race_key, driver_key, 'qualifying' FROM {fact_qualifying}
                    UNION ALL SELECT race_key, driver_key, 'stop' FROM {fact_pit_stops})
              GROUP BY race_key, driver_key)
        JOIN {dim_race} USING (race_key)
        JOIN {dim_driver} USING (driver_key)""")
