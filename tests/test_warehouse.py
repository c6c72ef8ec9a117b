"""Tests for loading, refreshing, cataloguing, backing up and exporting the warehouse."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from gridhouse import model
from gridhouse.cleaning.jobs import CleanFolder, clean_raw_folder, export_clean_csv
from gridhouse.model import FACT_PIT_STOPS, FACT_RESULTS, TABLES
from gridhouse.plans.rows import MissingColumnsError
from gridhouse.runtime.threads import parallel_map
from gridhouse.sources.jdbc import SETTINGS_PREFIX, Database
from gridhouse.sources.raw import RawArchive
from gridhouse.sources.tables import StoredTable
from gridhouse.sources.warehouse import Warehouse
from gridhouse.warehouse.load import (
    RejectedRowsError,
    load_from_raw,
    load_tables,
    make_raw_reader,
)
from gridhouse.warehouse.refresh import refresh
from gridhouse.warehouse.seasons import append_delivery, count_facts_per_car
from tests import archives
from tests.archives import result, update
from tests.comparing import assert_same_rows
from tests.stopping import Stopped, stopping


def assert_same_content(actual: Warehouse, expected: Warehouse) -> None:
    def assert_table_equal(table) -> None:
        assert_same_rows(actual.read(table).collect(), expected.read(table).collect())

    parallel_map(actual.spark, assert_table_equal, TABLES)


def list_data_files(warehouse: Warehouse, table) -> set[Path]:
    return set(Path(warehouse.stored(table).path).rglob("*.parquet"))


def drop_columns(raw_dir: str, dataset: str, *columns: str) -> None:
    path = f"{raw_dir}/raw_{dataset}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(list(columns)), path)


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_tables_have_declared_schema_unique_keys_and_valid_foreign_keys(
    odd_warehouse, table
):
    table_df = odd_warehouse.read(table)
    assert table_df.dtypes == list(table.types.items())
    rows = table_df.collect()
    assert len({row[table.key] for row in rows}) == len(rows) > 0
    for dimension in table.dimensions:
        dim_keys = {
            key
            for (key,) in odd_warehouse.read(dimension).select(dimension.key).collect()
        }
        assert {row[dimension.key] for row in rows} - {None} <= dim_keys


def test_date_dimension_has_expected_attributes_for_every_day(odd_warehouse):
    start_ordinal = date(1950, 1, 1).toordinal()
    days = map(date.fromordinal, range(start_ordinal, date(2025, 1, 1).toordinal()))
    expected = [
        (
            key,
            d,
            d.day,
            d.month,
            f"{d:%B}",
            (d.month + 2) // 3,
            d.year,
            d.year // 10 * 10,
        )
        + (d.weekday() >= 5,)
        for key, d in enumerate(days, 1)
    ]
    assert_same_rows(odd_warehouse.read(model.DIM_DATE).collect(), expected)


def test_invalid_rows_are_quarantined_with_all_reasons_and_source_columns(
    spark, tmp_path
):
    results = [
        result(1),
        result(2),
        result(2),
        result(None),
        result(3, raceid=9, statusid=None),
    ]
    raw_dir = archives.write(tmp_path, archives.make_minimal_archive(results=results))
    drop_columns(raw_dir, "results", "grid", "fastestlaptime")
    drop_columns(raw_dir, "races", "sprint_date")
    warehouse = load_from_raw(spark, raw_dir, tables=[FACT_RESULTS])
    loaded_df = warehouse.read(FACT_RESULTS).select(
        "result_id", "grid_position", "is_winner"
    )
    assert_same_rows(loaded_df.collect(), [(1, None, True)])
    quarantine_df = warehouse.rejected(FACT_RESULTS)
    assert_same_rows(
        quarantine_df.select("resultid", "points", "reasons").collect(),
        [(2, "10", "repeated_id")] * 2
        + [(None, "10", "resultid"), (3, "10", "race,status")],
    )


def test_loading_fact_tables_individually_matches_full_load(
    spark, odd_dir, odd_warehouse, tmp_path
):
    for fact in model.FACTS:
        warehouse = load_from_raw(spark, odd_dir, str(tmp_path), [fact])
    assert_same_content(warehouse, odd_warehouse)


def test_only_latest_load_is_resumable_until_published(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    loads = [
        warehouse.begin_load(origin) for origin in ("march", "march", "", "", "march")
    ]
    assert loads[0] == loads[1] and len({load.staged for load in loads}) == 4
    loads[-1].publish()
    assert len(warehouse.superseded_loads()) == 3
    assert warehouse.begin_load("march") != loads[-1]


def test_missing_source_column_fails_before_any_write(spark, tmp_path):
    raw_dir = archives.write(tmp_path / "raw", archives.make_minimal_archive())
    drop_columns(raw_dir, "circuits", "lat")
    with pytest.raises(MissingColumnsError, match="lat"):
        load_from_raw(spark, raw_dir, str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()


def test_strict_load_accepts_valid_data_and_leaves_tables_unchanged_on_invalid_row(
    spark, tmp_path
):
    def make_reader(name: str, *results: dict):
        raw_dir = archives.write(
            tmp_path / name, archives.make_minimal_archive(results=list(results))
        )
        return make_raw_reader(RawArchive(spark, raw_dir))

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    load_tables(warehouse, make_reader("good", result(1)), strict=True)
    with pytest.raises(RejectedRowsError, match="1 in fact_results for driverid"):
        load_tables(
            warehouse, make_reader("bad", result(2), result(3, driverid=9)), strict=True
        )
    assert [row.result_id for row in warehouse.read(FACT_RESULTS).collect()] == [1]


@pytest.mark.parametrize("failing", ["pit_stops_clean", "dim_race", "fact_pit_stops"])
def test_resumed_refresh_matches_uninterrupted_load(
    spark, odd_dir, odd_warehouse, tmp_path, failing
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    job_args = (
        RawArchive(spark, odd_dir),
        CleanFolder(spark, str(tmp_path / "clean")),
        warehouse,
    )
    with stopping(
        StoredTable, "_leave_note", lambda table, *_: f"/{failing}" in table.path
    ):
        with pytest.raises(Stopped):
            refresh(*job_args)
    assert list(tmp_path.glob(f"**/{failing}/**/*.parquet"))
    assert warehouse.missing(TABLES) == list(TABLES)
    load = warehouse.begin_load(job_args[0].fingerprint(model.LOADED_DATASETS))
    completed_files = {
        t: list_data_files(load, t) for t in TABLES if not load.missing([t])
    }
    assert (
        bool(completed_files) != failing.endswith("_clean")
        and FACT_PIT_STOPS not in completed_files
    )

    row_counts = refresh(*job_args)
    assert row_counts["fact_results"] == odd_warehouse.read(FACT_RESULTS).count()
    assert completed_files == {
        table: list_data_files(warehouse, table) for table in completed_files
    }
    assert_same_content(warehouse, odd_warehouse)


def test_new_season_continues_surrogate_keys_and_retry_adds_no_duplicates(
    spark, tmp_path
):
    history = archives.make_minimal_archive(results=[result(1)])
    warehouse = load_from_raw(spark, archives.write(tmp_path / "history", history))
    car_key = dict(raceid=0, driverid=9)
    delivery = archives.make_minimal_archive(
        drivers=[
            dict(line_no=0, driverid=9, driverref="new"),
            dict(line_no=1, driverid=1),
        ],
        races=[dict(raceid=0, year=2024, round=1, name="New GP", date="2024-03-01")],
        results=[result(1), result(2, **car_key), result(3, driverid=77)],
        pit_stops=[dict(car_key, stop=1, lap=5), dict(car_key, stop=2, lap=9)],
    )
    reader = make_raw_reader(
        RawArchive(spark, archives.write(tmp_path / "delivery", delivery))
    )
    with stopping(StoredTable, "append", lambda table, _: "fact_results" in table.path):
        with pytest.raises(Stopped):
            append_delivery(warehouse, reader, "spring")
    append_delivery(warehouse, reader, "spring")
    expected = [(1, 1, 1, 1, 1, 0, 0), (0, 9, 4, 4, 1, 0, 2)]
    assert_same_rows(count_facts_per_car(warehouse).collect(), expected)
    assert (
        warehouse.quarantine("spring/fact_results").read().first().reasons == "driver"
    )


def test_database_is_built_from_settings_and_repr_hides_password(spark, settings):
    assert Database.from_settings(spark) is None
    # The URL and password are dummy values; no connection is opened.
    config = {
        "url": "jdbc:postgresql://db.example/races",
        "schema": "star",
        "password": "made-up",
    }
    settings({SETTINGS_PREFIX + name: value for name, value in config.items()})
    database = Database.from_settings(spark)
    assert database.qualified("dim_race") == '"star"."dim_race"'
    assert database.credentials == {"password": "made-up"} and "made-up" not in repr(
        database
    )
    assert database.column_type("string") == "TEXT"


def test_fact_load_uses_shuffled_hash_join_without_changing_session_config(
    spark, odd_dir, settings
):
    hash_join_conf = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    user_conf = "spark.sql.codegen.hugeMethodLimit"
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1", user_conf: "7000"})
    original_write = StoredTable.replace_and_set_aside
    observed = []

    def write_spy(table, df, **options) -> None:
        df.collect()
        plan = (
            df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        )
        observed.append(
            (
                "ShuffledHashJoin" in plan,
                "SortMergeJoin" in plan,
                spark.conf.get(user_conf),
            )
        )
        original_write(table, df, **options)

    with patch.object(StoredTable, "replace_and_set_aside", write_spy):
        load_from_raw(spark, odd_dir, tables=[FACT_PIT_STOPS])
    assert observed == [(True, False, "7000")]
    assert (spark.conf.get(hash_join_conf, None), spark.conf.get(user_conf)) == (
        None,
        "7000",
    )
