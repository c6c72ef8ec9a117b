"""Tests that streaming jobs match batch output across micro-batches, failures and restarts."""

from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from gridhouse.model import DIMENSIONS, FACT_RESULTS
from gridhouse.plans.extracts import pit_aggregates
from gridhouse.sources.raw import UPDATES_DATASET
from gridhouse.sources.tables import StoredTable, TableNotReadyError
from gridhouse.streaming.batches import read_deliveries
from gridhouse.streaming.buckets import BucketedTable
from gridhouse.streaming.corrections import current_season_totals, start_season_totals
from gridhouse.streaming.pit_stops import current_pit_totals, start_pit_totals
from gridhouse.streaming.results import rejected_results, start_results_load
from gridhouse.warehouse.load import load_from_raw
from tests import archives
from tests.comparing import assert_same_rows, expected_rows
from tests.stopping import stopping


def true_on_second_call():
    """Return a predicate that is true only on its second call."""
    calls = count(1)
    return lambda *_: next(calls) == 2


@pytest.fixture
def run_with_a_stop(spark, tmp_path):
    """Return a helper that runs a streaming job through an injected failure and a restart.

    The failing run receives two thirds of the dataset; the rest arrives before the restart.
    """

    def run(start_query, dataset: str, warehouse, failure) -> None:
        rows = archives.make_edge_case_archive()[dataset]
        input_dir = tmp_path / "inbox"

        def write_and_process(*parts: int) -> None:
            for part in parts:
                archives.write_file(
                    input_dir / f"{part}.parquet", dataset, rows[part::3]
                )
            start_query(
                read_deliveries(spark, str(input_dir), dataset, 1), warehouse
            ).awaitTermination()

        with failure, pytest.raises(StreamingQueryException, match="Stopped"):
            write_and_process(2, 1)
        write_and_process(0)

    return run


def test_results_load_is_idempotent_on_batch_replay(
    run_with_a_stop, copy_warehouse, odd_warehouse
):
    warehouse = copy_warehouse()
    warehouse.load_empty([FACT_RESULTS])
    failure = stopping(StoredTable, "append", lambda *_: True, afterwards=True)
    run_with_a_stop(start_results_load, "results", warehouse, failure)
    assert_same_rows(
        *(w.read(FACT_RESULTS).collect() for w in (warehouse, odd_warehouse))
    )
    assert_same_rows(
        rejected_results(warehouse).read().drop("batch").collect(),
        odd_warehouse.rejected(FACT_RESULTS).collect(),
    )


def test_results_stream_requires_loaded_fact_table(spark, odd_dir, tmp_path):
    warehouse = load_from_raw(spark, odd_dir, tables=DIMENSIONS)
    with pytest.raises(TableNotReadyError, match="fact_results"):
        start_results_load(read_deliveries(spark, str(tmp_path), "results"), warehouse)


def test_pit_totals_deduplicate_across_batches(
    spark, run_with_a_stop, copy_warehouse, odd_dir
):
    warehouse = copy_warehouse()
    failure = stopping(BucketedTable, "upsert", true_on_second_call(), afterwards=True)
    run_with_a_stop(start_pit_totals, "pit_stops", warehouse, failure)
    actual_df = current_pit_totals(warehouse).drop("last_lap")
    assert_same_rows(actual_df.collect(), pit_aggregates(spark, odd_dir).collect())


@pytest.mark.parametrize("last_write", ["ledger", "totals/0", "versions"])
def test_season_totals_reflect_latest_update(
    run_with_a_stop, copy_warehouse, odd_dir, last_write
):
    warehouse = copy_warehouse()
    is_second_call = true_on_second_call()
    failure = stopping(
        StoredTable,
        "replace_partitions" if last_write == "versions" else "replace",
        lambda table, *_: table.path.endswith(last_write) and is_second_call(),
        afterwards=True,
    )
    run_with_a_stop(start_season_totals, UPDATES_DATASET, warehouse, failure)
    sql = """
        SELECT year, constructor_id, count(*), count(*) FILTER (finish_position = 1),
               count(*) FILTER (is_podium), count(update_id), sum(coalesce(points, 0))
        FROM upsert_result_updates GROUP BY ALL"""
    assert_same_rows(
        current_season_totals(warehouse).collect(), expected_rows(odd_dir, sql)
    )


def test_small_late_batches_prune_buckets_and_keep_index_compact(spark, tmp_path):
    history = archives.make_minimal_archive(
        results=[archives.result(1000 * n) for n in range(200)]
    )
    warehouse = load_from_raw(
        spark, archives.write(tmp_path, history), f"{tmp_path}/warehouse"
    )
    for batch in range(5):
        existing_id = 1000 * batch
        late_id = 1000 * batch + 1
        new_id = 10**6 + batch
        rows = list(map(archives.result, (existing_id, late_id, new_id)))
        archives.write_file(tmp_path / "inbox" / f"{batch}.parquet", "results", rows)

    stream_df = read_deliveries(spark, f"{tmp_path}/inbox", "results", 1)
    with (
        patch.object(
            BucketedTable, "read", autospec=True, side_effect=BucketedTable.read
        ) as bucket_spy,
        patch.object(
            StoredTable, "read", autospec=True, side_effect=StoredTable.read
        ) as table_spy,
    ):
        start_results_load(stream_df, warehouse, buckets=16).awaitTermination()
    assert max(len(call.args[1]) for call in bucket_spy.call_args_list) == 2
    assert (
        sum("fact_results" in call.args[0].path for call in table_spy.call_args_list)
        == 1
    )
    assert len(list(Path(warehouse.location).glob("streams/*/ids/*/*.parquet"))) == 16
    assert warehouse.read(FACT_RESULTS).count() == 210
