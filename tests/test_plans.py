"""Tests for the physical plan properties that queries need in order to scale."""

import re
import shutil
import statistics
from collections import defaultdict
from threading import get_ident
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from gridhouse.dashboard.seasons import filtered_results
from gridhouse.model import DIM_CONSTRUCTOR, DIM_STATUS, FACT_RESULTS
from gridhouse.plans.star import Star
from gridhouse.reports import data
from gridhouse.sources.raw import RawArchive
from gridhouse.warehouse.validation import validate_rows
from tests import archives

UNTUNED_WITHOUT_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
}


def final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def whole_plan_text(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture
def stored_plans():
    """Capture the plan of every DataFrame written as Parquet, grouped by thread."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans[get_ident()].append(final_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


def test_season_filter_prunes_partitions_of_all_three_fact_tables(spark, odd_warehouse):
    plan = final_plan(filtered_results(spark, odd_warehouse.location, year=2011))
    pruned = re.findall(
        r"/(fact_\w+)/accepted=true\], PartitionFilters: \[[^\]]*= 2011", plan
    )
    assert sorted(pruned) == sorted(re.findall(r"/(fact_\w+)/accepted", plan))
    assert set(pruned) == {"fact_pit_stops", "fact_qualifying", "fact_results"}


def test_fact_load_does_not_shuffle_by_id(spark, odd_dir, odd_warehouse):
    raw_df = RawArchive(spark, odd_dir).read("results")
    dimensions = FACT_RESULTS.linked
    plan = final_plan(
        validate_rows(FACT_RESULTS, raw_df, odd_warehouse.read_all(dimensions)).judged()
    )
    assert "hashpartitioning" not in plan and "InMemoryTableScan" not in plan


@pytest.fixture(scope="module")
def hot_car_dir(tmp_path_factory):
    """Write a skewed archive: one race/driver key has 100,000 results and qualifying rows each."""
    hot_key = dict(raceid=1, driverid=1, constructorid=1)
    ids = range(100_000)
    archive = archives.make_minimal_archive(
        results=[
            archives.result(n, grid=str(1 + n % 4), position=str(1 + n % 8))
            for n in ids
        ],
        qualifying=[
            dict(hot_key, qualifyid=n, position=str(n % 3), q1=str(n % 3)) for n in ids
        ],
        pit_stops=[dict(hot_key, stop=1, lap=1, duration="20")],
    )
    return archives.write(tmp_path_factory.mktemp("hot"), archive)


def test_fact_load_joins_broadcast_dimensions_before_shuffling(
    spark, odd_dir, odd_warehouse, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    dimensions = odd_warehouse.read_all(FACT_RESULTS.linked)
    dimensions |= {
        t: dimensions[t].hint("broadcast") for t in (DIM_CONSTRUCTOR, DIM_STATUS)
    }
    raw_df = RawArchive(spark, odd_dir).read("results")
    validated_df = validate_rows(
        FACT_RESULTS, raw_df, dimensions, unique_ids=False
    ).judged()
    plan = validated_df._jdf.queryExecution().executedPlan().toString()
    joins_in_reverse_order = re.findall("(SortMerge|BroadcastHash)Join", plan)
    assert joins_in_reverse_order == [
        "SortMerge",
        "SortMerge",
        "BroadcastHash",
        "BroadcastHash",
    ]


def test_report_snapshot_uses_shuffled_hash_joins(spark, odd_warehouse, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    join_strategies = []

    def record_join_strategies(df: DataFrame) -> DataFrame:
        df.collect()
        plan = (
            df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        )
        join_strategies.append(set(re.findall("(SortMerge|ShuffledHash)Join", plan)))
        return df

    with patch.object(data, "materialize", record_join_strategies):
        data.ReportData(Star.from_warehouse(odd_warehouse)).store()
    assert join_strategies == [{"ShuffledHash"}] * 3
    assert (
        spark.conf.get("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", None)
        is None
    )
