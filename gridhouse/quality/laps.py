"""Reconciliation of lap times against the fastest lap reported in the results."""

from pyspark.sql import DataFrame, SparkSession

from gridhouse.model import LAP_TIME
from gridhouse.operators.distribution import exact_median
from gridhouse.operators.frames import aggregate
from gridhouse.runtime.scratch import materialize
from gridhouse.sources.raw import RawArchive

_CAR_KEY = ["raceid", "driverid"]


def fastest_lap_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summarise laps per race and driver, and compare the best lap with the reported one.

    Duplicate records of a lap are reduced to the lowest time. ``verdict`` is ``match``,
    ``mismatch``, or ``unknown`` if either time is null.
    """
    archive = RawArchive(spark, raw_dir)
    laps_df = aggregate(
        archive.read("lap_times"),
        [*_CAR_KEY, "lap"],
        lap_s=f"min({LAP_TIME.read('time')})",
    )
    lap_stats_df = exact_median(
        laps_df, _CAR_KEY, "lap_s", band_width=10, sums={"laps": "1"}
    )
    # Few races have lap times, so filter the results to those before parsing and aggregating.
    race_ids_df = materialize(archive.read("lap_times").select("raceid").distinct())
    results_df = archive.read("results").join(race_ids_df, "raceid", "left_semi")
    reported_df = aggregate(
        results_df, _CAR_KEY, reported_best_s=f"min({LAP_TIME.read('fastestlaptime')})"
    )
    return lap_stats_df.join(reported_df, _CAR_KEY, "left").selectExpr(
        *_CAR_KEY,
        "laps",
        "value_count AS timed_laps",
        "lowest AS best_lap_s",
        "median AS median_lap_s",
        "reported_best_s",
        """CASE lowest = reported_best_s WHEN true THEN 'match' WHEN false THEN 'mismatch'
                ELSE 'unknown' END AS verdict""",
    )
