"""Summary statistics for circuits and constructor pit stops."""

from pyspark.sql import DataFrame, SparkSession

from gridhouse.functions.statistics import percent
from gridhouse.operators.distribution import exact_median
from gridhouse.operators.frames import aggregate
from gridhouse.plans.relations import CAR_KEY_COLUMNS
from gridhouse.plans.star import Source, open_star
from gridhouse.runtime.scratch import materialize


def circuit_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Return race counts, finish status rates, pole win rate and mean positions gained by circuit."""
    return aggregate(
        open_star(spark, source).sql("SELECT * FROM {circuit_entries}"),
        ["circuit_id", "circuit_name", "circuit_country AS country"],
        races="count(DISTINCT race_id)",
        entries="count(*)",
        first_year="min(year)",
        last_year="max(year)",
        classified_pct=percent("count(finish_position)", "count(*)"),
        accident_pct=percent("count_if(status_group = 'Accident')", "count(*)"),
        mechanical_pct=percent("count_if(status_group = 'Mechanical')", "count(*)"),
        pole_win_pct=percent(
            "count_if(grid_position = 1 AND is_winner)", "count_if(grid_position = 1)"
        ),
        avg_positions_gained="avg(if(grid_position >= 1, grid_position - finish_position, NULL))",
    )


def pit_stop_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return pit stop counts and the fastest and median durations per constructor and season.

    To avoid double counting, each stop is attributed to the constructor of the car's first result
    in that race.
    """
    attributed_stops_df = open_star(spark, source).sql(
        f"""
        SELECT owner.*, race_key, driver_key, pit_duration_s
        FROM {{fact_pit_stops}}
        JOIN (SELECT {CAR_KEY_COLUMNS}, min_by((constructor_id, year, constructor_name), result_id) AS owner
              FROM {{entries}} GROUP BY {{race}}, driver_key) USING ({{race}}, driver_key)"""
    )
    stops_df = materialize(attributed_stops_df)
    group_keys = ["constructor_id", "year"]
    counts_df = aggregate(
        stops_df,
        [*group_keys, "constructor_name"],
        stops="count(*)",
        cars="count(DISTINCT race_key, driver_key)",
    )
    durations_df = exact_median(stops_df, group_keys, "pit_duration_s", band_width=1)
    return counts_df.join(durations_df, group_keys).selectExpr(
        *counts_df.columns,
        "stops / cars AS stops_per_car",
        "lowest AS fastest_stop_s",
        "median AS median_stop_s",
    )
