"""Star schema extracts used as input for exploratory analysis and modelling."""

from pyspark.sql import DataFrame, SparkSession

from gridhouse.plans.relations import QUALIFYING_ROWS_JOIN
from gridhouse.plans.star import Source, open_star
from gridhouse.plans.views import RACE_ANALYSIS_WITH_PIT_TOTALS
from gridhouse.sources.tables import publish

# Qualifying is recorded from 1994 on, so the ranking analysis starts there.
RANKED_RESULTS_FILTER = (
    "year >= 1994 AND grid_position IS NOT NULL AND finish_position IS NOT NULL"
)


def pit_aggregates(spark: SparkSession, source: Source) -> DataFrame:
    """Return pit stop counts and durations per race and driver, even without a matching result."""
    return open_star(spark, source).sql("""
        SELECT race_id, driver_id, total_pit_stops AS total_stops,
               avg_pit_duration_s AS avg_duration_s, total_pit_time_s, min_stop_s, max_stop_s
        FROM {pit_totals}
        JOIN {dated_races} USING ({race})
        JOIN {dim_driver} USING (driver_key)""")


def qualifying_result_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Join qualifying position and best time to race results where both positions are non-null."""
    return open_star(spark, source).sql("""
        SELECT race_id, driver_id, quali_position, best_quali_time_s, finish_position,
               grid_position, is_podium, points, year
        FROM {entries} JOIN {qualifying} USING ({race}, driver_key)
        WHERE quali_position IS NOT NULL AND finish_position IS NOT NULL""")


def ranking_set(spark: SparkSession, source: Source) -> DataFrame:
    """Return classified results from 1994 on with their grid and qualifying positions."""
    return open_star(spark, source).sql(f"""
        SELECT race_id, year, round, race_name, driver_name, constructor_name, quali_position,
               grid_position, finish_position, position_order, is_podium, points
        FROM {{entries}} LEFT JOIN {{qualifying_totals}} USING ({{race}}, driver_key)
        {QUALIFYING_ROWS_JOIN} AND {RANKED_RESULTS_FILTER}""")


def export_analysis_table(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the race analysis view with total, min and max pit time per car, and read it back."""
    analysis_df = open_star(spark, source).sql(RACE_ANALYSIS_WITH_PIT_TOTALS)
    return publish(analysis_df, output_dir, "analysis_table")
