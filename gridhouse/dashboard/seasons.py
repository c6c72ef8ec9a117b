"""Results and totals by season, driver and constructor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.operators.frames import aggregate
from gridhouse.operators.running import add_running_totals
from gridhouse.plans.star import Source, open_star
from gridhouse.plans.views import VIEWS
from gridhouse.reports.data import ROW_COUNT, ReportData
from gridhouse.sources.tables import publish


def dashboard_filter_totals(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write totals for every combination of the season, driver and constructor filters.

    A null means the filter is not applied. Results are pre-aggregated by season, driver and
    constructor because the cube expands each input row into eight grouping sets.
    """
    totals_df = open_star(spark, source).sql("""
        SELECT year, driver_id, constructor_id, sum(entries) AS entries, sum(wins) AS wins,
               sum(podiums) AS podiums,
               CAST(coalesce(sum(points), 0) AS DECIMAL(18, 2)) AS total_points,
               try_divide(sum(positions), sum(classified)) AS avg_finish
        FROM (SELECT year, driver_id, constructor_id, count(*) AS entries,
                     count_if(is_winner) AS wins, count_if(is_podium) AS podiums,
                     sum(points) AS points, sum(finish_position) AS positions,
                     count(finish_position) AS classified
              FROM {entries} GROUP BY ALL)
        GROUP BY CUBE (year, driver_id, constructor_id)""")
    return publish(totals_df, output_dir, "filter_totals")


def filtered_results(
    spark: SparkSession,
    source: Source,
    *,
    year: int | None = None,
    driver_name: str | None = None,
    constructor_name: str | None = None,
) -> DataFrame:
    """Return the ``vw_race_analysis`` rows matching all given filters. Names must match exactly."""
    results_df = open_star(spark, source).sql(f"""
        SELECT result_id, race_id, year, round, race_name, driver_name, constructor_name, status,
               quali_position, grid_position, finish_position, points, is_podium, total_pit_stops
        FROM ({VIEWS["vw_race_analysis"]})""")
    filters = {
        "year": year,
        "driver_name": driver_name,
        "constructor_name": constructor_name,
    }
    for column, value in filters.items():
        if value is not None:
            results_df = results_df.filter(F.col(column) == value)
    return results_df


def dashboard_filtered_results(spark: SparkSession, source: Source) -> DataFrame:
    """Return the default dashboard view: latest-season results for the team with most entries."""
    star = open_star(spark, source)
    entry_counts_df = aggregate(
        ReportData(star).entries, ["year", "constructor_name"], entries=ROW_COUNT
    )
    top_constructor = entry_counts_df.orderBy(
        F.desc("year"), F.desc("entries"), "constructor_name"
    ).first()
    if top_constructor is None:
        return filtered_results(spark, star)
    year, constructor_name, _ = top_constructor
    return filtered_results(spark, star, year=year, constructor_name=constructor_name)


def points_progression(spark: SparkSession, source: Source) -> DataFrame:
    """Return each driver's points per race and running season total, accumulated by race date."""
    race_points_df = aggregate(
        open_star(spark, source).entries(),
        ["driver_id", "race_id", "year", "race_date"],
        race_points="CAST(coalesce(sum(points), 0) AS DECIMAL(18, 2))",
    )
    running_totals_df = add_running_totals(
        race_points_df,
        ["driver_id", "year"],
        ["race_date", "race_id"],
        race_no="1",
        total="race_points",
    )
    return running_totals_df.selectExpr(
        "driver_id",
        "race_id",
        "year",
        "race_date",
        "int(race_no) AS race_no",
        "race_points",
        "CAST(total AS DECIMAL(18, 2)) AS season_points",
    )
