"""The whole exploratory analysis as one job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridhouse.operators.frames import create_small_dataframe
from gridhouse.plans.star import Source, open_star
from gridhouse.reports import dominance, grid, overview, pit_stops, podiums, ranking
from gridhouse.reports.data import ReportData
from gridhouse.reports.summary import summary_text_report
from gridhouse.runtime.scratch import create_scratch_folder
from gridhouse.runtime.threads import parallel_map
from gridhouse.sources.tables import publish
from gridhouse.warehouse.load import load_from_raw

# The reports behind the charts, in reading order. Each is stored under its function's name.
CHARTS = (
    podiums.podium_by_grid_bin,
    podiums.top_constructors_by_podium_rate,
    podiums.points_histogram,
    podiums.podium_by_nationality,
    dominance.constructor_wins_by_decade,
    dominance.top_driver_per_decade,
    dominance.top_constructor_points_by_season,
    dominance.top_drivers_by_wins,
    grid.grid_finish_sample,
    grid.kept_or_improved_by_grid_bin,
    grid.grid_finish_correlation_by_era,
    grid.grid_finish_sample_by_era,
    grid.podium_probability_by_grid,
    pit_stops.pit_stop_density_by_era,
    pit_stops.finish_by_pit_stops,
    pit_stops.pit_duration_by_year,
    pit_stops.podium_by_pit_stops,
    overview.correlation_matrix,
    ranking.spearman_histogram,
    ranking.spearman_by_season,
    ranking.predictable_races,
)


def explore_warehouse(
    spark: SparkSession, source: Source, output_dir: str
) -> DataFrame:
    """Store the data behind every chart, and the text summary, replacing earlier output.

    The warehouse's files are listed once and joined into a snapshot that all reports read, so
    they describe the same state. Returns each dataset with its number of rows.
    """
    return explore(spark, source, output_dir)[0]


def explore(
    spark: SparkSession, source: Source, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Like ``explore_warehouse``, but also return the figure lines of the summary."""
    data = ReportData(open_star(spark, source))
    data.store()

    def write(chart: Callable[..., DataFrame]) -> tuple:
        stores_more = chart is dominance.constructor_wins_by_decade
        rows = chart(spark, data, output_dir) if stores_more else chart(spark, data)
        stored = publish(rows, output_dir, chart.__name__)
        return chart.__name__, CHARTS.index(chart) + 1, stored.count()

    written = parallel_map(spark, write, CHARTS)
    datasets = create_small_dataframe(
        spark, written, "dataset string, dataset_no int, row_count bigint"
    )
    return datasets, summary_text_report(spark, data, output_dir)


def exploratory_report(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a warehouse from a raw folder into scratch space and run ``explore_warehouse``."""
    location = load_from_raw(spark, raw_dir).location
    return explore_warehouse(
        spark, location, output_dir or create_scratch_folder(spark, "output")
    )
