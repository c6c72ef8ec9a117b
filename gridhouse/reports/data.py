"""Shared input DataFrames for the reports.

The reports describe the main view, where each result fans out to one row per qualifying row of
its race and driver. Here each result stays a single row, weighted by ``copies``. The statistics
are the same, but for a join key with many rows on both sides the cost is the sum of the row
counts rather than their product.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridhouse.functions.statistics import correlation_p_value, percent
from gridhouse.operators.correlation import PooledVariable, spearman
from gridhouse.plans.extracts import RANKED_RESULTS_FILTER
from gridhouse.plans.relations import CAR_KEY_COLUMNS, MEAN_PIT_DURATION
from gridhouse.plans.star import Source, Star, open_star
from gridhouse.runtime.scratch import materialize
from gridhouse.runtime.session import tuned_for_loading
from gridhouse.runtime.threads import parallel_map

# Minimum number of classified cars for a race's rank correlation to be meaningful.
MIN_RANKED_CARS = 5


def count_where(condition: str) -> str:
    """Return a SQL aggregate that counts the main view's rows matching ``condition``."""
    return f"coalesce(sum(if({condition}, copies, 0)), 0)"


ROW_COUNT = "coalesce(sum(copies), 0)"
CLASSIFIED_COUNT = count_where("finish_position IS NOT NULL")
PODIUM_COUNT = count_where("is_podium")
PODIUM_PCT = percent(PODIUM_COUNT, CLASSIFIED_COUNT)

# Columns of ``ReportData.measures`` that hold the moments of the pooled qualifying rows.
POOLED_QUALIFYING = {
    "quali_position": PooledVariable(
        low="position_low",
        high="position_high",
        covariances={
            "quali_position": "position_spread",
            "best_quali_time_s": "joint_spread",
        },
    ),
    "best_quali_time_s": PooledVariable(
        low="time_low",
        high="time_high",
        covariances={
            "quali_position": "joint_spread",
            "best_quali_time_s": "time_spread",
        },
    ),
}

_ROW_WEIGHT_EXPR = "coalesce(qualifying_rows, 1) AS copies"
_COLUMNS = f"""result_id, race_id, year, round, circuit_name, driver_name, driver_nationality,
    constructor_name, grid_position, finish_position, points, is_podium, {_ROW_WEIGHT_EXPR}"""
_QUALIFYING_TOTALS_JOIN = "LEFT JOIN {qualifying_totals} USING ({race}, driver_key)"

_POOLED_MOMENTS = {
    "qualifying_rows": "sum(qualified)",
    "quali_position": "avg(p)",
    "position_low": "min(p)",
    "position_high": "max(p)",
    "position_spread": "var_pop(p)",
    "best_quali_time_s": "avg(t)",
    "time_low": "min(t)",
    "time_high": "max(t)",
    "time_spread": "var_pop(t)",
    "joint_spread": "covar_pop(p, t)",
}


def _pooled_moments_sql(condition: str) -> str:
    moments = (
        f"{expr} FILTER (WHERE {condition}) AS {name}"
        for name, expr in _POOLED_MOMENTS.items()
    )
    return f"struct({', '.join(moments)})"


class ReportData:
    """DataFrames shared by several reports, each built lazily on first access."""

    def __init__(self, star: Star):
        self._star = star

    @cached_property
    def entries(self) -> DataFrame:
        """The results in the main view, weighted by ``copies``."""
        return self._star.sql(
            f"SELECT {_COLUMNS} FROM {{circuit_entries}} {_QUALIFYING_TOTALS_JOIN}"
        )

    @cached_property
    def entries_with_stops(self) -> DataFrame:
        """``entries`` with each car's pit stop count and mean pit stop duration.

        Qualifying rows and pit stops are aggregated together, which saves a shuffle and a join.
        """
        return self._star.sql(
            f"""
            SELECT {_COLUMNS}, total_pit_stops, avg_pit_duration_s
            FROM {{circuit_entries}} LEFT JOIN {{car_totals}} USING ({{race}}, driver_key)"""
        )

    @cached_property
    def measures(self) -> DataFrame:
        """The numeric columns of the main view.

        Each result has at most two rows: one aggregates its qualifying rows with a position, the
        other those with a null position.
        """
        return self._star.sql(f"""
            SELECT grid_position, finish_position, points, laps_completed, fastest_lap_time_s,
                   fastest_lap_speed, total_stops, avg_pit_duration_s, pooled.*, {_ROW_WEIGHT_EXPR}
            FROM {{circuit_entries}}
            LEFT JOIN (
                SELECT {CAR_KEY_COLUMNS}, sum(stopped) AS total_stops,
                       {MEAN_PIT_DURATION} AS avg_pit_duration_s,
                       filter(array({_pooled_moments_sql("p IS NOT NULL")}, {_pooled_moments_sql("p IS NULL")}),
                              pool -> pool.qualifying_rows > 0) AS pools
                FROM (SELECT *, double(quali_position) AS p, double(best_quali_time_s) AS t
                      FROM {{stops_and_qualifying}})
                GROUP BY {{race}}, driver_key
            ) USING ({{race}}, driver_key)
            LATERAL VIEW OUTER inline(pools) pooled""")

    @cached_property
    def race_correlations(self) -> DataFrame:
        """The Spearman correlation of grid and finish, with p-value, per race in the ranking set."""
        ranked_df = self._star.sql(f"""
            SELECT race_id, year, race_name, grid_position, finish_position, {_ROW_WEIGHT_EXPR}
            FROM {{entries}} {_QUALIFYING_TOTALS_JOIN}
            WHERE {RANKED_RESULTS_FILTER}""")
        race_columns = ["race_id", "year", "race_name"]
        return (
            spearman(
                ranked_df,
                race_columns,
                "grid_position",
                "finish_position",
                weight="copies",
            )
            .filter(f"row_count >= {MIN_RANKED_CARS}")
            .selectExpr(
                *race_columns,
                "row_count AS n_drivers",
                "round(spearman, 9) AS spearman",
                f"round({correlation_p_value('spearman', 'row_count')}, 9) AS p_value",
            )
        )

    def store(self) -> None:
        """Materialize the shared DataFrames so that later reports read a consistent snapshot."""
        shared_dfs = [self.entries_with_stops, self.measures, self.race_correlations]
        with tuned_for_loading(self._star.spark):
            materialized_dfs = parallel_map(self._star.spark, materialize, shared_dfs)
        self.entries_with_stops, self.measures, self.race_correlations = (
            materialized_dfs
        )
        self.entries = self.entries_with_stops


ReportSource = Source | ReportData


def get_report_data(spark: SparkSession, source: ReportSource) -> ReportData:
    """Return the ``ReportData`` for a warehouse folder, a raw folder or a star schema."""
    return (
        source
        if isinstance(source, ReportData)
        else ReportData(open_star(spark, source))
    )
