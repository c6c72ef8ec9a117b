"""Spark SQL templates for the star schema joins shared by all analyses.

Queries reference tables and relations through ``{name}`` placeholders. They are kept as SQL text
so that one definition yields both a DataFrame and a permanent catalog view. ``{race}`` expands to
a fact table's race join key. In the warehouse this key includes the season, so a filter on
``year`` prunes the partitions of all three fact tables.

Inner joins enforce referential integrity, so the relations return only valid rows even over
unvalidated facts. A qualifying row or pit stop joined to a valid result shares its race and
driver, so it needs no separate lookup for them. Warehouse tables have their foreign keys
validated at load time, so queries over them read only the dimensions they use.
"""

from collections.abc import Callable
from string import Formatter

from gridhouse.model import (
    DIM_CONSTRUCTOR,
    DIM_DRIVER,
    DIM_STATUS,
    CALENDAR_START_DATE,
    Table,
)

# Wrapping the key of a per-car aggregate in max() gives the downstream join its own shuffle,
# which is the only place where adaptive query execution (AQE) can split a skewed key.
CAR_KEY_COLUMNS = "{race}, max(driver_key) AS driver_key"

# Scale to whole numbers before dividing so that equal means produce identical doubles.
MEAN_PIT_DURATION = (
    "try_divide(double(sum(pit_duration_s) * 10000), count(pit_duration_s) * 10000)"
)


def build_entries_sql(results_relation: str, *extra_cols: str) -> str:
    """Return SQL joining results to race, driver, team and status, keeping ``extra_cols``."""
    return f"""
        SELECT race_key, driver_key, circuit_key, result_id, race_id, driver_id, constructor_id,
               status_id, year, round, race_name, race_date, full_name AS driver_name,
               dim_driver.nationality AS driver_nationality, constructor_name,
               dim_constructor.nationality AS constructor_nationality,
               status, status_group, grid_position,
               finish_position, position_order, points, laps_completed, race_time_ms,
               fastest_lap_time_s, fastest_lap_speed, is_podium, is_winner, is_points_finish,
               finished_race, update_id, {", ".join(["added_later", *extra_cols])}
        FROM {results_relation}
        JOIN {{dated_races}} USING ({{race}})
        {{lookups}}"""


RELATIONS = {
    "dated_races": f"""
        SELECT race_key, race_id, year, round, race_name, circuit_key,
               date_add(DATE '{CALENDAR_START_DATE}', int(date_key) - 1) AS race_date
        FROM {{dim_race}}
        WHERE date_key IS NOT NULL""",
    "entries": build_entries_sql("{fact_results}"),
    "circuit_entries": """
        SELECT e.*, circuit_id, circuit_name, country AS circuit_country
        FROM {entries} e JOIN {dim_circuit} c ON c.circuit_key = e.circuit_key""",
    "qualifying": """
        SELECT {race}, driver_key, quali_position, best_quali_time_s
        FROM {fact_qualifying} {known_team}""",
    "pit_totals": f"""
        SELECT {CAR_KEY_COLUMNS}, count(*) AS total_pit_stops, count(pit_duration_s) AS timed_stops,
               {MEAN_PIT_DURATION} AS avg_pit_duration_s, sum(pit_duration_s) AS total_pit_time_s,
               min(pit_duration_s) AS min_stop_s, max(pit_duration_s) AS max_stop_s
        FROM {{fact_pit_stops}}
        GROUP BY {{race}}, driver_key""",
    "car_totals": f"""
        SELECT {CAR_KEY_COLUMNS}, sum(qualified) AS qualifying_rows, sum(stopped) AS total_pit_stops,
               {MEAN_PIT_DURATION} AS avg_pit_duration_s, sum(pit_duration_s) AS total_pit_time_s,
               min(pit_duration_s) AS min_stop_s, max(pit_duration_s) AS max_stop_s
        FROM {{stops_and_qualifying}}
        GROUP BY {{race}}, driver_key""",
    "qualifying_totals": f"""
        SELECT {CAR_KEY_COLUMNS}, count(*) AS qualifying_rows
        FROM {{qualifying}}
        GROUP BY {{race}}, driver_key""",
    "stops_and_qualifying": """
        SELECT {race}, driver_key, 1 AS stopped, pit_duration_s,
               NULL AS qualified, NULL AS quali_position, NULL AS best_quali_time_s
        FROM {fact_pit_stops}
        UNION ALL
        SELECT {race}, driver_key, NULL, NULL, 1, quali_position, best_quali_time_s
        FROM {qualifying}""",
    "qualifying_or_blank": """
        SELECT {race}, driver_key AS qualifier_key, quali_position, best_quali_time_s
        FROM {qualifying} WHERE driver_key IS NOT NULL
        UNION ALL
        SELECT {race}, NULL, NULL, NULL FROM {dated_races}""",
}

# Emulates a left join to qualifying for results with a ``qualifying_rows`` column: cars with none
# match their race's null placeholder row. AQE can split a skewed right side only in an inner join.
QUALIFYING_ROWS_JOIN = """
    JOIN {qualifying_or_blank} USING ({race})
    WHERE qualifier_key <=> if(qualifying_rows > 0, driver_key, NULL)"""


def _prunable_join_sql(dimension: Table) -> str:
    """Return a left join that Spark eliminates when unused, as GROUP BY proves the key unique."""
    columns = ", ".join(
        f"max({column.name}) AS {column.name}" for column in dimension.columns
    )
    subquery = f"SELECT {dimension.key}, {columns} FROM {{{dimension.name}}} GROUP BY {dimension.key}"
    return f"LEFT JOIN ({subquery}) {dimension.name} USING ({dimension.key})"


_LOOKUP_DIMENSIONS = (DIM_DRIVER, DIM_CONSTRUCTOR, DIM_STATUS)
_RAW_SQL_PARAMS = {
    "race": "race_key",
    "lookups": " ".join(
        f"JOIN {{{d.name}}} {d.name} USING ({d.key})" for d in _LOOKUP_DIMENSIONS
    ),
    "known_team": "LEFT SEMI JOIN {dim_constructor} USING (constructor_key)",
}
_WAREHOUSE_SQL_PARAMS = {
    "race": "year, race_key",
    "lookups": " ".join(map(_prunable_join_sql, _LOOKUP_DIMENSIONS)),
    "known_team": "",
}


def render_sql(query: str, resolve_table: Callable[[str], str], *, loaded: bool) -> str:
    """Render a SQL template, inlining relations and mapping table names with ``resolve_table``."""
    sql_params = _WAREHOUSE_SQL_PARAMS if loaded else _RAW_SQL_PARAMS

    def resolve_placeholder(name: str) -> str:
        if name in sql_params:
            return render_sql(sql_params[name], resolve_table, loaded=loaded)
        if name in RELATIONS:
            return f"({render_sql(RELATIONS[name], resolve_table, loaded=loaded)})"
        return resolve_table(name)

    placeholders = {name for _, name, _, _ in Formatter().parse(query) if name}
    return query.format(**{name: resolve_placeholder(name) for name in placeholders})
