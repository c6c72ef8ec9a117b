"""Command-line interface. Each command is a function whose parameters become CLI arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from gridhouse.cleaning import jobs as cleaning
from gridhouse.cleaning.sessions import race_session_times
from gridhouse.dashboard import profiles, seasons
from gridhouse.dashboard.podiums import predicted_vs_actual_podium
from gridhouse.model import TABLES
from gridhouse.plans import extracts, views
from gridhouse.prediction import comparison, effects, features, metrics, models, tuning
from gridhouse.quality import constraints, laps, profile, values
from gridhouse.reports import (
    dominance,
    estimates,
    exploration,
    overview,
    ranking,
    summary,
)
from gridhouse.reports.database import analyse_database
from gridhouse.runtime import files
from gridhouse.runtime.scratch import materialize
from gridhouse.runtime.session import build_session
from gridhouse.sources.csv import write_csv
from gridhouse.sources.jdbc import SETTINGS_PREFIX, Database
from gridhouse.sources.raw import UPDATES_DATASET, RawArchive
from gridhouse.sources.tables import publish
from gridhouse.sources.warehouse import Warehouse
from gridhouse.streaming.batches import read_deliveries
from gridhouse.streaming.buckets import DEFAULT_BUCKETS
from gridhouse.streaming.corrections import current_season_totals, start_season_totals
from gridhouse.streaming.pit_stops import current_pit_totals, start_pit_totals
from gridhouse.streaming.results import race_totals, start_results_load
from gridhouse.warehouse import backup, handover, incremental, load, refresh, relational
from gridhouse.warehouse.catalog import WarehouseSchema
from gridhouse.warehouse.seasons import append_delivery

_MAX_DISPLAY_ROWS = 100


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


AUDITS = _index_by_name(
    profile.profile_folder,
    profile.profile_raw_tables,
    constraints.audit_unique_keys,
    constraints.audit_required_values,
    constraints.audit_foreign_keys,
    values.audit_value_limits,
    values.audit_unreadable_values,
    values.audit_pit_durations,
    laps.fastest_lap_reconciliation,
    load.quarantine_rejected_facts,
    race_session_times,
)

REPORTS = _index_by_name(
    views.race_analysis,
    views.driver_season,
    views.constructor_season,
    views.qualifying_vs_race,
    views.pitstop_strategy,
    extracts.pit_aggregates,
    extracts.qualifying_result_pairs,
    extracts.ranking_set,
    extracts.export_analysis_table,
    overview.dataset_overview,
    overview.key_column_nulls,
    *exploration.CHARTS,
    dominance.constructor_wins_matrix,
    ranking.spearman_by_race,
    ranking.spearman_summary,
    summary.summary_text_report,
    estimates.approx_overview_counts,
    estimates.approx_pit_duration_quantiles,
    features.podium_features,
    metrics.grid_baseline_metrics,
    models.podium_logistic,
    models.podium_random_forest,
    models.podium_svm,
    models.podium_boosted_trees,
    tuning.podium_model_tuning,
    effects.driver_constructor_effects,
    predicted_vs_actual_podium,
    seasons.dashboard_filter_totals,
    seasons.dashboard_filtered_results,
    seasons.points_progression,
    profiles.circuit_analysis,
    profiles.pit_stop_history,
)

# Maps each streamable dataset to its streaming job and the query for its current totals.
STREAMS = {
    "results": (start_results_load, race_totals),
    "pit_stops": (start_pit_totals, current_pit_totals),
    UPDATES_DATASET: (start_season_totals, current_season_totals),
}

_TABLES = {table.name: table for table in TABLES}
_CHOICES = {
    "audit": AUDITS,
    "report": REPORTS,
    "dataset": STREAMS,
    "stop_after": _TABLES,
}


def run_clean(
    spark: SparkSession,
    raw_dir: str,
    clean_dir: str,
    *,
    csv_dir: str | None = None,
    prefix: str = "",
    quarantine: bool = False,
) -> DataFrame:
    """Clean every dataset of a raw folder; --quarantine sets malformed CSV lines aside."""
    report = cleaning.clean_raw_folder(
        spark, raw_dir, clean_dir, prefix=prefix, quarantine=quarantine
    )
    if csv_dir:
        cleaning.export_clean_csv(spark, clean_dir, csv_dir)
    return report


def run_load(
    spark: SparkSession, clean_dir: str, warehouse: str, *, strict: bool = False
) -> DataFrame:
    """Load the clean tables into the warehouse; with --strict, fail on any bad row."""
    return load.load_warehouse(spark, clean_dir, warehouse, strict=strict)


def run_load_csv(
    spark: SparkSession, csv_dir: str, warehouse: str, *, multiline: bool = False
) -> DataFrame:
    """Load <dataset>_clean.csv files; with --multiline, their values may hold line breaks."""
    return handover.load_from_clean_csv(spark, csv_dir, warehouse, multiline=multiline)


def run_extend(spark: SparkSession, raw_dir: str, warehouse: str, name: str) -> None:
    """Append all that is new in a raw folder, such as a season; bad rows go to quarantine/NAME."""
    append_delivery(
        Warehouse(spark, warehouse),
        load.make_raw_reader(RawArchive(spark, raw_dir)),
        name,
    )


def run_superseded(spark: SparkSession, warehouse: str) -> None:
    """Print the folders of earlier loads that the warehouse no longer needs."""
    print(*Warehouse(spark, warehouse).superseded_loads(), sep="\n")


def run_refresh(
    spark: SparkSession,
    raw_dir: str,
    clean_dir: str,
    warehouse: str,
    *,
    stop_after: str = TABLES[-1].name,
    rebuild: bool = False,
) -> None:
    """Clean and load whatever is out of date. Run it again to finish after a stop."""
    refresh.refresh(
        RawArchive(spark, raw_dir),
        cleaning.CleanFolder(spark, clean_dir),
        Warehouse(spark, warehouse),
        stop_after=_TABLES[stop_after],
        rebuild=rebuild,
    )


def run_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Show the control totals of the three facts per season."""
    return refresh.compute_control_totals(Warehouse(spark, warehouse))


def run_create(spark: SparkSession, warehouse: str, schema: str) -> None:
    """Create the schema with its tables and views, which every later job keeps current."""
    WarehouseSchema(Warehouse(spark, warehouse), schema).create()


def run_list(spark: SparkSession, warehouse: str, schema: str) -> DataFrame:
    """List the schema's tables and views with their row counts."""
    return _attach_warehouse(Warehouse(spark, warehouse), schema).objects()


def run_sql(
    spark: SparkSession,
    warehouse: str,
    schema: str,
    query: str,
    *,
    output: str | None = None,
    csv: bool = False,
) -> DataFrame:
    """Run a SQL query on the schema; with --output, store all its rows as Parquet or --csv."""
    spark.catalog.setCurrentDatabase(
        _attach_warehouse(Warehouse(spark, warehouse), schema).name
    )
    return _save_output(spark.sql(query), "query", output, csv)


def run_reset(
    spark: SparkSession, warehouse: str, schema: str, *, confirm: str = ""
) -> None:
    """Discard all rows and recreate the schema empty. Needs --confirm with the schema's name."""
    WarehouseSchema(Warehouse(spark, warehouse), schema).reset(confirm=confirm)


def run_backup(spark: SparkSession, warehouse: str, backup_dir: str) -> None:
    """Copy the warehouse to a new time-stamped folder, and print that folder."""
    print(backup.back_up(Warehouse(spark, warehouse), backup_dir).location)


def run_restore(
    spark: SparkSession, backup_folder: str, warehouse: str, schema: str
) -> None:
    """Restore a backup into an empty warehouse and create its schema."""
    backup.restore(backup_folder, WarehouseSchema(Warehouse(spark, warehouse), schema))


def run_export(spark: SparkSession, warehouse: str) -> DataFrame:
    """Append the star to the relational database of the settings, and verify it."""
    database = _get_database(spark)
    relational.export_star(Warehouse(spark, warehouse), database)
    return relational.verify_export(Warehouse(spark, warehouse), database)


def run_explore_database(spark: SparkSession, output_dir: str) -> DataFrame:
    """Create the views in the relational database of the settings, and explore its star."""
    return analyse_database(_get_database(spark), output_dir)


def run_append(
    spark: SparkSession, delivery_dir: str, warehouse: str, name: str
) -> DataFrame:
    """Append the new results among a folder's result_updates; bad rows go to quarantine/NAME."""
    updates_df = RawArchive(spark, delivery_dir).read(UPDATES_DATASET)
    outcomes_df = incremental.append_results(
        Warehouse(spark, warehouse), updates_df, name
    )
    return outcomes_df.groupBy("outcome").count()


def run_merge(
    spark: SparkSession, delivery_dir: str, warehouse: str, name: str
) -> None:
    """Merge a folder's result_updates into the results; bad rows go to quarantine/NAME."""
    updates_df = RawArchive(spark, delivery_dir).read(UPDATES_DATASET)
    incremental.merge_results(Warehouse(spark, warehouse), updates_df, name)


def run_stream(
    spark: SparkSession,
    dataset: str,
    folder: str,
    warehouse: str,
    *,
    every: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Process the Parquet files that arrive in a folder: --every interval, or until caught up."""
    start_stream, get_totals = STREAMS[dataset]
    target = Warehouse(spark, warehouse)
    stream_df = read_deliveries(spark, folder, dataset)
    start_stream(stream_df, target, every=every, buckets=buckets).awaitTermination()
    return get_totals(target)


def run_explore(spark: SparkSession, warehouse: str, output_dir: str) -> DataFrame:
    """Write the data behind all charts, and the text summary."""
    return exploration.explore_warehouse(spark, warehouse, output_dir)


def run_audit(
    spark: SparkSession,
    audit: str,
    raw_dir: str,
    *,
    output: str | None = None,
    csv: bool = False,
) -> DataFrame:
    """Run one check on a raw folder; with --output, store its rows as Parquet or --csv."""
    return _save_output(AUDITS[audit](spark, raw_dir), audit, output, csv)


def run_report(
    spark: SparkSession,
    report: str,
    source: str,
    *,
    output: str | None = None,
    csv: bool = False,
) -> DataFrame:
    """Run one report on a warehouse or raw folder; with --output, store it as Parquet or --csv."""
    accepts_output_dir = "output_dir" in inspect.signature(REPORTS[report]).parameters
    report_df = REPORTS[report](
        spark, source, **({"output_dir": output} if accepts_output_dir else {})
    )
    # Materialize first: the DataFrame may read from the table it is about to overwrite.
    return _save_output(
        materialize(report_df) if accepts_output_dir and output else report_df,
        report,
        output,
        csv,
    )


def run_results(
    spark: SparkSession,
    source: str,
    *,
    year: int | None = None,
    driver: str | None = None,
    constructor: str | None = None,
    output: str | None = None,
    csv: bool = False,
) -> DataFrame:
    """Show the results of any season, driver and team; with --output, store all of them."""
    results_df = seasons.filtered_results(
        spark, source, year=year, driver_name=driver, constructor_name=constructor
    )
    return _save_output(results_df, "results", output, csv)


def run_train(
    spark: SparkSession,
    source: str,
    model_dir: str,
    *,
    evaluate: bool = False,
    partitions: int = models.TRAINING_PARTITIONS,
) -> DataFrame | None:
    """Train and save the four podium models; with --evaluate, measure them too."""
    comparison.train_models(spark, source, model_dir, partitions)
    return run_evaluate(spark, model_dir) if evaluate else None


def run_evaluate(spark: SparkSession, model_dir: str) -> DataFrame:
    """Measure the saved models against the grid on the test seasons."""
    return comparison.evaluate_models(spark, model_dir)


COMMANDS = (
    run_clean,
    run_load,
    run_load_csv,
    run_extend,
    run_superseded,
    run_refresh,
    run_totals,
    run_create,
    run_list,
    run_sql,
    run_reset,
    run_backup,
    run_restore,
    run_export,
    run_append,
    run_merge,
    run_stream,
    run_explore,
    run_explore_database,
    run_audit,
    run_report,
    run_results,
    run_train,
    run_evaluate,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="gridhouse", description="A race warehouse on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.removeprefix("run_")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result, if any."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    spark_conf = dict(setting.split("=", 1) for setting in args.pop("conf"))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gridhouse").setLevel(logging.INFO)
    result_df = command(build_session("gridhouse", spark_conf), **args)
    if result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    choices = _CHOICES.get(parameter.name)
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, choices=choices)
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        arg_type = (
            int
            if int in (parameter.annotation, *get_args(parameter.annotation))
            else str
        )
        parser.add_argument(
            flag, type=arg_type, choices=choices, default=parameter.default
        )


def _get_database(spark: SparkSession) -> Database:
    if database := Database.from_settings(spark):
        return database
    raise SystemExit(f"Name the database with --conf {SETTINGS_PREFIX}url=...")


def _attach_warehouse(warehouse: Warehouse, name: str) -> WarehouseSchema:
    """Register and return a loaded warehouse's schema, which only persists with a metastore."""
    warehouse.require_loaded(TABLES)
    schema = WarehouseSchema(warehouse, name)
    schema.create()
    return schema


def _save_output(df: DataFrame, name: str, output: str | None, csv: bool) -> DataFrame:
    if output is None:
        return df
    saved_df = publish(df, None if csv else output, name)
    if csv:
        write_csv(saved_df, files.join(output, f"{name}.csv"))
    return saved_df
