"""Load the star schema in dependency order and quarantine invalid rows.

A load overwrites its tables, so it is idempotent. Jobs that are given no warehouse location load
into scratch space.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridhouse import model
from gridhouse.cleaning.jobs import CleanFolder
from gridhouse.cleaning.rules import get_cleaner
from gridhouse.model import (
    DIM_DATE,
    FACTS,
    LOADED_DATASETS,
    TABLES,
    Table,
    group_by_dependency_level,
    include_dimensions,
)
from gridhouse.operators.frames import create_small_dataframe, union_by_name
from gridhouse.plans.rows import build_date_dimension, require_columns
from gridhouse.plans.star import Star
from gridhouse.runtime.session import tuned_for_loading
from gridhouse.runtime.threads import parallel_map, run_concurrently
from gridhouse.sources.raw import RawArchive
from gridhouse.sources.warehouse import Warehouse
from gridhouse.warehouse.validation import get_failing_column, validate_rows

DatasetReader = Callable[[str], DataFrame]

# Stored with the facts for partitioning and later corrections; not part of the business data.
_METADATA_COLUMNS = ("year", "update_id", "issued_at", "added_later")


class RejectedRowsError(ValueError):
    """Raised when a strict load finds invalid rows. ``report`` holds the details per table."""

    def __init__(self, report: DataFrame):
        failures = [row for row in report.collect() if row.bad_rows]
        details = "; ".join(
            f"{r.bad_rows} in {r.table_name} for {r.bad_columns}" for r in failures
        )
        super().__init__(f"The load would reject rows: {details}.")
        self.report = report


def make_raw_reader(archive: RawArchive) -> DatasetReader:
    """Return a reader that cleans a raw archive's datasets without writing clean tables."""
    return lambda dataset: get_cleaner(dataset).kept_rows(archive.read(dataset))


def load_tables(
    warehouse: Warehouse,
    reader: DatasetReader,
    tables: Sequence[Table] = TABLES,
    *,
    strict: bool = False,
    origin: str = "",
    publish: bool = True,
) -> Warehouse:
    """Load ``tables``, which must include their dimensions, and return the new warehouse state.

    ``origin`` identifies the input; tables already loaded from it are skipped, so an interrupted
    load resumes. Other tables are left unchanged; if that is not possible, the load raises
    ``KeysChangedError``. A ``strict`` load raises ``RejectedRowsError`` on any invalid row. Changes
    are not visible to readers if the load fails or ``publish`` is false.
    """
    spark = warehouse.spark
    sourced = [table for table in tables if table.dataset]
    inputs = dict(
        zip(sourced, parallel_map(spark, lambda table: reader(table.dataset), sourced))
    )
    for table, df in inputs.items():
        require_columns(table, df)
    if (
        strict
        and not (report := build_strict_report(inputs)).filter("bad_rows > 0").isEmpty()
    ):
        raise RejectedRowsError(report)
    if not warehouse.missing(tables, origin):
        return warehouse

    staging = warehouse.begin_load(origin)
    with tuned_for_loading(spark):
        for level in group_by_dependency_level(staging.missing(tables, origin)):
            parallel_map(
                spark,
                lambda table: _load_table(staging, table, inputs.get(table)),
                level,
            )
    if publish:
        staging.publish()
    return staging


def build_strict_report(inputs: Mapping[Table, DataFrame]) -> DataFrame:
    """Validate every input row and report the outcome of a strict load for each table.

    The ``outcome`` is ``refused`` for the first table with an invalid row, ``blocked`` for all
    later tables and ``passed`` otherwise. ``bad_rows``, ``first_bad_id`` and ``bad_columns``
    describe the validation failures.
    """
    spark = next(iter(inputs.values())).sparkSession
    dimensions = {}
    failures = {}

    def validate_table(table: Table) -> None:
        validated = validate_rows(table, inputs[table], dimensions)
        source_id = (table.natural_id or model.DIM_RACE.natural_id).source
        agg_exprs = (
            "count(*)",
            f"min({source_id})",
            "flatten(collect_set(split(reasons, ',')))",
        )
        count, first_bad_id, reasons = (
            validated.rejected().selectExpr(*agg_exprs).first()
        )
        columns = sorted({get_failing_column(table, reason) for reason in reasons})
        failures[table] = count, first_bad_id, ",".join(columns) or None
        if not table.is_fact:
            dimensions[table] = validated.accepted()

    for level in group_by_dependency_level(list(inputs)):
        parallel_map(spark, validate_table, level)
    rows, outcome = [], "passed"
    for table in include_dimensions(list(inputs)):
        summary = failures.get(table, (0, None, None))
        outcome = (
            "blocked" if outcome != "passed" else "refused" if summary[0] else "passed"
        )
        rows.append((table.name, TABLES.index(table) + 1, outcome, *summary))
    return create_small_dataframe(
        spark,
        rows,
        "table_name string, load_order int, outcome string, bad_rows bigint, first_bad_id bigint, "
        "bad_columns string",
    )


def load_warehouse(
    spark: SparkSession,
    clean_dir: str,
    location: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load the stored clean tables into the warehouse and return a reconciliation report.

    For each table, the report has the input row count and the row counts of the table and its
    quarantine after the load.
    """
    clean_folder = CleanFolder(spark, clean_dir)
    warehouse = Warehouse.at(spark, location)
    load_tables(warehouse, clean_folder.offered, strict=strict)
    return build_load_report(clean_folder, warehouse)


def clean_and_load_warehouse(
    spark: SparkSession,
    raw_dir: str,
    clean_dir: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Write the clean tables that the warehouse needs, then run ``load_warehouse`` on them."""
    archive = RawArchive(spark, raw_dir)
    clean_folder = CleanFolder.at(spark, clean_dir)
    parallel_map(
        spark, lambda dataset: clean_folder.write(archive, dataset), LOADED_DATASETS
    )
    return load_warehouse(spark, clean_folder.folder, location)


def load_warehouse_strict(
    spark: SparkSession, raw_dir: str, location: str | None = None
) -> DataFrame:
    """Load a raw folder, then attempt to reload it in strict mode.

    Returns the result of ``build_strict_report`` with each table's final row count.
    """
    warehouse = load_from_raw(spark, raw_dir, location)
    reader = make_raw_reader(RawArchive(spark, raw_dir))
    try:
        load_tables(warehouse, reader, strict=True)
        report = build_strict_report(
            {table: reader(table.dataset) for table in model.SOURCED_TABLES}
        )
    except RejectedRowsError as error:
        report = error.report
    counts = parallel_map(
        spark, lambda table: (table.name, warehouse.read(table).count()), TABLES
    )
    counts_df = create_small_dataframe(
        spark, counts, "table_name string, rows_stored bigint"
    )
    return report.join(counts_df, "table_name")


def build_load_report(clean_folder: CleanFolder, warehouse: Warehouse) -> DataFrame:
    """Return the input, loaded and rejected row counts for each table."""

    def count_rows(table: Table) -> tuple:
        if table is DIM_DATE:
            n_input = build_date_dimension(warehouse.spark).count()
            n_rejected = 0
        else:
            n_input = clean_folder.table(table.dataset).read().count()
            n_rejected = warehouse.rejected(table).count()
        return (
            table.name,
            TABLES.index(table) + 1,
            n_input,
            warehouse.read(table).count(),
            n_rejected,
        )

    return create_small_dataframe(
        warehouse.spark,
        parallel_map(warehouse.spark, count_rows, TABLES),
        "table_name string, load_order int, rows_offered bigint, rows_loaded bigint, "
        "rows_rejected bigint",
    )


def load_from_raw(
    spark: SparkSession,
    raw_dir: str,
    location: str | None = None,
    tables: Sequence[Table] = TABLES,
) -> Warehouse:
    """Load ``tables`` and the dimensions they depend on directly from a raw folder.

    As long as the raw files are unchanged, calls for the same location are incremental: each loads
    only the tables that earlier calls have not.
    """
    archive = RawArchive(spark, raw_dir)
    warehouse = Warehouse.at(spark, location)
    origin = archive.fingerprint(LOADED_DATASETS) if location else ""
    load_tables(
        warehouse, make_raw_reader(archive), include_dimensions(tables), origin=origin
    )
    return warehouse


def load_dim_date(
    spark: SparkSession, raw_dir: str, location: str | None = None
) -> DataFrame:
    """Load the date dimension (1950 to 2024) and return it with the number of ``races`` per day."""
    archive = RawArchive(spark, raw_dir)
    warehouse = Warehouse.at(spark, location)
    dates_df = load_tables(warehouse, make_raw_reader(archive), [DIM_DATE]).read(
        DIM_DATE
    )
    race_counts_df = Star.from_raw(archive).sql(
        "SELECT date_key, count(*) AS races FROM {dim_race} GROUP BY date_key"
    )
    return dates_df.join(race_counts_df, "date_key", "left").fillna({"races": 0})


def load_dim_circuit(
    spark: SparkSession, raw_dir: str, location: str | None = None
) -> DataFrame:
    """Load the circuit dimension, with typed coordinates and surrogate keys in file order."""
    return _loaded(spark, raw_dir, location, model.DIM_CIRCUIT)


def load_dim_driver(
    spark: SparkSession, raw_dir: str, location: str | None = None
) -> DataFrame:
    """Load the driver dimension, with full names, birth dates and surrogate keys in file order."""
    return _loaded(spark, raw_dir, location, model.DIM_DRIVER)


def load_dim_constructor(
    spark: SparkSession, raw_dir: str, location: str | None = None
) -> DataFrame:
    """Load the constructor dimension, with surrogate keys in file order."""
    return _loaded(spark, raw_dir, location, model.DIM_CONSTRUCTOR)


def load_dim_status(
    spark: SparkSession, raw_dir: str, location: str | None = None
) -> DataFrame:
    """Load the status dimension, categorized as Finished, Accident, Mechanical or Other."""
    return _loaded(spark, raw_dir, location, model.DIM_STATUS)


def load_dim_race(
    spark: SparkSession, raw_dir: str, location: str | None = None
) -> DataFrame:
    """Load the race dimension, with date and circuit foreign keys where they resolve."""
    return _loaded(spark, raw_dir, location, model.DIM_RACE)


def load_fact_results(
    spark: SparkSession, raw_dir: str, location: str | None = None
) -> DataFrame:
    """Load the results, with five foreign keys, typed measures and podium, win and finish flags."""
    return _loaded(spark, raw_dir, location, model.FACT_RESULTS)


def load_fact_qualifying(
    spark: SparkSession, raw_dir: str, location: str | None = None
) -> DataFrame:
    """Load the qualifying rows, with session times in seconds and each car's best time."""
    return _loaded(spark, raw_dir, location, model.FACT_QUALIFYING)


def load_fact_pit_stops(
    spark: SparkSession, raw_dir: str, location: str | None = None
) -> DataFrame:
    """Load the pit stops, with their time of day and durations."""
    return _loaded(spark, raw_dir, location, model.FACT_PIT_STOPS)


def quarantine_rejected_facts(
    spark: SparkSession, raw_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine the fact rows that a load would reject, without loading any table.

    The quarantine keeps all source columns. The returned rows identify each rejected result,
    qualifying row and pit stop, and list its rejection reasons.
    """
    archive = RawArchive(spark, raw_dir)
    warehouse = Warehouse.at(spark, location)
    dimensions = Star.from_raw(archive).tables(model.FACT_RESULTS.linked)

    def quarantine_fact(fact: Table) -> DataFrame:
        quarantine = warehouse.quarantine(fact.name)
        quarantine.replace(
            validate_rows(
                fact, make_raw_reader(archive)(fact.dataset), dimensions
            ).rejected()
        )
        source_id, stop, lap = (
            (fact.natural_id.source, "NULL", "NULL")
            if fact.natural_id
            else ("NULL", "stop", "lap")
        )
        return quarantine.read().selectExpr(
            f"'{fact.dataset}' AS fact",
            f"bigint({source_id}) AS source_id",
            "raceid",
            "driverid",
            f"int({stop}) AS stop",
            f"int({lap}) AS lap",
            "reasons",
        )

    return union_by_name(parallel_map(spark, quarantine_fact, FACTS))


def _load_table(staging: Warehouse, table: Table, source_df: DataFrame | None) -> None:
    target = staging.target(table)
    if table is DIM_DATE:
        target.replace(build_date_dimension(staging.spark))
        return
    validated = validate_rows(table, source_df, staging.read_all(table.linked))
    if table.is_fact:
        target.replace_and_set_aside(
            validated.judged(), partition_by=table.partition_column
        )
        return
    valid_df, _ = run_concurrently(
        staging.spark,
        validated.accepted,
        lambda: target.rejects().replace(validated.rejected()),
    )
    # Write the table last, so its quarantine is complete by the time it is marked as loaded.
    target.replace(valid_df)


def _loaded(
    spark: SparkSession, raw_dir: str, location: str | None, table: Table
) -> DataFrame:
    df = load_from_raw(spark, raw_dir, location, [table]).read(table)
    return df.drop(table.key, *_METADATA_COLUMNS) if table.is_fact else df
