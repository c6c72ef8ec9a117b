"""Unique key, not-null and foreign key audits, run on raw data before a load."""

from pyspark.sql import DataFrame, SparkSession

from gridhouse.cleaning.rules import Cleaner, get_cleaner
from gridhouse.functions.text import cleaned
from gridhouse.model import DIM_RACE, LOADED_DATASETS, SOURCED_TABLES, Table
from gridhouse.operators.frames import aggregate, union_by_name
from gridhouse.plans.rows import parse_source_rows
from gridhouse.runtime.scratch import materialize
from gridhouse.runtime.threads import parallel_map
from gridhouse.sources.csv import LINE_NUMBER
from gridhouse.sources.raw import RawArchive

# Natural ids and composite keys that should be unique in each dataset.
UNIQUE_KEYS = {
    "circuits": ["circuitid"],
    "drivers": ["driverid"],
    "constructors": ["constructorid"],
    "status": ["statusid"],
    "races": ["raceid"],
    "results": ["resultid", "raceid,driverid"],
    "qualifying": ["qualifyid", "raceid,driverid"],
    "pit_stops": ["raceid,driverid,stop"],
    "lap_times": ["raceid,driverid,lap"],
}

# Columns the warehouse requires in each dataset, in addition to the source's own key columns.
NOT_NULL_COLUMNS = {
    "circuits": ["circuitref", "name"],
    "drivers": ["driverref"],
    "constructors": ["constructorref", "name"],
    "status": ["status"],
    "races": ["year", "round", "name"],
    "results": ["raceid", "driverid", "constructorid", "statusid"],
    "qualifying": ["raceid", "driverid", "constructorid"],
    "pit_stops": ["stop", "lap"],
}


def audit_unique_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each key value that occurs more than once.

    ``versions`` is the number of distinct rows per key after text cleaning: 1 means exact
    duplicates, more means conflicting records. Keys are counted first, so only rows with a
    duplicate key are cleaned and compared.
    """
    archive = RawArchive(spark, raw_dir)
    parallel_map(spark, archive.read, UNIQUE_KEYS)

    def audit_key(dataset_key: tuple[str, str]) -> DataFrame:
        dataset, key_columns = dataset_key
        df = archive.read(dataset).drop(LINE_NUMBER)
        key = key_columns.split(",")
        counts_df = aggregate(df.dropna(subset=key), key, row_count="count(*)")
        duplicates_df = df.join(materialize(counts_df.filter("row_count > 1")), key)
        versions_df = Cleaner().tidy_text(duplicates_df).distinct()
        return aggregate(
            versions_df, [*key, "row_count"], versions="count(*)"
        ).selectExpr(
            f"'raw_{dataset}' AS table_name",
            f"'{key_columns}' AS key_columns",
            f"concat_ws(',', {key_columns}) AS key_value",
            "row_count",
            "versions",
        )

    dataset_keys = [
        (dataset, key) for dataset, keys in UNIQUE_KEYS.items() for key in keys
    ]
    return union_by_name(parallel_map(spark, audit_key, dataset_keys))


def audit_required_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the missing values in each required column, among the rows that pass cleaning."""
    archive = RawArchive(spark, raw_dir)

    def count_nulls(dataset: str) -> DataFrame:
        df = get_cleaner(dataset).kept_rows(archive.read(dataset))
        dtypes = dict(df.dtypes)
        null_counts_sql = ", ".join(
            f"'{name}', count_if({cleaned(name) if dtypes[name] == 'string' else name} IS NULL)"
            for name in NOT_NULL_COLUMNS[dataset]
        )
        return aggregate(
            df,
            table_name=f"'raw_{dataset}'",
            rows_checked="count(*)",
            nulls=f"map({null_counts_sql})",
        )

    return (
        union_by_name(parallel_map(spark, count_nulls, NOT_NULL_COLUMNS))
        .selectExpr("*", "explode(nulls) AS (column_name, null_rows)")
        .select("table_name", "column_name", "rows_checked", "null_rows")
        .selectExpr("*", "null_rows = 0 AS passed")
    )


def audit_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the unresolved foreign keys in races and facts, with their referencing row counts.

    ``reason`` is ``unknown`` if the id does not exist, ``rejected`` if the referenced row is
    invalid, and ``undated`` for a race outside the calendar.
    """
    archive = RawArchive(spark, raw_dir)

    def get_foreign_keys(table: Table) -> DataFrame:
        stack_args = ", ".join(
            f"'{link.source}', {link.source}" for link in table.links
        )
        return archive.read(table.dataset).selectExpr(
            f"'raw_{table.dataset}' AS table_name",
            f"stack({len(table.links)}, {stack_args}) AS (column_name, ref_id)",
        )

    def get_dimension_keys(table: Table) -> DataFrame:
        source_df = get_cleaner(table.dataset).kept_rows(archive.read(table.dataset))
        valid_state = (
            "if(date_key IS NULL, 'undated', 'found')"
            if table is DIM_RACE
            else "'found'"
        )
        return parse_source_rows(table, source_df, {}).selectExpr(
            f"'{table.natural_id.source}' AS column_name",
            f"{table.natural_id.name} AS ref_id",
            f"if({table.is_complete}, {valid_state}, 'rejected') AS state",
        )

    parallel_map(spark, archive.read, LOADED_DATASETS)
    foreign_keys_df = union_by_name(
        get_foreign_keys(table) for table in SOURCED_TABLES if table.links
    )
    dim_keys_df = union_by_name(
        get_dimension_keys(table) for table in SOURCED_TABLES if not table.is_fact
    )
    group_columns = ["table_name", "column_name", "ref_id"]
    return (
        aggregate(
            foreign_keys_df.filter("ref_id IS NOT NULL"),
            group_columns,
            row_count="count(*)",
        )
        .join(dim_keys_df, ["column_name", "ref_id"], "left")
        .selectExpr(*group_columns, "coalesce(state, 'unknown') AS reason", "row_count")
        .filter("reason != 'found'")
    )
