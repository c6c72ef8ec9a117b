"""Jobs that clean raw datasets and write them as ``<dataset>_clean`` tables.

Each job takes a raw input directory and an output directory, overwrites any previous output, and
returns rows read back from it. If no output directory is given, it writes to scratch space.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridhouse.cleaning.rules import get_cleaner, nullify_tool_markers
from gridhouse.functions.text import quoted
from gridhouse.operators.frames import create_small_dataframe, union_by_name
from gridhouse.runtime import files
from gridhouse.runtime.scratch import create_scratch_folder
from gridhouse.runtime.threads import parallel_map
from gridhouse.sources.csv import CsvDataset, write_csv
from gridhouse.sources.raw import RawArchive
from gridhouse.sources.tables import StoredTable

_CLEAN_SUFFIX = "_clean"


@dataclass(frozen=True)
class CleanFolder:
    """A directory of clean tables."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> "CleanFolder":
        """Return a ``CleanFolder`` for ``folder``, defaulting to a new scratch directory."""
        return cls(spark, folder or create_scratch_folder(spark, "clean"))

    def datasets(self) -> list[str]:
        """List the datasets that have a clean table in this directory."""
        names = files.list_names(self.spark, self.folder)
        return [
            name.removesuffix(_CLEAN_SUFFIX)
            for name in names
            if name.endswith(_CLEAN_SUFFIX)
        ]

    def table(self, dataset: str) -> StoredTable:
        """Return a handle to a dataset's clean table."""
        return StoredTable(self.spark, files.join(self.folder, dataset + _CLEAN_SUFFIX))

    def quarantine(self, dataset: str) -> StoredTable:
        """Return a handle to the quarantine table for a dataset's malformed lines."""
        return StoredTable(self.spark, files.join(self.folder, "quarantine", dataset))

    def write(self, archive: RawArchive, dataset: str, stamp: str = "") -> None:
        """Clean a dataset from the archive and overwrite its clean table."""
        clean_df = get_cleaner(dataset).clean(archive.read(dataset))
        self.table(dataset).replace(clean_df, stamp=stamp)

    def read(self, dataset: str) -> DataFrame:
        """Read a clean table for analysis, without its ``<name>_source`` columns."""
        return (
            self.table(dataset).read().drop(*get_cleaner(dataset).source_text_columns)
        )

    def for_csv(self, dataset: str) -> DataFrame:
        """Read a clean table formatted for CSV export."""
        return get_cleaner(dataset).for_csv(self.table(dataset).read())

    def offered(self, dataset: str) -> DataFrame:
        """Read a clean table with its raw schema restored, for loading into the warehouse."""
        return get_cleaner(dataset).source_columns(self.table(dataset).read())


def clean_raw_folder(
    spark: SparkSession,
    raw_dir: str,
    clean_dir: str | None = None,
    *,
    prefix: str = "",
    multiline_csv: bool | None = None,
    quarantine: bool = False,
) -> DataFrame:
    """Clean every dataset in a raw directory, selecting each cleaner by dataset name.

    A malformed CSV line raises ``MalformedCsvError`` before anything is written. With
    ``quarantine``, it is written to ``quarantine/<dataset>`` instead, with its file and error.

    Returns one row per dataset: the number of rows read and written, the normalised source column
    names, and the number of null cells in those columns after cleaning.
    """
    archive = RawArchive(
        spark,
        raw_dir,
        prefix=prefix,
        multiline_csv=multiline_csv,
        skip_malformed=quarantine,
    )
    target = CleanFolder.at(spark, clean_dir)
    single_line_csvs = {
        dataset: csv for dataset, csv in archive.csv.items() if not csv.multiline
    }
    if not quarantine:
        parallel_map(spark, CsvDataset.require_well_formed, single_line_csvs.values())

    def clean_and_collect_metrics(dataset: str) -> tuple:
        target.write(archive, dataset)
        header = archive.header(dataset)
        null_count_expr = " + ".join(
            f"count_if({quoted(name)} IS NULL)" for name in header
        )
        rows_written, null_count = (
            target.read(dataset).selectExpr("count(*)", null_count_expr).first()
        )
        rows_read = (
            archive.read(dataset).count()
            if get_cleaner(dataset).drops_rows
            else rows_written
        )
        if quarantine and dataset in single_line_csvs:
            target.quarantine(dataset).replace(single_line_csvs[dataset].malformed())
            rows_read += target.quarantine(dataset).read().count()
        return dataset, rows_read, rows_written, ",".join(header), null_count

    return create_small_dataframe(
        spark,
        parallel_map(spark, clean_and_collect_metrics, archive.paths),
        "dataset string, rows_read bigint, rows_written bigint, source_columns string, "
        "null_cells bigint",
    )


def export_clean_csv(spark: SparkSession, clean_dir: str, csv_dir: str) -> None:
    """Export every clean table to ``<dataset>_clean.csv``, for tools that do not read Parquet."""
    source = CleanFolder(spark, clean_dir)
    parallel_map(
        spark,
        lambda name: write_csv(
            source.for_csv(name), files.join(csv_dir, f"{name}{_CLEAN_SUFFIX}.csv")
        ),
        source.datasets(),
    )


def clean_dataset(
    spark: SparkSession, raw_dir: str, dataset: str, clean_dir: str | None = None
) -> DataFrame:
    """Clean a single dataset from a raw directory."""
    target = CleanFolder.at(spark, clean_dir)
    target.write(RawArchive(spark, raw_dir), dataset)
    return target.read(dataset)


def clean_races(
    spark: SparkSession, raw_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Clean races, validate the date and start time, and add ``date_text`` and ``year_round``."""
    return clean_dataset(spark, raw_dir, "races", clean_dir)


def clean_drivers(
    spark: SparkSession, raw_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Clean drivers, keep the first row per id and add the full name."""
    return clean_dataset(spark, raw_dir, "drivers", clean_dir)


def clean_constructors(
    spark: SparkSession, raw_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Clean constructors and keep the first row per id."""
    return clean_dataset(spark, raw_dir, "constructors", clean_dir)


def clean_circuits(
    spark: SparkSession, raw_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Clean circuits and keep the first row per id."""
    return clean_dataset(spark, raw_dir, "circuits", clean_dir)


def clean_results(
    spark: SparkSession, raw_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Clean race results and parse their six numeric columns."""
    return clean_dataset(spark, raw_dir, "results", clean_dir)


def clean_pit_stops(
    spark: SparkSession, raw_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate pit stops, and add the duration in seconds."""
    return clean_dataset(spark, raw_dir, "pit_stops", clean_dir)


def clean_lap_times(
    spark: SparkSession, raw_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Drop exact duplicate laps and add the lap time in seconds. Whitespace is not trimmed."""
    return clean_dataset(spark, raw_dir, "lap_times", clean_dir)


def clean_qualifying(
    spark: SparkSession, raw_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Drop exact duplicate qualifying rows and add the session times in seconds."""
    return clean_dataset(spark, raw_dir, "qualifying", clean_dir)


def clean_unlisted_dataset(
    spark: SparkSession,
    raw_dir: str,
    clean_dir: str | None = None,
    dataset: str = "sprint_results",
) -> DataFrame:
    """Clean a dataset of any schema that has no dedicated rules. Only string columns change.

    The tool that produced it is unknown, so ``TOOL_MARKERS`` values are also treated as null.
    """
    raw_df = nullify_tool_markers(RawArchive(spark, raw_dir).read(dataset))
    target = CleanFolder.at(spark, clean_dir)
    target.table(dataset).replace(get_cleaner(dataset).clean(raw_df))
    return target.read(dataset)


def clean_lookup_lists(
    spark: SparkSession, raw_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Clean the status and season lookup tables and return their union as (dataset, id, value)."""
    output_dir = CleanFolder.at(spark, clean_dir).folder
    lookup_columns = {"status": ("statusid", "status"), "seasons": ("year", "url")}

    def clean_lookup(dataset: str) -> DataFrame:
        key_col, value_col = lookup_columns[dataset]
        clean_df = clean_dataset(spark, raw_dir, dataset, output_dir)
        return clean_df.selectExpr(
            f"'{dataset}' AS dataset", f"{key_col} AS id", f"{value_col} AS value"
        )

    return union_by_name(parallel_map(spark, clean_lookup, lookup_columns))
