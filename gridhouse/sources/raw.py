"""Reader for the raw archive, a folder with one CSV or Parquet dataset per record type."""

import re
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridhouse.functions.kinds import parse_plain_integer
from gridhouse.functions.text import quoted
from gridhouse.runtime import files
from gridhouse.sources.csv import LINE_NUMBER, MULTILINE_SETTING, CsvDataset

UPDATES_DATASET = "result_updates"

_OUTCOME_COLUMNS = """resultid raceid driverid constructorid number grid position positiontext
    positionorder points laps time milliseconds fastestlap"""
_RESULT_COLUMNS = f"{_OUTCOME_COLUMNS} rank fastestlaptime fastestlapspeed statusid"

# The columns of the known datasets, in file order.
_DATASET_COLUMNS = {
    "results": _RESULT_COLUMNS,
    UPDATES_DATASET: f"updateid issued_at {_RESULT_COLUMNS}",
    "sprint_results": f"{_OUTCOME_COLUMNS} fastestlaptime statusid",
    "qualifying": "qualifyid raceid driverid constructorid number position q1 q2 q3",
    "pit_stops": "raceid driverid stop lap time duration milliseconds",
    "lap_times": "raceid driverid lap position time",
    "races": """raceid year round circuitid name date time url fp1_date fp1_time fp2_date
        fp2_time fp3_date fp3_time quali_date quali_time sprint_date sprint_time""",
    "drivers": "line_no driverid driverref number code forename surname dob nationality url",
    "constructors": "line_no constructorid constructorref name nationality url",
    "circuits": "line_no circuitid circuitref name location country lat lng alt url",
    "status": "statusid status",
    "seasons": "year url",
}
DATASETS = tuple(_DATASET_COLUMNS)

# Types of the columns that are neither IDs nor strings.
_TYPE_OVERRIDES = {
    UPDATES_DATASET: {"issued_at": "timestamp_ntz"},
    "pit_stops": {"stop": "int", "lap": "int"},
    "lap_times": {"lap": "int", "position": "int"},
    "races": {"year": "int", "round": "int"},
    "seasons": {"year": "bigint"},
}

# A few hundred thousand narrow rows, which expand to about 50x this size in a hash table.
GROUPED_BYTES_PER_TASK = 2**22

_DATASET_NAME_PATTERN = re.compile(
    r"(raw_)?(?P<dataset>[^._].*)\.(csv|parquet)", re.IGNORECASE
)


def column_type(dataset: str, column: str) -> str:
    """Return the Spark type of a raw column. Also works for unknown datasets."""
    is_id = column == LINE_NUMBER or (column.endswith("id") and column != "grid")
    return _TYPE_OVERRIDES.get(dataset, {}).get(column, "bigint" if is_id else "string")


def declared_columns(dataset: str) -> dict[str, str]:
    """Return the type of each column of a known dataset, in file order."""
    return {
        column: column_type(dataset, column)
        for column in _DATASET_COLUMNS[dataset].split()
    }


def declared_schema(dataset: str) -> str:
    """Return the schema of a known dataset as a DDL string."""
    return ", ".join(
        f"`{name}` {dtype}" for name, dtype in declared_columns(dataset).items()
    )


def needs_line_numbers(dataset: str) -> bool:
    """Return whether a dataset needs line numbers to track its source row order."""
    return LINE_NUMBER in _DATASET_COLUMNS.get(dataset, "")


class RawArchive:
    """A folder of raw datasets, each a file or folder named ``<name>.csv`` or ``<name>.parquet``.

    A leading ``raw_`` is stripped from the name. If the folder is shared with other data, use
    ``prefix`` to include only entries that start with it. ``multiline_csv`` allows line breaks in
    CSV values and defaults to the session setting ``spark.gridhouse.csv.multiline``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        prefix: str = "",
        multiline_csv: bool | None = None,
        skip_malformed: bool = False,
    ):
        if multiline_csv is None:
            multiline_csv = spark.conf.get(MULTILINE_SETTING, "false").lower() == "true"
        self.spark = spark
        self.folder = folder
        self._prefix = prefix
        self._multiline_csv = multiline_csv
        self._skip_malformed = skip_malformed
        self._opened: dict[str, DataFrame] = {}

    @cached_property
    def paths(self) -> dict[str, str]:
        """Dataset paths, keyed by lowercase dataset name."""
        entries = [
            n
            for n in files.list_names(self.spark, self.folder)
            if n.startswith(self._prefix)
        ]
        paths = {}
        for match in filter(None, map(_DATASET_NAME_PATTERN.fullmatch, entries)):
            dataset = match["dataset"].lower()
            if dataset in paths:
                raise ValueError(f"{self.folder} holds the dataset {dataset} twice.")
            paths[dataset] = files.join(self.folder, match.string)
        return paths

    @cached_property
    def csv(self) -> dict[str, CsvDataset]:
        """CSV datasets, keyed by dataset name."""
        return {
            dataset: CsvDataset(self.spark, path, self._multiline_csv)
            for dataset, path in self.paths.items()
            if path.lower().endswith(".csv")
        }

    def read(self, dataset: str) -> DataFrame:
        """Read a raw dataset, adding line numbers to CSV datasets that need them."""
        if dataset not in self._opened:
            self._opened[dataset] = self._open(dataset)
        return self._opened[dataset]

    def header(self, dataset: str) -> list[str]:
        """Return the column names in a dataset's source files."""
        return (
            self.csv[dataset] if dataset in self.csv else self.read(dataset)
        ).columns

    def grouping_tasks(self, dataset: str) -> int | None:
        """Return the task count for aggregating a dataset, or None if it is too small to tune.

        Spark sizes tasks by compressed bytes, which would give each task millions of narrow rows.
        """
        num_tasks = (
            files.get_size_bytes(self.spark, self.paths[dataset])
            // GROUPED_BYTES_PER_TASK
        )
        return (
            max(num_tasks + 1, self.spark.sparkContext.defaultParallelism)
            if num_tasks
            else None
        )

    def fingerprint(self, datasets: Collection[str]) -> str:
        """Return a fingerprint of the datasets' file paths, sizes and modification times."""
        paths = [path for dataset, path in self.paths.items() if dataset in datasets]
        files_df = self.spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True
        )
        hash_expr = "concat_ws('-', count(*), hex(bit_xor(xxhash64(path, length, modificationTime))))"
        return files_df.selectExpr(hash_expr).first()[0]

    def _open(self, dataset: str) -> DataFrame:
        if dataset not in self.paths:
            raise FileNotFoundError(f"{self.folder} holds no dataset named {dataset}.")
        if dataset not in self.csv:
            return self.spark.read.parquet(self.paths[dataset])
        csv = self.csv[dataset]
        raw_df = csv.rows(
            numbered=needs_line_numbers(dataset), skip_malformed=self._skip_malformed
        )
        cast_exprs = [
            f"{_typed(n, column_type(dataset, n))} AS {quoted(n)}" for n in csv.columns
        ]
        return raw_df.selectExpr(*cast_exprs, *raw_df.columns[len(cast_exprs) :])


def _typed(column: str, data_type: str) -> str:
    """Return SQL that casts a CSV column to its declared type. Invalid values become null."""
    if data_type in ("int", "bigint"):
        return parse_plain_integer(quoted(column), data_type)
    return f"try_cast({quoted(column)} AS {data_type})"
