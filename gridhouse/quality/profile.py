"""Data profiling for raw datasets: shape, data types, null counts and duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridhouse.functions.text import is_missing, literal, quoted
from gridhouse.operators.frames import aggregate, union_by_name
from gridhouse.runtime.threads import parallel_map
from gridhouse.sources.csv import LINE_NUMBER
from gridhouse.sources.raw import DATASETS, UPDATES_DATASET, RawArchive


def profile(df: DataFrame, max_columns: int = 20) -> DataFrame:
    """Profile a DataFrame in a single scan and return the columns with the most nulls.

    Missing-value markers count as nulls. Rows are duplicates if their raw values match in every
    column except the line number.
    """
    data_columns = [quoted(name) for name in df.columns if name != LINE_NUMBER]
    line_number_nulls = (
        f"count_if({LINE_NUMBER} IS NULL)" if LINE_NUMBER in df.columns else "0"
    )
    distinct_df = aggregate(
        df, data_columns, _copies="count(*)", _unnumbered=line_number_nulls
    )

    def build_stats_sql(ordinal: int, name: str, dtype: str) -> str:
        null_condition = (
            is_missing(quoted(name)) if dtype == "string" else f"{quoted(name)} IS NULL"
        )
        null_count = (
            "_unnumbered"
            if name == LINE_NUMBER
            else f"if({null_condition}, _copies, 0)"
        )
        return (
            f"struct(-coalesce(sum({null_count}), 0) AS minus_nulls, {ordinal} AS column_no, "
            f"{literal(name)} AS column_name, '{dtype}' AS data_type)"
        )

    stats_sql = ", ".join(
        build_stats_sql(ordinal, *column) for ordinal, column in enumerate(df.dtypes, 1)
    )
    summary_df = aggregate(
        distinct_df,
        row_count="coalesce(sum(_copies), 0)",
        duplicate_rows="coalesce(sum(_copies - 1), 0)",
        shown=f"slice(sort_array(array({stats_sql})), 1, {max_columns})",
    )
    return summary_df.selectExpr(
        "*", "posexplode(shown) AS (position, listed)"
    ).selectExpr(
        "listed.column_name",
        "listed.column_no",
        "listed.data_type",
        "-listed.minus_nulls AS null_count",
        "position + 1 AS null_rank",
        "row_count",
        f"{len(df.columns)} AS column_count",
        "duplicate_rows",
    )


def profile_folder(spark: SparkSession, raw_dir: str, prefix: str = "") -> DataFrame:
    """Profile every dataset in a folder whose file name starts with ``prefix``."""
    archive = RawArchive(spark, raw_dir, prefix=prefix)
    return _profile_datasets(archive, list(archive.paths))


def profile_raw_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile the known racing datasets present in a folder, excluding the updates dataset."""
    archive = RawArchive(spark, raw_dir)
    return _profile_datasets(
        archive, [n for n in DATASETS if n in archive.paths and n != UPDATES_DATASET]
    )


def _profile_datasets(archive: RawArchive, datasets: Sequence[str]) -> DataFrame:
    def profile_dataset(dataset: str) -> DataFrame:
        table_name_expr = f"{literal('raw_' + dataset)} AS table_name"
        return profile(archive.read(dataset)).selectExpr(table_name_expr, "*")

    return union_by_name(parallel_map(archive.spark, profile_dataset, datasets))
