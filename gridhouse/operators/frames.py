"""Helpers for creating, aggregating, unioning and comparing DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def aggregate(
    rows: DataFrame, group_by: Sequence[str] = (), /, **agg_exprs: str
) -> DataFrame:
    """Group by the ``group_by`` expressions and compute one named SQL aggregate per keyword."""
    columns = [F.expr(f"{expr} AS `{name}`") for name, expr in agg_exprs.items()]
    return rows.groupBy(*(F.expr(key) for key in group_by)).agg(*columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, via Arrow so it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def compare_dataframes(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Run a null-safe comparison on all columns in a single shuffle, counting duplicates.

    Returns one row: ``left_rows``, ``right_rows`` and ``rows_differing``, the number of rows
    found on only one side.
    """
    combined_df = left_df.selectExpr("*", "true AS _left").unionByName(
        right_df.selectExpr("*", "false AS _left")
    )
    counts_df = aggregate(
        combined_df,
        [f"`{name}`" for name in left_df.columns],
        _on_left="count_if(_left)",
        _on_right="count_if(NOT _left)",
    )
    return aggregate(
        counts_df,
        left_rows="coalesce(sum(_on_left), 0)",
        right_rows="coalesce(sum(_on_right), 0)",
        rows_differing="coalesce(sum(abs(_on_left - _on_right)), 0)",
    )
