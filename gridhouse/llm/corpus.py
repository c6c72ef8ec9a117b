"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridhouse.runtime import files
from gridhouse.runtime.scratch import Materializer, materialize
from gridhouse.runtime.session import temporary_settings

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Delete shuffle files once their result is written, and send small Arrow batches to Python workers.
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_SLICES_PER_PARTITION = 4
_SAMPLE_HASH_RANGE = 2**62


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(files.join(corpus_dir, f"{name}.parquet"))


def text_or_empty(column: str | Column = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def word_count(column: str = "text") -> Column:
    """Return the number of words in a text column, 0 for null."""
    return F.regexp_count(text_or_empty(column), F.lit(WORD_PATTERN)).cast("long")


def row_as_struct() -> Column:
    """Pack all columns into a ``doc`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("doc")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` maps to ``fold``. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def checkpoint(df: DataFrame, materializer: Materializer = materialize) -> DataFrame:
    """Materialize ``df`` in the shared directory, and clean up its upstream shuffle files."""
    with temporary_settings(df.sparkSession, _LOW_FOOTPRINT_CONF):
        return materializer(df)


def bounded_sample(
    df: DataFrame, hash_key: Column, sample_size: int, total_rows: int
) -> DataFrame:
    """Sample at most ``sample_size`` of the ``total_rows`` rows, ordered by ``hash_key``.

    A prefilter keeps about twice that many rows, so the final sort does not grow with the input.
    """
    sample_key = F.pmod(hash_key, F.lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, (2 * sample_size + 100) / max(total_rows, 1))
    return (
        df.filter(sample_key <= int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(sample_key)
        .limit(sample_size)
    )


def add_shuffled_offsets(
    df: DataFrame, sizes_df: DataFrame, group_col: str, size: Column
) -> DataFrame:
    """Add ``before``, each group's exclusive running total of ``size``, ordered by ``key``.

    ``key`` is a 64-bit hash whose ranges split a group of any size into even slices. Slice totals
    come from ``sizes_df``, a narrow projection of ``df``, so ``df`` is read and shuffled only once.
    The result does not depend on the number of slices. ``group_col`` must not contain nulls.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = (num_partitions * _SLICES_PER_PARTITION - 1).bit_length()
    slice_id = F.shiftright("key", 64 - slice_bits).alias("slice")

    def sum_preceding(
        value: Column, partition_cols: list[str], order_col: str
    ) -> Column:
        window = (
            Window.partitionBy(partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    totals_df = sizes_df.groupBy(group_col, slice_id).agg(F.sum(size).alias("total"))
    slice_offset = sum_preceding(F.col("total"), [group_col], "slice").alias("carry")
    return (
        df.select("*", slice_id)
        .join(totals_df.select(group_col, "slice", slice_offset), [group_col, "slice"])
        .withColumn(
            "before", F.col("carry") + sum_preceding(size, [group_col, "slice"], "key")
        )
        .drop("slice", "carry")
    )
