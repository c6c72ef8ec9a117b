"""Helpers for running NumPy code on size-bounded batches in Spark's Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import gridhouse
from gridhouse.llm.corpus import text_or_empty
from gridhouse.runtime import files
from gridhouse.runtime.scratch import create_scratch_folder

# Keep batches small: intermediate arrays use tens of times as much memory as the input text.
BATCH_BYTES = 2**20

Columns = Mapping[str, Any]

_ARCHIVE_NAME = "gridhouse-workers.zip"


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the workers, whether or not it is installed there."""
    if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
        return
    package_dir = Path(gridhouse.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = files.join(create_scratch_folder(spark, "code"), _ARCHIVE_NAME)
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def arrow_safe_text(column: str | Column = "text") -> Column:
    """Sanitize text for Arrow, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def iter_batch_slices(
    values: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Return slices of about ``max_bytes`` over a string or binary array, never splitting a value."""
    sizes = pc.binary_length(values).to_numpy()
    split_indices = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    return map(slice, [0, *split_indices], [*split_indices, len(values)])


def measure_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], Columns],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to batches of the ``text`` column in an Arrow UDF, returning a struct column."""
    ship_library(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @F.arrow_udf(return_type)
    def measure_udf(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(texts[row_slice]), arrow_schema)
            for row_slice in iter_batch_slices(texts, max_bytes)
        ]
        _release_memory()
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return measure_udf(arrow_safe_text())


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields mappings of column names to NumPy or Arrow arrays."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    payload_column: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to record batch slices bounded by the byte size of ``payload_column``."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[row_slice])
            for batch in batches
            for row_slice in iter_batch_slices(batch[payload_column])
        )

    return map_partitions(df, process_slices, schema)


def _release_memory() -> None:
    """Free unused Arrow memory, which reused workers would otherwise hold while NumPy needs it."""
    pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(columns[field.name], field.type) for field in arrow_schema]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
