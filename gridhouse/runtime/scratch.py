"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are written there as Parquet. Unlike cached blocks, they survive executor
loss and give Spark accurate size statistics for choosing a join strategy.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridhouse.runtime import files
from gridhouse.runtime.session import is_single_node, temporary_settings

Materializer = Callable[[DataFrame], DataFrame]

_SCOPE_SETTING = "spark.gridhouse.scratch.scope"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared folder that is deleted on application exit, and return its path."""
    folder = files.ManagedFolder(spark, _get_scratch_root(spark), prefix)
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space and read them back, truncating their lineage."""
    return _materialize(
        rows.sparkSession, rows, create_scratch_folder(rows.sparkSession, "rows")
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose files are deleted when the context exits."""
    folder = files.ManagedFolder(spark, _get_scratch_root(spark), "work")
    try:
        yield lambda rows: _materialize(
            spark, rows, files.join(folder.path, uuid4().hex)
        )
    finally:
        folder.remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch data that the session created within the context.

    This limits storage use in long-running sessions. Write or collect results before exiting.
    """
    folder = files.ManagedFolder(spark, _get_scratch_root(spark), "scope")
    try:
        with temporary_settings(spark, {_SCOPE_SETTING: folder.path}):
            yield
    finally:
        folder.remove()


def _materialize(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    if scope_dir := spark.conf.get(_SCOPE_SETTING, None):
        return scope_dir
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_node(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridhouse-"))
    return sc.getCheckpointDir()
