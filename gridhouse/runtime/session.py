"""SparkSession creation and the recommended settings for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle for the downstream operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Fact tables have one partition per season, too few to justify a distributed listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # The JVM does not JIT-compile larger methods, and split-up code is faster than interpreted code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_LOAD_SETTINGS = RECOMMENDED_SETTINGS | {
    # Use a shuffled hash join for key lookups when a dimension's partitions are small, to avoid
    # sorting the fact table once per dimension.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Generated methods that read many string columns are slow even well below the JVM's limit.
    "spark.sql.codegen.hugeMethodLimit": "5000",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a tuned session. The Spark UI is disabled unless enabled in ``settings``."""
    config = {"spark.ui.enabled": "false", **(settings or {})}
    return apply_recommended_settings(
        SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    )


def apply_recommended_settings(spark: SparkSession) -> SparkSession:
    """Apply each recommended setting that is not already set. These do not affect query results."""
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def tuned_for_loading(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that temporarily applies any load settings not already set."""
    unset_keys = [key for key in _LOAD_SETTINGS if spark.conf.get(key, None) is None]
    return temporary_settings(spark, {key: _LOAD_SETTINGS[key] for key in unset_keys})


def is_single_node(spark: SparkSession) -> bool:
    """Return whether the master is local, so all executors share this machine's file system."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings until the context exits. Streaming queries started inside it keep them."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
