"""Row selection: deduplication, top-N and random sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.functions.text import quoted


def deduplicate(
    df: DataFrame, key: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Keep one arbitrary row per key, repartitioning first if ``num_partitions`` is given."""
    partitioned_df = (
        df.repartition(num_partitions, *map(quoted, key)) if num_partitions else df
    )
    return partitioned_df.dropDuplicates(list(key))


def first_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key. Tied rows must be exact duplicates.

    Partial aggregation reduces the rows of a skewed key before the shuffle.
    """
    return _one_per_key(df, key, "min_by", order_by)


def last_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key. Tied rows must be exact duplicates."""
    return _one_per_key(df, key, "max_by", order_by)


def _one_per_key(
    df: DataFrame, key: Sequence[str], agg_func: str, order_by: str
) -> DataFrame:
    # Aggregate the key like any other column so that a downstream join on it gets its own
    # shuffle, which is the only place where adaptive query execution can split a skewed key.
    group_keys = {f"_key{index}": quoted(name) for index, name in enumerate(key)}
    agg_cols = [
        F.expr(f"{agg_func}({name}, {order_by}) AS {name}")
        for name in map(quoted, df.columns)
    ]
    grouped = df.groupBy(
        *(F.expr(f"{name} AS {alias}") for alias, name in group_keys.items())
    )
    return grouped.agg(*agg_cols).drop(*group_keys)


def top_n(df: DataFrame, n: int, *order_by: str) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order_by`` order, numbered from 1 as ``place``.

    Each partition computes a local top-N, so only those rows are merged in a single task.
    """
    top_df = df.orderBy(*map(F.expr, order_by)).limit(n)
    sort_struct = f"struct(struct({', '.join(order_by)}) AS key, struct(*) AS content)"
    collected_df = top_df.selectExpr(
        f"sort_array(collect_list({sort_struct})) AS ranked"
    )
    return collected_df.selectExpr("posexplode(ranked)").selectExpr(
        "col.content.*", "pos + 1 AS place"
    )


def sample(df: DataFrame, size: int, *, key: str, copies: str, seed: int) -> DataFrame:
    """Sample ``size`` rows without replacement, where ``copies`` gives each row's frequency.

    Each copy gets an exponentially distributed arrival time and the earliest are selected. Times
    are derived from a hash of the unique ``key``, so the sample is independent of partitioning and
    task retries. Only rows with an early first arrival can be selected, so only those are shuffled
    and exploded. The input is scanned twice, first to compute the population size.
    """

    def build_interarrival_sql(copy_index: str) -> str:
        uniform = f"(shiftrightunsigned(xxhash64({seed}, {key}, {copy_index}), 11) + 1) / pow(2, 53)"
        return f"-ln({uniform}) / ({copies} - {copy_index})"

    arrivals_df = df.selectExpr("*", f"{build_interarrival_sql('0L')} AS _first")
    population_size = df.selectExpr(f"coalesce(sum({copies}), 0)").first()[0]
    # Oversample so that the probability of getting fewer than ``size`` copies is below 1e-20.
    expected_count = size + 10 * math.sqrt(size) + 100
    if population_size > expected_count:
        arrivals_df = arrivals_df.filter(
            F.col("_first") <= -math.log1p(-expected_count / population_size)
        )
    candidates_df = arrivals_df.orderBy("_first", key).limit(size)
    return (
        candidates_df.selectExpr(
            "*", f"explode(sequence(0L, least({copies}, {size}) - 1)) AS _copy"
        )
        .selectExpr(
            "*",
            f"sum({build_interarrival_sql('_copy')}) OVER (PARTITION BY {key} ORDER BY _copy) AS _time",
        )
        .orderBy("_time", key)
        .limit(size)
        .drop("_first", "_copy", "_time", copies)
    )
