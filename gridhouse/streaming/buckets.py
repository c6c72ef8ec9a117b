"""Hash-bucketed storage for unbounded streaming state, so a batch reads only what it needs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.sources.tables import StoredTable

DEFAULT_BUCKETS = 16

# IDs mostly increase, so bucketing adjacent IDs together keeps new rows in few buckets per batch.
_LOCALITY_BITS = 8


@dataclass(frozen=True)
class BucketedTable:
    """A table with one row per ``key``, hash-partitioned on the ID in the first key column.

    Choose the bucket ``count`` so that each bucket stays cheap to rewrite. It must not change
    while the table exists.
    """

    table: StoredTable
    key: tuple[str, ...]
    count: int

    def fill(self, df: DataFrame, stamp: str = "") -> None:
        """Overwrite the table with ``df``."""
        bucketed_df = df.withColumn(self._column, self._bucket())
        self.table.replace(bucketed_df, partition_by=self._column, stamp=stamp)

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the distinct buckets that the IDs in ``df`` hash to."""
        return [bucket for (bucket,) in df.select(self._bucket()).distinct().collect()]

    def read(self, buckets: Sequence[int]) -> DataFrame:
        """Read the given buckets, skipping the others through partition pruning."""
        self.table.recover()
        return (
            self.table.read()
            .filter(F.col(self._column).isin(buckets))
            .drop(self._column)
        )

    def upsert(self, df: DataFrame, buckets: Sequence[int]) -> None:
        """Upsert ``df`` by key. All of its rows must belong to the given buckets."""
        if buckets:
            unchanged_df = self.read(buckets).join(df, list(self.key), "left_anti")
            merged_df = unchanged_df.unionByName(df).withColumn(
                self._column, self._bucket()
            )
            self.table.replace_partitions(merged_df, buckets)

    @property
    def _column(self) -> str:
        """The partition column name. It includes the count so reads with a different count fail."""
        return f"bucket_of_{self.count}"

    def _bucket(self) -> Column:
        id_prefix = F.shiftright(self.key[0], _LOCALITY_BITS)
        return F.pmod(F.hash(id_prefix), F.lit(self.count))
