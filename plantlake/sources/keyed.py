"""A persistent table with one row per id, maintained by upserts."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.sources.partitioned import CombineFn, PartitionedTable

_BUCKET_COLUMN = "id_bucket"


class KeyedTable:
    """A merge-on-read table. Upserts append, so their cost depends on batch size, not table size.

    ``merge_fn`` reduces any mix of existing and new rows to one row per ``key``. It is applied to
    each upsert batch, to a bucket's small folders during compaction, and to unmerged rows on read.
    Ids are assigned to buckets in contiguous blocks. Source ids are increasing and updates mostly
    affect recent ones, so an upsert adds few files. Do not change ``buckets`` or ``ids_per_block``
    after the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        key: str,
        merge_fn: CombineFn,
        buckets: int = 256,
        ids_per_block: int = 1_000_000,
    ) -> None:
        self.stored = PartitionedTable(
            spark, path, f"{ddl}, {_BUCKET_COLUMN} bigint", _BUCKET_COLUMN
        )
        self._reduce = merge_fn
        self._bucket = F.expr(f"pmod({key} div {ids_per_block}, {buckets})")

    def read(self) -> DataFrame:
        return self.stored.read_combined(self._one_per_key).drop(_BUCKET_COLUMN)

    def upsert(self, df: DataFrame, note: Any = None) -> None:
        """Upsert ``df``. This invalidates DataFrames read before the previous upsert."""
        self.stored.free_retired()
        self.stored.append(
            df.withColumn(_BUCKET_COLUMN, self._bucket), self._one_per_key, note
        )

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        return self._reduce(df.drop(_BUCKET_COLUMN)).withColumn(
            _BUCKET_COLUMN, self._bucket
        )
