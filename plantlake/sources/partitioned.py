"""A partitioned Parquet table that supports atomic updates to a subset of partitions.

Spark's partition overwrite is not atomic, cannot empty a partition and does not record the last
commit, so a retried merge could double-count rows. Here each commit writes its rows to a new
folder and then publishes a small revision manifest that lists the active partition folders::

    <table>/write=<id>/<column>=<value>/part-*.parquet
    <table>/_revisions/<number>.json
"""

from __future__ import annotations

import json
import operator
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantlake.session import TABLE_CODEC, configure_session
from plantlake.sources.locations import Journal, Location, ManagedFolder

# A partition is identified by its value as a string, or None for null.
Partition = str | None
CombineFn = Callable[[DataFrame], DataFrame]

_HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_REVISIONS_FOLDER = "_revisions"
_WRITE_PREFIX = "write=w"

# An append compacts any partition that spans at least this many folders.
COMPACT_AT = 16

# Filters with more id ranges than this are slow to plan, so neighbouring ranges are merged.
_MAX_ID_RANGES = 64


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _parse_partition_value(folder: str) -> Partition:
    value = folder.rsplit("=", 1)[1]
    return None if value == _HIVE_NULL_PARTITION else value


def build_id_range_filter(
    id_column: str, id_ranges: Iterable[tuple[Any, Any]]
) -> Column:
    """Build a predicate matching all ids in the inclusive ranges. It may also match other ids.

    The predicate is pushed down to the scan, which skips files with no matching ids.
    """
    merged: list[list[Any]] = []
    for low, high in sorted(id_range for id_range in id_ranges if None not in id_range):
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    group_size = len(merged) // _MAX_ID_RANGES + 1
    id_expr = F.col(id_column)
    groups = (
        merged[start : start + group_size]
        for start in range(0, len(merged), group_size)
    )
    predicates = (id_expr.between(group[0][0], group[-1][1]) for group in groups)
    return reduce(operator.or_, predicates, F.lit(False))


def list_unreferenced_folders(table: Location) -> list[str]:
    """List the paths that the latest revision does not reference, for external cleanup.

    Call this only when no write is in progress, as the result includes uncommitted folders.
    """
    manifest = Journal(table / _REVISIONS_FOLDER).latest()
    if manifest is None:
        raise FileNotFoundError(f"There is no table at {table.path}.")
    writes = (write for write in table.names() if write.startswith(_WRITE_PREFIX))
    folders = {
        f"{write}/{name}" for write in writes for name in (table / write).names()
    }
    return sorted(
        (table / folder).path
        for folder in folders - {*manifest["kept"], *manifest["added"]}
    )


class PartitionedTable:
    """A table partitioned by date or bucket number. Supports one writer at a time.

    ``note`` holds the latest commit's metadata, such as a micro-batch id.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str,
    ) -> None:
        self.spark = configure_session(spark)
        self.root = Location(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.note: Any = None
        self._folders: list[str] = []
        self._added: list[str] = []
        self._written: list[ManagedFolder] = []
        self._revisions = self.root / _REVISIONS_FOLDER
        self.revision = 0
        if revision_files := self._revisions.names():
            manifest = json.loads((self._revisions / revision_files[-1]).read_text())
            self.revision = manifest["revision"]
            self.note = manifest["note"]
            self._folders = manifest["kept"] + manifest["added"]
            self._added = manifest["added"]

    @property
    def partitions(self) -> set[Partition]:
        return set(map(_parse_partition_value, self._folders))

    def folders(self, partitions: Collection[Partition]) -> list[str]:
        """Return the folders of the given partitions, relative to the table root."""
        return [
            folder
            for folder in self._folders
            if _parse_partition_value(folder) in partitions
        ]

    def folders_by_partition(self) -> dict[Partition, list[str]]:
        grouped = defaultdict(list)
        for folder in sorted(self._folders):
            grouped[_parse_partition_value(folder)].append(folder)
        return grouped

    def partitions_hit_by(self, rows: DataFrame) -> set[Partition]:
        """Return the existing partitions whose values appear in ``rows``."""
        if not self._folders:
            return set()
        distinct_df = rows.select(self.partition_by).distinct()
        partitions_df = distinct_df.select(F.col(self.partition_by).cast("string"))
        return self.partitions & {partition for (partition,) in partitions_df.collect()}

    def id_spans(
        self, rows: DataFrame, id_column: str
    ) -> dict[Partition, tuple[Any, Any]]:
        """Return the minimum and maximum id in ``rows`` for each partition."""
        bounds_df = rows.groupBy(self.partition_by).agg(
            F.min(id_column), F.max(id_column)
        )
        ranges_df = bounds_df.withColumn(
            self.partition_by, F.col(self.partition_by).cast("string")
        )
        return {partition: (low, high) for partition, low, high in ranges_df.collect()}

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, without listing other partitions' files."""
        return self._scan(
            self._folders if partitions is None else self.folders(partitions)
        )

    def read_combined(self, combine_fn: CombineFn) -> DataFrame:
        """Read a table appended to with ``combine_fn``, reapplying it if fragmented."""
        is_fragmented = len(self._folders) > len(self.partitions)
        return (
            combine_fn(self.read()).select(self.schema.names)
            if is_fragmented
            else self.read()
        )

    def read_last_written(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        return self._scan(self._added)

    def commit(
        self,
        rows: DataFrame | None = None,
        replacing: Collection[str] = (),
        note: Any = None,
        gathered: bool = False,
    ) -> None:
        """Atomically add ``rows`` and remove the folders in ``replacing`` from the manifest.

        Set ``gathered`` to skip the shuffle when each task already holds only a few partition
        values.
        """
        retained = sorted(set(self._folders) - set(replacing))
        added = []
        if rows is not None:
            target = ManagedFolder(self.root, _WRITE_PREFIX)
            rows = rows.select(self.schema.names)
            if not gathered:
                # Rebalancing writes each small partition to one file and splits skewed ones.
                rows = rows.hint("rebalance", self.partition_by)
            rows.write.partitionBy(self.partition_by).parquet(
                target.path, compression=TABLE_CODEC
            )
            added = [f"{target.name}/{name}" for name in target.names()]
            self._written.append(target)
        revision = self.revision + 1
        manifest = {
            "revision": revision,
            "note": note,
            "kept": retained,
            "added": added,
        }
        self._revisions.publish_text(f"{revision:012d}.json", json.dumps(manifest))
        self.revision, self.note, self._folders, self._added = (
            revision,
            note,
            retained + added,
            added,
        )

    def append(
        self,
        rows: DataFrame,
        combine_fn: CombineFn = _identity,
        note: Any = None,
        gathered: bool = False,
    ) -> None:
        """Append ``rows`` after applying ``combine_fn``. Small folders of fragmented partitions are
        compacted in the same commit, so each row is rewritten at most O(log n) times.
        """
        fragmented = (
            group
            for group in self.folders_by_partition().values()
            if len(group) >= COMPACT_AT
        )
        to_compact = [
            folder for group in fragmented for folder in self._small_among(group)
        ]
        self._replace(to_compact, rows, combine_fn, note, gathered)

    def rewrite(
        self,
        partitions: Collection[Partition],
        rows: DataFrame,
        combine_fn: CombineFn = _identity,
        note: Any = None,
    ) -> None:
        """Rewrite ``partitions`` by applying ``combine_fn`` to their existing rows and ``rows``."""
        self._replace(self.folders(partitions), rows, combine_fn, note)

    def free_retired(self) -> None:
        """Delete unreferenced folders written by this instance. Earlier runs' files are kept."""
        active = defaultdict(set)
        for folder in self._folders:
            write, partition = folder.split("/")
            active[write].add(partition)
        for write_dir in self._written:
            write_dir.keep_only(active[write_dir.name])
        self._written = [
            write_dir for write_dir in self._written if active[write_dir.name]
        ]

    def _small_among(self, folders: list[str]) -> list[str]:
        """Select as many folders as possible to compact, none larger than the rest combined."""
        candidates = sorted(((self.root / folder).size(), folder) for folder in folders)
        while candidates and 2 * candidates[-1][0] > sum(
            size for size, _ in candidates
        ):
            candidates.pop()
        return [folder for _, folder in candidates]

    def _replace(
        self,
        folders: list[str],
        rows: DataFrame,
        combine_fn: CombineFn,
        note: Any,
        gathered: bool = False,
    ) -> None:
        union_df = rows.select(self.schema.names)
        if folders:
            union_df = union_df.unionByName(self._scan(folders))
        self.commit(combine_fn(union_df), folders, note, gathered and not folders)

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if folders:
            reader = reader.option("basePath", self.root.path)
        paths = ((self.root / folder).path for folder in folders)
        return reader.parquet(*paths).select(self.schema.names)
