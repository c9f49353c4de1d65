"""Data lake layers: folders of tables, each stored as immutable Parquet versions.

A version is stored in ``<layer>/<table>/version=<yyyyMMddTHHmmss>``. It is visible only once its
commit marker exists, which is written last and contains the schema. Readers use the version whose
name sorts last.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from plantlake.functions.times import Period, date_to_key
from plantlake.session import (
    TABLE_CODEC,
    configure_session,
    write_and_reload,
    new_scratch_path,
)
from plantlake.sources.csv_files import CsvFormat, ExportFolder
from plantlake.sources.locations import Journal, Location

VERSION_FORMAT = "%Y%m%dT%H%M%S"
# Partition column derived from the month of date_sk. It is hidden from readers.
MONTH_PARTITION_COLUMN = "month_sk"

_VERSION_FOLDER_PATTERN = re.compile(r"version=(\d{8}T\d{6})")
_COMMIT_MARKER = "_FINISHED"
_KEYED_WITH = "_KEYED_WITH"


class VersionExistsError(FileExistsError):
    """Raised on an attempt to overwrite a committed version."""


class NoVersionError(LookupError):
    """Raised when a table has no matching committed version."""


def _escape_table_name(table: str) -> str:
    """Escape a table name as a single, non-hidden path segment."""
    escaped = quote(table, safe="") or "%"
    return f"%{ord(escaped[0]):02X}{escaped[1:]}" if escaped[0] in "._" else escaped


class Layer:
    """A data lake layer. Supports one writer per table at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = configure_session(spark)
        self.root = Location(spark, path)
        self._holds = Journal(self.root / "_holds")

    def tables(self) -> list[str]:
        """List all tables that have a folder, with or without a committed version."""
        folders = (name for name in self.root.names() if (self.root / name).is_folder())
        return ["" if name == "%" else unquote(name) for name in folders]

    def versions(self, table: str) -> list[str]:
        """List a table's committed versions, oldest first."""
        return [version for version in self._begun(table) if self.has(table, version)]

    def newest(self, table: str) -> str | None:
        """Return a table's latest committed version, if any."""
        return next(
            (name for name in reversed(self._begun(table)) if self.has(table, name)),
            None,
        )

    def has(self, table: str, version: str) -> bool:
        return (self.folder(table, version) / _COMMIT_MARKER).exists()

    def folder(self, table: str, version: str) -> Location:
        return self._table(table) / f"version={version}"

    def read(
        self, table: str, version: str | None = None, period: Period | None = None
    ) -> DataFrame:
        """Read a table version (the latest by default), optionally filtering date_sk to
        ``period``. Files of other versions are not scanned."""
        version = version or self.newest(table)
        schema = self._schema(table, version)
        df = self.spark.read.schema(schema).parquet(self.folder(table, version).path)
        if period:
            df = df.filter(period.covers_key())
        if period and MONTH_PARTITION_COLUMN in schema.names:
            month_range = (
                date_to_key(period.first_day) // 100,
                date_to_key(period.last_day) // 100,
            )
            df = df.filter(F.col(MONTH_PARTITION_COLUMN).between(*month_range))
        columns = [name for name in schema.names if name != MONTH_PARTITION_COLUMN]
        return df if df.columns == columns else df.select(columns)

    def read_history(self, table: str) -> DataFrame:
        """Read all committed versions of a table, with a leading ``version`` column."""
        versions = self.versions(table)
        schema = self._schema(table, max(versions, default=None))
        schema = StructType([StructField("version", StringType()), *schema])
        reader = self.spark.read.schema(schema).option(
            "basePath", self._table(table).path
        )
        paths = (self.folder(table, version).path for version in versions)
        return reader.parquet(*paths).select(schema.names).drop(MONTH_PARTITION_COLUMN)

    def read_all(self, tables: Collection[str]) -> dict[str, DataFrame]:
        """Read the latest version of each table, skipping tables with no committed version."""
        latest = {table: self.newest(table) for table in tables}
        return {
            table: self.read(table, version)
            for table, version in latest.items()
            if version
        }

    def write(
        self,
        table: str,
        df: DataFrame,
        version: str | None = None,
        partition_by: str | None = None,
        keyed_with: Mapping[str, str] | None = None,
        gathered: bool = False,
    ) -> DataFrame:
        """Write a new version, named after the current time by default, and read it back.

        ``keyed_with`` records the table versions that the foreign keys in ``df`` reference. Set
        ``gathered`` to skip the shuffle when each task already holds only a few partition values.
        """
        folder = self._claim(table, version or self._next_version(table))
        if partition_by == MONTH_PARTITION_COLUMN:
            df = df.withColumn(MONTH_PARTITION_COLUMN, F.expr("date_sk div 100"))
        if partition_by and not gathered:
            df = df.hint("rebalance", partition_by)
        reloaded_df = write_and_reload(df, folder.path, partition_by, TABLE_CODEC).drop(
            MONTH_PARTITION_COLUMN
        )
        if keyed_with:
            folder.publish_text(_KEYED_WITH, json.dumps(keyed_with))
        folder.publish_text(_COMMIT_MARKER, df.schema.json())
        return reloaded_df

    def write_versions(
        self, table: str, df: DataFrame, versions: Collection[str], *partition_by: str
    ) -> None:
        """Write several ``versions`` in one job, partitioning ``df`` by its ``version`` column."""
        folders = [self._claim(table, version) for version in versions]
        if folders:
            writer = df.filter(F.col("version").isin(*versions)).write.mode("append")
            writer.partitionBy("version", *partition_by).parquet(
                self._table(table).path
            )
        for folder in folders:
            folder.publish_text(_COMMIT_MARKER, df.drop("version").schema.json())

    def keyed_with(self, table: str, version: str) -> dict[str, str]:
        """Return the table versions that this version's foreign keys reference."""
        metadata_file = self.folder(table, version) / _KEYED_WITH
        return json.loads(metadata_file.read_text()) if metadata_file.exists() else {}

    def keeps_keys(self, table: str, version: str, base_version: str) -> bool:
        """Return whether ``version`` contains all rows of ``base_version``, preserving its keys."""
        if version == base_version:
            return True
        return (
            self.read(table, base_version).subtract(self.read(table, version)).isEmpty()
        )

    def settled(self) -> dict[str, str]:
        """Return each table's latest version, ignoring writes in unfinished ``together`` blocks."""
        versions = self._holds.latest()
        if versions is None:
            versions = {table: self.newest(table) for table in self.tables()}
        return {table: version for table, version in versions.items() if version}

    @contextmanager
    def together(self) -> Iterator[None]:
        """Publish related tables atomically: ``settled`` returns all their new versions or none."""
        self._holds.append(self.settled())
        yield
        self._holds.append(None)

    def _table(self, table: str) -> Location:
        return self.root / _escape_table_name(table)

    def _schema(self, table: str, version: str | None) -> StructType:
        if version is None or not self.has(table, version):
            raise NoVersionError(
                f"Table {table!r} has no finished data in {self.root.path}."
            )
        return StructType.fromJson(
            json.loads((self.folder(table, version) / _COMMIT_MARKER).read_text())
        )

    def _begun(self, table: str) -> list[str]:
        matches = map(_VERSION_FOLDER_PATTERN.fullmatch, self._table(table).names())
        return [match[1] for match in matches if match]

    def _next_version(self, table: str) -> str:
        """Return a version name for now, or for one second after the last version if later."""
        timestamp = datetime.now(UTC).replace(tzinfo=None)
        if existing_versions := self._begun(table):
            last_timestamp = datetime.strptime(existing_versions[-1], VERSION_FORMAT)
            timestamp = max(timestamp, last_timestamp + timedelta(seconds=1))
        return timestamp.strftime(VERSION_FORMAT)

    def _claim(self, table: str, version: str) -> Location:
        """Return the target folder for a new version, backing up any output of a failed write."""
        if not _VERSION_FOLDER_PATTERN.fullmatch(f"version={version}"):
            raise ValueError(f"A version is named yyyyMMddTHHmmss, not {version!r}.")
        if self.has(table, version):
            raise VersionExistsError(f"Table {table!r} already has version {version}.")
        folder = self.folder(table, version)
        if folder.exists():
            backup_name = f"_unfinished-{version}-{uuid.uuid4().hex}"
            folder.move_to(self._table(table) / backup_name)
        return folder


@dataclass(frozen=True)
class Lake:
    """The raw, processed and output layers and the export folder used by the daily job."""

    raw: Layer
    processed: Layer
    output: Layer
    exports: ExportFolder

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str | None = None,
        *,
        raw: str | None = None,
        processed: str | None = None,
        output: str | None = None,
        exports: str | None = None,
        csv: CsvFormat = CsvFormat(),
    ) -> Lake:
        """Open a lake under ``root`` or a new scratch path. Each layer's path can be overridden."""
        root = root or new_scratch_path(spark, "lake")
        return cls(
            Layer(spark, raw or f"{root}/raw"),
            Layer(spark, processed or f"{root}/processed"),
            Layer(spark, output or f"{root}/output"),
            ExportFolder(spark, exports or f"{root}/exports", csv),
        )

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark
