"""Lossless RFC 4180 CSV: quotes are escaped by doubling and whitespace is preserved."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plantlake.session import run_concurrently
from plantlake.sources.locations import Journal, Location, ManagedFolder

# Multiline CSV files are not splittable, so cap the number of rows per file.
ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class CsvFormat:
    """UTF-8 CSV that writes null as an empty field and an empty string as a pair of quotes."""

    separator: str = ","
    header: bool = True

    @property
    def _options(self) -> dict[str, str | bool]:
        return {
            "sep": self.separator,
            "header": self.header,
            "encoding": "UTF-8",
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "dateFormat": "yyyy-MM-dd",
            "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        }

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new folder of part files, each with a header if enabled."""
        df.write.options(maxRecordsPerFile=ROWS_PER_FILE, **self._options).csv(path)

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a CSV folder, as strings unless a schema is given. Empty strings become null."""
        return spark.read.options(multiLine=True, **self._options).csv(
            path, schema=schema
        )


class ExportFolder:
    """CSV exports for reporting tools, stored as ``<version>/<table>.csv``.

    Tasks write each version directly to its final path, and it is never moved or modified. The
    latest manifest in ``_current`` maps each table to its current version.
    """

    def __init__(
        self, spark: SparkSession, path: str, csv: CsvFormat = CsvFormat()
    ) -> None:
        self.spark = spark
        self.root = Location(spark, path)
        self.csv = csv
        self._current = Journal(self.root / "_current")

    def tables(self) -> list[str]:
        return sorted(self._editions())

    def folder(self, table: str) -> Location:
        return self.root / self._editions()[table] / f"{table}.csv"

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        return self.csv.read(self.spark, self.folder(table).path, schema)

    def write(self, table: str, df: DataFrame) -> str:
        return self.write_all({table: df})[table]

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Export tables and return their paths. Previous exports are superseded atomically, and
        only after all writes succeed."""
        if invalid_names := [table for table in tables if "/" in table]:
            raise ValueError(f"{invalid_names[0]!r} cannot name an export.")
        version_folder = ManagedFolder(self.root, f"{datetime.now(UTC):%Y%m%dT%H%M%S}-")
        paths = {table: (version_folder / f"{table}.csv").path for table in tables}
        run_concurrently(
            self.spark,
            lambda table: self.csv.write(tables[table], paths[table]),
            tables,
        )
        self._current.append(
            self._editions() | dict.fromkeys(tables, version_folder.name)
        )
        return paths

    def _editions(self) -> dict[str, str]:
        return self._current.latest() or {}
