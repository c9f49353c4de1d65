"""Reader for deliveries: folders with one ``<table>.parquet`` per export, plus API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantlake.functions.measures import present
from plantlake.schemas import API_ONLY_TABLES, PAYLOADS, RAW_TABLES, RawTable
from plantlake.session import run_concurrently, configure_session
from plantlake.sources.locations import Location
from plantlake.sources.payloads import get_latest_records, get_latest_versions

# Tables with optional descriptive columns. Columns missing from the files are omitted downstream.
MASTER_TABLES = (
    "factories",
    "machines",
    "operators",
    "production_lines",
    "production_orders",
    "sensors",
)


class Delivery:
    """Reads each table from a single file or a folder of files, using its declared schema."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = configure_session(spark)
        self.root = Location(spark, path)
        if not self.root.exists():
            raise FileNotFoundError(f"There is no delivery at {path}.")

    def payloads(self) -> DataFrame:
        """Read the API responses: payload_id, run_at and the body as a string."""
        return self._read(PAYLOADS)

    def table(self, name: str) -> DataFrame:
        """Read a raw table with all declared columns. API-only tables use their latest version."""
        if name not in API_ONLY_TABLES:
            return self._read(RAW_TABLES[name])
        df = self._newest(name)
        return (
            self.spark.createDataFrame([], RAW_TABLES[name].ddl) if df is None else df
        )

    def planning(self, table: RawTable) -> DataFrame:
        """Read a planning table's rows that have an id. Return no rows if the table is missing."""
        if not self._location(table).exists():
            return self.spark.createDataFrame([], table.ddl)
        return self._read(table).filter(present(table.id_column))

    def find(self, name: str) -> DataFrame | None:
        """Read a raw table, omitting missing optional columns. Return None if not delivered."""
        if name in API_ONLY_TABLES:
            return self._newest(name) if self._location(PAYLOADS).exists() else None
        table = RAW_TABLES[name]
        if not self._location(table).exists():
            return None
        if name not in MASTER_TABLES:
            return self._read(table)
        source_columns = self.spark.read.parquet(self._location(table).path).columns
        return self._read(table).drop(*(set(table.columns) - set(source_columns)))

    def find_all(
        self, names: tuple[str, ...] = tuple(RAW_TABLES)
    ) -> dict[str, DataFrame]:
        """Read the named raw tables, skipping any that were not delivered."""
        api_tables = [name for name in names if name in API_ONLY_TABLES]
        dfs = run_concurrently(self.spark, self.find, set(names) - set(api_tables))
        if api_tables and self._location(PAYLOADS).exists():
            dfs |= get_latest_versions(self.payloads(), api_tables)
        return {name: dfs[name] for name in names if dfs.get(name) is not None}

    def stream(self, table: RawTable, files_per_batch: int) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream."""
        reader = self.spark.readStream.schema(table.ddl)
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        glob_pattern = f"{self.root.path}/{{{table.name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            glob_pattern
        )

    def _newest(self, name: str) -> DataFrame | None:
        df = get_latest_records(self.payloads(), name)
        return None if df is None else df.drop("version")

    def _location(self, table: RawTable) -> Location:
        return self.root / f"{table.name}.parquet"

    def _read(self, table: RawTable) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self._location(table).path)
