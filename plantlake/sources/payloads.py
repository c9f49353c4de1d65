"""Extract tables from the source API's response payloads.

A body is *valid* if it consists of a single JSON object whose ``tables`` member is an object. Each
array in that object holds the *records* of the table named by its key. The records of one table in
one run form a *version* of that table, named after the run's start time.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.functions.json_values import (
    is_object,
    extract_array,
    extract_arrays,
    flatten_json_column,
)
from plantlake.functions.measures import pushdown_barrier
from plantlake.schemas import RAW_TABLES
from plantlake.session import materialize

# Format of the run start time in a version name.
RUN_NAME_PATTERN = "yyyyMMdd'T'HHmmss"

# Placeholder name shared by all tables without a declared schema.
UNDECLARED = "undeclared"


def version_name() -> Column:
    """Return the version name derived from a response's run start time."""
    return F.date_format("run_at", RUN_NAME_PATTERN).alias("version")


class Runs:
    """Index of the runs in a set of payloads. With about one run per day, it stays small.

    ``stamps`` holds a fingerprint per run, which changes when one of its responses arrives late.
    """

    def __init__(self, payloads: DataFrame) -> None:
        self.payloads = payloads
        checksum = F.hex(F.bit_xor(F.xxhash64("payload_id")))
        fingerprint = F.concat_ws("-", "version", F.count("*"), checksum)
        by_run = payloads.withColumn("version", version_name()).groupBy("version")
        runs = sorted(
            by_run.agg(fingerprint, F.collect_set(F.unix_micros("run_at"))).collect()
        )
        self.stamps: dict[str, str] = {
            name: fingerprint for name, fingerprint, _ in runs
        }
        self._names = {start: name for name, _, starts in runs for start in starts}

    @property
    def names(self) -> list[str]:
        """The version names of the runs, oldest first."""
        return list(self.stamps)

    def responses(self, names: Collection[str]) -> DataFrame:
        """Return the responses of the given runs. Predicate pushdown skips the other bodies."""
        epoch = datetime.fromtimestamp(0, UTC)
        starts = [start for start, name in self._names.items() if name in names]
        run_timestamps = [epoch + timedelta(microseconds=start) for start in starts]
        return self.payloads.filter(F.col("run_at").isin(run_timestamps))

    def backwards(self, first: int = 1) -> Iterator[DataFrame]:
        """Yield the responses of the latest ``first`` runs, then older ones in growing batches.

        Each batch doubles the number of runs covered, so a search for recent data takes few steps
        and scans little of a long history.
        """
        names, offset = self.names[::-1], 0
        while batch := names[offset : offset + max(offset, first)]:
            yield self.responses(batch)
            offset += len(batch)


def extract_record_lists(payloads: DataFrame) -> DataFrame:
    """Return version, table_name and ``records`` (JSON text) per valid body and non-empty table."""
    record_lists = payloads.select(
        version_name(), F.inline(extract_arrays(F.col("body"), "tables"))
    )
    records = pushdown_barrier(F.filter("value", is_object)).alias("records")
    record_lists = record_lists.select(
        "version", F.col("key").alias("table_name"), records
    )
    return record_lists.filter(F.size("records") > 0)


def table_records(payloads: DataFrame, table: str) -> DataFrame:
    """Parse all records of a declared table, with their run_at and version. Supports streaming.

    Fields that are missing or do not match the column type become null; extra fields are ignored.
    """
    element = F.explode(extract_array(F.col("body"), "tables", table)).alias("record")
    elements = payloads.withColumn("version", version_name()).select(
        "run_at", "version", element
    )
    return flatten_json_column(
        elements.filter(is_object(F.col("record"))), "record", RAW_TABLES[table].types
    )


def get_latest_records(payloads: DataFrame, table: str) -> DataFrame | None:
    """Return a declared table's latest version with its version column, or None if it has none."""
    for responses in Runs(payloads).backwards():
        records = materialize(table_records(responses, table).drop("run_at"), table)
        if latest := records.select("version").orderBy(F.desc("version")).first():
            return records.filter(F.col("version") == latest.version)
    return None


class UnpackedPayloads:
    """Payloads parsed once and materialized by table, for jobs that read many tables from them.

    ``sizes`` holds the record count per table and version, oldest first. All undeclared tables
    share one entry, so it stays small regardless of how many table names the payloads contain.
    """

    def __init__(
        self, payloads: DataFrame, only: Collection[str] | None = None
    ) -> None:
        record_lists = extract_record_lists(payloads)
        table_name = F.col("table_name")
        partition_key = F.when(table_name.isin(*RAW_TABLES), table_name).otherwise(
            UNDECLARED
        )
        record_lists = record_lists.withColumns(
            {"size": F.size("records"), "shelf": partition_key}
        )
        if only is not None:
            record_lists = record_lists.filter(F.col("shelf").isin(*only))
        self._lists = materialize(record_lists, "unpacked", "shelf")
        self.sizes: dict[str, dict[str, int]] = {}
        record_counts = self._lists.groupBy("shelf", "version").sum("size")
        for table, version, size in sorted(record_counts.collect()):
            self.sizes.setdefault(table, {})[version] = size

    @property
    def versions(self) -> dict[str, list[str]]:
        return {table: list(sizes) for table, sizes in self.sizes.items()}

    def records(self, table: str, versions: list[str]) -> DataFrame:
        """Return the records of the given versions of a table.

        For ``UNDECLARED``, rows hold the table_name and the unparsed ``record`` as JSON text.
        """
        record_lists = self._lists.filter(
            (F.col("shelf") == table) & F.col("version").isin(versions)
        )
        records = record_lists.select(
            "version", "table_name", F.explode("records").alias("record")
        )
        if table == UNDECLARED:
            return records
        return flatten_json_column(
            records.drop("table_name"), "record", RAW_TABLES[table].types
        )


def get_latest_versions(
    payloads: DataFrame, tables: Collection[str]
) -> dict[str, DataFrame]:
    """Return each declared table's latest version, if any, parsing each response at most once."""
    latest_by_table: dict[str, DataFrame] = {}
    for responses in Runs(payloads).backwards():
        unpacked = UnpackedPayloads(
            responses, only=set(tables) - latest_by_table.keys()
        )
        for table, versions in unpacked.versions.items():
            latest_by_table[table] = unpacked.records(table, versions[-1:]).drop(
                "version"
            )
        if latest_by_table.keys() >= set(tables):
            break
    return latest_by_table
