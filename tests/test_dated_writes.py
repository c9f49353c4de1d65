"""Tests that writes to date-partitioned tables use a single shuffle and tasks of bounded size."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from plantlake.plans.corrections import upsert_by_id
from plantlake.plans.incremental import IncrementalStarSchema
from plantlake.plans.transform import transform
from plantlake.sources.delivery import Delivery
from plantlake.sources.layers import Lake
from plantlake.sources.partitioned import PartitionedTable
from plantlake.streaming.readings import (
    stream_fact_sensor_readings,
    stream_hourly_sensor_stats,
)
from tests.comparing import assert_matches_reference_sql, assert_same_rows
from tests.deliveries import (
    add_file,
    write_delivery,
    get_file_mtimes,
    make_df,
    make_reading,
)

SOURCE_TABLES = ("sensor_readings", "sensors", "machines", "production_lines")

# Three days of readings, a skewed block that shares one timestamp and ID, and some edge cases.
READINGS = [
    *(
        make_reading(i, f"2025-01-0{1 + i % 3} {i % 24:02d}:00:00", sensor_id=i % 7)
        for i in range(1500)
    ),
    *(
        make_reading(9, "2025-01-02 12:00:00", value=i / 8, machine_id=i % 5)
        for i in range(1500)
    ),
    make_reading(9, "2025-01-02 12:00:00", value=-0.0, machine_id=0),
    make_reading(None, "2025-01-01 00:00:00"),
    make_reading(1, "n/a", value=None),
]


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_delivery(
        tmp_path / "in",
        sensor_readings=READINGS + READINGS[::-2],
        sensors=[dict(sensor_id=i) for i in range(5)],
        machines=[dict(machine_id=i, line_id=1) for i in range(3)],
        production_lines=[dict(line_id=1)],
    )


@pytest.fixture
def small_ranges(spark) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.plantlake.rangeBytes", "2000")
    return session


@pytest.fixture
def shuffles_into(monkeypatch, capsys):
    """Return a function that counts shuffles of readings in writes to tables matching a name."""
    original_parquet = DataFrameWriter.parquet
    dfs_by_path = {}

    def parquet_spy(writer, path, **options):
        dfs_by_path[path] = writer._df
        original_parquet(writer, path, **options)

    def count_shuffles(table_name: str) -> int:
        for path, df in dfs_by_path.items():
            if f"{table_name}/" in path:
                df.explain()
        return len(
            re.findall(
                r" Exchange .*(reading_id|date_sk|day)#", capsys.readouterr().out
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return count_shuffles


def count_rows_per_file(table_dir: Path) -> list[int]:
    return [pq.read_metadata(file).num_rows for file in get_file_mtimes(table_dir)]


def test_transform_shuffles_readings_once(
    small_ranges, data_dir, tmp_path, shuffles_into
):
    raw_tables = Delivery(small_ranges, data_dir).find_all(SOURCE_TABLES)
    gold_tables = transform(Lake.at(small_ranges, str(tmp_path / "lake")), raw_tables)
    assert_matches_reference_sql(
        gold_tables["fact_sensor_readings"], "fact_sensor_readings", data_dir
    )
    assert shuffles_into("sensor_readings") == 1
    assert max(count_rows_per_file(tmp_path / "lake/processed/sensor_readings")) < 750


def test_readings_are_repartitioned_after_shuffle_join(at_scale, data_dir, tmp_path):
    raw_tables = Delivery(at_scale, data_dir).find_all(SOURCE_TABLES)
    transform(Lake.at(at_scale, str(tmp_path / "lake")), raw_tables)
    assert len(count_rows_per_file(tmp_path / "lake/output/fact_sensor_readings")) == 4


def test_initial_star_load_shuffles_readings_once(
    small_ranges, data_dir, tmp_path, shuffles_into
):
    star = IncrementalStarSchema(small_ranges, str(tmp_path / "star"))
    star.start(Delivery(small_ranges, data_dir).find_all(SOURCE_TABLES))
    assert_matches_reference_sql(
        star.read("fact_sensor_readings"), "fact_sensor_readings", data_dir
    )
    assert shuffles_into("fact_sensor_readings") == 1


def test_upsert_skips_files_without_matching_ids(at_scale, tmp_path):
    ddl = "id bigint, day bigint"
    table = PartitionedTable(at_scale, str(tmp_path), ddl, "day")
    table.commit(
        make_df(at_scale, ddl, [(1, 1), (2, 1), (50, 2), (2**40, None), (None, 1)])
    )
    # Deliberately corrupt this file's row data. The ID statistics in its footer stay readable.
    (file,) = get_file_mtimes(next(tmp_path.glob("*/day=2")))
    file.write_bytes(b"PAR1" + b"\xff" * 20 + file.read_bytes()[24:])
    file.with_name(f".{file.name}.crc").unlink()
    updates = [(1, 3), (2**40, 4), (None, 5)]
    upsert_by_id(table, make_df(at_scale, ddl, updates), "id")
    assert table.partitions == {"1", "2", "3", "4", "5"}
    assert_same_rows(
        table.read(table.partitions - {"2"}), [(2, 1), (None, 1), *updates]
    )


def test_streaming_fact_shuffles_batch_once(
    small_ranges, data_dir, tmp_path, shuffles_into
):
    stream_fact_sensor_readings(small_ranges, data_dir, str(tmp_path / "state"))
    assert shuffles_into("fact_sensor_readings") == 1
    add_file(
        data_dir,
        "sensor_readings",
        [*READINGS, *[make_reading(2, "2025-01-01T00:00:00")] * 2],
    )
    fact_df = stream_fact_sensor_readings(
        small_ranges, data_dir, str(tmp_path / "state")
    )
    assert_matches_reference_sql(fact_df, "stream_fact_sensor_readings", data_dir)


def test_hourly_stats_split_skewed_day_across_tasks(small_ranges, data_dir, tmp_path):
    stream_hourly_sensor_stats(small_ranges, data_dir, str(tmp_path / "state"))
    assert max(count_rows_per_file(tmp_path / "state/seen_readings")) < 750
    add_file(
        data_dir,
        "sensor_readings",
        [*READINGS, *[make_reading(2, "2025-01-01T00:00:00")] * 2],
    )
    hourly_stats_df = stream_hourly_sensor_stats(
        small_ranges, data_dir, str(tmp_path / "state")
    )
    assert_matches_reference_sql(
        hourly_stats_df, "stream_hourly_sensor_stats", data_dir
    )
