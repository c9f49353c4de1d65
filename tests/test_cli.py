"""Tests for the CLI, from saved API responses through to exports and reports."""

from __future__ import annotations

import pytest

from plantlake import catalogue
from plantlake.cli import OPTION_PARSERS, main
from plantlake.sources.csv_files import CsvFormat
from tests.comparing import query_duckdb, collect_rows
from tests.deliveries import body


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args: object) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def responses_dir(tmp_path):
    """Return a directory with one fake API response, in the layout a fetcher writes."""
    run_dir = tmp_path / "responses" / "run=20250407T000000"
    run_dir.mkdir(parents=True)
    (run_dir / "1.json").write_text(
        body(shifts=[{"shift_id": 1, "shift_name": "early"}])
    )
    return run_dir.parent


def test_etl_phases_run_individually(spark, run, responses_dir, tmp_path):
    lake_dir = tmp_path / "lake"
    exports_dir = tmp_path / "for-reports"
    assert (
        run("extract", lake_dir, "--responses", responses_dir)
        == "landed shifts: 20250407T000000\n"
    )
    assert "built dim_shift" in run(
        "transform", lake_dir, "--calendar", "2025-01-01..2025-01-31"
    )
    run("load", lake_dir, "--exports", exports_dir, "--separator", ";", "--no-header")
    (export_path,) = exports_dir.glob("*/dim_shift.csv")
    shifts_df = CsvFormat(";", header=False).read(spark, str(export_path))
    assert collect_rows(shifts_df) == [("1", "1", "early", None, None, None)]
    assert "|31 " in run("sql", lake_dir, "SELECT count(*) FROM dim_date")


def test_daily_job_skips_already_processed_runs(run, responses_dir, tmp_path):
    command = ("daily", tmp_path / "lake", "--responses", responses_dir)
    assert run(*command) == "ran extract, transform, load\n"
    assert run(*command) == "the lake is up to date\n"


def test_job_accepts_options_and_writes_output(spark, run, sample_dir, tmp_path):
    run("run", "top_anomalous_sensors", sample_dir, "top=2", "--to", tmp_path / "top")
    counts = query_duckdb(
        sample_dir, "SELECT anomaly_count FROM top_anomalous_sensors ORDER BY 1"
    )
    output_df = spark.read.parquet(str(tmp_path / "top")).select("anomaly_count")
    assert sorted(collect_rows(output_df)) == counts[-2:]


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["nothing", "."], "no job 'nothing'"),
        (["line_oee", ".", "year=2025"], "no option 'year'"),
        (["sensor_silence_gaps", ".", "longer_than=2"], "none of the units"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run("run", *arguments)


def test_all_jobs_are_listed_and_all_options_have_parsers(run):
    listing = run("list")
    for name, job in catalogue.jobs().items():
        assert name in listing and catalogue.summary(job) in listing
        assert set(catalogue.options(job).values()) <= OPTION_PARSERS.keys()
