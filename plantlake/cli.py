"""CLI for running individual ETL phases, the daily pipeline, other jobs, and SQL queries."""

from __future__ import annotations

import logging
import re
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from plantlake import catalogue
from plantlake.functions.times import CALENDAR, Period
from plantlake.operators.facts import GOLD_TABLES
from plantlake.plans.daily import Retries, run_daily
from plantlake.plans.extract import extract_or_fail
from plantlake.plans.load import load
from plantlake.plans.transform import transform
from plantlake.plant import open_plant
from plantlake.session import build_session
from plantlake.sources.csv_files import CsvFormat
from plantlake.sources.delivery import Delivery
from plantlake.sources.layers import Lake
from plantlake.sources.locations import Location
from plantlake.sources.partitioned import list_unreferenced_folders
from plantlake.sources.response_files import read_response_files
from plantlake.streaming.runner import Pace

_LAYERS = ("raw", "processed", "output", "exports")
_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as 30s, 10m, 24h or 7d."""
    if text[-1:] not in _UNITS:
        raise ValueError(f"{text!r} ends in none of the units {', '.join(_UNITS)}")
    return timedelta(**{_UNITS[text[-1]]: float(text[:-1])})


def period(text: str) -> Period:
    """Parse an inclusive date range such as 2025-01-01..2025-01-07."""
    first_day, last_day = text.split("..")
    return Period(date.fromisoformat(first_day), date.fromisoformat(last_day))


# Parsers for job option values, keyed by type name.
OPTION_PARSERS: dict[str, Callable[[str], object]] = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "timedelta": duration,
    "Period": period,
    "Pace": lambda text: Pace(every=duration(text)),
    "Retries": lambda text: Retries(times=int(text)),
    "CsvFormat": CsvFormat,
}


def _open_lake(arguments: Namespace, csv_format: CsvFormat = CsvFormat()) -> Lake:
    layer_paths = {layer: getattr(arguments, layer) for layer in _LAYERS}
    return Lake.at(build_session(), arguments.lake, csv=csv_format, **layer_paths)


def _read_responses(arguments: Namespace) -> DataFrame:
    if arguments.responses:
        return read_response_files(build_session(), arguments.responses)
    return Delivery(build_session(), arguments.delivery).payloads()


def _build_csv_format(arguments: Namespace) -> CsvFormat:
    return CsvFormat(arguments.separator, header=not arguments.no_header)


def _output_result(result_df: DataFrame, arguments: Namespace) -> None:
    if arguments.to is None:
        result_df.show(arguments.show, truncate=False)
    elif arguments.to.endswith(".csv"):
        CsvFormat().write(result_df, arguments.to)
    else:
        result_df.write.parquet(arguments.to)


def _extract(arguments: Namespace) -> None:
    """Land each new run of API responses as versions of the raw tables."""
    extraction = extract_or_fail(_read_responses(arguments), _open_lake(arguments).raw)
    for table, versions in extraction.landed.items():
        print(f"landed {table}: {', '.join(versions)}")
    for run in extraction.incomplete_runs:
        print(f"incomplete: {run}")


def _transform(arguments: Namespace) -> None:
    """Clean the raw tables and build the star schema from them."""
    lake = _open_lake(arguments)
    raw = (
        Delivery(lake.spark, arguments.delivery).find_all()
        if arguments.delivery
        else None
    )
    for table in transform(
        lake, raw, calendar=arguments.calendar, by_date=arguments.by_date
    ):
        print(f"built {table}: {lake.output.newest(table)}")


def _load(arguments: Namespace) -> None:
    """Export the latest version of each table in the output layer as CSV."""
    for table, path in load(
        _open_lake(arguments, _build_csv_format(arguments))
    ).items():
        print(f"exported {table}: {path}")


def _daily(arguments: Namespace) -> None:
    """Run extract, transform and load, skipping phases that have already completed."""
    lake = _open_lake(arguments, _build_csv_format(arguments))
    retries = Retries(arguments.retries, arguments.pause)
    executed_phases = run_daily(
        _read_responses(arguments), lake, retries, arguments.by_date
    )
    print(
        f"ran {', '.join(executed_phases)}"
        if executed_phases
        else "the lake is up to date"
    )


def _list_retired_folders(arguments: Namespace) -> None:
    """List unreferenced folders that can be deleted from a streaming or maintenance job's table."""
    for path in list_unreferenced_folders(
        Location(build_session(), arguments.table_dir)
    ):
        print(path)


def _list_jobs(arguments: Namespace) -> None:
    """List the jobs available to 'run' and their options."""
    for name, job in sorted(catalogue.jobs().items()):
        options = (
            f"[{key}={type_name}]" for key, type_name in catalogue.options(job).items()
        )
        print(" ".join([name, *options]), catalogue.summary(job), sep="\n    ")


def _run_job(arguments: Namespace) -> None:
    """Run a single report, model, streaming or maintenance job."""
    job = catalogue.jobs().get(arguments.job)
    if job is None:
        raise SystemExit(f"There is no job {arguments.job!r}; see 'plantlake list'.")
    option_types = catalogue.options(job)
    job_kwargs = {}
    for name, _, raw_value in (option.partition("=") for option in arguments.options):
        if name not in option_types:
            valid_options = ", ".join(option_types) or "none"
            raise SystemExit(
                f"{arguments.job} has no option {name!r}; it has {valid_options}."
            )
        try:
            job_kwargs[name] = OPTION_PARSERS[option_types[name]](raw_value)
        except ValueError as error:
            raise SystemExit(
                f"Option {name} must be a {option_types[name]}: {error}"
            ) from error
    _output_result(job(build_session(), arguments.data_dir, **job_kwargs), arguments)


def _run_sql(arguments: Namespace) -> None:
    """Run a Spark SQL query against the dimension and fact tables."""
    spark = build_session()
    query_tokens = set(re.findall(r"\w+", arguments.query.lower()))
    open_plant(spark, arguments.data_dir).create_views(
        query_tokens.intersection(GOLD_TABLES)
    )
    _output_result(spark.sql(arguments.query), arguments)


def _build_parser() -> ArgumentParser:
    lake_opts, source_opts, partition_opts, csv_opts, output_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    lake_opts.add_argument("lake", help="root folder of the lake")
    for layer in _LAYERS:
        lake_opts.add_argument(
            f"--{layer}", metavar="DIR", help=f"use this instead of <lake>/{layer}"
        )
    source_group = source_opts.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--delivery", metavar="DIR", help="folder with api_payloads.parquet"
    )
    source_group.add_argument(
        "--responses", metavar="DIR", help="folder with run=<start>/*.json"
    )
    partition_opts.add_argument(
        "--by-date",
        action=BooleanOptionalAction,
        default=True,
        help="partition facts by date",
    )
    csv_opts.add_argument("--separator", default=",")
    csv_opts.add_argument("--no-header", action="store_true")
    output_opts.add_argument(
        "--to", metavar="DIR", help="new folder to write; CSV if named *.csv"
    )
    output_opts.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    parser = ArgumentParser(prog="plantlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents
    ) -> ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(action=handler)
        return subparser

    add_command("extract", _extract, lake_opts, source_opts)
    subparser = add_command("transform", _transform, lake_opts, partition_opts)
    subparser.add_argument(
        "--delivery", metavar="DIR", help="read these tables, not the raw layer"
    )
    subparser.add_argument(
        "--calendar", type=period, default=CALENDAR, metavar="FIRST..LAST"
    )
    add_command("load", _load, lake_opts, csv_opts)
    subparser = add_command(
        "daily", _daily, lake_opts, source_opts, partition_opts, csv_opts
    )
    subparser.add_argument(
        "--retries", type=int, default=Retries.times, help="further tries per phase"
    )
    subparser.add_argument(
        "--pause", type=duration, default=Retries.pause, help="wait before a retry"
    )
    add_command("retired", _list_retired_folders).add_argument("table_dir")
    add_command("list", _list_jobs)
    subparser = add_command("run", _run_job, output_opts)
    subparser.add_argument("job")
    subparser.add_argument(
        "data_dir", help="a delivery, or for most reports the root of a lake"
    )
    subparser.add_argument("options", nargs="*", metavar="OPTION=VALUE")
    subparser = add_command("sql", _run_sql, output_opts)
    subparser.add_argument("data_dir", help="a delivery or the root of a lake")
    subparser.add_argument("query")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to ``sys.argv[1:]``."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    arguments.action(arguments)
