"""Run a job on a corpus directory and write the result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from plantlake.catalogue import Job, summary
from plantlake.llm import jobs
from plantlake.session import build_session
from plantlake.sources.locations import Location

CORPUS_JOBS = (
    jobs.url_verdicts,
    jobs.quality_scores,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.benchmark_leaks,
    jobs.personal_data,
    jobs.tokens_after_masking,
    jobs.language_model_scores,
    jobs.embedding_neighbours,
    jobs.packed_documents,
)


def main(
    available_jobs: Sequence[Job] = CORPUS_JOBS, argv: Sequence[str] | None = None
) -> None:
    """Run the job from ``available_jobs`` named in ``argv``, which defaults to ``sys.argv[1:]``."""
    parser = ArgumentParser(description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in available_jobs:
        subparser = subparsers.add_parser(
            job.__name__, help=summary(job), description=summary(job)
        )
        subparser.add_argument(
            "data_dir", help="the folder with the tables of the corpus"
        )
        subparser.add_argument(
            "--to", required=True, metavar="DIR", help="new folder to write"
        )
        subparser.set_defaults(job=job)
    arguments = parser.parse_args(argv)

    spark = build_session()
    # Fail fast: most jobs run eagerly, so the write would only fail after the expensive work.
    if Location(spark, arguments.to).exists():
        parser.error(f"{arguments.to} exists already")
    arguments.job(spark, arguments.data_dir).write.parquet(arguments.to)
