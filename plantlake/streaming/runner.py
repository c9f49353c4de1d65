"""Start streaming queries and resume them from checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a file stream.

    Without ``every``, the query processes all available files and stops; a restart with the same
    state directory picks up only new files. With ``every``, it keeps polling at that interval.
    """

    files_per_batch: int = 1000
    every: timedelta | None = None


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame that is reused within a micro-batch, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_stream(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    state_dir: str,
    pace: Pace,
) -> None:
    """Run ``process_batch`` on each micro-batch of ``rows``, resuming from the last checkpoint."""
    writer = rows.writeStream.foreachBatch(process_batch)
    if pace.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{pace.every.total_seconds()} seconds")
    writer.option(
        "checkpointLocation", f"{state_dir}/progress"
    ).start().awaitTermination()
