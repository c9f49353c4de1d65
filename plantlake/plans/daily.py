"""Daily ETL job that can be safely restarted after any failure."""

from __future__ import annotations

import hashlib
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.operators.facts import GOLD_TABLES
from plantlake.operators.joins import union_by_name
from plantlake.operators.tallies import tally
from plantlake.plans.extract import NoRecordsError, extract_or_fail
from plantlake.plans.load import load
from plantlake.plans.transform import transform
from plantlake.schemas import RAW_TABLES
from plantlake.sources.delivery import Delivery
from plantlake.sources.layers import Lake
from plantlake.sources.payloads import Runs

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Retries:
    """Retry policy for a failed phase: the maximum number of retries and the delay before each."""

    times: int = 2
    pause: timedelta = timedelta(minutes=5)

    def run(self, name: str, phase: Callable[[], object]) -> None:
        for _ in range(self.times):
            try:
                phase()
                return
            except NoRecordsError:
                raise
            except Exception as error:
                log.warning(
                    "Phase %s failed and is tried again in %s: %s",
                    name,
                    self.pause,
                    error,
                )
                time.sleep(self.pause.total_seconds())
        phase()


def run_daily(
    payloads_df: DataFrame,
    lake: Lake,
    retries: Retries = Retries(),
    by_date: bool = True,
) -> list[str]:
    """Update the lake from the API responses and return the names of the phases that ran.

    Each phase starts only after the previous one succeeds. Success markers are keyed by the set of
    responses, so a restart skips completed phases and a new response reruns all three.
    """
    run_stamps = Runs(payloads_df).stamps
    digest = hashlib.sha256(",".join(run_stamps.values()).encode()).hexdigest()[:12]
    marker_dir = (
        lake.raw.root
        / "_finished_phases"
        / f"{max(run_stamps, default='none')}-{digest}"
    )
    phases = {
        "extract": lambda: extract_or_fail(payloads_df, lake.raw),
        "transform": lambda: transform(lake, by_date=by_date),
        "load": lambda: load(lake),
    }
    pending_phases = [name for name in phases if not (marker_dir / name).exists()]
    for name in pending_phases:
        retries.run(name, phases[name])
        marker_dir.publish_text(name, "")
    return pending_phases


def lake_inventory(lake: Lake) -> DataFrame:
    """Return row counts by layer for the latest version or export of each declared table."""
    gold_tables = lake.output.read_all(GOLD_TABLES)
    exported_names = gold_tables.keys() & lake.exports.tables()
    layers = {
        "raw": lake.raw.read_all(RAW_TABLES),
        "processed": lake.processed.read_all(RAW_TABLES),
        "output": gold_tables,
        "exports": {
            name: lake.exports.read(name, gold_tables[name].schema)
            for name in sorted(exported_names)
        },
    }
    count_dfs = (
        tally(lake.spark, tables).select(F.lit(layer).alias("layer"), "*")
        for layer, tables in layers.items()
    )
    return union_by_name(*count_dfs)


def daily_etl_run(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    retries: Retries = Retries(pause=timedelta(seconds=5)),
) -> DataFrame:
    """Run the daily job on a delivery's responses and return row counts by layer and table."""
    lake = Lake.at(spark, lake_dir)
    run_daily(Delivery(spark, data_dir).payloads(), lake, retries)
    return lake_inventory(lake)
