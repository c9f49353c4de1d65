"""Session configuration, shared scratch storage and concurrent submission of independent jobs."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from plantlake.sources.locations import Location, ManagedFolder

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

# These affect correctness, so they are set on every session passed to the library.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.json.enablePartialResults": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance, so values set by the cluster take precedence.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics that let time filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Readings and JSON compress 10x in Parquet, so even a small file benefits from several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # For the same reason, aggregating or sorting a larger input split would spill.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Small partitions can still be expensive, e.g. when writing one file per day for 100 days.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Listing a year of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Each Arrow batch sent to Python is held in several copies outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# These can only be set at session startup.
STARTUP_SETTINGS = {
    # Jobs run unattended; their history is in the event log.
    "spark.ui.enabled": "false",
    # Capturing the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The daily job runs many small plans that benefit from caching and sharing generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

CONCURRENT_JOBS = 8

# Below this on-disk size, large-table optimizations are not worth the extra jobs they launch.
SMALL_BYTES_SETTING = "spark.plantlake.smallTableBytes"
SMALL_BYTES = 16 << 20

# Target on-disk bytes per task for ``range_partition``. The in-memory size is roughly 30x larger.
RANGE_BYTES_SETTING = "spark.plantlake.rangeBytes"
RANGE_BYTES = 8 << 20
_MIN_RANGE_BYTES = 64 << 10
# Spark estimates a join as the product of its input sizes, and unknown sizes as exabytes.
_MAX_RANGES_PER_PARTITION = 64
_UNKNOWN_BYTES = 1 << 56

# Compression codec for persistent tables.
TABLE_CODEC = "zstd"

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def build_session(
    app_name: str = "plantlake",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session; master and resources normally come from ``spark-submit``."""
    settings = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _scratch_root(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="plantlake-"))
        root = sc.getCheckpointDir()
    return Location(spark, root) / f"plantlake-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder that every executor can reach, under ``spark.checkpoint.dir``."""
    return (_scratch_root(spark) / f"{prefix}-{uuid.uuid4().hex}").path


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    package = Path(__file__).parent
    with _ship_lock:
        # A package imported from an archive was already distributed with --py-files.
        if spark.sparkContext in _shipped_contexts or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        folder = ManagedFolder(_scratch_root(spark), "library-")
        folder.publish_bytes(f"{folder.name}.zip", buffer.getvalue())
        folder.remove_at_exit()
        spark.sparkContext.addPyFile(f"{folder.path}/{folder.name}.zip")
        _shipped_contexts.add(spark.sparkContext)


def write_and_reload(
    df: DataFrame, path: str, partition_by: str | None = None, codec: str | None = None
) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and read it back."""
    df.write.parquet(
        path, mode="errorifexists", partitionBy=partition_by, compression=codec
    )
    reloaded_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return reloaded_df.select(df.columns) if partition_by else reloaded_df


class IterationCheckpointer:
    """Checkpoints an iterative computation. Each checkpoint deletes the previous one's files."""

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._last: ManagedFolder | None = None

    def advance(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        folder = ManagedFolder(_scratch_root(df.sparkSession), f"{self._purpose}-")
        checkpoint_df = write_and_reload(df, folder.path, partition_by)
        folder.remove_at_exit()
        if self._last:
            self._last.keep_only(set())
        self._last = folder
        return checkpoint_df


def materialize(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Compute ``df`` once and write it to shared storage so that it survives executor loss.

    This also gives Spark accurate size statistics. The files are deleted on application exit.
    """
    return IterationCheckpointer(prefix).advance(df, partition_by)


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is below the small-table threshold."""
    threshold = int(df.sparkSession.conf.get(SMALL_BYTES_SETTING, str(SMALL_BYTES)))
    return _estimate_size_bytes(df) < threshold


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a file-backed DataFrame is within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a row fan-out. AQE would size the partitions by the smaller input."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def range_partition(df: DataFrame, column: str) -> DataFrame:
    """Range-partition ``df`` evenly by ``column``, deriving the partition count from its size.

    The other columns break ties, so skewed values are split while duplicate rows stay co-located.
    One shuffle on a timestamp therefore serves both a ``distinct`` and a date-partitioned write.
    """
    spark = df.sparkSession
    size_bytes = _estimate_size_bytes(df)
    sort_columns = [f"`{name}`" for name in dict.fromkeys([column, *df.columns])]
    if size_bytes >= _UNKNOWN_BYTES:
        return df.repartitionByRange(*sort_columns)
    num_partitions = (
        size_bytes // int(spark.conf.get(RANGE_BYTES_SETTING, str(RANGE_BYTES))) + 1
    )
    num_partitions = min(
        num_partitions, _MAX_RANGES_PER_PARTITION * get_shuffle_partitions(df)
    )
    min_partitions = min(
        size_bytes // _MIN_RANGE_BYTES, spark.sparkContext.defaultParallelism
    )
    return df.repartitionByRange(max(num_partitions, min_partitions), *sort_columns)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark job per item concurrently, so that small tables do not leave the cluster idle.

    All jobs finish before any failure is raised, so a retry never races with a running job.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
