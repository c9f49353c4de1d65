"""Read API responses that a fetcher has saved as files, one partition directory per run::

<path>/run=20250402T000007/<any name>.json
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.session import configure_session
from plantlake.sources.payloads import RUN_NAME_PATTERN


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file in the ``api_payloads`` schema. Filters on run_at prune partitions."""
    reader = configure_session(spark).read.schema("value string, run string")
    return reader.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("payload_id"),
        F.to_timestamp("run", RUN_NAME_PATTERN).alias("run_at"),
        F.col("value").alias("body"),
    )
