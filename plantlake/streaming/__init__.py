"""Streaming jobs that update tables incrementally as files arrive.

Readings can arrive days late, and duplicates even later, so none of these jobs uses a watermark.
State is kept in date-partitioned Parquet tables: a micro-batch reads only the affected partitions
and appends only its changes. Each table records the last committed batch ID, which makes batch
replays idempotent.
"""
