"""Batch jobs that write tables: the daily pipeline stages and table maintenance."""
