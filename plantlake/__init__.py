"""Batch, streaming and analytics Spark jobs for factory sensor and production data."""

__version__ = "0.1.0"
