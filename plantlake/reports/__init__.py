"""Analytic queries. Each takes a SparkSession and the path to a lake or a delivery."""
