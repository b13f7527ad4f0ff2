"""Spark pipelines for weather station data: ingestion, alerting, data quality and dashboards."""

__version__ = "0.1.0"
