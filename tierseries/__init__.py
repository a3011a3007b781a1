"""Spark pipelines for syncing hourly time series that are published monthly and revised later."""

__version__ = "0.1.0"
