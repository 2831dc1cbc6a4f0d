"""Spark jobs for well production forecasting and service monitoring."""

__version__ = "0.1.0"
