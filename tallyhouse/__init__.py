"""Retail reporting and job-run telemetry on Apache Spark."""

__version__ = "0.1.0"
