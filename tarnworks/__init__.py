"""Lakehouse analytics, data quality, audited publishing and model inference jobs on Apache Spark."""

__version__ = "0.1.0"
