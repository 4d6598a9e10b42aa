"""Taxi trip warehouse on PySpark: ingestion, cleaning, reports, audits, streams and fare models."""

__version__ = "0.1.0"
