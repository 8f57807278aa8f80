"""Farebox: ingest, transform, validate and analyse taxi trip records with PySpark."""

__version__ = "0.1.0"
