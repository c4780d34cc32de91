"""Spark jobs for ingesting sensor telemetry into a three-zone data lake and querying it."""

__version__ = "0.1.0"
