"""Telemetry and audit analytics for a fleet of databases, on Apache Spark."""

__version__ = "0.1.0"
