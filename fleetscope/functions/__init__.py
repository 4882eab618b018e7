"""Shared column expressions for exact arithmetic, counters, timestamps, strings and XML."""
