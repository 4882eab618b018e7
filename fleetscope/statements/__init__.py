"""Workload analysis of cached, captured and traced SQL statements."""
