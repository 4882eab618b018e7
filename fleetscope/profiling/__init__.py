"""Exact, sketch-based and sampled column statistics for any table."""
