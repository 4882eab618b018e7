"""Streaming versions of the collectors, the counter deltas and the audit load."""
