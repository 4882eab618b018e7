"""Reconciliation of desired and installed audit policies."""
