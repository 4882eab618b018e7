"""Bulk loads into stored tables: sorted copies, unique loads, upserts and purges."""
