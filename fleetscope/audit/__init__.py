"""Audit log ETL from extract files to the warehouse, with rule-based filtering and mapping."""
