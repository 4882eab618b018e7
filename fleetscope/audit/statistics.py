"""Column statistics per audit category, refreshed after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetscope.audit.records import RECORD_KEY
from fleetscope.profiling.adaptive import MIN_ROWS_FOR_SAMPLING, adaptive_statistics
from fleetscope.sources.store import Store

PROFILED_FIELDS = ("event_name", "status", "authid", "object_name", "appname")


def refresh_statistics(
    store: Store, records: DataFrame, sampling_threshold: int = MIN_ROWS_FOR_SAMPLING
) -> DataFrame:
    """Profile the parsed, deduplicated ``records`` per category and save the statistics.

    Row counts are saved to ``audit_row_counts`` first, then profiles to ``audit_statistics``.
    Categories with at least ``sampling_threshold`` rows are estimated from a 10% sample.
    """
    row_counts = store.save("audit_row_counts", records.groupBy("category_id").count())
    counts_by_category = dict(row_counts.collect())
    statistics = adaptive_statistics(
        records,
        "category_id",
        counts_by_category,
        PROFILED_FIELDS,
        RECORD_KEY,
        sampling_threshold,
    )
    return store.save("audit_statistics", statistics)
