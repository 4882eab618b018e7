"""Streaming ingestion of samples into the history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetscope.history.tables import APPLICATION_TABLES, History
from fleetscope.sources.inputs import Selection
from fleetscope.streaming.feeds import BatchHandler


def make_history_handler(
    history: History, source: str, selection: Selection = APPLICATION_TABLES
) -> BatchHandler:
    """Return a handler that loads batches of the sample table ``source`` into ``history``.

    The load skips existing rows and partitions by sample date, so duplicates and late samples
    need no special handling. The three sample tables feed different history tables, so their
    streams can run concurrently.
    """

    def handle_batch(batch: DataFrame, _batch_id: int) -> None:
        # Cache the batch: up to seven table families use it, and each would re-read it in full.
        batch.persist()
        try:
            history.collect({source: batch}, selection)
        finally:
            batch.unpersist()

    return handle_batch
