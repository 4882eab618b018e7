"""Streaming source for a directory of incoming Parquet files.

Spark's checkpoint tracks which files form each micro-batch, and a batch is replayed if the job
stopped before finishing it. Every handler in this package is idempotent, so rows are neither
lost nor duplicated.

Samples can arrive days late and must still be processed, so no watermark could ever evict state.
Handler state is therefore kept in tables, where it is pruned by date on read and uses no
executor memory.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetscope.sources.schemas import INPUT_SCHEMAS

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class FileStreamSource:
    """Streams files of the input table ``table`` from the landing directory ``inbox``.

    ``checkpoint`` is the checkpoint location on shared storage; it must stay paired with the
    store that the handler writes to. Without a trigger ``interval``, such as ``"1 minute"``, the
    stream processes all available files and stops.
    """

    table: str
    inbox: str
    checkpoint: str
    interval: str | None = None
    files_per_batch: int | None = None

    def start(self, spark: SparkSession, handler: BatchHandler) -> StreamingQuery:
        """Start a streaming query that passes each micro-batch and its id to ``handler``."""
        reader = spark.readStream.schema(INPUT_SCHEMAS[self.table])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            reader.parquet(self.inbox)
            .writeStream.foreachBatch(handler)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
