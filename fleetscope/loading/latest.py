"""Maintain a table of the most recently delivered counters for each table object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from fleetscope.functions.columns import case_when
from fleetscope.operators.ranking import first_per_group
from fleetscope.sources import schemas
from fleetscope.sources.schemas import TABLE_COUNTERS, TABLE_OBJECT_KEY
from fleetscope.sources.store import TableLayout, Store

# Hosts are hashed into this many partitions, so a delivery from a few hosts rewrites only a few.
_NUM_HOST_BUCKETS = 16
_COLUMNS = (*TABLE_OBJECT_KEY, "ts", "received_at", *TABLE_COUNTERS)
_LAYOUT = TableLayout(
    schemas.build_schema(
        schemas.select_fields(schemas.TABLE_SAMPLES, *_COLUMNS),
        schemas.bigints("first_delivery last_delivery host_group"),
    ),
    partition_by=["host_group"],
)


class LatestCounters:
    """Stores one row per table object, overwritten by each delivery that contains the object."""

    def __init__(self, store: Store):
        self.table = store.table("latest_table_counters", _LAYOUT)

    def upsert(self, samples: DataFrame, delivery: int) -> None:
        """Upsert each object's most recently received sample as delivery number ``delivery``."""
        delivery_id = lit(delivery).cast("bigint")
        latest_samples = first_per_group(
            samples, TABLE_OBJECT_KEY, [desc("received_at"), desc("ts")]
        )
        updates = latest_samples.select(
            *_COLUMNS,
            delivery_id.alias("first_delivery"),
            delivery_id.alias("last_delivery"),
            pmod(xxhash64("hostname"), _NUM_HOST_BUCKETS).alias("host_group"),
        )
        self.table.upsert(updates, TABLE_OBJECT_KEY, preserve=["first_delivery"])

    def changes(self, delivery: int) -> DataFrame:
        """Return all rows with their change type in ``delivery``, which must be the latest one."""
        last_change = case_when(
            [
                (col("first_delivery") == delivery, "inserted"),
                (col("last_delivery") == delivery, "updated"),
            ],
            otherwise="kept",
        )
        return self.table.read().select(*_COLUMNS, last_change.alias("last_change"))
