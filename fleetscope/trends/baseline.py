"""Growth of table counters since a baseline, to measure one workload in isolation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, struct, when

from fleetscope.functions.arithmetic import decimal_sum
from fleetscope.functions.columns import or_zero
from fleetscope.functions.counters import increase, wrapped_delta
from fleetscope.operators.joins import broadcast_if_small, lookup_join
from fleetscope.operators.ranking import top_k
from fleetscope.operators.rows import deduplicate
from fleetscope.session import checkpoint
from fleetscope.sources import schemas
from fleetscope.sources.inputs import NO_FILTER, Selection
from fleetscope.sources.schemas import (
    CATALOG_TABLE_KEY,
    POLL_KEY,
    TABLE_COUNTERS,
    TABLE_OBJECT_KEY,
)
from fleetscope.sources.store import TableLayout, Store

_STORAGE_COLUMNS = (
    "tab_type",
    "tab_file_id",
    "tbsp_id",
    "index_tbsp_id",
    "long_tbsp_id",
)
_LAYOUT = TableLayout(
    schemas.select_fields(
        schemas.TABLE_SAMPLES, *TABLE_OBJECT_KEY, "ts", *TABLE_COUNTERS
    )
)


class Baseline:
    """A stored snapshot of table counters, one poll per host, for comparison with later polls."""

    def __init__(self, store: Store):
        self.table = store.table("table_baseline", _LAYOUT)

    def capture(self, samples: DataFrame, before: datetime | None = None) -> None:
        """Overwrite the baseline with each host's latest poll, optionally ``before`` a cutoff."""
        self.table.overwrite(
            deduplicate(filter_latest_poll(samples, before), _LAYOUT.schema.names)
        )

    def reset(self) -> None:
        """Truncate the baseline, so that reports show the raw counter values."""
        self.table.truncate()

    def report(self, samples: DataFrame, selection: Selection = NO_FILTER) -> DataFrame:
        """Report the growth from the baseline to each host's latest poll.

        The time range of ``selection`` filters the polls; its other criteria filter the objects.
        """
        object_filter = selection.at_any_time()
        current = filter_latest_poll(selection.of_polls().narrow(samples))
        return growth_since(
            object_filter.narrow(current), object_filter.narrow(self.table.read())
        )


def filter_latest_poll(samples: DataFrame, before: datetime | None = None) -> DataFrame:
    """Return the rows of each host's latest poll, optionally ``before`` a cutoff."""
    samples = Selection(before=before).narrow(samples)
    latest_polls = checkpoint(samples.groupBy("hostname").agg(F.max("ts").alias("ts")))
    return lookup_join(samples, broadcast_if_small(latest_polls), POLL_KEY, "left_semi")


def growth_since(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Subtract ``baseline`` from the counters in ``current``, treating a decrease as a wraparound.

    A new object has its full counter values and a null ``baseline_timestamp``; an object missing
    from ``current`` is not reported.
    """
    current = deduplicate(
        current, TABLE_OBJECT_KEY, "ts", *_STORAGE_COLUMNS, *TABLE_COUNTERS
    )
    return _with_baseline(current, baseline, TABLE_COUNTERS).select(
        *TABLE_OBJECT_KEY,
        "ts",
        col("baseline.ts").alias("baseline_timestamp"),
        *_STORAGE_COLUMNS,
        *(
            wrapped_delta(name, f"baseline.{name}").alias(name)
            for name in TABLE_COUNTERS
        ),
    )


def most_read_since(
    current: DataFrame, baseline: DataFrame, catalog: DataFrame, k: int = 15
) -> DataFrame:
    """List each host's ``k`` most-read tables since ``baseline``, with reads per stored row."""
    joined = _with_baseline(
        deduplicate(current, TABLE_OBJECT_KEY, "rows_read"), baseline, ["rows_read"]
    )
    reads = joined.groupBy(*CATALOG_TABLE_KEY).agg(
        F.sum(decimal_sum(increase("rows_read", or_zero("baseline.rows_read")))).alias(
            "rows_read"
        )
    )
    order_by = [desc_nulls_last("rows_read"), "tabschema", "tabname"]
    reads_per_row = when(col("card") > 0, col("rows_read").cast("double") / col("card"))
    return (
        top_k(reads, ["hostname"], order_by, k)
        .join(
            catalog.select(*CATALOG_TABLE_KEY, "card"), list(CATALOG_TABLE_KEY), "left"
        )
        .select(
            *CATALOG_TABLE_KEY,
            "place",
            "rows_read",
            "card",
            reads_per_row.alias("reads_per_stored_row"),
        )
    )


def _with_baseline(
    current: DataFrame, baseline: DataFrame, counters: Sequence[str]
) -> DataFrame:
    baseline_lookup = deduplicate(
        baseline, TABLE_OBJECT_KEY, struct("ts", *counters).alias("baseline")
    )
    return lookup_join(current, baseline_lookup, TABLE_OBJECT_KEY, "left")
