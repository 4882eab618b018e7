"""Counter deltas over a stream of samples that arrive in ``received_at`` order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, struct, unix_date, when
from pyspark.sql.types import StructField, StructType

from fleetscope.functions.columns import is_true
from fleetscope.functions.counters import wrapped_delta
from fleetscope.functions.times import SECONDS_PER_HOUR, day_of, period_start
from fleetscope.operators.joins import broadcast_if_small, lookup_join
from fleetscope.operators.ranking import first_per_group, add_preceding_min
from fleetscope.operators.series import with_previous_sample
from fleetscope.session import checkpoint
from fleetscope.sources import schemas
from fleetscope.sources.schemas import (
    DB_SAMPLE_KEY,
    TABLE_COUNTERS,
    TABLE_SAMPLE_KEY,
    bigints,
    dates,
    select_fields,
    build_schema,
    timestamps,
)
from fleetscope.sources.store import TableLayout, Store, build_partition_filter
from fleetscope.trends.intervals import (
    TIME_COUNTERS,
    time_counter_deltas,
    sum_time_deltas_per_period,
)

_WINDOW_KEY = ("hostname", "window_start")
_TIME_SPENT_FIELDS = bigints(" ".join(TIME_COUNTERS))


def _daily_layout(*field_groups: Iterable[StructField]) -> TableLayout:
    return TableLayout(
        build_schema(*field_groups, dates("dt")),
        partition_by=["dt"],
        sort_by=["hostname"],
    )


def _date_partition_filter(batch: DataFrame, time_column: str = "ts") -> Column:
    return build_partition_filter(batch.select(day_of(time_column).alias("dt")), ["dt"])


def _filter_to_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return lookup_join(
        stored, broadcast_if_small(batch.select(*keys).distinct()), keys, "left_semi"
    )


class LastSampleState:
    """Persists the latest sample of each series across batches and restarts.

    A batch looks up only its own series and writes those with a newer sample to its own
    partition. It reads only earlier partitions, so a replayed batch starts from the same state.
    After ``compaction_threshold`` batches, those partitions are compacted into one.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        source: StructType,
        keys: Sequence[str],
        counters: Sequence[str],
        compaction_threshold: int = 16,
    ):
        self.keys = keys
        self.counters = counters
        self.fold_after = compaction_threshold
        self.columns = [*keys, "ts", *counters]
        layout = TableLayout(
            build_schema(select_fields(source, *self.columns), bigints("batch_id")),
            partition_by=["batch_id"],
            compact=False,
        )
        self.table = store.table(name, layout)

    def pair(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's distinct samples with ``is_late`` and their ``previous`` sample.

        A sample is late if a newer sample of its series arrived before it. A late sample has no
        previous sample and is never used as another's previous sample.
        """
        self._fold(batch_id)
        samples = checkpoint(self._with_lateness(batch, batch_id))

        state_updates = first_per_group(samples, self.keys, [desc("ts")]).filter(
            "is_new"
        )
        self.table.overwrite(
            self.table.conform(state_updates.withColumn("batch_id", lit(batch_id)))
        )

        in_order = with_previous_sample(
            samples.filter(~col("is_late")), self.keys, self.counters
        )
        paired = in_order.unionByName(
            samples.filter("is_late"), allowMissingColumns=True
        )
        return paired.filter("is_new").drop("is_new")

    def _fold(self, batch_id: int) -> None:
        """Compact the current state into the latest committed partition and drop older ones."""
        stored_ids = sorted(
            int(partition["batch_id"]) for partition in self.table.partitions()
        )
        if (
            len(
                committed_ids := [
                    stored_id for stored_id in stored_ids if stored_id < batch_id
                ]
            )
            < self.fold_after
        ):
            return
        *older_ids, latest_id = committed_ids
        state = self.table.read().filter(col("batch_id") <= latest_id)
        latest_samples = first_per_group(
            state, self.keys, [desc("ts"), desc("batch_id")]
        )
        rows_to_move = latest_samples.filter(col("batch_id") < latest_id).withColumn(
            "batch_id", lit(latest_id)
        )
        self.table.append(self.table.conform(rows_to_move))
        self.table.drop_partitions(
            {"batch_id": str(stored_id)} for stored_id in older_ids
        )

    def _with_lateness(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Merge the batch with the state and flag late samples; state rows count as first in."""

        def with_arrival_order(
            df: DataFrame, is_new: bool, time_column: str
        ) -> DataFrame:
            arrival = struct(
                lit(is_new).alias("is_new"), col(time_column).alias("time")
            )
            return df.select(*self.columns, arrival.alias("arrival"))

        state = _filter_to_batch_keys(
            self.table.read().filter(col("batch_id") < batch_id), batch, self.keys
        )
        merged = first_per_group(
            with_arrival_order(batch, True, "received_at").unionByName(
                with_arrival_order(state, False, "ts")
            ),
            [*self.keys, "ts"],
            ["arrival"],
        )
        latest_day_first = -unix_date(day_of("ts"))
        with_min_arrival = add_preceding_min(
            merged, self.keys, [desc("ts")], "arrival", "first_later", latest_day_first
        )
        is_late = is_true(col("first_later") < col("arrival"))
        return with_min_arrival.select(
            *self.columns, "arrival.is_new", is_late.alias("is_late")
        )


class TableDeltaStream:
    """Writes table counter deltas to ``table_deltas``, treating a decrease as a wraparound."""

    def __init__(self, store: Store):
        source_schema = schemas.TABLE_SAMPLES
        self.memory = LastSampleState(
            store,
            "table_deltas_memory",
            source_schema,
            schemas.TABLE_OBJECT_KEY,
            TABLE_COUNTERS,
        )
        layout = _daily_layout(
            select_fields(source_schema, *TABLE_SAMPLE_KEY),
            schemas.booleans("is_late"),
            timestamps("previous_ts"),
            select_fields(source_schema, *TABLE_COUNTERS),
        )
        self.deltas = store.table("table_deltas", layout)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Store the deltas of a micro-batch. Late samples are flagged and have null deltas."""
        deltas = self.memory.pair(batch, batch_id).select(
            *TABLE_SAMPLE_KEY,
            "is_late",
            col("previous.ts").alias("previous_ts"),
            *(
                when(~col("is_late"), wrapped_delta(name, f"previous.{name}")).alias(
                    name
                )
                for name in TABLE_COUNTERS
            ),
            day_of("ts").alias("dt"),
        )
        self.deltas.append_new(deltas, TABLE_SAMPLE_KEY, _date_partition_filter(batch))

    def read(self) -> DataFrame:
        """Return all stored deltas."""
        return self.deltas.read().drop("dt")


class WaitSummaryStream:
    """Incrementally aggregates database samples into ``wait_summary``, per host and window."""

    def __init__(self, store: Store, interval_s: int = SECONDS_PER_HOUR):
        self.interval_s = interval_s
        source_schema = schemas.DB_SAMPLES
        self.memory = LastSampleState(
            store,
            "wait_summary_memory",
            source_schema,
            schemas.MEMBER,
            list(TIME_COUNTERS.values()),
        )
        self.intervals = store.table(
            "wait_intervals",
            _daily_layout(
                select_fields(source_schema, *DB_SAMPLE_KEY), _TIME_SPENT_FIELDS
            ),
        )
        self.summary = store.table(
            "wait_summary",
            _daily_layout(
                schemas.strings("hostname"),
                timestamps("window_start"),
                bigints("intervals"),
                _TIME_SPENT_FIELDS,
                bigints("wait_pct"),
            ),
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Store the intervals that a micro-batch closes and recompute the affected windows."""
        window_start = period_start("ts", self.interval_s)
        batch = batch.withColumn("window_start", window_start)
        partition_date = day_of(window_start).alias("dt")
        date_filter = _date_partition_filter(batch, "window_start")
        closed_intervals = self.memory.pair(batch, batch_id).filter(
            col("previous").isNotNull()
        )
        self.intervals.append_new(
            closed_intervals.select(
                *DB_SAMPLE_KEY, *time_counter_deltas(), partition_date
            ),
            DB_SAMPLE_KEY,
            date_filter,
        )

        stored_intervals = (
            self.intervals.read()
            .filter(date_filter)
            .withColumn("window_start", window_start)
        )
        window_totals = sum_time_deltas_per_period(
            _filter_to_batch_keys(stored_intervals, batch, _WINDOW_KEY), self.interval_s
        )
        self.summary.upsert(
            checkpoint(window_totals.withColumn("dt", day_of("window_start"))),
            _WINDOW_KEY,
        )

    def read(self) -> DataFrame:
        """Return the current summary, including windows that are still open."""
        return self.summary.read().drop("dt")
