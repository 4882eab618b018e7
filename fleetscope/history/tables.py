"""Ingestion, reads and retention for the history tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from fleetscope.functions.times import day_of
from fleetscope.history.families import FAMILIES, ORIGIN, MetricFamily, get_families
from fleetscope.operators.rows import union_by_name
from fleetscope.session import run_concurrently
from fleetscope.sources.inputs import Selection
from fleetscope.sources.live import Fleet, poll
from fleetscope.sources.store import Store, build_partition_filter

RETENTION_DAYS = 32
APPLICATION_TABLES = Selection(schema="APP")


class History:
    """Manages a store's ``history_FAMILY`` tables, creating them when first opened.

    Statement text can contain literal values, so families that include it also get a view,
    ``history_FAMILY_without_text``, that can be granted to a wider audience.
    """

    def __init__(self, store: Store, families: Sequence[str] = ()):
        self.store = store
        self.families = get_families(families)
        self.tables = {
            f.name: store.table(f"history_{f.name}", f.layout) for f in self.families
        }
        for family in self._families_with_text():
            columns = ", ".join(
                name for name in family.schema.names if name != "stmt_text"
            )
            store.create_view(
                _view_name(family.name),
                f"SELECT {columns} FROM {self.tables[family.name].name}",
            )

    @property
    def sources(self) -> list[str]:
        """The names of the sample tables that these families are collected from."""
        return list(dict.fromkeys(family.source for family in self.families))

    def collect(
        self,
        samples: Mapping[str, DataFrame],
        selection: Selection = APPLICATION_TABLES,
    ) -> None:
        """Append the selected samples, keyed by source table, to every family that uses them.

        The write is idempotent: existing rows are skipped individually, so polls can be
        collected in any batches and in any order, and an interrupted run can simply be retried.
        """
        families = [family for family in self.families if family.source in samples]
        selected = {
            family.source: selection.narrow(samples[family.source])
            for family in families
        }
        sources_with_history = {
            family.source
            for family in families
            if self.tables[family.name].holds_data()
        }
        partition_filters = {
            source: build_partition_filter(
                selected[source].select(day_of("ts").alias("dt")), ["dt"]
            )
            for source in sources_with_history
        }

        def collect_family(family: MetricFamily) -> None:
            df = family.rows(selected[family.source])
            self.tables[family.name].append_new(
                df, ["ts", ORIGIN], partition_filters.get(family.source)
            )

        run_concurrently(
            self.store.spark, [partial(collect_family, family) for family in families]
        )

    def collect_live(
        self, fleet: Fleet, at: datetime, selection: Selection = APPLICATION_TABLES
    ) -> None:
        """Poll live databases and store the results as samples with timestamp ``at``.

        Each database is read once, so that all families reflect the same point in time.
        """
        for source in self.sources:
            poll_source = partial(
                poll, self.store.spark, source=source, at=at, selection=selection
            )
            for _, samples in fleet.read(source, poll_source):
                self.collect({source: samples}, selection)

    def read(self, family: str) -> DataFrame:
        """Return the history of one family."""
        return self.tables[family].read().select(*FAMILIES[family].schema.names)

    def by_origin(self, family: str) -> DataFrame:
        """Like ``read``, but with the full, untruncated key of each row's source sample."""
        df = self.tables[family].read()
        key_columns = df.schema[ORIGIN].dataType.names
        return df.drop(*key_columns).select("*", f"{ORIGIN}.*").drop(ORIGIN)

    def without_text(self, family: str) -> DataFrame:
        """Return the statement or activity history without statement text."""
        return self.store.spark.table(self.store.qualified(_view_name(family)))

    def inventory(self) -> DataFrame:
        """Count the stored rows and polls per family, host and day."""
        return count_polls({name: table.read() for name, table in self.tables.items()})

    def expire(self, as_of: date, days: int = RETENTION_DAYS) -> None:
        """Drop partitions over ``days`` days before ``as_of``. No rows are read or rewritten."""
        cutoff = as_of - timedelta(days=days)
        for table in self.tables.values():
            table.drop_partitions(
                [
                    spec
                    for spec in table.partitions()
                    if date.fromisoformat(spec["dt"]) < cutoff
                ]
            )

    def reset(self) -> None:
        """Truncate the tables, keeping their definitions."""
        for table in self.tables.values():
            table.truncate()

    def drop(self) -> None:
        """Drop the tables and their views."""
        for family in self._families_with_text():
            self.store.drop_view(_view_name(family.name))
        for table in self.tables.values():
            table.drop()

    def _families_with_text(self) -> list[MetricFamily]:
        return [
            family for family in self.families if "stmt_text" in family.columns.names
        ]


def count_polls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and polls per family, host and day. ``tables`` is keyed by family name."""
    timestamps_df = union_by_name(
        df.select(lit(name).alias("family"), "hostname", "dt", "ts")
        for name, df in tables.items()
    )
    return timestamps_df.groupBy("family", "hostname", "dt").agg(
        count("*").alias("row_count"),
        count_distinct("ts").alias("polls"),
        F.max("ts").alias("latest_ts"),
    )


def _view_name(family: str) -> str:
    return f"history_{family}_without_text"
