"""Read input tables from a data directory and filter samples."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rtrim

from fleetscope.functions.times import timestamp_literal
from fleetscope.sources.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/NAME.parquet`` (a file or directory), using its declared schema if any."""
    reader = (
        spark.read.schema(INPUT_SCHEMAS[name]) if name in INPUT_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class Selection:
    """Filter criteria for the samples a job reads. Unset or empty criteria match all rows.

    ``since`` is inclusive and ``before`` exclusive. Schema name comparisons ignore the trailing
    spaces that catalogs pad them with. Statements are selected by hex-encoded ``executable_ids``
    or by ``text_like``, a LIKE pattern matched against the full statement text.
    """

    hosts: Sequence[str] = ()
    since: datetime | None = None
    before: datetime | None = None
    member: int | None = None
    schema: str | None = None
    table: str | None = None
    section_type: str | None = None
    executable_ids: Sequence[str] = ()
    text_like: str | None = None

    def of_polls(self) -> Selection:
        """Return a copy with only the poll-level criteria: hosts and time range."""
        return Selection(self.hosts, self.since, self.before)

    def at_any_time(self) -> Selection:
        """Return a copy without the time range."""
        return replace(self, since=None, before=None)

    def narrow(self, samples_df: DataFrame) -> DataFrame:
        """Filter ``samples_df``, skipping criteria on columns it does not have."""
        predicates = []
        if self.hosts:
            predicates.append(("hostname", col("hostname").isin(*self.hosts)))
        if self.since:
            predicates.append(("ts", col("ts") >= timestamp_literal(self.since)))
        if self.before:
            predicates.append(("ts", col("ts") < timestamp_literal(self.before)))
        if self.member is not None:
            predicates.append(("member", col("member") == self.member))
        if self.schema:
            # The prefix predicate is redundant, but unlike the rtrim match it can be pushed down.
            schema = self.schema.rstrip(" ")
            predicates.append(("tabschema", col("tabschema").startswith(schema)))
            predicates.append(("tabschema", rtrim("tabschema") == schema))
        if self.table:
            predicates.append(("tabname", col("tabname") == self.table))
        if self.section_type:
            predicates.append(
                ("section_type", col("section_type") == self.section_type)
            )
        if self.executable_ids:
            binary_ids = [bytes.fromhex(hex_id) for hex_id in self.executable_ids]
            predicates.append(("executable_id", col("executable_id").isin(binary_ids)))
        if self.text_like:
            predicates.append(("stmt_text", col("stmt_text").like(self.text_like)))
        for column, predicate in predicates:
            if column in samples_df.columns:
                samples_df = samples_df.filter(predicate)
        return samples_df


NO_FILTER = Selection()
