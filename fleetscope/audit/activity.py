"""Per-actor activity reports over the audit warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from fleetscope.functions.times import day_of
from fleetscope.operators.joins import lookup_join

_GROUP_COLUMNS = ("dt", "actor", "category_id", "outcome")


def actor_activity(warehouse: DataFrame) -> DataFrame:
    """Count records, servers and subjects by event date, actor, category and outcome.

    ``new_subjects`` counts subjects the actor first accessed that day, across all categories and
    outcomes; a spike indicates unusual behavior. Null actors form one group, as do null outcomes.
    """
    events = warehouse.withColumn("dt", day_of("event_time"))
    totals = events.groupBy(*_GROUP_COLUMNS).agg(
        count("*").alias("records"),
        count_distinct("server_name").alias("servers"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    accesses = (
        events.filter(col("subject").isNotNull())
        .select(*_GROUP_COLUMNS, "subject")
        .distinct()
    )
    first_seen = accesses.groupBy("actor", "subject").agg(
        F.min("dt").alias("first_day")
    )
    subject_counts = (
        lookup_join(accesses, first_seen, ["actor", "subject"])
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            count("*").alias("subjects"),
            count_if(col("dt") == col("first_day")).alias("new_subjects"),
        )
    )
    count_columns = ["records", "servers", "subjects", "new_subjects"]
    activity = lookup_join(totals, subject_counts, _GROUP_COLUMNS, "left").fillna(
        0, count_columns
    )
    return activity.select(*_GROUP_COLUMNS, *count_columns, "first_event", "last_event")
