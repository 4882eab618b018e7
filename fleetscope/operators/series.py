"""Time series operators that assume one series per key and one sample per series and ``ts``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, struct, xxhash64

from fleetscope.functions.times import day_of


def with_previous_sample(
    samples: DataFrame, key_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with the ``ts`` and ``columns`` of the series' preceding sample.

    It is null for the first sample. The lag is computed within each day, and only each day's
    first and last samples are shuffled together to fill it in across day boundaries, so a long
    or dense series is spread over many tasks.
    """
    sample = struct("ts", *columns)
    day_window = Window.partitionBy(
        xxhash64(*key_cols), *key_cols, day_of("ts")
    ).orderBy("ts")
    series_window = Window.partitionBy(xxhash64(*key_cols), *key_cols).orderBy("ts")
    lagged_df = samples.withColumns(
        {
            "previous": lag(sample).over(day_window),
            "_next_ts": lead("ts").over(day_window),
        }
    ).withColumn("_opens_day", col("previous").isNull())
    first_of_day_df = (
        lagged_df.filter(col("_opens_day") | col("_next_ts").isNull())
        .withColumn("previous", lag(sample).over(series_window))
        .filter("_opens_day")
    )
    return (
        lagged_df.filter(~col("_opens_day"))
        .unionByName(first_of_day_df)
        .drop("_opens_day", "_next_ts")
    )
