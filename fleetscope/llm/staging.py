"""Materialize intermediate tables in the shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetscope.session import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back so that it survives executor loss.

    Unlike a checkpoint, the Parquet table is compressed and supports column pruning. Upstream
    shuffle files are no longer needed, so shuffle cleanup is enabled to delete them immediately.
    """
    spark = df.sparkSession
    staging_path = new_scratch_path(spark, purpose)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(staging_path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(staging_path)
