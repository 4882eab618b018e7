"""Spark session setup, checkpointing, and the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

T = TypeVar("T")

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One audit load or micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression slows plan construction for wide reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended configuration, which does not affect results."""
    conf = {**SPARK_CONF, **(extra_conf or {})}
    return SparkSession.builder.appName("fleetscope").config(map=conf).getOrCreate()


def get_local_session(
    cores: int, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session tuned for a single machine."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # Listing local directories on the driver is faster than launching a Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.ui.showConsoleProgress": "false",
    }
    return get_session({**local_conf, **(extra_conf or {})})


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="fleetscope-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}_{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(rows: DataFrame, *agg_exprs: Column) -> tuple:
    """Return the checkpointed ``rows`` followed by the ``agg_exprs`` values from the same pass."""
    metrics = [expr.alias(f"_{i}") for i, expr in enumerate(agg_exprs)]
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, *metrics))
    return checkpointed_df, *(observation.get[f"_{i}"] for i in range(len(metrics)))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, wait for all, and return results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
