"""Fixtures shared by all tests."""

from __future__ import annotations

import sys

import pytest

from fleetscope.session import get_local_session
from fleetscope.sources.store import Store

# Test jobs are too short to benefit from the JVM's optimising JIT compiler.
JVM_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
# Without its native library, Hadoop spawns a process for every file it writes.
JVM_PROCESS_LAUNCH_OPTIONS = (
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    jvm_options = (
        f"{JVM_JIT_OPTIONS} {JVM_PROCESS_LAUNCH_OPTIONS} -Dderby.system.home={tmp_dir}"
    )
    session = get_local_session(
        8,
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": jvm_options,
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # Use a zone with daylight saving time; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark):
    return Store.scratch(spark, "test")
