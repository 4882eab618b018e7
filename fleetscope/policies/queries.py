"""Audit policy jobs that read from a data directory and write to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.policies import changes
from fleetscope.policies.configuration import (
    CURRENT,
    DESIRED,
    Configuration,
    configuration,
    export_configuration,
    check_sync,
)
from fleetscope.policies.installed import InstalledPolicies
from fleetscope.policies.script import PolicyScripts
from fleetscope.session import new_scratch_path
from fleetscope.sources.inputs import read_input
from fleetscope.sources.store import Store


def policy_change_plan(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Save and return the ordered changes needed to reconcile one or all databases."""
    plan = changes.build_change_plan(
        *_load_desired_and_current(spark, data_dir, database)
    )
    return changes.write_plan(plan, Store.scratch(spark, "policies"))


def policy_definition_statements(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write the create or alter statement for each policy that is missing or has drifted."""
    statements = changes.build_definition_statements(
        *_load_desired_and_current(spark, data_dir, database)
    )
    return changes.write_statements(
        statements,
        Store.scratch(spark, "policies"),
        new_scratch_path(spark, "policy_statements"),
    )


def policy_change_script(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write the script that creates, alters, detaches and attaches a database's policies."""
    scripts = PolicyScripts(Store.scratch(spark, "policies"))
    scripts.write(*_load_desired_and_current(spark, data_dir, database), database)
    return scripts.read()


def policy_configuration_export(
    spark: SparkSession, data_dir: str, separator: str = "#"
) -> DataFrame:
    """Export the desired and installed configurations as text for comparison."""
    policies = read_input(spark, data_dir, "audit_policies")
    return export_configuration(
        policies, new_scratch_path(spark, "policy_export"), separator
    )


def policy_sync_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each database's installed configuration matches the desired one."""
    return check_sync(read_input(spark, data_dir, "audit_policies"))


def policy_state_after_changes(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Apply the planned changes to a stored copy of the installed configuration and return it."""
    desired, current = _load_desired_and_current(spark, data_dir, database)
    installed = InstalledPolicies(Store.scratch(spark, "policies"))
    installed.replace(current)
    installed.reconcile(desired)
    return installed.read()


def _load_desired_and_current(
    spark: SparkSession, data_dir: str, database: str | None
) -> tuple[Configuration, Configuration]:
    policies = read_input(spark, data_dir, "audit_policies")
    return configuration(policies, DESIRED, database), configuration(
        policies, CURRENT, database
    )
