"""A stored copy of the installed audit configuration, used to dry-run changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fleetscope.functions.columns import is_true
from fleetscope.policies.changes import (
    diff_bindings,
    build_change_plan,
    diff_definitions,
)
from fleetscope.policies.configuration import (
    BINDING_KEY,
    POLICY_KEY,
    SETTING_COLUMNS,
    Configuration,
)
from fleetscope.session import checkpoint, run_concurrently
from fleetscope.sources.schemas import (
    POLICY_OBJECT,
    POLICY_SETTINGS,
    build_schema,
    strings,
)
from fleetscope.sources.store import TableLayout, Store

_POLICY_KEY_FIELDS = strings("databasename policy")


class InstalledPolicies:
    """Manages the ``policy_settings`` and ``policy_bindings`` tables in a store."""

    def __init__(self, store: Store):
        self.spark = store.spark
        self.settings = store.table(
            "policy_settings",
            TableLayout(build_schema(_POLICY_KEY_FIELDS, POLICY_SETTINGS)),
        )
        self.bindings = store.table(
            "policy_bindings",
            TableLayout(build_schema(_POLICY_KEY_FIELDS, POLICY_OBJECT)),
        )

    def replace(self, current: Configuration) -> None:
        """Overwrite the stored configuration with ``current``."""
        run_concurrently(
            self.spark,
            [
                lambda: self.settings.overwrite(current.settings),
                lambda: self.bindings.overwrite(current.bindings.distinct()),
            ],
        )

    def configuration(self) -> Configuration:
        """Return the stored configuration."""
        return Configuration(self.settings.read(), self.bindings.read())

    def reconcile(self, desired: Configuration) -> None:
        """Apply the changes needed to reach ``desired``, and verify that none remain."""
        definition_changes = diff_definitions(desired, self.configuration())
        self.settings.upsert(definition_changes.drop("action"), POLICY_KEY)
        binding_changes = checkpoint(diff_bindings(desired, self.configuration()))
        self.bindings.delete_keys(
            binding_changes.filter(col("action") == "detach").select(*BINDING_KEY)
        )
        self.bindings.append(
            binding_changes.filter(col("action") == "attach").select(*BINDING_KEY)
        )
        if remaining_change := build_change_plan(desired, self.configuration()).first():
            raise RuntimeError(
                f"the configurations still differ, for instance in {remaining_change}"
            )

    def read(self) -> DataFrame:
        """Return a row per binding with its policy's settings, and one per unattached policy."""
        bindings = self.bindings.read().withColumn("attached", lit(True))
        return (
            self.settings.read()
            .join(bindings, list(POLICY_KEY), "left")
            .select(
                *BINDING_KEY,
                is_true(col("attached")).alias("attached"),
                *SETTING_COLUMNS,
            )
        )
