"""Desired and installed audit configurations, normalized for comparison."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    inline_outer,
    least,
    rtrim,
    size,
    translate,
    upper,
    when,
)

from fleetscope.functions.columns import is_true
from fleetscope.functions.text import or_empty
from fleetscope.operators.ranking import first_per_group
from fleetscope.sources.delimited import delimited_line, read_lines, write_lines
from fleetscope.sources.schemas import POLICY_OBJECT, POLICY_SETTINGS

# Values of the ``side`` column.
DESIRED, CURRENT = "DESIRED", "CURRENT"

SETTING_COLUMNS = tuple(POLICY_SETTINGS.names)
OBJECT_KEY = tuple(POLICY_OBJECT.names)
POLICY_KEY = ("databasename", "policy")
BINDING_KEY = (*POLICY_KEY, *OBJECT_KEY)
EXPORTED_FIELDS = (
    "policy",
    "objectschema",
    "objectname",
    *SETTING_COLUMNS,
    "objecttype",
    "subobjecttype",
)


class Configuration(NamedTuple):
    """The ``settings`` of each policy, and the ``bindings`` of policies to objects."""

    settings: DataFrame
    bindings: DataFrame


def configuration(
    policies: DataFrame, side: str, database: str | None = None
) -> Configuration:
    """Return the configuration for ``side``, optionally filtered to one database.

    If several names normalize to the same policy, the one that sorts first provides the settings.
    """
    filtered = policies.filter((col("side") == side) & _policy_exists())
    if database is not None:
        filtered = filtered.filter(col("databasename") == database)
    normalized = filtered.withColumn("policy", _normalized_policy_name())
    return Configuration(
        first_per_group(
            normalized, POLICY_KEY, ["auditpolicyname", "auditpolicyid"]
        ).select(*POLICY_KEY, *SETTING_COLUMNS),
        _explode_policy_objects(filtered.filter(size("objects") > 0)).select(
            *BINDING_KEY
        ),
    )


def export_configuration(
    policies: DataFrame, path: str, separator: str = "#"
) -> DataFrame:
    """Write both configurations under ``path`` as sorted text for ``diff``, and read them back."""
    policy_objects = _explode_policy_objects(policies.filter(_policy_exists()))
    line = delimited_line(EXPORTED_FIELDS, separator)
    write_lines(
        policy_objects,
        path,
        "databasename",
        line,
        ["policy", *OBJECT_KEY, *SETTING_COLUMNS],
        ["side"],
    )
    return read_lines(policies.sparkSession, path, "databasename", ["side"])


def check_sync(policies: DataFrame) -> DataFrame:
    """Report per database whether the two configurations match, with counts of unmatched lines."""
    desired = col("desired")
    current = col("current")
    flagged = policies.withColumn("counts", _policy_exists())
    return (
        _explode_policy_objects(flagged)
        .groupBy("databasename", *map(or_empty, EXPORTED_FIELDS))
        .agg(
            count_if(col("counts") & (col("side") == DESIRED)).alias("desired"),
            count_if(col("side") == CURRENT).alias("current"),
        )
        .groupBy("databasename")
        .agg(
            F.sum(desired).alias("desired_lines"),
            F.sum(current).alias("current_lines"),
            F.sum(desired - least(desired, current)).alias("only_desired"),
            F.sum(current - least(desired, current)).alias("only_current"),
            bool_and(desired == current).alias("in_sync"),
        )
    )


def _policy_exists() -> Column:
    """Match all installed policies, attached or not, and desired ones with at least one object."""
    is_desired = (col("side") == DESIRED) & is_true(size("objects") > 0)
    return is_desired | (col("side") == CURRENT)


def _normalized_policy_name() -> Column:
    return translate(upper("auditpolicyname"), " ", "_")


def _explode_policy_objects(policies: DataFrame) -> DataFrame:
    """Return one row per policy and object, normalizing desired objects to match the catalog."""
    is_desired = col("side") == DESIRED
    name = rtrim("objectname")
    subtype = col("subobjecttype")
    return policies.select("*", inline_outer("objects")).withColumns(
        {
            "policy": _normalized_policy_name(),
            "objectschema": rtrim("objectschema"),
            "objectname": when(
                is_desired & (name == "DATABASE"), "CURRENT SERVER"
            ).otherwise(name),
            "subobjecttype": when(is_desired & subtype.isNull(), " ").otherwise(
                subtype
            ),
        }
    )
