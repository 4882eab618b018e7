"""Change plans that migrate the installed audit configuration to the desired state.

Changes are only planned and persisted. This module never connects to a database.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    concat,
    lit,
    posexplode,
    struct,
    when,
)

from fleetscope.functions.columns import translate_code
from fleetscope.operators.rows import union_by_name
from fleetscope.policies.configuration import (
    BINDING_KEY,
    OBJECT_KEY,
    POLICY_KEY,
    SETTING_COLUMNS,
    Configuration,
)
from fleetscope.sources.delimited import write_lines
from fleetscope.sources.store import Store

# An object can have only one policy, so it must be detached before it is attached elsewhere.
ACTION_ORDER = {"create": 1, "alter": 2, "detach": 3, "attach": 4}

# Mappings from catalog codes to SQL keywords.
STATUS_KEYWORDS = {"B": "BOTH", "S": "SUCCESS", "F": "FAILURE", "N": "NONE"}
ERROR_TYPE_KEYWORDS = {"N": "NORMAL", "A": "AUDIT"}
PRINCIPAL_KEYWORDS = {"G": "group", "R": "role", "U": "user"}

_COMMENT = "made automatically, manual changes will be undone"


def diff_definitions(desired: Configuration, current: Configuration) -> DataFrame:
    """Return the desired settings of each policy that needs a ``create`` or ``alter``."""
    installed = current.settings.select(
        *POLICY_KEY, struct(*SETTING_COLUMNS).alias("installed")
    )
    action = when(col("installed").isNull(), "create").otherwise("alter")
    return (
        desired.settings.join(installed, list(POLICY_KEY), "left")
        .filter(~struct(*SETTING_COLUMNS).eqNullSafe(col("installed")))
        .select(*POLICY_KEY, action.alias("action"), *SETTING_COLUMNS)
    )


def diff_bindings(desired: Configuration, current: Configuration) -> DataFrame:
    """Return the bindings to ``attach`` (desired only) or ``detach`` (current only)."""
    all_bindings = union_by_name(
        config.bindings.withColumn("is_wanted", lit(is_desired))
        for config, is_desired in ((desired, True), (current, False))
    )
    action = when(bool_and("is_wanted"), "attach").when(~bool_or("is_wanted"), "detach")
    return (
        all_bindings.groupBy(*BINDING_KEY)
        .agg(action.alias("action"))
        .filter(col("action").isNotNull())
    )


def build_change_plan(desired: Configuration, current: Configuration) -> DataFrame:
    """List all changes with their ``step``. Obsolete policies are detached but not dropped.

    ``target`` is the SQL reference to the object, or null for unsupported objects.
    """
    definitions = diff_definitions(desired, current).drop(*SETTING_COLUMNS)
    changes = diff_bindings(desired, current).unionByName(
        definitions, allowMissingColumns=True
    )
    step = translate_code("action", ACTION_ORDER).alias("step")
    return changes.select(
        "databasename", step, "policy", *OBJECT_KEY, "action", target()
    )


def write_plan(plan: DataFrame, store: Store) -> DataFrame:
    """Save the sorted plan as ``policy_changes`` and return it.

    The ``unsupported_policy_changes`` view lists the changes that require manual intervention.
    """
    stored = store.save(
        "policy_changes", plan.orderBy("databasename", "step", "policy", *OBJECT_KEY)
    )
    store.create_view(
        "unsupported_policy_changes",
        f"SELECT * FROM {store.qualified('policy_changes')} "
        "WHERE action IN ('attach', 'detach') AND target IS NULL",
    )
    return stored


def build_definition_statements(
    desired: Configuration, current: Configuration
) -> DataFrame:
    """Generate the DDL for each create and alter, or null if a setting has an unknown code."""
    policy = concat(lit('audit policy "'), "policy", lit('"'))
    parts = [col("action"), lit(" "), policy]
    for position, setting in enumerate(
        name for name in SETTING_COLUMNS if name.endswith("status")
    ):
        prefix = "," if position else " categories"
        category = setting.removesuffix("status")
        parts += [
            lit(f"{prefix} {category} status "),
            translate_code(setting, STATUS_KEYWORDS),
        ]
    parts += [
        lit(" error type "),
        translate_code("errortype", ERROR_TYPE_KEYWORDS),
        lit(";"),
    ]
    return diff_definitions(desired, current).select(
        *POLICY_KEY,
        "action",
        concat(*parts).alias("statement_text"),
        concat(lit("comment on "), policy, lit(f" is '{_COMMENT}';")).alias(
            "comment_text"
        ),
    )


def write_statements(statements: DataFrame, store: Store, path: str) -> DataFrame:
    """Save the statements as ``policy_statements``, write them as text, and return them.

    The text files in ``path`` are grouped by database. The ``policies_with_unknown_codes`` view
    lists the policies for which no statement could be generated.
    """
    stored = store.save("policy_statements", statements)
    store.create_view(
        "policies_with_unknown_codes",
        f"SELECT databasename, policy, action FROM {store.qualified('policy_statements')} "
        "WHERE statement_text IS NULL",
    )
    script = stored.filter(col("statement_text").isNotNull()).select(
        *POLICY_KEY,
        posexplode(array("statement_text", "comment_text")).alias("position", "text"),
    )
    write_lines(script, path, "databasename", col("text"), ["policy", "position"])
    return stored


def target() -> Column:
    """Return the SQL reference to an audited object, or null if the object is unsupported."""
    name = col("objectname")
    principal = translate_code("subobjecttype", PRINCIPAL_KEYWORDS)
    targets = {
        "T": concat(lit("table "), "objectschema", lit("."), name),
        "i": concat(principal, lit(" "), name),
        "g": name,
        " ": "database",
    }
    return translate_code("objecttype", targets).alias("target")
