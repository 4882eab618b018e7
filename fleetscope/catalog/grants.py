"""Effective permissions, granted directly or inherited through groups, PUBLIC and roles.

Each host is resolved independently, and a user, group and role with the same name are distinct.
Permissions are resolved per *principal* (a user, a group or PUBLIC) before being expanded to
users, so a large group only causes fan-out in the final join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from fleetscope.functions.columns import is_true
from fleetscope.operators.graphs import shortest_distances
from fleetscope.operators.joins import many_to_many_join, lookup_join
from fleetscope.operators.rows import deduplicate
from fleetscope.session import checkpoint

# The values of ``grantee_type``.
USER, GROUP, ROLE, PUBLIC = "U", "G", "R", "P"

_PRINCIPAL_KEY = ("hostname", "grantee_type", "grantee")
_ROLE_KEY = ("hostname", "role")
_PRIVILEGE_COLUMNS = ("privilege", "object_schema", "object_name")


def user_authorities(grants: DataFrame) -> DataFrame:
    """List each user's database authorities, with a flag for each type of grant path."""
    direct_grants = _select_grants(
        grants, "AUTHORITY", col("granted_name").alias("authority")
    )
    # There are few authorities, so propagate them up the hierarchy to every role that inherits
    # them. Traversal state then scales with the number of roles rather than role pairs.
    start_nodes = _filter_role_grants(direct_grants).select(
        "hostname", "authority", col("grantee").alias("node")
    )
    upward_edges = _get_role_hierarchy_edges(
        grants, source="granted_name", target="grantee"
    )
    role_authorities = shortest_distances(
        start_nodes, upward_edges, ["hostname"]
    ).withColumnRenamed("node", "role")
    inherited_grants = many_to_many_join(
        _get_role_assignments(grants), role_authorities, _ROLE_KEY
    )
    user_grants = _resolve_user_rights(
        grants, direct_grants, inherited_grants, ["authority"]
    )
    flags = [
        bool_or(matches_path & (col("grantee_type") == grantee_type)).alias(
            f"{prefix}_{name}"
        )
        for prefix, matches_path in (
            ("d", ~col("through_role")),
            ("role", col("through_role")),
        )
        for name, grantee_type in (("user", USER), ("group", GROUP), ("public", PUBLIC))
    ]
    return user_grants.groupBy("hostname", "authid", "authority").agg(*flags)


def object_privileges(grants: DataFrame) -> DataFrame:
    """List each user's object privileges, both direct and inherited."""
    permission_columns = [*_PRIVILEGE_COLUMNS, "is_grantable"]
    direct_grants = _select_grants(
        grants,
        "PRIVILEGE",
        col("granted_name").alias("privilege"),
        col("object_schema"),
        col("object_name"),
        is_true(col("grantable") == "Y").alias("is_grantable"),
    )
    # There are many privileges, so join them only after traversing the role hierarchy.
    role_privileges = _filter_role_grants(direct_grants).select(
        "hostname", col("grantee").alias("role"), *permission_columns
    )
    inherited_grants = many_to_many_join(
        _resolve_role_memberships(
            grants, role_privileges.select(*_ROLE_KEY).distinct()
        ),
        role_privileges,
        _ROLE_KEY,
    )
    is_direct = ~col("through_role") & (col("grantee_type") == USER)
    return (
        _resolve_user_rights(
            grants, direct_grants, inherited_grants, permission_columns
        )
        .groupBy("hostname", "authid", *_PRIVILEGE_COLUMNS)
        .agg(
            bool_or(is_direct).alias("is_direct"),
            bool_or("is_grantable").alias("is_grantable"),
        )
    )


def authorization_ids(grants: DataFrame) -> DataFrame:
    """List the users, groups and roles that have grants, with a count per grant kind."""
    kinds = ("AUTHORITY", "ROLE", "PRIVILEGE")
    kind = col("grant_kind")
    object_key = when(kind == "PRIVILEGE", struct("object_schema", "object_name"))
    return (
        deduplicate(
            grants.filter(kind.isin(*kinds)),
            _PRINCIPAL_KEY,
            kind,
            "granted_name",
            object_key,
        )
        .groupBy(
            "hostname",
            col("grantee").alias("authid"),
            col("grantee_type").alias("authid_type"),
        )
        .agg(*(count_if(kind == name).alias(f"{name.lower()}_count") for name in kinds))
    )


def _resolve_role_memberships(grants: DataFrame, roles: DataFrame) -> DataFrame:
    """Return each principal's direct and transitive memberships in ``roles``.

    The traversal keeps one row per start node and visited role, so each host is traversed from
    the side with fewer start nodes: down from its principals or up from its ``roles``.
    """
    assignments = _get_role_assignments(grants)
    principal_votes = (
        assignments.select(*_PRINCIPAL_KEY)
        .distinct()
        .select("hostname", lit(1).alias("vote"))
    )
    votes = principal_votes.union(roles.select("hostname", lit(-1)))
    directions = checkpoint(
        votes.groupBy("hostname").agg((F.sum("vote") > 0).alias("upward"))
    )

    def select_by_direction(downward_df: DataFrame, upward_df: DataFrame) -> DataFrame:
        combined = downward_df.withColumn("upward", lit(False)).union(
            upward_df.withColumn("upward", lit(True))
        )
        return lookup_join(combined, directions, ["hostname", "upward"], "left_semi")

    start_nodes = select_by_direction(
        assignments.withColumnRenamed("role", "node"),
        roles.select("hostname", lit(ROLE), col("role").alias("grantee"), "role"),
    )
    edges = select_by_direction(
        _get_role_hierarchy_edges(grants, source="grantee", target="granted_name"),
        _get_role_hierarchy_edges(grants, source="granted_name", target="grantee"),
    )
    reachable = shortest_distances(start_nodes, edges, ["hostname"]).withColumnRenamed(
        "node", "role"
    )
    downward_memberships = lookup_join(
        reachable.filter(~col("upward")), roles, _ROLE_KEY, "left_semi"
    )
    ancestor_roles = reachable.filter("upward").select(
        *_ROLE_KEY, col("grantee").alias("start")
    )
    upward_memberships = deduplicate(
        many_to_many_join(assignments, ancestor_roles, _ROLE_KEY),
        _PRINCIPAL_KEY,
        "start",
    )
    return checkpoint(
        downward_memberships.select(*_PRINCIPAL_KEY, "role").union(upward_memberships)
    )


def _resolve_user_rights(
    grants: DataFrame,
    direct_grants: DataFrame,
    inherited_grants: DataFrame,
    permission_columns: Sequence[str],
) -> DataFrame:
    """Return each user's permissions with the source principal and a ``through_role`` flag."""
    principal_grants = direct_grants.withColumn("through_role", lit(False)).unionByName(
        deduplicate(inherited_grants, _PRINCIPAL_KEY, *permission_columns).withColumn(
            "through_role", lit(True)
        )
    )
    return many_to_many_join(
        _get_user_principals(grants), principal_grants, _PRINCIPAL_KEY
    )


def _get_user_principals(grants: DataFrame) -> DataFrame:
    """Map each user (``authid``) to their principals: the user, PUBLIC and their groups."""

    def make_principal(grantee_type: str, grantee: Column) -> Column:
        return struct(lit(grantee_type).alias("grantee_type"), grantee.alias("grantee"))

    principals = array(
        make_principal(USER, col("grantee")),
        make_principal(PUBLIC, lit(None).cast("string")),
        when(col("grant_kind") == "GROUP", make_principal(GROUP, col("granted_name"))),
    )
    return (
        grants.filter(col("grantee_type") == USER)
        .select("hostname", col("grantee").alias("authid"), inline(principals))
        .filter(col("grantee_type").isNotNull())
        .distinct()
    )


def _select_grants(grants: DataFrame, kind: str, *columns: Column) -> DataFrame:
    """Return the distinct grants of ``kind``, normalizing PUBLIC's grantee name to null."""
    grantee = when(col("grantee_type") != PUBLIC, col("grantee"))
    matching_grants = grants.filter(col("grant_kind") == kind).withColumn(
        "grantee", grantee
    )
    return deduplicate(matching_grants, _PRINCIPAL_KEY, *columns)


def _filter_role_grants(grants: DataFrame) -> DataFrame:
    return grants.filter(col("grantee_type") == ROLE)


def _get_role_assignments(grants: DataFrame) -> DataFrame:
    assignments = _select_grants(grants, "ROLE", col("granted_name").alias("role"))
    return assignments.filter(col("grantee_type").isin(USER, GROUP, PUBLIC))


def _get_role_hierarchy_edges(grants: DataFrame, source: str, target: str) -> DataFrame:
    nested_roles = _filter_role_grants(grants).filter(col("grant_kind") == "ROLE")
    return nested_roles.select(
        "hostname", col(source).alias("source"), col(target).alias("target")
    )
