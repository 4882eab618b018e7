"""End-to-end tests for audit policy reconciliation, from change plan to stored result."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

from fleetscope.policies import changes, queries
from fleetscope.policies.configuration import (
    CURRENT,
    DESIRED,
    SETTING_COLUMNS,
    configuration,
)
from fleetscope.policies.installed import InstalledPolicies
from fleetscope.policies.script import PolicyScripts
from tests.support import make_input_df, collect_row_counts

ORDERS = {
    "objectschema": "APP  ",
    "objectname": "ORDERS",
    "objecttype": "T",
    "subobjecttype": " ",
}
UNKNOWN_TYPE_OBJECT = {"objectname": "X", "objecttype": "?"}


@pytest.fixture
def sides(spark):
    """Return the desired and current configurations for database A.

    One table in A moves to a new policy. Database B is filtered out.
    """
    rows = [
        ("A", CURRENT, "OLD", [ORDERS], "N"),
        ("A", DESIRED, "new one", [ORDERS], "A"),
        ("A", DESIRED, "broken", [UNKNOWN_TYPE_OBJECT], "?"),
        ("B", DESIRED, "other", [ORDERS], "N"),
    ]
    columns = ("databasename", "side", "auditpolicyname", "objects", "errortype")
    policies_df = make_input_df(
        spark,
        "audit_policies",
        [
            {
                "auditpolicyid": policy_id,
                **dict.fromkeys(SETTING_COLUMNS, "B"),
                **dict(zip(columns, row)),
            }
            for policy_id, row in enumerate(rows)
        ],
    )
    return configuration(policies_df, DESIRED, "A"), configuration(
        policies_df, CURRENT, "A"
    )


def test_change_plan_orders_detach_before_attach(spark, store, sides):
    plan_df = changes.write_plan(changes.build_change_plan(*sides), store)
    assert [(row.action, row.policy, row.target) for row in plan_df.collect()] == [
        ("create", "BROKEN", None),
        ("create", "NEW_ONE", None),
        ("detach", "OLD", "table APP.ORDERS"),
        ("attach", "BROKEN", None),
        ("attach", "NEW_ONE", "table APP.ORDERS"),
    ]
    unsupported_df = spark.table(store.qualified("unsupported_policy_changes"))
    assert collect_row_counts(unsupported_df, "policy", "objecttype") == {
        ("BROKEN", "?"): 1
    }


def test_writes_statements_and_reports_unknown_codes(spark, store, sides, tmp_path):
    changes.write_statements(
        changes.build_definition_statements(*sides), store, str(tmp_path / "out")
    )
    (path,) = tmp_path.glob("out/part-*")
    statement, comment = path.read_text().splitlines()
    assert statement.startswith(
        'A\tcreate audit policy "NEW_ONE" categories audit status BOTH, '
    )
    assert statement.endswith(", execute status BOTH error type AUDIT;")
    assert comment.startswith('A\tcomment on audit policy "NEW_ONE" is ')
    unknown_codes_df = spark.table(store.qualified("policies_with_unknown_codes"))
    assert collect_row_counts(unknown_codes_df) == {("A", "BROKEN", "create"): 1}


def test_script_is_complete_ordered_and_overwrites_previous_script(store, sides):
    desired, current = sides
    scripts = PolicyScripts(store)
    scripts.write(current, desired, "A")
    scripts.write(desired, current, "A")
    (path,) = scripts.text.read().inputFiles()
    assert Path(urlparse(path).path).read_text().splitlines() == [
        'A\tcreate audit policy "NEW_ONE" categories audit status BOTH, context status BOTH,'
        " validate status BOTH, checking status BOTH, secmaint status BOTH, objmaint status BOTH,"
        " sysadmin status BOTH, execute status BOTH error type AUDIT;",
        'A\tcomment on audit policy "NEW_ONE"'
        " is 'made automatically, manual changes will be undone';",
        "A\taudit table APP.ORDERS remove policy;",
        'A\taudit table APP.ORDERS using policy "NEW_ONE";',
    ]
    assert set(
        collect_row_counts(scripts.left_out.read(), "action", "policy", "reason")
    ) == {
        ("create", "BROKEN", "unknown setting code"),
        ("attach", "BROKEN", "unsupported object"),
    }
    scripts.write(desired, desired, "B")
    assert scripts.read().count() == 3
    scripts.write(desired, desired, "A")
    assert scripts.read().isEmpty() and scripts.text.read().isEmpty()


def test_reconcile_is_idempotent(store, sides):
    desired, current = sides
    installed = InstalledPolicies(store)
    installed.replace(current)
    for _ in range(2):
        installed.reconcile(desired)
        assert collect_row_counts(
            installed.read(), "policy", "objectname", "attached"
        ) == Counter(
            [("OLD", None, False), ("NEW_ONE", "ORDERS", True), ("BROKEN", "X", True)]
        )
