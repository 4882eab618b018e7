"""SQL scripts that reconcile a database's audit policies. They are generated but never executed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    concat_ws,
    lit,
    posexplode,
    split,
    when,
)

from fleetscope.functions.columns import translate_code
from fleetscope.operators.ranking import add_row_number
from fleetscope.policies.changes import (
    ACTION_ORDER,
    diff_bindings,
    build_definition_statements,
    target,
)
from fleetscope.policies.configuration import OBJECT_KEY, Configuration
from fleetscope.session import checkpoint
from fleetscope.sources.delimited import grouped_lines
from fleetscope.sources.schemas import ints, build_schema, strings
from fleetscope.sources.store import TableLayout, Store, Table

_STATEMENTS_LAYOUT = TableLayout(
    build_schema(
        strings("databasename"),
        ints("statement_no"),
        strings("action policy statement_text comment_text"),
    )
)
_SKIPPED_CHANGES_LAYOUT = TableLayout(
    build_schema(
        strings("databasename action policy reason"), strings(" ".join(OBJECT_KEY))
    )
)
_SCRIPT_TEXT_LAYOUT = TableLayout(
    build_schema(strings("line")), file_format="text", compression="none"
)


def build_change_statements(
    desired: Configuration, current: Configuration
) -> DataFrame:
    """Return every change with its ``statement_text``, which is null if no SQL can be generated."""
    suffixes = {
        "detach": " remove policy;",
        "attach": concat(lit(' using policy "'), "policy", lit('";')),
    }
    statement = concat(lit("audit "), target(), translate_code("action", suffixes))
    bindings = diff_bindings(desired, current).withColumn("statement_text", statement)
    return bindings.unionByName(
        build_definition_statements(desired, current), allowMissingColumns=True
    )


class PolicyScripts:
    """Stores each database's current script and any skipped changes.

    ``policy_scripts`` has one row per statement. ``policy_script_text`` holds the ordered scripts,
    including comments, as plain text files. Each line is prefixed with the database name and a tab.
    """

    def __init__(self, store: Store):
        self.statements = store.table("policy_scripts", _STATEMENTS_LAYOUT)
        self.left_out = store.table("policy_changes_left_out", _SKIPPED_CHANGES_LAYOUT)
        self.text = store.table("policy_script_text", _SCRIPT_TEXT_LAYOUT)

    def write(
        self, desired: Configuration, current: Configuration, database: str | None
    ) -> None:
        """Replace the script for ``database`` (all if None). Both inputs must have that scope."""
        changes = checkpoint(build_change_statements(desired, current))
        has_statement = col("statement_text").isNotNull()
        order_by = [
            translate_code("action", ACTION_ORDER),
            "policy",
            *map(asc_nulls_last, OBJECT_KEY),
        ]
        numbered = add_row_number(
            changes.filter(has_statement), ["databasename"], order_by, "statement_no"
        )
        _replace(self.statements, numbered, database)

        is_definition = col("action").isin("create", "alter")
        reason = when(is_definition, "unknown setting code").otherwise(
            "unsupported object"
        )
        _replace(
            self.left_out,
            changes.filter(~has_statement).withColumn("reason", reason),
            database,
        )

        lines = split(concat_ws("\n", "statement_text", "comment_text"), "\n")
        script = self.statements.read().select(
            "*", posexplode(lines).alias("line_no", "line")
        )
        sorted_lines = grouped_lines(
            script, "databasename", col("line"), ["statement_no", "line_no"]
        )
        self.text.overwrite(sorted_lines)

    def read(self) -> DataFrame:
        """Return the statements, numbered from 1 per database, without their comments."""
        return self.statements.read().drop("comment_text")


def _replace(table: Table, df: DataFrame, database: str | None) -> None:
    if database is None:
        table.overwrite(table.conform(df))
    else:
        table.delete(col("databasename") == database)
        table.append(table.conform(df))
