"""Registry of built-in queries by name, and lookup of their equivalent SQL.

A query is a public function ``(spark, data_dir, ...)`` in a package's ``queries`` module. Its SQL,
if it has any, is ``sql/NAME.sql`` in the same package, written for DuckDB over the input tables.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from fleetscope.audit import queries as audit
from fleetscope.catalog import queries as catalog
from fleetscope.diagnostics import queries as diagnostics
from fleetscope.health import queries as health
from fleetscope.history import queries as history
from fleetscope.loading import queries as loading
from fleetscope.operators import queries as operators
from fleetscope.plans import queries as plans
from fleetscope.policies import queries as policies
from fleetscope.profiling import queries as profiling
from fleetscope.statements import queries as statements
from fleetscope.trends import queries as trends

Query = Callable[..., DataFrame]

_MODULES = (
    history,
    trends,
    health,
    statements,
    diagnostics,
    plans,
    catalog,
    profiling,
    audit,
    policies,
    loading,
    operators,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_equivalent_sql(query: Query) -> str | None:
    """Return the SQL that produces the same rows as ``query``, or None if there is none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
