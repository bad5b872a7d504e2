"""Entry points for every job and analysis, as ``(spark, data_dir) -> DataFrame`` over a warehouse directory.

File-based jobs get their input by exporting the warehouse's raw line tables to scratch space, and streaming
jobs by replaying its tables there. Output remains in scratch space until the application exits; call the
functions in ``plans``, ``streaming`` and ``models`` directly to use custom paths.

Queries with exact results have an equivalent DuckDB query in ``sql/NAME.sql``, and the tests compare the two.
"""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_SQL = resources.files(__name__) / "sql"


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def has_sql(name: str) -> bool:
    """Return whether the query has a SQL equivalent."""
    return (_SQL / f"{name}.sql").is_file()


def equivalent_sql(name: str) -> str:
    """Return a query's SQL, expanding each ``{{relation}}`` placeholder to its subquery in ``sql/shared``."""

    def expand_placeholders(template: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{read_shared_sql(match[1])})", template
        )

    def read_shared_sql(relation: str) -> str:
        return expand_placeholders(
            (_SQL / "shared" / f"{relation}.sql").read_text(encoding="utf-8")
        )

    return expand_placeholders((_SQL / f"{name}.sql").read_text(encoding="utf-8"))
