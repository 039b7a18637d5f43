"""Registry of named queries: functions that take ``(spark, folder)`` and return a DataFrame."""

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

QUERY_PACKAGES = ("adlog.trials", "adlog.audits", "adlog.reports", "adlog.models")

_registry: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function by name, making it available to ``all_queries`` and the CLI."""
    _registry[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    for package in QUERY_PACKAGES:
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__):
            importlib.import_module(f"{package}.{module.name}")
    return dict(sorted(_registry.items()))


def get_reference_sql(name: str) -> str | None:
    """Return a query's equivalent DuckDB SQL over the snapshot tables, or None if it has none.

    Reference SQL favours clear correctness over performance, and the tests validate the queries against it.
    Each statement is in the ``sql`` folder next to its query; a first line ``-- uses: a, b`` declares dependencies.
    """
    if name not in _load_sql_statements():
        return None
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_statements() -> dict[str, str]:
    folders = [resources.files(package) / "sql" for package in QUERY_PACKAGES]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        if folder.is_dir()
        for file in folder.iterdir()
    }


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.match(r"-- uses: (.*)", _load_sql_statements()[name])
    dependencies = [
        dep
        for direct_dep in (uses_match[1].split(", ") if uses_match else [])
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))
