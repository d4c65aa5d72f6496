"""Look up queries and their reference SQL by name."""

import functools
import importlib
import inspect
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"-- uses: ([\w ]+)")
_REPEATS_PATTERN = re.compile(r"-- repeats: ([\w ]+)")


def get_all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    queries = {}
    for path in sorted(_PLANS_DIR.glob("*/queries.py")):
        module = importlib.import_module(f"{__package__}.{path.parent.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def list_sql_names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(_load_sql_files().keys() & get_all_queries().keys())


def build_sql(name: str) -> str:
    """Build a single DuckDB statement for a query, over views named after the input tables.

    A SQL file declares its dependencies on a ``-- uses:`` line. Inside a ``WITH`` clause, a
    ``-- repeats:`` line inlines files as CTEs again, so they read the names that clause shadows.
    """
    return f"WITH {_build_ctes(dict.fromkeys(_resolve_dependencies(name)))}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> Iterator[str]:
    for dependencies in _USES_PATTERN.findall(_load_sql_files()[name]):
        for dependency in dependencies.split():
            yield from _resolve_dependencies(dependency)
    yield name


def _build_ctes(names: Iterable[str]) -> str:
    def render_body(name: str) -> str:
        return _REPEATS_PATTERN.sub(
            lambda match: _build_ctes(match[1].split()), _load_sql_files()[name]
        )

    return ",\n".join(
        f"{name} AS MATERIALIZED (\n{render_body(name)})" for name in names
    )


@functools.cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in _PLANS_DIR.glob("*/*.sql")
    }
