"""Look up predefined queries and their SQL definitions by name."""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _find_subject_files(name: str) -> dict[str, Traversable]:
    """Return files with the given name, keyed by subpackage. Supports zipped packages."""
    entries = sorted(
        resources.files(__package__).iterdir(), key=lambda entry: entry.name
    )
    candidates = {entry.name: entry / name for entry in entries if entry.is_dir()}
    return {
        subpackage: file for subpackage, file in candidates.items() if file.is_file()
    }


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the ``queries`` modules, keyed by name."""
    queries = {}
    for subpackage in _find_subject_files("queries.py"):
        module = importlib.import_module(f"{__package__}.{subpackage}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def has_sql(name: str) -> bool:
    """Return whether a SQL definition with the given name exists."""
    return bool(_find_subject_files(f"{name}.sql"))


def load_sql(name: str) -> str:
    """Load the named DuckDB query, which expects views named after the input tables."""
    (file,) = _find_subject_files(f"{name}.sql").values()
    return resolve_sql_dependencies(file.read_text(encoding="utf-8"))


def resolve_sql_dependencies(statement: str) -> str:
    """Inline the dependencies listed in the statement's ``-- uses:`` lines as CTEs."""
    dependencies = [
        name for line in _USES_PATTERN.findall(statement) for name in line.split(", ")
    ]
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{load_sql(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
