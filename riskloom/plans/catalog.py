"""Registry of plans by name, along with their portable reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from riskloom.plans import (
    cases,
    dashboard,
    fraud_analysis,
    fraud_evaluation,
    fraud_scoring,
    fraud_training,
    intake,
    investigation,
    profiling,
    prompt_corpus,
    prompt_models,
    streams,
)

_MODULES = (
    intake,
    profiling,
    fraud_analysis,
    investigation,
    fraud_training,
    fraud_evaluation,
    fraud_scoring,
    cases,
    prompt_corpus,
    prompt_models,
    dashboard,
    streams,
)
_SQL_DIR = files("riskloom.plans") / "sql"

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}


def _resolve_view_dependencies(statement: str, views: dict[str, str]) -> dict[str, str]:
    """Return the views a statement depends on, directly or transitively, in topological order."""
    dependencies = {}
    for name in re.findall(r"(?:FROM|JOIN|UNPIVOT)\s+(\w+)", statement):
        if name in views:
            dependencies |= _resolve_view_dependencies(views[name], views) | {
                name: views[name]
            }
    return dependencies


def sql_definitions() -> dict[str, str]:
    """Return a self-contained DuckDB query over the input tables for each plan expressible in SQL.

    The queries favour readability over scalability. The tests check each plan against its query.
    """

    def read_sql_files(directory) -> dict[str, str]:
        scripts = sorted(
            (entry for entry in directory.iterdir() if entry.name.endswith(".sql")),
            key=lambda entry: entry.name,
        )
        return {
            script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
            for script in scripts
        }

    views = read_sql_files(_SQL_DIR / "views")
    definitions = read_sql_files(_SQL_DIR)
    for name, statement in definitions.items():
        if dependencies := _resolve_view_dependencies(statement, views):
            ctes = ",\n".join(
                f"{view} AS (\n{body})" for view, body in dependencies.items()
            )
            definitions[name] = f"WITH {ctes}\nSELECT * FROM (\n{statement})"
    return definitions
