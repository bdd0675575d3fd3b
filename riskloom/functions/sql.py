"""Helpers for building SQL expression strings."""

import math
from collections.abc import Iterable, Mapping

# `$` is escaped because Spark applies `${...}` variable substitution before parsing SQL.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | float | int | None) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def literal_list(values: Iterable) -> str:
    return ", ".join(map(literal, values))


def is_in(expression: str, values: Iterable) -> str:
    literals = literal_list(values)
    return f"{expression} IN ({literals})" if literals else "false"


def named_struct(**fields: str) -> str:
    """Build a struct from the given field names and expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def inline_structs(structs: Iterable[str]) -> str:
    """Build a generator expression that explodes each input row into one row per struct."""
    return f"inline({array(structs)})"


def case_when(selector: str, cases: Mapping) -> str:
    """Build a CASE expression that looks up the selector's value in `cases`, defaulting to null."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {value}" for key, value in cases.items()
    )
    return f"CASE {selector} {branches} END" if cases else "NULL"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def true_condition_names(conditions: Mapping[str, str]) -> str:
    """Build an array of the names of the conditions that evaluate to true, in input order."""
    return f"array_compact({array(f'IF({predicate}, {literal(name)}, NULL)' for name, predicate in conditions.items())})"
