"""Quoting and escaping of identifiers and literals in SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

Scalar = str | bool | int | float


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a value as a SQL literal. Floats become doubles with no loss of precision."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def array_literal(values: Iterable[Scalar]) -> str:
    """Format values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def partition_by(columns: Iterable[str]) -> str:
    """Return a window's ``PARTITION BY`` clause, or an empty string if there are no columns."""
    names = ", ".join(map(quoted, columns))
    return f"PARTITION BY {names}" if names else ""
