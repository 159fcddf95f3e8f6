"""SQL expressions that distinguish finite numbers from nulls, NaN and infinities."""

from __future__ import annotations

from tripclock.functions.sqltext import quoted


def finite_sql(*columns: str) -> str:
    """Return a SQL predicate that is true if all columns are finite, and false or null otherwise."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return " AND ".join(
        f"abs(double({quoted(name)})) < double('inf')" for name in columns
    )


def finite_or_null_sql(column: str) -> str:
    """Return SQL that casts the column to double and replaces NaN and infinities with null."""
    return f"if({finite_sql(column)}, double({quoted(column)}), NULL)"
