"""English weekday names and numbers, from Sunday (1) to Saturday (7)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripclock.functions.sqltext import literal, quoted

# Ordered to match Spark's dayofweek.
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
SHORT_NAMES = {number: name[:3] for number, name in enumerate(WEEKDAYS, start=1)}


def weekday_name_sql(time_col: str) -> str:
    """Return the SQL expression for :func:`weekday_name`."""
    # About twice as fast as dayname, which does a locale lookup for every row.
    return f"elt(dayofweek({quoted(time_col)}), {', '.join(map(literal, SHORT_NAMES.values()))})"


def weekday_name(time_col: str) -> Column:
    """Return a timestamp's abbreviated weekday name, ``Mon`` to ``Sun``."""
    return F.expr(weekday_name_sql(time_col))


def weekday_number_sql(name_col: str) -> str:
    """Return the SQL expression for :func:`weekday_number`."""
    cases = " ".join(
        f"WHEN {literal(variant.lower())} THEN {number}"
        for number, weekday in enumerate(WEEKDAYS, start=1)
        for variant in (weekday, SHORT_NAMES[number])
    )
    return f"CASE lower({quoted(name_col)}) {cases} END"


def weekday_number(name_col: str) -> Column:
    """Map a full or three-letter weekday name (case-insensitive) to its number, or null if unrecognised."""
    return F.expr(weekday_number_sql(name_col))
