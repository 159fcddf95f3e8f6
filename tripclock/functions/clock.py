"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

Meters record local time without a time zone. ``date_format``, ``date_trunc`` and ``timestamp_diff``
convert these values through the session time zone, which shifts timestamps that fall in a DST gap.
The functions here avoid that conversion, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripclock.functions.sqltext import literal, quoted

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
ISO_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _epoch_seconds_sql(time_col: str) -> str:
    # unix_timestamp truncates toward the epoch, so fractional pre-1970 timestamps come out one second late.
    time_col = quoted(time_col)
    pre_epoch_correction = f"int(extract(SECOND FROM {time_col}) % 1 > 0)"
    return f"(unix_timestamp({time_col}) - if({time_col} < {_EPOCH}, {pre_epoch_correction}, 0))"


def duration_seconds_sql(start_col: str, end_col: str) -> str:
    """Return the SQL expression for :func:`duration_seconds`."""
    return f"({_epoch_seconds_sql(end_col)} - {_epoch_seconds_sql(start_col)})"


def epoch_seconds(time_col: str) -> Column:
    """Return the seconds from 1970-01-01 00:00:00 to the timestamp, rounded down."""
    return F.expr(_epoch_seconds_sql(time_col))


def from_epoch_seconds(seconds_col: str) -> Column:
    """Convert epoch seconds to a wall-clock timestamp; the inverse of :func:`epoch_seconds`."""
    return F.expr(f"{_EPOCH} + {quoted(seconds_col)} * INTERVAL 1 SECOND")


def hour_epoch_seconds(time_col: str) -> Column:
    """Return :func:`epoch_seconds` of the timestamp truncated to the hour."""
    seconds = _epoch_seconds_sql(time_col)
    return F.expr(f"{seconds} - pmod({seconds}, 3600)")


def duration_seconds(start_col: str, end_col: str) -> Column:
    """Return signed wall-clock seconds from ``start_col`` to ``end_col``, each first truncated to the second."""
    return F.expr(duration_seconds_sql(start_col, end_col))


def duration_minutes(start_col: str, end_col: str) -> Column:
    """Return :func:`duration_seconds` in whole minutes, truncated toward zero (-90 seconds gives -1)."""
    return F.expr(f"{duration_seconds_sql(start_col, end_col)} DIV 60")


def elapsed_seconds(start_col: str, end_col: str, time_zone: str) -> Column:
    """Return the actual elapsed seconds between two local timestamps in ``time_zone``.

    Timestamps in a DST gap or overlap use the offset in effect before the transition.
    """

    def to_utc_seconds_sql(time_col: str) -> str:
        local_ts = f"timestamp_seconds({_epoch_seconds_sql(time_col)})"
        return f"unix_seconds(to_utc_timestamp({local_ts}, {literal(time_zone)}))"

    return F.expr(f"{to_utc_seconds_sql(end_col)} - {to_utc_seconds_sql(start_col)}")


def format_time(time_col: str, pattern: str = ISO_PATTERN) -> Column:
    """Format the timestamp as a string using a Spark datetime pattern."""
    # The CSV writer is Spark's only pattern formatter that handles timestamp_ntz without conversion.
    # Use a control character as the separator so that commas in the pattern don't trigger quoting.
    options = f"map('timestampNTZFormat', {literal(pattern)}, 'sep', chr(31))"
    time_col = quoted(time_col)
    return F.expr(
        f"if({time_col} IS NULL, NULL, to_csv(struct({time_col}), {options}))"
    )
