"""Regular expressions for validating raw CSV lines.

Spark's ``DROPMALFORMED`` mode checks only the fields that a query reads, so a count and a full
read of one file can disagree. This module instead validates the whole line with a single match before parsing.

A line is well-formed if splitting it on every comma gives the declared number of fields, and each
field is empty or matches the pattern for its type. Quoting and padding are not supported.
"""

from __future__ import annotations

from tripclock.functions.sqltext import literal, quoted
from tripclock.sources.layouts import Layout


def _bounded_integer_pattern(max_value: int) -> str:
    """Build a regex that matches integers from 0 to ``max_value``, allowing leading zeros."""
    digits = str(max_value)
    shorter_pattern = f"[0-9]{{1,{len(digits) - 1}}}"
    same_length_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"0*(?:{'|'.join([shorter_pattern, *same_length_patterns, digits])})"


def _signed_integer_pattern(bits: int) -> str:
    return f"{_bounded_integer_pattern(2 ** (bits - 1) - 1)}|-{_bounded_integer_pattern(2 ** (bits - 1))}"


_MONTH_AND_DAY = (
    "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])-(?:29|30)"
    "|(?:0[13578]|1[02])-31"
)
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = f"(?:[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)-02-29"
_DATE = f"(?:(?!0000)[0-9]{{4}}-(?:{_MONTH_AND_DAY})|{_LEAP_DAY})"
_TIME_OF_DAY = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

TYPE_PATTERNS = {
    "int": _signed_integer_pattern(32),
    "bigint": _signed_integer_pattern(64),
    "double": r"-?[0-9]++(?:\.[0-9]++)?",
    "timestamp_ntz": f"{_DATE} {_TIME_OF_DAY}",
    "string": "[^,]++",
}


def _field_pattern(kind: str) -> str:
    return f"(?:{TYPE_PATTERNS[kind]}|)"


def _matches_sql(expression: str, pattern: str) -> str:
    # Anchor with \z because $ would also match before a trailing line break.
    anchored_pattern = rf"\A{pattern}\z"
    return f"{expression} RLIKE {literal(anchored_pattern)}"


def matches_type_sql(field_expr: str, kind: str) -> str:
    """Return a SQL predicate checking that the string ``field_expr`` is empty or valid for type ``kind``."""
    return _matches_sql(field_expr, _field_pattern(kind))


def well_formed_sql(layout: Layout, line_column: str = "line") -> str:
    """Return a SQL predicate checking that ``line_column`` is a well-formed record of ``layout``."""
    return _matches_sql(
        quoted(line_column), ",".join(map(_field_pattern, layout.fields.values()))
    )


def header_sql(header_prefix: str, line_column: str = "line") -> str:
    """Return a SQL predicate checking that ``line_column`` is a header, regardless of its position in the file."""
    return f"startswith({quoted(line_column)}, {literal(header_prefix)})"
