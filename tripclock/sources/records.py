"""Parse numbered CSV lines (``line_id``, ``file_name``, ``line``) into typed records.

Concatenated files contain repeated headers, truncated lines and non-CSV messages. These functions
parse the well-formed lines and report all others. Parsing and rejection also work on streaming
DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.functions.sqltext import array_literal, literal, quoted
from tripclock.sources.layouts import TRIP_ID, Layout
from tripclock.sources.spelling import matches_type_sql, header_sql, well_formed_sql

_SPLIT_FIELDS_SQL = "split(line, ',', -1)"

# Bit flags for the candidate types, narrowest first. A column's bitmask is the AND of its values' bitmasks.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp_ntz": 8}
_TYPE_DISPLAY_NAMES = {"timestamp_ntz": "timestamp"}

# Parses lines into typed records. Takes passthrough columns as the ``keep`` keyword argument.
Parser = Callable[..., DataFrame]


def filter_well_formed_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the data lines that match ``layout``, without parsing them."""
    return lines.where(
        f"{well_formed_sql(layout)} AND NOT {header_sql(layout.header_start)}"
    )


def parse_lines(
    lines: DataFrame, layout: Layout, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each well-formed line into the declared schema, using the line id as ``trip_id``.

    Empty fields become null. Downstream column pruning doesn't affect which lines are accepted.
    ``keep`` lists additional columns of ``lines`` to pass through.
    """
    # from_csv is no faster and can't disable quoting: it falls back to NUL as the quote character.
    casts_sql = ", ".join(
        f"CAST(nullif(fields[{position}], '') AS {dtype}) AS {quoted(name)}"
        for position, (name, dtype) in enumerate(layout.fields.items())
    )
    passthrough_columns = [quoted(name) for name in keep]
    # Predicate pushdown inlines a projection into each downstream filter, which would parse a line once
    # per condition. Filters stay above a generator, so inline() ensures each line is parsed only once.
    return (
        filter_well_formed_lines(lines, layout)
        .selectExpr(
            f"line_id AS {TRIP_ID}",
            *passthrough_columns,
            f"{_SPLIT_FIELDS_SQL} AS fields",
        )
        .selectExpr(
            TRIP_ID, *passthrough_columns, f"inline(array(struct({casts_sql})))"
        )
    )


def rejected_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the lines that :func:`parse_lines` drops, each with the first reason that applies.

    ``reason`` is ``blank``, ``header``, ``field_count`` or ``bad_value``. For ``bad_value``,
    ``bad_field`` is the 1-based position of the first field that is invalid for its type.
    """
    is_header = header_sql(layout.header_start)
    reason_sql = (
        f"CASE WHEN trim(line) = '' THEN 'blank' WHEN {is_header} THEN 'header'"
        f" WHEN size(fields) != {len(layout.fields)} THEN 'field_count' ELSE 'bad_value' END"
    )
    bad_field_cases = " ".join(
        f"WHEN NOT {matches_type_sql(f'fields[{position}]', dtype)} THEN {position + 1}"
        for position, dtype in enumerate(layout.fields.values())
    )
    return (
        lines.where(f"NOT {well_formed_sql(layout)} OR {is_header}")
        .selectExpr("line_id", "file_name", "line", f"{_SPLIT_FIELDS_SQL} AS fields")
        .selectExpr("*", f"{reason_sql} AS reason")
        .selectExpr(
            "*",
            f"if(reason = 'bad_value', CASE {bad_field_cases} END, NULL) AS bad_field",
        )
        .drop("fields")
    )


def audit_files(lines: DataFrame, layout: Layout) -> DataFrame:
    """Count the header lines, data lines and well-formed records in each file."""
    return count_lines_by_file(
        lines, header_sql(layout.header_start), well_formed_sql(layout)
    )


def count_lines_by_file(lines: DataFrame, is_header: str, is_record: str) -> DataFrame:
    """Compute the :func:`audit_files` counts using the given SQL predicates for headers and records."""
    flagged = lines.selectExpr(
        "file_name", "line_id", f"{is_header} AS is_header", f"{is_record} AS is_record"
    )
    counts = flagged.groupBy("file_name").agg(
        F.expr("count(*) AS total_lines"),
        F.expr("count_if(is_header) AS header_lines"),
        F.expr("count_if(is_record AND NOT is_header) AS well_formed"),
        F.expr("min_by(is_header, line_id) AS starts_with_header"),
    )
    return counts.selectExpr(
        "file_name",
        "total_lines",
        "header_lines",
        "total_lines - header_lines AS data_lines",
        "well_formed",
        "total_lines - header_lines - well_formed AS malformed",
        "starts_with_header",
    )


def _compatible_types_sql(field: str) -> str:
    """Build SQL for the ``_TYPE_BITS`` bitmask of all types that a field is valid for, or null if it is empty."""
    double_mask = _TYPE_BITS["double"]
    bigint_mask = double_mask | _TYPE_BITS["bigint"]
    # Run the cheap checks first, so that typical values need only one regex match.
    return f"""CASE
        WHEN {field} = '' THEN NULL
        WHEN contains({field}, ':') THEN if({matches_type_sql(field, "timestamp_ntz")}, {_TYPE_BITS["timestamp_ntz"]}, 0)
        WHEN contains({field}, '.') THEN if({matches_type_sql(field, "double")}, {double_mask}, 0)
        WHEN {matches_type_sql(field, "int")} THEN {bigint_mask | _TYPE_BITS["int"]}
        WHEN NOT {matches_type_sql(field, "double")} THEN 0
        WHEN {matches_type_sql(field, "bigint")} THEN {bigint_mask}
        ELSE {double_mask} END"""


def infer_columns(lines: DataFrame, header_prefix: str) -> DataFrame:
    """Infer column names from the first header and column types from all values.

    Each column gets the narrowest type compatible with all its non-empty values, so a single invalid
    value makes it a ``string``. Lines whose field count differs from the header's are ignored. The
    result is empty if there is no header.
    """
    is_header = header_sql(header_prefix)
    header = lines.where(is_header).selectExpr("min_by(line, line_id)").first()[0]
    names = header.split(",") if header else []

    comma_count_sql = "octet_length(line) - octet_length(replace(line, ','))"
    values = lines.where(
        f"NOT {is_header} AND {comma_count_sql} = {len(names) - 1}"
    ).selectExpr(f"posexplode({_SPLIT_FIELDS_SQL}) AS (position, field)")
    # Placeholders ensure one output row per column, even if the files contain only headers.
    placeholders = lines.sparkSession.range(0, len(names), numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    columns = infer_compatible_types(
        values.unionByName(placeholders, allowMissingColumns=True), ["position"]
    )
    return describe_columns(
        columns, "position + 1", f"string({array_literal(names)}[position])"
    )


def infer_compatible_types(values: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute each group's bitmask of ``types`` compatible with every ``field``, and count its ``empty_values``."""
    types_sql = (
        f"bit_and(if(field IS NULL, NULL, {_compatible_types_sql('field')})) AS types"
    )
    return values.groupBy(*group_keys).agg(
        F.expr(types_sql), F.expr("count_if(field = '') AS empty_values")
    )


def describe_columns(columns: DataFrame, number_sql: str, name_sql: str) -> DataFrame:
    """Report each column's number, name and narrowest type from the output of :func:`infer_compatible_types`."""
    type_cases = " ".join(
        f"WHEN (types & {bit}) > 0 THEN {literal(_TYPE_DISPLAY_NAMES.get(dtype, dtype))}"
        for dtype, bit in _TYPE_BITS.items()
    )
    return columns.selectExpr(
        f"{number_sql} AS column_no",
        f"{name_sql} AS column_name",
        f"CASE {type_cases} ELSE 'string' END AS inferred_type",
        "true AS nullable",
        "empty_values",
    )


def infer_layout(lines: DataFrame, header_prefix: str) -> Layout:
    """Build a layout from :func:`infer_columns`, for parsing files that have no declared layout."""
    dtype_by_display_name = {
        display_name: dtype for dtype, display_name in _TYPE_DISPLAY_NAMES.items()
    }
    columns = sorted(infer_columns(lines, header_prefix).collect())
    fields = {
        column.column_name: dtype_by_display_name.get(
            column.inferred_type, column.inferred_type
        )
        for column in columns
    }
    if not fields or len(fields) < len(columns):
        raise ValueError(f"no header of distinct names starts with {header_prefix!r}")
    return Layout(fields, header_prefix)


@dataclass(frozen=True)
class LandedLines:
    """Numbered lines with fields in the declared order. Shares its parsing interface with ``CsvFilesWithHeaders``."""

    lines: DataFrame
    layout: Layout

    def usable_lines(self) -> DataFrame:
        return self.lines

    def parse(self, lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        return parse_lines(lines, self.layout, keep)

    def records(self) -> DataFrame:
        return self.parse(self.lines)

    def rejected_lines(self) -> DataFrame:
        return rejected_lines(self.lines, self.layout)

    def audit(self) -> DataFrame:
        return audit_files(self.lines, self.layout)

    def infer_columns(self) -> DataFrame:
        return infer_columns(self.lines, self.layout.header_start)
