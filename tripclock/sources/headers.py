"""Read CSV files by header name, allowing column order, extra columns and quoting to vary between files.

A field that starts with ``"`` is quoted: commas in it are literal, and a backslash escapes a quote or
a backslash. Multiline fields are not supported. Spark's CSV reader maps columns by position across all
files, so this module instead resolves column positions per file from its first line.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.functions.sqltext import array_literal, literal, quoted
from tripclock.operators.lookups import Lookup
from tripclock.sources.layouts import TRIP_ID, Layout
from tripclock.sources.records import (
    describe_columns,
    infer_compatible_types,
    count_lines_by_file,
)
from tripclock.sources.spelling import matches_type_sql, header_sql
from tripclock.sources.text import TextFiles

OK = "ok"
MALFORMED = "malformed"
BAD_HEADER = "bad_header"

_FIELD_PATTERN = r'"(?:[^"\\]++|\\["\\]?+)*+"|(?!")[^,]*+'
_ESCAPE_PATTERN = r'\\(["\\])'
_LOWERCASE_FIELD_SQL = (
    f"translate(field, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)


def _split_fields_sql(quoting: bool) -> str:
    """Build SQL that splits ``line`` into fields, or returns null if its quoting is malformed."""
    simple_split = "split(line, ',', -1)"
    if not quoting:
        return simple_split
    unquoted = f"regexp_replace(substr(field, 2, length(field) - 2), {literal(_ESCAPE_PATTERN)}, '$1')"
    field_regex = literal(rf"\G({_FIELD_PATTERN}),")
    line_regex = literal(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z")
    return f"""CASE WHEN NOT contains(line, '"') THEN {simple_split}
        WHEN line || ',' RLIKE {line_regex} THEN transform(
            regexp_extract_all(line || ',', {field_regex}, 1), field -> if(startswith(field, '"'), {unquoted}, field)) END"""


@dataclass(frozen=True)
class CsvFilesWithHeaders:
    """Text ``files`` and their header validation results. ``headers`` has one row per non-empty file."""

    files: TextFiles
    headers: DataFrame
    layout: Layout
    quoting: bool

    @classmethod
    def of(
        cls, files: TextFiles, layout: Layout, quoting: bool = True
    ) -> CsvFilesWithHeaders:
        """Read the headers. A valid header is parsable, has all required columns and repeats no declared column."""
        declared_names = array_literal(layout.header_names)
        required_names = [
            header_name
            for name, header_name in zip(layout.fields, layout.header_names)
            if name not in layout.optional
        ]
        headers = (
            files.first_lines()
            .selectExpr(
                "*",
                f"transform(nvl({_split_fields_sql(quoting)}, array()), field -> {_LOWERCASE_FIELD_SQL}) AS names",
            )
            .selectExpr(
                "file_name",
                "xxhash64(line) AS header_hash",
                "size(names) AS width",
                f"transform({declared_names}, name -> int(array_position(names, lower(name))) - 1) AS places",
                f"filter({array_literal(required_names)}, name -> NOT array_contains(names, lower(name))) AS missing",
                f"filter({declared_names}, name -> size(array_remove(names, lower(name))) < size(names) - 1) AS repeated",
            )
            .withColumn("is_usable", F.expr("size(missing) = 0 AND size(repeated) = 0"))
        )
        return cls(files, Lookup.of(headers).table, layout, quoting)

    def unusable(self) -> DataFrame:
        """Return the files with invalid headers, with their ``missing`` and ``repeated`` column names."""
        return self.headers.where("NOT is_usable").select(
            "file_name", "missing", "repeated"
        )

    def _lines(self) -> DataFrame:
        """Return all lines, each joined with its file's header metadata."""
        files = replace(
            self.files, splits=self.files.splits.join(self.headers, "file_name")
        )
        lines = files.lines(
            "first_id_in_file", "is_usable", "header_hash", "width", "places"
        )
        return lines.withColumn("line_no", F.expr("line_id - first_id_in_file + 1"))

    def usable_lines(self) -> DataFrame:
        """Return the lines of files with a valid header. Any subset can be passed to :meth:`parse`."""
        return self._lines().where("is_usable")

    def _judged(self, lines: DataFrame) -> DataFrame:
        """Validate lines, adding ``status``, the typed fields and, for invalid lines, ``reason`` and ``bad_field``."""
        dtypes = list(self.layout.fields.values())
        raw_values_sql = ", ".join(
            f"nullif(get(fields, places[{i}]), '') AS text_{i}"
            for i in range(len(dtypes))
        )
        type_checks = [
            f"if(NOT {matches_type_sql(f'text_{i}', dtype)}, places[{i}] + 1, NULL)"
            for i, dtype in enumerate(dtypes)
        ]
        type_checks = [
            check for check, dtype in zip(type_checks, dtypes) if dtype != "string"
        ]
        is_parsable = (
            "is_usable AND line_no > 1 AND fields IS NOT NULL AND size(fields) = width"
        )
        status_sql = f"CASE WHEN NOT is_usable THEN '{BAD_HEADER}' WHEN misfit IS NULL THEN '{OK}' ELSE '{MALFORMED}' END"
        casts_sql = ", ".join(
            f"CAST(if(misfit IS NULL, text_{i}, NULL) AS {dtype}) AS {quoted(name)}"
            for i, (name, dtype) in enumerate(self.layout.fields.items())
        )
        reason_sql = f"""CASE WHEN status = '{OK}' THEN NULL WHEN status = '{BAD_HEADER}' THEN status
            WHEN trim(line) = '' THEN 'blank'
            WHEN xxhash64(line) = header_hash OR {header_sql(self.layout.header_start)} THEN 'header'
            WHEN fields IS NULL THEN 'quoting' WHEN size(fields) <> width THEN 'field_count' ELSE 'bad_value' END"""
        # inline() blocks pushdown of later filters, so each line is split and validated only once.
        return (
            lines.selectExpr("*", f"{_split_fields_sql(self.quoting)} AS fields")
            .selectExpr("*", f"inline(array(struct({raw_values_sql})))")
            .selectExpr(
                "*",
                f"if({is_parsable}, least({', '.join([*type_checks, 'NULL', 'NULL'])}), 0) AS misfit",
            )
            .selectExpr(
                "*", f"inline(array(struct({status_sql} AS status, {casts_sql})))"
            )
            .selectExpr("*", f"{reason_sql} AS reason", f"line_id AS {TRIP_ID}")
            .selectExpr("*", "if(reason = 'bad_value', misfit, NULL) AS bad_field")
        )

    def judged_lines(self, reasons: bool = False) -> DataFrame:
        """Return each line after the header as ``trip_id``, ``file_name``, ``line_no``, ``status`` and typed fields.

        A line is ``ok`` if its field count matches the header and each declared field is empty or valid
        for its type. Fields are null on invalid lines and where the file lacks the column. With
        ``reasons``, invalid lines also include the diagnostic columns of :meth:`rejected_lines`.
        """
        columns = [
            TRIP_ID,
            "file_name",
            "line_no",
            "status",
            *map(quoted, self.layout.fields),
        ]
        diagnostic_columns = (
            [f"if(status = '{OK}', NULL, line) AS line", "reason", "bad_field"]
            if reasons
            else []
        )
        return self._judged(self._lines().where("line_no > 1")).selectExpr(
            *columns, *diagnostic_columns
        )

    def parse(self, lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Parse the valid lines in a subset of :meth:`usable_lines`, passing through the ``keep`` columns."""
        return (
            self._judged(lines)
            .where(f"status = '{OK}'")
            .select(TRIP_ID, *map(quoted, [*keep, *self.layout.fields]))
        )

    def records(self) -> DataFrame:
        """Parse all valid lines into typed records. Raises ``ValueError`` if any file has an invalid header."""
        if file := self.unusable().orderBy("file_name").first():
            raise ValueError(
                f"the header of {file.file_name} lacks {file.missing} and repeats {file.repeated}"
            )
        return self.parse(self.usable_lines())

    def rejected_lines(self) -> DataFrame:
        """Return the rejected lines, each with the first ``reason`` that applies.

        Reasons are ``bad_header`` (for a whole file), ``blank``, ``header``, ``quoting``, ``field_count`` and
        ``bad_value``. For ``bad_value``, ``bad_field`` is the first invalid field's position in the source file.
        """
        rejected = self._judged(self._lines()).where(f"status <> '{OK}'")
        return rejected.select("line_id", "file_name", "line", "reason", "bad_field")

    def audit(self) -> DataFrame:
        """Count the valid header lines, data lines and well-formed records in each file."""
        return count_lines_by_file(
            self._judged(self._lines()), "reason <=> 'header'", f"status = '{OK}'"
        )

    def infer_columns(self) -> DataFrame:
        """Infer the narrowest type of each column in the valid headers, declared or not, in first-seen order."""
        is_data = f"xxhash64(line) <> header_hash AND NOT {header_sql(self.layout.header_start)}"
        lines = (
            self.usable_lines()
            .where(is_data)
            .selectExpr("*", f"{_split_fields_sql(self.quoting)} AS fields")
        )
        lines = lines.where("size(fields) = width")
        values = lines.selectExpr(
            "header_hash", "posexplode(fields) AS (position, field)"
        )
        header_names = (
            self.files.first_lines()
            .join(self.headers.where("is_usable"), "file_name")
            .groupBy("header_hash", "line")
            .agg(F.min("first_id").alias("first_id"))
            .selectExpr(
                "*",
                f"posexplode({_split_fields_sql(self.quoting)}) AS (position, field)",
            )
        )
        agg_exprs = (
            "min(struct(first_id, position, field)) AS first",
            "bit_and(types) AS types",
        )
        columns = (
            header_names.join(
                infer_compatible_types(values, ["header_hash", "position"]),
                ["header_hash", "position"],
                "left",
            )
            .groupBy(F.expr(_LOWERCASE_FIELD_SQL))
            .agg(
                *map(F.expr, agg_exprs),
                F.expr("nvl(sum(empty_values), 0) AS empty_values"),
            )
        )
        return describe_columns(
            columns, "row_number() OVER (ORDER BY first)", "first.field"
        )
