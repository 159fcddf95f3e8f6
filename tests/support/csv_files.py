"""A pure-Python reference parser for CSV files with headers, plus synthetic edge-case files."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import datetime
from pathlib import Path

from tests.support.datasets import METER_HEADER, METER_LINE, bucket_of
from tripclock.sources.layouts import METER

COLUMN_NAMES = METER_HEADER.lower().split(",")
REQUIRED_COLUMNS = [
    name
    for name, field in zip(COLUMN_NAMES, METER.fields)
    if field not in METER.optional
]


def split_csv_line(line: str) -> list[str] | None:
    values, pos = [], 0
    while pos <= len(line):
        if line.startswith('"', pos):
            value, pos = "", pos + 1
            while pos < len(line) and line[pos] != '"':
                pos += line[pos : pos + 2] in ('\\"', "\\\\")
                value, pos = value + line[pos], pos + 1
            if line[pos : pos + 2] not in ('"', '",'):
                return None
            pos += 1
        else:
            value = line[pos:].partition(",")[0]
            pos += len(value)
        values.append(value)
        pos += 1
    return values


def _parse_value(text: str, data_type: str) -> object:
    if not text or data_type == "string":
        return text or None
    if (
        data_type == "int"
        and re.fullmatch("-?[0-9]+", text)
        and -(2**31) <= int(text) < 2**31
    ):
        return int(text)
    if data_type == "double" and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return float(text)
    if data_type == "timestamp_ntz" and re.fullmatch(
        "[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}", text
    ):
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    raise ValueError(text)


def judged_lines(content: str) -> list[tuple]:
    """Return the line number, parse status and eleven meter fields for each line after the header."""
    lines = re.split("\r\n|\n|\r", content.removeprefix("\ufeff"))
    header, *lines = lines[:-1] if len(lines) > 1 and not lines[-1] else lines
    columns = [name.encode().lower().decode() for name in split_csv_line(header) or []]
    is_valid_header = set(REQUIRED_COLUMNS) <= set(columns) and all(
        columns.count(name) < 2 for name in COLUMN_NAMES
    )
    rows = []
    for line_number, line in enumerate(lines, start=2):
        try:
            raw_values = dict(zip(columns, split_csv_line(line) or [], strict=True))
            values = [
                _parse_value(raw_values.get(name, ""), data_type)
                for name, data_type in zip(COLUMN_NAMES, METER.fields.values())
            ]
        except ValueError:
            values = None
        status = (
            "bad_header" if not is_valid_header else "ok" if values else "malformed"
        )
        rows.append(
            (
                line_number,
                status,
                *(values if status == "ok" else [None] * len(COLUMN_NAMES)),
            )
        )
    return rows


def expected_file_records(files: Mapping[str, str]) -> list[tuple]:
    """Return each file's name, status, data and rejected line counts, train and holdout counts, and total trip seconds."""
    records, seen_contents = [], set()
    for name in sorted(
        files, key=lambda name: ([*map(int, re.findall("^-?[0-9]+", name))], name)
    ):
        content, lines, trips = files[name], judged_lines(files[name]), []
        if not content.removeprefix("\ufeff"):
            status = "empty"
        elif judged_lines(f"{content}\n.")[-1][1] == "bad_header":
            status = "bad_header"
        else:
            status = "copy" if content in seen_contents else "loaded"
        seen_contents.add(content)
        for _, _, _, start, end, _, _, lon, lat, _, *dropoff_coords, _ in (
            lines if status == "loaded" else []
        ):
            seconds = int((end - start).total_seconds()) if start and end else 0
            if all((lon, lat, *dropoff_coords, seconds)) and seconds < 3600:
                trips.append((bucket_of(f"{start},{end}") < 5, seconds))
        holdout_count, total_seconds = (
            sum(trip[index] for trip in trips) for index in (0, 1)
        )
        rejected_count = sum(line[1] != "ok" for line in lines)
        records.append(
            (
                name,
                status,
                len(lines),
                rejected_count,
                len(trips) - holdout_count,
                holdout_count,
                total_seconds,
            )
        )
    return records


def write_files(folder: Path, files: Mapping[str, str]) -> None:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())


def _reverse_fields(line: str) -> str:
    return ",".join(reversed(line.split(",")))


def _quote_fields(line: str) -> str:
    return ",".join(f'"{field}"' for field in line.split(","))


_QUOTING_CASES = [
    r'"a,b"',
    r'"say \"hi\", \\"',
    r'"c:\temp"',
    'in"side',
    '""',
    "",
    '"open',
    '"a"b',
    r'"a\"',
]
_QUOTING_CASES.append('"' + "x," * 20_000 + '"')

# Synthetic test data, including the malformed lines.
EDGE_CASE_FILES = {
    "plain/trips.csv": f"{METER_HEADER}\n{METER_LINE}\n\n{METER_HEADER}\n{METER_LINE},\n{METER_LINE}",
    "reversed/trips.csv": f"\ufeff{_reverse_fields(METER_HEADER).upper()}\r\n{_reverse_fields(METER_LINE)}\r\n{METER_LINE}\r\n",
    "quoted ü+%/trips.csv": "\r".join(
        [
            _quote_fields(METER_HEADER),
            _quote_fields(METER_LINE),
            METER_LINE.replace(",N,", r',"N, \"Y\" ",'),
            ",,,,,,,,,,",
            "",
            "",
        ]
    ),
    "month=1/trips.csv": "\n".join(
        [
            f"note,{METER_HEADER},note",
            *(f"{note},{METER_LINE},{note}" for note in _QUOTING_CASES),
        ]
    ),
    "needed.csv": "\n".join(
        [
            ",".join(REQUIRED_COLUMNS),
            "2016-03-13 02:30:00,2016-02-30 00:00:00,1,1,2,3,4",
            "2016-03-13 02:30:00,,,1,2,3,4",
        ]
    ),
    "lacking.csv": f"{METER_HEADER.replace('pickup_latitude', 'latitude')}\n{METER_LINE}\n",
    "twice.csv": f"{METER_HEADER},vendorid\n{METER_LINE},2\n",
    "uncut.csv": f'"{METER_HEADER}\n{METER_LINE}\n',
    "header only.csv": METER_HEADER,
    "empty.csv": "",
}
