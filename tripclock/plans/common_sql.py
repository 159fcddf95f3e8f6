"""Shared SQL fragments for the ``*_sql`` modules, which define DuckDB reference queries for the jobs.

Each query reads the input tables through views of the same name. It expresses a job's expected output
as simply as possible, shares no logic with the job, and serves as its test oracle.
"""

from __future__ import annotations

from tripclock.sources.layouts import CONTEST_TEST, CONTEST_TRAIN, METER, Layout

COORDINATES = "pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude"
RIDE_COLUMNS = f"passenger_count, {COORDINATES}"

HAS_COORDINATES = "pickup_longitude <> 0 AND pickup_latitude <> 0 AND dropoff_longitude <> 0 AND dropoff_latitude <> 0"
FINITE_COORDINATES = (
    "isfinite(pickup_longitude) AND isfinite(pickup_latitude)"
    " AND isfinite(dropoff_longitude) AND isfinite(dropoff_latitude)"
)
HAS_INPUTS = (
    f"passenger_count IS NOT NULL AND pickup_month IS NOT NULL AND {FINITE_COORDINATES}"
)

DURATION_SECONDS = "date_diff('second', date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime))"
BUCKET = "CAST('0x' || substr(md5('5043:' || trip_id), 1, 8) AS BIGINT) % 10000"
IS_METER_HEADER = "starts_with(line, 'VendorID,tpep_pickup_datetime,')"

_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "timestamp_ntz": "TIMESTAMP",
    "string": "VARCHAR",
}
_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": "-?[0-9]+([.][0-9]+)?",
    "timestamp_ntz": "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def is_valid_field(field: str, data_type: str) -> str:
    """Return a predicate that checks a field is empty, or matches its type's pattern and can be cast to it."""
    if data_type == "string":
        return "true"
    is_castable = f"try_cast({field} AS {_TYPES[data_type]}) IS NOT NULL"
    if data_type == "timestamp_ntz":
        is_castable += f" AND NOT starts_with({field}, '0000')"
    return f"({field} = '' OR (regexp_full_match({field}, '{_TYPE_PATTERNS[data_type]}') AND {is_castable}))"


def is_valid_record(layout: Layout) -> str:
    """Return a predicate that validates the ``fields`` list column against ``layout``."""
    field_checks = (
        is_valid_field(f"fields[{index}]", data_type)
        for index, data_type in enumerate(layout.fields.values(), start=1)
    )
    return f"(len(fields) = {len(layout.fields)} AND {' AND '.join(field_checks)})"


def split_fields(lines_table: str) -> str:
    return f"(SELECT *, string_split(line, ',') AS fields FROM {lines_table})"


def records(lines_table: str, layout: Layout) -> str:
    cast_exprs = (
        f"try_cast(nullif(fields[{index}], '') AS {_TYPES[data_type]}) AS {name}"
        for index, (name, data_type) in enumerate(layout.fields.items(), start=1)
    )
    return f"(SELECT line_id AS trip_id, {', '.join(cast_exprs)} FROM {split_fields(lines_table)} WHERE {is_valid_record(layout)})"


def calendar_features(time_column: str, day: str) -> str:
    return f"""month({time_column})::INT AS pickup_month, {day}({time_column})::INT AS pickup_day,
        hour({time_column})::INT AS pickup_hour, minute({time_column})::INT AS pickup_minute,
        strftime({time_column}, '%a') AS pickup_dow"""


def select_located_trips(meter_table: str, day: str = "day") -> str:
    return f"""(
        SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, {RIDE_COLUMNS},
               {calendar_features("tpep_pickup_datetime", day)}, {DURATION_SECONDS} AS trip_duration
        FROM {meter_table} WHERE {HAS_COORDINATES})"""


def select_uncapped_trips(meter_table: str) -> str:
    return (
        f"(SELECT * FROM {select_located_trips(meter_table)} WHERE trip_duration <> 0)"
    )


def select_clean_trips(meter_table: str) -> str:
    return f"(SELECT * FROM {select_uncapped_trips(meter_table)} WHERE trip_duration < 3600)"


def select_unlabeled_trips(contest_table: str) -> str:
    return f"(SELECT trip_id, {RIDE_COLUMNS}, {calendar_features('pickup_datetime', 'dayofyear')} FROM {contest_table})"


def select_labeled_trips(contest_table: str) -> str:
    return f"""(
        SELECT trip_id, {RIDE_COLUMNS}, {calendar_features("pickup_datetime", "dayofyear")}, trip_duration::BIGINT AS trip_duration
        FROM {contest_table} WHERE trip_duration < 3600)"""


def summary_aggregates(column: str) -> str:
    """Return SQL for the summary statistics of a column whose missing values are null."""
    return f"""min({column}) AS min_value, quantile_cont({column}, 0.25) AS q1, quantile_cont({column}, 0.5) AS median,
        avg({column}) AS mean, quantile_cont({column}, 0.75) AS q3, max({column}) AS max_value"""


def summary_rows(label: str, label_value: str, table: str, columns: str) -> str:
    """Return a query with one summary row for each of the comma-separated ``columns``."""
    return " UNION ALL ".join(
        f"""SELECT '{label_value}' AS {label}, '{column}' AS column_name, count(value) AS n,
                   count(*) - count(value) AS missing, {summary_aggregates("value")}
            FROM (SELECT CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END AS value FROM {table})"""
        for column in columns.split(", ")
    )


def with_fences(table: str, group_key: str) -> str:
    """Return a subquery that joins each row of ``table`` to the hinges and fences of its group's ``value``."""
    return f"""(
        WITH sorted AS (
            SELECT {group_key}, list(value ORDER BY value) AS items, count(*) AS n,
                   floor((count(*) + 3) / 2) / 2 AS depth, median(value) AS median
            FROM {table} GROUP BY {group_key}),
        hinges AS (
            SELECT {group_key}, n, median,
                   (items[floor(depth)::BIGINT] + items[ceil(depth)::BIGINT]) / 2 AS low_hinge,
                   (items[-floor(depth)::BIGINT] + items[-ceil(depth)::BIGINT]) / 2 AS high_hinge
            FROM sorted)
        SELECT *, low_hinge - 1.5 * (high_hinge - low_hinge) AS low_fence,
                  high_hinge + 1.5 * (high_hinge - low_hinge) AS high_fence
        FROM {table} JOIN hinges USING ({group_key}))"""


def box_plot(table: str, group_key: str) -> str:
    return f"""
        SELECT {group_key}, n, min(value) FILTER (value >= low_fence) AS low_whisker, low_hinge, median, high_hinge,
               max(value) FILTER (value <= high_fence) AS high_whisker,
               count(*) FILTER (value < low_fence OR value > high_fence) AS outliers
        FROM {with_fences(table, group_key)} GROUP BY ALL"""


METER_RECORDS = records("meter_lines", METER)
CONTEST_TRAIN_RECORDS = records("contest_train_lines", CONTEST_TRAIN)
CONTEST_TEST_RECORDS = records("contest_test_lines", CONTEST_TEST)

LOCATED_TRIPS = select_located_trips("meter_trips")
UNCAPPED_TRIPS = select_uncapped_trips("meter_trips")
CLEAN_TRIPS = select_clean_trips("meter_trips")
LABELED_TRIPS = select_labeled_trips("contest_train")

SCORES = """(
    SELECT 'meter' AS model, * FROM meter_model_scores
    UNION ALL SELECT 'contest', * FROM contest_model_scores)"""
USABLE_SCORES = (
    f"(SELECT * FROM {SCORES} WHERE trip_duration IS NOT NULL AND isfinite(prediction))"
)
