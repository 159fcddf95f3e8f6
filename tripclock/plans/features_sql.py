"""DuckDB reference queries for the :mod:`tripclock.plans.features` jobs."""

from tripclock.plans import common_sql as sql

_MAX_CALENDAR_LEVELS = (
    "max(pickup_month) OVER () AS months, max(pickup_hour) OVER () AS hours"
)
_MONTH_INDICATORS = "[(level = pickup_month)::DOUBLE FOR level IN range(months)]"
_HOUR_INDICATORS = "[(level = pickup_hour)::DOUBLE FOR level IN range(hours)]"


def _assemble_features(trips_table: str) -> str:
    return f"""(
        SELECT trip_id, trip_duration, {_MONTH_INDICATORS} || {_HOUR_INDICATORS} || [{sql.RIDE_COLUMNS}] AS features
        FROM (SELECT *, {_MAX_CALENDAR_LEVELS} FROM {trips_table} WHERE {sql.HAS_INPUTS}))"""


CALENDAR_CODES = f"""
SELECT trip_id,
       dense_rank() OVER (ORDER BY pickup_dow)::INT AS dow_code,
       dense_rank() OVER (ORDER BY pickup_month)::INT AS month_code,
       dense_rank() OVER (ORDER BY pickup_day)::INT AS day_code,
       dense_rank() OVER (ORDER BY pickup_hour)::INT AS hour_code,
       dense_rank() OVER (ORDER BY pickup_minute)::INT AS minute_code
FROM {sql.UNCAPPED_TRIPS}"""

WEEKDAY_INDEXES = f"""
SELECT trip_id, pickup_dow, (dense_rank() OVER (ORDER BY trips DESC, pickup_dow) - 1)::INT AS dow_index
FROM (SELECT *, count(*) OVER (PARTITION BY pickup_dow) AS trips
      FROM {sql.LOCATED_TRIPS} WHERE pickup_dow IS NOT NULL)"""

CALENDAR_INDICATORS = f"""
SELECT trip_id, {_HOUR_INDICATORS} AS pickup_hour_dummy, {_MONTH_INDICATORS} AS pickup_month_dummy
FROM (SELECT *, {_MAX_CALENDAR_LEVELS} FROM {sql.CLEAN_TRIPS})"""

CONTEST_FEATURES = f"SELECT * FROM {_assemble_features(sql.LABELED_TRIPS)}"

SCALED_SLOTS = f"""
WITH slots AS (
    SELECT trip_id, (generate_subscripts(features, 1) - 1)::INT AS slot, unnest(features) AS value
    FROM {_assemble_features(sql.CLEAN_TRIPS)}),
deviations AS (
    SELECT slot, stddev_samp(value) AS deviation FROM slots GROUP BY slot HAVING min(value) < max(value))
SELECT trip_id, slot, value / deviation AS scaled_value FROM slots JOIN deviations USING (slot) WHERE value <> 0"""
