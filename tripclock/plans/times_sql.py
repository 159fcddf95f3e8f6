"""DuckDB SQL equivalents of the jobs in :mod:`tripclock.plans.times`."""

from tripclock.plans.common_sql import DURATION_SECONDS

CALENDAR_FIELDS_QUERY = """
SELECT trip_id, month(pickup)::INT AS pickup_month, day(pickup)::INT AS day_of_month,
       dayofyear(pickup)::INT AS day_of_year, hour(pickup)::INT AS pickup_hour,
       minute(pickup)::INT AS pickup_minute, strftime(pickup, '%a') AS pickup_dow,
       (dayofweek(pickup) + 1)::INT AS dow_number
FROM (SELECT trip_id, tpep_pickup_datetime AS pickup FROM meter_trips)"""

DURATIONS_QUERY = f"""
SELECT trip_id, {DURATION_SECONDS} AS trip_duration, trunc({DURATION_SECONDS} / 60)::BIGINT AS trip_duration_min FROM meter_trips"""

TIMESTAMP_CONVERSIONS_QUERY = """
SELECT trip_id, epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT AS epoch_seconds,
       strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_text,
       strftime(tpep_pickup_datetime, '%m/%d/%Y') AS pickup_date_text
FROM meter_trips"""
