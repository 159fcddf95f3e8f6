"""DuckDB equivalents of the jobs in :mod:`tripclock.plans.training` that can be expressed in SQL."""

from tripclock.plans import common_sql as sql

UNSCORABLE_TRIPS_QUERY = f"""
WITH training AS (SELECT * FROM {sql.LABELED_TRIPS} WHERE {sql.HAS_INPUTS})
SELECT trip_id, pickup_month, pickup_hour,
       CASE WHEN NOT ({sql.HAS_INPUTS}) THEN 'missing_input'
            WHEN pickup_month > (SELECT coalesce(max(pickup_month), 0) FROM training) THEN 'month_out_of_range'
            WHEN pickup_hour > (SELECT max(pickup_hour) FROM training) THEN 'hour_out_of_range' END AS reason
FROM {sql.CLEAN_TRIPS} WHERE reason IS NOT NULL"""

LEAKED_HOLDOUT_TRIPS_QUERY = f"""
WITH split AS (
    SELECT *, tpep_pickup_datetime AS pickup_datetime, {sql.BUCKET} < 5 AS is_held_out
    FROM {sql.CLEAN_TRIPS} WHERE {sql.FINITE_COORDINATES}),
training AS (
    SELECT 'meter' AS source, pickup_datetime, {sql.COORDINATES} FROM split
    WHERE NOT is_held_out AND passenger_count IS NOT NULL
    UNION ALL SELECT 'contest', pickup_datetime, {sql.COORDINATES} FROM contest_train
    WHERE trip_duration < 3600 AND passenger_count IS NOT NULL)
SELECT trip_id, count(*) FILTER (source = 'meter') AS meter_copies,
       count(*) FILTER (source = 'contest') AS contest_copies
FROM split JOIN training USING (pickup_datetime, {sql.COORDINATES}) WHERE is_held_out GROUP BY trip_id"""
