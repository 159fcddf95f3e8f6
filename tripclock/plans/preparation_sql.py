"""DuckDB reference queries for the jobs in :mod:`tripclock.plans.preparation`."""

from tripclock.plans import common_sql as sql

ANALYSIS_SAMPLE = f"SELECT * FROM {sql.select_uncapped_trips(sql.METER_RECORDS)} WHERE {sql.BUCKET} < 5"

SPLIT_METER_TRIPS = f"""
SELECT *, CASE WHEN {sql.BUCKET} < 5 THEN 'holdout' ELSE 'train' END AS side
FROM {sql.select_clean_trips(sql.METER_RECORDS)}"""

LABELED_CONTEST_TRIPS = (
    f"SELECT * FROM {sql.select_labeled_trips(sql.CONTEST_TRAIN_RECORDS)}"
)

UNLABELED_CONTEST_TRIPS = (
    f"SELECT * FROM {sql.select_unlabeled_trips(sql.CONTEST_TEST_RECORDS)}"
)

LOCATED_METER_TRIPS = (
    f"SELECT * FROM {sql.select_located_trips('meter_trips', day='dayofyear')}"
)

CLEAN_METER_TRIPS = f"SELECT * FROM {sql.CLEAN_TRIPS}"

CLEANING_OUTCOMES = f"""
WITH judged AS (
    SELECT CASE WHEN NOT coalesce({sql.HAS_COORDINATES}, false) THEN 'bad_coordinate'
                WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_time'
                WHEN {sql.DURATION_SECONDS} = 0 THEN 'equal_times'
                WHEN {sql.DURATION_SECONDS} >= 3600 THEN 'too_long'
                WHEN {sql.DURATION_SECONDS} < 0 THEN 'kept_negative'
                ELSE 'kept' END AS outcome, trip_id
    FROM meter_trips)
SELECT outcome, count(trip_id) AS trips, count(trip_id) / nullif((SELECT count(*) FROM meter_trips), 0) AS share
FROM (VALUES ('bad_coordinate'), ('missing_time'), ('equal_times'), ('too_long'), ('kept_negative'), ('kept'))
     AS outcomes(outcome)
LEFT JOIN judged USING (outcome) GROUP BY outcome"""

RECONCILED_LABELS = f"""
WITH matched AS (
    SELECT contest.trip_id, contest.trip_duration::BIGINT AS stored_duration, count(meter.trip_id) AS matches,
           min(meter.trip_id) AS meter_trip_id, first(meter.trip_duration ORDER BY meter.trip_id) AS meter_duration
    FROM contest_train AS contest
    LEFT JOIN (
        SELECT *, tpep_pickup_datetime AS pickup_datetime FROM {sql.LOCATED_TRIPS} WHERE {sql.FINITE_COORDINATES}
    ) AS meter USING (pickup_datetime, {sql.COORDINATES})
    GROUP BY contest.trip_id, contest.trip_duration)
SELECT *, CASE WHEN matches = 0 THEN 'unmatched'
               WHEN stored_duration IS NULL OR meter_duration IS NULL THEN 'unknown'
               WHEN stored_duration = meter_duration THEN 'agrees'
               ELSE 'differs' END AS status
FROM matched"""
