"""Cleaning rules and calendar features shared by the meter and contest trip sources.

Cleaning is deliberately minimal. Negative durations, unusual passenger counts and contest trips
with zero coordinates are retained; use ``with_cleaning_outcome`` to audit what passes the filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.functions.clock import duration_seconds
from tripclock.functions.sqltext import quoted
from tripclock.functions.weekdays import weekday_name
from tripclock.sources.layouts import (
    CONTEST_PICKUP,
    COORDINATES,
    DURATION,
    METER_DROPOFF,
    METER_PICKUP,
    TRIP_ID,
)

# Trips of an hour or more are mostly meters left running, so they are excluded from training.
DURATION_CAP = 3600

# A meter without a GPS fix reports zeros. Null coordinates also fail this predicate.
HAS_COORDINATES = " AND ".join(f"{name} != 0" for name in COORDINATES)

OUTCOMES = (
    "bad_coordinate",
    "missing_time",
    "equal_times",
    "too_long",
    "kept_negative",
    "kept",
)
BANDS = ("short", "long", "neither")

_RIDE_COLUMNS = ("passenger_count", *COORDINATES)


def calendar_features(pickup_col: str, day_of_year: bool = False) -> dict[str, Column]:
    """Return expressions for the pickup month, day, hour, minute and weekday name, keyed by column name."""
    pickup_time = F.expr(quoted(pickup_col))
    return {
        "pickup_month": F.month(pickup_time),
        "pickup_day": (
            F.dayofyear(pickup_time) if day_of_year else F.dayofmonth(pickup_time)
        ),
        "pickup_hour": F.hour(pickup_time),
        "pickup_minute": F.minute(pickup_time),
        "pickup_dow": weekday_name(pickup_col),
    }


def with_duration(meter_df: DataFrame) -> DataFrame:
    """Add the pickup-to-dropoff duration, in seconds, to meter records."""
    return meter_df.withColumn(DURATION, duration_seconds(METER_PICKUP, METER_DROPOFF))


def prepare_located_trips(
    meter_df: DataFrame, day_of_year: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Filter to meter records with pickup and dropoff coordinates, and add calendar features and duration.

    ``keep`` lists columns to pass through in addition to the ID, timestamps, passenger count and coordinates.
    """
    located_df = meter_df.where(HAS_COORDINATES).selectExpr(
        TRIP_ID, METER_PICKUP, METER_DROPOFF, *_RIDE_COLUMNS, *map(quoted, keep)
    )
    return with_duration(
        located_df.withColumns(calendar_features(METER_PICKUP, day_of_year))
    )


def prepare_uncapped_trips(meter_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return trips with coordinates and a non-null, nonzero duration. Long trips are retained for profiling."""
    return prepare_located_trips(meter_df, keep=keep).where(f"{DURATION} != 0")


def filter_by_duration_cap(trips: DataFrame, cap: int = DURATION_CAP) -> DataFrame:
    """Return trips with a duration strictly below ``cap``. There is no lower bound."""
    return trips.where(f"{DURATION} < {cap}")


def clean_trips(
    meter_df: DataFrame, cap: int = DURATION_CAP, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply all cleaning rules, including the duration cap, to produce the model training table."""
    return filter_by_duration_cap(prepare_uncapped_trips(meter_df, keep), cap)


def prepare_unlabeled_trips(
    contest_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return all contest trips with calendar features, using the day of the year for ``pickup_day``."""
    features = calendar_features(CONTEST_PICKUP, day_of_year=True)
    return contest_df.withColumns(features).selectExpr(
        TRIP_ID, *_RIDE_COLUMNS, *features, *map(quoted, keep)
    )


def prepare_labeled_trips(
    contest_df: DataFrame, cap: int = DURATION_CAP, keep: Sequence[str] = ()
) -> DataFrame:
    """Return contest trips whose recorded duration is below ``cap``, with calendar features."""
    trips = filter_by_duration_cap(
        prepare_unlabeled_trips(contest_df, keep=[DURATION, *keep]), cap
    )
    return trips.withColumn(DURATION, F.expr(f"bigint({DURATION})"))


def with_cleaning_outcome(meter_df: DataFrame, cap: int = DURATION_CAP) -> DataFrame:
    """Add each meter record's ``outcome``: the first rule it fails, otherwise ``kept`` or ``kept_negative``."""
    outcome_sql = f"""CASE
        WHEN ({HAS_COORDINATES}) IS NOT TRUE THEN 'bad_coordinate'
        WHEN {DURATION} IS NULL THEN 'missing_time'
        WHEN {DURATION} = 0 THEN 'equal_times'
        WHEN {DURATION} >= {cap} THEN 'too_long'
        WHEN {DURATION} < 0 THEN 'kept_negative'
        ELSE 'kept' END"""
    return with_duration(meter_df).withColumn("outcome", F.expr(outcome_sql))


def duration_band_sql(duration_col: str, threshold: int = DURATION_CAP) -> str:
    """Return SQL for the duration band: ``short`` below ``threshold``, ``long`` above it, ``neither`` if equal."""
    seconds = quoted(duration_col)
    return (
        f"CASE WHEN {seconds} < {threshold} THEN 'short' WHEN {seconds} > {threshold} THEN 'long'"
        f" WHEN {seconds} = {threshold} THEN 'neither' END"
    )
