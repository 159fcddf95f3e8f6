"""Jobs that derive calendar fields and durations from the meters' wall-clock times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripclock.functions import clock
from tripclock.operators.cleaning import DURATION_CAP, calendar_features
from tripclock.sources import inputs
from tripclock.sources.layouts import DURATION, METER_DROPOFF, METER_PICKUP, TRIP_ID
from tripclock.sources.scratch import scoped

# The local time zone of the meter timestamps.
CITY_ZONE = "America/New_York"


@scoped
def pickup_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each pickup's calendar fields, including day of month, day of year, and weekday name and number."""
    return (
        inputs.meter_trips(spark, data_dir)
        .withColumns(calendar_features(METER_PICKUP))
        .selectExpr(
            TRIP_ID,
            "pickup_month",
            "pickup_day AS day_of_month",
            f"dayofyear({METER_PICKUP}) AS day_of_year",
            "pickup_hour",
            "pickup_minute",
            "pickup_dow",
            f"dayofweek({METER_PICKUP}) AS dow_number",
        )
    )


@scoped
def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each meter record's signed duration, in whole seconds and whole minutes."""
    durations = {
        DURATION: clock.duration_seconds(METER_PICKUP, METER_DROPOFF),
        "trip_duration_min": clock.duration_minutes(METER_PICKUP, METER_DROPOFF),
    }
    return (
        inputs.meter_trips(spark, data_dir)
        .withColumns(durations)
        .selectExpr(TRIP_ID, *durations)
    )


@scoped
def clock_change_trips(
    spark: SparkSession, data_dir: str, zone: str = CITY_ZONE
) -> DataFrame:
    """List the trips whose wall-clock duration is wrong because they span a daylight saving time transition.

    ``crosses_cap`` flags trips where the error moves the duration across the cap.
    """
    durations = {
        "wall_seconds": clock.duration_seconds(METER_PICKUP, METER_DROPOFF),
        "elapsed_seconds": clock.elapsed_seconds(METER_PICKUP, METER_DROPOFF, zone),
    }
    crosses_cap = (
        f"(wall_seconds < {DURATION_CAP}) != (elapsed_seconds < {DURATION_CAP})"
    )
    return (
        inputs.meter_trips(spark, data_dir)
        .withColumns(durations)
        .where("wall_seconds != elapsed_seconds")
        .selectExpr(TRIP_ID, *durations, f"{crosses_cap} AS crosses_cap")
    )


@scoped
def pickup_epoch_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each pickup time to epoch seconds, then format those as timestamp and date strings."""
    formatted_columns = {
        "pickup_text": clock.format_time("second"),
        "pickup_date_text": clock.format_time("second", "MM/dd/yyyy"),
    }
    return (
        inputs.meter_trips(spark, data_dir)
        .withColumn("epoch_seconds", clock.epoch_seconds(METER_PICKUP))
        .withColumn("second", clock.from_epoch_seconds("epoch_seconds"))
        .withColumns(formatted_columns)
        .selectExpr(TRIP_ID, "epoch_seconds", *formatted_columns)
    )
