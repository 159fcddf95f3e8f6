"""Jobs that expose each feature engineering step, from calendar fields to scaled features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripclock.operators import cleaning, factors
from tripclock.operators.encoding import (
    FeatureEncoding,
    filter_complete_trips,
    scaled_slots,
)
from tripclock.plans import prepared
from tripclock.sources import inputs
from tripclock.sources.layouts import DURATION, METER_PICKUP, TRIP_ID
from tripclock.sources.scratch import scoped
from tripclock.sources.store import Store

_CALENDAR_FACTORS = ("dow", "month", "day", "hour", "minute")


@scoped
def calendar_factor_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode the uncapped trips' calendar fields by their rank among the sorted levels.

    Weekday names sort alphabetically. The levels and their codes are saved as ``calendar_levels``.
    """
    trips = prepared.load_uncapped_trips(spark, data_dir)
    columns = {f"{factor}_code": f"pickup_{factor}" for factor in _CALENDAR_FACTORS}
    levels = factors.fit_levels(trips, list(columns.values()))
    Store(spark, output_dir).save_table(
        "calendar_levels", factors.build_level_table(spark, levels).coalesce(1)
    )
    code_columns = {
        name: factors.level_code(column, levels[column])
        for name, column in columns.items()
    }
    return trips.withColumns(code_columns).selectExpr(TRIP_ID, *code_columns)


@scoped
def weekday_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the weekday of each trip with coordinates by descending frequency, starting at 0."""
    trips = cleaning.prepare_located_trips(inputs.meter_trips(spark, data_dir)).where(
        f"{METER_PICKUP} IS NOT NULL"
    )
    weekdays = factors.fit_levels(trips, ["pickup_dow"], by_frequency=True)[
        "pickup_dow"
    ]
    weekday_index = factors.level_code("pickup_dow", weekdays, first_code=0)
    return trips.selectExpr(TRIP_ID, "pickup_dow").withColumn(
        "dow_index", weekday_index
    )


@scoped
def one_hot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each clean trip's hour and month, using the highest level as the baseline."""
    trips = prepared.load_clean_trips(spark, data_dir)
    encoding = FeatureEncoding.fit(trips)
    vectors = {
        "pickup_hour_dummy": encoding.hours.vector(),
        "pickup_month_dummy": encoding.months.vector(),
    }
    return trips.withColumns(vectors).selectExpr(TRIP_ID, *vectors)


@scoped
def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and assembled feature array for each contest training trip."""
    trips = filter_complete_trips(prepared.contest_training(spark, data_dir))
    return trips.withColumn(
        "features", FeatureEncoding.fit(trips).features()
    ).selectExpr(TRIP_ID, DURATION, "features")


@scoped
def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each feature of the clean meter trips to unit standard deviation, omitting zeros from the output."""
    return scaled_slots(prepared.load_clean_trips(spark, data_dir))
