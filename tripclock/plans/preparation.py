"""Jobs that clean the meter and contest data and build the model input tables.

The tables are published to the Spark catalog (:mod:`tripclock.sources.catalog`), so they remain readable
while being replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripclock.functions.catalog import register_sql_functions
from tripclock.functions.weekdays import weekday_name_sql
from tripclock.operators import cleaning, splitting
from tripclock.operators.pairing import match_meter_records
from tripclock.plans import prepared
from tripclock.plans.options import StudyOptions
from tripclock.sources import inputs
from tripclock.sources.catalog import Catalog
from tripclock.sources.exports import read_export, write_export
from tripclock.sources.layouts import DURATION, METER_PICKUP, TRIP_ID
from tripclock.sources.scratch import scoped
from tripclock.sources.store import Store

METER_SPLIT = "meter_split"
CONTEST_TRAINING = "contest_training"
CONTEST_UNLABELED = "contest_unlabeled"
CLEAN_TRIPS = "clean_trips"


@scoped
def export_analysis_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a deterministic 0.05% sample of uncapped trips as a single CSV file, ``analysis_sample``.

    The sample is small enough for desktop tools and includes long trips. An existing
    export is never overwritten. Returns the sample read back from the export.
    """
    store = Store(spark, output_dir)
    # The split depends only on the ID, so Spark parses only the sampled lines.
    _, sampled_records = splitting.get_train_and_holdout(
        splitting.split_by_key(inputs.records(spark, data_dir, "meter_lines", store))
    )
    sample_df = cleaning.prepare_uncapped_trips(sampled_records)
    export_dir = store.path("analysis_sample")
    write_export(sample_df, export_dir)
    return read_export(spark, export_dir, sample_df.schema)


def save_meter_split(
    store: Store,
    meter: DataFrame,
    label: str | None = None,
    options: StudyOptions = StudyOptions(),
) -> None:
    """Clean and split meter records in one pass, and publish the train and holdout sets as ``meter_split``."""
    Catalog(store).publish(
        METER_SPLIT, options.split(meter), partition_by=["side"], label=label
    )


def open_meter_split(store: Store) -> tuple[DataFrame, DataFrame]:
    """Return the stored splits and register them as the views ``meter_training`` and ``meter_holdout``."""
    catalog = Catalog(store)
    base_query = f"SELECT {', '.join(catalog.table(METER_SPLIT).drop('side').columns)} FROM {catalog.identifier(METER_SPLIT)}"
    train_df = catalog.view(
        "meter_training", f"{base_query} WHERE side = '{splitting.TRAIN}'"
    )
    holdout_df = catalog.view(
        "meter_holdout", f"{base_query} WHERE side = '{splitting.HOLDOUT}'"
    )
    return train_df, holdout_df


@scoped
def prepare_meter_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build clean trips from the meter files and split them into train (99.95%) and holdout (0.05%) sets."""
    store = Store(spark, output_dir)
    save_meter_split(store, inputs.records(spark, data_dir, "meter_lines", store))
    open_meter_split(store)
    return Catalog(store).table(METER_SPLIT)


@scoped
def prepare_contest_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a training table of trips under an hour from the labeled contest files."""
    store = Store(spark, output_dir)
    trips = cleaning.prepare_labeled_trips(
        inputs.records(spark, data_dir, "contest_train_lines", store)
    )
    Catalog(store).publish(CONTEST_TRAINING, trips)
    return Catalog(store).table(CONTEST_TRAINING)


@scoped
def prepare_contest_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``contest_unlabeled`` from the unlabeled contest files, with the same features as the training table."""
    store = Store(spark, output_dir)
    trips = cleaning.prepare_unlabeled_trips(
        inputs.records(spark, data_dir, "contest_test_lines", store)
    )
    Catalog(store).publish(CONTEST_UNLABELED, trips)
    return Catalog(store).table(CONTEST_UNLABELED)


@scoped
def explore_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up ad hoc SQL on the meter records and return the trips with coordinates, regardless of duration.

    Registers the library's SQL functions and two temp views: ``meter_trips`` for the records and
    ``explored_trips`` for the result, in which ``pickup_day`` is the day of the year.
    """
    register_sql_functions(spark)
    inputs.meter_trips(spark, data_dir).createOrReplaceTempView("meter_trips")
    trips = spark.sql(f"""
        SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
               pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
               month(tpep_pickup_datetime) AS pickup_month,
               dayofyear(tpep_pickup_datetime) AS pickup_day,
               hour(tpep_pickup_datetime) AS pickup_hour,
               minute(tpep_pickup_datetime) AS pickup_minute,
               {weekday_name_sql(METER_PICKUP)} AS pickup_dow,
               duration_seconds(tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration
        FROM meter_trips
        WHERE {cleaning.HAS_COORDINATES}
        """)
    trips.createOrReplaceTempView("explored_trips")
    return trips


@scoped
def clean_trips_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the clean meter trips as ``clean_trips``, partitioned by pickup month for partition pruning."""
    trips = prepared.load_clean_trips(spark, data_dir)
    store = Store(spark, output_dir)
    Catalog(store).publish(CLEAN_TRIPS, trips, partition_by=["pickup_month"])
    return Catalog(store).table(CLEAN_TRIPS)


@scoped
def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the meter records dropped by each cleaning rule, and those retained with a negative duration."""
    outcomes = cleaning.with_cleaning_outcome(inputs.meter_trips(spark, data_dir))
    counts = outcomes.selectExpr(
        *(f"count_if(outcome = '{name}') AS {name}" for name in cleaning.OUTCOMES)
    )
    return (
        counts.selectExpr("*", f"{' + '.join(cleaning.OUTCOMES)} AS total")
        .unpivot("total", list(cleaning.OUTCOMES), "outcome", "trips")
        .selectExpr("outcome", "trips", "try_divide(trips, total) AS share")
    )


@scoped
def seeded_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the clean meter trips into train (99.95%) and holdout (0.05%) sets without using their IDs."""
    trips = prepared.load_clean_trips(spark, data_dir)
    return splitting.split_by_position(trips).selectExpr(TRIP_ID, DURATION, "side")


@scoped
def reconcile_contest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match contest trips to meter records and reconcile their durations."""
    joined_df = match_meter_records(
        inputs.contest_train(spark, data_dir), inputs.meter_trips(spark, data_dir)
    )
    status_expr = f"""CASE
        WHEN matches = 0 THEN 'unmatched'
        WHEN {DURATION} = meter_duration THEN 'agrees'
        WHEN {DURATION} != meter_duration THEN 'differs'
        ELSE 'unknown' END"""
    return joined_df.selectExpr(
        TRIP_ID,
        f"bigint({DURATION}) AS stored_duration",
        "matches",
        "meter_trip_id",
        "meter_duration",
        f"{status_expr} AS status",
    )
