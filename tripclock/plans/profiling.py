"""Data profiling jobs that inform cleaning rules and feature choices before model fitting."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.functions.numbers import finite_sql
from tripclock.operators import cleaning, splitting, summaries
from tripclock.operators.encoding import NUMERIC_FEATURES
from tripclock.operators.factors import count_distinct, top_levels
from tripclock.operators.histograms import histogram
from tripclock.operators.lookups import Lookup
from tripclock.operators.significance import welch_tests
from tripclock.operators.sketches import (
    approximate_distinct_counts,
    approximate_summary,
)
from tripclock.operators.tables import (
    fill_missing_groups,
    create_local_table,
    create_names_table,
    union_labeled,
)
from tripclock.plans import prepared
from tripclock.sources import inputs
from tripclock.sources.layouts import CONTEST_PICKUP, DURATION, METER, METER_PICKUP
from tripclock.sources.scratch import scoped

NUMERIC_CALENDAR_COLUMNS = (
    "pickup_month",
    "pickup_day",
    "pickup_hour",
    "pickup_minute",
)

# Candidate duration caps in seconds: one hour and two hours.
CANDIDATE_CUTOFFS = (3600, 7200)

# Pickup grid cells are 0.01 degrees on each side, about a kilometre.
CELLS_PER_DEGREE = 100


def _durations_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the durations of the uncapped meter trips and of all labeled contest trips."""
    return source_durations(
        prepared.load_uncapped_trips(spark, data_dir),
        inputs.contest_train(spark, data_dir),
    )


def source_durations(meter: DataFrame, contest: DataFrame) -> DataFrame:
    """Union the non-null meter and contest durations, labeled by ``source``."""
    sources = {"meter": meter, "contest": contest}
    durations = {
        name: trips.selectExpr(f"bigint({DURATION}) AS {DURATION}")
        for name, trips in sources.items()
    }
    return union_labeled(durations, "source").where(f"{DURATION} IS NOT NULL")


@scoped
def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each numeric column of the uncapped meter trips and the raw contest trips."""
    sources = {
        "meter": (
            prepared.load_uncapped_trips(spark, data_dir),
            [*NUMERIC_FEATURES, DURATION, *NUMERIC_CALENDAR_COLUMNS],
        ),
        "contest": (
            inputs.contest_train(spark, data_dir),
            [*NUMERIC_FEATURES, DURATION],
        ),
    }
    return summaries.summarize_tables(sources, "source", tally=True)


def top_calendar_levels(trips: DataFrame, pickup: str) -> DataFrame:
    """Return the most frequent levels of each calendar feature derived from the ``pickup`` timestamp column."""
    calendar_columns = {
        **cleaning.calendar_features(pickup),
        "pickup_dow": F.dayofweek(pickup),
    }
    return top_levels(trips.withColumns(calendar_columns), list(calendar_columns))


@scoped
def profile_calendar_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the uncapped meter trips for the most frequent levels of each calendar feature."""
    return top_calendar_levels(
        prepared.load_uncapped_trips(spark, data_dir), METER_PICKUP
    )


@scoped
def profile_contest_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labeled contest trips for the most frequent levels of each calendar feature."""
    return top_calendar_levels(inputs.contest_train(spark, data_dir), CONTEST_PICKUP)


@scoped
def trips_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean trips by pickup weekday."""
    return (
        prepared.load_clean_trips(spark, data_dir)
        .groupBy("pickup_dow")
        .agg(F.expr("count(*) AS trips"))
    )


@scoped
def trips_per_pickup_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean trips by exact pickup coordinates to identify taxi ranks and stuck GPS devices."""
    coordinate_columns = ("pickup_longitude", "pickup_latitude")
    trips = cleaning.clean_trips(
        inputs.meter_trips(spark, data_dir), keep=["vendor_id"]
    ).where(finite_sql(*coordinate_columns))
    vendor_counts = Lookup.of(
        trips.groupBy("vendor_id").agg(F.expr("count(*) AS trips"))
    ).table
    # Partial aggregation reduces even heavily skewed keys to one row per task.
    return (
        trips.groupBy(*coordinate_columns)
        .agg(
            F.expr("count(*) AS trips"),
            count_distinct("vendor_id", vendor_counts).alias("vendors"),
            F.expr(f"avg({DURATION}) AS mean_duration"),
        )
        .withColumn(
            "share",
            F.try_divide("trips", vendor_counts.selectExpr("sum(trips)").scalar()),
        )
    )


@scoped
def duration_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's short and long trips at the one- and two-hour cutoffs, to choose the duration cap."""
    stack_args = ", ".join(
        f"{cutoff}, {cleaning.duration_band_sql(DURATION, cutoff)}"
        for cutoff in CANDIDATE_CUTOFFS
    )
    counts = (
        _durations_by_source(spark, data_dir)
        .selectExpr(
            "*", f"stack({len(CANDIDATE_CUTOFFS)}, {stack_args}) AS (cut_seconds, band)"
        )
        .groupBy("source", "cut_seconds", "band")
        .agg(F.expr("count(*) AS trips"), F.expr(f"avg({DURATION}) AS mean_duration"))
    )
    groups = product(inputs.SOURCES, CANDIDATE_CUTOFFS, cleaning.BANDS)
    return fill_missing_groups(
        counts,
        create_local_table(
            spark, groups, "source string, cut_seconds int, band string"
        ),
        ["trips"],
    )


@scoped
def duration_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a duration histogram for each source, with about 100 equal-width bins."""
    return histogram(_durations_by_source(spark, data_dir), DURATION, ["source"])


@scoped
def banded_duration_histograms(
    spark: SparkSession, data_dir: str, cut: int = cleaning.DURATION_CAP
) -> DataFrame:
    """Compute each source's duration histograms below and above the cutoff ``cut`` (one hour by default)."""
    return banded_histograms(_durations_by_source(spark, data_dir), cut)


def banded_histograms(
    durations: DataFrame, cut: int = cleaning.DURATION_CAP
) -> DataFrame:
    """Compute per-source histograms of :func:`source_durations`, separately for trips below and above ``cut``."""
    band = F.expr(cleaning.duration_band_sql(DURATION, cut))
    return histogram(
        durations.where(f"{DURATION} != {cut}").withColumn("band", band),
        DURATION,
        ["source", "band"],
    )


@scoped
def duration_box_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of uncapped trip duration for each pickup hour."""
    return summaries.box_stats(
        prepared.load_uncapped_trips(spark, data_dir), DURATION, ["pickup_hour"]
    )


@scoped
def duration_summary_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise clean trip durations by pickup grid cell, excluding out-of-range coordinates."""
    binned_trips = (
        prepared.load_clean_trips(spark, data_dir)
        .where(
            "pickup_longitude BETWEEN -180 AND 180 AND pickup_latitude BETWEEN -90 AND 90"
        )
        .selectExpr(
            f"int(floor({CELLS_PER_DEGREE} * pickup_longitude)) AS lon_cell",
            f"int(floor({CELLS_PER_DEGREE} * pickup_latitude)) AS lat_cell",
            DURATION,
        )
    )
    return summaries.six_number_summary(
        binned_trips, DURATION, ["lon_cell", "lat_cell"]
    ).drop("missing")


@scoped
def source_duration_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two training sources' mean durations for each pickup hour using Welch's t-test."""
    sources = {
        "meter": prepared.load_clean_trips(spark, data_dir),
        "contest": prepared.contest_training(spark, data_dir).where(
            "pickup_hour IS NOT NULL"
        ),
    }
    trips = union_labeled(
        {name: df.selectExpr("pickup_hour", DURATION) for name, df in sources.items()},
        "source",
    )
    return welch_tests(
        trips, [DURATION], "source", inputs.SOURCES, by=["pickup_hour"]
    ).drop("column_name")


@scoped
def split_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout and train means of the label and each feature using Welch's t-test."""
    columns = [DURATION, *NUMERIC_FEATURES, "pickup_month", "pickup_hour"]
    split_df = splitting.split_by_key(prepared.load_clean_trips(spark, data_dir))
    test_results = welch_tests(
        split_df, columns, "side", (splitting.HOLDOUT, splitting.TRAIN)
    )
    return fill_missing_groups(
        test_results,
        create_names_table(spark, "column_name", columns),
        ["n_holdout", "n_train"],
    )


@scoped
def approx_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the raw meter records' numeric columns in one pass, with approximate quartiles."""
    meter_df = cleaning.with_duration(inputs.meter_trips(spark, data_dir))
    summary = approximate_summary(meter_df, [*NUMERIC_FEATURES, DURATION])
    return summary.selectExpr("column_name", *summaries.SUMMARY_COLUMNS)


@scoped
def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter column's cardinality to identify candidate categorical features."""
    return approximate_distinct_counts(
        inputs.meter_trips(spark, data_dir), list(METER.fields)
    )
