"""Feature selection jobs based on ordinary least squares (OLS).

Unlike training, selection uses uncapped trips and treats the calendar features as numeric.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.functions.numbers import finite_sql
from tripclock.operators import cleaning, factors
from tripclock.operators.encoding import NUMERIC_FEATURES, filter_complete_trips
from tripclock.operators.least_squares import (
    OlsFit,
    coefficient_table,
    eliminate_backward,
    fit_ols,
    fit_table,
    with_influence,
)
from tripclock.operators.moments import GroupedMoments, Moments, compute_grouped_moments
from tripclock.operators.summaries import summarize_tables
from tripclock.operators.tables import create_local_table
from tripclock.plans import prepared
from tripclock.sources import inputs
from tripclock.sources.layouts import COORDINATES, DURATION, METER_PICKUP, TRIP_ID
from tripclock.sources.scratch import scoped
from tripclock.sources.store import Store

WEEKDAY = "pickup_dow"

# Candidate features, and nested subsets that drop the weakest features in two steps.
CANDIDATE_FEATURES = (
    *COORDINATES,
    "pickup_month",
    "pickup_day",
    "pickup_hour",
    "pickup_minute",
    WEEKDAY,
    "passenger_count",
)
FEATURE_SETS = {
    "ten": CANDIDATE_FEATURES,
    "eight": tuple(
        term for term in CANDIDATE_FEATURES if term not in ("pickup_minute", WEEKDAY)
    ),
    "seven": tuple(
        term
        for term in CANDIDATE_FEATURES
        if term not in ("pickup_minute", WEEKDAY, "pickup_day")
    ),
}

# Months with fewer trips than this are assumed to contain only outliers.
MIN_TRIPS_PER_MONTH = 100

_NUMERIC_CANDIDATES = [term for term in CANDIDATE_FEATURES if term != WEEKDAY]


def _compute_candidate_moments(trips: DataFrame) -> GroupedMoments:
    return compute_grouped_moments(
        trips, [DURATION, *_NUMERIC_CANDIDATES], {WEEKDAY: WEEKDAY}
    )


def _with_weekday_code(grouped_moments: GroupedMoments) -> Moments:
    """Pool the grouped moments, ordinal-encoding the weekday by its alphabetical rank among the observed names."""
    return grouped_moments.pool(
        {
            WEEKDAY: np.searchsorted(
                grouped_moments.levels[WEEKDAY], grouped_moments.keys[WEEKDAY]
            )
            + 1
        }
    )


def _weekday_indicators(
    grouped_moments: GroupedMoments, weekdays: list[str]
) -> dict[str, np.ndarray]:
    return {f"dow_{name}": grouped_moments.keys[WEEKDAY] == name for name in weekdays}


def _fit_feature_sets(grouped_moments: GroupedMoments) -> dict[str, OlsFit]:
    moments = _with_weekday_code(grouped_moments)
    return {
        name: fit_ols(moments, DURATION, terms) for name, terms in FEATURE_SETS.items()
    }


def fit_feature_sets(trips: DataFrame) -> dict[str, OlsFit]:
    """Regress uncapped trip duration on each of the ``FEATURE_SETS`` in one pass."""
    return _fit_feature_sets(_compute_candidate_moments(trips))


@scoped
def term_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the duration and candidate features to detect collinearity."""
    moments = _with_weekday_code(
        _compute_candidate_moments(prepared.load_uncapped_trips(spark, data_dir))
    ).select([DURATION, *CANDIDATE_FEATURES])
    correlations = moments.correlations().tolist()
    rows = [
        (variable_a, variable_b, moments.n, correlations[i][j])
        for (i, variable_a), (j, variable_b) in combinations(
            enumerate(moments.names), 2
        )
    ]
    return create_local_table(
        spark,
        rows,
        "variable_a string, variable_b string, n bigint, correlation double",
    )


@scoped
def explore_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exploratory OLS model on weekday, passenger count and coordinates, using all trips with coordinates.

    The least frequent weekday is the reference level for the weekday indicators.
    """
    trips = cleaning.prepare_located_trips(inputs.meter_trips(spark, data_dir))
    grouped_moments = compute_grouped_moments(
        trips, [DURATION, *NUMERIC_FEATURES], {WEEKDAY: WEEKDAY}
    )
    weekdays = factors.most_frequent_first(
        dict(zip(grouped_moments.keys[WEEKDAY].tolist(), grouped_moments.n.tolist()))
    )
    indicators = _weekday_indicators(grouped_moments, weekdays[:-1])
    fit = fit_ols(
        grouped_moments.pool(indicators), DURATION, [*indicators, *NUMERIC_FEATURES]
    )
    return create_local_table(
        spark,
        [(term, fit.estimates.get(term)) for term in fit.terms],
        "term string, estimate double",
    )


@scoped
def select_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the three nested feature sets in one pass and test each coefficient for significance.

    Each set's R-squared, adjusted R-squared and F-test are written to ``feature_set_fits``.
    """
    fits = fit_feature_sets(prepared.load_uncapped_trips(spark, data_dir))
    Store(spark, output_dir).save_table(
        "feature_set_fits", fit_table(spark, fits).coalesce(1)
    )
    return coefficient_table(spark, fits)


@scoped
def ols_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three feature sets by R-squared, F-test and exact residual quartiles."""
    trips = prepared.load_uncapped_trips(spark, data_dir)
    grouped_moments = _compute_candidate_moments(trips)
    fits = _fit_feature_sets(grouped_moments)
    # Only NUMERIC_FEATURES need filtering: the rest derive from timestamps that are never null in uncapped trips.
    residuals = (
        trips.where(finite_sql(*NUMERIC_FEATURES))
        .withColumn(
            WEEKDAY, factors.level_code(WEEKDAY, grouped_moments.levels[WEEKDAY])
        )
        .withColumns({name: fit.residual() for name, fit in fits.items()})
    )
    quartiles = summarize_tables(
        {"residuals": (residuals, list(fits))}, "kind"
    ).selectExpr(
        "column_name AS feature_set",
        "min_value AS res_min",
        "q1 AS res_q1",
        "median AS res_median",
        "q3 AS res_q3",
        "max_value AS res_max",
    )
    # Broadcast the quartiles, which have only one row per feature set.
    return fit_table(spark, fits).join(F.broadcast(quartiles), "feature_set", "left")


@scoped
def ols_weekday_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full feature set with the weekday dummy-encoded, and test each coefficient for significance.

    The alphabetically first weekday is the reference level.
    """
    grouped_moments = _compute_candidate_moments(
        prepared.load_uncapped_trips(spark, data_dir)
    )
    indicators = _weekday_indicators(
        grouped_moments, sorted(grouped_moments.keys[WEEKDAY].tolist())[1:]
    )
    weekday_index = CANDIDATE_FEATURES.index(WEEKDAY)
    fit = fit_ols(
        grouped_moments.pool(indicators),
        DURATION,
        [
            *CANDIDATE_FEATURES[:weekday_index],
            *indicators,
            *CANDIDATE_FEATURES[weekday_index + 1 :],
        ],
    )
    return coefficient_table(spark, {"weekday_factor": fit}).drop("feature_set")


@scoped
def backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the least significant feature and refit until all remaining features are significant at the 5% level."""
    moments = _with_weekday_code(
        _compute_candidate_moments(prepared.load_uncapped_trips(spark, data_dir))
    )
    return eliminate_backward(spark, moments, DURATION, CANDIDATE_FEATURES)


@scoped
def monthly_ols_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the selected features on each month's clean trips to check coefficient stability."""
    terms = [*COORDINATES, "pickup_hour", "passenger_count"]
    month_keys = {"year": f"year({METER_PICKUP})", "month": "pickup_month"}
    grouped_moments = compute_grouped_moments(
        prepared.load_clean_trips(spark, data_dir), [DURATION, *terms], month_keys
    )
    rows = []
    for (year, month), month_moments in (
        grouped_moments.where(grouped_moments.n >= MIN_TRIPS_PER_MONTH)
        .groups(list(month_keys))
        .items()
    ):
        fit = fit_ols(month_moments.pool(), DURATION, terms)
        rows += [
            (
                year,
                month,
                term,
                fit.n,
                fit.estimates.get(term),
                fit.std_errors.get(term),
            )
            for term in fit.terms
        ]
    schema = "pickup_year int, pickup_month int, term string, n bigint, estimate double, std_error double"
    return create_local_table(spark, rows, schema)


@scoped
def influential_contest_trips(
    spark: SparkSession, data_dir: str, top: int = 100
) -> DataFrame:
    """Return the contest training trips with the most influence on an OLS fit, such as coordinate outliers.

    Trips are ranked by Cook's distance. It is null for trips with a leverage of 1, which sort first.
    """
    trips = filter_complete_trips(prepared.contest_training(spark, data_dir))
    terms = FEATURE_SETS["seven"]
    moments = compute_grouped_moments(trips, [DURATION, *terms], {}).pool()
    influence_df = with_influence(trips, moments, fit_ols(moments, DURATION, terms))
    ranked_df = influence_df.orderBy(F.desc_nulls_first("cooks_distance"), TRIP_ID)
    return ranked_df.limit(top).select(TRIP_ID, "leverage", "cooks_distance")
