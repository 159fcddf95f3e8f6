"""Tests comparing the feature selection jobs with OLS fitted on the full design matrix."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force
from tests.support.assertions import assert_rows
from tests.support.brute_force import NUMERIC_COLUMNS, Ols, complete_cases
from tripclock.plans import common_sql as sql
from tripclock.plans import selection
from tripclock.sources.store import Store

TOLERANCE = 1e-7

COORDINATES = NUMERIC_COLUMNS[1:]
SEVEN_FEATURES = [*COORDINATES, "pickup_month", "pickup_hour", "passenger_count"]
EIGHT_FEATURES = [
    *COORDINATES,
    "pickup_month",
    "pickup_day",
    "pickup_hour",
    "passenger_count",
]
TEN_FEATURES = [
    *COORDINATES,
    "pickup_month",
    "pickup_day",
    "pickup_hour",
    "pickup_minute",
    "pickup_dow",
    "passenger_count",
]
FEATURE_SETS = {"ten": TEN_FEATURES, "eight": EIGHT_FEATURES, "seven": SEVEN_FEATURES}


@pytest.fixture
def candidates(data) -> pd.DataFrame:
    trips = data.frame(sql.UNCAPPED_TRIPS)
    return complete_cases(
        trips.assign(pickup_dow=trips.pickup_dow.rank(method="dense")), TEN_FEATURES
    )


def expected_fit_statistics(fit: Ols) -> tuple:
    if not fit.std_errors:
        return (fit.n, fit.df, *[None] * 5)
    ss_residual = fit.residuals @ fit.residuals
    ss_total = fit.label.var() * fit.n
    df_model = len(fit.estimates) - 1
    f_value = (ss_total - ss_residual) / df_model / (ss_residual / fit.df)
    return (
        *(fit.n, fit.df, math.sqrt(ss_residual / fit.df)),
        *(
            1 - ss_residual / ss_total,
            1 - ss_residual / fit.df / (ss_total / (fit.n - 1)),
        ),
        *(f_value, brute_force.reported(brute_force.f_tail(f_value, df_model, fit.df))),
    )


def test_select_features(spark, data, candidates, tmp_path):
    fits = {
        name: Ols(candidates[terms], candidates.trip_duration)
        for name, terms in FEATURE_SETS.items()
    }
    actual = selection.select_features(spark, data.folder, str(tmp_path))
    assert_rows(
        actual,
        [
            (name, term, *fit.test(term))
            for name, fit in fits.items()
            for term in fit.terms
        ],
        TOLERANCE,
    )
    stored_df = Store(spark, str(tmp_path)).table("feature_set_fits")
    assert_rows(
        stored_df,
        [(name, *expected_fit_statistics(fit)) for name, fit in fits.items()],
        TOLERANCE,
    )


def test_ols_fit_statistics(spark, data, candidates):
    expected = []
    for name, terms in FEATURE_SETS.items():
        fit = Ols(candidates[terms], candidates.trip_duration)
        quartiles = (
            np.quantile(fit.residuals, [0, 0.25, 0.5, 0.75, 1]).tolist()
            if fit.n
            else [None] * 5
        )
        expected.append((name, *expected_fit_statistics(fit), *quartiles))
    assert_rows(selection.ols_fit_statistics(spark, data.folder), expected, TOLERANCE)


def test_explore_ols_fit(spark, data):
    trips = complete_cases(
        data.frame(sql.LOCATED_TRIPS), [*NUMERIC_COLUMNS, "trip_duration"]
    )
    counts = trips.pickup_dow.value_counts()
    weekdays = sorted(counts.index, key=lambda name: (-counts[name], name))[:-1]
    features = pd.DataFrame(
        {
            **{f"dow_{name}": trips.pickup_dow == name for name in weekdays},
            **trips[NUMERIC_COLUMNS],
        }
    )
    fit = Ols(features, trips.trip_duration)
    assert_rows(
        selection.explore_ols_fit(spark, data.folder),
        [(term, fit.test(term)[0]) for term in fit.terms],
        TOLERANCE,
    )


def test_ols_weekday_factor(spark, data):
    trips = complete_cases(data.frame(sql.UNCAPPED_TRIPS), NUMERIC_COLUMNS)
    indicators = {
        f"dow_{name}": trips.pickup_dow == name
        for name in sorted(set(trips.pickup_dow))[1:]
    }
    fit = Ols(
        pd.DataFrame(
            {
                **trips[TEN_FEATURES[:8]],
                **indicators,
                "passenger_count": trips.passenger_count,
            }
        ),
        trips.trip_duration,
    )
    assert_rows(
        selection.ols_weekday_factor(spark, data.folder),
        [(term, *fit.test(term)) for term in fit.terms],
        TOLERANCE,
    )


def test_monthly_ols_fits(spark, data):
    terms = [*COORDINATES, "pickup_hour", "passenger_count"]
    trips = complete_cases(
        data.frame(
            f"(SELECT *, year(tpep_pickup_datetime) AS year FROM {sql.CLEAN_TRIPS})"
        ),
        terms,
    )
    expected = []
    for (year, month), month_trips in trips.groupby(["year", "pickup_month"]):
        if len(month_trips) >= 100:
            fit = Ols(month_trips[terms], month_trips.trip_duration)
            expected += [
                (year, month, term, fit.n, *fit.test(term)[:2]) for term in fit.terms
            ]
    assert_rows(selection.monthly_ols_fits(spark, data.folder), expected, TOLERANCE)


def test_backward_elimination(spark, data, candidates):
    remaining = [
        term
        for term in TEN_FEATURES
        if term in Ols(candidates[TEN_FEATURES], candidates.trip_duration).estimates
    ]
    expected = {term: (0, None, None) for term in TEN_FEATURES}
    for step in range(1, len(remaining) + 1):
        fit = Ols(candidates[remaining], candidates.trip_duration)
        t_tests = {term: fit.test(term) for term in remaining}
        expected.update(
            {
                term: (None, estimate, t_value)
                for term, (estimate, _, t_value, _) in t_tests.items()
            }
        )
        least_significant = max(reversed(remaining), key=lambda term: t_tests[term][3])
        if t_tests[least_significant][3] <= 0.05:
            break
        expected[least_significant] = (step, *expected[least_significant][1:])
        remaining.remove(least_significant)
    actual = selection.backward_elimination(spark, data.folder)
    assert_rows(
        actual, [(term, *outcome) for term, outcome in expected.items()], TOLERANCE
    )
