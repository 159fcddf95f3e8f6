"""Tests for model fits on synthetic trips with extreme coordinate outliers at different positions in the input."""

import random
from datetime import datetime

import pytest

from tests.support import datasets
from tests.support.assertions import assert_rows
from tests.support.brute_force import NUMERIC_COLUMNS, Ols, Ridge
from tests.support.datasets import to_contest_trip, meter_trip, random_trip
from tests.support.tables import table
from tripclock.operators.least_squares import fit_ols
from tripclock.operators.moments import compute_grouped_moments
from tripclock.plans import common_sql as sql
from tripclock.plans import experiments, selection

COORDINATES = NUMERIC_COLUMNS[1:]


def outlier_trips(count: int, coordinate: float, **overrides) -> list[dict]:
    return [
        meter_trip(9000 + index, **dict.fromkeys(COORDINATES, coordinate), **overrides)
        for index in range(count)
    ]


def write_dataset_with_trips(
    tmp_path, extra_trips: list[dict], position: str
) -> datasets.Dataset:
    rng = random.Random(3)
    trips = [random_trip(rng, trip_id, days=59) for trip_id in range(1500)]
    trips = extra_trips + trips if position == "first" else trips + extra_trips
    if position == "shuffled":
        rng.shuffle(trips)
    contest = [to_contest_trip(trip, trip["trip_id"]) for trip in trips]
    return datasets.write(tmp_path, {"meter_trips": trips, "contest_train": contest})


@pytest.mark.parametrize("place", ["first", "last", "shuffled"])
def test_excluded_outliers_do_not_affect_fit(spark, tmp_path, place):
    data = write_dataset_with_trips(
        tmp_path,
        outlier_trips(10, 9999999.0, pickup=datetime(2009, 1, 1), seconds=90_000),
        place,
    )
    trips = data.frame(sql.UNCAPPED_TRIPS)
    short_trips = trips[trips.trip_duration < 3600]
    expected = [
        (
            name,
            *Ridge(trips[trips.trip_duration < cap]).errors(
                short_trips, "training_trips", "n", "rmse", "mae"
            ),
        )
        for name, cap in (("3600", 3600), ("7200", 7200), ("none", 10**9))
    ]
    assert_rows(experiments.duration_cap_comparison(spark, data.folder), expected, 1e-6)


@pytest.mark.parametrize("place", ["first", "last"])
def test_monthly_fit_is_unaffected_by_outliers_in_other_months(spark, tmp_path, place):
    outliers = outlier_trips(10, 99999.0, pickup=datetime(2009, 1, 1)) + outlier_trips(
        1, 999999.0, pickup=datetime(2016, 2, 2)
    )
    data = write_dataset_with_trips(tmp_path, outliers, place)
    terms = [*COORDINATES, "pickup_hour", "passenger_count"]
    expected = []
    for month, trips in (
        data.frame(sql.CLEAN_TRIPS)
        .query("tpep_pickup_datetime >= '2016'")
        .groupby("pickup_month")
    ):
        fit = Ols(trips[terms], trips.trip_duration)
        expected += [
            (2016, month, term, fit.n, *fit.test(term)[:2]) for term in fit.terms
        ]
    assert_rows(selection.monthly_ols_fits(spark, data.folder), expected, 1e-6)


def test_single_outlier_drops_no_terms_and_is_most_influential(spark, tmp_path):
    data = write_dataset_with_trips(tmp_path, outlier_trips(1, 9999999.0), "shuffled")
    trips = data.frame(sql.UNCAPPED_TRIPS)
    fit = Ols(trips[list(selection.FEATURE_SETS["seven"])], trips.trip_duration)
    assert len(fit.estimates) == 8
    actual = selection.select_features(spark, data.folder).where(
        "feature_set = 'seven'"
    )
    assert_rows(
        actual.select("term", "estimate", "std_error"),
        [(t, *fit.test(t)[:2]) for t in fit.terms],
        1e-5,
    )
    assert (
        selection.backward_elimination(spark, data.folder)
        .where("removed_in_round = 0")
        .isEmpty()
    )
    assert selection.influential_contest_trips(spark, data.folder).first() == (
        9000,
        pytest.approx(1),
        None,
    )


@pytest.mark.parametrize("far", [1e7, 1e200])
def test_collinear_terms_are_dropped_despite_outlier(spark, far):
    rng = random.Random(1)
    points = [
        (far, far),
        *((rng.gauss(40, 0.03), rng.gauss(-74, 0.03)) for _ in range(200)),
    ]
    rows = [(a, 2 * a - 3, 5.0, b, a + b, rng.random()) for a, b in points]
    columns = ["a", "scaled", "constant", "b", "total", "y"]
    moments = compute_grouped_moments(
        table(spark, ", ".join(f"{name} double" for name in columns), rows), columns, {}
    )
    expected = ["intercept", "a", "b"] if far < 1e100 else ["intercept", "a"]
    assert list(fit_ols(moments.pool(), "y", columns[:-1]).estimates) == expected
