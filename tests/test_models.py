"""Tests for model fitting, metrics and significance tests on hand-checkable values and degenerate trip data."""

import math
import random
from dataclasses import astuple
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.support.assertions import assert_rows, collect_rows
from tests.support.brute_force import Ols, Ridge
from tests.support.datasets import meter_trip, random_trip
from tests.support.tables import column, input_table, table
from tripclock.operators import least_squares, mllib, moments
from tripclock.operators.cleaning import clean_trips
from tripclock.operators.encoding import FeatureEncoding, Indicators, scaled_slots
from tripclock.operators.metrics import error_metrics
from tripclock.operators.moments import compute_grouped_moments
from tripclock.operators.ridge import (
    DurationModel,
    fit_from_moments,
    fit_duration_model,
    compute_training_moments,
)
from tripclock.operators.significance import paired_tests, welch_tests

XY = [(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0)]


def make_clean_trips(spark, trips):
    return clean_trips(input_table(spark, "meter_trips", trips))


@pytest.fixture(scope="module")
def trips(spark):
    rng = random.Random(11)
    return make_clean_trips(
        spark, [random_trip(rng, trip_id) for trip_id in range(3000)]
    )


def fit(spark, rows, *columns):
    """Fit an OLS model with the last column as the label and the others as features."""
    grouped_moments = compute_grouped_moments(
        table(spark, ", ".join(f"{name} double" for name in columns), rows), columns, {}
    )
    return least_squares.fit_ols(grouped_moments.pool(), columns[-1], columns[:-1])


def test_ols_matches_textbook_example(spark):
    fits = {"line": fit(spark, XY, "x", "y")}
    expected = [
        ("intercept", 2.2, 0.938083, 2.345208, 0.100743),
        ("x", 0.6, 0.282843, 2.121320, 0.124027),
    ]
    assert_rows(
        least_squares.coefficient_table(spark, fits).drop("feature_set"), expected, 1e-5
    )
    assert_rows(
        least_squares.fit_table(spark, fits),
        [("line", 5, 3, 0.894427, 0.6, 0.466667, 4.5, 0.124027)],
        1e-5,
    )


def test_ols_drops_constant_and_collinear_terms(spark):
    rows = [(-73.99, x, 0.1 * x - 40.7, x * x, x * x - 3 * x, y) for x, y in XY]
    actual = fit(spark, rows, "constant", "x", "shifted", "square", "mixed", "y")
    x, y = pd.DataFrame(XY)[0], pd.DataFrame(XY)[1]
    expected = Ols(pd.DataFrame({"x": x, "square": x * x}), y)
    assert actual.estimates == pytest.approx(expected.estimates)
    assert actual.std_errors == pytest.approx(expected.std_errors)


@pytest.mark.parametrize(
    ("rows", "estimates", "figures"),
    [
        (
            [(0.1 * x, 0.3 * x + 7) for x in range(9)],
            (7.0, 3.0),
            (9, 7, 0.0, 1.0, 1.0, None, None),
        ),
        (
            [(float(x), 0.7) for x in range(9)],
            (0.7, 0.0),
            (9, 7, 0.0, None, None, None, None),
        ),
        (XY[:2], (0.0, 2.0), (2, 0, None, 1.0, None, None, None)),
        (XY[:1], (2.0, None), (1, 0, None, None, None, None, None)),
    ],
    ids=["perfect fit", "constant label", "no degrees of freedom", "one row"],
)
def test_ols_omits_inference_statistics_when_residuals_are_zero(
    spark, rows, estimates, figures
):
    fits = {"fit": fit(spark, rows, "x", "y")}
    expected = [
        ("fit", term, estimate, None, None, None)
        for term, estimate in zip(("intercept", "x"), estimates)
    ]
    assert_rows(least_squares.coefficient_table(spark, fits), expected)
    assert_rows(least_squares.fit_table(spark, fits), [("fit", *figures)])


def test_ols_is_numerically_stable_with_large_offset(spark):
    offset_rows = [(1e9 + x / 1024, y) for x, y in XY]
    assert fit(spark, offset_rows, "x", "y").estimates["x"] == pytest.approx(
        0.6 * 1024, rel=1e-12
    )


def test_backward_elimination_recovers_true_effects(spark, trips):
    true_effects = {
        "pickup_longitude": 2000,
        "dropoff_latitude": 3000,
        "pickup_hour": 8,
        "passenger_count": 15,
    }
    terms = [*true_effects, "pickup_minute", "twice_hour"]
    pooled = compute_grouped_moments(
        trips.selectExpr("*", "2 * pickup_hour AS twice_hour"),
        ["trip_duration", *terms],
        {},
    ).pool()
    actual = {
        row.term: row
        for row in least_squares.eliminate_backward(
            spark, pooled, "trip_duration", terms
        ).collect()
    }
    retained_estimates = {
        term: row.estimate
        for term, row in actual.items()
        if row.removed_in_round is None
    }
    assert retained_estimates == pytest.approx(true_effects, rel=0.15)
    assert (
        actual["twice_hour"].removed_in_round,
        actual["pickup_minute"].removed_in_round,
    ) == (0, 1)


def test_merged_moments_match_single_pass_fit(trips):
    subsets = [
        trips.where(predicate)
        for predicate in (
            "false",
            "pickup_month < 3",
            "pickup_month > 4",
            "false",
            "pickup_month IN (3, 4)",
        )
    ]
    merged = compute_training_moments(subsets[0])
    for subset in subsets[1:]:
        merged = moments.GroupedMoments.from_document(
            merged.merged_with(compute_training_moments(subset)).to_document()
        )
    assert fit_from_moments(merged).weights == pytest.approx(
        fit_duration_model(trips).weights, rel=1e-9
    )


def test_rejects_high_cardinality_grouping_keys(trips, monkeypatch):
    monkeypatch.setattr(moments, "CELL_LIMIT", 100)
    with pytest.raises(ValueError, match="combinations"):
        compute_grouped_moments(trips, ["trip_duration"], {"trip": "trip_id"})


def test_model_matches_mllib_pipeline_at_each_stage(trips, store):
    mllib.save_pipeline(mllib.fit_pipeline(trips), store, "pipeline")
    mllib_df = mllib.load_pipeline(store, "pipeline").transform(trips)
    model = fit_duration_model(trips)
    assert len(model.encoding.slots) == 34

    assert_rows(
        trips.select("trip_id", model.encoding.features()),
        mllib_df.select("trip_id", vector_to_array("features")).collect(),
    )
    scaled_df = mllib_df.select(
        "trip_id", F.posexplode(vector_to_array("scaled_features"))
    )
    assert_rows(scaled_slots(trips), collect_rows(scaled_df.where("col != 0")))
    assert_rows(
        model.score(trips).select("trip_id", "prediction"),
        collect_rows(mllib_df.select("trip_id", "prediction")),
        1e-6,
    )

    metrics = error_metrics(mllib_df).first()
    for name in ("mse", "rmse", "r2", "mae", "explained_variance"):
        evaluator = RegressionEvaluator(
            labelCol="trip_duration",
            metricName=name.replace("explained_variance", "var"),
        )
        assert metrics[name] == pytest.approx(evaluator.evaluate(mllib_df))


def test_saved_model_replaces_previous_version_and_round_trips(trips, store):
    extras = [Indicators("passengers", "passenger_count", (2, 5))]
    models = [
        fit_duration_model(trips),
        fit_from_moments(compute_training_moments(trips, extras=extras), 30.0, extras),
    ]
    for model in models:
        model.save(store, "model")
        assert DurationModel.load(store, "model") == model


@pytest.mark.parametrize(
    "rows",
    [
        [meter_trip(1)],
        [meter_trip(hour, datetime(2016, 2, 1, hour)) for hour in range(5)],
        [
            meter_trip(day, datetime(2016, 1, day), 100 * day, passenger_count=day % 3)
            for day in range(1, 8)
        ],
    ],
    ids=["one trip", "equal durations", "only January at midnight"],
)
def test_ridge_matches_reference_on_degenerate_training_data(spark, rows):
    train_df = make_clean_trips(spark, rows)
    model = fit_duration_model(train_df)
    reference = Ridge(train_df.toArrow().to_pandas())
    assert model.weights == pytest.approx(reference.weights)
    assert_rows(
        model.score(train_df).select("trip_id", "prediction"),
        reference.scores(train_df.toArrow().to_pandas(), "trip_id"),
    )
    assert astuple(FeatureEncoding.fit(train_df)) == (
        reference.months,
        reference.hours,
        (),
    )
    assert collect_rows(train_df.select(model.encoding.hours.vector()))[-1] == (
        [0.0] * reference.hours,
    )


def test_single_trip_has_no_nonzero_scaled_features(spark):
    assert scaled_slots(make_clean_trips(spark, [meter_trip(1)])).count() == 0


def test_swapping_label_and_prediction_changes_r2_and_explained_variance(spark):
    scores = table(spark, "y double, p double", [*XY, (None, 1.0), (1.0, math.nan)])
    assert_rows(
        error_metrics(scores, label="y", prediction="p"),
        [(5, 1.8, math.sqrt(1.8), 0.1, 1.0, 2.2)],
    )
    assert_rows(
        error_metrics(scores, label="p", prediction="y"),
        [(5, 1.8, math.sqrt(1.8), -0.5, 1.0, 3.0)],
    )
    constant_labels = scores.selectExpr("0.1D AS y", "p").repartition(3)
    assert error_metrics(constant_labels, label="y", prediction="p").first().r2 is None


def test_welch_on_textbook_and_degenerate_samples(spark):
    cases = {
        "textbook": (
            [1, 2, 3, 4, 5],
            [2, 4, 6, 8, 10],
            (-1.897367, 5.882353, 0.107531, -6.887742, 0.887742),
        ),
        "equal": ([1, 3], [1, 3], (0.0, 2.0, 1.0, -6.084870, 6.084870)),
        "one constant": (
            [0.1] * 7,
            [1, 3],
            (-1.9, 1.0, 0.308428, -14.606205, 10.806205),
        ),
        "both constant": ([0.1] * 7, [0.3] * 7, (None,) * 5),
        "one value": ([1], [1, 3], (None,) * 5),
        "one side": ([1, 3], [], (None,) * 5),
    }
    rows = [
        (name, group, float(x))
        for name, case in cases.items()
        for group, values in zip("ab", case)
        for x in values
    ]
    actual = welch_tests(
        table(spark, "name string, side string, x double", rows),
        ["x"],
        "side",
        ("a", "b"),
        ["name"],
    )
    expected = [
        (
            name,
            "x",
            len(a),
            len(b),
            *(float(np.mean(values)) if values else None for values in (a, b)),
            *stats,
        )
        for name, (a, b, stats) in cases.items()
    ]
    assert_rows(actual, expected, 1e-5)


def test_paired_statistics_are_null_for_constant_differences(spark):
    assert_rows(
        paired_tests(column(spark, "x double", [0.1] * 7), ["x"]),
        [("x", 7, 0.1, *[None] * 5)],
    )
