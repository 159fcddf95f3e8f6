"""Tests for replacing saved models across formats, scoring with the latest model, backtesting and random forests."""

import random
from datetime import datetime

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from tests.support import datasets
from tests.support.assertions import assert_rows, collect_rows
from tests.support.brute_force import NUMERIC_COLUMNS, Ridge, complete_cases
from tests.support.datasets import meter_trip, random_trip
from tests.support.tables import write_stream_input, input_table
from tripclock import cli
from tripclock.operators import cleaning, mllib
from tripclock.operators.forest import fit_forest
from tripclock.operators.metrics import METRICS
from tripclock.operators.saved_models import load_model
from tripclock.plans import backtest, training
from tripclock.plans import common_sql as sql
from tripclock.sources.exports import read_export
from tripclock.sources.inputs import SCHEMAS
from tripclock.sources.scratch import cached
from tripclock.sources.store import Store
from tripclock.streaming import plumbing
from tripclock.streaming.trips import ARRIVED_PREDICTIONS, score_arriving_trips


def test_scoring_uses_latest_saved_model_from_any_job(
    spark, awkward, sample, store, tmp_path
):
    def get_training_trip_count() -> int:
        return load_model(store, "contest").training_trips

    awkward_model, sample_model = (
        Ridge(data.frame(sql.LABELED_TRIPS)) for data in (awkward, sample)
    )
    training.train_duration_models(spark, awkward.folder, store.root)
    training.train_mllib_model(spark, sample.folder, store.root)
    assert (
        get_training_trip_count()
        == sample_model.training_trips
        != awkward_model.training_trips
    )

    output_store = Store(spark, str(tmp_path / "scored"))
    options = [
        "--models",
        store.root,
        "--model",
        "contest",
        "--output",
        output_store.root,
    ]
    cli.main(["run", "score_new_files", awkward.folder, *options])
    actual = read_export(
        spark,
        output_store.current_folder("contest_new_predictions"),
        "trip_id long, prediction double",
    )
    assert_rows(
        actual,
        sample_model.scores(
            awkward.frame(sql.select_unlabeled_trips(sql.CONTEST_TEST_RECORDS)),
            "trip_id",
        ),
        1e-5,
    )
    assert not output_store.has("meter_new_predictions")
    expected_metrics = sample_model.errors(
        awkward.frame(f"{sql.CLEAN_TRIPS} WHERE {sql.BUCKET} < 5"), *METRICS
    )
    actual = training.evaluate_saved_models(
        spark, awkward.folder, store.root, ["contest"]
    )
    assert_rows(actual, [("contest", "pipeline", *expected_metrics)], 1e-5)

    training.score_contest_test(spark, awkward.folder, store.root)
    assert get_training_trip_count() == awkward_model.training_trips
    with pytest.raises(ValueError, match="not an MLlib pipeline"):
        mllib.load_pipeline(store, "contest_model")
    store.save_document("contest_model", {"format": "later"})
    with pytest.raises(ValueError, match="unknown format"):
        get_training_trip_count()


def backtest_by_refitting(data: datasets.Dataset) -> list[tuple]:
    meter = data.frame(
        f"(SELECT *, tpep_pickup_datetime AS pickup FROM {sql.CLEAN_TRIPS})"
    )
    pickups_sql = "(SELECT trip_id, pickup_datetime AS pickup FROM contest_train)"
    contest = data.frame(f"{sql.LABELED_TRIPS} JOIN {pickups_sql} USING (trip_id)")
    rows = []
    for name, trips in (("meter", meter), ("contest", contest)):
        for month in range(2, 7):
            start = datetime(2016, month, 1)
            end = datetime(2016, month + 1, 1)
            train_df = complete_cases(trips[trips.pickup < start], NUMERIC_COLUMNS)
            test_df = meter[(meter.pickup >= start) & (meter.pickup < end)].assign(
                pickup_month=train_df.pickup.max().month
            )
            rows.append(
                (
                    name,
                    month,
                    *Ridge(train_df).errors(
                        test_df, "training_trips", "n", "rmse", "mae"
                    ),
                )
            )
    return rows


def test_backtest_matches_monthly_refitting(spark, data, store):
    expected = backtest_by_refitting(data)
    assert_rows(
        backtest.backtest_monthly_retraining(spark, data.folder, store.root),
        expected,
        1e-7,
    )
    assert (
        len(store.versions("contest_model")) == 5
        and load_model(store, "contest").training_trips == expected[-1][2]
    )


def test_backtest_uses_latest_training_month_when_recent_months_are_missing(
    spark, tmp_path
):
    months = [(2014, 12), (2015, 3), (2016, 2), (2016, 5), (2017, 4)]
    trips = [
        meter_trip(n, datetime(*month, 1, 8), 100 * (n + 1))
        for n, month in enumerate(months)
    ]
    trips += [
        meter_trip(8, datetime(2016, 1, 1), passenger_count=None),
        meter_trip(9, datetime(2016, 5, 1, 9)),
    ]
    data = datasets.write(tmp_path, {"meter_trips": trips})
    assert_rows(
        backtest.backtest_monthly_retraining(spark, data.folder),
        backtest_by_refitting(data),
        1e-7,
    )


def test_forest_scores_all_test_trips_and_is_evaluated_against_ridge(
    spark, data, sample, store
):
    trips = complete_cases(
        data.frame(
            f"(SELECT *, {sql.BUCKET} < 2000 AS is_tested FROM {sql.CLEAN_TRIPS})"
        ),
        NUMERIC_COLUMNS,
    )
    train_df = trips[~trips.is_tested]
    test_df = trips[trips.is_tested]
    actual = training.train_duration_forest(spark, data.folder, store.root).toPandas()
    assert sorted(zip(actual.trip_id, actual.trip_duration)) == sorted(
        zip(test_df.trip_id, test_df.trip_duration)
    )
    assert actual.prediction.between(
        train_df.trip_duration.min(), train_df.trip_duration.max()
    ).all()

    metrics_df = store.table(training.FOREST_ERRORS)
    assert_rows(
        metrics_df.where("model = 'ridge'"),
        [("ridge", *Ridge(train_df).errors(test_df, *METRICS))],
        1e-6,
    )
    if data is sample:
        mse = ((actual.prediction - actual.trip_duration) ** 2).mean()
        assert metrics_df.where("model = 'forest'").first().mse == pytest.approx(mse)
        assert mse < 0.4 * actual.trip_duration.var(ddof=0)
        importances = dict(collect_rows(store.table(training.FOREST_IMPORTANCES)))
        assert (
            importances["straight_line"]
            > importances["pickup_hour"]
            > importances["passenger_count"]
        )


def test_holdout_labels_do_not_leak_into_forest_training(spark, tmp_path):
    rng, predictions = random.Random(3), []
    trips = [random_trip(rng, trip_id) for trip_id in range(150)]
    for seconds in (1, 3000):
        replacements = {
            n: meter_trip(n, trip["tpep_pickup_datetime"], seconds)
            for n, trip in enumerate(trips)
        }
        rows = [
            replacements[n] if datasets.bucket_of(n) < 2000 else trip
            for n, trip in enumerate(trips)
        ]
        folder = datasets.write(tmp_path / str(seconds), {"meter_trips": rows}).folder
        scored_df = training.train_duration_forest(spark, folder, trees=3, depth=3)
        predictions.append(
            sorted(collect_rows(scored_df.select("trip_id", "prediction")))
        )
    assert predictions[0] == predictions[1] != []


@pytest.fixture
def grown_on(monkeypatch) -> list[list[int]]:
    """Limit tasks to 20 trips and record the training partition sizes of each random forest fit."""
    partition_sizes = []
    original_fit = RandomForestRegressor.fit

    def fit_spy(estimator, trips):
        partition_sizes.append(
            [
                size
                for _, size in trips.groupBy(F.spark_partition_id()).count().collect()
            ]
        )
        return original_fit(estimator, trips)

    monkeypatch.setattr(RandomForestRegressor, "fit", fit_spy)
    monkeypatch.setattr("tripclock.operators.forest.TRIPS_PER_TASK", 20, raising=False)
    return partition_sizes


def test_forest_splits_large_partition_deterministically_without_losing_rows(
    spark, grown_on
):
    rng = random.Random(5)
    trips = cleaning.clean_trips(
        input_table(spark, "meter_trips", [random_trip(rng, n) for n in range(400)])
    )
    first, second = (fit_forest(trips.coalesce(1), trees=3, depth=3) for _ in range(2))
    assert (
        max(grown_on[0]) <= 20
        and sum(grown_on[0]) == first.training_trips == trips.count()
    )
    assert collect_rows(first.score(trips).select("prediction")) == collect_rows(
        second.score(trips).select("prediction")
    )


def test_cached_partitions_respect_trips_per_task_limit(spark, monkeypatch, grown_on):
    rng, partition_sizes = random.Random(7), []

    def cache_spy(df):
        partition_sizes.extend(
            size
            for _, size in cached(df).groupBy(F.spark_partition_id()).count().collect()
        )
        return df

    monkeypatch.setattr("tripclock.operators.forest.cached", cache_spy)
    trips = cleaning.clean_trips(
        input_table(spark, "meter_trips", [random_trip(rng, n) for n in range(400)])
    )
    forest = fit_forest(trips.coalesce(1), trees=3, depth=3)
    assert (
        max(partition_sizes) <= 20
        and sum(partition_sizes)
        == sum(grown_on[0])
        == forest.training_trips
        == trips.count()
    )


def test_evaluates_saved_forest_trained_on_bounded_partitions(
    spark, store, tmp_path, grown_on
):
    rng = random.Random(6)
    holdout_id = next(n for n in range(400, 10**6) if datasets.bucket_of(n) < 5)
    trips = [
        *(random_trip(rng, n) for n in range(400) if datasets.bucket_of(n) >= 5),
        meter_trip(holdout_id),
    ]
    folder = datasets.write(tmp_path / "input", {"meter_trips": trips}).folder
    training.train_duration_forest(spark, folder, store.root, trees=3, depth=3)
    assert (
        max(grown_on[0]) <= 20
        and sum(grown_on[0]) == load_model(store, "forest").training_trips > 200
    )
    metrics_df = training.evaluate_saved_models(spark, folder, store.root, ["forest"])
    assert_rows(metrics_df.select("model", "format", "n"), [("forest", "forest", 1)])


@pytest.mark.parametrize("count", [0, 1, 200])
def test_reloaded_forest_streaming_predictions_match_batch_including_unseen_months(
    spark, store, tmp_path, count
):
    rng = random.Random(4)
    january_trips = [random_trip(rng, n, days=30) for n in range(count)]
    trips = cleaning.clean_trips(input_table(spark, "meter_trips", january_trips))
    forest = fit_forest(trips, trees=3, depth=3)
    forest.save(store, "meter_model")
    incoming_trips = [
        meter_trip(1),
        meter_trip(2, datetime(2016, 12, 1)),
        meter_trip(3, passenger_count=None),
    ]
    expected = forest.score(
        cleaning.clean_trips(input_table(spark, "meter_trips", incoming_trips))
    )
    assert [row.prediction is None for row in expected.collect()] == [
        not count,
        not count,
        True,
    ]

    write_stream_input(tmp_path / "inbox", "meter_trips", incoming_trips)
    stream_df = plumbing.read_parquet_stream(
        spark, str(tmp_path / "inbox"), SCHEMAS["meter_trips"]
    )
    score_arriving_trips(stream_df, store, source="meter").awaitTermination()
    actual = plumbing.read_appended_table(store, ARRIVED_PREDICTIONS)
    assert_rows(actual, collect_rows(expected.select(*actual.columns)))
