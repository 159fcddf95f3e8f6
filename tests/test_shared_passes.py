"""Tests that study runs share input scans but produce independent results. All trips are synthetic."""

import random
from dataclasses import asdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import datasets
from tests.support.assertions import assert_rows, assert_table, collect_rows
from tests.support.datasets import to_contest_trip, meter_trip, random_trip
from tripclock.operators import cleaning, splitting
from tripclock.operators.metrics import compare_models
from tripclock.operators.ridge import DurationModel, fit_duration_model, model_name
from tripclock.plans import study
from tripclock.plans.options import StudyOptions
from tripclock.sources import files, inputs
from tripclock.sources.store import Store

TRIP_COUNT = 2000


def random_trip_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    meter = [random_trip(rng, trip_id, days=31) for trip_id in range(TRIP_COUNT)]
    return {
        "meter_trips": meter,
        "contest_train": [to_contest_trip(trip, trip["trip_id"]) for trip in meter],
    }


def odd_tables() -> dict[str, list[dict]]:
    """Build tables with null and duplicate IDs, missing values, durations at the caps, and months only some runs train on."""
    tables = random_trip_tables()
    trip_ids = (None, *datasets.holdout_ids(0, 1), *range(40))
    edge_cases = [
        meter_trip(trip_id, datetime(2016, month, 5, 9), seconds)
        for trip_id in trip_ids
        for month, seconds in (
            (1, -60),
            (1, 0),
            (2, 3599),
            (4, 3600),
            (4, 7199),
            (5, 7200),
        )
    ]
    edge_cases.append(meter_trip(trip_ids[1], datetime(2016, 3, 5, 9)))
    tables["meter_trips"] += edge_cases
    tables["contest_train"] += [
        to_contest_trip(trip, trip["trip_id"]) for trip in edge_cases
    ]
    for rows in tables.values():
        rows += [{**row, name: None} for row in rows[:40] for name in row]
        rows += [
            {**row, "pickup_latitude": float(value)}
            for row in rows[:40]
            for value in ("nan", "inf", "0")
        ]
        rows += rows[:200]
    return tables


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return a function that reports how many meter and contest records Spark has read so far."""

    def instrument_reader(name: str):
        reader = getattr(inputs, name)
        counter = spark.sparkContext.accumulator(0)
        count_udf = F.udf(
            lambda: counter.add(1) or True, "boolean"
        ).asNondeterministic()
        monkeypatch.setattr(
            inputs, name, lambda *args: reader(*args).where(count_udf())
        )
        return counter

    counters = [instrument_reader("meter_trips"), instrument_reader("contest_train")]
    return lambda: [counter.value for counter in counters]


def test_multiple_runs_add_no_input_scans(
    spark, store, tmp_path, rows_read, monkeypatch
):
    input_dir = datasets.write(tmp_path / "input", random_trip_tables()).folder
    study.run_study(spark, input_dir)
    assert rows_read() == [2 * TRIP_COUNT, TRIP_COUNT]

    list_files, listed_paths = files.list_files, []
    monkeypatch.setattr(
        files,
        "list_files",
        lambda spark, path: listed_paths.append(path) or list_files(spark, path),
    )
    study.run_study_with_options(spark, input_dir, store.root)
    assert rows_read() == [4 * TRIP_COUNT, 2 * TRIP_COUNT]
    assert len(listed_paths) == 2


@pytest.mark.parametrize("tables", [odd_tables, dict], ids=["odd", "empty"])
def test_saved_models_and_errors_match_independent_runs(spark, store, tmp_path, tables):
    input_dir = datasets.write(tmp_path / "input", tables()).folder
    study.run_study_with_options(spark, input_dir, store.root)
    for run, options in study.COMPARED_RUNS.items():
        meter, holdout = splitting.get_train_and_holdout(
            options.split(inputs.meter_trips(spark, input_dir))
        )
        training = {
            "meter": meter,
            "contest": cleaning.prepare_labeled_trips(
                inputs.contest_train(spark, input_dir), options.cap
            ),
        }
        models = {
            source: fit_duration_model(trips, options.penalty)
            for source, trips in training.items()
        }
        run_store = Store(spark, store.path(run))
        for source, expected in models.items():
            actual = DurationModel.load(run_store, model_name(source))
            assert (actual.encoding, actual.training_trips) == (
                expected.encoding,
                expected.training_trips,
            )
            assert actual.weights == pytest.approx(expected.weights, rel=1e-9)
            assert run_store.document(model_name(source))["options"] == asdict(options)
        assert_table(
            run_store.table(study.HOLDOUT_ERRORS),
            compare_models(holdout, models).toArrow(),
        )


def test_recomputes_only_runs_with_changed_options_or_input(
    spark, store, tmp_path, rows_read, monkeypatch
):
    input_dir = datasets.write(tmp_path / "input", random_trip_tables()).folder

    def run_and_collect(output_dir: str | None = store.root) -> list[tuple]:
        return collect_rows(study.run_study_with_options(spark, input_dir, output_dir))

    def count_versions() -> list[int]:
        return [
            len(Store(spark, store.path(run)).versions(study.HOLDOUT_ERRORS))
            for run in study.COMPARED_RUNS
        ]

    initial_results = run_and_collect()
    initial_counts = rows_read()
    assert (
        run_and_collect() == initial_results
        and rows_read() == initial_counts
        and count_versions() == [1, 1, 1]
    )

    monkeypatch.setitem(
        study.COMPARED_RUNS, "standard", StudyOptions(seed=7, share=0.3, cap=900)
    )
    assert_rows(
        study.run_study_with_options(spark, input_dir, store.root),
        run_and_collect(None),
    )
    assert count_versions() == [2, 1, 1]

    datasets.write(tmp_path / "input", random_trip_tables(seed=2))
    assert_rows(
        study.run_study_with_options(spark, input_dir, store.root),
        run_and_collect(None),
    )
    assert count_versions() == [3, 2, 2]
