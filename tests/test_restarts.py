"""Tests for restarting interrupted batch jobs that read raw files."""

import glob
import random
from datetime import datetime
from pathlib import Path

import pytest

from tests.support.assertions import assert_rows, collect_rows
from tests.support.datasets import (
    METER_HEADER,
    to_contest_trip,
    to_csv_line,
    meter_trip,
    random_trip,
)
from tests.support.tables import lines
from tripclock import cli
from tripclock.plans import comparison, loading, preparation, study
from tripclock.plans.steps import run_together
from tripclock.sources.layouts import CONTEST_TRAIN, METER
from tripclock.sources.store import Store

STEPS = [
    "meter_split",
    "contest_training",
    "meter_model",
    "contest_model",
    "meter_predictions",
    "contest_predictions",
    "holdout_errors",
]


class SimulatedCrash(Exception):
    pass


def crash_before_commit(patch: pytest.MonkeyPatch, target_name: str) -> None:
    """Simulate a crash after output for ``target_name`` is written but before the store commits it."""
    original_new_version = Store.new_version

    def crashing_new_version(store, name, *args):
        version = original_new_version(store, name, *args)
        if name != target_name:
            return version
        folder = version.__enter__()
        Path(folder).mkdir(parents=True)
        Path(folder, "part-00000.csv").write_text("half written")
        raise SimulatedCrash

    patch.setattr(Store, "new_version", crashing_new_version)


def write_file(path: Path, header: str, trips, fields) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join([header, *(to_csv_line(trip, fields) for trip in trips), "cut off,"])
    )


@pytest.fixture(scope="module")
def raw_files(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("raw")
    rng = random.Random(5)
    for name in ("a.csv", "b.csv"):
        write_file(
            folder / "meter_lines" / name,
            METER_HEADER,
            (random_trip(rng, 0) for _ in range(6000)),
            METER.fields,
        )
    contest = (to_contest_trip(random_trip(rng, 0), 0) for _ in range(1000))
    write_file(
        folder / "contest_train_lines" / "train.csv",
        ",".join(CONTEST_TRAIN.fields),
        contest,
        CONTEST_TRAIN.fields,
    )
    return str(folder)


def test_study_resumes_without_rerunning_completed_steps(
    spark, raw_files, store, monkeypatch
):
    expected = collect_rows(study.run_duration_study(spark, raw_files))
    assert all(n > 1 and rmse < 250 for _, _, n, rmse, _ in expected)

    for step in ("contest_training", "contest_model", "contest_predictions"):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            crash_before_commit(patch, step)
            study.run_duration_study(spark, raw_files, store.root)
    assert_rows(study.run_duration_study(spark, raw_files, store.root), expected)
    assert [len(store.versions(step)) for step in STEPS] == [1] * len(STEPS)
    assert len(glob.glob(f"{store.current_folder('contest_predictions')}/*.csv")) == 1

    assert_rows(
        study.run_duration_study(spark, raw_files, store.root, run="again"), expected
    )
    assert [len(store.versions(step)) for step in STEPS] == [2] * len(STEPS)

    duration_stats = (
        comparison.compare_exports(spark, store.root)
        .where("measure = 'trip_duration'")
        .first()
    )
    assert (duration_stats.t_value, duration_stats.p_value) == (0, 1)


def test_study_reruns_when_input_or_options_change(spark, awkward, sample, store):
    study.run_duration_study(spark, awkward.folder, store.root)
    expected = collect_rows(study.run_duration_study(spark, sample.folder))
    assert_rows(study.run_duration_study(spark, sample.folder, store.root), expected)

    cli.main(
        [
            "run",
            "run_duration_study",
            sample.folder,
            "--output",
            store.root,
            "--share",
            "0.1",
            "--penalty",
            "3",
        ]
    )
    assert all(row.n > 400 for row in store.table("holdout_errors").collect())
    assert store.document("meter_model")["options"] == {
        "seed": 5043,
        "share": 0.1,
        "cap": 3600,
        "penalty": 3.0,
    }
    with pytest.raises(SystemExit, match="--cap"):
        cli.main(["run", "trips_per_weekday", sample.folder, "--cap", "7200"])


def test_new_file_preserves_existing_ids_and_split_assignments(spark, store, tmp_path):
    rng, splits = random.Random(8), []
    for name in ("b.csv", "a.csv"):
        trips = (random_trip(rng, 0) for _ in range(50))
        write_file(tmp_path / "meter_lines" / name, METER_HEADER, trips, METER.fields)
        splits.append(
            set(
                collect_rows(
                    preparation.prepare_meter_training(spark, str(tmp_path), store.root)
                )
            )
        )
    assert splits[0] < splits[1] and len(splits[1]) == 100


def test_incremental_load_handles_late_trips_duplicates_and_crash(
    spark, store, monkeypatch
):
    january, february = (
        to_csv_line(meter_trip(0, datetime(2016, month, 5), 100 * month), METER.fields)
        for month in (1, 2)
    )
    january_batch = lines(spark, [METER_HEADER, january, january], "january.csv")
    february_batch = lines(
        spark, [METER_HEADER, february, "", january], "february.csv", first_id=10
    )
    renamed_batch = lines(spark, [METER_HEADER, january, january], "january again.csv")

    loading.load_delivery(store, february_batch.union(february_batch))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_commit(patch, loading.LOADED_FILES)
        loading.load_delivery(store, january_batch)
    for batch in (january_batch, renamed_batch):
        loading.load_delivery(store, batch)
    versions_before_replay = store.versions(loading.LOADED_TRIPS)
    loading.load_delivery(store, january_batch.union(february_batch))

    assert store.versions(loading.LOADED_TRIPS) == versions_before_replay
    assert_rows(
        loading.monthly_totals(store), [(2016, 1, 3, 2, 300), (2016, 2, 1, 1, 200)]
    )
    assert store.table(loading.LOADED_FILES).count() == 3


@pytest.mark.parametrize(
    "names", [("z.csv", "a.csv"), ("month=2/trips.csv", "month=1/trips.csv")]
)
def test_incremental_load_ingests_each_raw_file_once(spark, store, tmp_path, names):
    for name, month in zip(names, (2, 1)):
        write_file(
            tmp_path / "meter_lines" / name,
            METER_HEADER,
            [meter_trip(0, datetime(2016, month, 5))] * 2,
            METER.fields,
        )
        totals = loading.load_meter_files(spark, str(tmp_path), store.root)
    assert_rows(totals, [(2016, 1, 2, 1, 1200), (2016, 2, 2, 1, 1200)])


def test_cli_list_run_and_stream_commands(spark, raw_files, store, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.JOBS) + len(cli.STREAMS)

    cli.main(["run", "meter_file_audit", raw_files, "--output", store.root])
    assert "b.csv" in capsys.readouterr().out
    assert_rows(
        store.table("meter_file_audit"),
        [(name, 6002, 1, 6001, 6000, 1, True) for name in ("a.csv", "b.csv")],
    )

    cli.main(["stream", "clean_arriving_files", raw_files, "--output", store.root])
    assert (
        store.table("arrived_file_trips").select("trip_id").distinct().count() > 11_900
    )


def test_concurrent_steps_inherit_local_properties_and_finish_when_one_fails(spark):
    sc, observed_owners = spark.sparkContext, []

    def fail() -> None:
        raise SimulatedCrash

    sc.setLocalProperty("owner", "study")
    with pytest.raises(SimulatedCrash):
        run_together(
            spark,
            {
                "first": fail,
                "second": lambda: observed_owners.append(sc.getLocalProperty("owner")),
            },
        )
    assert observed_owners == ["study"]
