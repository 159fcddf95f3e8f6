"""Tests for the lifecycle of scratch tables in workspaces, jobs and streaming micro-batches."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.support.assertions import assert_rows
from tests.support.datasets import (
    METER_HEADER,
    METER_LINE,
    to_contest_trip,
    to_csv_line,
    meter_trip,
    random_trip,
)
from tests.support.settings import query_settings
from tests.support.tables import write_stream_input
from tripclock import cli
from tripclock.plans import feature_study, study, training
from tripclock.plans.steps import run_together
from tripclock.sources import inputs
from tripclock.sources.files import (
    PROPAGATED_FOLDER_SETTING,
    SHARED_FOLDER_SETTING,
    generate_work_path,
)
from tripclock.sources.layouts import CONTEST_TRAIN, METER
from tripclock.sources.scratch import (
    Workspace,
    cached,
    materialize,
    once_per_job,
    release,
    scoped,
)
from tripclock.streaming import plumbing, trips


@pytest.fixture
def left(spark, tmp_path):
    """Configure a per-test shared folder and yield a function that lists its contents."""
    shared_dir = tmp_path / "shared ü"
    shared_dir.mkdir()
    with query_settings(spark, {PROPAGATED_FOLDER_SETTING: str(shared_dir)}):
        yield lambda: sorted(path.name for path in shared_dir.iterdir())


def test_workspace_removes_only_its_own_tables_on_error(spark, left):
    existing_df = materialize(spark.range(3))
    with pytest.raises(Exception, match="lost"), Workspace():
        release(existing_df)
        materialize(existing_df)
        materialize(existing_df.selectExpr("if(id = 2, raise_error('lost'), id) AS id"))
    assert len(left()) == 1 and existing_df.count() == 3


@pytest.mark.parametrize("through", ["join", "subquery", "view", "cache"])
def test_result_dependencies_transfer_to_caller_workspace(spark, left, through):
    @scoped
    def job():
        dependency_df = materialize(materialize(spark.range(5)).where("id = 4"))
        dependency_df.createOrReplaceTempView("needed")
        return {
            "join": lambda: spark.range(9).join(dependency_df, "id"),
            "subquery": lambda: spark.range(9).where(
                F.col("id") == dependency_df.scalar()
            ),
            "view": lambda: spark.sql(
                "WITH own AS (SELECT * FROM needed) SELECT id FROM own"
            ),
            "cache": lambda: cached(dependency_df),
        }[through]()

    with Workspace():
        result = job()
        assert len(left()) == 1
        assert_rows(result, [(4,)])
    assert left() == []


def test_release_removes_replaced_table_on_each_iteration(spark, left):
    with Workspace():
        df = materialize(spark.range(1))
        for _ in range(3):
            df, previous_df = materialize(df.selectExpr("id + 1 AS id")), df
            release(previous_df)
            assert len(left()) == 1
        assert_rows(df, [(3,)])


def test_workspace_unpersists_only_its_own_caches(spark):
    workspace_df = spark.range(71)
    caller_df = spark.range(72).persist()
    with Workspace():
        assert (
            cached(workspace_df).storageLevel.useMemory
            and cached(caller_df).storageLevel.useMemory
        )
    assert not workspace_df.storageLevel.useMemory and caller_df.storageLevel.useMemory
    caller_df.unpersist()
    with pytest.raises(RuntimeError, match="workspace"):
        cached(workspace_df)


def test_concurrent_steps_materialize_shared_table_once_per_job(spark, left):
    calls = []

    @scoped
    def step() -> int:
        return once_per_job(
            "numbers", lambda: calls.append(1) or materialize(spark.range(4))
        ).count()

    job = scoped(partial(run_together, spark, dict.fromkeys("abc", step)))
    with Workspace():
        assert job() == job() == dict.fromkeys("abc", 4)
        assert len(calls) == 2 and left() == []


@pytest.mark.parametrize(
    ("job", "needed"),
    [
        (feature_study.run_feature_study, 0),
        (training.score_holdout, 0),
        (training.holdout_errors_without_leaks, 1),
    ],
    ids=["feature study", "holdout scores", "errors without leaks"],
)
def test_job_retains_only_result_dependencies(spark, awkward, store, left, job, needed):
    result = (
        job(spark, awkward.folder) if needed else job(spark, awkward.folder, store.root)
    )
    assert len(left()) == needed and result.count() > 0


def test_cli_removes_all_scratch_tables(spark, awkward, left):
    cli.main(["run", "leaked_holdout_trips", awkward.folder])
    assert left() == []


def test_csv_folder_is_read_once_across_study_runs(
    spark, store, tmp_path, left, monkeypatch
):
    meter = [random_trip(random.Random(trip_id), trip_id) for trip_id in range(200)]
    contest = [to_contest_trip(trip, 0) for trip in meter]
    for name, rows, layout in (
        ("meter_lines", meter, METER),
        ("contest_train_lines", contest, CONTEST_TRAIN),
    ):
        (tmp_path / name).mkdir()
        lines = [
            ",".join(layout.header_names),
            *(to_csv_line(row, layout.fields) for row in rows),
        ]
        (tmp_path / name / "all.csv").write_text("\n".join(lines))
    reader, folders = inputs.read_text_files, []
    monkeypatch.setattr(
        inputs,
        "read_text_files",
        lambda spark, folder: folders.append(folder) or reader(spark, folder),
    )
    assert study.run_study_with_options(spark, str(tmp_path), store.root).count() == 6
    assert sorted(Path(folder).name for folder in folders) == [
        "contest_train_lines",
        "meter_lines",
    ]
    assert left() == []


def test_micro_batches_do_not_leak_scratch_tables(spark, store, tmp_path, left):
    (tmp_path / "inbox").mkdir()
    for index in range(20):
        (tmp_path / "inbox" / f"{index}.csv").write_text(
            f"{METER_HEADER}\n{METER_LINE}"
        )
    stream_df = plumbing.read_text_stream(
        spark, str(tmp_path / "inbox"), files_per_batch=1
    )
    trips.clean_arriving_files(stream_df, store).awaitTermination()
    assert (
        store.table(trips.ARRIVED_FILE_TRIPS).count()
        == len(store.versions(trips.ARRIVED_FILE_TRIPS))
        == 20
    )
    assert left() == []


def test_stream_starts_after_shared_folder_changes_on_active_session(
    spark, store, tmp_path
):
    original_dir = spark.conf.get(SHARED_FOLDER_SETTING)
    write_stream_input(tmp_path / "inbox", "meter_trips", [meter_trip(1)])
    stream_df = plumbing.read_parquet_stream(
        spark, str(tmp_path / "inbox"), inputs.SCHEMAS["meter_trips"]
    )
    try:
        SparkSession.builder.config(
            SHARED_FOLDER_SETTING, str(tmp_path / "later")
        ).getOrCreate()
        assert generate_work_path(
            plumbing.with_settings(stream_df, {}).sparkSession
        ).startswith(str(tmp_path / "later"))
        trips.track_hourly_stats(stream_df, store).awaitTermination()
    finally:
        SparkSession.builder.config(SHARED_FOLDER_SETTING, original_dir).getOrCreate()
    assert store.table(trips.HOURLY_STATS).count() == 1
