"""Tests for persisting tables, models and exports."""

import glob
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tests.support.assertions import assert_rows
from tests.support.tables import table
from tripclock.plans import features, preparation
from tripclock.sources import exports
from tripclock.sources.catalog import Catalog
from tripclock.sources.files import SHARED_FOLDER_SETTING, generate_work_path
from tripclock.sources.store import APPEND, Store


def month_name_table(spark, *rows):
    return table(spark, "month int, name string", rows)


def test_overwrite_and_append(spark, store):
    store.save_table(
        "things", month_name_table(spark, (1, "old")), partition_by=["month"]
    )
    store.save_table(
        "things", month_name_table(spark, (2, "new")), partition_by=["month"]
    )
    store.save_table(
        "things", month_name_table(spark), partition_by=["month"], append=True
    )
    store.save_table(
        "things",
        month_name_table(spark, (None, "more"), (2, "more")),
        partition_by=["month"],
        append=True,
    )

    assert_rows(
        Store(spark, store.root).table("things"),
        [(2, "new"), (None, "more"), (2, "more")],
    )
    assert spark.sql("SELECT * FROM things").count() == 3
    assert_rows(
        spark.read.parquet(store.path("things")).select("name"),
        [("new",), ("more",), ("more",)],
    )
    (superseded_path,) = glob.glob(store.path("things", "_superseded", "*"))
    assert_rows(
        spark.read.parquet(superseded_path).select("month", "name"), [(1, "old")]
    )


@pytest.mark.parametrize("moves", [1, 2, 3])
def test_recovers_commit_interrupted_while_moving_folders(
    spark, store, monkeypatch, moves
):
    store.create_table("things", month_name_table(spark).schema)
    store.replace_parts(
        "things", month_name_table(spark, (1, "old"), (2, "old")), "month"
    )
    original_move = store.files.move
    completed_moves = []

    def move_until_interrupted(source: str, target: str) -> None:
        if len(completed_moves) == moves:
            raise InterruptedError
        completed_moves.append(original_move(source, target))

    monkeypatch.setattr(store.files, "move", move_until_interrupted)
    with pytest.raises(InterruptedError):
        store.replace_parts(
            "things", month_name_table(spark, (2, "new"), (3, "new")), "month"
        )
    assert_rows(
        Store(spark, store.root).table("things"), [(1, "old"), (2, "new"), (3, "new")]
    )


def test_finds_latest_version_without_listing_commits(spark, store, monkeypatch):
    for version in range(1, 41):
        with store.new_version("log", str(version), APPEND) as folder:
            store.files.write_text(f"{folder}/entry", "")
    for current_store, max_lookups in ((store, 3), (Store(spark, store.root), 20)):
        lookups, original_exists = [], current_store.files.exists
        monkeypatch.setattr(current_store.files, "names", None)
        monkeypatch.setattr(
            current_store.files,
            "exists",
            lambda path: lookups.append(path) or original_exists(path),
        )
        assert current_store.has("log", "40") and len(lookups) <= max_lookups + 1


def test_failed_write_leaves_table_unchanged(spark, store):
    store.save_table("things", month_name_table(spark, (1, "old")), label="first")
    failing_df = spark.range(0, 8, numPartitions=8).selectExpr(
        "int(id) AS month", "if(id = 7, raise_error('lost'), 'new') AS name"
    )
    with pytest.raises(Exception, match="lost"):
        store.save_table("things", failing_df, label="second")
    assert store.has("things", "first") and not store.has("things", "second")
    assert_rows(store.table("things"), [(1, "old")])
    assert spark.read.parquet(store.path("things")).count() == 1


def test_document_versioning_and_error_handling(store):
    assert not store.has("model")
    with pytest.raises(FileNotFoundError):
        store.document("model")
    for weight in range(11):
        store.save_document("model", {"wëight": weight / 3})
    store.files.write_text(store.path("model", "_commits", ".left by another tool"), "")
    assert store.document("model") == {"wëight": 10 / 3}
    with pytest.raises(ValueError, match="label"):
        store.save_document("model", {}, label="a.b")


def test_work_paths_are_unique_and_under_shared_folder(spark):
    first_path = generate_work_path(spark)
    second_path = generate_work_path(spark)
    assert first_path != second_path and first_path.startswith(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )


def test_cluster_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        generate_work_path(SimpleNamespace(conf={}, sparkContext=context))


def test_prediction_export_round_trip_is_lossless(spark, awkward, store):
    scores_df = spark.read.parquet(
        f"{awkward.folder}/meter_model_scores.parquet"
    ).repartition(4)
    exports.write_predictions(scores_df, store.path("export"))
    assert len(glob.glob(store.path("export", "*.csv"))) == 1
    exported_df = exports.read_predictions(spark, store.path("export"))
    assert_rows(exported_df, scores_df.collect(), tolerance=0)
    assert_rows(
        exported_df.select("prediction"),
        scores_df.select("prediction").collect(),
        tolerance=0,
    )
    assert exported_df.count() == scores_df.count()


def test_rejects_export_with_mismatched_header(spark, store):
    exports.write_export(
        table(spark, "trip_id int, prediction int, trip_duration int", [(1, 2, 3)]),
        store.path("export"),
    )
    with pytest.raises(Exception, match="header does not conform"):
        exports.read_predictions(spark, store.path("export")).collect()


def test_sample_export_writes_single_file_and_never_overwrites(spark, awkward, store):
    sample_df = preparation.export_analysis_sample(spark, awkward.folder, store.root)
    (export_path,) = glob.glob(store.path("analysis_sample", "*.csv"))
    with open(export_path) as file:
        assert file.readline().strip().split(",") == sample_df.columns
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        preparation.export_analysis_sample(spark, awkward.folder, store.root)


def test_clean_table_is_overwritten_on_rerun_and_partitioned_by_month(
    spark, awkward, store
):
    initial_count = preparation.clean_trips_table(
        spark, awkward.folder, store.root
    ).count()
    rerun_df = preparation.clean_trips_table(spark, awkward.folder, store.root)
    assert (
        initial_count
        == rerun_df.count()
        == spark.newSession().table(Catalog(store).identifier("clean_trips")).count()
    )
    input_files = (
        rerun_df.where("pickup_month = 3")
        .selectExpr("input_file_name()")
        .distinct()
        .collect()
    )
    assert input_files and all("/pickup_month=3/" in path for (path,) in input_files)


def test_prepared_tables_are_reused_by_name(spark, awkward, store):
    split_df = preparation.prepare_meter_training(spark, awkward.folder, store.root)
    row_counts = [
        spark.table(name).count() for name in ("meter_training", "meter_holdout")
    ]
    assert min(row_counts) > 0 and sum(row_counts) == split_df.count()
    train_df, _ = preparation.open_meter_split(Store(spark, store.root))
    assert all(store.root in path for path in train_df.inputFiles())


def test_factor_levels_are_stored_with_their_codes(spark, awkward, store):
    features.calendar_factor_codes(spark, awkward.folder, store.root)
    weekdays_df = (
        store.table("calendar_levels")
        .where("factor = 'pickup_dow'")
        .select("code", "level")
    )
    assert_rows(
        weekdays_df,
        enumerate(["Fri", "Mon", "Sat", "Sun", "Thu", "Tue", "Wed"], start=1),
    )
