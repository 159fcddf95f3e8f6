"""Test how tables published to the Spark catalog become visible to readers."""

import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support.assertions import assert_rows
from tests.support.settings import query_settings
from tripclock import cli
from tripclock.sources.catalog import DATABASE_SETTING, Catalog
from tripclock.sources.store import Store


@pytest.fixture
def catalog(spark, tmp_path) -> Catalog:
    return Catalog(Store(spark, str(tmp_path / "it's 100% ü")))


def version(spark, version_id: int):
    return spark.range(0, 6, numPartitions=2).selectExpr(
        "int(nullif(id % 3, 0)) AS month", f"{version_id} AS version"
    )


def test_publish_is_atomic_for_reader_in_another_session(spark, catalog):
    catalog.publish("things", version(spark, 0), ["month"])
    reader_session = spark.newSession()
    stop_event = threading.Event()
    snapshots = set()

    def poll_table() -> None:
        while not stop_event.is_set():
            snapshots.add(
                tuple(
                    row.version
                    for row in reader_session.table(
                        catalog.identifier("things")
                    ).collect()
                )
            )

    with ThreadPoolExecutor() as pool:
        reader_future = pool.submit(poll_table)
        try:
            for version_id in range(1, 6):
                catalog.publish("things", version(spark, version_id), ["month"])
                while (version_id,) * 6 not in snapshots and not reader_future.done():
                    stop_event.wait(0.01)
        finally:
            stop_event.set()
        reader_future.result()
    assert snapshots <= {(version_id,) * 6 for version_id in range(6)}


def test_commit_moves_only_marker_and_keeps_open_snapshot_readable(
    spark, catalog, monkeypatch
):
    original_move = catalog.store.files.move
    moved_paths = []
    monkeypatch.setattr(
        catalog.store.files,
        "move",
        lambda src, dst: moved_paths.append(src) or original_move(src, dst),
    )
    catalog.publish("things", version(spark, 1), ["month"])
    snapshot_df = catalog.table("things")
    catalog.publish("things", snapshot_df.selectExpr("version + 1 AS later"))
    assert [Path(path).suffix for path in moved_paths] == [".marker"] * 2
    assert_rows(snapshot_df, [(month, 1) for month in (None, 1, 2) * 2])
    assert_rows(catalog.table("things"), [(2,)] * 6)


@pytest.mark.parametrize("step", ["register", "_define"])
def test_failure_after_commit_serves_previous_version_until_table_is_reopened(
    spark, catalog, monkeypatch, step
):
    catalog.publish("things", version(spark, 1), ["month"])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Catalog, step, None)
        catalog.publish("things", version(spark, 2), ["month"])
    assert_rows(spark.table(catalog.identifier("things")).select("version"), [(1,)] * 6)
    assert_rows(catalog.table("things").select("version"), [(2,)] * 6)


def test_failed_write_is_not_published_and_dropped_database_is_restored(spark, catalog):
    with pytest.raises(FileNotFoundError):
        catalog.table("things")
    catalog.publish("things", version(spark, 1), ["month"])
    with pytest.raises(Exception, match="lost"):
        catalog.publish(
            "things",
            version(spark, 2).where("if(month = 2, raise_error('lost'), true)"),
        )
    spark.sql(f"DROP DATABASE {catalog.database} CASCADE")
    assert_rows(
        Catalog(Store(spark, catalog.store.root)).table("things").select("version"),
        [(1,)] * 6,
    )


def test_old_versions_are_unregistered_but_files_are_retained(spark, catalog):
    for version_id in range(4):
        catalog.publish(
            "things", version(spark, version_id).where("version < 3"), ["month"]
        )
    assert catalog.table("things").isEmpty()
    assert (
        spark.sql(f"SHOW TABLES IN {catalog.database}").where("NOT isTemporary").count()
        == 3
    )
    retired_dfs = [
        spark.read.parquet(f"{folder}/rows")
        for folder in catalog.retired_folders("things")
    ]
    assert [df.first().version for df in retired_dfs] == [0, 1]


def test_cli_publishes_to_specified_database(spark, awkward, store):
    with query_settings(spark, {DATABASE_SETTING: ""}):
        cli.main(
            [
                "run",
                "prepare_meter_training",
                awkward.folder,
                "--output",
                store.root,
                "--database",
                "taxi",
            ]
        )
    reader_session = spark.newSession()
    row_counts = [
        reader_session.table(f"taxi.{name}").count()
        for name in ("meter_training", "meter_holdout", "meter_split")
    ]
    assert min(row_counts) > 0 and row_counts[0] + row_counts[1] == row_counts[2]
