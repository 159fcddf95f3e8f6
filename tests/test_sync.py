"""Incremental sync of resent, copied, corrected and deleted files, checked against a full reload."""

import os
from datetime import datetime, timedelta
from itertools import count

import pytest

from tests.support import csv_files
from tests.support.assertions import assert_rows, collect_rows
from tests.support.datasets import (
    METER_HEADER,
    METER_LINE,
    to_csv_line,
    bucket_of,
    meter_trip,
)
from tests.support.settings import query_settings
from tripclock import cli
from tripclock.plans import sync
from tripclock.sources.catalog import Catalog
from tripclock.sources.files import PROPAGATED_FOLDER_SETTING
from tripclock.sources.layouts import METER

_CANDIDATE_TIMES = (
    datetime(2016, 3, 13, 2) + timedelta(seconds=seconds) for seconds in count()
)
_HOLDOUT_PICKUP = next(
    time
    for time in _CANDIDATE_TIMES
    if bucket_of(f"{time},{time + timedelta(seconds=600)}") < 5
)
# Synthetic test data, as are the truncated and modified variants below.
COMPLETE_CSV = "\n".join(
    [
        METER_HEADER,
        METER_LINE,
        "",
        to_csv_line(meter_trip(0, _HOLDOUT_PICKUP), METER.fields),
        METER_LINE,
    ]
)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Write files, sync the folder, and check the file records and tables against the folder's contents."""
    input_dir = tmp_path / "meter_files"
    shared_dir = tmp_path / "shared"
    mtimes = count(10**9)

    def write_and_sync(files) -> dict[str, list[tuple]]:
        csv_files.write_files(input_dir, files)
        for name in files:
            os.utime(input_dir / name, (next(mtimes),) * 2)
        with query_settings(spark, {PROPAGATED_FOLDER_SETTING: str(shared_dir)}):
            records_df = sync.sync_meter_folder(spark, str(tmp_path), store.root)
        contents = {
            str(path.relative_to(input_dir)): path.read_bytes().decode()
            for path in input_dir.rglob("*.csv")
        }
        assert_rows(records_df, expected := csv_files.expected_file_records(contents))
        assert not list(shared_dir.glob("*"))
        tables = {
            name: sorted(collect_rows(spark.table(name)))
            for name in (sync.QUARANTINE, sync.TRAINING, sync.HOLDOUT)
        }
        for count_index, rows in enumerate(tables.values(), start=3):
            assert [row[0] for row in rows] == sorted(
                file[0] for file in expected for _ in range(file[count_index])
            )
        return tables

    input_dir.mkdir()
    return write_and_sync


def test_syncs_empty_folder_then_edge_case_files(deliver):
    assert deliver({}) == dict.fromkeys(
        (sync.QUARANTINE, sync.TRAINING, sync.HOLDOUT), []
    )
    copies = {
        f"z/{name}": content for name, content in csv_files.EDGE_CASE_FILES.items()
    }
    tables = deliver(
        {**csv_files.EDGE_CASE_FILES, **copies, "mark.csv": "\ufeff", "break.csv": "\n"}
    )
    reasons = {
        (name, line_number): tuple(reason)
        for name, line_number, _, *reason in tables[sync.QUARANTINE]
    }
    assert [
        reasons["plain/trips.csv", line_number][0] for line_number in (3, 4, 5)
    ] == ["blank", "header", "field_count"]
    assert reasons["needed.csv", 2] == reasons["z/needed.csv", 2] == ("bad_value", 2)
    assert (reasons["month=1/trips.csv", 8], reasons["twice.csv", 2]) == (
        ("quoting", None),
        ("bad_header", None),
    )


def test_trips_track_file_content_across_corrections_copies_and_deletes(
    deliver, store, tmp_path
):
    deliver(
        {"10/a.csv": COMPLETE_CSV[:-30], "11/a.csv": COMPLETE_CSV.replace("\n", "\r")}
    )
    baseline = deliver({"10/a.csv": COMPLETE_CSV})
    assert (
        len(baseline[sync.HOLDOUT]) == 2
        and len({trip[1] for trip in baseline[sync.TRAINING]}) == 4
    )
    assert deliver({"10/a.csv": COMPLETE_CSV}) == baseline

    # Trips keep their ids but are attributed to the lower-numbered duplicate file until it is deleted.
    reassigned = deliver({"9/a.csv": COMPLETE_CSV})[sync.TRAINING]
    assert sorted(trip[1:] for trip in reassigned) == sorted(
        trip[1:] for trip in baseline[sync.TRAINING]
    )
    (tmp_path / "meter_files" / "9" / "a.csv").unlink()
    assert deliver({}) == deliver({}) == baseline
    assert [
        len(store.versions(name)) for name in (sync.SYNCED_CONTENTS, sync.SYNCED_FILES)
    ] == [2, 5]


def test_interrupted_sync_leaves_tables_unchanged_and_next_run_recovers(
    spark, deliver, store, monkeypatch
):
    before = deliver({"a.csv": COMPLETE_CSV})
    original_publish = Catalog.publish
    for failing_table in (sync.SYNCED_CONTENTS, sync.SYNCED_FILES):

        def failing_publish(catalog, name, rows):
            if name == failing_table:
                raise InterruptedError
            original_publish(catalog, name, rows)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Catalog, "publish", failing_publish)
            deliver({"a.csv": f"{COMPLETE_CSV}\nmore", "b.csv": f"{COMPLETE_CSV}\n"})
        tables = sync.open_synced_tables(Catalog(store))
        assert {name: sorted(collect_rows(tables[name])) for name in before} == before
    after = deliver({})

    spark.sql(f"DROP DATABASE {Catalog(store).database} CASCADE")
    assert (
        sorted(collect_rows(sync.open_synced_tables(Catalog(store))[sync.TRAINING]))
        == after[sync.TRAINING]
    )


def test_recheck_detects_change_with_same_size_and_mtime(
    spark, deliver, store, tmp_path
):
    deliver({"a.csv": COMPLETE_CSV})
    csv_files.write_files(
        tmp_path / "meter_files", {"a.csv": COMPLETE_CSV.replace(",1,", ",4,")}
    )
    os.utime(tmp_path / "meter_files" / "a.csv", (10**9,) * 2)
    cli.main(
        ["run", "sync_meter_folder", str(tmp_path), "--output", store.root, "--recheck"]
    )
    assert_rows(spark.table(sync.TRAINING).select("passenger_count"), [(4,), (4,)])


def test_trains_from_synced_tables_and_retrains_only_on_change(
    spark, deliver, store, tmp_path
):
    deliver({"a.csv": COMPLETE_CSV})
    (tmp_path / "meter_files" / "a.csv").unlink()
    for _ in range(2):
        assert_rows(
            sync.train_on_synced_trips(spark, store.root).select(
                "training_trips", "n", "rmse"
            ),
            [(2, 1, 0.0)],
        )
    assert len(store.versions("meter_model")) == 1
    deliver({"b.csv": COMPLETE_CSV.replace("08:17:06", "08:18:06")})
    assert_rows(
        sync.train_on_synced_trips(spark, store.root).select(
            "training_trips", "n", "rmse"
        ),
        [(2, 1, 60.0)],
    )
