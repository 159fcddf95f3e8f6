"""Tests for reading CSV files whose columns are resolved by header name."""

import random

import pytest

from tests.support import csv_files
from tests.support.assertions import assert_rows, collect_rows
from tests.support.csv_files import write_files
from tests.support.datasets import (
    METER_HEADER,
    METER_LINE,
    to_contest_trip,
    to_csv_line,
    random_trip,
    write,
)
from tests.support.settings import query_settings
from tripclock.plans import ingestion, loading, profiling, selection
from tripclock.sources import inputs
from tripclock.sources.layouts import CONTEST_TRAIN, METER
from tripclock.streaming import trips
from tripclock.streaming.plumbing import read_text_stream

INVALID_HEADER_CASES = [
    ("lacking.csv", ["pickup_latitude"], []),
    ("twice.csv", [], ["VendorID"]),
    ("uncut.csv", csv_files.REQUIRED_COLUMNS, []),
]


@pytest.mark.parametrize("split_size", ["128m", "4000"])
def test_classifies_every_input_line(spark, store, tmp_path, split_size):
    write_files(tmp_path / "meter_files", csv_files.EDGE_CASE_FILES)
    with query_settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        actual = ingestion.load_headed_files(spark, str(tmp_path), store.root)
    expected = [
        (name, *line)
        for name, text in csv_files.EDGE_CASE_FILES.items()
        for line in csv_files.judged_lines(text)
    ]
    assert_rows(actual.drop("trip_id"), expected)
    assert (
        spark.table("meter_file_records").count()
        == sum(line[2] == "ok" for line in expected)
        == 14
    )
    assert_rows(store.table(ingestion.UNUSABLE_FILES), INVALID_HEADER_CASES)


def test_stream_resolves_columns_by_header_and_reads_each_path_once(
    spark, store, tmp_path
):
    files = list(csv_files.EDGE_CASE_FILES.items())
    for batch in (files[:6], files[3:]):
        write_files(tmp_path / "inbox", dict(batch))
        trips.clean_arriving_files(
            read_text_stream(spark, str(tmp_path / "inbox")), store
        ).awaitTermination()
    expected = [
        (name, line[0], 600)
        for name, text in files
        for line in csv_files.judged_lines(text)
        if line[4]
    ]
    assert_rows(
        store.table(trips.ARRIVED_FILE_TRIPS).select(
            "file_name", "line_no", "trip_duration"
        ),
        expected,
    )
    assert_rows(store.table(trips.ARRIVED_UNUSABLE_FILES), INVALID_HEADER_CASES)


def test_quoting_is_configurable_and_missing_column_raises(spark, tmp_path):
    write_files(
        tmp_path / "meter_lines",
        {"a.csv": f'{METER_HEADER},note\n{METER_LINE},"a,b"\n{METER_LINE},"a'},
    )
    assert collect_rows(
        ingestion.read_meter_csv(spark, str(tmp_path)).select("trip_id")
    ) == [(3,)]
    with query_settings(spark, {inputs.QUOTING_SETTING: "true"}):
        assert collect_rows(
            ingestion.read_meter_csv(spark, str(tmp_path)).select("trip_id")
        ) == [(2,)]
    write_files(
        tmp_path / "meter_lines",
        {"lacking.csv": csv_files.EDGE_CASE_FILES["lacking.csv"]},
    )
    with pytest.raises(ValueError, match=r"lacking.csv lacks \['pickup_latitude'\]"):
        ingestion.read_meter_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    "job",
    [profiling.profile_sources, selection.select_features],
    ids=lambda job: job.__name__,
)
def test_job_results_match_for_typed_tables_and_csv_with_reordered_columns(
    spark, tmp_path, job
):
    rng = random.Random(6)
    meter = [random_trip(rng, trip_id) for trip_id in range(300)]
    contest = [to_contest_trip(trip, trip["trip_id"]) for trip in meter]
    typed_dataset = write(
        tmp_path / "typed", {"meter_trips": meter, "contest_train": contest}
    )
    for name, rows, layout in (
        ("meter_lines", meter, METER),
        ("contest_train_lines", contest, CONTEST_TRAIN),
    ):
        fields = dict(reversed(layout.fields.items()))
        lines = [
            ",".join(["extra", *reversed(layout.header_names)]),
            *(f"x,{to_csv_line(row, fields)}" for row in rows),
        ]
        write_files(tmp_path / "raw" / name, {"all.csv": "\n".join(lines)})
    assert_rows(
        job(spark, str(tmp_path / "raw")),
        collect_rows(job(spark, typed_dataset.folder)),
        1e-7,
    )


def test_raw_file_jobs_handle_extra_and_reordered_columns_consistently(
    spark, store, tmp_path
):
    header, line = (
        ",".join(["note", *reversed(text.split(","))])
        for text in (METER_HEADER, METER_LINE)
    )
    # Synthetic test data, including the malformed lines.
    malformed_csv = "\n".join(
        [header, line, line.replace("40.78", "north"), header, "", METER_LINE, line]
    )
    write_files(
        tmp_path / "meter_lines",
        {"a.csv": malformed_csv, "b.csv": f"{METER_HEADER}\n{METER_LINE}"},
    )
    folder = str(tmp_path)

    assert_rows(
        ingestion.read_meter_csv(spark, folder).select("trip_id"), [(2,), (7,), (9,)]
    )
    assert_rows(
        ingestion.quarantine_meter_lines(spark, folder, store.root).select(
            "line_id", "reason", "bad_field"
        ),
        [
            *((n, "header", None) for n in (1, 4, 8)),
            (3, "bad_value", 3),
            (5, "blank", None),
            (6, "field_count", None),
        ],
    )
    expected_audit = [("a.csv", 7, 2, 5, 2, 3, True), ("b.csv", 2, 1, 1, 1, 0, True)]
    assert_rows(ingestion.meter_file_audit(spark, folder), expected_audit)
    expected_ids = [(2, "a.csv", 1, 1), (7, "a.csv", 2, 2), (9, "b.csv", 1, 3)]
    assert_rows(ingestion.assign_trip_ids(spark, folder, store.root), expected_ids)
    assert_rows(
        loading.load_meter_files(spark, folder, store.root), [(2016, 4, 3, 2, 1800)]
    )
    columns = ingestion.infer_meter_schema(spark, folder).where(
        "column_no IN (1, 2, 3, 12, 13)"
    )
    assert_rows(
        columns.select("column_name", "inferred_type"),
        [
            ("note", "string"),
            ("total_amount", "double"),
            ("dropoff_latitude", "string"),
            ("VendorID", "int"),
        ],
    )


def test_rejected_file_is_loaded_after_correction(spark, store, tmp_path):
    write_files(
        tmp_path / "meter_lines",
        {"lacking.csv": csv_files.EDGE_CASE_FILES["lacking.csv"]},
    )
    assert loading.load_meter_files(spark, str(tmp_path), store.root).isEmpty()
    assert store.table(loading.LOADED_FILES).isEmpty()
    assert_rows(store.table(ingestion.UNUSABLE_FILES), INVALID_HEADER_CASES[:1])
    write_files(
        tmp_path / "meter_lines", {"lacking.csv": f"{METER_HEADER}\n{METER_LINE}"}
    )
    assert_rows(
        loading.load_meter_files(spark, str(tmp_path), store.root),
        [(2016, 4, 1, 1, 600)],
    )
