"""Tests for streaming jobs that restart between inputs and replay their last micro-batch."""

import random
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from tests.support.assertions import assert_rows, collect_rows
from tests.support.datasets import (
    METER_HEADER,
    METER_LINE,
    to_contest_trip,
    meter_trip,
    random_trip,
)
from tests.support.tables import write_stream_input, input_table
from tripclock.operators.cleaning import clean_trips, prepare_labeled_trips
from tripclock.operators.metrics import error_metrics
from tripclock.operators.ridge import DurationModel, fit_duration_model
from tripclock.sources.inputs import SCHEMAS
from tripclock.streaming import refresh, scores, trips
from tripclock.streaming.plumbing import (
    read_appended_table,
    read_parquet_stream,
    read_text_stream,
)

SCORE_TABLES = ("meter_model_scores", "contest_model_scores")


def uncommit_last_batch(store) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = Path(store.path("_progress")).glob("*/commits")
    last_commit = max(
        (path for path in commits_dir.iterdir() if path.name.isdigit()),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def run(spark, store, tmp_path):
    """Return a function that writes rows to each input table and runs the job on all available data."""

    def write_inputs_and_run(job, rows_by_table) -> None:
        for name, rows in rows_by_table.items():
            write_stream_input(tmp_path / name, name, rows)
        job(
            *(
                read_parquet_stream(spark, str(tmp_path / name), SCHEMAS[name])
                for name in rows_by_table
            ),
            store,
        ).awaitTermination()

    return write_inputs_and_run


def score_rows(*rows):
    return [dict(zip(("trip_id", "trip_duration", "prediction"), row)) for row in rows]


def test_ingested_lines_are_appended_exactly_once(run, store):
    for first_id in (10, 0):
        numbered_lines = enumerate(
            [METER_HEADER, METER_LINE, METER_LINE[:30], METER_LINE], start=first_id
        )
        rows = [
            {"line_id": line_id, "file_name": "a.csv", "line": line}
            for line_id, line in numbered_lines
        ]
        run(trips.clean_arriving_lines, {"meter_lines": rows})
        uncommit_last_batch(store)
    run(trips.clean_arriving_lines, {"meter_lines": []})
    assert_rows(
        read_appended_table(store, trips.ARRIVED_TRIPS).select(
            "trip_id", "trip_duration"
        ),
        [(n, 600) for n in (1, 3, 11, 13)],
    )


def test_raw_files_are_appended_exactly_once_with_distinct_ids(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "\n".join([METER_HEADER, METER_LINE, "", METER_LINE])
    )
    trips.clean_arriving_files(
        read_text_stream(spark, str(input_dir)), store
    ).awaitTermination()
    uncommit_last_batch(store)
    shutil.copy(input_dir / "a.csv", input_dir / "b.csv")
    trips.clean_arriving_files(
        read_text_stream(spark, str(input_dir)), store
    ).awaitTermination()
    trip_ids = collect_rows(store.table(trips.ARRIVED_FILE_TRIPS).select("trip_id"))
    assert len(trip_ids) == len(set(trip_ids)) == 4


def test_late_records_update_hourly_stats(spark, run, store):
    dst_gap_hour = datetime(2016, 3, 13, 2)
    old_hour = datetime(2009, 1, 1)
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    run(
        trips.track_hourly_stats,
        {
            "meter_trips": [
                meter_trip(1, old_hour, 50),
                meter_trip(2, dst_gap_hour.replace(minute=30)),
            ]
        },
    )
    run(
        trips.track_hourly_stats,
        {
            "meter_trips": [
                meter_trip(3, old_hour.replace(minute=59), 150),
                meter_trip(4, seconds=0),
            ]
        },
    )
    uncommit_last_batch(store)
    run(trips.track_hourly_stats, {"meter_trips": [meter_trip(5, old_hour, -20)]})
    assert_rows(
        store.table(trips.HOURLY_STATS),
        [(old_hour, 3, 60.0, 150), (dst_gap_hour, 1, 600.0, 600)],
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions


def test_batch_overwrites_only_affected_partitions_and_preserves_session_config(
    spark, run, store, monkeypatch
):
    run(
        trips.track_hourly_stats,
        {
            "meter_trips": [
                meter_trip(month, datetime(2016, month, 1)) for month in (1, 2, 3)
            ]
        },
    )
    files_before = set(store.table(trips.HOURLY_STATS).inputFiles())
    monkeypatch.setattr(spark.conf, "set", None)
    run(
        trips.track_hourly_stats, {"meter_trips": [meter_trip(4, datetime(2016, 2, 9))]}
    )
    files_after = set(store.table(trips.HOURLY_STATS).inputFiles())
    assert len(files_after) == 3 and [
        "period=201602" in path for path in files_after - files_before
    ] == [True]
    assert spark.read.parquet(store.path(trips.HOURLY_STATS)).count() == 4


def test_streaming_scores_match_batch_scores(spark, run, store):
    rng = random.Random(2)
    model = fit_duration_model(
        clean_trips(
            input_table(
                spark, "meter_trips", [random_trip(rng, 0, days=90) for _ in range(300)]
            )
        )
    )
    model.save(store, "contest_model")
    input_trips = [random_trip(rng, trip_id) for trip_id in range(40)] + [
        meter_trip(40, passenger_count=None)
    ]
    run(trips.score_arriving_trips, {"meter_trips": input_trips[:20]})
    uncommit_last_batch(store)
    run(trips.score_arriving_trips, {"meter_trips": input_trips[20:]})
    scored_df = model.score(clean_trips(input_table(spark, "meter_trips", input_trips)))
    expected = scored_df.select("trip_id", "trip_duration", "prediction")
    assert_rows(
        read_appended_table(store, trips.ARRIVED_PREDICTIONS), collect_rows(expected)
    )


def test_metrics_accumulate_across_batches(spark, run, store):
    meter_scores = score_rows(
        (1, 100, 90.0), (2, 300, 350.0), (2, 300, 350.0), (3, None, 1.0), (4, 50, 75.5)
    )
    invalid_scores = score_rows((1, 100, None))
    run(
        scores.track_error_metrics,
        dict(zip(SCORE_TABLES, (meter_scores[:2], invalid_scores))),
    )
    uncommit_last_batch(store)
    run(scores.track_error_metrics, dict(zip(SCORE_TABLES, (meter_scores[2:], []))))
    expected = error_metrics(input_table(spark, SCORE_TABLES[0], meter_scores)).first()
    assert_rows(store.table(scores.RUNNING_METRICS), [("meter", *expected)])


def test_score_pairs_are_appended_once_regardless_of_arrival_order(run, store):
    a, b, c, d, unmatched = score_rows(
        (1, 10, 1.0), (2, 20, 2.0), (3, None, None), (4, 40, 4.0), (5, 50, 5.0)
    )
    batches = [
        ([a, a, b, unmatched], [a, c, c]),
        ([a, c, unmatched], [a, b, b]),
        ([b, d, d, unmatched], [c, d, d]),
    ]
    for index, batch in enumerate(batches):
        run(scores.pair_arriving_scores, dict(zip(SCORE_TABLES, batch)))
        if index == 1:
            uncommit_last_batch(store)
    expected = [
        (1, 10, 1.0, 1.0),
        (2, 20, 2.0, 2.0),
        (3, None, None, None),
        (4, 40, 4.0, 4.0),
    ]
    assert_rows(store.table(scores.PAIRED_PREDICTIONS), expected)


def test_incremental_model_refresh_matches_full_batch_fit(spark, run, store):
    rng = random.Random(4)
    labeled_trips = sorted(
        (to_contest_trip(random_trip(rng, 0), trip_id) for trip_id in range(600)),
        key=lambda trip: trip["pickup_datetime"],
    )
    run(refresh.refresh_contest_model, {"contest_train": labeled_trips[:150]})
    assert DurationModel.load(store, "contest_model").encoding.largest_month == 2
    uncommit_last_batch(store)
    run(refresh.refresh_contest_model, {"contest_train": labeled_trips[150:]})

    actual = DurationModel.load(store, "contest_model")
    expected = fit_duration_model(
        prepare_labeled_trips(input_table(spark, "contest_train", labeled_trips))
    )
    assert (actual.encoding, actual.training_trips) == (
        expected.encoding,
        expected.training_trips,
    )
    assert actual.weights == pytest.approx(expected.weights, rel=1e-9)
