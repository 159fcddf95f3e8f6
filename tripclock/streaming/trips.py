"""Streaming jobs that process incoming meter data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripclock.functions import clock
from tripclock.operators.cleaning import clean_trips
from tripclock.operators.saved_models import load_model
from tripclock.sources.headers import CsvFilesWithHeaders
from tripclock.sources.layouts import DURATION, METER, METER_PICKUP, PREDICTION, TRIP_ID
from tripclock.sources.records import parse_lines
from tripclock.sources.store import Store
from tripclock.sources.text import assign_line_ids
from tripclock.streaming.plumbing import (
    TextFileStream,
    append_rows,
    commit_batches,
    upsert_rows,
)

ARRIVED_TRIPS = "arrived_trips"
ARRIVED_FILE_TRIPS = "arrived_file_trips"
ARRIVED_UNUSABLE_FILES = "arrived_unusable_files"
HOURLY_STATS = "hourly_trip_stats"
ARRIVED_PREDICTIONS = "arrived_predictions"

# Each batch of raw files gets its own line ID range, so it does not depend on previously assigned IDs.
_IDS_PER_BATCH = 10**12


def clean_arriving_lines(
    lines: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Parse and clean a stream of ingested meter lines, and append the trips to ``arrived_trips``."""
    return append_rows(
        clean_trips(parse_lines(lines, METER)), store, ARRIVED_TRIPS, interval
    )


def clean_arriving_files(
    inbox: TextFileStream, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Parse incoming raw CSV files using their headers, and append the cleaned trips to ``arrived_file_trips``.

    Each trip retains its ``file_name`` and ``line_no``. Malformed lines are dropped, and files with an
    invalid header are recorded in ``arrived_unusable_files``. Each path is read once, even if it is redelivered.
    """

    def append_batch(batch_df: DataFrame, label: str) -> None:
        files = CsvFilesWithHeaders.of(
            assign_line_ids(batch_df, inbox.folder, int(label) * _IDS_PER_BATCH + 1),
            METER,
        )
        # Write the trips last, since their commit marks the batch as complete.
        if not store.has(ARRIVED_UNUSABLE_FILES, label):
            store.save_table(
                ARRIVED_UNUSABLE_FILES, files.unusable(), append=True, label=label
            )
        trips_df = clean_trips(files.judged_lines(), keep=["file_name", "line_no"])
        store.save_table(ARRIVED_FILE_TRIPS, trips_df, append=True, label=label)

    return commit_batches(
        inbox.text, "append", append_batch, store, ARRIVED_FILE_TRIPS, interval
    )


def track_hourly_stats(
    meter: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain the hourly count, mean duration and maximum duration of cleaned trips in ``hourly_trip_stats``.

    There is no watermark, so late records always update their hour. The state stays small,
    at one row per calendar hour.
    """
    hourly_stats_df = (
        clean_trips(meter)
        .withColumn("hour", clock.hour_epoch_seconds(METER_PICKUP))
        .groupBy("hour")
        .agg(
            F.expr("count(*) AS trips"),
            F.expr(f"avg({DURATION}) AS mean_duration"),
            F.expr(f"max({DURATION}) AS max_duration"),
        )
        .withColumn("hour_start", clock.from_epoch_seconds("hour"))
        .selectExpr("hour_start", "trips", "mean_duration", "max_duration")
    )
    year_month = F.expr("100 * year(hour_start) + month(hour_start)")
    return upsert_rows(
        hourly_stats_df, "hour_start", year_month, store, HOURLY_STATS, interval
    )


def score_arriving_trips(
    meter: DataFrame, store: Store, interval: str | None = None, source: str = "contest"
) -> StreamingQuery:
    """Clean incoming trips, score them with a saved model, and append the results to ``arrived_predictions``.

    The model for ``source`` is loaded once at startup. Trips that it can't encode get a null prediction.
    """
    scored_df = load_model(store, source).score(clean_trips(meter))
    return append_rows(
        scored_df.selectExpr(TRIP_ID, DURATION, PREDICTION),
        store,
        ARRIVED_PREDICTIONS,
        interval,
    )
