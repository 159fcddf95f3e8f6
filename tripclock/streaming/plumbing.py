"""Shared sources and sinks for the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tripclock.operators.lookups import Lookup
from tripclock.sources.files import (
    PROPAGATED_FOLDER_SETTING,
    get_shared_folder,
    with_file_metadata,
)
from tripclock.sources.scratch import scoped
from tripclock.sources.store import Store

FILES_PER_BATCH = 1000

_STATE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Use few partitions for state of a few thousand rows, since each writes checkpoint files in every batch.
SMALL_STATE_SETTINGS = {_STATE_PARTITIONS_SETTING: "2"}

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class TextFileStream(NamedTuple):
    """A stream of raw lines and the base folder that file names are relative to."""

    text: DataFrame
    folder: str


def build_large_state_settings(partitions: int | None = None) -> dict[str, str]:
    """Return RocksDB settings that keep per-trip state on executor disks instead of the heap."""
    return (
        {**_ROCKSDB_STATE_SETTINGS, _STATE_PARTITIONS_SETTING: str(partitions)}
        if partitions
        else dict(_ROCKSDB_STATE_SETTINGS)
    )


def _build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # With the default maxFileAge, Spark ignores files that are a week older than the newest it has seen.
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders using the given schema."""
    return (
        _build_file_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)
    )


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> TextFileStream:
    """Stream the lines of raw text files from ``folder`` and its subfolders."""
    return TextFileStream(
        with_file_metadata(
            _build_file_stream_reader(spark, files_per_batch).text(folder)
        ),
        folder,
    )


def with_settings(stream_df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return the stream in a new session that inherits the caller's config, overridden by ``settings``.

    Spark doesn't let a session modify cluster-level settings. The shared folder is the only one
    that a batch needs, so it is propagated under a separate config key.
    """
    parent_session = stream_df.sparkSession
    session = parent_session.newSession()
    default_settings = session.conf.getAll
    for key, value in {
        **parent_session.conf.getAll,
        PROPAGATED_FOLDER_SETTING: get_shared_folder(parent_session),
        **settings,
    }.items():
        try:
            if value is not None and default_settings.get(key) != value:
                session.conf.set(key, value)
        except AnalysisException as error:
            if not (error.getCondition() or "").startswith("CANNOT_MODIFY"):
                raise
    view_name = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{parent_session.conf.get('spark.sql.globalTempDatabase', 'global_temp')}.{view_name}"
        )
    finally:
        parent_session.catalog.dropGlobalTempView(view_name)


def _start_query(
    writer: DataStreamWriter, store: Store, name: str, interval: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", store.path("_progress", name)).start()


def append_rows(
    stream_df: DataFrame, store: Store, name: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once. Read the result with :func:`read_appended_table`."""
    return _start_query(
        stream_df.writeStream.format("parquet").option("path", store.path(name)),
        store,
        name,
        interval,
    )


def read_appended_table(store: Store, name: str) -> DataFrame:
    """Read all batches committed by :func:`append_rows`."""
    return store.spark.read.parquet(store.path(name))


def commit_batches(
    stream_df: DataFrame,
    output_mode: str,
    commit: Callable[[DataFrame, str], None],
    store: Store,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``commit`` to save each micro-batch to ``name`` exactly once, using the batch ID as the commit label.

    A batch's scratch tables are removed as soon as it is saved.
    """

    @scoped
    def commit_once(batch_df: DataFrame, batch_id: int) -> None:
        label = str(batch_id)
        if store.has(name, label):
            # The query stopped just after committing this batch. Spark must still run it to rebuild its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            commit(batch_df, label)

    return _start_query(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_once),
        store,
        name,
        interval,
    )


def overwrite_rows(
    aggregated_df: DataFrame, store: Store, name: str, interval: str | None = None
) -> StreamingQuery:
    """Overwrite a stored table with the complete result of a small streaming aggregation after each batch."""

    def overwrite_table(batch_df: DataFrame, label: str) -> None:
        store.save_table(name, batch_df, label=label)

    store.create_table(name, aggregated_df.schema)
    return commit_batches(
        with_settings(aggregated_df, SMALL_STATE_SETTINGS),
        "complete",
        overwrite_table,
        store,
        name,
        interval,
    )


def upsert_rows(
    aggregated_df: DataFrame,
    key: str,
    period_expr: Column,
    store: Store,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the updated rows of a small streaming aggregation into a stored table after each batch.

    The table is partitioned by ``period_expr``, an integer derived from ``key``. A batch reads and
    writes only the affected partitions, regardless of how long the stream has run.
    """
    latest_value_exprs = [
        F.max_by(column, "is_new").alias(column)
        for column in aggregated_df.columns
        if column != key
    ]

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        updates_df = Lookup.of(batch_df.withColumn("is_new", F.lit(True))).table
        periods = [
            row[0] for row in updates_df.select(period_expr).distinct().collect()
        ]
        existing_df = store.parts(name, "period", periods).withColumn(
            "is_new", F.lit(False)
        )
        combined_df = (
            updates_df.unionByName(existing_df)
            .withColumn("period", period_expr)
            .repartition("period")
        )
        store.replace_parts(
            name,
            combined_df.groupBy("period", key).agg(*latest_value_exprs),
            "period",
            label,
        )

    store.create_table(name, aggregated_df.schema)
    return commit_batches(
        with_settings(aggregated_df, SMALL_STATE_SETTINGS),
        "update",
        upsert_batch,
        store,
        name,
        interval,
    )
