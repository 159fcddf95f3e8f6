"""Readers for the tables in an input folder.

Typed tables are stored as Parquet at ``<folder>/<name>.parquet``. Raw inputs are either already landed
as a Parquet table of numbered lines, or stored as the original CSV files in ``<folder>/<name>/``. If a
typed table is missing, its raw input is parsed instead, once per job.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tripclock.sources import layouts
from tripclock.sources.files import FileSystem
from tripclock.sources.headers import CsvFilesWithHeaders
from tripclock.sources.records import LandedLines
from tripclock.sources.scratch import once_per_job
from tripclock.sources.store import Store
from tripclock.sources.text import TextFiles, ingest_new_files, read_text_files

# The two trip data sources. Each model is named after the source it was trained on.
SOURCES = ("meter", "contest")

SCHEMAS = {
    "meter_trips": layouts.METER.table_schema,
    "contest_train": layouts.CONTEST_TRAIN.table_schema,
    "contest_test": layouts.CONTEST_TEST.table_schema,
    "meter_lines": layouts.LINES_SCHEMA,
    "contest_train_lines": layouts.LINES_SCHEMA,
    "contest_test_lines": layouts.LINES_SCHEMA,
    "meter_model_scores": layouts.SCORES_SCHEMA,
    "contest_model_scores": layouts.SCORES_SCHEMA,
}

# The layout of each raw input, and the raw input that each typed table falls back to.
LAYOUTS = {
    "meter_lines": layouts.METER,
    "contest_train_lines": layouts.CONTEST_TRAIN,
    "contest_test_lines": layouts.CONTEST_TEST,
}
_RAW_INPUT_BY_TABLE = dict(
    zip(("meter_trips", "contest_train", "contest_test"), LAYOUTS)
)

# Enables quoted fields in an input folder's CSV files. Landed lines never use quoting.
QUOTING_SETTING = "spark.tripclock.csv.quoting"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return FileSystem(spark, str(data_dir)).exists(table_path(data_dir, name))


def resolve_source_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of the table or folder that the input ``name`` is read from."""
    if _has_table(spark, data_dir, name):
        return table_path(data_dir, name)
    return (
        resolve_source_path(spark, data_dir, _RAW_INPUT_BY_TABLE[name])
        if name in _RAW_INPUT_BY_TABLE
        else f"{data_dir}/{name}"
    )


def load_text_files(
    spark: SparkSession, data_dir: str, name: str, landing: Store | None = None
) -> TextFiles:
    """Load the files in folder ``name``. With a ``landing`` store, each is ingested once and gets stable line ids."""
    folder = f"{data_dir}/{name}"
    if landing is None:
        return read_text_files(spark, folder)
    uri_hash = hashlib.sha256(
        FileSystem(spark, folder).uri(folder).encode()
    ).hexdigest()[:12]
    return ingest_new_files(landing, f"landed_{name}_{uri_hash}", folder)


def load_raw_files(
    spark: SparkSession, data_dir: str, name: str, landing: Store | None = None
) -> LandedLines | CsvFilesWithHeaders:
    """Load the raw input ``name``, mapping columns by position for landed lines and by header for CSV files."""
    if _has_table(spark, data_dir, name):
        return LandedLines(_read_table(spark, data_dir, name), LAYOUTS[name])
    quoting = spark.conf.get(QUOTING_SETTING, "false").lower() == "true"
    return CsvFilesWithHeaders.of(
        load_text_files(spark, data_dir, name, landing), LAYOUTS[name], quoting
    )


def records(
    spark: SparkSession, data_dir: str, name: str, landing: Store | None = None
) -> DataFrame:
    """Return the well-formed records of the raw input ``name``, using the line id as ``trip_id``.

    Fails if a CSV file is missing a required column.
    """
    return load_raw_files(spark, data_dir, name, landing).records()


def _read_trips(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if _has_table(spark, data_dir, name):
        return _read_table(spark, data_dir, name)
    return once_per_job(
        (str(data_dir), name),
        lambda: records(spark, data_dir, _RAW_INPUT_BY_TABLE[name]),
    )


def meter_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the taxi meter trips, which have pickup and dropoff times but no duration column."""
    return _read_trips(spark, data_dir, "meter_trips")


def contest_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prediction contest's labeled trips, which have a pickup time and a duration."""
    return _read_trips(spark, data_dir, "contest_train")


def contest_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prediction contest's unlabeled trips."""
    return _read_trips(spark, data_dir, "contest_test")


def meter_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed lines of the meter CSV files."""
    return _read_table(spark, data_dir, "meter_lines")


def read_model_scores(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read each model's stored predictions for the same holdout set, keyed by training source."""
    return {
        model: _read_table(spark, data_dir, f"{model}_model_scores")
        for model in SOURCES
    }
