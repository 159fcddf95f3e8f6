"""CSV exports with a header row, for sharing samples and predictions with users and other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripclock.functions.clock import ISO_PATTERN
from tripclock.sources.layouts import DURATION, PREDICTION, SCORES_SCHEMA, TRIP_ID

_CSV_OPTIONS = {"header": "true", "timestampNTZFormat": ISO_PATTERN}


def write_export(df: DataFrame, folder: str, single_file: bool = True) -> None:
    """Write ``df`` to a new folder as CSV with a header and second-precision timestamps.

    Fails if the folder exists. Single-file output is meant for samples and holdouts. For data as
    large as an input, pass ``single_file=False`` to write one file per task.
    """
    # Unlike coalesce(1), repartition(1) preserves the parallelism of upstream stages.
    df = df.repartition(1) if single_file else df
    df.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(folder)


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export with an explicit schema, failing on any header or value that doesn't match."""
    options = {**_CSV_OPTIONS, "enforceSchema": "false", "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options).csv(folder)


def get_predictions_name(source: str) -> str:
    """Return the store entry name for the holdout predictions of the model trained on ``source``."""
    return f"{source}_predictions"


def write_predictions(
    predictions: DataFrame, folder: str, single_file: bool = True
) -> None:
    """Export the id, actual duration and prediction of each scored trip."""
    write_export(predictions.select(TRIP_ID, DURATION, PREDICTION), folder, single_file)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read predictions exported by :func:`write_predictions`."""
    return read_export(spark, folder, SCORES_SCHEMA)
