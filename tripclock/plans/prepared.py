"""Loaders for the prepared trip datasets that most jobs use as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripclock.operators import cleaning
from tripclock.sources import inputs


def load_uncapped_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the meter trips that have coordinates and a duration, without applying the duration cap."""
    return cleaning.prepare_uncapped_trips(inputs.meter_trips(spark, data_dir))


def load_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the meter trips that have coordinates and a duration below the cap."""
    return cleaning.clean_trips(inputs.meter_trips(spark, data_dir))


def contest_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labeled contest trips below the duration cap."""
    return cleaning.prepare_labeled_trips(inputs.contest_train(spark, data_dir))
