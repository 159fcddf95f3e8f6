"""Register the library's functions for use in Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tripclock.functions.clock import duration_seconds_sql
from tripclock.functions.weekdays import weekday_number_sql

_DEFINITIONS = (
    f"weekday_number(name STRING) RETURNS INT RETURN {weekday_number_sql('name')}",
    "duration_seconds(started TIMESTAMP_NTZ, ended TIMESTAMP_NTZ) RETURNS BIGINT"
    f" RETURN {duration_seconds_sql('started', 'ended')}",
)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``weekday_number(name)`` and ``duration_seconds(start, end)`` as temporary functions.

    These are SQL UDFs, so Spark inlines and compiles them into the calling query.
    """
    for definition in _DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
