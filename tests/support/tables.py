"""Helpers for building small DataFrames from inline test data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.support.datasets import Rows, arrow_table
from tripclock.sources.inputs import SCHEMAS


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct_type, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def column(spark: SparkSession, schema: str, values: Iterable) -> DataFrame:
    return table(spark, schema, [(value,) for value in values])


def input_table(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def lines(
    spark: SparkSession,
    raw_lines: Sequence[str],
    file_name: str = "a.csv",
    first_id: int = 1,
) -> DataFrame:
    rows = [
        (line_id, file_name, text)
        for line_id, text in enumerate(raw_lines, start=first_id)
    ]
    return table(spark, SCHEMAS["meter_lines"], rows)


def write_stream_input(source_dir: Path, table_name: str, rows: Rows) -> None:
    """Write input table rows to a new Parquet file in a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), source_dir / f"{uuid4().hex}.parquet")
