"""Lookup tables that are built in tasks and memory-mapped from each executor's local disk.

Spark writes the files, so any shared storage it supports works and only committed task attempts
produce output. The files are left in place because executors added later must fetch them too.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tripclock.llm.tasks import Batches, map_batches
from tripclock.sources.files import FileSystem, generate_work_path


def broadcast_tables(
    df: DataFrame, build_table: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> list[str]:
    """Build one table per non-empty partition of ``df``, ship them to the executors, and return their file names."""

    def serialize_partition(batches: Batches) -> Batches:
        if non_empty_batches := [batch for batch in batches if len(batch)]:
            table = build_table(pa.concat_batches(non_empty_batches))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as writer:
                writer.write_batch(table)
            yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})

    spark = df.sparkSession
    output_dir = generate_work_path(df.sparkSession)
    # The text writer preserves raw bytes. The Arrow stream reader stops before the trailing newline.
    map_batches(df, serialize_partition, "content binary").selectExpr(
        "string(content)"
    ).write.text(output_dir, compression="none")
    fs = FileSystem(spark, output_dir)
    file_names = [name for name in fs.names(output_dir) if name.startswith("part-")]
    for name in file_names:
        spark.sparkContext.addFile(fs.uri(f"{output_dir}/{name}"))
    return file_names


def open_tables(file_names: list[str]) -> list[pa.RecordBatch]:
    """Memory-map the tables from :func:`broadcast_tables` inside a task. An executor's workers share the memory."""
    files = (pa.memory_map(SparkFiles.get(name)) for name in file_names)
    return [pa.ipc.open_stream(file).read_next_batch() for file in files if file.size()]
