"""Helpers for running NumPy code in Spark tasks, on batch slices small enough to fit in executor memory."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tripclock.llm.arrays import buffers
from tripclock.sources.files import FileSystem, generate_work_path

# Maximum amount of text a task processes at once. A larger document gets a slice of its own.
SLICE_BYTES = 1 << 21
SLICE_ROWS = 4096
# An input below this size may be a single Parquet row group, which only one task would read.
SMALL_INPUT_BYTES = 1 << 24

Batches = Iterator[pa.RecordBatch]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip this package to shared storage and make it importable on the executors."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{generate_work_path(spark)}.zip"
    filesystem = FileSystem(spark, path)
    filesystem.write_bytes(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.uri(path))
    _shipped_contexts.add(spark.sparkContext)


def select_doc_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to their standard types."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text"
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for ``df``, which is derived from the input file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition a small input across all cores. Large inputs are returned unchanged."""
    if estimated_bytes(docs) > SMALL_INPUT_BYTES:
        return docs
    return docs.repartition(docs.sparkSession.sparkContext.defaultParallelism, "doc_id")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` produced by :func:`slice_batches`."""
    return map_batches(df, lambda batches: map(func, slice_batches(batches)), schema)


def slice_batches(
    batches: Batches, column: str = "text", max_rows: int = SLICE_ROWS
) -> Batches:
    """Split batches at row boundaries into slices holding about ``SLICE_BYTES`` of ``column``."""
    for batch in batches:
        offsets = buffers(batch[column])[1]
        start = 0
        while start < len(batch):
            end_by_size = (
                np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right") - 1
            )
            end = min(max(end_by_size, start + 1), start + max_rows)
            yield batch.slice(start, end - start)
            start = end


def resolve_shared_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a shared storage URI to an Arrow file system and path, for use inside a task."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def create_attempt_file(
    directory: str, stem: str, suffix: str
) -> tuple[str, pa.NativeFile]:
    """Create a file unique to this task attempt and return its name and output stream.

    The task reports the file name in its output. Spark keeps the output of only one attempt, so files
    from failed or speculative attempts are never referenced.
    """
    name = f"{stem}-{uuid.uuid4().hex}{suffix}"
    filesystem, path = resolve_shared_path(directory)
    filesystem.create_dir(path)
    return name, filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )
