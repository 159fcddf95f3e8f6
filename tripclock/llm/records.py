"""Store token ids in files of length-delimited records, with an offset index for random access.

Each record holds one document. All numbers are little-endian::

    uint64 payload length | uint32 checksum of that length | payload | uint32 checksum of the payload
    payload: int64 doc_id | uint8 1 if the doc_id is null | uint8 bytes per id (2 or 4) | token ids

Checksums are masked CRC-32: rotated right by 15 bits, plus a constant. The framing and mask match
TFRecord, but the polynomial is zlib's, so TFRecord readers won't accept the files.

    <folder>/data/shard-000007-<attempt>.records   sorted by doc_id, within and across shards
    <folder>/index/                                Parquet: shard, file, offset and size of each record
    <folder>/shards/                               Parquet: size and global token offset of each file
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.llm.tasks import (
    SLICE_BYTES,
    Batches,
    create_attempt_file,
    map_batches,
    resolve_shared_path,
    slice_batches,
    select_doc_columns,
)
from tripclock.llm.tokens import ID_TYPE, broadcast_encoder, tokenizer_path
from tripclock.sources.files import FileSystem

INDEX_SCHEMA = (
    "doc_id long, shard int, file string, offset long, size long, n_tokens long"
)
SHARDS_SCHEMA = "shard int, file string, size long, start long"

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT = struct.Struct("<q?B")
_HEAD_BYTES = _LENGTH.size + _CHECKSUM.size
_OPEN_FILES = 128
_MASK_DELTA = 0xA282EAD8


class CorruptRecord(ValueError):
    """Raised when a record is truncated or fails a checksum."""


class Record(NamedTuple):
    doc_id: int | None
    ids: np.ndarray


def _checksum(content: bytes) -> bytes:
    crc = zlib.crc32(content)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def frame(record: Record) -> bytes:
    """Serialize a record, preserving the byte width of its token ids."""
    payload = (
        _DOCUMENT.pack(record.doc_id or 0, record.doc_id is None, record.ids.itemsize)
        + record.ids.tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join((length, _checksum(length), payload, _checksum(payload)))


def frame_size(record: Record) -> int:
    return _HEAD_BYTES + _DOCUMENT.size + record.ids.nbytes + _CHECKSUM.size


def read_frame(stream: pa.NativeFile) -> Record:
    """Read and verify the record at the current stream position."""
    header = stream.read(_HEAD_BYTES)
    if _checksum(header[: _LENGTH.size]) != header[_LENGTH.size :]:
        raise CorruptRecord("a record's length is cut short or fails its checksum")
    payload = stream.read(_LENGTH.unpack_from(header)[0])
    if _checksum(payload) != stream.read(_CHECKSUM.size):
        raise CorruptRecord("a record's payload is cut short or fails its checksum")
    doc_id, is_null, bytes_per_id = _DOCUMENT.unpack_from(payload)
    return Record(
        None if is_null else doc_id,
        np.frombuffer(payload, f"<u{bytes_per_id}", offset=_DOCUMENT.size),
    )


def write_token_records(
    docs: DataFrame, folder: str, tokenizer: str | None = None, eos_id: int = 2
) -> None:
    """Tokenize the documents, append ``eos_id`` to each, and write them to a new ``folder`` on shared storage.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file. Null or empty text encodes to just ``eos_id``.
    Every row produces one record, however long its text. Null ids sort first, and rows with the same id
    are ordered by a hash of their text. Empty input produces an empty index, and other columns are
    ignored. The output is committed only once ``shards`` is written. Tasks write the files through
    Arrow, so a folder that Arrow can't open raises an error before any work is done.
    """
    spark = docs.sparkSession
    folder = FileSystem(spark, folder).uri(folder)
    resolve_shared_path(folder)
    get_encoder = broadcast_encoder(
        spark, tokenizer or tokenizer_path("word_bpe_49k.json")
    )

    def write_partition(batches: Batches) -> Batches:
        shard = TaskContext.get().partitionId()
        file_name = None
        offset = 0
        with ExitStack() as stack:
            for batch in slice_batches(batches):
                if file_name is None:
                    file_name, stream = create_attempt_file(
                        f"{folder}/data", f"shard-{shard:06d}", ".records"
                    )
                    stack.enter_context(stream)
                token_ids, token_offsets = get_encoder().encode(batch["text"], eos_id)
                if max(get_encoder().vocabulary_size - 1, eos_id) < 1 << 16:
                    token_ids = token_ids.astype("<u2")
                frames = list(
                    map(
                        frame,
                        map(
                            Record,
                            batch["doc_id"].to_pylist(),
                            np.split(token_ids, token_offsets[1:-1]),
                        ),
                    )
                )
                stream.write(b"".join(frames))
                frame_sizes = np.array(list(map(len, frames)))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(batch), shard, np.int32),
                        "file": pa.repeat(file_name, len(batch)),
                        "offset": offset + np.cumsum(frame_sizes) - frame_sizes,
                        "size": frame_sizes,
                        "n_tokens": np.diff(token_offsets),
                    }
                )
                offset += frame_sizes.sum()

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        select_doc_columns(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_batches(sorted_docs, write_partition, INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("size", "n_tokens"))
    shard_totals = record_index(spark, folder).groupBy("shard", "file").agg(*sum_exprs)
    # The unpartitioned window only processes one row per file.
    start_sql = "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS start"
    shard_totals.selectExpr("shard", "file", "size", start_sql).write.parquet(
        f"{folder}/shards"
    )


def record_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of record locations, with schema ``INDEX_SCHEMA``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _batch_records(records: Iterator[tuple[Record, int]], value_column: str) -> Batches:
    """Group ``(record, value)`` pairs into size-bounded Arrow batches, storing each value in ``value_column``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), value_column: pa.int64(), "ids": pa.binary()}
    )
    rows, batch_bytes = [], 0
    for record, value in records:
        rows.append((record.doc_id, value, record.ids.astype(ID_TYPE).tobytes()))
        batch_bytes += len(rows[-1][2]) + 64
        if batch_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read and verify every record, returning ``doc_id``, ``start`` (global token offset) and ``ids`` as 32-bit integers.

    A corrupt file raises :class:`CorruptRecord`.
    """
    fs, data_dir = resolve_shared_path(FileSystem(spark, folder).uri(f"{folder}/data"))

    def scan_shards(batches: Batches) -> Iterator[tuple[Record, int]]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            token_offset, bytes_read = shard["start"], 0
            with fs.open_input_stream(
                f"{data_dir}/{shard['file']}", compression=None, buffer_size=1 << 20
            ) as stream:
                while bytes_read < shard["size"]:
                    record = read_frame(stream)
                    yield record, token_offset
                    token_offset += len(record.ids)
                    bytes_read += frame_size(record)

    shards = spark.read.schema(SHARDS_SCHEMA).parquet(f"{folder}/shards")
    repartitioned_shards = shards.repartition(max(shards.count(), 1))
    schema = "doc_id long, start long, ids binary"
    return map_batches(
        repartitioned_shards,
        lambda batches: _batch_records(scan_shards(batches), "start"),
        schema,
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read every record in a random order determined by ``seed``, returning ``doc_id``, ``draw`` and ``ids``.

    Only the index is sorted, by the random key ``draw``. Each task then fetches its records by offset.
    """
    fs, data_dir = resolve_shared_path(FileSystem(spark, folder).uri(f"{folder}/data"))

    def fetch_records(batches: Batches) -> Iterator[tuple[Record, int]]:
        # A file evicted from the cache is closed when its last reference is released.
        open_file = lru_cache(_OPEN_FILES)(
            lambda file_name: fs.open_input_file(f"{data_dir}/{file_name}")
        )
        for entry in (row for batch in batches for row in batch.to_pylist()):
            content = open_file(entry["file"]).read_at(entry["size"], entry["offset"])
            yield read_frame(pa.BufferReader(content)), entry["draw"]

    sort_key = F.xxhash64("doc_id", "n_tokens", F.lit(seed)).alias("draw")
    entries = (
        record_index(spark, folder)
        .select("file", "offset", "size", sort_key)
        .orderBy("draw", "file", "offset")
    )
    return map_batches(
        entries,
        lambda batches: _batch_records(fetch_records(batches), "draw"),
        "doc_id long, draw long, ids binary",
    )
