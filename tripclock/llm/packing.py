"""Pack documents into fixed-size training sequences using bounded-space online best-fit bin packing.

Each task tokenizes and packs its own partition, so there is no shuffle. Sequences never span tasks,
which costs about one partially filled sequence per task.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.llm.arrays import binary_array, expand_ranges
from tripclock.llm.tasks import (
    SMALL_INPUT_BYTES,
    Batches,
    estimated_bytes,
    map_batches,
    slice_batches,
    select_doc_columns,
)
from tripclock.llm.tokens import ID_TYPE, broadcast_encoder, tokenizer_path

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"

# A sequence id is the partition id shifted left by this many bits, plus the bin id.
_TASK_SHIFT = 36
_MAX_TASKS = 1 << 24


class BestFitPacker:
    """An online packer that puts each item in the fullest open bin it fits, with at most ``open_bins`` open.

    Bit ``n`` of a bitset is set when an open bin has exactly ``n`` units of free space, so finding the
    best fit or the fullest bin is a lowest-set-bit lookup. At the limit, opening a new bin closes the
    fullest one.
    """

    def __init__(self, capacity: int, open_bins: int) -> None:
        self._capacity = capacity
        self._max_open = open_bins
        self._bitset = 0
        self._by_free_space: dict[int, list[int]] = {}
        self._numbers = itertools.count()
        self.open = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item and return its bin id and its offset within that bin."""
        if self._bitset >> size:
            bin_id, free_space = self._take_fullest(size)
        else:
            bin_id = next(self._numbers)
            free_space = self._capacity
        if free_space > size:
            if self.open == self._max_open:
                self._take_fullest(0)
            self._by_free_space.setdefault(free_space - size, []).append(bin_id)
            self._bitset |= 1 << (free_space - size)
            self.open += 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, min_free_space: int) -> tuple[int, int]:
        candidate_bits = self._bitset >> min_free_space
        free_space = (
            min_free_space + (candidate_bits & -candidate_bits).bit_length() - 1
        )
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self.open -= 1
        return bins.pop(), free_space


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split each document into pieces of ``capacity`` tokens, with any remainder as the first piece."""
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    piece_offsets = np.append(offsets[doc_indices] + starts, offsets[-1])
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": starts,
    }
    return pa.record_batch(
        columns
        | {
            "length": ends - starts,
            "ids": binary_array(token_ids, piece_offsets * ID_TYPE.itemsize),
        }
    )


def _pack_pieces(
    batches: list[pa.RecordBatch], packer: BestFitPacker, base_sequence_id: int
) -> Batches:
    """Assign pieces to sequences, longest first, so that the short ones fill the gaps."""
    lengths = np.concatenate([batch["length"].to_numpy() for batch in batches])
    order = np.argsort(-lengths, kind="stable")
    placements = np.empty((len(lengths), 2), np.int64)
    placements[order] = [packer.place(length) for length in lengths[order].tolist()]
    for batch, batch_placements in zip(
        batches, np.split(placements, np.cumsum([len(batch) for batch in batches]))
    ):
        yield batch.append_column(
            "sequence_id", pa.array(batch_placements[:, 0] + base_sequence_id)
        ).append_column("offset", pa.array(batch_placements[:, 1]))


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    end_id: int = 2,
    capacity: int = 1024,
    open_bins: int = 4096,
    lookahead_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenize the documents and pack their pieces into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than
    ``capacity`` are split, with the remainder in the first piece. Each task keeps up to ``open_bins``
    sequences open and buffers about ``lookahead_tokens`` tokens. ``tokenizer`` is the path to a
    ``tokenizers`` JSON file.

    Returns one row per piece, with its ``ids`` as little-endian 32-bit integers, its ``start`` in
    the document and its ``offset`` in the sequence. A null or empty text encodes to ``end_id`` alone.
    Every row is packed, including duplicates and rows with a null id. Pieces of equal length are
    placed in ``doc_id`` order, so a retried task produces the same sequences. Empty input returns no
    rows, and other columns are ignored.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    encoder = broadcast_encoder(
        docs.sparkSession, tokenizer or tokenizer_path("byte_bpe_50k.json")
    )

    def pack_partition(batches: Batches) -> Batches:
        base_sequence_id = TaskContext.get().partitionId() << _TASK_SHIFT
        packer = BestFitPacker(capacity, open_bins)
        buffer = []
        buffered_tokens = 0
        for batch in slice_batches(batches):
            token_ids, offsets = encoder().encode(batch["text"], end_id)
            buffer.append(
                _split_into_pieces(batch["doc_id"], token_ids, offsets, capacity)
            )
            buffered_tokens += len(token_ids)
            if buffered_tokens >= lookahead_tokens:
                yield from _pack_pieces(buffer, packer, base_sequence_id)
                buffer, buffered_tokens = [], 0
        if buffer:
            yield from _pack_pieces(buffer, packer, base_sequence_id)

    # Coalesce small partitions, since a task with few pieces packs them less efficiently.
    partition_count = min(
        1 + estimated_bytes(docs) // (SMALL_INPUT_BYTES // 4), _MAX_TASKS
    )
    sorted_docs = (
        select_doc_columns(docs)
        .coalesce(partition_count)
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    return map_batches(sorted_docs, pack_partition, PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output into one row per sequence, with token ids, doc ids and piece lengths."""
    sorted_pieces = F.expr(
        "array_sort(collect_list(struct(offset, doc_id, length, ids))) AS parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )
