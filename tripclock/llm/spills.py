"""Out-of-core counting of id pairs by spilling and merging sorted, compressed runs.

Each record holds the count of one (major id, minor id) pair in one document. Records are sorted
by major id, minor id and document. The major id's low bits are rotated to the top, so the sort
order is also a radix partitioning that puts all pairs with the same major id in one partition.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import zstandard

# A record's key packs two ids and the index of its document within the spill.
ID_BITS, ROW_BITS = 24, 16
# The merge buffers one block of this many pairs from each run.
BLOCK_PAIRS = 1 << 13

PAIR_COUNT_DTYPE = np.dtype([("pair", "<u8"), ("count", "<i8")])
# The delta-encoded document index (modulo 2^16), and the count with a low flag bit marking the start of a new pair.
_POSTING_DTYPE = np.dtype([("step", "<u2"), ("count", "<u4")])
_COMPRESSION_LEVEL = 1


class SpillRun(NamedTuple):
    """One partition (``part``) of a spill: ``pairs`` holds the pair counts and ``postings`` their per-document breakdown."""

    part: int
    pairs: bytes
    postings: bytes


def _starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each group of consecutive equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return np.flatnonzero(is_first)


class SpillBuffer:
    """Buffer that holds the records of up to 2^16 documents by partition until they are spilled."""

    def __init__(self, radix_bits: int) -> None:
        self.documents = self.records = 0
        self._radix_bits = radix_bits
        self._parts: list[list[tuple[np.ndarray, np.ndarray]]] = [
            [] for _ in range(1 << radix_bits)
        ]

    def add(
        self, major_ids: np.ndarray, minor_ids: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Buffer the pairs of a batch of documents. ``sizes`` gives the number of consecutive pairs per document."""
        radix = major_ids & (len(self._parts) - 1)
        keys = (
            radix << (ID_BITS - self._radix_bits) | major_ids >> self._radix_bits
        ).astype(np.uint64)
        doc_indices = np.repeat(
            np.arange(self.documents, self.documents + len(sizes)).astype(np.uint16),
            sizes,
        )
        for bits, field in ((ID_BITS, minor_ids), (ROW_BITS, doc_indices)):
            keys <<= bits
            keys |= field
        keys.sort()
        starts = _starts(keys)
        keys, counts = keys[starts], np.diff(starts, append=len(keys)).astype(np.uint32)
        bounds = np.searchsorted(
            keys,
            np.arange(1, len(self._parts), dtype=np.uint64) << (64 - self._radix_bits),
        )
        for partition, records in zip(
            self._parts, zip(np.split(keys, bounds), np.split(counts, bounds))
        ):
            partition.append(records)
        self.documents += len(sizes)
        self.records += len(keys)

    def runs(self) -> Iterator[SpillRun]:
        """Yield one sorted run per non-empty partition."""
        for partition_id, partition in enumerate(self._parts if self.records else ()):
            keys, counts = map(np.concatenate, zip(*partition))
            if len(keys):
                order = np.argsort(keys, kind="stable")
                yield _encode_run(partition_id, keys[order], counts[order])


def _encode_run(part: int, keys: np.ndarray, counts: np.ndarray) -> SpillRun:
    starts = _starts(keys >> ROW_BITS)
    pairs = np.empty(len(starts), PAIR_COUNT_DTYPE)
    postings = np.empty(len(keys), _POSTING_DTYPE)
    pairs["pair"], pairs["count"] = keys[starts] >> ROW_BITS, np.add.reduceat(
        counts, starts, dtype=np.int64
    )
    postings["step"], postings["count"] = (
        np.diff(keys.astype(np.uint16), prepend=np.uint16(0)),
        counts << 1,
    )
    postings["count"][starts] |= 1
    # Byte shuffle: grouping bytes of equal significance compresses far better than whole records.
    byte_planes = postings.view(np.uint8).reshape(len(keys), -1).T.tobytes()
    return SpillRun(
        part, compress([pairs]), zstandard.compress(byte_planes, _COMPRESSION_LEVEL)
    )


def compress(blocks: Iterable[np.ndarray]) -> bytes:
    """Compress sorted ``PAIR_COUNT_DTYPE`` blocks into a single zstd stream."""
    output = io.BytesIO()
    with zstandard.ZstdCompressor(_COMPRESSION_LEVEL).stream_writer(
        output, closefd=False
    ) as stream:
        for block in blocks:
            stream.write(block.tobytes())
    return output.getvalue()


def read_blocks(pairs: bytes) -> Iterator[np.ndarray]:
    """Decompress the output of :func:`compress`, yielding blocks of at most ``BLOCK_PAIRS`` pairs."""
    with zstandard.ZstdDecompressor().stream_reader(pairs) as stream:
        while block := stream.read(BLOCK_PAIRS * PAIR_COUNT_DTYPE.itemsize):
            yield np.frombuffer(block, PAIR_COUNT_DTYPE)


def merge_counts(runs: Sequence[bytes]) -> Iterator[np.ndarray]:
    """K-way merge the runs, yielding sorted blocks of distinct pairs with their summed counts.

    A min-heap orders the runs by the first pair of their next block. No later block can contain a pair
    smaller than the top of the heap, so the counts of all buffered pairs below it are final.
    """
    readers = [read_blocks(run) for run in runs]
    heap = []
    pending = []

    def push_next_block(run_index: int) -> None:
        if (block := next(readers[run_index], None)) is not None:
            heappush(heap, (int(block["pair"][0]), run_index, block))

    for run_index in range(len(runs)):
        push_next_block(run_index)
    while heap:
        _, run_index, block = heappop(heap)
        pending.append(block)
        push_next_block(run_index)
        if len(pending) > len(runs) or not heap:
            merged = np.concatenate(pending)
            merged = merged[np.argsort(merged["pair"], kind="stable")]
            starts = _starts(merged["pair"])
            totals = merged[starts]
            totals["count"] = np.add.reduceat(merged["count"], starts)
            num_complete = (
                np.count_nonzero(totals["pair"] < heap[0][0]) if heap else len(totals)
            )
            pending = [totals[num_complete:]]
            yield totals[:num_complete]


class PartitionTotals:
    """Merged pair counts for one partition. Each major id's pairs are contiguous, so one pass finds its maximum count."""

    def __init__(self, merged_counts: bytes) -> None:
        totals = np.concatenate(list(read_blocks(merged_counts)))
        self._pairs = totals["pair"].copy()
        self._counts = totals["count"].copy()
        starts = _starts(self._pairs >> ID_BITS)
        max_counts = np.maximum.reduceat(self._counts, starts)
        self._is_best = self._counts == np.repeat(
            max_counts, np.diff(starts, append=len(totals))
        )

    def contributions(
        self, pairs: bytes, postings: bytes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a run's document indices and two aggregates per document.

        The first counts occurrences of pairs that are the most frequent for their major id. The second
        sums each pair's merged count over all pair occurrences in the document.
        """
        pair_indices = np.concatenate(
            [
                np.searchsorted(self._pairs, block["pair"])
                for block in read_blocks(pairs)
            ]
        )
        byte_planes = np.frombuffer(zstandard.decompress(postings), np.uint8).reshape(
            _POSTING_DTYPE.itemsize, -1
        )
        records = np.ascontiguousarray(byte_planes.T).view(_POSTING_DTYPE).ravel()
        doc_indices = np.cumsum(records["step"], dtype=np.uint16).astype(np.intp)
        counts = records["count"] >> 1
        pair_indices = pair_indices[np.cumsum(records["count"] & 1, dtype=np.intp) - 1]
        top_pair_counts, frequency_sums = np.zeros((2, doc_indices.max() + 1), np.int64)
        np.add.at(
            top_pair_counts,
            doc_indices,
            np.multiply(counts, self._is_best[pair_indices], dtype=np.int64),
        )
        np.add.at(frequency_sums, doc_indices, counts * self._counts[pair_indices])
        docs_in_run = np.flatnonzero(frequency_sums)
        return docs_in_run, top_pair_counts[docs_in_run], frequency_sums[docs_in_run]
