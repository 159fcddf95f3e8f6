"""Benchmark decontamination: find benchmark passages in documents to keep test data out of training.

Tasks build Wu-Manber tables from blocks of the benchmark, and the executors memory-map them.
Documents are searched map-side, and each is tokenized once for all tables.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.llm.arrays import expand_ranges, lengths_to_offsets
from tripclock.llm.mapped import broadcast_tables, open_tables
from tripclock.llm.tasks import (
    Batches,
    map_batches,
    slice_batches,
    repartition_small_input,
    select_doc_columns,
)
from tripclock.llm.words import NOT_ALPHANUMERIC, Words, split_words
from tripclock.llm.wu_manber import WuManberTables, WuManber

# The tables take about fifteen times the benchmark's size on each executor's disk.
MAX_BENCHMARK_BYTES = 1 << 30

_HITS_SCHEMA = "doc_id long, n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>"
# Estimated bytes per word: an item smaller than this times the window size is assumed to be shorter than a window.
_SHORT_WORD_BYTES = 10


def _hash_words(encoded: pa.DictionaryArray) -> np.ndarray:
    """Hash each word. Unlike dictionary indices, the hashes are consistent across tables."""
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh32_intdigest, vocab), np.uint32, len(vocab))[
        encoded.indices.to_numpy()
    ]


def _window_arrays(
    items: pa.RecordBatch, length: int
) -> dict[str, pa.Array | np.ndarray]:
    """Build the arrays backing a :class:`WindowIndex` for items whose windows all have ``length`` words."""
    words = split_words(items["text"], NOT_ALPHANUMERIC)
    encoded = words.values.dictionary_encode()
    counts = words.counts - length + 1
    positions = expand_ranges(words.offsets[:-1], counts)[:, None] + np.arange(length)
    _, first_idx, window_ids = np.unique(
        encoded.indices.to_numpy()[positions],
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    window_item_keys = np.unique(
        window_ids.ravel() * len(items) + np.repeat(np.arange(len(items)), counts)
    )
    patterns = _hash_words(encoded)[positions[first_idx]]
    return {
        **{
            "words": words.values,
            "starts": positions[first_idx, 0],
            "patterns": patterns.ravel(),
        },
        **{"item_ids": items["item_id"], "owners": window_item_keys % len(items)},
        "first_owners": lengths_to_offsets(np.bincount(window_item_keys // len(items))),
        **WuManber(patterns).tables._asdict(),
    }


def window_tables(items: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Build one row of index arrays for each distinct window length in ``items``."""
    lengths = np.minimum(split_words(items["text"], NOT_ALPHANUMERIC).counts, window)
    rows = [
        _window_arrays(items.filter(lengths == length), length)
        for length in sorted(set(lengths.tolist()) - {0})
    ]
    columns = {
        name: [pa.array(row[name]) for row in rows]
        for name in (rows[0] if rows else ())
    }
    lists = (
        pa.ListArray.from_arrays(
            lengths_to_offsets([*map(len, arrays)]), pa.concat_arrays(arrays)
        )
        for arrays in columns.values()
    )
    return pa.record_batch(dict(zip(columns, lists)))


class WindowIndex:
    """Index of the distinct windows of one length, read zero-copy from a row of :func:`window_tables`."""

    def __init__(self, tables: pa.RecordBatch, row: int) -> None:
        arrays = {name: tables[name][row].values for name in tables.column_names}
        self._words = arrays.pop("words")
        self._item_ids = arrays.pop("item_ids")
        arrays = {name: array.to_numpy() for name, array in arrays.items()}
        self._starts = arrays["starts"]
        self._owners = arrays["owners"]
        self._first_owners = arrays["first_owners"]
        patterns = arrays["patterns"].reshape(len(self._starts), -1)
        self._search = WuManber(
            patterns, WuManberTables(*map(arrays.get, WuManberTables._fields))
        )
        self.length = patterns.shape[1]

    def find(
        self, words: Words, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, start position and window id of each match, excluding hash collisions."""
        starts, window_ids = self._search.find(word_hashes)
        doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
        is_match = starts + self.length <= words.offsets[doc_idx + 1]
        for offset in range(self.length if len(starts) else 0):
            is_equal = pc.equal(
                words.values.take(starts + offset),
                self._words.take(self._starts[window_ids] + offset),
            )
            is_match &= is_equal.to_numpy(zero_copy_only=False)
        return doc_idx[is_match], starts[is_match], window_ids[is_match]

    def items(
        self, doc_idx: np.ndarray, window_ids: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the distinct (document index, item id) pairs for the matched windows."""
        doc_idx, window_ids = np.divmod(
            np.unique(doc_idx * len(self._starts) + window_ids), len(self._starts)
        )
        counts = self._first_owners[window_ids + 1] - self._first_owners[window_ids]
        item_idx = self._owners[expand_ranges(self._first_owners[window_ids], counts)]
        n_items = len(self._item_ids)
        doc_idx, item_idx = np.divmod(
            np.unique(np.repeat(doc_idx, counts) * n_items + item_idx), n_items
        )
        return doc_idx, self._item_ids.take(item_idx)


def find_window_hits(
    batch: pa.RecordBatch, indexes: Sequence[WindowIndex]
) -> pa.RecordBatch:
    """Return each document's word count, the word spans covered by any window, and the matching item ids."""
    words = split_words(batch["text"], NOT_ALPHANUMERIC)
    word_hashes = _hash_words(words.values.dictionary_encode())
    # Pad each document with one unused position so that spans of adjacent documents don't merge.
    bounds = words.offsets + np.arange(len(words.offsets))
    is_hit = np.zeros(bounds[-1], bool)
    matches = [(np.empty(0, np.int64), pa.array([], pa.string()))]
    for index in indexes:
        doc_idx, starts, window_ids = index.find(words, word_hashes)
        for offset in range(index.length):
            is_hit[starts + doc_idx + offset] = True
        matches.append(index.items(doc_idx, window_ids))
    doc_idx, ids = np.concatenate(
        [doc_idx for doc_idx, _ in matches]
    ), pa.concat_arrays([ids for _, ids in matches])
    id_offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(batch)))
    item_ids = pa.ListArray.from_arrays(id_offsets, ids.take(np.argsort(doc_idx)))
    edges = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2)
    span_offsets = np.searchsorted(edges[:, 0], bounds)
    edges = edges - np.repeat(bounds[:-1], np.diff(span_offsets))[:, None]
    spans = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays(edges.T.copy(), ["start", "end"])
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "spans": spans,
            "item_ids": item_ids,
        }
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> DataFrame:
    """Deduplicate the items and repartition them into blocks of about ``block_bytes``.

    Short items get separate blocks because they vary in length, and each length needs its own search pass.
    """
    items = benchmark.where("text IS NOT NULL").distinct()
    sizes = (
        f"nvl(sum(octet_length(text) + 16) FILTER (WHERE is_short = {is_short}), 0)"
        for is_short in (True, False)
    )
    sizes = items.selectExpr(*sizes).first()
    if sum(sizes) > MAX_BENCHMARK_BYTES:
        raise ValueError(
            f"the benchmark has {sum(sizes)} bytes; at most {MAX_BENCHMARK_BYTES} are searched at once"
        )
    n_short_blocks, n_long_blocks = (-(-size // block_bytes) for size in sizes)
    item_hash = "xxhash64(item_id, text)"
    block_id = f"int(IF(is_short, pmod({item_hash}, {max(n_short_blocks, 1)}), {n_short_blocks} + pmod({item_hash}, {max(n_long_blocks, 1)})))"
    return items.repartitionById(
        max(n_short_blocks + n_long_blocks, 1), F.expr(block_id)
    )


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 1 << 22
) -> DataFrame:
    """Search each document for the ``window``-word n-grams of the benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than ``window`` forms a single window; an item with no words or a null text has none.

    Returns one row per input row: ``doc_id``, ``n_words``, the matched ``spans`` of word positions
    (zero-based, end-exclusive), their total length ``n_hit``, and the matching ``item_ids``, sorted as strings.
    A null text has no words, and long texts are not truncated. Duplicate rows and rows with null ids are
    preserved. Items that share an id count as one, and an item with a null id matches words but isn't
    listed. An empty benchmark matches nothing, empty ``docs`` produce no rows, and other columns are ignored.
    """
    items = benchmark.selectExpr(
        "CAST(item_id AS STRING) AS item_id", "CAST(text AS STRING) AS text"
    )
    items = items.withColumn(
        "is_short", F.octet_length("text") < _SHORT_WORD_BYTES * window
    )
    files = broadcast_tables(
        _blocks(items, block_bytes), lambda block: window_tables(block, window)
    )

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        indexes = [
            WindowIndex(table, row)
            for table in open_tables(files)
            for row in range(len(table))
        ]
        return (find_window_hits(batch, indexes) for batch in slice_batches(batches))

    return map_batches(
        repartition_small_input(select_doc_columns(docs)),
        search_partition,
        _HITS_SCHEMA,
    ).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_hit",
        "spans",
        "array_sort(array_distinct(array_compact(item_ids))) AS item_ids",
    )
