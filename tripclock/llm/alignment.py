"""Align two tokenizers on the same texts, as needed for cross-tokenizer distillation.

Tokens from tokenizers A and B are aligned by byte offset. A *group* ends at each shared token boundary.
A *link* is a pair of tokens with overlapping byte ranges. Corpus-wide link counts per id pair show
which A id best matches each B id, and how closely each document follows that mapping.

Links are counted with an external sort-merge, so no task holds all pairs or all records for an id:

1. Each task converts its texts to (pair, document) records and spills them as sorted zstd runs,
   one per radix partition of the B ids.
2. The runs' counts are merged, a few runs per task, until each partition has a single run.
3. That run is in B-major order, which gives the maximum count per B id. It is cogrouped with the
   partition's spilled runs, whose records map the totals back to their documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripclock.llm import spills
from tripclock.llm.arrays import binary_array, buffers, lengths_to_offsets
from tripclock.llm.tasks import (
    SLICE_ROWS,
    Batches,
    map_batches,
    slice_batches,
    repartition_small_input,
    select_doc_columns,
)
from tripclock.llm.token_bytes import TokenBytesEncoder, broadcast_token_bytes_encoder
from tripclock.llm.tokens import tokenizer_path
from tripclock.sources.scratch import materialize, materialize_with_metrics, scoped

TOKENIZER_A = "byte_bpe_50k.json"
TOKENIZER_B = "piece_bpe_32k.model"

# A task spills once it has buffered this many records (12 bytes each).
SPILL_RECORDS = 1 << 21
# Average runs per task when merging counts and when joining the totals back, respectively.
MERGED_RUNS, SERVED_RUNS = 16, 32

_SEPARATORS = ",|;"
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
# Task output mixes document rows and run rows. The high bits of `row` identify the spill.
_SPILL_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("row", "doc_id", *_COUNTS), pa.int64()),
        **{
            "groups": pa.string(),
            "part": pa.int64(),
            "pairs": pa.binary(),
            "postings": pa.binary(),
        },
    }
)


class Tokens(NamedTuple):
    """Flattened token ``ids`` and byte ``lengths`` for a batch of texts; text ``i`` has ``counts[i]`` tokens."""

    ids: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, encoder: TokenBytesEncoder
    ) -> tuple[Tokens, np.ndarray]:
        """Tokenize ``texts`` and return the tokens with a mask of the texts that round-trip exactly."""
        ids, offsets = encoder.plain_ids(texts)
        data, byte_offsets = buffers(encoder.token_bytes.take(ids))
        is_lossless = pc.equal(
            binary_array(data, byte_offsets[offsets]), binary_array(*buffers(texts))
        )
        return cls(
            ids, np.diff(byte_offsets).astype(np.int32), np.diff(offsets)
        ), is_lossless.to_numpy(zero_copy_only=False)

    def only(self, text_mask: np.ndarray) -> Tokens:
        """Keep the tokens of texts selected by ``text_mask``; other texts remain with zero tokens."""
        if text_mask.all():
            return self
        token_mask = np.repeat(text_mask, self.counts)
        return Tokens(
            self.ids[token_mask], self.lengths[token_mask], self.counts * text_mask
        )


@cache
def _spellings(size: int) -> np.ndarray:
    """Build a lookup table of each id below ``size`` followed by each separator, padded with null bytes."""
    return np.array(
        [
            f"{token_id}{separator}"
            for token_id in range(size)
            for separator in _SEPARATORS
        ],
        "S8",
    ).view("u8")


class Alignment:
    """Byte-level alignment of the tokenizations ``a`` and ``b`` of a batch of texts."""

    def __init__(
        self, texts: pa.Array, first: TokenBytesEncoder, second: TokenBytesEncoder
    ) -> None:
        (a, a_is_lossless), (b, b_is_lossless) = Tokens.of(texts, first), Tokens.of(
            texts, second
        )
        self.a, self.b = (
            tokens.only(a_is_lossless & b_is_lossless) for tokens in (a, b)
        )
        self._spellings = _spellings(
            max(len(first.token_bytes), len(second.token_bytes))
        )
        # At each byte offset, bit 0 marks the end of an A token and bit 1 of a B token. Either ends a link.
        a_ends, b_ends = (np.cumsum(tokens.lengths) for tokens in (self.a, self.b))
        flags = np.zeros(a_ends[-1:].sum() + 1, np.uint8)
        flags[a_ends] = 1
        flags[b_ends] |= 2
        self._a_closes = flags[a_ends] == 3
        self._b_closes = flags[b_ends] == 3
        self._link_ends = flags[flags > 0]
        self._a_stops, self._b_stops = np.flatnonzero(self._a_closes), np.flatnonzero(
            self._b_closes
        )
        self.n_groups = np.diff(
            np.searchsorted(self._a_stops, lengths_to_offsets(self.a.counts))
        )
        self.n_links = self.a.counts + self.b.counts - self.n_groups

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the A id and B id of each link, in text order."""
        a_ends = self._link_ends & 1
        b_ends = self._link_ends >> 1
        a_indices, b_indices = (
            np.cumsum(ends, dtype=np.int32) - ends for ends in (a_ends, b_ends)
        )
        return self.a.ids.take(a_indices), self.b.ids.take(b_indices)

    def groups(self) -> Iterator[bytes]:
        """Yield each text's groups, serialized as ``a1,a2|b1;a3|b2,b3``."""
        sizes = np.diff(
            np.stack([self._a_stops, self._b_stops], axis=1), axis=0, prepend=-1
        )
        is_b = np.repeat(np.tile([False, True], len(sizes)), sizes.ravel())
        serialized = np.empty(len(is_b), np.uint64)
        serialized[np.flatnonzero(~is_b)] = self._spellings.take(
            3 * self.a.ids + self._a_closes
        )
        serialized[np.flatnonzero(is_b)] = self._spellings.take(
            3 * self.b.ids + self._b_closes * np.uint8(2)
        )
        for text_groups in np.split(
            serialized, lengths_to_offsets(self.a.counts + self.b.counts)[1:-1]
        ):
            yield text_groups.tobytes().translate(None, b"\0")[:-1]


def _make_spill_batch(columns: dict) -> pa.RecordBatch:
    size = len(columns["row"])
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(size, field.type))
            for field in _SPILL_SCHEMA
        ],
        schema=_SPILL_SCHEMA,
    )


def _align_and_spill(
    batches: Batches,
    encoders: list[TokenBytesEncoder],
    describe: Callable[[bytes], str],
    radix_bits: int,
    spill_threshold: int,
) -> Batches:
    """Align the texts, yielding one row per document and one per spilled run."""
    base_row_id, buffer = TaskContext.get().partitionId() << 36, spills.SpillBuffer(
        radix_bits
    )

    def emit_runs() -> Batches:
        for run in buffer.runs():
            yield _make_spill_batch(
                {
                    "row": [base_row_id],
                    **{name: [value] for name, value in run._asdict().items()},
                }
            )

    for batch in slice_batches(batches):
        aligned = Alignment(batch["text"], *encoders)
        counts = dict(
            zip(
                _COUNTS,
                (aligned.a.counts, aligned.b.counts, aligned.n_groups, aligned.n_links),
            )
        )
        row_ids = base_row_id + buffer.documents + np.arange(len(batch))
        yield _make_spill_batch(
            {
                "row": row_ids,
                "doc_id": batch["doc_id"],
                **counts,
                "groups": [*map(describe, aligned.groups())],
            }
        )
        buffer.add(*reversed(aligned.links()), aligned.n_links)
        del aligned
        if (
            buffer.records >= spill_threshold
            or buffer.documents + SLICE_ROWS > 1 << spills.ROW_BITS
        ):
            yield from emit_runs()
            base_row_id, buffer = base_row_id + (
                1 << spills.ROW_BITS
            ), spills.SpillBuffer(radix_bits)
    yield from emit_runs()


def _merge_runs(runs: pa.Table) -> pa.Table:
    merged = spills.compress(
        spills.merge_counts([run.as_buffer() for run in runs["pairs"]])
    )
    return pa.table(
        {"part": runs["part"][:1], "row": runs["bundle"][:1], "pairs": [merged]}
    )


def _compute_run_contributions(totals: pa.Table, runs: pa.Table) -> pa.Table:
    """Compute partial per-document ``n_best`` and ``count_sum`` from a bundle of one partition's runs."""
    partition_totals = spills.PartitionTotals(totals["pairs"][0].as_buffer())
    partials = [np.empty((3, 0), np.int64)]
    for base_row_id, pairs, postings in zip(
        runs["row"].to_pylist(), runs["pairs"], runs["postings"]
    ):
        row_offsets, n_best, count_sums = partition_totals.contributions(
            pairs.as_buffer(), postings.as_buffer()
        )
        partials.append(np.stack([base_row_id + row_offsets, n_best, count_sums]))
    return pa.table(list(np.hstack(partials)), ["row", "n_best", "count_sum"])


def _assign_bundles(runs: DataFrame, num_bundles: int) -> DataFrame:
    return runs.withColumn("bundle", F.expr(f"pmod(xxhash64(row), {num_bundles})"))


def _aggregate_contributions(runs: DataFrame, runs_per_partition: int) -> DataFrame:
    """Compute ``n_best`` and ``count_sum`` for each ``row`` that has links."""
    totals = runs.select("part", "row", "pairs")
    remaining_runs = runs_per_partition + 1
    while remaining_runs > 1:
        remaining_runs = -(-remaining_runs // MERGED_RUNS)
        merged = (
            _assign_bundles(totals, remaining_runs)
            .groupBy("part", "bundle")
            .applyInArrow(_merge_runs, totals.schema)
        )
        totals = materialize(merged)
    num_bundles = 1 + runs_per_partition // SERVED_RUNS
    replicated_totals = totals.selectExpr(
        "part", "pairs", f"explode(sequence(0L, {num_bundles - 1})) AS bundle"
    )
    return (
        replicated_totals.groupBy("part", "bundle")
        .cogroup(_assign_bundles(runs, num_bundles).groupBy("part", "bundle"))
        .applyInArrow(
            _compute_run_contributions, "row long, n_best long, count_sum long"
        )
        .groupBy("row")
        .agg(F.expr("sum(n_best) AS n_best"), F.expr("sum(count_sum) AS count_sum"))
    )


@scoped
def align_tokenizers(
    docs: DataFrame,
    tokenizer_a: str | None = None,
    tokenizer_b: str | None = None,
    describe: Callable[[bytes], str] = bytes.decode,
    radix_bits: int = 4,
) -> DataFrame:
    """Encode each full text, prefixed with a space, using two tokenizer files and align the tokens.

    Each output row has ``doc_id``; the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``,
    the number of links whose pair has the highest corpus count for its B id, including ties; ``count_sum``,
    the sum of corpus pair counts over its links; and ``groups``, serialized as ``a1,a2|b1;a3|b2,b3``.
    ``groups`` is several times larger than the text, so ``describe`` can reduce it before it is stored.
    Pairs are counted in 2^``radix_bits`` partitions, and a task holds the distinct pairs of one partition.

    Special tokens are neither added nor recognised. A text that is null, empty or fails to round-trip
    through either tokenizer gets zero counts and empty groups. Even a very long text is aligned in a
    single task. Duplicate rows and rows with null ids are preserved and counted. Empty input returns
    no rows. Other columns are ignored.
    """
    if not 1 <= radix_bits <= 12:
        raise ValueError("need 1 <= radix_bits <= 12")
    paths = (
        tokenizer_a or tokenizer_path(TOKENIZER_A),
        tokenizer_b or tokenizer_path(TOKENIZER_B),
    )
    encoder_loaders = [
        broadcast_token_bytes_encoder(docs.sparkSession, path) for path in paths
    ]
    spill_threshold = SPILL_RECORDS
    texts = repartition_small_input(select_doc_columns(docs)).selectExpr(
        "doc_id", "' ' || nullif(text, '') AS text"
    )

    def align_partition(batches: Batches) -> Batches:
        return _align_and_spill(
            batches,
            [load() for load in encoder_loaders],
            describe,
            radix_bits,
            spill_threshold,
        )

    spilled, (num_runs,) = materialize_with_metrics(
        map_batches(texts, align_partition, from_arrow_schema(_SPILL_SCHEMA)),
        "count(part)",
    )
    stored_runs = spilled.where("part IS NOT NULL").select(
        "part", "row", "pairs", "postings"
    )
    link_stats = _aggregate_contributions(stored_runs, 1 + (num_runs >> radix_bits))
    aligned_docs = (
        spilled.where("part IS NULL")
        .join(link_stats, "row", "left")
        .fillna(0, ["n_best", "count_sum"])
    )
    return materialize(
        aligned_docs.select("doc_id", *_COUNTS, "n_best", "count_sum", "groups")
    )
