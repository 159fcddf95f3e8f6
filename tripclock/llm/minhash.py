"""Near-duplicate document detection using a multi-index Hamming join on b-bit MinHash signatures.

A signature has one byte per hash function, and the distance between two signatures is the number of
mismatched bytes. Signatures are split into chunks. By the pigeonhole principle, two signatures within
the distance threshold have a chunk with at most one mismatch. Each chunk is therefore indexed once
per byte position, with that byte masked out, so no such pair is missed. Candidate pairs are then
verified against their full shingle sets.

Many documents may share a passage or a template without being near duplicates. Two exact bounds
prune them before any pair is generated: shingles unique to one candidate can't be in an intersection,
and two sets differ in at least as many shingles as their parity bitmaps differ in bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.functions.sqltext import array_literal
from tripclock.llm.linking import CountedTable, bucket_members, link_similar
from tripclock.llm.tasks import (
    Batches,
    map_batches,
    map_slices,
    slice_batches,
    repartition_small_input,
    select_doc_columns,
)
from tripclock.llm.words import WHITE_SPACE, split_words
from tripclock.sources.scratch import materialize, scoped

# Maximum probability that a pair exactly at the similarity threshold exceeds the signature distance threshold.
MISS_PROBABILITY = 1e-4
MAX_CHUNKS = 64
# Size of a document's parity bitmap in 64-bit words. Each shingle flips one bit.
PARITY_WORDS = 16

_SHINGLES_PER_STEP = 2048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SKETCHES_SCHEMA = "doc_id long, n_shingles long, digest_high long, digest_low long, chunks array<long>, parity array<long>"
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


@dataclass(frozen=True)
class SignatureLayout:
    """A layout of ``chunks`` chunks, each packing ``chunk_bytes`` MinHash bytes into one integer."""

    chunks: int
    chunk_bytes: int

    @property
    def hashes(self) -> int:
        return self.chunks * self.chunk_bytes

    @property
    def max_distance(self) -> int:
        """The largest distance that guarantees a chunk with at most one mismatch."""
        return 2 * self.chunks - 1

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that signatures exceed ``max_distance`` for sets of the given Jaccard similarity."""
        missed_distances = range(self.max_distance + 1, self.hashes + 1)
        return sum(
            math.comb(self.hashes, n)
            * (1 - similarity) ** n
            * similarity ** (self.hashes - n)
            for n in missed_distances
        )

    @classmethod
    def for_threshold(cls, similarity: float) -> SignatureLayout:
        """Choose a layout within ``MISS_PROBABILITY``, preferring the widest chunks (up to six bytes), then the fewest."""
        layouts = (
            cls(chunks, chunk_bytes)
            for chunk_bytes in range(6, 1, -1)
            for chunks in range(8, MAX_CHUNKS + 1)
        )
        for layout in layouts:
            if (
                0 < similarity <= 1
                and layout.miss_chance(similarity) <= MISS_PROBABILITY
            ):
                return layout
        raise ValueError(f"no signature suits a similarity of {similarity}")


@dataclass(frozen=True)
class HammingIndex:
    """An index that buckets signatures by ``chunks`` and prunes pairs by ``parity``, ``n_shingles`` and ``n_shared``."""

    layout: SignatureLayout
    threshold: Fraction

    @property
    def keys(self) -> int:
        return self.layout.hashes

    def _key(self, chunk: str, chunk_index: str, byte_index: str) -> str:
        """Return SQL for a bucket key: the chunk with one byte masked out, tagged with the chunk and byte indices."""
        slot_sql = f"shiftleft(bigint({chunk_index} * {self.layout.chunk_bytes} + {byte_index}), 48)"
        return f"({chunk} & ~shiftleft(255L, 8 * {byte_index}) | {slot_sql})"

    def _errors(self, a: str, b: str) -> str:
        """Return SQL that sets the high bit of each mismatched byte. Adding 0x7F to the low bits carries into it."""
        low_mask, high_mask = (
            int.from_bytes([byte] * self.layout.chunk_bytes, "little")
            for byte in (0x7F, 0x80)
        )
        return f"(((({a} ^ {b}) & {low_mask}L) + {low_mask}L | ({a} ^ {b})) & {high_mask}L)"

    def reaches(self, numerator: str, denominator: str) -> str:
        return f"({numerator}) * {self.threshold.denominator} >= ({denominator}) * {self.threshold.numerator}"

    def buckets(self, signature: str) -> str:
        # Higher-order functions keep the query plan small compared with hundreds of inlined key expressions.
        byte_indices_sql = array_literal(range(self.layout.chunk_bytes))
        keys_sql = f"transform({byte_indices_sql}, place -> {self._key('chunk', 'number', 'place')})"
        return f"flatten(transform({signature}.chunks, (chunk, number) -> {keys_sql}))"

    def keyed(self, signatures: DataFrame) -> DataFrame:
        return signatures.withColumn(
            "bucket", F.expr(f"explode_outer({self.buckets('signature')})")
        )

    def distance(self, a: str, b: str) -> str:
        mismatch_counts = f"zip_with({a}.chunks, {b}.chunks, (one, other) -> bit_count({self._errors('one', 'other')}))"
        return f"aggregate({mismatch_counts}, 0, (total, errors) -> total + errors)"

    def is_near(self, a: str, b: str) -> str:
        total = f"{a}.n_shingles + {b}.n_shingles"
        max_overlap = f"least({a}.n_shared, {b}.n_shared)"
        parity_distance = " + ".join(
            f"bit_count({a}.parity[{word}] ^ {b}.parity[{word}])"
            for word in range(PARITY_WORDS)
        )
        # Sets with a symmetric difference of size d have Jaccard similarity (total - d) / (total + d).
        max_scaled_distance = (
            f"({total}) * {self.threshold.denominator - self.threshold.numerator}"
        )
        return f"""{self.reaches(max_overlap, f"{total} - {max_overlap}")}
            AND bigint({parity_distance}) * {self.threshold.denominator + self.threshold.numerator} <= {max_scaled_distance}"""

    def is_likely(self, a: str, b: str) -> str:
        return f"{self.distance(a, b)} <= {self.layout.max_distance}"

    def first_shared_bucket(self, a: str, b: str) -> str:
        # With one mismatch, the mask's trailing zeros give its byte index. With none, there are 64, which maps to 0.
        mismatch_mask = self._errors("chunk", f"{b}.chunks[number]")
        key_sql = self._key(
            "chunk", "number", f"(shiftright(bit_count({mismatch_mask} - 1), 3) & 7)"
        )
        keys_sql = f"transform({a}.chunks, (chunk, number) -> IF(bit_count({mismatch_mask}) <= 1, {key_sql}, NULL))"
        return f"get(array_compact({keys_sql}), 0)"


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _HASH_MULTIPLIER
    return hashes ^ hashes >> np.uint64(29)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct ``size``-word shingles. A shorter text is one shingle."""
    words = split_words(texts, WHITE_SPACE)
    encoded_words = words.values.dictionary_encode()
    vocabulary = encoded_words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[encoded_words.indices.to_numpy()]
    # ngram_hashes[n][i] is the hash of the n + 1 words starting at word i.
    ngram_hashes = [hashes]
    for offset in range(1, size):
        ngram_hashes.append(_mix_hashes(ngram_hashes[-1][:-1]) + hashes[offset:])
    for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        length = min(size, end - start)
        shingles = (
            np.sort(ngram_hashes[length - 1][start : end - length + 1])
            if length
            else hashes[:0]
        )
        yield np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


def sketch(batch: pa.RecordBatch, size: int, layout: SignatureLayout) -> pa.RecordBatch:
    """Compute each document's shingle count, 128-bit shingle set digest, MinHash signature and parity bitmap."""
    multipliers = np.random.default_rng(0).integers(
        1 << 32, size=(layout.hashes, 1), dtype=np.uint32
    ) | np.uint32(1)
    min_hashes = np.full(
        (len(batch), layout.hashes), np.iinfo(np.uint32).max, np.uint32
    )
    shingle_counts, digests, parities = [], [], []
    for shingles, doc_min_hashes in zip(shingle_sets(batch["text"], size), min_hashes):
        shingle_counts.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles))
        hashes32 = (shingles ^ shingles >> np.uint64(32)).astype(np.uint32)
        parities.append(
            np.packbits(
                np.bincount(hashes32 % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS)
                & 1
            )
        )
        for start in range(0, len(hashes32), _SHINGLES_PER_STEP):
            np.minimum(
                doc_min_hashes,
                (multipliers * hashes32[start : start + _SHINGLES_PER_STEP]).min(
                    axis=1
                ),
                out=doc_min_hashes,
            )
    chunks = np.zeros((len(batch), layout.chunks, 8), np.uint8)
    signature_bytes = min_hashes.astype(np.uint64) * _HASH_MULTIPLIER >> np.uint64(56)
    chunks[:, :, : layout.chunk_bytes] = signature_bytes.reshape(
        len(batch), layout.chunks, layout.chunk_bytes
    )
    digest_high, digest_low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    columns = {
        "doc_id": batch["doc_id"],
        "n_shingles": shingle_counts,
        "digest_high": digest_high,
        "digest_low": digest_low,
    }
    for name, values in (("chunks", chunks), ("parity", np.stack(parities))):
        words = values.view("<i8").reshape(len(batch), -1)
        columns[name] = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * words.shape[1], words.ravel()
        )
    return pa.record_batch(columns)


def _count_unshared_shingles(texts: DataFrame, size: int) -> DataFrame:
    """Count the shingles unique to each ``node`` in ``texts``, omitting nodes that have none.

    Nodes with multiple texts are also omitted, since the count would combine their texts.
    """

    def explode_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_shingles = list(shingle_sets(batch["text"], size))
        nodes = np.repeat(batch["node"].to_numpy(), list(map(len, doc_shingles)))
        return pa.record_batch(
            {"shingle": np.concatenate(doc_shingles).view(np.int64), "node": nodes}
        )

    by_shingle = map_slices(texts, explode_shingles, "shingle long, node long").groupBy(
        "shingle"
    )
    unshared_shingles = by_shingle.agg(
        F.expr("min(node) AS node"), F.expr("count(*) AS holders")
    ).where("holders = 1")
    counts = unshared_shingles.groupBy("node").agg(F.expr("count(*) AS n_lone"))
    return counts.join(texts.groupBy("node").count().where("count > 1"), "node", "anti")


def _similar_pairs(
    pairs: DataFrame, texts: DataFrame, size: int, threshold: Fraction
) -> DataFrame:
    """Return the pairs whose shingle sets have an exact Jaccard similarity of at least ``threshold``."""

    def verify_pairs(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "a_text"):
            is_similar = []
            for a, b in zip(
                shingle_sets(batch["a_text"], size), shingle_sets(batch["b_text"], size)
            ):
                overlap = len(np.intersect1d(a, b, assume_unique=True))
                is_similar.append(
                    overlap > 0 and overlap >= threshold * (len(a) + len(b) - overlap)
                )
            yield batch.select(["a", "b"]).filter(pa.array(is_similar))

    left, right = (
        texts.selectExpr(f"node AS {side}", f"text AS {side}_text") for side in "ab"
    )
    return map_batches(
        pairs.join(right, "b").join(left, "a"), verify_pairs, "a long, b long"
    )


@scoped
def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than ``shingle_words``
    forms one shingle. Identical sets are deduplicated before the join, however many there are.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component) and ``kept`` (whether that id is its own). A null text or one without
    words has no shingles and is never linked. Duplicate rows get the same result. A row with a null
    id is never linked, has a null component and is kept. An id with multiple texts can be linked
    through any of them. Long texts are not truncated, empty input returns no rows, and other columns
    are ignored.
    """
    layout = SignatureLayout.for_threshold(threshold)
    exact_threshold = Fraction(str(threshold))
    texts = repartition_small_input(select_doc_columns(docs))
    index = HammingIndex(layout, exact_threshold)
    sketches = materialize(
        map_slices(
            texts, partial(sketch, size=shingle_words, layout=layout), _SKETCHES_SCHEMA
        )
    )
    is_eligible_sql = "n_shingles > 0 AND doc_id IS NOT NULL"
    by_shingle_set = sketches.where(is_eligible_sql).groupBy(
        *_DIGEST_COLUMNS, "n_shingles", "chunks", "parity"
    )
    unique_sketches = materialize(by_shingle_set.agg(F.min("doc_id").alias("node")))
    members = bucket_members(
        unique_sketches.selectExpr("node", "struct(chunks) AS signature"), index
    )
    # From here on, text is shuffled only for documents that share a bucket with another document.
    candidate_filter = members.filter(["node"])
    candidates = materialize(
        candidate_filter.passed(texts.withColumnRenamed("doc_id", "node")).distinct()
    )
    signatures = CountedTable.of(
        candidate_filter.passed(unique_sketches)
        .join(_count_unshared_shingles(candidates, shingle_words), "node", "left")
        .withColumn("n_shared", F.expr("n_shingles - nvl(n_lone, 0)"))
        .where(index.reaches("n_shared", "n_shingles"))
        .withColumn("eccentricity", F.expr("1 - n_shared / n_shingles"))
        .selectExpr(
            "node",
            "struct(n_shingles, n_shared, chunks, parity) AS signature",
            "eccentricity",
        )
    )
    components = link_similar(
        members,
        signatures.rows,
        index,
        lambda pairs: _similar_pairs(
            pairs.rows, candidates, shingle_words, exact_threshold
        ),
    )
    labels = unique_sketches.join(components, "node", "left").selectExpr(
        *_DIGEST_COLUMNS, "nvl(component, node) AS label"
    )
    return (
        sketches.join(labels, _DIGEST_COLUMNS, "left")
        .selectExpr(
            "doc_id",
            "n_shingles",
            f"IF({is_eligible_sql}, label, doc_id) AS component_id",
        )
        .selectExpr("*", "doc_id <=> component_id AS kept")
    )
