"""Candidate generation for near-duplicate lines without an all-pairs comparison: SimHash and exact search.

A single SimHash per line is not enough. Replacing a fifth of the words flips nearly a third of its
bits, which changes every block long enough to be selective. Instead, each word *trigram* gets its
own SimHash. The smallest few of these hashes are the *blocks* of the line's fingerprint, and an edit
changes only the blocks that cover it. By the pigeonhole principle, lines with at least two unchanged
blocks still match on a pair, so there is one hash table for each pair of blocks.

The exact search uses prefix filtering on each line's rarest *shingles* (word n-grams). Only a bounded
number of a line's shingles can be missing from a similar line. Under a global shingle order, their first
shared shingle therefore falls in a short prefix of each. This requires counting every shingle in the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, product
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.llm.edits import PIECE_WORDS, EditSimilarity
from tripclock.llm.linking import CountedTable
from tripclock.sources.scratch import materialize, scoped

STRETCH_WORDS = 3
MAX_BLOCKS = 20
# Longer shingles are rarer, but each edit changes more of them. This affects performance, not results.
MAX_SHINGLE_WORDS = 4
# Extra hash bits beyond the bit length of the shingle count. A collision only adds a candidate.
SPARE_BITS = 8
# The higher bits store the shingle's frequency, so shingles can be sorted as plain integers.
MAX_SHINGLE_BITS = 56
# Number of 64-bit parts in a line's parity bitmap. Each word occurrence flips one bit.
PARITY_PARTS = 8
# Lines of up to this many words get a sketch: a string with one character per word hash.
SKETCH_WORDS = 2048

_PARITY_COLUMNS = [f"parity_{part}" for part in range(PARITY_PARTS)]
# Invert these bits in the hash of a trigram's first word, so identical neighbours can't mask the middle word.
_ALTERNATING_BITS_MASK = 0x5555555555555555


def build_outlines(tokenised_lines: DataFrame) -> DataFrame:
    """Summarise each ``node``'s ``words`` as a bounded-size ``outline``, used to lower-bound edit distances."""
    hash_chars = "array_join(transform(words, word -> char(hash(word) & 127)), '')"
    sketch = f"IF(size(words) <= {SKETCH_WORDS}, {hash_chars}, NULL)"
    parity_exprs = (
        f"bit_xor(IF(shiftright(bit, 6) = {part}, shiftleft(1L, bit & 63), 0L)) AS {name}"
        for part, name in enumerate(_PARITY_COLUMNS)
    )
    # Number each word's occurrences. Otherwise repeats would cancel out and all repetitive lines would look alike.
    parities = (
        tokenised_lines.selectExpr("node", "explode_outer(words) AS word")
        .groupBy("node", F.xxhash64("word").alias("word"))
        .count()
        .selectExpr("node", "word", "explode(sequence(1, int(count))) AS occurrence")
        .selectExpr(
            "node", f"int(xxhash64(word, occurrence) & {64 * PARITY_PARTS - 1}) AS bit"
        )
        .groupBy("node")
        .agg(F.expr("count(*) AS n_words"), *map(F.expr, parity_exprs))
    )
    joined = parities.join(
        tokenised_lines.selectExpr("node", f"{sketch} AS sketch"), "node"
    )
    return joined.select(
        "node", F.struct("n_words", *_PARITY_COLUMNS, "sketch").alias("outline")
    )


def _outline_filter_sql(a: str, b: str, similarity: EditSimilarity) -> str:
    """Build a predicate from two constant-time lower bounds on edit distance. Hash collisions only loosen them."""
    max_edits = similarity.allowed(f"greatest({a}.n_words, {b}.n_words)")
    length_diff = f"abs({a}.n_words - {b}.n_words)"
    # A substitution flips at most two bits, and an insertion or deletion flips one.
    hamming_distance = " + ".join(
        f"bit_count({a}.{column} ^ {b}.{column})" for column in _PARITY_COLUMNS
    )
    return f"{length_diff} <= {max_edits} AND {hamming_distance} + {length_diff} <= 2 * {max_edits}"


def _sketch_filter_sql(a: str, b: str, similarity: EditSimilarity) -> str:
    """Build a predicate from two tighter bounds: words missing from the other line, and sketch edit distance."""
    max_edits = similarity.allowed(f"greatest({a}.n_words, {b}.n_words)")
    n_missing = f"length(translate({a}.sketch, {b}.sketch, ''))"
    return f"""CASE WHEN {a}.n_words > {PIECE_WORDS} AND {n_missing} > {max_edits} THEN false
        ELSE nvl(levenshtein({a}.sketch, {b}.sketch, {max_edits}), 0) >= 0 END"""


@dataclass(frozen=True)
class SimHashIndex:
    """An LSH index that buckets signatures by pairs of their sorted ``blocks`` and compares them by ``outline``."""

    similarity: EditSimilarity
    blocks: int

    @classmethod
    def for_recall(cls, similarity: EditSimilarity, recall: float) -> SimHashIndex:
        """Return the index with the fewest blocks that reaches ``recall`` for pairs exactly at the threshold."""
        for index in (
            cls(similarity, n_blocks) for n_blocks in range(2, MAX_BLOCKS + 1)
        ):
            if index.recall(float(similarity.threshold)) >= recall:
                return index
        raise ValueError(
            f"no fingerprint finds {recall} of the pairs at {similarity.threshold}; use the exact search"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two long lines at this similarity share a bucket, given random edit positions.

        Scanning both lines' trigrams in hash order, a second shared trigram must appear before either
        line runs out of blocks.
        """
        p_intact = similarity**STRETCH_WORDS
        jaccard = p_intact / (2 - p_intact)
        mismatches = product(range(self.blocks - 1), repeat=2)
        return sum(
            (a + b + 1) * comb(a + b, a) * jaccard**2 * ((1 - jaccard) / 2) ** (a + b)
            for a, b in mismatches
        )

    @property
    def keys(self) -> int:
        return comb(self.blocks, 2)

    def with_blocks(self, lines: DataFrame) -> DataFrame:
        """Add a ``blocks`` column computed from ``words``. Each trigram is a word and its two neighbours."""
        # Using a generator stops the optimiser from rebuilding the shifted arrays for every word.
        neighbours = "struct(array(0L) || hashes AS before, slice(hashes || array(0L), 2, size(hashes)) AS after)"
        # Bitwise majority vote: a bit differs from the middle word's only where both neighbours do.
        majority = (
            f"own ^ ((own ^ before[n] ^ {_ALTERNATING_BITS_MASK}L) & (own ^ after[n]))"
        )
        prefix = f"slice(stretches, 1, {self.blocks})"
        bottom_k = f"IF(array_distinct({prefix}) = {prefix}, {prefix}, slice(array_distinct(stretches), 1, {self.blocks}))"
        return (
            lines.selectExpr("*", "transform(words, word -> xxhash64(word)) AS hashes")
            .selectExpr("*", f"inline_outer(array({neighbours}))")
            .withColumn(
                "stretches",
                F.expr(f"sort_array(transform(hashes, (own, n) -> hash({majority})))"),
            )
            .selectExpr(*lines.columns, f"{bottom_k} AS blocks")
        )

    @staticmethod
    def _key(first: str, second: str) -> str:
        return f"shiftleft(bigint({first}), 32) | ({second} + {2**31}L)"

    def keyed(self, signatures: DataFrame) -> DataFrame:
        pairs = combinations(range(self.blocks), 2)
        pair_structs = ", ".join(f"struct({i} AS one, {j} AS other)" for i, j in pairs)
        bucket_key = self._key("signature.blocks[one]", "signature.blocks[other]")
        exploded = signatures.selectExpr("*", f"inline(array({pair_structs}))").where(
            "other < size(signature.blocks)"
        )
        return exploded.selectExpr(*signatures.columns, f"{bucket_key} AS bucket")

    def is_near(self, a: str, b: str) -> str:
        return _outline_filter_sql(f"{a}.outline", f"{b}.outline", self.similarity)

    def is_likely(self, a: str, b: str) -> str:
        return _sketch_filter_sql(f"{a}.outline", f"{b}.outline", self.similarity)

    def first_shared_bucket(self, a: str, b: str) -> str:
        return self._key(
            *(f"get(array_intersect({a}.blocks, {b}.blocks), {i})" for i in (0, 1))
        )


@dataclass(frozen=True)
class ShingleIndex:
    """A prefix index that buckets signatures by ``rarest`` and compares them by ``n_shared`` and ``outline``."""

    similarity: EditSimilarity
    # Mean number of buckets per line; the actual number varies.
    keys: int = 1

    @property
    def size(self) -> int:
        """The largest shingle size, in words, for which the allowed edits can't change all of a line's shingles."""
        return max(
            size
            for size in range(1, MAX_SHINGLE_WORDS + 1)
            if size * (1 - self.similarity.threshold) < 1
        )

    def _n_shingles(self, n_words: str) -> str:
        """Return SQL for the shingle count. Lines are padded so that every word is in the same number of shingles."""
        return f"({n_words} + {self.size - 1})"

    def with_blocks(self, lines: DataFrame) -> DataFrame:
        """Add a ``blocks`` column with the hashes of all ``words``, so shingles can be built without the text."""
        return lines.withColumn(
            "blocks", F.expr("transform(words, word -> hash(word))")
        )

    def _shingles(self, lines: DataFrame, hash_bits: int) -> DataFrame:
        word_hashes = ", ".join(
            f"get(blocks, start + {offset})" for offset in range(self.size)
        )
        exploded = lines.selectExpr(
            "*", f"explode_outer(sequence({1 - self.size}, size(blocks) - 1)) AS start"
        )
        shingle_hash = f"shiftrightunsigned(xxhash64({word_hashes}), {64 - hash_bits})"
        return exploded.selectExpr(
            "node", "size(blocks) AS n_words", f"{shingle_hash} AS shingle"
        )

    @scoped
    def rarest_shingles(self, lines: DataFrame, n_words: int) -> DataFrame:
        """Return each candidate ``node``'s ``rarest`` shingles. Every similar line shares at least one of them.

        ``n_shared`` counts the line's shingles that occur more than once in the corpus. Unique shingles sort
        first but can't be shared, so a line with enough of them needs no bucket at all. A shingle takes one
        position in the prefix per occurrence in the line, which also keeps repetitive lines out of their
        largest buckets. ``n_words`` is the total word count of the lines; it affects performance, not matches.
        """
        hash_bits = min(max(n_words.bit_length() + SPARE_BITS, 32), MAX_SHINGLE_BITS)
        repeated = CountedTable.of(
            self._shingles(lines, hash_bits)
            .groupBy("shingle")
            .count()
            .where("count > 1")
        )
        repeated_filter = repeated.filter(["shingle"])
        max_unshared = self.similarity.allowed(f"{self.size}L * n_words")
        prefix_len = f"{max_unshared} + 1 - ({self._n_shingles('n_words')} - n_shared)"
        # The prefilter alone eliminates most lines, which avoids shuffling their shingles for the join with the counts.
        grouped = repeated_filter.passed(self._shingles(lines, hash_bits)).groupBy(
            "node", "n_words"
        )
        candidates = CountedTable.of(
            grouped.agg(F.expr("count(*) AS n_shared"))
            .where(f"{prefix_len} > 0")
            .select("node")
        )
        rank = f"shiftleft(least(bigint(3 * log2(count)), 127), {MAX_SHINGLE_BITS}) | shingle"
        # A line's shingles are spread across all tasks, so map-side aggregation would only build many short lists.
        return materialize(
            repeated_filter.passed(
                self._shingles(candidates.filter(["node"]).passed(lines), hash_bits)
            )
            .join(repeated.rows, "shingle")
            .selectExpr("node", "n_words", f"{rank} AS rank")
            .repartition("node")
            # A single numeric grouping key lets Spark use radix sort.
            .groupBy("node")
            .agg(
                F.max("n_words").alias("n_words"),
                F.collect_list("rank").alias("shared"),
            )
            .withColumn("n_shared", F.size("shared"))
            .where(f"{prefix_len} > 0")
            .selectExpr(
                "node",
                "n_shared",
                f"array_distinct(slice(sort_array(shared), 1, {prefix_len})) AS rarest",
            )
        )

    def keyed(self, signatures: DataFrame) -> DataFrame:
        return signatures.withColumn("bucket", F.explode("signature.rarest"))

    def is_near(self, a: str, b: str) -> str:
        max_words = f"greatest({a}.outline.n_words, {b}.outline.n_words)"
        min_shared = f"{self._n_shingles(max_words)} - {self.size} * {self.similarity.allowed(max_words)}"
        outline_filter = _outline_filter_sql(
            f"{a}.outline", f"{b}.outline", self.similarity
        )
        return f"{outline_filter} AND least({a}.n_shared, {b}.n_shared) >= {min_shared}"

    def is_likely(self, a: str, b: str) -> str:
        return _sketch_filter_sql(f"{a}.outline", f"{b}.outline", self.similarity)

    def first_shared_bucket(self, a: str, b: str) -> None:
        # A line has too many buckets to store in its signature.
        return None
