"""Drop rows that can't match a join before they are shuffled.

The build-side keys go into a split-block Bloom filter: each key sets one bit in every word of one
block. The filter is sized from the key count and is broadcast only up to a fixed size limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.functions.sqltext import quoted

BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS
# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16
# The filter is capped at 64 MB and accepts keys until its false positive rate reaches about 3%.
MIN_BLOCKS, MAX_BLOCKS = 1 << 8, 1 << 20
MIN_BITS_PER_KEY = 8


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over ``keys``. Falls back to a regular join if the block count ``blocks`` is None."""

    keys: DataFrame
    blocks: int | None

    @classmethod
    def of(
        cls, build_df: DataFrame, join_keys: Sequence[str], size: int | None = None
    ) -> KeyFilter:
        """Create a filter on the join keys of ``build_df``, estimating their count unless ``size`` bounds it."""
        keys_df = build_df.select(*map(quoted, join_keys))
        if size is None:
            size = keys_df.selectExpr("approx_count_distinct(xxhash64(*))").first()[0]
        if size * MIN_BITS_PER_KEY > MAX_BLOCKS * BLOCK_BITS:
            return cls(keys_df, None)
        return cls(
            keys_df, min(MIN_BLOCKS + size * BITS_PER_KEY // BLOCK_BITS, MAX_BLOCKS)
        )

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return all ``rows`` with a matching key, plus a few false positives. The key types must be the same."""
        return self._join(rows, "semi")

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` rejected by the filter, whose keys are definitely absent."""
        return self._join(rows, "anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        hash_sql = f"xxhash64({', '.join(map(quoted, self.keys.columns))})"
        if self.blocks is None:
            # The build side holds only distinct hashes, and adaptive query execution splits skewed partitions.
            hashes_df = self.keys.selectExpr(f"{hash_sql} AS _filter_digest").distinct()
            return rows.join(hashes_df, F.expr(f"{hash_sql} = _filter_digest"), how)
        block_sql = f"pmod(xxhash64({hash_sql}), {self.blocks})"
        bit_offsets = (
            f"int(shiftright({hash_sql}, {6 * word}) & 63)"
            for word in range(BLOCK_WORDS)
        )
        bitmasks = {
            f"_filter_bits_{word}": f"shiftleft(1L, {offset})"
            for word, offset in enumerate(bit_offsets)
        }
        bloom_df = self.keys.groupBy(F.expr(f"{block_sql} AS _filter_block")).agg(
            *(F.expr(f"bit_or({mask}) AS {word}") for word, mask in bitmasks.items())
        )
        all_bits_set = " AND ".join(
            f"({word} & {mask}) <> 0" for word, mask in bitmasks.items()
        )
        join_condition = f"{block_sql} = _filter_block AND {all_bits_set}"
        return rows.join(F.broadcast(bloom_df), F.expr(join_condition), how)


def prefilter_by_keys(
    rows: DataFrame,
    build_df: DataFrame,
    join_keys: Sequence[str],
    absent: bool = False,
    size: int | None = None,
) -> DataFrame:
    """Return the ``rows`` that pass a :class:`KeyFilter` on ``build_df``, or the rejected rows if ``absent``.

    Avoids shuffling ``rows`` for up to 67 million keys. ``build_df`` is scanned twice unless ``size`` is given.
    """
    key_filter = KeyFilter.of(build_df, join_keys, size)
    return key_filter.stopped(rows) if absent else key_filter.passed(rows)
