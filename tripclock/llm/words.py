"""Vectorised word splitting on the raw bytes of a batch of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripclock.llm.arrays import binary_array, buffers, lengths_to_offsets

# Lookup tables marking which bytes are word separators. Non-ASCII bytes are never separators.
WHITE_SPACE = np.array([chr(byte) in string.whitespace for byte in range(256)])
NOT_ALPHANUMERIC = np.array(
    [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
)


class Words(NamedTuple):
    """The words of a batch of texts in order, as bytes; text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def split_words(texts: pa.Array, separators: np.ndarray) -> Words:
    """Split texts on ``separators`` bytes into ASCII-lowercased words. Null texts produce no words."""
    data, offsets = buffers(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(raw.translate((~separators).tobytes()), bool)
    # Mark bytes in the same word as the previous byte. The extra trailing entry terminates the last word.
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    word_bytes = raw.lower().translate(
        None, np.flatnonzero(separators).astype(np.uint8).tobytes()
    )
    values = binary_array(
        np.frombuffer(word_bytes, np.uint8), lengths_to_offsets(ends - starts)
    )
    return Words(values, np.searchsorted(starts, offsets))
