"""Batch encoding with a pretrained tokenizer, several times faster than encoding each text separately.

BPE tokenizers never merge across word boundaries, and words repeat. Each slice of texts is therefore
split at word boundaries, each new segment is tokenized once, and the ids of all segments are
gathered in one vectorised operation. The ids are identical to those from encoding the whole text.
"""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tripclock.llm.arrays import binary_array, buffers

ID_TYPE = np.dtype("<u4")

# Size limit for each worker's cache of segments and their token ids.
MEMORY_BYTES = 1 << 26
_SEGMENTS_PER_CALL = 4096

# If splitting this text into segments changes its token ids, the encoder falls back to whole texts.
_PROBE_TEXT = "It's one of the 12 345 tests,  isn't it?\n New  line \t é ü. In the end... yes: so!\nNext "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class SegmentEncoder(ABC):
    """Base class for tokenizers with a bounded cache of encoded segments."""

    def __init__(self) -> None:
        self._known = pa.table(
            {"segment": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())}
        )
        self._recurred = np.empty(0, bool)
        data, offsets = buffers(pa.array([_PROBE_TEXT]))
        splits = (self._cuts(data, offsets), offsets)
        self._cuts_at_words = np.array_equal(
            *(buffers(self._tokenize(binary_array(data, s)))[0] for s in splits)
        )

    @abstractmethod
    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text, without adding special tokens."""

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _find_word_boundaries(data, offsets)

    def plain_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty strings."""
        data, offsets = buffers(texts)
        boundaries = (
            self._cuts(data, offsets) if self._cuts_at_words else np.unique(offsets)
        )
        segments = binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = buffers(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode like :meth:`plain_ids`, appending ``eos_id`` to each text."""
        ids, offsets = self.plain_ids(texts)
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of distinct segments, tokenizing only the cache misses."""
        indices = pc.index_in(self._known["segment"], segments)
        is_hit = indices.is_valid()
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(segments)), hits)
        new_entries = pa.table(
            {
                "segment": segments.take(misses),
                "ids": self._tokenize(segments.take(misses)),
            }
        )
        ids = pa.concat_tables([self._known.filter(is_hit), new_entries])[
            "ids"
        ].combine_chunks()
        self._recurred |= is_hit.to_numpy()
        if self._known.nbytes + new_entries.nbytes > MEMORY_BYTES:
            self._known = self._known.filter(self._recurred).combine_chunks()
            self._recurred = np.zeros(len(self._known), bool)
        if len(misses):
            self._known = pa.concat_tables([self._known, new_entries])
            self._recurred = np.pad(self._recurred, (0, len(misses)))
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _tokenize(self, segments: pa.Array) -> pa.Array:
        texts = [
            segment.decode(errors="replace")
            for segment in segments.to_numpy(zero_copy_only=False)
        ]
        ids = []
        for start in range(0, len(texts), _SEGMENTS_PER_CALL):
            ids += self._encode_each(texts[start : start + _SEGMENTS_PER_CALL])
        id_lists = pa.array(ids, pa.list_(pa.uint32()))
        return binary_array(
            id_lists.values.to_numpy(), id_lists.offsets.to_numpy() * ID_TYPE.itemsize
        )


class Encoder(SegmentEncoder):
    """An encoder backed by the ``tokenizers`` library."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        super().__init__()

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all text boundaries and unambiguous word ends."""
    before, after = data[:-1], data[1:]
    # Visible ASCII characters and two-byte characters from U+00C0 onwards are never whitespace.
    is_visible = (before > 0x20) & (before < 0x7F)
    is_visible[1:] |= (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    is_letter = ((before | 0x20) >= ord("a")) & ((before | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & ((after == ord(" ")) | (after == ord("\n")))
    is_boundary[1:-1] |= is_letter & (
        (after == ord(".")) | (after == ord(",")) | (after == ord("!"))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a ``tokenizers`` JSON file and return a function that gets the worker's cached encoder."""
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    return lambda: _load_encoder(definition.value)
