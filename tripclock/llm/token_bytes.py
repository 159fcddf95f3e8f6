"""Byte-level and SentencePiece tokenizers that expose the raw bytes of each token."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from tripclock.llm.tokens import Encoder, SegmentEncoder

# A byte-level vocabulary maps these bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=0x100)
)


class ByteLevelEncoder(Encoder):
    """A byte-level ``tokenizers`` encoder that treats special token strings as plain text."""

    def __init__(self, definition: bytes) -> None:
        super().__init__(definition.decode())
        self._tokenizer.encode_special_tokens = True
        tokens = (
            self._tokenizer.id_to_token(token_id) or "?"
            for token_id in range(self.vocabulary_size)
        )
        self.token_bytes = pa.array(
            [
                token.translate(_NON_PRINTABLE_BYTES).encode("latin-1", "replace")
                for token in tokens
            ]
        )


class SentencePieceEncoder(SegmentEncoder):
    """A SentencePiece encoder that does not prepend a space (the dummy prefix) to its input."""

    def __init__(self, definition: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=definition)
        token_ids = range(self._model.get_piece_size())
        pieces = {
            i: self._model.id_to_piece(i).replace("▁", " ")
            for i in token_ids
            if not self._model.is_byte(i)
        }
        token_bytes = [
            (
                pieces[i].encode()
                if i in pieces
                else bytes.fromhex(self._model.id_to_piece(i)[3:5])
            )
            for i in token_ids
        ]
        self.token_bytes = pa.array(token_bytes)
        self._neighbours = np.zeros((256, 256), bool)
        for token in token_bytes:
            self._neighbours[list(token[:-1]), list(token[1:])] = True
        # A leading out-of-vocabulary character absorbs the dummy prefix and never merges with the text.
        vocab_chars = set("".join(pieces.values()))
        self._guard = next(
            char for char in map(chr, range(0xE000, 0xF900)) if char not in vocab_chars
        )
        self._guard_ids = len(self._model.encode(self._guard))
        super().__init__()

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        prefixed_ids = self._model.encode(
            [self._guard + text for text in texts], num_threads=1
        )
        return [ids[self._guard_ids :] for ids in prefixed_ids]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the text offsets and only those word boundaries that no token can span."""
        boundaries = super()._cuts(data, offsets)
        interior = boundaries[1:-1]
        spanned = np.flatnonzero(self._neighbours[data[interior - 1], data[interior]])
        return np.delete(boundaries, 1 + spanned[~np.isin(interior[spanned], offsets)])


TokenBytesEncoder = ByteLevelEncoder | SentencePieceEncoder


@lru_cache(maxsize=2)
def load_encoder(definition: bytes) -> TokenBytesEncoder:
    """Load an encoder from the contents of a ``tokenizers`` JSON file or a SentencePiece model."""
    return (
        ByteLevelEncoder(definition)
        if definition.startswith(b"{")
        else SentencePieceEncoder(definition)
    )


def broadcast_token_bytes_encoder(
    spark: SparkSession, path: str
) -> Callable[[], TokenBytesEncoder]:
    """Broadcast a tokenizer file and return a function that gets the worker's cached encoder."""
    with open(path, "rb") as file:
        definition = spark.sparkContext.broadcast(file.read())
    return lambda: load_encoder(definition.value)
