"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the character n-grams (of length one to four) that two
texts share, with cosine normalisation. A one-vs-rest ridge regression is fitted for each language
in the span of a few landmark texts (the Nystroem method).

Each text is represented as a sparse set of 32-bit n-gram hashes, so even very long texts don't spuriously
match other languages' n-grams. For matrix products, a batch is densified over the shared n-grams only.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.llm.sampling import sample_by_label
from tripclock.llm.tasks import (
    Batches,
    map_batches,
    map_slices,
    slice_batches,
    repartition_small_input,
    select_doc_columns,
)

UNDETERMINED = "und"
HAS_LETTER = r"nvl(text RLIKE r'\p{L}', false)"

MAX_NGRAM_LENGTH = 4
# Texts longer than this are used as landmarks only if their language has too few shorter ones.
LANDMARK_CHARACTERS = 1 << 15
# Broadcast size limit. The default number of landmarks can't exceed it if each is within LANDMARK_CHARACTERS.
MAX_LANDMARK_GRAMS = 1 << 26
# Scoring uses primal weights (one per n-gram and language) instead of the kernel if there are at most this many.
MAX_WEIGHTS = 1 << 24
# Inverse temperature of the softmax over the regression outputs, which are fitted to 0/1 targets.
SHARPNESS = 10.0

_BATCH_ROWS = 128
_BLOCK_GRAMS = 1 << 15
_FIT_TASKS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 32
        for char in characters
    )
    return np.fromiter(folded, np.uint32)


def grams_of(text: str | None) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's character n-grams."""
    code_points = _case_folding_table().take(
        np.frombuffer(f" {text or ''} ".encode("utf-32-le"), np.uint32)
    )
    hashes_by_length = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes_by_length.append(
            (hashes_by_length[-1][:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        )
    ngrams = np.concatenate(hashes_by_length)
    ngrams.sort()
    return ngrams.compress(np.concatenate(([True], ngrams[1:] != ngrams[:-1])))


def _blocks(size: int) -> Iterator[slice]:
    return (
        slice(start, start + _BLOCK_GRAMS) for start in range(0, size, _BLOCK_GRAMS)
    )


class GramSets:
    """A sparse binary matrix with one row per n-gram set and one column per distinct n-gram."""

    def __init__(self, ngram_sets: Sequence[np.ndarray]) -> None:
        encoded = pa.array(np.concatenate(ngram_sets)).dictionary_encode()
        self.sizes = np.array(list(map(len, ngram_sets)))
        self._codes = encoded.indices.to_numpy()
        self._code_of_column = np.argsort(encoded.dictionary.to_numpy())
        self.grams = encoded.dictionary.to_numpy()[self._code_of_column]

    @classmethod
    def of(cls, texts: Sequence[str | None]) -> GramSets:
        return cls(list(map(grams_of, texts)))

    @property
    def norms(self) -> np.ndarray:
        return np.sqrt(self.sizes)[:, None]

    def presence(self, columns: np.ndarray) -> np.ndarray:
        """Return the given columns as a dense 0/1 matrix."""
        # Entries of unselected columns are written to an extra column, which is then dropped.
        width = len(columns) + 1
        column_by_code = np.full(len(self.grams), len(columns))
        column_by_code[self._code_of_column[columns]] = np.arange(len(columns))
        dense = np.zeros(len(self.sizes) * width, np.float32)
        dense[
            column_by_code.take(self._codes)
            + np.repeat(np.arange(0, len(dense), width), self.sizes)
        ] = 1
        return dense.reshape(-1, width)[:, :-1]

    def shared_with(self, other: GramSets) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each block of shared n-grams as its :meth:`presence` matrix and its column indices in ``other``."""
        other_cols = np.searchsorted(other.grams, self.grams)
        shared_cols = np.flatnonzero(
            other.grams.take(other_cols, mode="clip") == self.grams
        )
        return (
            (self.presence(shared_cols[block]), other_cols[shared_cols[block]])
            for block in _blocks(len(shared_cols))
        )

    def kernel(self, other: GramSets) -> np.ndarray:
        """Compute the pairwise kernel between the rows of this matrix and the rows of ``other``."""
        counts = np.zeros((len(self.sizes), len(other.sizes)))
        for presence, columns in self.shared_with(other):
            counts += presence @ other.presence(columns).T
        return counts / self.norms / other.norms.T


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier with one column of ``dual`` coefficients over the ``landmarks`` per language."""

    languages: tuple[str, ...]
    landmarks: GramSets
    dual: np.ndarray

    @cached_property
    def _weights(self) -> np.ndarray:
        """Primal weights per n-gram and language, which avoid computing the kernel against every landmark."""
        columns = np.arange(len(self.landmarks.grams))
        scaled = (self.dual / self.landmarks.norms).astype(np.float32)
        return np.vstack(
            [
                self.landmarks.presence(columns[block]).T @ scaled
                for block in _blocks(len(columns))
            ]
        )

    def outputs(self, features: GramSets) -> np.ndarray:
        """Return the raw regression output for each text and language."""
        if len(self.landmarks.grams) * len(self.languages) > MAX_WEIGHTS:
            return features.kernel(self.landmarks) @ self.dual
        sums = np.zeros((len(features.sizes), len(self.languages)))
        for presence, columns in features.shared_with(self.landmarks):
            sums += presence @ self._weights[columns]
        return sums / features.norms

    def predict(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].to_pylist()
        lang_ids = np.zeros(len(texts), int)
        scores = np.zeros(len(texts))
        for start in range(0, len(texts) if self.languages else 0, _BATCH_ROWS):
            chunk = slice(start, start + _BATCH_ROWS)
            features = GramSets.of(texts[chunk])
            # Rescale texts with more n-grams than any landmark: their similarity is low due to length, not language.
            outputs = self.outputs(features) * np.maximum(
                features.norms / self.landmarks.norms.max(), 1
            )
            lang_ids[chunk] = outputs.argmax(axis=1)
            scores[chunk] = 1 / np.exp(
                SHARPNESS * (outputs - outputs.max(axis=1, keepdims=True))
            ).sum(axis=1)
        has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
        labels = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(has_letter, lang_ids, len(self.languages))
        )
        return (
            batch.drop_columns(["text", "has_letter"])
            .append_column("lang_pred", labels)
            .append_column("score", pa.array(scores * has_letter))
        )


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 1000,
    landmarks: int = 256,
    penalty: float = 0.01,
) -> LanguageModel:
    """Fit a classifier for the ``lang`` column on at most ``docs_per_language`` full texts per language.

    The ``landmarks`` are split evenly across languages. Rows with a null id, a null language or no
    letters are ignored, and duplicate rows count once. If no rows remain, the model has no languages.
    Raises ``ValueError`` if the landmarks have more than ``MAX_LANDMARK_GRAMS`` n-grams in total.
    """
    labels = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(lang AS STRING) AS label"
    )
    sample = (
        sample_by_label(docs, labels, docs_per_language)
        .rows.where(HAS_LETTER)
        .select("label", "rank", "text")
    )
    order_by = f"length(text) > {LANDMARK_CHARACTERS}, rank"
    ranked = sample.selectExpr(
        "*", f"row_number() OVER (PARTITION BY label ORDER BY {order_by}) AS turn"
    )

    def serialize_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        ngrams = [grams_of(text).tobytes() for text in batch["text"].to_pylist()]
        return batch.select(["turn", "label"]).append_column(
            "grams", pa.array(ngrams, pa.binary())
        )

    languages = tuple(
        sorted(row.label for row in sample.select("label").distinct().collect())
    )
    if not languages:
        return LanguageModel((), GramSets.of([""]), np.zeros((1, 0)))
    landmark_docs = ranked.where(F.col("turn") <= max(landmarks // len(languages), 1))
    landmark_rows = sorted(
        map_slices(
            landmark_docs, serialize_ngrams, "turn int, label string, grams binary"
        ).collect()
    )
    basis = GramSets([np.frombuffer(row.grams, np.uint32) for row in landmark_rows])
    if basis.sizes.sum() > MAX_LANDMARK_GRAMS:
        raise ValueError(
            f"the landmarks have {basis.sizes.sum()} n-grams; at most {MAX_LANDMARK_GRAMS} are broadcast"
        )
    broadcast_basis = docs.sparkSession.sparkContext.broadcast(basis)
    n_landmarks = len(landmark_rows)

    def accumulate_normal_equations(batches: Batches) -> Batches:
        sums = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for batch in slice_batches(batches, max_rows=_BATCH_ROWS):
            kernel = GramSets.of(batch["text"].to_pylist()).kernel(
                broadcast_basis.value
            )
            targets = np.equal.outer(
                batch["label"].to_numpy(zero_copy_only=False),
                np.array(languages, object),
            )
            sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = map_batches(
        sample.coalesce(_FIT_TASKS), accumulate_normal_equations, "sums binary"
    ).collect()
    sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(n_landmarks, -1)
    # Whitening with the landmark kernel matrix reduces this to standard ridge regression and drops duplicate landmarks.
    eigenvalues, eigenvectors = np.linalg.eigh(basis.kernel(basis))
    whitener = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    gram = whitener.T @ sums[:, :n_landmarks] @ whitener
    moments = whitener.T @ sums[:, n_landmarks:]
    return LanguageModel(
        languages,
        basis,
        whitener @ np.linalg.solve(gram + penalty * np.eye(len(gram)), moments),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's most likely language, ``lang_pred``, along with its softmax ``score``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the alphabetically first language. Duplicate rows and rows with null ids are preserved.
    Long texts are not truncated. Empty input returns no rows, and extra columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    texts = repartition_small_input(select_doc_columns(docs)).selectExpr(
        "doc_id", "make_valid_utf8(text) AS text", f"{HAS_LETTER} AS has_letter"
    )
    return map_slices(
        texts,
        lambda batch: broadcast_model.value.predict(batch),
        "doc_id long, lang_pred string, score double",
    )
