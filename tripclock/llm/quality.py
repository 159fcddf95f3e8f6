"""Document quality from a small convolutional network over bytes.

A text is covered by chunks of 256 bytes that overlap by half. Learned filters slide over the
embedded bytes and are max-pooled within each chunk. A hidden layer turns that into the chunk's
log-odds, and their mean over all chunks gives the document's probability.

Training takes many small steps on chunks that tasks draw from anywhere in the sampled texts. It ends
with a few steps on the exact gradient of all chunks of all those texts, which the tasks add up.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tripclock.llm.arrays import buffers, expand_ranges, lengths_to_offsets, sigmoid
from tripclock.llm.sampling import binary_labels, sample_by_label
from tripclock.llm.tasks import (
    Batches,
    map_batches,
    map_slices,
    slice_batches,
    repartition_small_input,
    select_doc_columns,
)
from tripclock.sources.scratch import cached, scoped

# A chunk is two neighbouring blocks, so each position is convolved once and pooled into two chunks.
BLOCK_BYTES = 128
FILTER_WIDTH = 6
FILTERS = 32
EMBEDDING_SIZE = 8
HIDDEN_UNITS = 32

_PADDING = 256
_BLOCK_SPAN = BLOCK_BYTES + FILTER_WIDTH - 1
_BLOCKS_PER_STEP = 64
_BATCH_DOCS, _BATCH_CHUNKS = 32, 2
_GRADIENT_TASKS = 16
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05
_DROPOUT = 0.25
# A step on the exact gradient takes the one of these rates that leaves the least loss.
_PASS_LEARNING_RATES = (0, 0.03, 0.1, 0.3)


def split_into_blocks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that cover every byte, at least two per text, and each text's offset among them.

    A block also holds the bytes that its last filter position sees. The last block of a text ends
    with the text, so only short texts are mostly padding.
    """
    data, bounds = buffers(texts)
    sizes = np.diff(bounds)
    counts = np.maximum(-(-sizes // BLOCK_BYTES), 2)
    padded = np.insert(
        data.astype(np.uint16), np.repeat(bounds[1:], _BLOCK_SPAN), _PADDING
    )
    within = BLOCK_BYTES * expand_ranges(np.zeros_like(counts), counts)
    within = np.minimum(within, np.repeat(np.maximum(sizes - BLOCK_BYTES, 0), counts))
    starts = (
        np.repeat(bounds[:-1] + _BLOCK_SPAN * np.arange(len(sizes)), counts) + within
    )
    return sliding_window_view(padded, _BLOCK_SPAN)[starts], lengths_to_offsets(counts)


@dataclass(frozen=True)
class QualityNetwork:
    """The network's weights."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, random: np.random.Generator) -> QualityNetwork:
        """Random filters under a zero output layer, which scores every text one half."""

        def layer(inputs: int, outputs: int) -> np.ndarray:
            return random.normal(0, inputs**-0.5, (inputs, outputs))

        weights = (
            random.normal(0, 1, (_PADDING + 1, EMBEDDING_SIZE)),
            layer(FILTER_WIDTH * EMBEDDING_SIZE, FILTERS),
            # The largest of a chunk's standard normal responses is about this far above zero.
            np.full(FILTERS, -2.5),
            layer(FILTERS, HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def _responses(self, blocks: np.ndarray) -> np.ndarray:
        """Each filter's response at each position, indexed by position, block and filter."""
        embedded = self.embedding.take(blocks, axis=0).reshape(len(blocks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ].swapaxes(0, 1)
        return (windows.reshape(-1, len(self.filters)) @ self.filters).reshape(
            BLOCK_BYTES, len(blocks), -1
        )

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        blocks, offsets = split_into_blocks(texts)
        steps = range(0, len(blocks), _BLOCKS_PER_STEP)
        peaks = np.concatenate(
            [
                self._responses(blocks[at : at + _BLOCKS_PER_STEP]).max(axis=0)
                for at in steps
            ]
        )
        chunks = np.diff(offsets) - 1
        firsts = expand_ranges(offsets[:-1], chunks)
        logits = (
            self._activations(
                np.maximum(peaks[firsts], peaks[firsts + 1]) + self.filter_bias
            )
            @ self.output
        )
        return sigmoid(
            np.add.reduceat(logits.astype(float), lengths_to_offsets(chunks)[:-1])
            / chunks
            + self.output_bias
        )

    def _forward(
        self, chunks: np.ndarray, mask: np.ndarray | int
    ) -> tuple[np.ndarray, Callable[[np.ndarray], list]]:
        """Each chunk's log-odds, and a function from the loss's derivatives by those to its gradients."""
        blocks = chunks.reshape(-1, _BLOCK_SPAN)
        count = chunks.size // (2 * _BLOCK_SPAN)
        responses = (
            self._responses(blocks)
            .reshape(BLOCK_BYTES, count, 2, -1)
            .transpose(1, 3, 2, 0)
        )
        responses = responses.reshape(count, -1, 2 * BLOCK_BYTES)
        peaks = responses.argmax(axis=2)
        pooled = (
            np.take_along_axis(responses, peaks[..., None], 2)[..., 0]
            + self.filter_bias
        ) * mask
        active = self._activations(pooled)

        def backward(d_logits: np.ndarray) -> list:
            d_logits = d_logits.astype(active.dtype)
            d_active = np.outer(d_logits, self.output) * (active > 0)
            d_pooled = d_active @ self.hidden.T * mask
            # Only the window at each peak has any effect.
            half, position = np.divmod(peaks, BLOCK_BYTES)
            rows = 2 * np.arange(count)[:, None] + half
            seen = blocks[
                rows[..., None], position[..., None] + np.arange(FILTER_WIDTH)
            ]
            d_filters = np.einsum(
                "cfw,cf->wf", self.embedding[seen].reshape(*peaks.shape, -1), d_pooled
            )
            d_seen = (d_pooled[..., None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
            d_embedding = np.stack(
                [np.bincount(seen.ravel(), part, _PADDING + 1) for part in d_seen.T],
                axis=1,
            )
            d_hidden = pooled.T @ d_active
            d_output = active.T @ d_logits
            return [
                d_embedding,
                d_filters,
                d_pooled.sum(0),
                d_hidden,
                d_active.sum(0),
                d_output,
                d_logits.sum(),
            ]

        return active @ self.output + self.output_bias, backward

    def loss_gradients(
        self, chunks: np.ndarray, labels: np.ndarray, mask: np.ndarray
    ) -> tuple[float, list]:
        """The mean log loss and its gradient for each of :meth:`arrays`.

        ``chunks`` is indexed by document, chunk, block and byte. ``mask`` scales the pooled filters.
        """
        each, backward = self._forward(chunks, mask)
        logits = each.reshape(len(labels), -1).mean(axis=1)
        gradients = backward(
            np.repeat(sigmoid(logits) - labels, chunks.shape[1]) / len(each)
        )
        return float(np.mean(np.logaddexp(0, logits) - labels * logits)), gradients

    def text_gradient(
        self, texts: pa.Array, labels: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """The gradient of the weighted log losses of whole texts, for all :meth:`arrays` in one row."""
        blocks, offsets = split_into_blocks(texts)
        counts = np.diff(offsets) - 1
        firsts = expand_ranges(offsets[:-1], counts)
        d_logits = np.repeat(
            weights * (self.probabilities(texts) - labels) / counts, counts
        )
        total = 0.0
        for part in (
            slice(at, at + _BLOCKS_PER_STEP)
            for at in range(0, len(firsts), _BLOCKS_PER_STEP)
        ):
            _, backward = self._forward(blocks[firsts[part, None] + np.arange(2)], 1)
            total = total + np.concatenate(backward(d_logits[part]), axis=None)
        return total


class _Adam:
    """Adam's steps on a network's arrays, in place."""

    def __init__(self, network: QualityNetwork) -> None:
        self._arrays, self._steps = network.arrays(), 0
        self._moments = [
            (np.zeros_like(array), np.zeros_like(array)) for array in self._arrays
        ]

    def scaled(self, gradients: Sequence[np.ndarray]) -> list[np.ndarray]:
        """``gradients`` in units of the recent steps' gradients."""
        sizes = (
            np.sqrt(square / (1 - 0.99**self._steps)) + 1e-6
            for _, square in self._moments
        )
        return [
            np.float32(gradient).reshape(size.shape) / size
            for gradient, size in zip(gradients, sizes)
        ]

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        self._steps += 1
        for gradient, (mean, square) in zip(gradients, self._moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
        directions = self.scaled(
            [mean / (1 - 0.9**self._steps) for mean, _ in self._moments]
        )
        for array, direction in zip(self._arrays, directions):
            array -= rate * (direction + _WEIGHT_DECAY * (array.ndim > 1) * array)


def sample_chunks(
    sample: DataFrame, sizes: Mapping[int, int], draws: int, seed: int
) -> list[np.ndarray]:
    """For each label, at least ``draws`` pairs of chunks. Each is drawn anew from all chunks of one of its texts."""

    def draw(batches: Batches) -> Batches:
        for row in (
            batch.slice(place, 1) for batch in batches for place in range(len(batch))
        ):
            (blocks, _), label, rank = (
                split_into_blocks(row["text"]),
                row["label"][0].as_py(),
                row["rank"][0].as_py(),
            )
            shape = (-(-draws // sizes[label]), _BATCH_CHUNKS, 1)
            firsts = np.random.default_rng([seed, label, rank]).integers(
                len(blocks) - 1, size=shape
            )
            chunks = blocks[firsts + np.arange(2)].tobytes()
            yield row.select(["label", "rank"]).append_column(
                "chunks", pa.array([chunks])
            )

    drawn = (
        map_batches(sample, draw, "label int, rank int, chunks binary")
        .toArrow()
        .sort_by("rank")
    )
    per_label = (
        drawn["chunks"].filter(drawn["label"].to_numpy() == label).combine_chunks()
        for label in (0, 1)
    )
    return [
        buffers(own)[0].view(np.uint16).reshape(-1, _BATCH_CHUNKS, 2, _BLOCK_SPAN)
        for own in per_label
    ]


def _class_balanced_sum(
    sample: DataFrame, sizes: Mapping[int, int], figures: Callable[..., np.ndarray]
) -> np.ndarray:
    """Have tasks add up ``figures`` of texts, labels and weights. Both labels weigh a half in all."""
    weights = np.array([0.5 / sizes[label] for label in (0, 1)])

    def add_up(batches: Batches) -> Batches:
        labelled = (
            (batch["text"], batch["label"].to_numpy())
            for batch in slice_batches(batches)
        )
        total = sum(
            (figures(texts, labels, weights[labels]) for texts, labels in labelled),
            np.zeros(1),
        )
        yield pa.record_batch({"total": [total.tobytes()]})

    return sum(
        np.frombuffer(part.total)
        for part in map_batches(sample, add_up, "total binary").collect()
    )


def summed_gradients(
    network: QualityNetwork, sample: DataFrame, sizes: Mapping[int, int]
) -> list[np.ndarray]:
    """The gradients of the mean log loss of all whole texts, for each of the network's arrays."""
    ends = np.cumsum([array.size for array in network.arrays()])
    return np.split(
        _class_balanced_sum(sample, sizes, network.text_gradient), ends[:-1]
    )


def _select_best_network(
    networks: Sequence[QualityNetwork], sample: DataFrame, sizes: Mapping[int, int]
) -> QualityNetwork:
    """The network with the least log loss on all whole texts."""

    def losses(texts: pa.Array, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
        errors = np.abs([network.probabilities(texts) - labels for network in networks])
        return -np.log1p(1e-15 - errors) @ weights

    return networks[np.argmin(_class_balanced_sum(sample, sizes, losses))]


def train_network(
    sample: DataFrame, steps: int, passes: int, seed: int
) -> QualityNetwork:
    """Minimise the log loss with Adam: in ``steps`` on batches with both labels equally, then in whole ``passes``."""
    random = np.random.default_rng(seed)
    sizes = dict(sample.groupBy("label").count().collect())
    network = QualityNetwork.untrained(random)
    half = _BATCH_DOCS // 2
    if len(sizes) < 2:
        return network
    optimiser = _Adam(network)
    drawn = sample_chunks(sample, sizes, steps * half, seed)
    turns = [
        random.permutation(len(own))[: steps * half].reshape(steps, half)
        for own in drawn
    ]
    for step in range(steps):
        batch = np.concatenate([own[turn[step]] for own, turn in zip(drawn, turns)])
        kept = random.random((_BATCH_DOCS * _BATCH_CHUNKS, FILTERS)) > _DROPOUT
        _, gradients = network.loss_gradients(
            batch, np.repeat([0, 1], half), kept / np.float32(1 - _DROPOUT)
        )
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / steps))
    for _ in range(passes):
        moves = list(
            zip(
                network.arrays(),
                optimiser.scaled(summed_gradients(network, sample, sizes)),
            )
        )
        tried = [
            QualityNetwork(*(array - rate * move for array, move in moves))
            for rate in _PASS_LEARNING_RATES
        ]
        network = _select_best_network(tried, sample, sizes)
    return network


@scoped
def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_label: int = 1500,
    steps: int = 800,
    passes: int = 2,
    seed: int = 0,
) -> QualityNetwork:
    """Learn the 0 or 1 in ``labels.quality`` from the whole texts of at most ``docs_per_label`` documents of each.

    Null labels and ids teach nothing, and a null text is an empty one. Unless both labels occur,
    every text gets the smoothed share of label 1 as its score: one half if there are no labels.
    """
    sample = sample_by_label(docs, binary_labels(labels, "quality"), docs_per_label)
    # A fixed order makes the sums the same on any cluster.
    rows = cached(
        sample.rows.repartition(_GRADIENT_TASKS, "doc_id").sortWithinPartitions(
            "doc_id"
        )
    )
    network = train_network(rows, steps, passes, seed)
    # The labels weighed the same, so their true odds are put back.
    odds = (sample.totals.get(1, 0) + 1) / (sample.totals.get(0, 0) + 1)
    return replace(network, output_bias=network.output_bias + np.float32(np.log(odds)))


def score_quality(docs: DataFrame, network: QualityNetwork) -> DataFrame:
    """Give each row's whole text a ``score`` from 0 to 1, the probability that it is of good quality.

    A null text scores as an empty one. Repeated rows and null ids each keep their row.
    """

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "score": network.probabilities(batch["text"])}
        )

    return map_slices(
        repartition_small_input(select_doc_columns(docs)),
        score,
        "doc_id long, score double",
    )
