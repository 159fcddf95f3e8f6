"""A toxicity classifier trained with weak supervision.

1. Lexicons learned from labelled documents, if any, are added to the given voters (labelling functions).
2. Every voter is applied to every document, and Spark counts the distinct vote patterns.
3. A label model estimates the voters' accuracies and correlations from those counts.
4. A sparse logistic regression on words and stems is fitted to the label model's posteriors, so it
   also generalises to terms that no voter covers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.llm.arrays import sigmoid
from tripclock.llm.label_model import LabelModel, fit_label_model
from tripclock.llm.sampling import binary_labels, sample_by_label
from tripclock.llm.tasks import map_slices, repartition_small_input, select_doc_columns
from tripclock.llm.voters import STANDARD_VOTERS, Voters, build_vocabulary
from tripclock.sources.scratch import materialize, scoped

# A document's votes are packed into an integer bitmask, and the label model gets one row per vote pattern.
MAX_VOTERS = 62
MAX_PATTERNS = 100_000
# Minimum fraction of a candidate term's occurrences in the sample that must be in toxic documents.
MIN_PRECISION = 0.75
# Log-likelihood ratio thresholds for a term to become a candidate, to enter a lexicon on its own
# evidence, and to enter one on its marginal gain in the greedy set cover.
MIN_EVIDENCE = 5.0
SURE_EVIDENCE = 25.0
COVER_EVIDENCE = 7.0

_COORDINATE_DESCENT_PASSES = 25


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression weights for ``voters`` followed by ``terms``, and the label model used in training."""

    voters: Voters
    terms: Sequence[str]
    weights: np.ndarray
    bias: float
    label_model: LabelModel
    label_voters: Voters

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        rows, features, _ = self.voters.features(texts, self.terms)
        return sigmoid(
            self.bias + np.bincount(rows, self.weights[features], len(texts))
        )


@dataclass(frozen=True)
class _Examples:
    """A training sample's labels, targets and text lengths, with the row indices and counts of each feature."""

    labels: np.ndarray
    targets: np.ndarray
    lengths: np.ndarray
    having: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def collect(
        cls, sample: DataFrame, voters: Voters, terms: Sequence[str]
    ) -> _Examples:
        num_features = len(voters.names) + len(terms)

        def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, features, counts = voters.features(batch["text"], terms)
            order = np.argsort(rows, kind="stable")
            offsets = np.searchsorted(rows[order], np.arange(len(batch) + 1))
            fields = [values[order].astype(np.int32) for values in (features, counts)]
            hits = pa.StructArray.from_arrays(fields, ["feature", "count"])
            return batch.drop_columns("text").append_column(
                "found", pa.ListArray.from_arrays(offsets, hits)
            )

        texts = sample.selectExpr(
            "label", "rank", "target", "length(text) AS length", "text"
        )
        schema = "label int, rank int, target double, length int, found array<struct<feature: int, count: int>>"
        table = (
            map_slices(texts, extract_features, schema)
            .toArrow()
            .sort_by([("label", "ascending"), ("rank", "ascending")])
        )
        hits = table["found"].combine_chunks()
        rows, (features, counts) = pc.list_parent_indices(hits).to_numpy(), map(
            np.asarray, hits.flatten().flatten()
        )
        order = np.argsort(features, kind="stable")
        feature_offsets = np.searchsorted(features[order], np.arange(num_features))
        feature_rows, counts = (
            np.split(values[order], feature_offsets)[1:]
            for values in (rows, counts.astype(float))
        )
        return cls(
            *(table[name].to_numpy() for name in ("label", "target", "length")),
            feature_rows,
            counts,
        )


def _toxic_base_rate(sample: DataFrame) -> float:
    """Estimate the probability that a random word in the sample is in a toxic text, clipped away from 0 and 1."""
    base_rate = sample.selectExpr(
        "try_divide(sum(target * length(text)), sum(length(text)))"
    ).first()[0]
    return float(np.clip(base_rate or 0, 1e-3, 0.6))


def _rank_discriminative_terms(sample: DataFrame, base_rate: float) -> dict[str, float]:
    """Return the terms strongly associated with a high ``target``, by descending log-likelihood ratio."""

    def count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms, (rows, term_ids, counts) = build_vocabulary(batch["text"])
        toxic = np.bincount(
            term_ids, counts * batch["target"].to_numpy()[rows], len(terms)
        )
        return pa.record_batch(
            {
                "term": terms,
                "toxic": toxic,
                "total": np.bincount(term_ids, counts, len(terms)),
            }
        )

    counts = map_slices(
        sample.select("text", "target"),
        count_terms,
        "term string, toxic double, total double",
    )
    non_toxic = "greatest(total - toxic, 1e-9)"
    llr_expr = f"toxic * ln(toxic / total / {base_rate}) + {non_toxic} * ln({non_toxic} / total / {1 - base_rate})"
    scored = (
        counts.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
        .where(f"total > 2 AND toxic >= {MIN_PRECISION} * total")
        .selectExpr("term", f"round({llr_expr}, 6) AS evidence")
    )
    return dict(
        sorted(
            scored.where(F.col("evidence") >= MIN_EVIDENCE).collect(),
            key=lambda row: (-row[1], row[0]),
        )
    )


def _greedy_cover(
    examples: _Examples, weights: np.ndarray, candidates: Sequence[int]
) -> list[int]:
    """Greedily select features by marginal gain to cover the examples with positive ``weights``.

    Words that only co-occur with abusive ones, as in duplicates of one toxic text, add no gain.
    """
    weights = weights.copy()
    gains = dict.fromkeys(candidates, np.inf)
    selected = []
    while gains:
        best = max(gains, key=gains.get)
        rows = examples.having[best]
        gain = weights[rows] @ examples.counts[best]
        if gain < COVER_EVIDENCE:
            del gains[best]
        elif gain < gains[best]:
            gains[best] = gain
        else:
            selected.append(best)
            weights[rows] = np.minimum(weights[rows], 0)
    return selected


def learn_lexicons(
    docs: DataFrame, labels: DataFrame, voters: Voters, docs_per_label: int
) -> dict[str, list[str]]:
    """Learn two lexicons per term type: high-confidence terms, and a set cover of the examples ``voters`` miss."""
    sample = sample_by_label(docs, labels, docs_per_label).rows.withColumn(
        "target", F.col("label").cast("double")
    )
    prior = _toxic_base_rate(sample)
    evidence = _rank_discriminative_terms(sample, prior)
    terms = dict(enumerate(evidence, len(voters.names)))
    examples = _Examples.collect(sample, voters, list(evidence))
    # A word is less likely to appear by chance in a shorter text.
    rel_lengths = (
        (examples.lengths + 1) * len(examples.lengths) / (examples.lengths + 1).sum()
    )
    weights = np.where(
        examples.labels == 1,
        -np.log(prior * rel_lengths.clip(0.5, 0.5 / prior)),
        2 * np.log(prior),
    )
    for rows in examples.having[: len(voters.names)]:
        weights[rows] = np.minimum(weights[rows], 0)
    lexicons = {}
    for num_wildcards, term_type in enumerate(("words", "stems", "repeated_stems")):
        candidates = [
            idx for idx, term in terms.items() if term.count("*") == num_wildcards
        ]
        lexicons[f"sure_{term_type}"] = [
            terms[idx] for idx in candidates if evidence[terms[idx]] >= SURE_EVIDENCE
        ]
        lexicons[f"covering_{term_type}"] = [
            terms[idx] for idx in _greedy_cover(examples, weights, candidates)
        ]
    return {name: lexicon for name, lexicon in lexicons.items() if lexicon}


def _sanitize_texts(docs: DataFrame) -> DataFrame:
    return repartition_small_input(select_doc_columns(docs)).selectExpr(
        "doc_id", "make_valid_utf8(text) AS text"
    )


def posterior_labels(
    docs: DataFrame, voters: Voters, labels: DataFrame
) -> tuple[DataFrame, LabelModel]:
    """Fit a label model, anchored by any ``labels``, and compute each document's toxicity posterior as ``target``."""
    num_voters = len(voters.names)
    if num_voters > MAX_VOTERS:
        raise ValueError(
            f"at most {MAX_VOTERS} voters, learned ones included, can vote"
        )

    def apply_voters(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, voter_ids, _ = voters.features(batch["text"])
        votes = np.zeros(len(batch), np.int64)
        np.bitwise_or.at(votes, rows, 1 << voter_ids)
        return pa.record_batch({"doc_id": batch["doc_id"], "votes": votes})

    votes = map_slices(_sanitize_texts(docs), apply_voters, "doc_id long, votes long")
    votes = materialize(votes.join(labels, "doc_id", "left"))
    label_counts = F.expr(
        "array(count_if(label = 0), count_if(label = 1), count_if(label IS NULL)) AS counts"
    )
    patterns = (
        votes.groupBy("votes")
        .agg(label_counts)
        .limit(MAX_PATTERNS + 1)
        .toArrow()
        .sort_by("votes")
    )
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(
            f"the voters give more than {MAX_PATTERNS} patterns of votes; merge some of them"
        )
    vote_matrix = patterns["votes"].to_numpy()[:, None] >> np.arange(num_voters) & 1
    model, posteriors = fit_label_model(
        vote_matrix, np.reshape(patterns["counts"].to_pylist(), (-1, 3))
    )
    posteriors = docs.sparkSession.createDataFrame(
        pa.table({"votes": patterns["votes"], "chance": posteriors})
    )
    return (
        votes.join(F.broadcast(posteriors), "votes").selectExpr(
            "doc_id", "chance AS target"
        ),
        model,
    )


def _fit_logistic(
    examples: _Examples, sample_weights: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit an L1-regularised logistic regression by Newton coordinate descent and return its weights and bias.

    Weights are constrained to be non-negative, so padding an insult with harmless words doesn't lower its score.
    """
    weights = np.zeros(len(examples.having))
    bias = 0.0
    logits = np.zeros(len(examples.targets))

    def newton_step(rows: np.ndarray | slice, penalty_gradient: float) -> float:
        probs = sigmoid(logits[rows])
        gradient = (
            sample_weights[rows] @ (examples.targets[rows] - probs) - penalty_gradient
        )
        return float(
            np.clip(
                gradient / (sample_weights[rows] @ (probs * (1 - probs)) + 0.1), -2, 4
            )
        )

    for _ in range(_COORDINATE_DESCENT_PASSES):
        for _ in range(3):
            delta = newton_step(slice(None), 0.1 * (bias + 3))
            bias, logits = bias + delta, logits + delta
        for feature, rows in enumerate(examples.having):
            delta = max(newton_step(rows, penalty), -weights[feature])
            weights[feature] += delta
            logits[rows] += delta
    return weights, bias


@scoped
def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Voters = STANDARD_VOTERS,
    docs_per_label: int = 5000,
    penalty: float = 0.5,
) -> ToxicityModel:
    """Train a toxicity model on the votes for all ``docs`` and, if provided, the binary ``labels.toxic`` column.

    The lexicons and the classifier are each fitted on at most ``docs_per_label`` documents per class.
    The classifier's targets are the label model's posteriors, even for labelled documents. Null labels
    are treated as unlabelled, rows with a null id only contribute to the label model's counts, and null
    texts are treated as empty. If there is no toxicity signal (e.g. an empty input), the model assigns
    every text the same low score.
    """
    gold_labels = (
        docs.sparkSession.createDataFrame([], "doc_id long, toxic int")
        if labels is None
        else labels
    )
    gold_labels = binary_labels(gold_labels, "toxic")
    learned_lexicons = (
        {}
        if labels is None
        else learn_lexicons(docs, gold_labels, voters, docs_per_label)
    )
    label_voters = Voters({**voters.lexicons, **learned_lexicons}, voters.patterns)
    posteriors, label_model = posterior_labels(docs, label_voters, gold_labels)

    sample = sample_by_label(
        docs,
        posteriors.withColumn("label", F.expr("int(target >= 0.5)")),
        docs_per_label,
    )
    ranked_terms = _rank_discriminative_terms(
        sample.rows, _toxic_base_rate(sample.rows)
    )
    terms = list(
        dict.fromkeys(
            [
                *ranked_terms,
                *(term for lexicon in learned_lexicons.values() for term in lexicon),
            ]
        )
    )
    examples = _Examples.collect(sample.rows, voters, terms)
    # Weight each example by the inverse sampling rate of its class.
    class_weights = np.array(
        [sample.totals.get(label, 1) / sample.drawn.get(label, 1) for label in (0, 1)]
    )
    weights, bias = _fit_logistic(
        examples, (class_weights / class_weights.min())[examples.labels], penalty
    )
    voter_weights, term_weights = np.split(weights, [len(voters.names)])
    selected_terms = [term for term, weight in zip(terms, term_weights) if weight]
    weights = np.concatenate([voter_weights, term_weights[term_weights > 0]])
    return ToxicityModel(
        voters, selected_terms, weights, bias, label_model, label_voters
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the probability that each document's full text is toxic, as a ``score`` from 0 to 1.

    Null or empty texts get the model's lowest score. Duplicate rows and rows with null ids are preserved.
    """

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "score": model.probabilities(batch["text"])}
        )

    return map_slices(_sanitize_texts(docs), score_batch, "doc_id long, score double")
