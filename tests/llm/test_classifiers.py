"""Tests for the language, quality and toxicity models: held-out accuracy, numerical correctness and edge cases."""

import random
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    documents,
    edge_case_rows,
    random_text,
    random_words,
)
from tests.support.assertions import assert_rows, collect_rows
from tests.support.tables import table
from tripclock.llm import jobs, language, quality, sampling, toxicity
from tripclock.llm.label_model import LabelModel, fit_label_model
from tripclock.llm.sampling import held_out, sample_by_label
from tripclock.llm.voters import STANDARD_VOTERS, Voters, find_terms

LANGUAGE_DOCS_SCHEMA = "doc_id long, text string, lang string"


def assert_scores_edge_cases(scored) -> dict:
    rows = collect_rows(scored.select("doc_id", "score"))
    assert sorted((doc_id for doc_id, _ in rows), key=str) == sorted(
        (doc_id for doc_id, _ in edge_case_rows()), key=str
    )
    assert all(0 <= score <= 1 for _, score in rows)
    scores = dict(rows)
    assert scores[1000] == pytest.approx(scores[1001], abs=1e-6)
    assert scores[1007] == pytest.approx(scores[1008], abs=1e-6)
    return scores


@pytest.mark.parametrize(
    ("job", "truth", "is_right", "accuracy"),
    [
        (jobs.predict_languages, "documents", "lang_pred = lang", 0.99),
        (jobs.classify_quality, "labels", "predicted = quality", 0.97),
        (jobs.classify_toxicity, "labels", "predicted = toxic", 0.97),
    ],
    ids=["language", "quality", "toxicity"],
)
def test_held_out_accuracy_on_sample(spark, sample, job, truth, is_right, accuracy):
    eval_df = (
        job(spark, sample.folder)
        .where("held_out")
        .join(jobs.read_table(spark, sample.folder, truth), "doc_id")
    )
    assert eval_df.selectExpr(f"avg(int({is_right}))").first()[0] >= accuracy


@pytest.mark.parametrize(
    "job",
    [jobs.predict_languages, jobs.classify_quality, jobs.classify_toxicity],
    ids=lambda job: job.__name__,
)
def test_held_out_labels_do_not_affect_scores(spark, tmp_path, job):
    rows = toxic_corpus(["idiot", "grumba", "grumbe"])[:60]
    results = []
    is_held_out = held_out(5, 0) if job is jobs.classify_quality else held_out(4, 2)
    for folder, flip_labels in (
        (tmp_path / "true", False),
        (tmp_path / "flipped", True),
    ):
        docs = table(spark, "doc_id long, text string", rows)
        label = ((docs.doc_id % 5 == 0) != (is_held_out & flip_labels)).cast("int")
        docs = docs.withColumns(
            {"lang": label.cast("string"), "quality": label, "toxic": label}
        ).toPandas()
        folder.mkdir()
        for name in ("documents", "labels"):
            docs.to_parquet(folder / f"{name}.parquet")
        results.append(job(spark, str(folder)))
    assert_rows(results[0], collect_rows(results[1]), 1e-6)


def test_sample_size_is_bounded_with_many_labels(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_SAMPLED", 700)
    # Each synthetic language uses one unique character.
    rows = [
        (n, chr(0x4E00 + n % 300) * (3 + n // 300), f"language {n % 300}")
        for n in range(900)
    ]
    docs = documents(spark, rows, LANGUAGE_DOCS_SCHEMA)
    assert (
        sample_by_label(
            docs, docs.selectExpr("doc_id", "lang AS label"), 1000
        ).rows.count()
        == 600
    )
    predictions = language.identify_languages(docs, language.fit_language_model(docs))
    assert_rows(
        predictions.select("doc_id", "lang_pred"), [(n, name) for n, _, name in rows]
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(doc_id, str(doc_id)) for doc_id in range(2000)] + [(5, "5")] * 500
    labels = table(
        spark,
        "doc_id long, label int",
        [(n, None if n == 1 else int(n < 10)) for n, _ in rows],
    )
    first, second = (
        sample_by_label(documents(spark, rows), labels.repartition(n), 20)
        for n in (1, 5)
    )
    assert (first.totals, first.drawn, first.rows.count()) == (
        {0: 1990, 1: 9},
        {0: 20, 1: 9},
        29,
    )
    assert_rows(first.rows, collect_rows(second.rows))
    assert spark.range(4000).toDF("doc_id").where(
        held_out(4, 2)
    ).count() == pytest.approx(1000, rel=0.1)


def spectrum(text: str) -> set[str]:
    padded = f" {text} "
    return {
        padded[start : start + size]
        for size in (1, 2, 3, 4)
        for start in range(len(padded) + 1 - size)
    }


def presence_kernel(texts: list[str], other_texts: list[str]) -> np.ndarray:
    rows = list(map(spectrum, texts))
    columns = list(map(spectrum, other_texts))
    return np.array(
        [[len(a & b) / np.sqrt(len(a) * len(b)) for b in columns] for a in rows]
    )


def test_model_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark, monkeypatch
):
    rng = random.Random(1)
    rows = [
        (n, random_text(rng, 6, name), name)
        for n, name in enumerate(sorted(SYLLABLES) * 8)
    ]
    model = language.fit_language_model(
        documents(spark, rows, LANGUAGE_DOCS_SCHEMA), landmarks=24, penalty=0.1
    )
    train_texts = [text for _, text, _ in rows]
    test_texts = [random_text(rng, 5, name) for name in SYLLABLES]
    dual_coef = np.linalg.solve(
        presence_kernel(train_texts, train_texts) + 0.1 * np.eye(24),
        np.tile(np.eye(3), (8, 1)),
    )
    for max_weights, block_size in product(
        (language.MAX_WEIGHTS, 0), (language._BLOCK_GRAMS, 50)
    ):
        monkeypatch.setattr(language, "MAX_WEIGHTS", max_weights)
        monkeypatch.setattr(language, "_BLOCK_GRAMS", block_size)
        outputs = replace(model).outputs(language.GramSets.of(test_texts))
        assert outputs == pytest.approx(
            presence_kernel(test_texts, train_texts) @ dual_coef, abs=1e-5
        )
    assert len(language.grams_of("Ab, ab")) == len(spectrum("ab  ab"))


def test_texts_with_many_ngrams_score_confidently_and_are_excluded_from_landmarks(
    spark, monkeypatch
):
    # Synthetic languages of random letters, so long texts have far more distinct n-grams than natural prose.
    rng = random.Random(3)
    alphabets = {
        "greek": "αβγδεζηθικλμνξοπρστυφχψω ",
        "latin": "abcdefghijklmnopqrstuvwxyz ",
    }

    def random_letters(name: str, count: int) -> str:
        return "".join(rng.choices(alphabets[name], k=count))

    rows = [
        (n, random_letters(name, 500), name)
        for n, name in enumerate(list(alphabets) * 10)
    ]
    long_rows = [
        (100 + n, random_letters(name, 2_000_000), name)
        for n, name in enumerate(alphabets)
    ]
    assert len(language.grams_of(long_rows[1][1])) == pytest.approx(
        len(spectrum(long_rows[1][1])), rel=1e-3
    )
    model = language.fit_language_model(
        documents(spark, rows + long_rows, LANGUAGE_DOCS_SCHEMA), landmarks=20
    )
    assert model.landmarks.sizes.max() < 2000
    predictions = language.identify_languages(
        documents(spark, long_rows, LANGUAGE_DOCS_SCHEMA), model
    )
    assert_rows(
        predictions.where("score > 0.99").select("doc_id", "lang_pred"),
        [(100, "greek"), (101, "latin")],
    )

    monkeypatch.setattr(language, "MAX_LANDMARK_GRAMS", 100)
    with pytest.raises(ValueError, match="at most"):
        language.fit_language_model(documents(spark, rows, LANGUAGE_DOCS_SCHEMA))


def test_language_id_handles_edge_cases_and_uses_full_text(spark):
    rng = random.Random(2)
    rows = [
        (n, random_text(rng, 20, name), name)
        for n, name in enumerate(list(SYLLABLES) * 20)
    ]
    rows += [
        (100, None, "north"),
        (101, "123", "digits"),
        (102, "kaka", None),
        (None, "kaka", "nobody"),
        rows[0],
    ]
    model = language.fit_language_model(documents(spark, rows, LANGUAGE_DOCS_SCHEMA))
    assert model.languages == ("east", "north", "south")
    predictions = language.identify_languages(documents(spark, edge_case_rows()), model)
    assert_scores_edge_cases(predictions)
    assert_rows(
        predictions.where("doc_id BETWEEN 1000 AND 1003"),
        [(n, "und", 0.0) for n in range(1000, 1004)],
    )
    long_prefix_docs = documents(
        spark, [(1, "kaka " * 20_000 + random_text(rng, 50, "east"))]
    )
    assert (
        language.identify_languages(long_prefix_docs, model).first().lang_pred == "east"
    )

    untrained = language.fit_language_model(documents(spark, [], LANGUAGE_DOCS_SCHEMA))
    assert_rows(
        language.identify_languages(documents(spark, [(1, "kaka")]), untrained),
        [(1, "und", 0.0)],
    )
    assert language.identify_languages(documents(spark, []), model).isEmpty()


def briefly_trained_network() -> quality.QualityNetwork:
    rng = np.random.default_rng(0)
    network = replace(
        quality.QualityNetwork.untrained(rng),
        output=rng.normal(size=quality.HIDDEN_UNITS),
    )
    return quality.QualityNetwork(*(array.astype(float) for array in network.arrays()))


def test_network_gradients_match_finite_differences():
    network = briefly_trained_network()
    rng = np.random.default_rng(1)
    chunks = rng.integers(
        257, size=(3, 2, 2, quality.BLOCK_BYTES + quality.FILTER_WIDTH - 1)
    )
    batch = (chunks, np.array([0, 1, 1]), rng.integers(2, size=(6, quality.FILTERS)))
    loss, gradients = network.loss_gradients(*batch)
    for index, (array, gradient) in enumerate(zip(network.arrays(), gradients)):
        step = 1e-7 * rng.normal(size=array.shape)
        arrays = network.arrays()
        arrays[index] = array + step
        perturbed_loss, _ = quality.QualityNetwork(*arrays).loss_gradients(*batch)
        assert perturbed_loss - loss == pytest.approx(np.sum(gradient * step), rel=1e-3)


def reference_score(network: quality.QualityNetwork, text: str) -> float:
    size = quality.BLOCK_BYTES
    width = quality.FILTER_WIDTH
    data = list(text.encode())
    padded = data + [256] * (size + width)
    starts = [
        min(start, max(len(data) - size, 0))
        for start in range(0, max(len(data), 2 * size), size)
    ]
    logits = []
    for pair in zip(starts, starts[1:]):
        positions = [start + offset for start in pair for offset in range(size)]
        windows = [
            np.concatenate(
                [network.embedding[byte] for byte in padded[pos : pos + width]]
            )
            for pos in positions
        ]
        pooled = network.filter_bias + [
            max(window @ kernel for window in windows) for kernel in network.filters.T
        ]
        activations = [
            max(np.dot(pooled, weights) + bias, 0)
            for weights, bias in zip(network.hidden.T, network.hidden_bias)
        ]
        logits.append(np.dot(activations, network.output))
    return 1 / (1 + np.exp(-np.mean(logits) - network.output_bias[0]))


def test_scores_match_reference_forward_pass():
    network = briefly_trained_network()
    long_text = random_text(random.Random(1), 99)
    texts = ["", "é", *(long_text[:size] for size in (128, 129, 256, 600))]
    assert network.probabilities(pa.array(texts)) == pytest.approx(
        [reference_score(network, text) for text in texts]
    )


def test_distributed_gradients_and_chunk_sampling_cover_full_texts(spark):
    network = briefly_trained_network()
    rng = random.Random(7)
    rows = [
        (int(n == 0), n, random_text(rng, size)) for n, size in enumerate([1500, 0, 30])
    ]
    sample = table(spark, "label int, rank int, text string", rows).repartition(2)
    label_counts = {0: 2, 1: 1}

    def compute_loss(model: quality.QualityNetwork) -> float:
        probabilities = model.probabilities(pa.array([text for _, _, text in rows]))
        return -np.log(probabilities[0]) / 2 - np.log(1 - probabilities[1:]).sum() / 4

    for index, gradient in enumerate(
        quality.summed_gradients(network, sample, label_counts)
    ):
        arrays = network.arrays()
        step = 1e-7 * np.random.default_rng(index).normal(size=arrays[index].shape)
        arrays[index] = arrays[index] + step
        assert compute_loss(quality.QualityNetwork(*arrays)) - compute_loss(
            network
        ) == pytest.approx(gradient @ step.ravel(), rel=1e-3)
    blocks = quality.split_into_blocks(pa.array([rows[0][2]]))[0]
    sampled = quality.sample_chunks(sample, label_counts, 1000, seed=0)[1]
    assert len(blocks) > 80 and set(
        map(tuple, sampled.reshape(-1, blocks.shape[1]))
    ) == set(map(tuple, blocks))


def test_score_depends_on_every_byte_and_ignores_adjacent_texts():
    network = briefly_trained_network()
    text = "a" * 700
    mutated_texts = [text[:pos] + "#" + text[pos + 1 :] for pos in range(len(text))]
    scores = network.probabilities(pa.array([text, *mutated_texts, "", text]))
    assert (scores[1:-2] != scores[0]).all() and scores[-1] == pytest.approx(
        scores[0], abs=1e-12
    )


def test_quality_model_handles_edge_cases_and_missing_classes(spark):
    rng = random.Random(3)
    rows = [
        (n, random_text(rng, 60).replace(" ", " " if n % 2 else "$$ "))
        for n in range(60)
    ] + [(60, None)]
    labels = [
        *((n, n % 2) for n in range(61)),
        (1, 1),
        (2, None),
        (None, 1),
        (3, 7),
        (999, 0),
    ]
    docs = documents(spark, rows)
    labels = documents(spark, labels, "doc_id long, quality int")
    network = quality.fit_quality_network(docs, labels, steps=80)
    scores = assert_scores_edge_cases(
        quality.score_quality(documents(spark, edge_case_rows()), network)
    )
    assert (
        scores[1006]
        > 0.9
        > 0.1
        > network.probabilities(pa.array([random_text(rng, 500).replace(" ", "$$ ")]))[
            0
        ]
    )

    for label_filter, prior in (("false", 0.5), ("quality = 1", 31 / 32)):
        untrained = quality.fit_quality_network(docs, labels.where(label_filter))
        assert untrained.probabilities(pa.array(["a", None])) == pytest.approx(
            [prior, prior]
        )
    assert quality.score_quality(documents(spark, []), network).isEmpty()


def test_label_model_recovers_accuracies_and_duplicate_voters_without_labels():
    rng = np.random.default_rng(4)
    true_labels = rng.random(50_000) < 0.2
    recalls = np.array([0.9, 0.7, 0.5, 0.6, 0.3])
    votes = rng.random((len(true_labels), 5)) < np.where(
        true_labels[:, None], recalls, [0.02, 0.05, 0.01, 0.1, 0.1]
    )
    patterns, counts = np.unique(
        votes[:, [0, 1, 2, 3, 4, 4, 4]].astype(int), axis=0, return_counts=True
    )
    model, posteriors = fit_label_model(
        patterns, np.outer(counts, [0, 0, 1]), rounds=200
    )
    assert model.positive_share == pytest.approx(0.2, abs=0.02)
    assert model.firing[1, :4].mean(axis=1) == pytest.approx(recalls[:4], abs=0.05)
    assert {*model.parents[5:]} <= {4, 5}
    assert posteriors[(patterns == [0, 0, 0, 0, 1, 1, 1]).all(axis=1)] < 0.1


def test_posteriors_match_joint_distribution_and_labels_identify_weak_positives():
    rng = np.random.default_rng(8)
    classes = rng.choice(3, 20_000, p=[0.85, 0.1, 0.05])
    votes = (
        rng.random((len(classes), 5))
        < np.array([[0.01] * 5, [0.95] * 5, [0.01, 0.01, 0.01, 0.01, 0.9]])[classes]
    )
    votes[:, 1] = votes[:, 0] ^ (rng.random(len(classes)) < 0.002)
    patterns = np.array(list(product((0, 1), repeat=5)))
    labels = np.where(np.arange(len(classes)) < 2000, classes > 0, 2)
    counts = np.array(
        [
            np.bincount(labels[(votes == pattern).all(axis=1)], minlength=3)
            for pattern in patterns
        ]
    )
    model, posteriors = fit_label_model(patterns, counts)

    joint = np.tile(model.shares, (len(patterns), 1))
    for (row, pattern), class_id, voter in product(
        enumerate(patterns), range(3), range(5)
    ):
        vote_prob = model.firing[class_id, voter, pattern[model.parents[voter]]]
        joint[row, class_id] *= vote_prob if pattern[voter] else 1 - vote_prob
    assert joint.sum() == pytest.approx(1) and posteriors == pytest.approx(
        1 - joint[:, 0] / joint.sum(axis=1)
    )
    assert (
        model.parents[1] == 0 and posteriors[0b00001] > 0.7 > 0.1 > posteriors[0b11000]
    )


def test_term_and_pattern_matching():
    texts = pa.array(
        ["Idiots, “IDIOT”!", "idiom idiom", None, "Shut up, you sh*t", "Ödnis"]
    )
    vocabulary = ["idiot", "idio*", "idio**", "ödni*"]
    rows, term_indices, _ = find_terms(texts, vocabulary)
    assert sorted(zip(rows, term_indices)) == [(0, 0), (0, 1), (0, 2), (1, 1), (4, 3)]
    rows, voter_indices, _ = STANDARD_VOTERS.features(texts)
    names = np.take(STANDARD_VOTERS.names, voter_indices)
    assert sorted(zip(rows, names)) == [
        (0, "insults"),
        (3, "dismissal"),
        (3, "masked_words"),
    ]


def toxic_corpus(insults: list[str]) -> list[tuple]:
    """Generate a corpus in which every fifth document contains three of the ``insults``."""
    rng = random.Random(5)
    return [
        (n, " ".join(random_words(rng, 40) + rng.sample(insults, 3 * (n % 5 == 0))))
        for n in range(600)
    ]


def test_classifier_learns_out_of_lexicon_insult_without_labels(spark):
    rows = toxic_corpus(["idiot", "stupid", "disgusting", "bullshit", "snorkwit"])
    model = toxicity.fit_toxicity_model(documents(spark, rows))
    scores = model.probabilities(
        pa.array([text for _, text in rows] + ["snorkwit", "kaka"])
    )
    assert ((scores[:-2] >= 0.3) == (np.arange(600) % 5 == 0)).all() and scores[
        -2
    ] > 2 * scores[-1]


def test_classifier_learns_stems_from_labels_without_predefined_voters(spark):
    rows = toxic_corpus([f"grumb{suffix}" for suffix in "abcdefgh"])
    labels = [
        *((n, int(n % 5 == 0)) for n in range(200)),
        (0, 1),
        (201, None),
        (None, 1),
    ]
    docs = documents(spark, rows + edge_case_rows())
    model = toxicity.fit_toxicity_model(
        docs, documents(spark, labels, "doc_id long, toxic int"), Voters()
    )
    scores = model.probabilities(
        pa.array(
            [text for _, text in rows] + [f"{edge_case_rows()[6][1]} grumbx grumby"]
        )
    )
    assert ((scores >= 0.3) == (np.arange(601) % 5 == 0)).all()
    scores = assert_scores_edge_cases(
        toxicity.score_toxicity(documents(spark, edge_case_rows()), model)
    )
    assert max(scores.values()) < 0.3


def test_labels_affect_classifier_only_through_label_model(spark, monkeypatch):
    rows = toxic_corpus(["idiot", "stupid", "disgusting"])
    labels = documents(
        spark, [(n, int(n % 5 == 0)) for n, _ in rows], "doc_id long, toxic int"
    )
    monkeypatch.setattr(
        LabelModel, "posterior", lambda model, votes: np.full(len(votes), 0.5)
    )
    model = toxicity.fit_toxicity_model(documents(spark, rows), labels)
    assert model.probabilities(pa.array([text for _, text in rows])) == pytest.approx(
        0.5, abs=0.02
    )


def test_toxicity_score_is_low_when_trained_on_empty_tables(spark):
    model = toxicity.fit_toxicity_model(
        documents(spark, []), documents(spark, [], "doc_id long, toxic int")
    )
    assert (
        toxicity.score_toxicity(documents(spark, [(1, "kaka")]), model).first().score
        < 0.1
    )
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()
