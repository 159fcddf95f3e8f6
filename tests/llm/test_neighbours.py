"""Tests for approximate nearest neighbour search against brute-force inner product search."""

import math

import numpy as np
import pytest

from tests.llm.corpus import documents
from tests.support.assertions import assert_rows, collect_rows
from tripclock.llm import clusters, jobs
from tripclock.llm.hnsw import NO_NODE, HnswGraph
from tripclock.llm.neighbours import NeighbourIndex

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def exact_neighbours(vectors: dict, query_ids: list, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        query = np.array(vectors[query_id], float)
        scores = [
            (-(query * vector).sum(), n)
            for n, vector in vectors.items()
            if n != query_id and len(vector) == len(query)
        ]
        rows += [
            (query_id, rank, n, -float(score))
            for rank, (score, n) in enumerate(sorted(scores)[:k], start=1)
        ]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


@pytest.mark.parametrize("kind", ["random", "clustered", "uneven lengths"])
def test_single_hnsw_graph_has_high_recall(kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3100, 64))
    if kind == "clustered":
        vectors = (
            0.05 * vectors + rng.normal(size=(12, 64))[rng.integers(12, size=3100)]
        )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if kind == "uneven lengths":
        vectors *= rng.lognormal(0, 0.5, (3100, 1))
    graph = HnswGraph.build(vectors[100:], degree=24, beam=100)
    assert graph.sizes == [3000, 125, 5] and graph.neighbours.shape == (
        3000 * 48 + 130 * 24,
    )
    for node, links in (entry for layer in graph.layers for entry in enumerate(layer)):
        assert len({node, *links[links != NO_NODE]}) == 1 + (links != NO_NODE).sum()
    ((_, actual),) = graph.search(vectors[:100], beam=200)
    expected = np.argsort(-vectors[:100] @ vectors[100:].T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected_ids, actual_ids[:20]).mean()
                for expected_ids, actual_ids in zip(expected, actual)
            ]
        )
        >= 0.97
    )


def test_results_merge_across_shards_and_query_blocks_with_many_duplicate_vectors(
    spark,
):
    matrix = np.random.default_rng(1).normal(size=(900, 16)).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings = documents(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    index = NeighbourIndex.build(embeddings, shard_rows=250)
    actual = index.search(
        embeddings.where("vec_id % 20 = 0"), k=10, recall=1, block_rows=20
    )
    shard_sizes = [len(shard.vec_ids) // 8 for shard in index.graphs.collect()]
    assert sum(shard_sizes) == 900 and max(shard_sizes) <= 275
    assert_rows(actual, exact_neighbours(vectors, list(range(0, 900, 20)), 10), 1e-12)


def test_probe_count_stays_nearly_constant_as_clustered_data_grows(spark, monkeypatch):
    monkeypatch.setattr(clusters, "BLOCK_ROWS", 2000)
    probe_counts = []
    for count in (1200, 6000):
        rng = np.random.default_rng(count)
        matrix = rng.normal(size=(count // 40, 24))[
            np.arange(count) // 40
        ] + 0.3 * rng.normal(size=(count, 24))
        matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(
            np.float32
        )
        embeddings = documents(spark, enumerate(matrix.tolist()), EMBEDDINGS_SCHEMA)
        index = NeighbourIndex.build(embeddings, shard_rows=90)
        queries = embeddings.where("vec_id % 20 = 0")
        assert len(index.levels) == 1 + (count > 90 * clusters.FAN_OUT)
        nearest = np.argsort(-matrix[::20] @ matrix.T)[:, 1:11]
        expected = [
            (20 * row, None, vec_id)
            for row, vec_ids in enumerate(nearest.tolist())
            for vec_id in vec_ids
        ]
        assert recall(collect_rows(index.search(queries, k=10)), expected) >= 0.9
        probe_counts.append(index.probes_for(queries, k=10, recall=0.95))
    assert (
        probe_counts[1] <= probe_counts[0] + 1
        and 20 * probe_counts[1] < index.graphs.count()
    )


def test_search_probes_enough_shards_to_meet_recall_on_unclustered_data(spark):
    vectors = dict(
        enumerate(
            np.random.default_rng(2).normal(size=(1000, 32)).astype(np.float32).tolist()
        )
    )
    embeddings = documents(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    index = NeighbourIndex.build(embeddings, shard_rows=80)
    queries = embeddings.where("vec_id % 20 = 0")
    assert (
        recall(
            collect_rows(index.search(queries)),
            exact_neighbours(vectors, list(range(0, 1000, 20)), 20),
        )
        >= 0.94
    )
    # A single cell holds fewer than k=100 rows, so each query must probe additional cells.
    assert index.search(queries, k=100, recall=0.01).count() == 50 * 100


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid = {
        1: [1.0, 0.0],
        2: [-2.0, 1.0],
        3: [1.0, 0.0],
        4: [2.0**120, 2.0**-120],
        5: [1.0, 2.0, 3.0],
    }
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    rows = [
        *valid.items(),
        (1, valid[1]),
        (None, [1.0, 1.0]),
        *enumerate(invalid, start=10),
    ]
    embeddings = documents(spark, rows, EMBEDDINGS_SCHEMA)
    assert_rows(
        NeighbourIndex.build(embeddings).search(embeddings),
        exact_neighbours(valid, list(valid), 20),
    )
    assert_rows(
        NeighbourIndex.build(embeddings, 2).search(embeddings),
        exact_neighbours(valid, list(valid), 20),
    )

    empty_df = documents(spark, [], EMBEDDINGS_SCHEMA)
    assert NeighbourIndex.build(empty_df).search(embeddings).isEmpty()
    assert NeighbourIndex.build(embeddings).search(empty_df).isEmpty()


def test_recall_on_sample_data(spark, sample):
    vectors = dict(
        collect_rows(
            jobs.read_table(spark, sample.folder, "embeddings").select(
                "vec_id", "embedding"
            )
        )
    )
    expected = exact_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        recall(collect_rows(jobs.search_neighbours(spark, sample.folder)), expected)
        >= 0.99
    )
