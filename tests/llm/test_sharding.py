"""Tests for k-d tree sharding: balance, row order and agreement with a sort-based reference."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support.assertions import assert_rows, collect_rows
from tripclock.llm import jobs, sharding
from tripclock.operators import lookups

SCHEMA = "doc_id long, text string, lang string, source string"


def assert_valid_placement(
    assignments: list[tuple], rows: list[tuple], num_shards: int
) -> None:
    """Assert that every row has a slot, slots are contiguous, and shards are as balanced as document sizes allow."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    assert Counter(row[:3] for row in assignments) == Counter(
        (n, len(data) + 1, zlib.crc32(data)) for n, data in encoded_docs
    )
    assert {row[3] for row in assignments} <= set(range(num_shards))
    mean_shard_size = sum(row[1] for row in assignments) / num_shards
    max_doc_size = max(row[1] for row in assignments)
    for shard in range(num_shards):
        shard_rows = [row for row in assignments if row[3] == shard]
        assert sorted(row[4] for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row[1] for row in shard_rows) - mean_shard_size) < max(
            max_doc_size, 0.005 * mean_shard_size
        )


def test_sample_data_is_split_into_sixteen_shards(spark, sample):
    assignments = jobs.shard_documents(spark, sample.folder)
    assert collect_rows(assignments.select("law", "grown_shard").distinct()) == [
        ("bytes", None)
    ]
    docs = jobs.read_table(spark, sample.folder, "documents")
    assert_valid_placement(
        collect_rows(assignments.drop("law", "grown_shard")), collect_rows(docs), 16
    )


def test_kd_tree_matches_reference_that_splits_on_widest_dimension(spark):
    rng = random.Random(1)
    xs, ys, sizes = (rng.sample(range(10, 1000), 300) for _ in range(3))
    axes = [
        [(value - min(coords)) / (max(coords) - min(coords)) for value in coords]
        for coords in (xs, ys, [*map(math.log, sizes)])
    ]

    def split_into_leaves(ids: list[int], num_leaves: int) -> list[list[int]]:
        if num_leaves == 1:
            return [ids]
        axis = max(
            axes,
            key=lambda coords: max(coords[n] for n in ids)
            - min(coords[n] for n in ids),
        )
        ids, target_size = (
            sorted(ids, key=axis.__getitem__),
            sum(sizes[n] for n in ids) * (num_leaves // 2) / num_leaves,
        )
        split = min(
            range(len(ids), -1, -1),
            key=lambda i: abs(sum(sizes[n] for n in ids[:i]) - target_size),
        )
        return split_into_leaves(ids[:split], num_leaves // 2) + split_into_leaves(
            ids[split:], num_leaves - num_leaves // 2
        )

    rows = [
        (n, "a" * (size - 1), x, y) for n, (size, x, y) in enumerate(zip(sizes, xs, ys))
    ]
    docs = documents(spark, rows, "doc_id long, text string, x int, y long")
    assignments = sharding.assign_shards(
        docs, sum(sizes) // 7 + 1, dimensions=["x", "y"], tolerance=0
    )
    expected = [
        (n, shard)
        for shard, ids in enumerate(split_into_leaves(list(range(300)), 7))
        for n in ids
    ]
    assert_rows(assignments.select("doc_id", "shard"), expected)


def test_sharding_splits_only_the_skewed_group_and_needs_no_python_workers(
    spark, monkeypatch
):
    rng = random.Random(2)
    texts = (
        [random_text(rng, 8)] * 1000
        + [random_text(rng, 3) for _ in range(500)] * 2
        + [random_text(rng, 12) for _ in range(1000)]
    )
    rows = [
        (n, text, rng.choice(["en", "fr", None]), rng.choice("aaabcd"))
        for n, text in enumerate(texts)
    ]
    docs = documents(spark, rows, SCHEMA)
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-python-here")
    assignments = collect_rows(sharding.assign_shards(docs, shards=4))
    shards_by_text = defaultdict(set)
    assert_valid_placement(assignments, rows, 4)
    for doc_id, _, _, shard, _ in assignments:
        shards_by_text[texts[doc_id]].add(shard)
    assert [
        text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1
    ] == [texts[0]]

    # The result must be the same with broadcasting disabled and the input repartitioned.
    monkeypatch.setattr(lookups, "BROADCAST_ROW_LIMIT", 0)
    assert_rows(sharding.assign_shards(docs.repartition(5), shards=4), assignments)


def test_edge_case_rows_are_written_to_shards_in_slot_order(spark, tmp_path):
    rows = [
        (*row, (None, math.nan, math.inf, 1e308, -1e308)[n % 5])
        for n, row in enumerate(edge_case_rows())
    ]
    docs = documents(spark, rows, "doc_id long, text string, size double")
    assignments = sharding.assign_shards(docs, shards=3, dimensions=["size", "a.b"])
    assert_valid_placement(collect_rows(assignments), rows, 3)
    sharding.write_shards(docs, assignments, str(tmp_path / "shards"))
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"),
        edge_case_rows(),
    )
    for folder in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(folder.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_empty_input_single_document_and_invalid_shard_count(spark):
    assert sharding.assign_shards(documents(spark, [], SCHEMA), shards=16).isEmpty()
    assert_rows(
        sharding.assign_shards(documents(spark, [(7, None)])), [(7, 1, 0, 0, 0)]
    )
    with pytest.raises(ValueError, match="positive"):
        sharding.assign_shards(documents(spark, []), shards=0)
