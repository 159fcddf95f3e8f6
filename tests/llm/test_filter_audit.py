"""Tests for the filter order audit against a set-based reference that applies filters sequentially."""

import random
from bisect import bisect_left
from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import documents, edge_case_rows
from tests.support.assertions import assert_rows, collect_rows
from tripclock.llm import filter_audit, postings

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
ID_LISTS = st.sets(st.integers(-40, 40)).map(sorted)


@given(st.lists(ID_LISTS, max_size=5), ID_LISTS, st.integers(-50, 50))
def test_galloping_merges_match_set_operations(id_lists, ids, value):
    merged = postings.union(id_lists)
    assert merged == sorted(set().union(*id_lists))
    assert postings.difference(ids, merged) == sorted(set(ids) - set(merged))
    assert all(
        postings.galloping_search(ids, value, start) == bisect_left(ids, value, start)
        for start in range(len(ids) + 1)
    )


def test_difference_reads_few_elements_of_the_longer_list():
    accesses = []

    class AccessTrackingList(list):
        def __getitem__(self, index):
            return accesses.append(index) or super().__getitem__(index)

    assert postings.difference(
        [10, 500_001, 900_000], AccessTrackingList(range(0, 1_000_000, 2))
    ) == [500_001]
    assert len(accesses) < 150


@pytest.mark.parametrize("range_bits", [16, 3])
def test_audit_matches_reference_for_every_filter_order(spark, monkeypatch, range_bits):
    monkeypatch.setattr(filter_audit, "RANGE_BITS", range_bits)
    rng = random.Random(1)
    filters = ["id", "kept", "x.y"]
    rows = [
        (
            rng.choice([None, 5, rng.getrandbits(62)]),
            rng.choice(["hot", "hot", "", None]),
        )
        + tuple(rng.choice([True, False, False, None]) for _ in range(4))
        for _ in range(400)
    ] + [(1, "clean", False, False, False, True)]
    expected = []
    for part in {row[1] for row in rows}:
        row_ids = {n for n, row in enumerate(rows) if row[1] == part}
        *failing, rare = (
            {n for n in row_ids if rows[n][column]} for column in range(2, 6)
        )
        failing, steps, shapley = dict(zip(filters, failing)), [], Counter()
        for order in permutations(filters):
            remaining = row_ids
            for step, name in enumerate(order, start=1):
                removed = remaining & failing[name]
                redundant = failing[name] - remaining
                remaining = remaining - failing[name]
                unique = failing[name].difference(
                    *(ids for other, ids in failing.items() if other != name)
                )
                counts = map(
                    len, (remaining, removed, redundant, unique, removed & rare)
                )
                steps.append((">".join(order), step, name, *counts))
                shapley[name] += len(removed)
        expected += [(part, *step, shapley[step[2]]) for step in steps]
    flags = documents(
        spark,
        rows,
        "doc_id long, part string, id boolean, kept boolean, `x.y` boolean, rare boolean",
    )
    report = filter_audit.audit_filters(flags, filters, ["rare"])
    assert_rows(
        report.withColumn("filter_order", F.array_join("filter_order", ">")), expected
    )
    assert (
        filter_audit.posting_lists(flags, filters)
        .selectExpr("max(documents)")
        .first()[0]
        <= 2**range_bits
    )


def test_flag_documents_handles_edge_case_rows(spark):
    docs = documents(
        spark,
        [(*row, None) for row in edge_case_rows()],
        "doc_id long, text string, source string",
    )
    labels = documents(
        spark,
        [(1000, 0, None), (1000, 1, 0), (None, 1, 1), (1008, 2, 1), (5, 1, 1)],
        LABELS_SCHEMA,
    )
    flags = filter_audit.flag_documents(docs, labels)
    assert collect_rows(flags.groupBy("part").count()) == [("", len(edge_case_rows()))]
    expected = {
        "duplicate": [1001, 1008, 1008],
        "NOT short": [1006],
        "good": [1000],
        "toxic": [1008, 1008],
    }
    for condition, ids in expected.items():
        assert sorted(row.doc_id for row in flags.where(condition).collect()) == ids


def test_audit_handles_empty_tables_and_rejects_too_many_filters(spark):
    docs = documents(spark, [], "doc_id long, text string, source string")
    flags = filter_audit.flag_documents(docs, documents(spark, [], LABELS_SCHEMA))
    assert filter_audit.audit_filters(flags, ["short", "duplicate"]).isEmpty()
    with pytest.raises(ValueError, match="filters"):
        filter_audit.audit_filters(flags, list("abcdefghi"))
