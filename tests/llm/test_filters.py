"""Tests for URL filtering and benchmark decontamination against brute-force search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support.assertions import assert_rows
from tests.support.tables import table
from tripclock.llm import decontamination, urls, wu_manber
from tripclock.llm.decontamination import find_benchmark_passages
from tripclock.llm.words import NOT_ALPHANUMERIC, split_words

PAGES_SCHEMA = "page_id long, url string"


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def test_longest_matching_rule_applies_across_shards(spark, monkeypatch):
    monkeypatch.setattr(urls, "SHARD_BYTES", 500)
    rng = random.Random(1)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abé", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xü/", k=rng.randrange(4)))

    rules = {
        random_host_and_path(): rng.choice([urls.ALLOW, urls.BLOCK]) for _ in range(80)
    }
    index = urls.RuleIndex.build(
        table(
            spark,
            urls.RULES_SCHEMA,
            [(*key, verdict) for key, verdict in rules.items()],
        )
    )
    assert len(index.files) > 2
    pages = list(enumerate(random_host_and_path() for _ in range(500)))
    expected = []
    for page_id, (host, path) in pages:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                page_id,
                host,
                path,
                best_match and "".join(best_match),
                rules.get(best_match, urls.BLOCK),
            )
        )
    rows = [(page_id, f"https://{host}{path}?q") for page_id, (host, path) in pages]
    assert_rows(
        urls.classify_urls(
            documents(spark, rows, PAGES_SCHEMA), index, default=urls.BLOCK
        ),
        expected,
    )


def test_classify_urls_handles_edge_case_rules_and_pages(spark):
    rules = [
        ("A.org", None, "block"),
        ("a.org", "", "allow"),
        (None, "/", "block"),
        ("b.org", "x", "block"),
    ]
    index = urls.RuleIndex.build(
        table(spark, urls.RULES_SCHEMA, [*rules, ("b.org", "/", None)])
    )
    host = "x." * 50_000 + "a.org"
    pages = [
        (1, "x://a.org"),
        (1, "x://a.org"),
        (None, f"x://{host}/"),
        (2, "x://b.org/x"),
        (3, None),
    ]
    expected = [(1, "a.org", "", "a.org", "block")] * 2 + [
        (None, host, "/", "a.org", "block")
    ]
    expected += [(2, "b.org", "/x", None, "allow"), (3, "", "", None, "allow")]
    assert_rows(
        urls.classify_urls(documents(spark, pages, PAGES_SCHEMA), index), expected
    )
    assert urls.classify_urls(documents(spark, [], PAGES_SCHEMA), index).isEmpty()

    empty_index = urls.RuleIndex.build(table(spark, urls.RULES_SCHEMA, []))
    assert_rows(
        urls.classify_urls(documents(spark, pages[:1], PAGES_SCHEMA), empty_index),
        [(1, "a.org", "", None, "allow")],
    )


def test_oversized_rule_index_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(urls, "MAX_INDEX_BYTES", 10)
    with pytest.raises(ValueError, match="at most"):
        urls.RuleIndex.build(table(spark, urls.RULES_SCHEMA, [("a.org", "/", "block")]))


def test_digest_collisions_are_resolved_by_rule_text():
    entries = {
        "rule": ["a/", "b/", "c/", "d/"],
        "blocks": [True, False, True, True],
        "digest": [-5, 7, 7, 7],
    }
    keys = pa.array(["d/", "x/", "b/", "x/", "x/"])
    digests = np.array([7, 7, 7, -5, 9])
    match_indices, is_blocked = urls.DigestArray(pa.record_batch(entries)).probe(
        keys, digests
    )
    assert dict(zip(match_indices.tolist(), is_blocked.tolist())) == {0: True, 2: False}


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aZ9é_ \n\x00"), min_size=1))
def test_split_words_respects_document_boundaries(texts):
    words = split_words(
        pa.array(["skipped", *texts], pa.string()).slice(1), NOT_ALPHANUMERIC
    )
    actual = [
        words.values[start:end].to_pylist()
        for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == list(map(words_of, texts))


@pytest.mark.parametrize("length", [1, 2, 4, 10])
def test_wu_manber_finds_all_matches_and_skips_most_positions(length, monkeypatch):
    monkeypatch.setattr(wu_manber, "COMPARED_PAIRS", 7)
    text = np.random.default_rng(length).integers(40, size=20_000)
    text[500:900] = 3
    patterns = np.unique(
        [
            text[start : start + length]
            for start in (*range(0, 20_000, 700), 20_000 - length)
        ],
        axis=0,
    )
    pattern_ids = {tuple(pattern): i for i, pattern in enumerate(patterns)}
    expected = [
        (start, pattern_ids[window])
        for start in range(len(text))
        if (window := tuple(text[start : start + length])) in pattern_ids
    ]
    matcher = wu_manber.WuManber(patterns)
    assert sorted(zip(*matcher.find(text))) == expected
    assert length < 4 or len(matcher._stops(text)) < len(text) / 20


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 400], ids=["one block", "several blocks"]
)
def test_benchmark_passages_are_found_at_any_position(spark, capsys, block_bytes):
    rng = random.Random(2)
    long_item = random_text(rng, 25)
    other_item = random_text(rng, 14)
    items = [
        (1, long_item),
        (12, long_item),
        (2, other_item),
        (2, "Short, item"),
        (None, "no id"),
    ]
    items += [(3, None), (4, "!"), (5, "ha " * 12)]
    texts = [
        long_item.upper(),
        f"{other_item} - {long_item} x {other_item}",
        "short",
        "ITEM short item!",
        "ha " * 500,
        "with no id at all",
    ]
    texts += [
        " ".join(long_item.split()[:9]),
        " ".join(long_item.split()[9:]),
        f"{random_text(rng, 50_000)} {other_item}",
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, other_item), *edge_case_rows()]
    expected = []
    for doc_id, text in rows:
        words, hit_positions, matches = words_of(text), set(), set()
        for item_id, item in items:
            size = min(len(words_of(item)), 10)
            windows = {
                tuple(words_of(item)[start : start + size])
                for start in range(len(words_of(item)) - size + 1)
            }
            for start in range(len(words) if size else 0):
                if tuple(words[start : start + size]) in windows:
                    hit_positions.update(range(start, start + size))
                    matches.add(item_id)
        starts, ends = sorted(
            n for n in hit_positions if n - 1 not in hit_positions
        ), sorted(n + 1 for n in hit_positions if n + 1 not in hit_positions)
        spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                spans,
                sorted(map(str, matches - {None})),
            )
        )
    benchmark = documents(spark, items, "item_id long, text string")
    matches = find_benchmark_passages(
        documents(spark, rows), benchmark, block_bytes=block_bytes
    )
    matches.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert_rows(matches, expected)


def test_word_hash_collisions_cause_no_false_matches(monkeypatch):
    monkeypatch.setattr(decontamination.xxhash, "xxh32_intdigest", len)
    tables = decontamination.window_tables(
        pa.record_batch({"item_id": ["a", "b"], "text": ["one two", "six ten"]}), 10
    )
    docs = pa.record_batch({"doc_id": [1, 2], "text": ["one ten", "two six ten"]})
    hits = decontamination.find_window_hits(
        docs, [decontamination.WindowIndex(tables, 0)]
    )
    assert hits["item_ids"].to_pylist() == [[], ["b"]] and hits[
        "spans"
    ].to_pylist() == [[], [{"start": 1, "end": 3}]]


def test_empty_tables_have_no_hits(spark):
    *empty_benchmarks, benchmark = (
        documents(spark, rows, "item_id long, text string")
        for rows in ([], [(1, "?")], [(1, "a")])
    )
    for empty_benchmark in empty_benchmarks:
        assert_rows(
            find_benchmark_passages(documents(spark, [(1, "a b")]), empty_benchmark),
            [(1, 2, 0, [], [])],
        )
    assert find_benchmark_passages(documents(spark, []), benchmark).isEmpty()
