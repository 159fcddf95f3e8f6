"""Tests for near-duplicate document and line detection against brute-force pairwise comparison."""

import random
import re
import time
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    reference_components,
    documents,
    edge_case_rows,
    random_text,
    random_words,
)
from tests.support.assertions import assert_rows, collect_rows
from tests.support.tables import table
from tripclock.llm import edits, lines, linking, minhash
from tripclock.llm.edits import EditSimilarity
from tripclock.llm.line_search import ShingleIndex, SimHashIndex, build_outlines


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_words(rng, 1, "south")[0]
    return " ".join(words)


def test_connected_components_on_path_star_and_random_graphs(spark, scale):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(300, 400)),
        (7, 7),
        (900, 900),
        (500, 300),
    ]
    edges += [(rng.randrange(-200, -1), rng.randrange(-200, -1)) for _ in range(120)]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = linking.connected_components(table(spark, "a long, b long", edges))
    assert_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


def test_link_similar_preserves_chains_and_scales_linearly_on_duplicates(spark, scale):
    values = [*[1000] * 200, *range(0, 40, 2), *range(100, 160, 3)]
    signatures = table(
        spark, "node long, signature long", enumerate(values)
    ).withColumn("eccentricity", F.lit(0))
    pair_counts = []

    def verify_pairs(pairs: linking.CountedTable):
        pair_counts.append(pairs.size)
        return pairs.rows.where("NOT (least(a, b) = 205 AND greatest(a, b) = 206)")

    index = SimpleNamespace(
        keys=30,
        keyed=lambda df: df.selectExpr("*", "explode(sequence(1L, 30L)) AS bucket"),
        is_near=lambda a, b: f"abs({a} - {b}) <= 2",
        is_likely=lambda a, b: "true",
        first_shared_bucket=lambda a, b: "1",
    )
    actual = linking.link_similar(
        linking.bucket_members(signatures, index), signatures, index, verify_pairs
    )
    edges = [
        (a, b)
        for a, b in combinations(range(240), 2)
        if abs(values[a] - values[b]) <= 2 and (a, b) != (205, 206)
    ]
    assert_rows(
        actual,
        [
            (node, root)
            for node, root in reference_components(range(240), edges).items()
            if node != root
        ],
    )
    assert sum(pair_counts) < 700


def test_signatures_within_distance_threshold_always_share_a_bucket(spark):
    layout = minhash.SignatureLayout.for_threshold(0.85)
    rng = np.random.default_rng(1)
    rows = []
    assert layout.miss_chance(0.85) <= minhash.MISS_PROBABILITY
    for closest_chunk in range(layout.chunks):
        # Worst case: one chunk differs by a single bit and every other chunk by two.
        first = np.zeros((layout.chunks, 8), np.uint8)
        first[:, : layout.chunk_bytes] = rng.integers(
            256, size=(layout.chunks, layout.chunk_bytes)
        )
        second = first.copy()
        for chunk in range(layout.chunks):
            second[
                chunk,
                rng.choice(layout.chunk_bytes, 2 - (chunk == closest_chunk), False),
            ] ^= np.uint8(1 << chunk % 8)
        rows.append(
            (first.view("<i8").ravel().tolist(), second.view("<i8").ravel().tolist())
        )
    pairs = table(spark, "x array<long>, y array<long>", rows)
    pairs = pairs.selectExpr(
        "named_struct('chunks', x) AS a", "named_struct('chunks', y) AS b"
    )
    index = minhash.HammingIndex(layout, Fraction(85, 100))
    shared_buckets = f"array_intersect({index.buckets('a')}, {index.buckets('b')})"
    actual = pairs.selectExpr(
        index.distance("a", "b"),
        f"{shared_buckets} = array({index.first_shared_bucket('a', 'b')})",
        f"{index.buckets('a')}[0] = {index.first_shared_bucket('a', 'a')}",
    )
    assert_rows(actual, [(layout.max_distance, True, True)] * layout.chunks)


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, scale, size, percent):
    rng = random.Random(size)
    base = random_text(rng, 150)
    passage = random_text(rng, 80)
    chain = [random_text(rng, 120)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        base,
        base.upper(),
        *[base] * 60,
        *(apply_random_edits(rng, base, rng.randrange(8)) for _ in range(50)),
        *chain,
    ]
    texts += [f"{passage} {random_text(rng, rng.randrange(1, 25))}" for _ in range(40)]
    texts += [
        "a b",
        "A\tb",
        "a b c",
        "b a",
        "é",
        "É",
        *(random_text(rng, 40) for _ in range(20)),
    ]
    # Jaccard similarity exactly at the threshold, and just below it.
    boundary_words = [f"w{i}" for i in range(100 + size - 1)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[: percent + size - 1]),
        " ".join(boundary_words[101 - percent :]),
    ]
    rows = [*zip(rng.sample(range(-500, 500), len(texts)), texts), *edge_case_rows()]

    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return (
            {
                tuple(words[start : start + size])
                for start in range(max(len(words) - size + 1, 1))
            }
            if words
            else set()
        )

    shingles = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
        > 0
    ]
    roots = reference_components(shingles, edges)
    expected = [
        (
            doc_id,
            len(get_shingles(text)),
            roots.get(doc_id),
            roots.get(doc_id) == doc_id,
        )
        for doc_id, text in rows
    ]
    assert_rows(
        minhash.find_near_duplicates(documents(spark, rows), size, percent / 100),
        expected,
    )


def edit_distance(first: list, second: list) -> int:
    row = np.arange(len(second) + 1)
    for i, word in enumerate(first, start=1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (np.array(second) != word))
        ) - np.arange(len(row))
        row = np.minimum.accumulate(row) + np.arange(len(row))
    return int(row[-1])


def is_similar(first, second, percent: int = 80) -> bool:
    max_edits = (100 - percent) * max(len(first), len(second)) // 100
    return (
        abs(len(first) - len(second)) <= max_edits
        and edit_distance(first, second) <= max_edits
    )


def removed_doc_ids(spark, texts: list[list[str]], **options) -> list[int]:
    """Deduplicate single-line documents and return the sorted IDs of those whose line is removed."""
    deduped_df = lines.deduplicate_lines(
        documents(spark, enumerate(map(" ".join, texts))), **options
    )
    return sorted(
        row.doc_id for row in deduped_df.where("size(removed_lines) > 0").collect()
    )


@pytest.mark.parametrize("percent", [50, 70, 80, 100])
def test_exact_search_matches_lines_by_edit_similarity_only(spark, percent):
    rng, texts = random.Random(percent), []
    for size in [*range(1, 22), 50, 100]:
        max_edits = size * (100 - percent) // 100
        for num_edits in (max_edits, max_edits + 1):
            # Evenly spaced edits change the most shingles. Each substitutes, deletes or inserts a word.
            positions = {
                (2 * n + 1) * size // (2 * num_edits) for n in range(num_edits)
            }
            for edit in (
                lambda word: [f"{word}x"],
                lambda word: [],
                lambda word: [word, "and"],
            ):
                base = random_words(rng, size)
                texts += [
                    base,
                    [
                        token
                        for n, word in enumerate(base)
                        for token in (edit(word) if n in positions else [word])
                    ],
                ]
    # With such a small vocabulary, shingles repeat within lines and almost none are rare.
    texts += [rng.choices("abc", k=rng.randint(3, 14)) for _ in range(120)]
    texts = [text for text in texts if text]
    doc_ids = range(len(texts))
    roots = reference_components(
        doc_ids,
        [
            (a, b)
            for a, b in combinations(doc_ids, 2)
            if is_similar(texts[a], texts[b], percent)
        ],
    )
    removed = removed_doc_ids(spark, texts, min_similarity=percent / 100, recall=1)
    assert removed == [n for n in doc_ids if roots[n] != n]


def apply_word_edits(rng: random.Random, line: list[str], num_edits: int) -> list[str]:
    """Return the line with a word substituted, deleted or inserted at `num_edits` random positions."""
    positions = set(rng.sample(range(len(line)), num_edits))
    segments = (
        rng.choice([["x"], [], [word, "y"]]) if n in positions else [word]
        for n, word in enumerate(line)
    )
    return [word for segment in segments for word in segment]


def test_simhash_search_meets_target_recall_across_line_lengths(spark):
    rng, cases = random.Random(4), []
    for size, count in ((5, 200), (10, 200), (40, 200), (300, 100), (2000, 20)):
        cases += [
            (size, percent, random_words(rng, size))
            for percent in (80, 90)
            for _ in range(count)
        ]
    texts, hits_by_group = [], {}
    for size, percent, base in cases:
        texts += [base, apply_word_edits(rng, base, size * (100 - percent) // 100)]
    removed = set(removed_doc_ids(spark, texts))
    assert not removed & set(range(0, len(texts), 2))
    for i, (size, percent, _) in enumerate(cases):
        hits_by_group.setdefault((size, percent), []).append(2 * i + 1 in removed)
    assert all(
        np.mean(hits) >= (0.8 if percent == 80 else 0.95)
        for (_, percent), hits in hits_by_group.items()
    )
    assert (
        np.mean(
            [
                hit
                for (_, percent), hits in hits_by_group.items()
                for hit in hits
                if percent == 80
            ]
        )
        >= 0.9
    )


def test_no_false_negatives_at_threshold_unless_recall_is_lowered(spark):
    rng, texts = random.Random(7), []
    for size in (5, 10, 40, 300) * 50:
        base = random_words(rng, size)
        texts += [base, apply_word_edits(rng, base, size // 5)]
    # Changing every fifth word leaves the fewest shingles intact.
    for size in (10, 40, 300) * 20:
        base = random_words(rng, size)
        texts += [
            base,
            [f"{word}x" if n % 5 == 2 else word for n, word in enumerate(base)],
        ]
    # Too few distinct words to yield an anchor, plus an offset that breaks positional comparison.
    periodic_line = ["a", "b", "c"] * 1500
    texts += [periodic_line, apply_word_edits(rng, ["d", *periodic_line], 800)]
    variant_ids = list(range(1, len(texts), 2))
    assert removed_doc_ids(spark, texts) == variant_ids
    removed_by_simhash = set(removed_doc_ids(spark, texts[:400], recall=0.9))
    assert (
        removed_by_simhash <= set(variant_ids) and len(removed_by_simhash) >= 0.9 * 200
    )


def test_simhash_index_is_sized_by_similarity_and_recall_and_pairs_in_lowest_shared_bucket(
    spark,
):
    def build_index(threshold: str, recall: float) -> SimHashIndex:
        return SimHashIndex.for_recall(EditSimilarity(Decimal(threshold)), recall)

    assert (
        1
        == build_index("1", 0.9).keys
        < build_index("0.9", 0.9).keys
        < build_index("0.8", 0.9).keys
        < build_index("0.8", 0.99).keys
    )
    with pytest.raises(ValueError, match="exact search"):
        build_index("0.4", 0.9)
    index = build_index("0.8", 0.9)
    int_min, int_max = -(2**31), 2**31 - 1
    pair = table(
        spark,
        "x array<int>, y array<int>",
        [([int_min, -9, -2, 3, int_max], [int_min, -2, 0, 3, int_max])],
    )
    pair = pair.selectExpr(
        "named_struct('blocks', x) AS a", "named_struct('blocks', y) AS b"
    )
    a_buckets, b_buckets = (
        {
            row.bucket
            for row in index.keyed(pair.select(side).toDF("signature")).collect()
        }
        for side in "ab"
    )
    assert len(a_buckets & b_buckets) == 6
    assert (
        min(a_buckets & b_buckets)
        == pair.selectExpr(index.first_shared_bucket("a", "b")).first()[0]
    )


def test_distinct_words_are_never_treated_as_equal(spark):
    text_expr = "if(id < 200000, 'sku' || id, 'Order number ' || id) AS text"
    docs = spark.range(220_000).selectExpr("id AS doc_id", text_expr)
    assert lines.deduplicate_lines(docs).where("size(removed_lines) > 0").isEmpty()


@pytest.mark.parametrize(
    "exact_words", [4096, 0], ids=["full distance", "anchors alone"]
)
def test_similarity_predicate_agrees_with_edit_distance(
    spark, monkeypatch, exact_words
):
    monkeypatch.setattr(edits, "EXACT_WORDS", exact_words)
    rng, pairs = random.Random(5), []
    for size in (1, 4, 5, 30, 126, 127, 128, 129, 254, 400) * 12:
        base = rng.choices(random_words(rng, rng.choice([3, 50, 5000])), k=size)
        pairs.append(
            (base, apply_word_edits(rng, base, int(size * rng.uniform(0.1, 0.3))))
        )
    predicate = EditSimilarity(Decimal("0.8")).holds("a", "b")
    actual = [
        row[0]
        for row in collect_rows(
            table(spark, "a array<string>, b array<string>", pairs).selectExpr(
                predicate
            )
        )
    ]
    expected = [is_similar(*pair) for pair in pairs]
    assert 30 < sum(expected) < 100 and all(
        similar for accepted, similar in zip(actual, expected) if accepted
    )
    assert sum(actual) >= (1 if exact_words else 0.75) * sum(expected)


def keyword_spam_line(keywords: list[str], repeats: int) -> list[str]:
    """Build a synthetic spam line by repeating each keyword."""
    return [word for word in keywords for _ in range(repeats)]


def test_outlines_prune_dissimilar_repetitive_pairs_and_keep_similar_ones(spark):
    rng = random.Random(8)
    index = ShingleIndex(EditSimilarity(Decimal("0.8"), exact=True))
    texts = [keyword_spam_line(["buy", *random_words(rng, 7)], 20) for _ in range(12)]
    texts += [apply_word_edits(rng, text, 32) for text in texts]
    outlines = build_outlines(
        table(spark, "node long, words array<string>", enumerate(texts))
    )
    signature = "named_struct('n_shared', outline.n_words, 'outline', outline)"
    left, right = (
        outlines.selectExpr(f"node AS {side}", f"{signature} AS {side}_signature")
        for side in "ab"
    )
    candidates = left.crossJoin(right).where(
        f"a < b AND {index.is_near('a_signature', 'b_signature')}"
    )
    assert_rows(candidates.select("a", "b"), [(n, n + 12) for n in range(12)])


def test_repetitive_lines_are_not_bucketed_by_most_frequent_shingle(spark):
    rng = random.Random(9)
    index = ShingleIndex(EditSimilarity(Decimal("0.8"), exact=True))
    texts = [
        keyword_spam_line([words[0], "buy", *words[1:]], 20)
        for words in (random_words(rng, 7) for _ in range(30))
    ]
    hashed_df = index.with_blocks(
        table(spark, "node long, words array<string>", enumerate(texts))
    )
    rarest_df = index.rarest_shingles(hashed_df, sum(map(len, texts)))
    bucket_sizes = (
        rarest_df.selectExpr("explode(rarest) AS bucket").groupBy("bucket").count()
    )
    assert rarest_df.count() == 30 and bucket_sizes.agg(F.max("count")).first()[0] < 5


def test_candidate_pairs_are_not_rechecked_in_every_shared_bucket(spark, monkeypatch):
    rng = random.Random(11)
    call_count = spark.sparkContext.accumulator(0)

    def record_call(first: str, second: str) -> bool:
        call_count.add(1)
        return True

    spark.udf.register("look", record_call, "boolean")
    monkeypatch.setattr(
        ShingleIndex,
        "is_likely",
        lambda _, a, b: f"look({a}.outline.sketch, {b}.outline.sketch)",
    )
    # Permute nearly the same passages so the lines share many buckets and only order makes them dissimilar.
    passages = [random_words(rng, 10) for _ in range(16)]
    texts = [
        sum(rng.sample(passages[:n] + passages[n + 1 :], 15), []) for n in range(16)
    ]
    texts.append(apply_word_edits(rng, texts[3], 30))
    assert removed_doc_ids(spark, texts) == [16]
    assert 0 < call_count.value <= 2 * len(list(combinations(texts, 2)))


def test_long_repetitive_lines_are_compared_without_full_edit_distance(
    spark, monkeypatch
):
    monkeypatch.setattr(
        edits,
        "_may_be_within",
        lambda *_: "boolean(raise_error('the full distance was taken'))",
    )
    base = keyword_spam_line(list("abcde"), 1000)
    variants = [
        keyword_spam_line(list("abcxy"), 1000),
        base + ["a"] * 1251,
        ["a"] * 2001 + base[2001:],
        ["a"] * 2000 + base[2000:],
    ]
    pairs = table(
        spark,
        "n int, a array<string>, b array<string>",
        [(n, base, variant) for n, variant in enumerate(variants)],
    )
    actual = pairs.selectExpr(
        "n", EditSimilarity(Decimal("0.8"), exact=True).holds("a", "b")
    )
    assert_rows(actual, [(0, False), (1, False), (2, False), (3, True)])


def test_repetitive_lines_match_at_threshold_but_not_below(spark):
    rng, texts = random.Random(10), []
    for repeats in (5, 40, 600):
        for extra_edits in (0, 1):
            base = keyword_spam_line(random_words(rng, 5), repeats)
            texts += [base, base[repeats + extra_edits :] + ["x"] * extra_edits]
    assert removed_doc_ids(spark, texts) == [1, 5, 9]


def test_anchor_alignment_of_very_long_lines_finishes_within_time_limit(spark):
    rng = random.Random(6)
    shifted, moved, swapped = (
        random_words(rng, size) for size in (200_000, 30_000, 30_000)
    )
    texts = [shifted, random_words(rng, 300, "east") + shifted]
    texts += [
        moved,
        apply_word_edits(rng, moved[5000:5300] + moved[:5000] + moved[5300:], 3000),
    ]
    texts += [swapped, swapped[15_000:] + swapped[:15_000]]
    start_time = time.monotonic()
    assert removed_doc_ids(spark, texts) == [1, 3]
    assert time.monotonic() - start_time < 90


def test_long_lines_match_regardless_of_edit_position(spark):
    rng, texts = random.Random(2), []
    # Replace the last 10%, 5%, 2% and 20% of 2,000 words, then one word more than the threshold allows.
    for num_edits in (200, 100, 40, 400, 401):
        base = random_words(rng, 2000)
        texts += [base, base[:-num_edits] + random_words(rng, num_edits, "east")]
    # A prefix shifts every word, and evenly spaced edits leave no long common run.
    shifted = random_words(rng, 2000)
    scattered = random_words(rng, 2000)
    texts += [shifted, random_words(rng, 300, "east") + shifted]
    texts += [
        scattered,
        [f"{word}x" if n % 5 == 2 else word for n, word in enumerate(scattered)],
    ]
    assert removed_doc_ids(spark, texts) == [1, 3, 5, 7, 11, 13]


def test_line_dedup_matches_brute_force(spark, scale):
    rng = random.Random(3)
    banner = random_text(rng, 8)
    notice = random_text(rng, 200)
    essay = random_text(rng, 1400)
    first_half = notice.split()[:100]
    second_half = notice.split()[100:]
    line_pool = [
        banner,
        f" {banner.upper()}!",
        "",
        "---",
        notice,
        " ".join(second_half + first_half),
        essay,
    ]
    line_pool += [
        *(apply_random_edits(rng, notice, rng.randint(1, 4)) for _ in range(25))
    ]
    line_pool += [f"one more {essay}", apply_random_edits(rng, essay, 3)]
    texts = [
        "\n".join(
            [*rng.sample(line_pool, 3), random_text(rng, 10), banner][
                : rng.randint(1, 5)
            ]
        )
        for _ in range(60)
    ]
    rows = [*enumerate(texts), (-1, "\n".join(line_pool)), *edge_case_rows()]
    docs = documents(spark, rows)

    normalized = {
        (doc_id, line_no): tuple(words)
        for doc_id, text in rows
        for line_no, line in enumerate((text or "").split("\n"))
        if doc_id is not None and (words := re.findall(r"[^\W_]+", line.lower()))
    }
    first_seen = {}
    for key in sorted(normalized):
        first_seen.setdefault(normalized[key], key)
    edges = [
        (first_seen[a], first_seen[b])
        for a, b in combinations(first_seen, 2)
        if is_similar(a, b)
    ]
    assert len(edges) > 3
    roots = reference_components(first_seen.values(), edges)
    expected = []
    for doc_id, text in rows:
        doc_lines = [] if text is None else text.split("\n")
        line_keys = ((doc_id, n) for n in range(len(doc_lines)))
        removed = [
            key[1]
            for key in line_keys
            if key in normalized and roots[first_seen[normalized[key]]] != key
        ]
        deduped_text = "\n".join(
            line for n, line in enumerate(doc_lines) if n not in removed
        )
        expected.append(
            (
                doc_id,
                text and deduped_text,
                len(doc_lines),
                removed,
                *["x"] * len(CONFLICTING_COLUMNS),
            )
        )
    assert_rows(lines.deduplicate_lines(docs), expected)


def test_line_dedup_needs_no_python_workers_and_handles_duplicate_ids(
    spark, monkeypatch
):
    docs = documents(spark, [(1, "a\nb"), (2, "a\nc"), (2, "d\nb")])
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-python-here")
    assert_rows(
        lines.deduplicate_lines(docs).select("doc_id", "text"),
        [(1, "a\nb"), (2, "c"), (2, "d")],
    )


def test_empty_tables_have_no_duplicates(spark):
    assert minhash.find_near_duplicates(documents(spark, [])).isEmpty()
    assert lines.deduplicate_lines(
        documents(spark, []).select("doc_id", "text")
    ).isEmpty()
