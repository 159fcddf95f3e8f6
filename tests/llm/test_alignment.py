"""Tests for tokenizer alignment against a token-by-token reference implementation."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support.assertions import assert_rows, collect_rows
from tripclock.llm import alignment, jobs, spills, token_bytes
from tripclock.llm.tokens import tokenizer_path

TOKENIZER_PATHS = [
    tokenizer_path(name) for name in (alignment.TOKENIZER_A, alignment.TOKENIZER_B)
]


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor, dict[str, int]]:
    tokenizer_a = Tokenizer.from_file(TOKENIZER_PATHS[0])
    tokenizer_a.encode_special_tokens = True
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    char_to_byte = {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }
    return (
        tokenizer_a,
        SentencePieceProcessor(model_file=TOKENIZER_PATHS[1]),
        char_to_byte,
    )


def alignment_groups(text: str | None) -> list[tuple[list, list]]:
    """Return the A and B tokens of each alignment group as (token id, start byte, end byte) tuples."""
    tokenizer_a, tokenizer_b, char_to_byte = tokenizers()
    if not text:
        return []
    a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text)
    a_bytes = [bytes(map(char_to_byte.get, token)) for token in a_encoding.tokens]
    pieces = [
        (tokenizer_b.is_byte(token_id), tokenizer_b.id_to_piece(token_id))
        for token_id in b_ids
    ]
    b_bytes = [
        bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode()
        for is_byte, piece in pieces
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    end_offsets = [
        list(accumulate(map(len, side_bytes))) for side_bytes in (a_bytes, b_bytes)
    ]
    groups = {
        end: ([], []) for end in sorted(set(end_offsets[0]) & set(end_offsets[1]))
    }
    for side, ids in enumerate((a_encoding.ids, b_ids)):
        pending = []
        for token in zip(ids, [0, *end_offsets[side]], end_offsets[side]):
            pending.append(token)
            if token[2] in groups:
                groups[token[2]][side].extend(pending)
                pending = []
    return list(groups.values())


def reference_alignment(rows: list[tuple]) -> list[tuple]:
    groups = [alignment_groups(text) for _, text in rows]
    links = [
        [
            (a[0], b[0])
            for xs, ys in doc_groups
            for a in xs
            for b in ys
            if a[1] < b[2] and b[1] < a[2]
        ]
        for doc_groups in groups
    ]
    counts = Counter(link for doc_links in links for link in doc_links)
    max_counts = Counter()
    expected = []
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    for (doc_id, _), doc_groups, doc_links in zip(rows, groups, links):
        token_counts = [
            sum(len(group[side]) for group in doc_groups) for side in (0, 1)
        ]
        n_best_links = sum(counts[link] == max_counts[link[1]] for link in doc_links)
        serialized = ";".join(
            "|".join(",".join(str(token[0]) for token in side) for side in group)
            for group in doc_groups
        )
        expected.append(
            (
                doc_id,
                *token_counts,
                len(doc_groups),
                len(doc_links),
                n_best_links,
                sum(map(counts.get, doc_links)),
                serialized,
            )
        )
    return expected


def test_sample_digests_match_reference(spark, sample):
    rows = collect_rows(
        jobs.read_table(spark, sample.folder, "documents").select("doc_id", "text")
    )
    expected = [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in reference_alignment(rows)
    ]
    assert_rows(jobs.align_tokenizers(spark, sample.folder), expected)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"SPILL_RECORDS": 1, "MERGED_RUNS": 2, "SERVED_RUNS": 2}],
    ids=["few", "many"],
)
def test_edge_cases_match_reference_across_spill_and_merge_settings(
    spark, monkeypatch, sizes
):
    for name, size in sizes.items():
        monkeypatch.setattr(alignment, name, size)
    rng = random.Random(1)
    texts = [
        "a <|endoftext|> b <s></s><unk> <0x41>",
        "a▁b",
        "  two  spaces ",
        "\n",
        "未知  a.\r\nb!.. c,\n\n d",
    ]
    texts += [
        random_text(rng, 3, rng.choice(["north", "south", "east"]))
        for _ in range(40_000 if sizes else 50)
    ]
    rows = [*enumerate(texts, start=2000), *edge_case_rows()]
    expected = reference_alignment(rows)
    assert (
        expected[1] == (2001, 0, 0, 0, 0, 0, 0, "") and "50256" not in expected[0][-1]
    )
    assert_rows(
        alignment.align_tokenizers(documents(spark, rows), radix_bits=2), expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no tokens"]
)
def test_tables_without_links(spark, rows):
    assert_rows(
        alignment.align_tokenizers(documents(spark, rows)), reference_alignment(rows)
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text(" \n\r\t.,!'aeZs1é▁😀\xa0") | st.text(), min_size=1, max_size=4)
)
def test_cached_segment_alignment_matches_full_text_alignment(texts):
    encoders = [
        token_bytes.load_encoder(Path(path).read_bytes()) for path in TOKENIZER_PATHS
    ]
    aligned = alignment.Alignment(
        pa.array([f" {text}" if text else None for text in texts], pa.string()),
        *encoders,
    )
    assert [doc_groups.decode() for doc_groups in aligned.groups()] == [
        row[-1] for row in reference_alignment(list(enumerate(texts)))
    ]


@given(st.lists(st.dictionaries(st.integers(0, 60), st.integers(1, 2**40)), max_size=6))
def test_merge_with_small_blocks_returns_sorted_totals_per_pair(runs):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spills, "BLOCK_PAIRS", 2)
        blocks = spills.merge_counts(
            [
                spills.compress(
                    [np.array(sorted(run.items()), spills.PAIR_COUNT_DTYPE)]
                )
                for run in runs
            ]
        )
        merged = [pair for block in blocks for pair in block.tolist()]
    assert merged == sorted(sum(map(Counter, runs), Counter()).items())
