"""Test encoding, packing and record files against reference tokenization of the full text."""

import random
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support.assertions import assert_rows, collect_rows
from tripclock.llm import jobs, packing, records, tokens

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

FRAGMENTS = [
    *"ab Z9 .,!?'\n\t\r",
    "'s",
    "  ",
    "é",
    "é",
    "×",
    "Σ",
    " ",
    "\x85",
    " ",
    "語",
    "<|endoftext|>",
]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokens.tokenizer_path(name))


@cache
def encoder(name: str) -> tokens.Encoder:
    return tokens.Encoder(tokenizer(name).to_str())


def expected_token_ids(text: str | None, name: str) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]


def unpack_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


def sample_rows() -> list[tuple]:
    rng = random.Random(1)
    return [
        *((doc_id, random_text(rng, rng.randrange(60))) for doc_id in range(300)),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_segmented_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()), 2)
    assert [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])] == [
        expected_token_ids(text, name) for text in texts
    ]


def test_encoder_evicts_cached_segments_at_memory_limit(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 5000)
    bounded_encoder = tokens.Encoder(tokenizer(BYTE_BPE).to_str())
    rng = random.Random(2)
    for text in (random_text(rng, 50) for _ in range(40)):
        assert bounded_encoder.encode(pa.array([text]), 2)[
            0
        ].tolist() == expected_token_ids(text, BYTE_BPE)
        assert bounded_encoder._known.nbytes < 7000


def test_context_sensitive_tokenizer_falls_back_to_full_text_encoding():
    prefix_tokenizer = Tokenizer.from_str(tokenizer(BYTE_BPE).to_str())
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = tokens.Encoder(prefix_tokenizer.to_str()).encode(
        pa.array(["one, two.\nthree"]), 2
    )
    assert ids.tolist() == [*prefix_tokenizer.encode("one, two.\nthree").ids, 2]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 6))
def test_best_fit_matches_brute_force_search_of_open_bins(sizes, max_open_bins):
    packer, gaps, used_by_bin = (
        packing.BestFitPacker(20, max_open_bins),
        [],
        defaultdict(int),
    )
    for size in sizes:
        gap = min((gap for gap in gaps if gap >= size), default=20)
        if gap < 20:
            gaps.remove(gap)
        if gap > size:
            gaps = [*sorted(gaps)[len(gaps) == max_open_bins :], gap - size]
        bin_id, offset = packer.place(size)
        assert (
            offset == used_by_bin[bin_id] == 20 - gap
            and packer.open == len(gaps) <= max_open_bins
        )
        used_by_bin[bin_id] += size


@pytest.mark.parametrize(
    "options",
    [{}, {"open_bins": 2, "lookahead_tokens": 1}],
    ids=["usual", "tight memory"],
)
def test_packing_preserves_all_tokens_with_contiguous_offsets(spark, options):
    rows = sample_rows()
    pieces_df = packing.pack_documents(documents(spark, rows), capacity=128, **options)
    expected = []
    for doc_id, text in rows:
        ids = expected_token_ids(text, BYTE_BPE)
        ends = range(len(ids) % 128 or 128, len(ids) + 1, 128)
        chunks = [(max(end - 128, 0), ids[max(end - 128, 0) : end]) for end in ends]
        expected += [
            (doc_id, index, start, len(chunk), chunk)
            for index, (start, chunk) in enumerate(chunks)
        ]
    actual = sorted(collect_rows(pieces_df), key=lambda row: row[5:])
    assert sorted(
        ((*row[:4], unpack_ids(row[4])) for row in actual), key=str
    ) == sorted(expected, key=str)

    sequences = defaultdict(list)
    for *_, ids, sequence_id, offset in actual:
        assert offset == len(sequences[sequence_id])
        sequences[sequence_id] += unpack_ids(ids)
    assert max(map(len, sequences.values())) == 128
    assert options or len(sequences) <= 1.01 * sum(row[3] for row in expected) / 128
    assert {
        row.sequence_id: unpack_ids(row.ids)
        for row in packing.assemble_sequences(pieces_df).collect()
    } == sequences


def test_sample_packing_is_near_optimal_and_avoids_shuffle(spark, sample, capsys):
    pieces_df = jobs.pack_sequences(spark, sample.folder)
    sequence_count, token_count = pieces_df.selectExpr(
        "count(DISTINCT sequence_id)", "sum(length)"
    ).first()
    assert sequence_count <= 1.005 * token_count / 1024
    pieces_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_records_round_trip_in_sorted_and_seeded_shuffle_order(spark, tmp_path):
    rows = sample_rows()
    output_dir = str(tmp_path / "a folder")
    records.write_token_records(documents(spark, rows), output_dir)
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        expected.append(
            (
                doc_id,
                start,
                np.array(expected_token_ids(text, WORD_BPE), "<u4").tobytes(),
            )
        )
        start += len(expected[-1][2]) // 4
    assert_rows(records.read_token_records(spark, output_dir), expected)

    shuffled, same_seed, other_seed = (
        collect_rows(records.read_shuffled(spark, output_dir, seed).drop("draw"))
        for seed in (1, 1, 2)
    )
    assert shuffled == same_seed != other_seed
    assert sorted(shuffled, key=str) == sorted(
        ((doc_id, ids) for doc_id, _, ids in expected), key=str
    )


def test_sample_export_has_contiguous_offsets_across_files(spark, sample):
    texts = dict(
        collect_rows(
            jobs.read_table(spark, sample.folder, "documents").select("doc_id", "text")
        )
    )
    expected, start = [], 0
    for doc_id in sorted(texts):
        ids = np.array(expected_token_ids(texts[doc_id], WORD_BPE), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(jobs.export_token_records(spark, sample.folder), expected)


def test_reader_ignores_failed_attempt_files_and_detects_corruption(spark, tmp_path):
    records.write_token_records(documents(spark, [(1, "one two")]), str(tmp_path))
    (shard_path,) = Path(tmp_path, "data").iterdir()
    shard_path.with_name("shard-000000-lost.records").write_bytes(b"half written")
    assert records.read_token_records(spark, str(tmp_path)).count() == 1
    shard_path.write_bytes(shard_path.read_bytes()[:-1])
    with pytest.raises(Exception, match="CorruptRecord"):
        records.read_token_records(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("width", ["<u2", "<u4"])
def test_bit_flip_in_any_byte_fails_checksum(width):
    framed = records.frame(records.Record(-7, np.array([1, 65535, 2], width)))
    record = records.read_frame(pa.BufferReader(framed))
    assert (record.doc_id, record.ids.tolist(), records.frame_size(record)) == (
        -7,
        [1, 65535, 2],
        len(framed),
    )
    for offset in range(len(framed)):
        with pytest.raises(records.CorruptRecord):
            records.read_frame(
                pa.BufferReader(
                    framed[:offset] + bytes([framed[offset] ^ 1]) + framed[offset + 1 :]
                )
            )


def test_empty_input_produces_no_pieces_or_records(spark, tmp_path):
    assert packing.pack_documents(documents(spark, [])).isEmpty()
    records.write_token_records(documents(spark, []), str(tmp_path))
    assert records.read_token_records(spark, str(tmp_path)).isEmpty()
    assert records.read_shuffled(spark, str(tmp_path), 1).isEmpty()
