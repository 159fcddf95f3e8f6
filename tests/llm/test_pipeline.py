"""Tests for the corpus pipeline, using a synthetic corpus with a case targeting each stage."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import SYLLABLES, documents, edge_case_rows, random_text
from tests.support.assertions import collect_rows
from tests.support.settings import query_settings
from tests.support.tables import table
from tripclock.llm.tokens import tokenizer_path
from tripclock.sources.files import PROPAGATED_FOLDER_SETTING
from tripclock.sources.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, doc_rows, benchmark_rows) -> str:
    documents(spark, doc_rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    table(spark, "item_id long, text string", benchmark_rows).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_docs = {
        n: (random_text(rng, 60, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 15)
    }
    banner = random_text(rng, 6)
    benchmark_text = random_text(rng, 12)
    injected_docs = {
        100: "未知 的 文字",
        101: f"{banner}\n{random_text(rng, 30)}",
        102: f"{random_text(rng, 30)}\n{banner.upper()}",
        103: clean_docs[0][0],
        104: clean_docs[3][0].replace(" ", "\n", 30),
        105: f"{random_text(rng, 20)} {benchmark_text} {random_text(rng, 20)}",
    }
    rows = [(n, text, lang, "web", len(text)) for n, (text, lang) in clean_docs.items()]
    rows += [
        (n, text, None, None, None)
        for n, text in [*injected_docs.items(), *edge_case_rows()]
    ]
    folder = write_tables(spark, tmp_path, rows, [(1, benchmark_text)])

    docs, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            {
                row.doc_id
                for row in docs.select("doc_id")
                .subtract(output_df.select("doc_id"))
                .collect()
            }
        )
        docs = output_df
    assert {None, 100, 1000, 1001, 1002, 1003} <= dropped_ids[0] and not dropped_ids[
        0
    ] & {*clean_docs, *range(101, 106), 1006, 1007}
    assert dropped_ids[1:] == [{103, 1008}, {104}, {105}]
    texts = {
        doc_id: (text, n_chars)
        for doc_id, text, n_chars in collect_rows(
            docs.select("doc_id", "text", "n_chars")
        )
    }
    assert texts[101][0] == injected_docs[101] and texts[102] == (
        deduped_text := injected_docs[102].split("\n")[0],
        len(deduped_text),
    )
    assert all(texts[n][0] == text for n, (text, _) in clean_docs.items())

    with query_settings(spark, {PROPAGATED_FOLDER_SETTING: str(tmp_path / "shared")}):
        pieces = corpus_pipeline.run(spark, folder).orderBy("piece").collect()
    assert len({file.parent for file in tmp_path.glob("shared/*/*.parquet")}) == 1
    assert {row.doc_id for row in pieces} == set(texts) and all(
        row.offset + row.length <= 1024 for row in pieces
    )
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for doc_id, (text, _) in texts.items():
        token_ids = np.frombuffer(
            b"".join(row.ids for row in pieces if row.doc_id == doc_id), "<u4"
        )
        assert token_ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            2,
        ]


def test_line_dedup_drops_all_duplicates_exactly_at_threshold(spark):
    rng = random.Random(2)
    originals = [random_text(rng, 40).split() for _ in range(100)]
    variants = [
        [f"{word}x" if n % 5 == 2 else word for n, word in enumerate(line)]
        for line in originals
    ]
    docs = documents(spark, enumerate(map(" ".join, originals + variants)))
    deduped_df = corpus_pipeline.remove_repeated_lines(spark, docs, "")
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(100))


@pytest.mark.parametrize(
    "texts", [[], ["no language is known", "123"]], ids=["empty", "no languages"]
)
def test_pipeline_runs_without_language_training_data(spark, tmp_path, texts):
    folder = write_tables(
        spark,
        tmp_path,
        [(n, text, None, None, None) for n, text in enumerate(texts)],
        [],
    )
    assert corpus_pipeline.run(spark, folder).count() == len(texts[:1])
