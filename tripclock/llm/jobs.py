"""Job entry points that run each operator on the tables in an input directory.

The tables are Parquet, at ``<data_dir>/<name>.parquet``: ``documents`` (doc_id, text, lang, source),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.functions.sqltext import array_literal
from tripclock.llm import (
    alignment,
    decontamination,
    filter_audit,
    language,
    lines,
    minhash,
    packing,
    quality,
    records,
    sharding,
    toxicity,
    urls,
)
from tripclock.llm.neighbours import NeighbourIndex
from tripclock.llm.sampling import held_out
from tripclock.sources.files import generate_work_path
from tripclock.sources.inputs import table_path
from tripclock.sources.scratch import scoped

# Scores at or above this threshold predict label 1.
DECISION_THRESHOLD = 0.3

URL_RULES = (
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Replace each packed piece's token ids with their CRC-32 checksum."""
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return each piece's sequence and offset."""
    return piece_digests(
        packing.pack_documents(read_table(spark, data_dir, "documents"))
    )


def _threshold_scores(scores: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


@scoped
def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A quarter of the documents are held out from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = held_out(folds=4, remainder=2)
    model = toxicity.fit_toxicity_model(docs, labels.where(~is_held_out))
    return _threshold_scores(toxicity.score_toxicity(docs, model), is_held_out)


@scoped
def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. A fifth of the documents are held out from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = held_out(folds=5, remainder=0)
    network = quality.fit_quality_network(docs, labels.where(~is_held_out))
    return _threshold_scores(quality.score_quality(docs, network), is_held_out)


@scoped
def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A quarter of the documents are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=4, remainder=2)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


@scoped
def search_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.where("vec_id % 20 = 0"), k=20
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule in ``URL_RULES`` that matches its URL."""
    index = urls.RuleIndex.build(spark.createDataFrame(URL_RULES, urls.RULES_SCHEMA))
    return urls.classify_urls(read_table(spark, data_dir, "pages"), index)


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    cleaned = lines.deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed", F.size("removed_lines"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.85 on three-word shingles, and flag one per cluster to keep."""
    return minhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the matching item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_passages(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def export_token_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents' token ids as record files under ``output``, and return checksums of the stored records."""
    output_dir = output or generate_work_path(spark)
    records.write_token_records(read_table(spark, data_dir, "documents"), output_dir)
    stored = records.read_token_records(spark, output_dir)
    return stored.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def _hash_groups(groups: bytes) -> str:
    return hashlib.sha256(groups).hexdigest() if groups else ""


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links using corpus-wide statistics."""
    aligned = alignment.align_tokenizers(
        read_table(spark, data_dir, "documents"), describe=_hash_groups
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 16 byte-balanced shards by language, source and size."""
    assignments = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), shards=16
    )
    # Changing the shard count recomputes all byte-balanced shards, so the assignment after adding a shard is unknown.
    grown_shard_expr = "int(NULL) AS grown_shard"
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        grown_shard_expr,
    )


@scoped
def audit_filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents removed per source by five filters, labelled A to E, in each of their 120 orders."""
    flags = filter_audit.flag_documents(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    filters = [*filter_audit.TEXT_RULES, filter_audit.DUPLICATE]
    letters = f"transform(filter_order, name -> char(ascii('A') - 1 + array_position({array_literal(filters)}, name)))"
    report = filter_audit.audit_filters(
        flags, filters, list(filter_audit.LABEL_PREDICATES)
    )
    return report.withColumn("filter_order", F.expr(f"array_join({letters}, '')")).drop(
        "filter"
    )
