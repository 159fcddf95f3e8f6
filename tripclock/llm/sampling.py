"""Size-bounded stratified sampling, and splitting documents into training and held-out sets."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripclock.llm.tasks import select_doc_columns
from tripclock.sources.scratch import materialize

# Maximum number of documents in a sample, regardless of the number of labels.
MAX_SAMPLED = 250_000


class Sample(NamedTuple):
    """Sampled ``rows``, with per-label document counts before (``totals``) and after (``drawn``) sampling."""

    rows: DataFrame
    totals: dict[Any, int]
    drawn: dict[Any, int]


def held_out(folds: int, remainder: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``remainder``. False for a null id."""
    return F.expr(f"crc32(CAST(doc_id AS STRING)) % {folds} <=> {remainder}")


def binary_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id``. Other values are ignored, and conflicts resolve to 1."""
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_column).try_cast("int").alias("label")
    )
    return (
        typed_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def sample_by_label(docs: DataFrame, labels: DataFrame, max_per_label: int) -> Sample:
    """Sample at most ``max_per_label`` documents per label, reproducibly on any cluster.

    ``labels`` has ``doc_id``, ``label`` and any additional columns. The sampled rows also have ``text``
    and a 1-based ``rank`` within the label. A broadcast join filters the texts before any shuffle. With
    very many labels, each is capped at an equal share of ``MAX_SAMPLED`` documents.
    """
    valid_labels = materialize(
        labels.where("doc_id IS NOT NULL AND label IS NOT NULL").distinct()
    )
    counts_df = (
        valid_labels.groupBy("label")
        .agg(F.expr("count(*) AS total"))
        .limit(MAX_SAMPLED + 1)
    )
    counts_table = counts_df.toArrow()
    if len(counts_table) > MAX_SAMPLED:
        raise ValueError(
            f"a sample of {MAX_SAMPLED} documents can't have one of every label"
        )
    totals = dict(
        zip(counts_table["label"].to_pylist(), counts_table["total"].to_pylist())
    )
    max_per_label = min(max_per_label, MAX_SAMPLED // max(len(totals), 1))
    # Downsample to about twice the target size first, so the window ranks few rows even for a frequent label.
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / (1 << 53)
    with_totals = valid_labels.join(
        F.broadcast(docs.sparkSession.createDataFrame(counts_table, counts_df.schema)),
        "label",
    )
    ranked = (
        with_totals.where(uniform_hash < (2 * max_per_label + 64) / F.col("total"))
        .select(*valid_labels.columns)
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("label").orderBy(uniform_hash, *valid_labels.columns)
            ),
        )
    )
    sampled_labels = ranked.where(F.col("rank") <= max_per_label)
    sampled_docs = select_doc_columns(docs).join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = sampled_docs.groupBy(*sampled_labels.columns).agg(
        F.expr("make_valid_utf8(nvl(min(text), '')) AS text")
    )
    return Sample(
        materialize(deduplicated),
        totals,
        {label: min(total, max_per_label) for label, total in totals.items()},
    )
