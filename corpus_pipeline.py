"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the previous stage's output, and the input directory. All but the
last return documents. Each result is checkpointed as Parquet in the shared directory, so executor
loss never recomputes an earlier stage, and is deleted once the next checkpoint is written.
Each stage starts by releasing the memory used for query planning in earlier stages.

All stages process very long texts without truncation and return empty output for empty input. All
but the last pass extra columns through unchanged, regardless of their names.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///packed
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.functions.sqltext import quoted
from tripclock.llm import decontamination, language, lines, minhash, packing
from tripclock.llm.jobs import read_table
from tripclock.llm.memory import release_planning_memory
from tripclock.operators.prefilter import KeyFilter
from tripclock.session import build_session
from tripclock.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    scoped,
)

# Keep a document if its predicted language is at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``, prefiltering so only candidate matches are shuffled."""
    rejected, (rejected_count,) = materialize_with_metrics(
        rejected.select("doc_id").distinct(), "count(*)"
    )
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.struct(*map(quoted, docs.columns)).alias("document"),
    )
    key_filter = KeyFilter.of(rejected, ["doc_id"], rejected_count)
    return (
        key_filter.stopped(keyed_docs)
        .union(key_filter.passed(keyed_docs).join(rejected, "doc_id", "anti"))
        .select("document.*")
    )


@scoped
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident prediction from a model trained on the ``lang`` labels.

    Rows with a null id are also dropped, since downstream results cannot reference them. If no row has a ``lang``,
    the confidence check is skipped. Rows that share an id are kept or dropped together, here and in the other filters.
    """
    release_planning_memory(spark)
    docs = docs.where("doc_id IS NOT NULL")
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.where(language.HAS_LETTER)
    return _exclude_documents(
        docs,
        language.identify_languages(docs, model).where(
            F.col("score") < MIN_LANGUAGE_SCORE
        ),
    )


@scoped
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, update ``n_chars``, and drop documents reduced to whitespace.

    Among similar lines, keep the first by id and then position. Null and empty texts and rows with
    a null id are kept with no lines removed. Duplicate rows each get the same result.
    """
    release_planning_memory(spark)
    nested_docs = docs.select(
        "doc_id",
        "text",
        F.struct(*map(quoted, _metadata_columns(docs))).alias("others"),
    )
    cleaned = lines.deduplicate_lines(nested_docs).where(
        r"size(removed_lines) = 0 OR text RLIKE r'\S'"
    )
    result = cleaned.select("doc_id", "text", "others.*")
    if "n_chars" in docs.columns:
        result = result.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return result.select(*map(quoted, docs.columns))


def _metadata_columns(docs: DataFrame) -> list[str]:
    return [name for name in docs.columns if name not in ("doc_id", "text")]


@scoped
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of documents that share 80% of their five-word shingles.

    Null and empty texts and rows with a null id are kept unclustered. Duplicate rows are kept or dropped together.
    """
    release_planning_memory(spark)
    return _exclude_documents(
        docs,
        minhash.find_near_duplicates(docs, shingle_words=5, threshold=0.8).where(
            "NOT kept"
        ),
    )


@scoped
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with an item of the ``benchmark`` table in ``sf_dir``.

    Null and empty texts and rows with a null id are kept. Duplicate rows are kept or dropped together.
    An empty benchmark or an item with no words matches nothing.
    """
    release_planning_memory(spark)
    hits = decontamination.find_benchmark_passages(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return _exclude_documents(docs, hits.where("n_hit > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per piece with its token ids and their CRC-32.

    A null or empty text yields only the EOS token. Duplicate rows and rows with a null id are each packed.
    """
    release_planning_memory(spark)
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


@scoped
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        docs = materialize(result)
        release(result)
    return docs


@scoped
def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.input)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
