"""Corpus-wide removal of exact and near-duplicate lines, using only DataFrame operations.

Each line is normalised to lower-case words and fingerprinted map-side. An aggregation removes exact
duplicates. The distinct lines are then bucketed by their rarest shingles, which misses no similar pair,
or optionally by pairs of their SimHash blocks (:mod:`line_search`). Words are re-read only for lines that
share a bucket, and candidate pairs are verified by edit distance (:mod:`edits`). The first occurrence
in each connected component is kept.
"""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.functions.sqltext import quoted
from tripclock.llm.edits import EditSimilarity
from tripclock.llm.line_search import ShingleIndex, SimHashIndex, build_outlines
from tripclock.llm.linking import (
    PairVerifier,
    CountedTable,
    bucket_members,
    distinct_buckets,
    link_similar,
)
from tripclock.llm.salting import SALT_MASK_SQL, replicate_per_salt, add_salt
from tripclock.llm.tasks import repartition_small_input, select_doc_columns
from tripclock.operators.prefilter import KeyFilter
from tripclock.sources.scratch import materialize, materialize_with_metrics, scoped

# `version` distinguishes rows that have the same id but different texts.
_DOCUMENT_KEYS = ["doc_id", "version"]
_LINE_KEYS = [*_DOCUMENT_KEYS, "line_no"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
# Prefer the most frequent variant of a line, then the shortest: it is the most likely to match all the others.
_ECCENTRICITY_SQL = "-copies - 1 / outline.n_words AS eccentricity"
_WORDS_SQL = r"regexp_extract_all(lower(line), r'[\p{L}\p{M}\p{N}]+', 0)"


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.selectExpr(
        *_DOCUMENT_KEYS, r"posexplode(split(text, '\n')) AS (line_no, line)"
    )


def fingerprint_lines(
    texts: DataFrame, index: ShingleIndex | SimHashIndex
) -> DataFrame:
    """Return the position, 128-bit digest and ``blocks`` required by ``index`` for each line that has words."""
    # Using a generator stops the optimiser from tokenising each line again for the filter.
    hashed_lines = (
        _explode_lines(texts)
        .selectExpr(
            *_LINE_KEYS, f"inline_outer(array(named_struct('words', {_WORDS_SQL})))"
        )
        .where("size(words) > 0")
        .selectExpr(
            "*", "xxhash64(1, words) AS digest_high", "xxhash64(2, words) AS digest_low"
        )
    )
    return index.with_blocks(hashed_lines).drop("words")


def _deduplicate_exact_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each distinct line's first occurrence with its number of ``copies``, and the duplicates' positions.

    Most lines are unique. Counting by half of the digest finds the rest, so only those rows are shuffled in full.
    """
    duplicate_filter = CountedTable.of(
        lines.groupBy("digest_high").count().where("count > 1")
    ).filter(["digest_high"])
    candidates = add_salt(duplicate_filter.passed(lines), "node")
    agg_exprs = F.min(F.struct(*_LINE_KEYS, "node", "blocks")).alias("first"), F.expr(
        "count(*) AS copies"
    )
    groups = materialize(
        candidates.groupBy(*_DIGEST_COLUMNS).agg(*agg_exprs, F.expr(SALT_MASK_SQL))
    )
    first_position = F.struct(*(f"first.{name}" for name in _LINE_KEYS)).alias("first")
    first_positions = replicate_per_salt(
        groups.select(*_DIGEST_COLUMNS, "salts", first_position)
    )
    duplicates = candidates.join(first_positions, [*_DIGEST_COLUMNS, "salt"]).where(
        F.struct(*_LINE_KEYS) != F.col("first")
    )
    unique_lines = duplicate_filter.stopped(lines).selectExpr(
        *_LINE_KEYS, "node", "blocks", "1L AS copies"
    )
    return unique_lines.union(groups.select("first.*", "copies")), duplicates.select(
        *_LINE_KEYS
    )


def _normalised_lines(texts: DataFrame, nodes: CountedTable) -> DataFrame:
    """Return each node's words as a space-separated ``line``. Only first occurrences are shuffled."""
    positions = CountedTable(nodes.rows.select("node", *_LINE_KEYS), nodes.size)
    prefiltered = positions.filter(_LINE_KEYS).passed(
        _explode_lines(positions.filter(["doc_id"]).passed(texts))
    )
    node_lines = prefiltered.dropDuplicates(_LINE_KEYS).join(positions.rows, _LINE_KEYS)
    return materialize(
        node_lines.selectExpr("node", f"array_join({_WORDS_SQL}, ' ') AS line")
    )


def _build_line_outlines(normalised: DataFrame) -> DataFrame:
    # Repartition whole lines up front to avoid shuffling the exploded words.
    return build_outlines(
        normalised.repartition("node").selectExpr("node", "split(line, ' ') AS words")
    )


def _make_pair_verifier(
    normalised: DataFrame, similarity: EditSimilarity
) -> PairVerifier:
    def verify_pairs(pairs: CountedTable) -> DataFrame:
        pair_nodes = CountedTable(
            pairs.rows.selectExpr("explode(array(a, b)) AS node"), 2 * pairs.size
        )
        lines = pair_nodes.filter(["node"]).passed(normalised)
        left, right = (
            lines.selectExpr(f"node AS {side}", f"line AS {side}_line") for side in "ab"
        )
        is_similar = similarity.holds("split(a_line, ' ')", "split(b_line, ' ')")
        return (
            pairs.rows.join(left, "a")
            .join(right, "b")
            .where(is_similar)
            .select("a", "b")
        )

    return verify_pairs


def _near_duplicate_positions(components: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the positions of all linked nodes except the first in each connected component."""
    linked = components.union(
        components.selectExpr("component AS node", "component").distinct()
    )
    linked = add_salt(
        linked.join(nodes.select("node", F.struct(*_LINE_KEYS).alias("place")), "node"),
        "node",
    )
    first_positions = replicate_per_salt(
        linked.groupBy("component").agg(
            F.min("place").alias("first"), F.expr(SALT_MASK_SQL)
        )
    )
    return materialize(
        linked.join(first_positions, ["component", "salt"])
        .where("place <> first")
        .select("place.*")
    )


@scoped
def _near_duplicates_by_simhash(
    texts: DataFrame, distinct: DataFrame, index: SimHashIndex
) -> DataFrame:
    """Return the positions of ``distinct`` lines that match an earlier line, directly or transitively."""
    members = bucket_members(
        distinct.selectExpr("node", "struct(blocks) AS signature"), index
    )
    nodes = CountedTable.of(members.filter(["node"]).passed(distinct))
    normalised = _normalised_lines(texts, nodes)
    features = _build_line_outlines(normalised).join(nodes.rows, "node")
    signatures = features.selectExpr(
        "node", "struct(blocks, outline) AS signature", _ECCENTRICITY_SQL
    )
    signatures = CountedTable.of(signatures)
    components = link_similar(
        members,
        signatures.rows,
        index,
        _make_pair_verifier(normalised, index.similarity),
    )
    return _near_duplicate_positions(components, nodes.rows)


@scoped
def _near_duplicates_by_shingles(
    texts: DataFrame, distinct: DataFrame, index: ShingleIndex, n_words: int
) -> DataFrame:
    """Like :func:`_near_duplicates_by_simhash`, but with no false negatives."""
    rarest = index.rarest_shingles(distinct, n_words)
    # These shingles are all known to repeat, so prefiltering by bucket size would drop almost nothing.
    members = distinct_buckets(
        index.keyed(rarest.selectExpr("node", "struct(rarest) AS signature")).drop(
            "signature"
        )
    )
    nodes = CountedTable.of(members.filter(["node"]).passed(distinct).drop("blocks"))
    normalised = _normalised_lines(texts, nodes)
    features = _build_line_outlines(normalised).join(nodes.rows, "node")
    features = features.join(rarest.select("node", "n_shared"), "node")
    signatures = features.selectExpr(
        "node", "struct(n_shared, outline) AS signature", _ECCENTRICITY_SQL
    )
    signatures = CountedTable.of(signatures)
    index = replace(index, keys=1 + members.size // max(signatures.size, 1))
    components = link_similar(
        members,
        signatures.rows,
        index,
        _make_pair_verifier(normalised, index.similarity),
    )
    return _near_duplicate_positions(components, nodes.rows)


@scoped
def _find_lines_to_remove(
    texts: DataFrame, similarity: EditSimilarity, recall: float
) -> DataFrame:
    """Return the ``removed`` line numbers for each document that has lines to remove."""
    index = (
        ShingleIndex(similarity)
        if similarity.exact
        else SimHashIndex.for_recall(similarity, recall)
    )
    lines = fingerprint_lines(texts, index).withColumn(
        "node", F.monotonically_increasing_id()
    )
    lines, (n_blocks,) = materialize_with_metrics(lines, "nvl(sum(size(blocks)), 0)")
    distinct, exact_duplicates = _deduplicate_exact_lines(lines)
    if similarity.exact:
        near_duplicates = _near_duplicates_by_shingles(texts, distinct, index, n_blocks)
    else:
        near_duplicates = _near_duplicates_by_simhash(texts, distinct, index)
    removed_expr = F.expr("sort_array(collect_set(line_no)) AS removed")
    return materialize(
        exact_duplicates.union(near_duplicates)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(removed_expr)
    )


@scoped
def deduplicate_lines(
    docs: DataFrame, min_similarity: float = 0.8, recall: float = 1
) -> DataFrame:
    """Keep the first line in each group of similar lines, ordered by ``doc_id`` and then by position.

    Texts are split on line feeds, and lines are compared as lower-case alphanumeric tokens. Lines with
    the same 128-bit token digest are exact duplicates and are always found. Other lines match if their
    word-level edit distance is at most ``1 - min_similarity`` times the longer line's length. By default
    no match is missed. A ``recall`` below 1 switches to the SimHash search, which is sized to reach that
    recall for pairs exactly at the threshold and has higher recall for more similar pairs.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_lines`` and the zero-based
    ``removed_lines``, followed by the other columns of ``docs`` whose names don't conflict with these. Lines
    without a letter or digit are always kept, and long lines are not truncated. A null text stays
    null and has no lines; a text with all lines removed becomes empty. Rows with the same id and text are one
    document and get the same result. Rows with a null id pass through unchanged and don't affect other rows.
    Empty input returns no rows.
    """
    if not 0 < recall <= 1:
        raise ValueError("need 0 < recall <= 1")
    texts = (
        repartition_small_input(select_doc_columns(docs))
        .where("doc_id IS NOT NULL")
        .withColumn("version", F.xxhash64("text"))
    )
    removals = _find_lines_to_remove(
        texts, EditSimilarity(Decimal(str(min_similarity)), exact=recall == 1), recall
    )

    passthrough_cols = [
        name
        for name in docs.columns
        if name.lower() not in ("doc_id", "text", "n_lines", "removed_lines")
    ]
    typed_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.struct(*(F.col(quoted(name)) for name in passthrough_cols)).alias("others"),
    )
    # Shuffle only the documents that may have lines to remove.
    affected_filter = KeyFilter.of(removals, ["doc_id"])
    remaining_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n])"
    )
    # Using a generator stops a downstream filter on the text from splitting it again for every line.
    updated_docs = (
        affected_filter.passed(typed_docs)
        .withColumn("version", F.xxhash64("text"))
        .join(removals, _DOCUMENT_KEYS, "left")
        .selectExpr("*", r"inline_outer(array(struct(split(text, '\n') AS lines)))")
        .withColumn("text", F.expr(rf"nvl(array_join({remaining_lines}, '\n'), text)"))
        .selectExpr(
            "doc_id", "text", "array_size(lines) AS n_lines", "removed", "others"
        )
    )
    n_newlines = r"octet_length(text) - octet_length(replace(text, '\n'))"
    unchanged_docs = affected_filter.stopped(typed_docs).selectExpr(
        "doc_id", "text", f"{n_newlines} + 1", "NULL", "others"
    )
    return updated_docs.union(unchanged_docs).selectExpr(
        "doc_id",
        "text",
        "nvl(n_lines, 0) AS n_lines",
        "nvl(removed, array()) AS removed_lines",
        *(f"others.{quoted(name)}" for name in passthrough_cols),
    )
