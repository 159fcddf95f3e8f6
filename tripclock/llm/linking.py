"""Similarity clustering: from signatures to verified links to connected components.

Everything here uses the DataFrame API. Each step is materialized to shared storage to truncate the
lineage, so losing an executor recomputes at most one step. Each intermediate table is released once
the next one is written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.llm.salting import SALT_MASK_SQL, replicate_per_salt, add_salt
from tripclock.operators.prefilter import KeyFilter
from tripclock.sources.scratch import (
    Workspace,
    materialize_with_metrics,
    release,
    scoped,
)

# The final pairwise comparisons in a bucket are partitioned into tiles of about this many rows and columns.
TILE_ROWS, TILE_COLUMNS = 256, 4096
# Pivot rounds continue while the remaining comparisons per member and signature key exceed this limit and
# the last round halved them. The limit is per key because the same pair collides in many buckets.
COMPARISONS_PER_KEY = 5
# Intermediate tables are usually far smaller than the corpus, so their partition counts scale with their row counts.
ROWS_PER_TASK = 100_000
SIGNATURES_PER_TASK = 30_000
# Bucket keys stored per member when they can't be derived from its signature. Affects performance only.
CARRIED_BUCKETS = 16

_SIGNATURE_COLUMNS = ("a_signature", "b_signature")


class BucketIndex(Protocol):
    """A bucketing scheme for signatures, expressed as SQL over named columns. Near signatures share a bucket."""

    # The number of bucket keys per signature.
    keys: int

    def keyed(self, signatures: DataFrame) -> DataFrame:
        """Explode each row into one row per ``bucket`` of its ``signature``."""

    def is_near(self, a: str, b: str) -> str:
        """Return a SQL predicate for whether two signatures may match. It is evaluated in every shared bucket."""

    def is_likely(self, a: str, b: str) -> str:
        """Return a stricter, costlier predicate for near signatures, evaluated only in their first shared bucket."""

    def first_shared_bucket(self, a: str, b: str) -> str | None:
        """Return SQL for the smallest shared key, or None if it can't be derived from the signatures."""


class CountedTable(NamedTuple):
    """A materialized DataFrame and its row count."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame, max_rows: int | None = None) -> CountedTable:
        """Materialize and count ``rows``. ``max_rows`` is an upper-bound hint that avoids writing many small files."""
        materialized_df, (size,) = materialize_with_metrics(
            rows if max_rows is None else _coalesce_by_size(rows, max_rows), "count(*)"
        )
        return cls(_coalesce_by_size(materialized_df, size), size)

    def filter(self, on: Sequence[str]) -> KeyFilter:
        """Build a prefilter that keeps rows of other tables whose join key ``on`` may occur in this table."""
        return KeyFilter.of(
            self.rows, on, self.size if self.size <= ROWS_PER_TASK else None
        )


PairVerifier = Callable[[CountedTable], DataFrame]


def _coalesce_by_size(rows: DataFrame, size: int) -> DataFrame:
    return rows.coalesce(1 + size // ROWS_PER_TASK)


@scoped
def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``a``-``b`` to its ``component``, the smallest node reachable from it.

    Component roots are omitted from the result. In each iteration a node's parent is its smallest
    neighbour; the edge to the parent is redirected to the grandparent, and every other edge to the
    parents of its endpoints. The edge count never grows, path lengths halve, and high-degree nodes
    only pass through aggregations and joins.
    """
    edges, edge_count = CountedTable.of(
        links.where("a <> b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS component"
        )
    )
    changed_count = edge_count
    while changed_count:
        parents = edges.groupBy("node").agg(F.min("component").alias("parent"))
        grandparents = parents.selectExpr("node AS component", "parent AS above")
        updated_edges = (
            edges.join(parents, "node")
            .join(grandparents, "component", "left")
            .selectExpr(
                "IF(component = parent, node, parent) AS a",
                "coalesce(above, component) AS b",
                "component <> parent OR above IS NOT NULL AS moved",
            )
            .where("a <> b")
            .groupBy(
                F.expr("greatest(a, b) AS node"), F.expr("least(a, b) AS component")
            )
            .agg(F.expr("bool_or(moved) AS moved"))
        )
        materialized_df, (edge_count, changed_count) = materialize_with_metrics(
            _coalesce_by_size(updated_edges, edge_count), "count(*)", "count_if(moved)"
        )
        release(edges)
        edges = _coalesce_by_size(materialized_df.drop("moved"), edge_count)
    return edges


def distinct_buckets(members: DataFrame) -> CountedTable:
    """Return the ``bucket`` and ``node`` rows of buckets with multiple members. Scans ``members`` twice.

    Near duplicates collide in many buckets, so buckets with identical membership are deduplicated
    on a best-effort basis, keeping the smallest key.
    """
    with Workspace() as workspace:
        # Use a sum rather than XOR so that a node appearing twice in a bucket doesn't cancel out.
        hash_sums_sql = ", ".join(
            f"sum(shiftright(xxhash64({seed}, node), 24))" for seed in range(3)
        )
        fingerprints = members.groupBy("bucket").agg(
            F.expr(f"array({hash_sums_sql}) AS crew"), F.expr("count(*) AS size")
        )
        unique_buckets = CountedTable.of(
            fingerprints.where("size > 1")
            .groupBy("crew")
            .agg(F.min("bucket").alias("bucket"))
            .drop("crew")
        )
        filtered_members = CountedTable.of(
            unique_buckets.filter(["bucket"]).passed(members)
        )
        workspace.keep(filtered_members.rows)
    return filtered_members


def bucket_members(signatures: DataFrame, index: BucketIndex) -> CountedTable:
    """Return the :func:`distinct_buckets` of ``signatures``, optimized for mostly unique bucket keys."""
    with Workspace() as workspace:
        # Nearly all buckets are singletons. Find the rest by counting keys first, so that few nodes are shuffled.
        # Use small partitions, since each signature explodes into many keys that a task must hold in memory.
        repartitioned_df = signatures.select("signature").repartition(
            1 + signatures.count() // SIGNATURES_PER_TASK
        )
        shared_buckets = CountedTable.of(
            index.keyed(repartitioned_df)
            .groupBy("bucket")
            .count()
            .where("count > 1")
            .drop("count")
        )
        members = CountedTable.of(
            shared_buckets.filter(["bucket"]).passed(
                index.keyed(signatures).select("node", "bucket")
            )
        )
        members = distinct_buckets(members.rows)
        workspace.keep(members.rows)
    return members


def _unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, each with its component as ``label``.

    ``outside`` flags members that aren't in their bucket's largest component. The bucket's ``pivot``
    is the member with the lowest eccentricity among its smallest components.
    """
    labelled_members = add_salt(
        members.join(components, "node", "left"), "node"
    ).selectExpr(
        "bucket", "salt", "node", "eccentricity", "nvl(component, node) AS label"
    )
    agg_exprs = (
        "max(struct(size, label)).label AS main",
        "min(struct(size, centre)).centre AS pivot",
        "sum(size) AS members",
        "sum(size) - max(size) AS outsiders",
        "bit_or(salts) AS salts",
    )
    bucket_stats = (
        labelled_members.groupBy("bucket", "label")
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS size",
                    "min(struct(eccentricity, node, label)) AS centre",
                    SALT_MASK_SQL,
                ),
            )
        )
        .groupBy("bucket")
        .agg(*map(F.expr, agg_exprs))
    )
    unresolved_df = labelled_members.join(
        replicate_per_salt(bucket_stats.where("outsiders > 0")), ["bucket", "salt"]
    )
    return unresolved_df.drop("salt").withColumn("outside", F.expr("label <> main"))


def _pivot_pairs(
    unresolved_df: DataFrame, signatures: DataFrame, index: BucketIndex
) -> DataFrame:
    """Return candidate pairs between each bucket's pivot and its members from other components."""
    pairs = unresolved_df.where("label <> pivot.label").selectExpr(
        "pivot.node AS a", "node AS b"
    )
    left, right = (
        signatures.selectExpr(f"node AS {side}", f"signature AS {side}_signature")
        for side in "ab"
    )
    pairs_with_signatures = pairs.distinct().join(left, "a").join(right, "b")
    return pairs_with_signatures.where(
        f"{index.is_near(*_SIGNATURE_COLUMNS)} AND {index.is_likely(*_SIGNATURE_COLUMNS)}"
    ).select("a", "b")


def _remaining_pairs(
    unresolved_df: DataFrame, signatures: DataFrame, index: BucketIndex
) -> DataFrame:
    """Return all cross-component candidate pairs, each from one bucket. Large buckets are split into tiles."""
    signatures = signatures.select("node", "signature")
    canonical_bucket_sql = index.first_shared_bucket(*_SIGNATURE_COLUMNS)
    if canonical_bucket_sql is None:
        # Two components are compared in every bucket containing both, so one known shared bucket per pair is enough.
        # Keys are ordered by ascending frequency, so the largest are the most likely to be shared.
        top_buckets = F.expr(
            f"slice(sort_array(collect_list(bucket), false), 1, {CARRIED_BUCKETS}) AS buckets"
        )
        signatures_with_buckets = signatures.join(
            unresolved_df.groupBy("node").agg(top_buckets), "node"
        )
        signature = F.col("signature").withField("buckets", F.col("buckets"))
        signatures = signatures_with_buckets.select(
            "node", signature.alias("signature")
        )
        canonical_bucket_sql = "nvl(array_max(array_intersect(a_signature.buckets, b_signature.buckets)), bucket)"
    tiled_df = unresolved_df.join(signatures, "node").selectExpr(
        "*",
        f"ceil(outsiders / {TILE_ROWS}) AS tile_rows",
        f"ceil(members / {TILE_COLUMNS}) AS tile_columns",
    )
    left = tiled_df.where("outside").selectExpr(
        "bucket",
        "node AS a",
        "label AS a_label",
        "signature AS a_signature",
        "pmod(xxhash64(node), tile_rows) AS tile_row",
        "explode(sequence(0L, tile_columns - 1)) AS tile_column",
    )
    right = tiled_df.selectExpr(
        "bucket",
        "node AS b",
        "label AS b_label",
        "signature AS b_signature",
        "outside",
        "pmod(xxhash64(node, 1), tile_columns) AS tile_column",
        "explode(sequence(0L, tile_rows - 1)) AS tile_row",
    )
    pair_predicate = f"""a_label <> b_label AND (a < b OR NOT outside) AND {index.is_near(*_SIGNATURE_COLUMNS)}
        AND bucket = {canonical_bucket_sql} AND {index.is_likely(*_SIGNATURE_COLUMNS)}"""
    return (
        left.join(right, ["bucket", "tile_row", "tile_column"])
        .where(pair_predicate)
        .select("a", "b")
        .distinct()
    )


def _merge_components(
    components: DataFrame, pairs: CountedTable, confirm: PairVerifier
) -> DataFrame:
    """Recompute the components after adding the ``pairs`` verified by ``confirm`` as edges."""
    if not pairs.size:
        return components
    return connected_components(
        confirm(pairs).union(components.selectExpr("node AS a", "component AS b"))
    )


@scoped
def link_similar(
    members: CountedTable,
    signatures: DataFrame,
    index: BucketIndex,
    confirm: PairVerifier,
) -> DataFrame:
    """Return the :func:`connected_components` of all links between :func:`bucket_members`.

    ``signatures`` lists the eligible nodes, each with one or more ``signature`` rows. Two members
    of a bucket are linked if their signatures are near and they pass ``confirm``, which filters a
    table of candidate pairs ``a``, ``b``.

    No link between two components is missed, but pairs within a component are never enumerated.
    Members are first compared with one pivot per bucket, which resolves a group of duplicates in
    linear time. Only the members still unresolved are then compared with the rest of their bucket.
    The pivot is the member with the lowest ``eccentricity``, a column that affects performance only.
    """
    components = signatures.selectExpr("node", "node AS component").limit(0)
    active_members = members.rows.join(
        signatures.select("node", "eccentricity"), "node"
    )
    unresolved_df = _unresolved_members(active_members, components)
    member_count = members.size
    prev_comparisons = None
    while True:
        components = _merge_components(
            components,
            CountedTable.of(
                _pivot_pairs(unresolved_df, signatures, index), member_count
            ),
            confirm,
        )
        unresolved_df, (member_count, comparisons) = materialize_with_metrics(
            _coalesce_by_size(
                _unresolved_members(active_members, components), member_count
            ),
            "count(*)",
            "nvl(sum(outsiders), 0)",
        )
        if not member_count:
            return components
        unresolved_df = _coalesce_by_size(unresolved_df, member_count)
        if comparisons <= COMPARISONS_PER_KEY * index.keys * member_count or (
            prev_comparisons and 2 * comparisons > prev_comparisons
        ):
            return _merge_components(
                components,
                CountedTable.of(
                    _remaining_pairs(unresolved_df, signatures, index), comparisons
                ),
                confirm,
            )
        # The next round compares each pivot with its whole bucket, so the pivot can be dropped afterwards.
        active_members = unresolved_df.where("node <> pivot.node")
        prev_comparisons = comparisons
