"""Build a hierarchical k-means tree over any number of vectors and route queries through it.

Each level splits every ``cell`` into at most ``FAN_OUT`` child cells, using centroids that a task fits
on a bounded sample of the cell. Vectors and queries are then cogrouped with the centroids in bounded
blocks, so no task has to load a whole cell, and the centroids are neither collected nor broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.operators.lookups import Lookup
from tripclock.sources.scratch import materialize

FAN_OUT = 64
# Approximate number of vectors sampled per centroid when splitting a cell.
SAMPLES_PER_CENTROID = 256
BLOCK_ROWS = 16_384
# Target cell size as a fraction of the limit, leaving headroom for skew.
FILL_FACTOR = 0.8

# A separate tree is built for each vector dimension.
CELL_KEYS = ["dimension", "cell"]
SAMPLE_HASH_SQL = "xxhash64(vec_id, embedding)"

_KMEANS_ITERATIONS = 12
_CENTROIDS_SCHEMA = "dimension int, cell long, child long, centroid array<double>"
_CELL_SCORES_SCHEMA = "query long, dimension int, cell long, promise double"


def to_matrix(rows: pa.Table, column: str = "embedding") -> np.ndarray:
    return rows[column].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def count_by_key(rows: DataFrame, keys: Sequence[str]) -> Lookup:
    return Lookup.of(rows.groupBy(*keys).agg(F.expr("count(*) AS size")))


def cogroup_in_blocks(
    side_input: DataFrame,
    rows: DataFrame,
    sizes: Lookup,
    block_rows: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each key's ``side_input`` and each salted block of its ``rows``, counted in ``sizes``."""
    keys = sizes.table.drop("size").columns
    num_blocks_sql = f"ceil(size / {block_rows})"
    replicated = sizes.attach(side_input, keys).withColumn(
        "block", F.expr(f"explode(sequence(0L, {num_blocks_sql} - 1))")
    )
    salted = sizes.attach(rows, keys).withColumn(
        "block", F.expr(f"pmod({SAMPLE_HASH_SQL}, {num_blocks_sql})")
    )
    num_partitions = sizes.table.selectExpr(f"nvl(sum({num_blocks_sql}), 1)").first()[0]
    group_keys = [*keys, "block"]
    left, right = (
        df.drop("size").repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in (replicated, salted)
    )
    return left.cogroup(right).applyInArrow(func, schema)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    scale = max(np.abs(vectors).max(), np.abs(centroids).max())
    centroids = centroids / scale
    return np.argmax(
        vectors / scale @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1
    )


def _fit_centroids(sample: pa.Table) -> pa.Table:
    """Run Lloyd's algorithm on the deduplicated sample, so that frequent vectors count only once."""
    vectors = np.unique(to_matrix(sample), axis=0).astype(float)
    centroids = vectors[
        np.random.default_rng(0).permutation(len(vectors))[
            : sample["children"][0].as_py()
        ]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        membership = np.equal.outer(
            np.arange(len(centroids)), _nearest_centroids(vectors, centroids)
        )
        membership = membership[membership.any(axis=1)]
        centroids = membership / membership.sum(axis=1, keepdims=True) @ vectors
    parent = sample.select(CELL_KEYS).take([0] * len(centroids))
    child_ids = FAN_OUT * parent["cell"].to_numpy() + np.arange(len(centroids))
    return parent.append_column("child", pa.array(child_ids)).append_column(
        "centroid", pa.array(centroids.tolist())
    )


def _assign_cells(children: pa.Table, rows: pa.Table) -> pa.Table:
    children = children.sort_by("child")
    cell_ids = children["child"].take(
        _nearest_centroids(to_matrix(rows), to_matrix(children, "centroid"))
    )
    return rows.drop_columns(["cell", "block"]).append_column("cell", cell_ids)


def _score_child_cells(children: pa.Table, queries: pa.Table) -> pa.Table:
    """Score each query against each child cell; ``promise`` is its inner product with the centroid (mean vector)."""
    vectors = to_matrix(queries)
    scores = (
        vectors
        / np.abs(vectors).max(axis=1, keepdims=True)
        @ to_matrix(children, "centroid").T
    )
    query_idx, child_idx = np.indices(scores.shape).reshape(2, -1)
    candidates = (
        queries.select(["query", "dimension"])
        .take(query_idx)
        .append_column("cell", children["child"].take(child_idx))
    )
    return candidates.append_column("promise", pa.array(scores.ravel()))


@dataclass(frozen=True)
class TreeLevel:
    """The ``centroids`` that split the parent cells, and the ``sizes`` of the resulting child cells."""

    centroids: DataFrame
    sizes: Lookup


def build_kmeans_tree(
    rows: DataFrame, num_vectors: int, max_cell_rows: int
) -> tuple[DataFrame, list[TreeLevel]]:
    """Assign each of ``num_vectors`` materialized vectors to a ``cell``; return the rows and the tree levels.

    ``max_cell_rows`` is approximate: vectors that k-means can't separate, such as duplicates, may exceed it.
    """
    rows = rows.withColumn("cell", F.lit(0).cast("long"))
    levels = []
    while num_vectors > max_cell_rows * FAN_OUT ** len(levels):
        sizes = levels[-1].sizes if levels else count_by_key(rows, CELL_KEYS)
        num_children_sql = f"IF(size > {max_cell_rows}, least(ceil(size / {FILL_FACTOR * max_cell_rows}), {FAN_OUT}), 1)"
        sample = sizes.attach(rows, CELL_KEYS).withColumn(
            "children", F.expr(f"int({num_children_sql})")
        )
        sample = sample.where(
            f"pmod({SAMPLE_HASH_SQL}, size) < children * {SAMPLES_PER_CENTROID}"
        ).groupBy(*CELL_KEYS)
        centroids = materialize(sample.applyInArrow(_fit_centroids, _CENTROIDS_SCHEMA))
        schema = rows.schema.toNullable().toDDL()
        rows = materialize(
            cogroup_in_blocks(centroids, rows, sizes, BLOCK_ROWS, _assign_cells, schema)
        )
        levels.append(TreeLevel(centroids, count_by_key(rows, CELL_KEYS)))
    return rows, levels


def routing_beam_width(num_probes: int) -> int:
    """Return the beam width used at non-leaf levels when probing ``num_probes`` leaf cells."""
    return (
        FAN_OUT
        if num_probes <= FAN_OUT
        else 2 * routing_beam_width(-(-num_probes // 2))
    )


def route_queries(
    queries: DataFrame,
    levels: Sequence[TreeLevel],
    num_probes: int | None,
    min_rows: int,
) -> DataFrame:
    """Replicate each materialized query to its top ``num_probes`` cells (all if ``None``), with their ``rank``.

    More cells are probed if those hold fewer than ``min_rows`` vectors. ``query`` must be a unique key.
    """
    routed = queries.selectExpr("*", "0L AS cell", "1 AS rank")
    window_sql = "OVER (PARTITION BY query ORDER BY promise DESC, cell)"
    for level in levels:
        sizes = count_by_key(routed.join(level.centroids, CELL_KEYS, "semi"), CELL_KEYS)
        scores = cogroup_in_blocks(
            level.centroids,
            routed,
            sizes,
            BLOCK_ROWS,
            _score_child_cells,
            _CELL_SCORES_SCHEMA,
        )
        ranked = level.sizes.attach(scores, CELL_KEYS).selectExpr(
            "query",
            "cell",
            f"row_number() {window_sql} AS rank",
            f"sum(size) {window_sql} - size AS before",
        )
        if num_probes is not None:
            max_rank = (
                num_probes if level is levels[-1] else routing_beam_width(num_probes)
            )
            ranked = ranked.where(f"rank <= {max_rank} OR before < {min_rows}")
        routed = queries.join(materialize(ranked.drop("before")), "query")
    return routed
