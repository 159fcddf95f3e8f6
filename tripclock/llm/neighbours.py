"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Vectors are clustered into cells (:mod:`clusters`), and oversized cells are split into multiple
shards. Queries run in bounded blocks and probe only the shards of their top-ranked cells, and the
per-shard results are merged into a global top k. The number of probes depends on the data, so it is
calibrated by running an exact search for a sample of queries and ranking their true neighbours' cells.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.llm.arrays import expand_ranges, lengths_to_offsets
from tripclock.llm.clusters import (
    CELL_KEYS,
    SAMPLE_HASH_SQL,
    TreeLevel,
    routing_beam_width,
    build_kmeans_tree,
    to_matrix,
    cogroup_in_blocks,
    route_queries,
    count_by_key,
)
from tripclock.llm.hnsw import NO_NODE, HnswGraph
from tripclock.llm.tasks import Batches, map_batches, ship_package
from tripclock.operators.lookups import Lookup
from tripclock.sources.scratch import (
    Workspace,
    materialize,
    materialize_with_metrics,
    scoped,
)

# Number of sample queries used to calibrate the probe count. They are sent to every shard.
TRIAL_QUERIES = 200

_SHARD_KEYS = [*CELL_KEYS, "shard"]
# One row per shard. Identical vectors share one node, which lists their ids in ascending order.
_SHARD_SCHEMA = (
    "dimension int, cell long, shard long, degree int, sizes array<long>, neighbours binary,"
    " vectors binary, vector_type string, id_offsets binary, vec_ids binary"
)
_RESULT_COLUMNS = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Spark orders NaN above infinity, so this is a finite number only if all components are.
_MAX_ABS_COMPONENT_SQL = (
    "greatest(abs(array_min(embedding)), abs(array_max(embedding)))"
)


def _valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return the distinct rows with a non-null id and a finite, non-zero vector."""
    is_float32 = (
        dict(embeddings.select("embedding").dtypes)["embedding"] == "array<float>"
    )
    return (
        embeddings.select(
            F.col("vec_id").cast("long"),
            F.col("embedding").cast("array<float>" if is_float32 else "array<double>"),
        )
        .where(
            "vec_id IS NOT NULL AND size(array_compact(embedding)) = size(embedding)"
        )
        .where(
            f"{_MAX_ABS_COMPONENT_SQL} > 0 AND {_MAX_ABS_COMPONENT_SQL} < double('inf')"
        )
        .distinct()
        .withColumn("dimension", F.size("embedding"))
    )


def _build_shard(embeddings: pa.Table, degree: int, beam: int) -> pa.Table:
    # The sort and the permutation depend only on the vectors, so a retried task builds the same graph.
    unique_vectors, nodes = np.unique(
        to_matrix(embeddings), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[permutation]
    nodes = np.argsort(permutation)[nodes.ravel()]
    graph = HnswGraph.build(vectors, degree, beam)
    ids = embeddings["vec_id"].to_numpy()
    columns = {
        "degree": pa.array([degree], pa.int32()),
        "sizes": [graph.sizes],
        "neighbours": [graph.neighbours.tobytes()],
        "vectors": [vectors.tobytes()],
        "vector_type": [vectors.dtype.str],
        "id_offsets": [lengths_to_offsets(np.bincount(nodes)).tobytes()],
        "vec_ids": [ids[np.lexsort((ids, nodes))].tobytes()],
    }
    return pa.table({name: embeddings[name][:1] for name in _SHARD_KEYS} | columns)


def _search_shard(
    shard_table: pa.Table, queries: pa.Table, k: int, beam: int | None
) -> pa.Table:
    """Return each query's top ``k`` rows in a shard, scored in double precision. Uses brute force if ``beam`` is None."""
    if not len(shard_table) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    (shard,) = shard_table.to_pylist()
    vectors = np.frombuffer(shard["vectors"], shard["vector_type"]).reshape(
        -1, shard["dimension"]
    )
    offsets, ids = (
        np.frombuffer(shard[name], np.int64) for name in ("id_offsets", "vec_ids")
    )
    graph = HnswGraph(
        vectors,
        shard["sizes"],
        shard["degree"],
        np.frombuffer(shard["neighbours"], np.int32),
    )
    queries = queries.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = to_matrix(queries)
    results = []
    if beam is None:
        candidate_batches = [
            (
                slice(0, len(queries)),
                np.argsort(-query_vectors.astype(np.float64) @ vectors.T, axis=1),
            )
        ]
    else:
        candidate_batches = graph.search(query_vectors, max(beam, 2 * k + 1))
    # The graph ranks in single precision, so rescore 2k nodes exactly, plus one that may be the query itself.
    for query_slice, nodes in candidate_batches:
        rows, columns = np.nonzero(nodes[:, : 2 * k + 1] != NO_NODE)
        nodes = nodes[rows, columns]
        rows = rows + query_slice.start
        scores = (vectors[nodes].astype(np.float64) * query_vectors[rows]).sum(axis=1)
        id_counts = np.minimum(np.diff(offsets)[nodes], k + 1)
        rows = np.repeat(rows, id_counts)
        scores = np.repeat(scores, id_counts)
        vec_ids = ids[expand_ranges(offsets[nodes], id_counts)]
        order = np.lexsort((vec_ids, -scores, rows))
        order = order[vec_ids[order] != query_ids[rows[order]]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
        ]
        results.append(
            pa.table(
                [query_ids[rows[top_k]], vec_ids[top_k], scores[top_k]],
                schema=_RESULT_SCHEMA,
            )
        )
    return pa.concat_tables(results)


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank_sql = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr(
        "query_id", rank_sql, *candidates.drop("query_id").columns
    ).where(F.col("rank") <= k)


def _assign_query_ids(queries: DataFrame) -> DataFrame:
    return materialize(queries.withColumn("query", F.monotonically_increasing_id()))


@dataclass(frozen=True)
class NeighbourIndex:
    """A sharded HNSW index: the materialized ``graphs``, each cell's ``shards``, and the k-means tree's ``levels``."""

    graphs: DataFrame
    shards: Lookup
    levels: list[TreeLevel]

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        shard_rows: int = 8192,
        degree: int = 24,
        beam: int = 100,
    ) -> NeighbourIndex:
        """Index every ``vec_id`` and ``embedding``, with at most about ``shard_rows`` rows per graph.

        Rows with a null id are dropped, as are vectors that are null, empty, zero or contain a null
        or non-finite component. Duplicate rows count once. Vectors of each dimension are indexed
        separately. Empty input produces an index that returns no results. Other columns are ignored.
        """
        if degree < 2 or beam < degree:
            raise ValueError("need 2 <= degree <= beam")
        ship_package(embeddings.sparkSession)
        with Workspace() as workspace:
            valid_df, (row_count,) = materialize_with_metrics(
                _valid_embeddings(embeddings), "count(*)"
            )
            clustered_df, levels = build_kmeans_tree(valid_df, row_count, shard_rows)
            cell_sizes = (
                levels[-1].sizes if levels else count_by_key(clustered_df, CELL_KEYS)
            )
            shard_count_sql = f"ceil(size / {shard_rows})"
            shards = Lookup.of(
                cell_sizes.table.selectExpr(
                    *CELL_KEYS, f"explode(sequence(0L, {shard_count_sql} - 1)) AS shard"
                )
            )
            sharded_df = cell_sizes.attach(clustered_df, CELL_KEYS).withColumn(
                "shard", F.expr(f"pmod({SAMPLE_HASH_SQL}, {shard_count_sql})")
            )
            by_shard = sharded_df.repartitionByRange(
                2 * shards.table.count() + 1, *_SHARD_KEYS
            ).groupBy(*_SHARD_KEYS)
            graphs = materialize(
                by_shard.applyInArrow(
                    lambda group: _build_shard(group, degree, beam), _SHARD_SCHEMA
                )
            )
            tree_tables = [
                table
                for level in levels
                for table in (level.centroids, level.sizes.table)
            ]
            for table in (graphs, shards.table, *tree_tables):
                workspace.keep(table)
        return cls(graphs, shards, levels)

    def _true_cells(self, sample_queries: pa.Table, k: int) -> DataFrame:
        """Return the ``cell`` of each sample query's exact ``k`` nearest neighbours, using one scan of all shards."""

        def scan_shards(batches: Batches) -> Batches:
            for shard in (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            ):
                results = _search_shard(
                    shard,
                    sample_queries.filter(
                        pc.equal(sample_queries["dimension"], shard["dimension"][0])
                    ),
                    k,
                    None,
                )
                yield from results.append_column(
                    "cell", pa.repeat(shard["cell"][0], len(results))
                ).to_batches()

        candidates = map_batches(
            self.graphs, scan_shards, f"{_RESULT_COLUMNS}, cell long"
        )
        return materialize(
            _top_k_per_query(candidates, k).selectExpr("query_id AS vec_id", "cell")
        )

    @scoped
    def probes_for(self, queries: DataFrame, k: int, recall: float) -> int:
        """Estimate how many cells a query must probe to cover the fraction ``recall`` of its ``k`` nearest neighbours."""
        sample_queries = _assign_query_ids(
            _valid_embeddings(queries)
            .orderBy(F.expr(SAMPLE_HASH_SQL))
            .limit(TRIAL_QUERIES)
        )
        true_cells = self._true_cells(sample_queries.toArrow(), k)
        beam_width = routing_beam_width(1)
        while True:
            probed_cells = (
                route_queries(sample_queries, self.levels, beam_width, k + 1)
                .groupBy("vec_id", "cell")
                .agg(F.min("rank").alias("rank"))
            )
            ranks = (
                true_cells.join(probed_cells, ["vec_id", "cell"], "left")
                .fillna(beam_width + 1)
                .toArrow()["rank"]
                .to_numpy()
            )
            probe_count = (
                int(np.quantile(ranks, recall, method="higher")) if len(ranks) else 1
            )
            if probe_count <= beam_width:
                return probe_count
            beam_width = routing_beam_width(probe_count)

    @scoped
    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.95,
        beam: int = 200,
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` neighbours by inner product, excluding its own id.

        Queries probe enough cells to cover the fraction ``recall`` of their nearest neighbours; 1
        probes all cells. ``queries`` has the same columns and validity rules as the indexed table.
        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``; ties go to the
        smaller id. A query is compared only with vectors of the same dimension. An id with multiple
        vectors is ranked by its highest score.
        """
        if not 0 < recall <= 1:
            raise ValueError("need 0 < recall <= 1")
        ship_package(queries.sparkSession)
        valid_queries = _assign_query_ids(_valid_embeddings(queries))
        probe_count = (
            self.probes_for(valid_queries, k, recall)
            if self.levels and recall < 1
            else None
        )
        routed_queries = self.shards.attach(
            route_queries(valid_queries, self.levels, probe_count, k + 1), CELL_KEYS
        )

        def search_block(shard_table: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_shard(shard_table, query_block, k, beam)

        candidates = cogroup_in_blocks(
            self.graphs,
            routed_queries,
            count_by_key(routed_queries, _SHARD_KEYS),
            block_rows,
            search_block,
            _RESULT_COLUMNS,
        )
        return _top_k_per_query(
            candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")),
            k,
        )
