"""Partition a corpus with a k-d tree into shards of nearly equal byte size that co-locate similar documents.

Each document is a point with its metadata as coordinates and its size as weight. Each node is split
along its widest dimension at the weighted median, so the bytes on each side are proportional to its
number of leaves. All nodes on a level are split in the same few passes. Each pass builds a byte
histogram per node and keeps the bin containing the median, so no node is ever sorted or collected.
Only DataFrame operations are used, and the texts are read once and not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tripclock.functions.numbers import finite_or_null_sql
from tripclock.functions.sqltext import literal, quoted
from tripclock.llm.salting import with_duplicate_aggregates
from tripclock.llm.tasks import select_doc_columns
from tripclock.operators.lookups import Lookup
from tripclock.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    scoped,
)

METADATA_COLUMNS = ("lang", "source")
# Each pass narrows a node's median down to one of this many histogram bins.
BINS = 256
# Target rows per block and minimum number of blocks when numbering a shard's documents.
BLOCK_ROWS, MIN_BLOCKS = 250_000, 64

# Along an axis, points are ordered by coordinate, then by text hash, then by id hash for duplicate texts.
_COORDINATE_BITS = 19
_TEXT_BITS = 23
_COPY_BITS = 20
_SPLIT_KEY_SQL = f"shiftleft(bigint(place[axis]), {_TEXT_BITS + _COPY_BITS}) | tie"
_CHECKSUM_SQL = "crc32(nvl(CAST(text AS STRING), ''))"


def _coordinate(docs: DataFrame, column: str) -> Column:
    """Convert a column to a coordinate. Non-numeric values are hashed so that equal values are co-located."""
    if isinstance(docs.select(quoted(column)).schema[0].dataType, NumericType):
        return F.expr(finite_or_null_sql(column))
    return F.hash(F.col(quoted(column)).cast("string")).cast("double")


def _scale_coordinate_sql(value_sql: str, low: float | None, high: float | None) -> str:
    """Build SQL that min-max scales a coordinate to the range shared by all dimensions. Null maps to the minimum."""
    if low is None or low / 2 == high / 2:
        return "0"
    fraction_sql = (
        f"({value_sql} / 2 - {literal(low / 2)}) / {literal(high / 2 - low / 2)}"
    )
    return f"nvl(int({fraction_sql} * {2**_COORDINATE_BITS - 1}), 0)"


def _build_points(
    features: DataFrame,
    ranges: Sequence[Sequence[float | None]],
    max_group_bytes: float,
) -> DataFrame:
    """Compute each document's scaled coordinates (``place``) and tie-breaker (``tie``).

    Duplicate texts share one point unless their total size exceeds ``max_group_bytes``.
    """
    first_coordinates_sql = (
        "min(struct(doc_id, coordinates)).coordinates AS first_coordinates"
    )
    scaled_exprs = (
        _scale_coordinate_sql(f"nvl(first_coordinates, coordinates)[{axis}]", *bounds)
        for axis, bounds in enumerate(ranges)
    )
    id_hash_sql = (
        f"IF(group_size > {max_group_bytes}, xxhash64(doc_id) & {2**_COPY_BITS - 1}, 0)"
    )
    return with_duplicate_aggregates(
        features, "digest", first_coordinates_sql, "sum(size) AS group_size"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        f"array({', '.join(scaled_exprs)}) AS place",
        f"shiftleft(digest & {2**_TEXT_BITS - 1}, {_COPY_BITS}) | {id_hash_sql} AS tie",
    )


def _widest_axes(points: DataFrame) -> DataFrame:
    """Return each non-leaf node's widest ``axis``, full key range and target bytes for its left child (``wanted``)."""
    extents = (
        points.where("leaves > 1")
        .selectExpr(
            "shard", "leaves", "size", "posexplode(place) AS (axis, coordinate)"
        )
        .groupBy("shard", "leaves", "axis")
        .agg(
            F.expr("max(coordinate) - min(coordinate) AS width"),
            F.expr("sum(size) AS weight"),
        )
    )
    split_axes = extents.groupBy("shard", "leaves", "weight").agg(
        F.expr("min_by(axis, struct(-width, axis)) AS axis")
    )
    left_bytes_sql = "weight / leaves * (leaves div 2) AS wanted"
    return split_axes.selectExpr(
        "shard", "axis", "0L AS low", f"{2**62 - 1}L AS high", "weight", left_bytes_sql
    )


def _narrow_median_ranges(points: DataFrame, median_ranges: Lookup) -> DataFrame:
    """Narrow each node's key range, ``low`` to ``high``, to the bin where the cumulative bytes reach ``wanted``."""
    bins = (
        median_ranges.attach(points, ["shard"])
        .withColumn("key", F.expr(_SPLIT_KEY_SQL))
        .where("key BETWEEN low AND high")
        .groupBy(
            "shard",
            "axis",
            "wanted",
            F.expr(f"(key - low) div ((high - low) div {BINS} + 1) AS bin"),
        )
        .agg(
            F.expr("min(key) AS low"),
            F.expr("max(key) AS high"),
            F.expr("sum(size) AS weight"),
        )
        .withColumn(
            "before",
            F.expr("sum(weight) OVER (PARTITION BY shard ORDER BY bin) - weight"),
        )
    )
    median_bins = bins.where("before < wanted AND wanted <= before + weight")
    return median_bins.selectExpr(
        "shard", "axis", "low", "high", "weight", "wanted - before AS wanted"
    )


@scoped
def _split_nodes(points: DataFrame, slack: float) -> DataFrame:
    """Assign each point to a child node. A node is identified by its first ``shard`` and its number of ``leaves``."""
    median_ranges = Lookup.of(_widest_axes(points))
    while not median_ranges.table.where(f"low < high AND weight > {slack}").isEmpty():
        median_ranges = Lookup.of(_narrow_median_ranges(points, median_ranges))
    # Assign the final median bin to whichever side gives the smaller imbalance.
    splits = median_ranges.narrowed(
        "true", "shard", "axis", "IF(2 * wanted < weight, low - 1, high) AS cut"
    )
    is_right = f"{_SPLIT_KEY_SQL} > cut"
    left_leaves = "greatest(int(leaves div 2), 1)"
    child_exprs = {
        "shard": f"shard + IF({is_right}, {left_leaves}, 0)",
        "leaves": f"IF({is_right}, leaves - {left_leaves}, {left_leaves})",
    }
    reassigned = splits.attach(points, ["shard"], "left").withColumns(
        {name: F.expr(sql) for name, sql in child_exprs.items()}
    )
    return materialize(reassigned.select(*points.columns))


def _assign_slots(points: DataFrame, num_blocks: int) -> DataFrame:
    """Number each shard's documents in pseudorandom order, using per-block row numbers plus cumulative block offsets."""
    with_blocks = points.withColumn(
        "block", F.expr(f"pmod(xxhash64(doc_id, text_crc32), {num_blocks})")
    )
    offset_sql = "sum(count) OVER (PARTITION BY shard ORDER BY block) - count AS before"
    block_offsets = Lookup.of(
        with_blocks.groupBy("shard", "block")
        .count()
        .selectExpr("shard", "block", offset_sql)
    )
    window_sql = (
        "PARTITION BY shard, block ORDER BY xxhash64(doc_id), doc_id, text_crc32"
    )
    slot_sql = f"before + row_number() OVER ({window_sql}) - 1 AS slot"
    return block_offsets.attach(with_blocks, ["shard", "block"]).selectExpr(
        "doc_id", "size", "text_crc32", "shard", slot_sql
    )


@scoped
def assign_shards(
    docs: DataFrame,
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    dimensions: Sequence[str] | None = None,
    tolerance: float = 0.005,
) -> DataFrame:
    """Assign each document to a shard. The shard count is ``shards`` if given, or is derived from ``target_bytes``.

    The tree splits on log size and the ``dimensions`` columns, which default to the ``METADATA_COLUMNS``
    present in ``docs``. A shard's size differs from the mean by less than the largest document or the
    fraction ``tolerance``, whichever is greater. Duplicate texts stay in one shard unless their total size
    exceeds that bound; a larger group stays contiguous and is split wherever a median falls within it.

    Returns, per input row, ``doc_id``, ``size`` (UTF-8 text bytes plus one separator), ``text_crc32``,
    a 0-based ``shard`` and a consecutive 0-based ``slot`` within it. The result is reproducible on any
    cluster. Null text is treated as empty, and null or non-finite numbers sort lowest. Duplicate rows and
    null ids each get a slot; rows with the same id and text share a shard. A very long text is never
    split, so adjacent shards may be empty. Empty input returns no rows. Other columns are ignored.
    """
    if (
        target_bytes < 1
        or (shards is not None and shards < 1)
        or not 0 <= tolerance < 1
    ):
        raise ValueError(
            "need a positive size or number of shards, and 0 <= tolerance < 1"
        )
    dimensions = (
        [name for name in METADATA_COLUMNS if name in docs.columns]
        if dimensions is None
        else dimensions
    )
    size = F.expr("nvl(octet_length(CAST(text AS STRING)), 0) + 1L")
    features = docs.select(
        F.col("doc_id").cast("long"),
        size.alias("size"),
        F.expr(f"{_CHECKSUM_SQL} AS text_crc32"),
        F.expr("xxhash64(nvl(CAST(text AS STRING), '')) AS digest"),
        F.array(*(_coordinate(docs, name) for name in dimensions), F.log(size)).alias(
            "coordinates"
        ),
    )
    range_exprs = (
        f"struct(min(coordinates[{axis}]), max(coordinates[{axis}]))"
        for axis in range(len(dimensions) + 1)
    )
    metric_exprs = ("count(*)", "nvl(sum(size), 0)", "nvl(max(size), 0)", *range_exprs)
    features, (num_docs, total_bytes, max_doc_bytes, *ranges) = (
        materialize_with_metrics(features, *metric_exprs)
    )

    shards = shards or max(-(-total_bytes // target_bytes), 1)
    slack = int(tolerance * total_bytes / shards)
    points = _build_points(features, ranges, max(slack, max_doc_bytes)).selectExpr(
        "*", "0 AS shard", f"{shards} AS leaves"
    )
    points = materialize(points)
    release(features)
    for _ in range((shards - 1).bit_length() if num_docs else 0):
        points, previous_points = _split_nodes(points, slack), points
        release(previous_points)
    return _assign_slots(points, max(num_docs // shards // BLOCK_ROWS, MIN_BLOCKS))


def write_shards(docs: DataFrame, assignments: DataFrame, folder: str) -> None:
    """Write ``doc_id``, ``slot`` and ``text`` to new Parquet partitions ``shard=<n>``, sorted by slot.

    ``assignments`` is the result of :func:`assign_shards`. A large shard is written as several files.
    """
    texts = select_doc_columns(docs).selectExpr(
        "doc_id AS text_id", f"{_CHECKSUM_SQL} AS checksum", "text"
    )
    join_condition = F.expr("doc_id <=> text_id AND text_crc32 = checksum")
    texts = texts.dropDuplicates(["text_id", "checksum"])
    sharded_docs = assignments.join(texts, join_condition).select(
        "shard", "doc_id", "slot", "text"
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.parquet(folder, partitionBy="shard")
