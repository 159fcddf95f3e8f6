"""Assign sequential line numbers without sorting an entire file in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.operators.lookups import Lookup

# Line ids are unique, so a block holds at most 2^18 lines and a span at most 2^22 blocks.
BLOCK_BITS = 18
SPAN_BITS = 22


def number_lines(lines_df: DataFrame, first_id: int = 1) -> DataFrame:
    """Add a per-file row number and a sequential id across all files.

    ``record_no`` starts at 1 in each file, ordered by ``line_id``. ``new_trip_id`` starts at
    ``first_id``, with files ordered by name. Lines are sorted only within blocks of adjacent ids;
    each block's offset comes from a running total of the block sizes.
    """
    lines_with_block_df = lines_df.selectExpr(
        "*", f"shiftright(line_id, {BLOCK_BITS}) AS block"
    )
    block_sizes = Lookup.of(
        lines_with_block_df.groupBy("file_name", "block").agg(
            F.expr("count(*) AS size")
        )
    )
    blocks_df = block_sizes.table.selectExpr(
        "*", f"shiftright(block, {SPAN_BITS}) AS span"
    )
    # There is normally one row per file, so the unpartitioned window is cheap.
    span_offsets_df = (
        blocks_df.groupBy("file_name", "span")
        .agg(F.expr("sum(size) AS size"))
        .selectExpr(
            "file_name",
            "span",
            "sum(size) OVER (ORDER BY file_name, span) - size AS before_span",
            "sum(size) OVER (PARTITION BY file_name ORDER BY span) - size AS before_span_in_file",
        )
    )
    offset_in_span_sql = (
        "sum(size) OVER (PARTITION BY file_name, span ORDER BY block) - size"
    )
    block_offsets_df = (
        blocks_df.selectExpr("*", f"{offset_in_span_sql} AS in_span")
        .join(span_offsets_df, ["file_name", "span"])
        .selectExpr(
            "file_name",
            "block",
            "before_span + in_span AS before_block",
            "before_span_in_file + in_span AS before_block_in_file",
        )
    )
    row_number_sql = (
        "row_number() OVER (PARTITION BY file_name, block ORDER BY line_id)"
    )
    return (
        lines_with_block_df.selectExpr("*", f"{row_number_sql} AS in_block")
        .join(block_offsets_df, ["file_name", "block"])
        .selectExpr(
            *lines_df.columns,
            "before_block_in_file + in_block AS record_no",
            f"before_block + in_block + {first_id - 1} AS new_trip_id",
        )
    )
