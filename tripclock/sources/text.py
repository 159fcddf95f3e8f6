"""Ingest raw text files as numbered lines: ``line_id``, ``file_name`` and ``line``.

``file_name`` is the path relative to the input folder, so identical names in different subfolders don't collide.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.operators.lookups import Lookup
from tripclock.sources.digests import list_files_with_digests, require_unchanged
from tripclock.sources.files import build_file_filter, read_pieces, with_file_name
from tripclock.sources.layouts import Layout
from tripclock.sources.records import infer_layout, parse_lines
from tripclock.sources.scratch import materialize
from tripclock.sources.store import Store

# Files are identified by name and content digest, so a touched or redelivered file is new only if its bytes differ.
_FILE_KEY_COLUMNS = ["file_name", "digest"]
_SPLIT_KEY_COLUMNS = ["delivery", "path", "split"]


@dataclass(frozen=True)
class TextFiles:
    """Materialized lines with arrival IDs (``text``) and one metadata row per input split (``splits``).

    Line IDs depend only on the files, not on how Spark split them, so holdouts keyed by line ID are
    reproducible. The text is not shuffled: each split is offset by the number of lines that precede it.
    """

    text: DataFrame
    splits: DataFrame

    def lines(self, *split_columns: str) -> DataFrame:
        """Return each line's ``line_id``, ``file_name`` and ``line``, plus the requested ``split_columns``."""
        split_lookup = Lookup.of(
            self.splits.select(
                *_SPLIT_KEY_COLUMNS, "file_name", "id_shift", *split_columns
            )
        )
        joined_df = split_lookup.attach(self.text, _SPLIT_KEY_COLUMNS)
        return joined_df.selectExpr(
            "arrival + id_shift AS line_id", "file_name", "line", *split_columns
        )

    def first_lines(self) -> DataFrame:
        """Return each file's ``file_name``, its first ``line`` and that line's ID as ``first_id``."""
        first_splits_df = self.splits.where("first_id = first_id_in_file")
        joined_df = Lookup.of(
            first_splits_df.select(
                *_SPLIT_KEY_COLUMNS, "file_name", "first_arrival", "first_id"
            )
        ).attach(self.text, _SPLIT_KEY_COLUMNS)
        return joined_df.where("arrival = first_arrival").select(
            "file_name", "first_id", "line"
        )


def _with_arrival_ids(text_df: DataFrame, delivery: int) -> DataFrame:
    """Add delivery and arrival IDs. Arrival IDs can change between reads, so the result must be materialized."""
    return text_df.selectExpr(
        "*", f"{delivery}L AS delivery", "monotonically_increasing_id() AS arrival"
    )


def _compute_split_id_ranges(
    materialized_df: DataFrame, folder: str, first_id: int
) -> DataFrame:
    """Compute the line ID range of each input split, ordering files by path."""
    aggregations = (
        F.expr("count(*) AS lines"),
        F.expr("min(arrival) AS first_arrival"),
    )
    # The windows process one row per split, as many as Spark itself lists to plan the read.
    return (
        with_file_name(
            materialized_df.groupBy(*_SPLIT_KEY_COLUMNS, "size", "modified").agg(
                *aggregations
            ),
            folder,
        )
        .withColumn(
            "first_id",
            F.expr(f"sum(lines) OVER (ORDER BY path, split) - lines + {first_id}"),
        )
        .withColumn(
            "first_id_in_file", F.expr("min(first_id) OVER (PARTITION BY path)")
        )
        .withColumn("id_shift", F.expr("first_id - first_arrival"))
    )


def _read_files_with_arrival_ids(
    folder: str, files: Lookup, delivery: int
) -> DataFrame:
    """Read the lines of the given files, assigning arrival IDs before a join can reorder them."""
    text_df = read_pieces(files.table.sparkSession, folder).where(
        build_file_filter(files.table)
    )
    return files.narrowed("true", "path").attach(
        _with_arrival_ids(text_df, delivery), ["path"], "semi"
    )


def _build_text_files(text_df: DataFrame, folder: str, first_id: int) -> TextFiles:
    materialized_df = materialize(text_df)
    return TextFiles(
        materialized_df,
        Lookup.of(_compute_split_id_ranges(materialized_df, folder, first_id)).table,
    )


def assign_line_ids(text_df: DataFrame, folder: str, first_id: int = 1) -> TextFiles:
    """Materialize the unshuffled output of :func:`with_file_metadata`, read from ``folder``, and assign line IDs."""
    return _build_text_files(_with_arrival_ids(text_df, delivery=0), folder, first_id)


def read_selected_files(folder: str, files: Lookup, first_id: int = 1) -> TextFiles:
    """Read only the given ``files`` from ``folder``, in the same way as :func:`read_text_files`."""
    return _build_text_files(
        _read_files_with_arrival_ids(folder, files, delivery=0), folder, first_id
    )


def read_text_files(spark: SparkSession, folder: str) -> TextFiles:
    """Read the files under ``folder`` recursively, without keeping a permanent copy."""
    return assign_line_ids(read_pieces(spark, folder), folder)


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under ``folder`` recursively and return their numbered lines."""
    return read_text_files(spark, folder).lines()


def ingest_new_files(store: Store, name: str, folder: str) -> TextFiles:
    """Append new files from ``folder`` to the table ``name``, and return all files currently in ``folder``.

    New lines get the next available IDs, so existing IDs stay stable when other files are added or removed,
    or when a file is redelivered with identical content. A file counts as ingested once it is recorded in
    ``<name>_splits``. ``<name>_digests`` caches digests so later runs can skip files that appear unchanged.
    """
    spark = store.spark
    splits_name = f"{name}_splits"
    digests_name = f"{name}_digests"
    listing_df = list_files_with_digests(
        spark, folder, store.table(digests_name) if store.has(digests_name) else None
    )
    if not store.has(splits_name):
        template_df = _with_arrival_ids(read_pieces(spark, folder), 0)
        store.create_table(name, template_df.schema)
        store.create_table(
            splits_name,
            _compute_split_id_ranges(template_df, folder, 1)
            .withColumn("digest", F.lit(""))
            .schema,
        )
    new_files = Lookup.of(
        listing_df.where("size > 0").join(
            store.table(splits_name), _FILE_KEY_COLUMNS, "anti"
        )
    )
    delivery = store.last_version(name).number
    has_new_files = not new_files.table.isEmpty()
    if has_new_files:
        store.save_table(
            name, _read_files_with_arrival_ids(folder, new_files, delivery), append=True
        )
    if has_new_files or not listing_df.where("was_read").isEmpty():
        require_unchanged(
            folder, listing_df.where("was_read").unionByName(new_files.table)
        )
        store.save_table(digests_name, listing_df)
    if has_new_files:
        first_id = (
            store.table(splits_name)
            .selectExpr("nvl(max(first_id + lines), 1)")
            .first()[0]
        )
        splits_df = _compute_split_id_ranges(
            store.table(name).where(f"delivery = {delivery}"), folder, first_id
        )
        store.save_table(
            splits_name,
            splits_df.join(new_files.table.select(*_FILE_KEY_COLUMNS), "file_name"),
            append=True,
        )
    return TextFiles(
        store.table(name),
        Lookup.of(
            store.table(splits_name).join(listing_df, _FILE_KEY_COLUMNS, "semi")
        ).table,
    )


def read_csv(spark: SparkSession, path: str, layout: Layout | None = None) -> DataFrame:
    """Read the well-formed records of CSV files that share the same header, assigning each a ``trip_id``.

    Without a ``layout``, column names come from the first line and types are inferred from all values.
    Use :mod:`tripclock.sources.headers` for files whose columns or column order differ.
    """
    lines = read_text_lines(spark, path)
    if layout is None:
        layout = infer_layout(
            lines, lines.selectExpr("coalesce(min_by(line, line_id), '')").first()[0]
        )
    return parse_lines(lines, layout)
