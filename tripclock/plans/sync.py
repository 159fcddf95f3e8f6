"""Incrementally sync the training and holdout tables with files that may be resent, duplicated or corrected.

Trips are keyed by file *content*, not by file name. Each distinct content is parsed once, in the first
delivery (ingestion batch) that includes it, and its rows are immutable. The small manifest ``synced_files``
maps each file to its current content, and jobs read views that join the manifest to the ingested rows:

- ``synced_training`` and ``synced_holdout``: the clean trips from the loaded files;
- ``synced_quarantine``: every file's malformed lines, with line numbers and rejection reasons.

Publishing ``synced_files`` is a delivery's last step and updates all the views atomically. A corrected file
therefore replaces its rows without rewriting any other file's, and an interrupted delivery is never visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripclock.operators import cleaning, splitting
from tripclock.operators.lookups import Lookup
from tripclock.operators.metrics import compare_models
from tripclock.operators.ridge import model_name
from tripclock.operators.saved_models import load_model
from tripclock.operators.tables import create_local_table
from tripclock.plans.training import train_and_save
from tripclock.sources.catalog import Catalog
from tripclock.sources.digests import list_files_with_digests, require_unchanged
from tripclock.sources.headers import OK, CsvFilesWithHeaders
from tripclock.sources.layouts import (
    DURATION,
    METER,
    METER_DROPOFF,
    METER_PICKUP,
    TRIP_ID,
)
from tripclock.sources.scratch import materialize, scoped
from tripclock.sources.store import Store
from tripclock.sources.text import read_selected_files

SYNCED_FILES = "synced_files"
SYNCED_CONTENTS = "synced_contents"
TRAINING = "synced_training"
HOLDOUT = "synced_holdout"
QUARANTINE = "synced_quarantine"

# Each delivery has its own range of line IDs. A content_id is the ID of that content's first line.
_DELIVERY_BITS = 44
_TRIPS = "delivered_trips"
_REJECTS = "delivered_rejects"
_LINE_KEY_SCHEMA = "content_id bigint, line_no bigint"
_REJECT_SCHEMA = f"{_LINE_KEY_SCHEMA}, line string, reason string, bad_field int"
_TRIP_COUNTS = ("train_trips", "holdout_trips", "total_seconds")
_COUNTS = ("data_lines", "rejected", *_TRIP_COUNTS)
_CONTENT_SCHEMA = (
    "digest string, delivery int, content_id bigint, is_usable boolean, missing array<string>, repeated array<string>, "
    + ", ".join(f"{name} bigint" for name in _COUNTS)
)


def _split_trips(records: DataFrame) -> DataFrame:
    """Clean the trips and split them by pickup and dropoff time, so a resent record stays in the same split."""
    split_key = F.concat_ws(
        ",", *(F.col(name).cast("string") for name in (METER_PICKUP, METER_DROPOFF))
    )
    trips = cleaning.clean_trips(records, keep=["content_id", "line_no"]).withColumn(
        "times", split_key
    )
    return splitting.split_by_key(trips, key="times").drop("times")


def _load_contents(store: Store, folder: str, files: Lookup) -> DataFrame:
    """Write the trips and rejected lines of ``files`` as a new delivery, and return each file's metadata and counts."""
    # Never reuse an interrupted delivery's number, so that no metadata can reference its orphaned rows.
    existing_deliveries = (
        name.partition("=")[2] for name in store.files.names(store.path(f"_{_TRIPS}"))
    )
    delivery = 1 + max(map(int, filter(None, existing_deliveries)), default=0)
    trips_dir, rejects_dir = (
        store.path(f"_{name}", f"delivery={delivery}") for name in (_TRIPS, _REJECTS)
    )

    csv_files = CsvFilesWithHeaders.of(
        read_selected_files(folder, files, first_id=delivery << _DELIVERY_BITS), METER
    )
    lines = materialize(
        csv_files.judged_lines(reasons=True).withColumn(
            "content_id", F.expr(f"{TRIP_ID} - line_no + 1")
        )
    )
    trips = _split_trips(lines)
    rejects = lines.where(f"status <> '{OK}'")
    trips.write.parquet(trips_dir, partitionBy="side")
    rejects.select(*StructType.fromDDL(_REJECT_SCHEMA).names).write.parquet(rejects_dir)

    line_counts = csv_files.files.splits.groupBy("file_name").agg(
        F.expr("min(first_id) AS content_id"), F.expr("sum(lines) - 1 AS data_lines")
    )
    stored_trips = store.spark.read.schema(trips.schema).parquet(trips_dir)
    content_stats = (
        stored_trips.unionByName(rejects.select("content_id"), allowMissingColumns=True)
        .groupBy("content_id")
        .agg(
            F.expr("count_if(side IS NULL) AS rejected"),
            F.expr(f"count_if(side = '{splitting.TRAIN}') AS train_trips"),
            F.expr(f"count_if(side = '{splitting.HOLDOUT}') AS holdout_trips"),
            F.expr(f"sum({DURATION}) AS total_seconds"),
        )
    )
    file_metadata = files.table.join(
        line_counts.join(csv_files.headers, "file_name"), "file_name", "left"
    )
    return (
        file_metadata.join(content_stats, "content_id", "left")
        .fillna(0, _COUNTS)
        .withColumn("delivery", F.lit(delivery))
    )


def _build_file_manifest(files: DataFrame, contents: DataFrame) -> DataFrame:
    """Return each file's ``status`` and counts. Among duplicate files, trips count only toward the first."""
    status_sql = """CASE WHEN content_id IS NULL THEN 'empty' WHEN NOT is_usable THEN 'bad_header'
        WHEN file_name <> first_file THEN 'copy' ELSE 'loaded' END"""
    return (
        files.join(contents, "digest")
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            *("file_name", "status", "data_lines", "rejected"),
            *(f"if(status = 'loaded', {name}, 0) AS {name}" for name in _TRIP_COUNTS),
            "if(status = 'copy', first_file, NULL) AS copy_of",
            *(
                "missing",
                "repeated",
                "size",
                "modified",
                "digest",
                "delivery",
                "content_id",
            ),
        )
    )


def _with_first_files(files: DataFrame) -> DataFrame:
    """Add ``first_file``, the first file with the same digest, ordered by numeric path prefix and then by name."""
    sort_key = "struct(try_cast(regexp_extract(file_name, '^-?[0-9]+', 0) AS BIGINT), file_name)"
    first_files = files.groupBy("digest").agg(
        F.expr(f"min({sort_key}).file_name AS first_file")
    )
    return Lookup.of(first_files).attach(files, ["digest"])


@scoped
def sync_folder(catalog: Catalog, folder: str, recheck: bool = False) -> None:
    """Sync the published tables with the meter CSV files currently in ``folder`` and its subdirectories.

    Only files with a new size or modification time are hashed, unless ``recheck`` is set, and only new
    content is parsed. Deleting a file removes its trips. If the same content reappears under any
    name, its trips keep their original IDs.
    """
    store, spark = catalog.store, catalog.spark
    manifest = catalog.table(SYNCED_FILES) if store.has(SYNCED_FILES) else None
    files = _with_first_files(
        list_files_with_digests(spark, folder, None if recheck else manifest)
    )
    if (
        manifest is not None
        and files.where("was_read").isEmpty()
        and files.count() == manifest.count()
    ):
        return
    contents = (
        catalog.table(SYNCED_CONTENTS)
        if store.has(SYNCED_CONTENTS)
        else create_local_table(spark, [], _CONTENT_SCHEMA)
    )
    new_files = Lookup.of(
        files.where("file_name = first_file").join(contents, "digest", "anti")
    )
    new_contents = (
        None
        if new_files.table.isEmpty()
        else _load_contents(store, folder, new_files).select(*contents.columns)
    )
    require_unchanged(folder, files.where("was_read").unionByName(new_files.table))
    if new_contents is not None:
        catalog.publish(SYNCED_CONTENTS, contents.union(new_contents).hint("rebalance"))
        contents = catalog.table(SYNCED_CONTENTS)
    _register_deliveries(catalog)
    catalog.publish(
        SYNCED_FILES, _build_file_manifest(files, contents).hint("rebalance")
    )


def _register_deliveries(catalog: Catalog) -> None:
    trips_schema = _split_trips(
        create_local_table(
            catalog.spark, [], f"{METER.table_schema}, {_LINE_KEY_SCHEMA}"
        )
    ).schema
    for name, schema, partition_columns in (
        (_TRIPS, trips_schema, ["side"]),
        (_REJECTS, StructType.fromDDL(_REJECT_SCHEMA), []),
    ):
        table_dir = catalog.store.path(f"_{name}")
        catalog.store.files.create_folder(table_dir)
        catalog.register(
            name,
            table_dir,
            StructType(list(schema)).add("delivery", "integer"),
            ["delivery", *partition_columns],
        )


def open_synced_tables(catalog: Catalog) -> dict[str, DataFrame]:
    """Return the manifest, training, holdout and quarantine tables, keyed by name. No CSV files are read."""
    _register_deliveries(catalog)
    tables = {SYNCED_FILES: catalog.table(SYNCED_FILES)}
    views = {
        TRAINING: (_TRIPS, f"status = 'loaded' AND side = '{splitting.TRAIN}'"),
        HOLDOUT: (_TRIPS, f"status = 'loaded' AND side = '{splitting.HOLDOUT}'"),
        QUARANTINE: (_REJECTS, "rejected > 0"),
    }
    for name, (base_name, condition) in views.items():
        base_table = catalog.identifier(base_name)
        manifest_table = catalog.identifier(SYNCED_FILES)
        columns = ", ".join(
            catalog.spark.table(base_table)
            .drop("delivery", "content_id", "side")
            .columns
        )
        query = f"SELECT file_name, {columns} FROM {base_table} JOIN {manifest_table} USING (delivery, content_id) WHERE {condition}"
        tables[name] = catalog.view(name, query)
    return tables


@scoped
def sync_meter_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recheck: bool = False,
) -> DataFrame:
    """Sync the training and holdout tables with the CSV files under ``meter_files/``, and return a per-file summary.

    A file's ``status`` is the first that applies: ``empty``, ``bad_header``, ``copy`` (byte-identical to
    an earlier file) or ``loaded``. ``data_lines`` counts the lines after the header and ``rejected`` the
    malformed ones. ``train_trips``, ``holdout_trips`` and their ``total_seconds`` are zero unless the file is loaded.
    """
    catalog = Catalog(Store(spark, output_dir))
    sync_folder(catalog, f"{data_dir}/meter_files", recheck)
    return open_synced_tables(catalog)[SYNCED_FILES].select(
        "file_name", "status", *_COUNTS
    )


@scoped
def train_on_synced_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain ``meter_model`` in a sync's output directory and evaluate it on the synced holdout.

    No CSV files are read, and the saved model is reused until a delivery changes the file manifest.
    """
    store = Store(spark, data_dir)
    manifest_version = store.current_version(SYNCED_FILES).staged
    tables = open_synced_tables(Catalog(store))
    if not store.has(model_name("meter"), manifest_version):
        train_and_save(store, "meter", tables[TRAINING], manifest_version)
    return compare_models(tables[HOLDOUT], {"meter": load_model(store, "meter")})
