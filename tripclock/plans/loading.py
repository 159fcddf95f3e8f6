"""Incremental loading of meter files into the clean trips table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.operators.cleaning import clean_trips
from tripclock.operators.lookups import Lookup
from tripclock.plans.ingestion import POSITIONAL_PARSER, read_usable_meter_lines
from tripclock.sources.layouts import DURATION, METER_PICKUP, TRIP_ID
from tripclock.sources.records import Parser
from tripclock.sources.scratch import scoped
from tripclock.sources.store import Store

LOADED_TRIPS = "loaded_trips"
LOADED_FILES = "loaded_files"

_MONTH_COLUMNS = ("pickup_year", "pickup_month")


@scoped
def load_delivery(
    store: Store, lines: DataFrame, parse: Parser = POSITIONAL_PARSER
) -> None:
    """Append the clean trips from a batch of meter files to ``loaded_trips``, deduplicating on ``trip_id``.

    Files already in ``loaded_files`` are skipped. A file is recorded only after its trips are
    written, and the load is idempotent, so an interrupted run can be retried safely.
    Late-arriving trips are written to the partition for their pickup month.
    """
    file_id_ranges = lines.groupBy("file_name").agg(
        F.expr("min(line_id) AS first_id"), F.expr("max(line_id) AS last_id")
    )
    store.create_table(LOADED_FILES, file_id_ranges.schema)
    new_files = Lookup.of(
        file_id_ranges.join(store.table(LOADED_FILES), "file_name", "left_anti")
    )

    new_lines = new_files.attach(lines, ["file_name"], "left_semi")
    records = parse(new_lines, keep=["file_name"])
    trips = clean_trips(records, keep=["file_name"]).withColumn(
        "pickup_year", F.year(METER_PICKUP)
    )
    store.create_table(LOADED_TRIPS, trips.schema)
    first_id, last_id = new_files.table.selectExpr(
        "min(first_id)", "max(last_id)"
    ).first()
    if first_id is None:
        return

    # Filter on the ID range so Parquet min/max statistics can skip non-overlapping files.
    existing_ids = (
        store.table(LOADED_TRIPS)
        .where(f"{TRIP_ID} BETWEEN {first_id} AND {last_id}")
        .select(TRIP_ID)
    )
    # Duplicates are rare. Checking only the IDs first avoids shuffling full rows for most batches.
    duplicate_ids = (
        existing_ids.union(new_lines.select("line_id"))
        .groupBy(TRIP_ID)
        .count()
        .where("count > 1")
    )
    if not duplicate_ids.isEmpty():
        trips = trips.dropDuplicates([TRIP_ID]).join(existing_ids, TRIP_ID, "left_anti")
    store.save_table(LOADED_TRIPS, trips, partition_by=_MONTH_COLUMNS, append=True)
    store.save_table(LOADED_FILES, new_files.table, append=True)


def monthly_totals(store: Store) -> DataFrame:
    """Return the trip count, source file count and total duration in seconds for each loaded pickup month."""
    return (
        store.table(LOADED_TRIPS)
        .groupBy(*_MONTH_COLUMNS)
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("count(DISTINCT file_name) AS files"),
            F.expr(f"sum({DURATION}) AS total_seconds"),
        )
    )


@scoped
def load_meter_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load new meter files into the clean trips table and return monthly totals."""
    store = Store(spark, output_dir)
    load_delivery(store, *read_usable_meter_lines(store, data_dir))
    return monthly_totals(store)
