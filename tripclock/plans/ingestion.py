"""Jobs that ingest and audit the raw meter CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.functions.weekdays import weekday_name
from tripclock.operators.cleaning import HAS_COORDINATES
from tripclock.operators.lookups import Lookup
from tripclock.operators.numbering import number_lines
from tripclock.operators.tables import describe_schema
from tripclock.sources import inputs, records
from tripclock.sources.headers import OK, CsvFilesWithHeaders
from tripclock.sources.layouts import METER, METER_PICKUP, TRIP_ID
from tripclock.sources.scratch import materialize, scoped
from tripclock.sources.store import Store

QUARANTINE = "meter_quarantine"
NUMBERED_RECORDS = "numbered_meter_records"
VALIDATED_LINES = "meter_file_lines"
UNUSABLE_FILES = "unusable_meter_files"

POSITIONAL_PARSER = partial(records.parse_lines, layout=METER)


@scoped
def read_meter_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the meter files into typed records, dropping headers and malformed lines."""
    return inputs.records(spark, data_dir, "meter_lines")


@scoped
def quarantine_meter_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each rejected meter line and its rejection reason to ``meter_quarantine``."""
    store = Store(spark, output_dir)
    store.save_table(
        QUARANTINE,
        inputs.load_raw_files(spark, data_dir, "meter_lines", store).rejected_lines(),
    )
    return store.table(QUARANTINE)


@scoped
def meter_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each meter file's headers, data lines and well-formed records."""
    return inputs.load_raw_files(spark, data_dir, "meter_lines").audit()


@scoped
def infer_meter_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the meter file schema, showing which columns fall back to string because of invalid values."""
    return inputs.load_raw_files(spark, data_dir, "meter_lines").infer_columns()


@scoped
def explore_meter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count meter trips per vendor, and trips with coordinates per weekday.

    Registers the records as the temp view ``meter_records``, and their schema as
    ``meter_record_columns``.
    """
    meter_df = read_meter_csv(spark, data_dir)
    meter_df.createOrReplaceTempView("meter_records")
    describe_schema(meter_df).createOrReplaceTempView("meter_record_columns")

    # Pre-aggregate so that both dimensions are computed in a single scan.
    grouped_counts = meter_df.groupBy(
        "vendor_id",
        weekday_name(METER_PICKUP).alias("pickup_dow"),
        F.expr(f"{HAS_COORDINATES} AS is_located"),
    ).agg(F.expr("count(*) AS trips"))
    unpivot_expr = """stack(2,
        'vendor_id', coalesce(string(vendor_id), 'missing'),
        'pickup_dow', if(is_located, coalesce(pickup_dow, 'missing'), NULL)) AS (dimension, value)"""
    return (
        grouped_counts.selectExpr(unpivot_expr, "trips")
        .where("value IS NOT NULL")
        .groupBy("dimension", "value")
        .agg(F.expr("sum(trips) AS trips"))
    )


def read_usable_meter_lines(
    store: Store, data_dir: str
) -> tuple[DataFrame, records.Parser]:
    """Return the lines of the usable meter files and a parser for them.

    Files with an invalid header are recorded in ``unusable_meter_files`` and treated as not yet received,
    so incremental jobs pick them up once they are corrected.
    """
    files = inputs.load_raw_files(store.spark, data_dir, "meter_lines", store)
    if isinstance(files, CsvFilesWithHeaders):
        store.save_table(UNUSABLE_FILES, files.unusable())
    return files.usable_lines(), files.parse


def store_numbered_records(
    store: Store, lines: DataFrame, parse: records.Parser = POSITIONAL_PARSER
) -> DataFrame:
    """Assign the next sequential IDs to records from new files and append them to the store.

    Existing records keep their IDs. Returns all stored records.
    """
    new_lines, last_id = lines, 0
    if store.has(NUMBERED_RECORDS):
        existing_records = store.table(NUMBERED_RECORDS)
        processed_files = Lookup.of(
            existing_records.groupBy("file_name").agg(
                F.expr("max(new_trip_id) AS last_id")
            )
        )
        last_id = processed_files.table.selectExpr("coalesce(max(last_id), 0)").first()[
            0
        ]
        new_lines = processed_files.attach(new_lines, ["file_name"], "left_anti")
    # ID assignment takes two passes, so materialize first to avoid parsing twice.
    parsed_records = materialize(parse(new_lines, keep=["file_name"]))
    numbered_records = number_lines(
        parsed_records.withColumnRenamed(TRIP_ID, "line_id"), first_id=last_id + 1
    )
    store.save_table(NUMBERED_RECORDS, numbered_records, append=True)
    return store.table(NUMBERED_RECORDS)


@scoped
def assign_trip_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign stable surrogate keys to meter records, for reproducible holdouts and joins to predictions."""
    store = Store(spark, output_dir)
    numbered_records = store_numbered_records(
        store, *read_usable_meter_lines(store, data_dir)
    )
    return numbered_records.selectExpr(
        "line_id", "file_name", "record_no", "new_trip_id"
    )


@scoped
def load_headed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV files under ``meter_files/``, mapping columns by header and recording each line's status.

    ``meter_file_lines`` is partitioned by ``status`` so downstream jobs can scan only the valid records, exposed as
    the view ``meter_file_records``. ``unusable_meter_files`` lists each invalid header's missing or duplicate columns.
    """
    store = Store(spark, output_dir)
    files = CsvFilesWithHeaders.of(
        inputs.load_text_files(spark, data_dir, "meter_files", store), METER
    )
    store.save_table(UNUSABLE_FILES, files.unusable())
    store.save_table(VALIDATED_LINES, files.judged_lines(), partition_by=["status"])
    lines = store.table(VALIDATED_LINES)
    lines.where(f"status = '{OK}'").drop("status").createOrReplaceTempView(
        "meter_file_records"
    )
    return lines
