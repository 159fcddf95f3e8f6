"""Content digests that identify a file even after it is touched, redelivered or copied.

A standard hash must process a file's bytes sequentially in one task, so this module uses a polynomial
hash instead. The text is tokenized on commas, which occur throughout a CSV file regardless of its line
endings, and the token at index ``i`` contributes ``hash(token) * base^i`` modulo a prime. Each input
split computes a partial sum at an arbitrary offset. Once the number of tokens before the split is
known, one multiplication shifts that sum to the correct offset. A file of any size is therefore hashed
in parallel, in a single pass, without shuffling any text.

Four bases give 124 bits, and the digest also includes the file size. This detects accidental differences
in values, line order or line endings. It is not cryptographically secure.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.operators.lookups import Lookup
from tripclock.sources.files import (
    FILE_STATUS_COLUMNS,
    build_file_filter,
    list_files,
    list_files_with_names,
    read_pieces,
)

PRIME = 2**31 - 1
# Primitive roots of the prime, so that their powers don't repeat within two billion tokens.
BASES = (62089911, 742938285, 950706376, 1226874159)

_FILE_METADATA_COLUMNS = ["file_name", "size", "modified"]


@cache
def _multiply_by_power_sql(value: str, base: int) -> str:
    """Build SQL for ``value * base^exponent`` modulo the prime, using one lookup table per exponent byte."""
    for shift in range(0, 32, 8):
        powers = ",".join(str(pow(base, byte << shift, PRIME)) for byte in range(256))
        power_table = f"CAST(split('{powers}', ',') AS array<bigint>)"
        value = (
            f"{value} * {power_table}[shiftright(exponent, {shift}) & 255] % {PRIME}"
        )
    return value


def add_content_digests(folder: str, files: DataFrame) -> DataFrame:
    """Add a ``digest`` column to a subset of :func:`list_files_with_names`, skipping the rest of ``folder``."""
    hashes = [
        f"(shiftright(xxhash64({lane // 2}, line), {32 * (lane % 2)}) & {PRIME})"
        for lane in range(len(BASES))
    ]
    partial_sums = (
        f"sum({_multiply_by_power_sql(hashes[lane], base)}) AS sum_{lane}"
        for lane, base in enumerate(BASES)
    )
    shifted_sums = (
        _multiply_by_power_sql(f"sum_{lane} % {PRIME}", base)
        for lane, base in enumerate(BASES)
    )
    lane_totals = ", ".join(
        f"sum({shifted_sum}) % {PRIME}" for shifted_sum in shifted_sums
    )
    token_offset = "sum(pieces) OVER (PARTITION BY path ORDER BY split) - pieces"
    digests = (
        read_pieces(files.sparkSession, folder, ",")
        .where(build_file_filter(files))
        .withColumn("arrival", F.monotonically_increasing_id())
        .withColumn("exponent", F.expr(f"int(arrival % {PRIME - 1})"))
        .groupBy("path", "split")
        .agg(
            *map(
                F.expr,
                ("count(*) AS pieces", "min(arrival) AS first_arrival", *partial_sums),
            )
        )
        .withColumn(
            "exponent",
            F.expr(f"int(pmod({token_offset} - first_arrival, {PRIME - 1}))"),
        )
        .groupBy("path")
        .agg(F.expr(f"format_string('{'%08x' * len(BASES)}', {lane_totals}) AS digest"))
    )
    return files.join(digests, "path", "left").withColumn(
        "digest", F.concat_ws("-", F.hex("size"), "digest")
    )


def list_files_with_digests(
    spark: SparkSession, folder: str, previous: DataFrame | None = None
) -> DataFrame:
    """Return :func:`list_files_with_names` with each file's ``digest`` and whether it ``was_read`` to compute it.

    A digest is reused from the ``previous`` result if the file's name, size and modification time match.
    """
    files = list_files_with_names(spark, folder)
    previous = (
        files.withColumn("digest", F.lit("")).limit(0) if previous is None else previous
    )
    files = Lookup.of(
        files.join(
            previous.select(*_FILE_METADATA_COLUMNS, "digest"),
            _FILE_METADATA_COLUMNS,
            "left",
        )
    ).table
    files = files.withColumn("was_read", F.expr("digest IS NULL"))
    unhashed_files = files.where("was_read").drop("digest")
    if unhashed_files.isEmpty():
        return files
    return Lookup.of(
        files.where("NOT was_read").unionByName(
            add_content_digests(folder, unhashed_files)
        )
    ).table


def require_unchanged(folder: str, files: DataFrame) -> None:
    """Raise ``OSError`` if any of ``files`` was modified or deleted while the job was reading it."""
    changed_files = files.where("size > 0").join(
        list_files(files.sparkSession, folder), FILE_STATUS_COLUMNS, "anti"
    )
    if file := changed_files.first():
        raise OSError(f"{file.file_name} changed while it was read; run the job again")
