"""Salted joins for attaching group aggregates to their rows when the join key is skewed.

Each row is assigned a ``salt``. The aggregation records each group's salts in a bitmask, and its result
is replicated once per salt. Joining on key and salt then spreads a large group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One salt per bit of the 64-bit salt mask.
NUM_SALTS = 64
SALT_MASK_SQL = "bit_or(shiftleft(1L, salt)) AS salts"


def add_salt(df: DataFrame, *id_columns: str) -> DataFrame:
    """Add a deterministic ``salt`` by hashing ``id_columns``, which distinguish rows within a group."""
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(*id_columns), F.lit(NUM_SALTS)).cast("int")
    )


def replicate_per_salt(aggregates: DataFrame) -> DataFrame:
    """Replicate each row once per ``salt`` set in its ``salts`` bitmask (see ``SALT_MASK_SQL``)."""
    exploded = aggregates.selectExpr(
        "*", f"explode(sequence(0, {NUM_SALTS - 1})) AS salt"
    )
    return exploded.where("bit_get(salts, salt) = 1").drop("salts")


def with_duplicate_aggregates(df: DataFrame, key: str, *agg_exprs: str) -> DataFrame:
    """Add SQL aggregates over the materialized documents that share a ``key``. They are null for unique keys."""
    df = add_salt(df, "doc_id")
    aggregates = df.groupBy(key).agg(
        *map(F.expr, (*agg_exprs, SALT_MASK_SQL, "count(*) AS copies"))
    )
    return df.join(
        replicate_per_salt(aggregates.where("copies > 1")), [key, "salt"], "left"
    ).drop("salt", "copies")
