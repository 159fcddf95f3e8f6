"""Seeded train/holdout splits.

``randomSplit`` depends on partitioning and row order, so its holdout changes with cluster size.
Each split here assigns every row a ``side`` label that is stable across reads.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.functions.sqltext import literal, quoted
from tripclock.sources.layouts import TRIP_ID
from tripclock.sources.scratch import materialize

SEED = 5043
HOLDOUT_FRACTION = 0.0005
# Experiments use a 20% test set to reduce the variance of their error metrics.
TEST_FRACTION = 0.2
BUCKETS = 10_000

TRAIN, HOLDOUT = "train", "holdout"


def bucket_sql(key: str = TRIP_ID, seed: int = SEED) -> str:
    """Return the SQL expression for :func:`bucket`."""
    digest = f"md5(concat('{seed}:', string({quoted(key)})))"
    return f"int(bigint(conv(substr({digest}, 1, 8), 16, 10)) % {BUCKETS})"


def bucket(key: str = TRIP_ID, seed: int = SEED) -> Column:
    """Return a row's hash bucket: the first 8 hex digits of the MD5 of ``<seed>:<key>``, modulo 10,000.

    Any tool with MD5 can reproduce it, so a holdout can be verified outside Spark.
    """
    return F.expr(bucket_sql(key, seed))


def _with_side(df: DataFrame, holdout_condition: str) -> DataFrame:
    return df.withColumn(
        "side", F.expr(f"if({holdout_condition}, '{HOLDOUT}', '{TRAIN}')")
    )


def split_by_key(
    df: DataFrame, share: float = HOLDOUT_FRACTION, key: str = TRIP_ID, seed: int = SEED
) -> DataFrame:
    """Add ``side``, holding out the lowest ``share`` of hash buckets. Rows with the same key stay in the same split."""
    return _with_side(
        df, f"{bucket_sql(key, seed)} < {math.ceil(Decimal(str(share)) * BUCKETS)}"
    )


def split_by_position(
    df: DataFrame, share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``side`` to Parquet rows without a key by hashing each row's position in its file.

    The hash ignores column values and needs no extra pass over the data. ``df`` may be filtered or
    projected, but not joined or aggregated. The hash includes the file name and size so that files are
    sampled independently; renaming a file changes its holdout.
    """
    position_columns = "_metadata.file_name, _metadata.file_size, _metadata.row_index"
    normalized_hash = (
        f"shiftrightunsigned(xxhash64({seed}, {position_columns}), 11) / pow(2, 53)"
    )
    return _with_side(df, f"{normalized_hash} < {literal(float(share))}")


def split_at_random(
    df: DataFrame, share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a random ``side`` to rows without a key, materializing to shared storage to keep the split stable."""
    return materialize(_with_side(df, f"rand({seed}) < {literal(float(share))}"))


def get_train_and_holdout(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and holdout sets, without the ``side`` column."""
    train_df, holdout_df = (
        split_df.where(f"side = '{side}'").drop("side") for side in (TRAIN, HOLDOUT)
    )
    return train_df, holdout_df
