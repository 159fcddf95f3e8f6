"""Helpers for creating small DataFrames and reshaping large ones for single-pass aggregation."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripclock.functions.numbers import finite_or_null_sql
from tripclock.functions.sqltext import literal, quoted


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame that needs no Python worker. NaN and infinities become null."""
    struct_type = StructType.fromDDL(schema)
    rows = [[None if _is_non_finite(value) else value for value in row] for row in rows]
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def _is_non_finite(value: object) -> bool:
    return isinstance(value, float) and not math.isfinite(value)


def create_names_table(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with a single string column using :func:`create_local_table`."""
    return create_local_table(
        spark, [(name,) for name in names], f"{quoted(column)} string"
    )


def fill_missing_groups(
    stats_df: DataFrame, groups_df: DataFrame, count_columns: Sequence[str] = ("n",)
) -> DataFrame:
    """Left join ``groups_df`` to ``stats_df``; unmatched groups get zero counts and null statistics.

    ``stats_df`` is broadcast, so there must be few groups and at most one row per group.
    """
    join_keys = [name for name in groups_df.columns if name in stats_df.columns]
    joined_df = groups_df.join(F.broadcast(stats_df), join_keys, "left")
    return joined_df.fillna(0, list(count_columns)) if count_columns else joined_df


def union_labeled(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union ``tables`` by column name, prepending a ``label`` column with each row's source table name."""
    labeled_dfs = (
        df.selectExpr(f"{literal(name)} AS {quoted(label)}", "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def nullify_non_finite(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` unchanged and cast ``columns`` to double, replacing non-finite values with null."""
    return df.selectExpr(
        *map(quoted, keep),
        *(f"{finite_or_null_sql(name)} AS {quoted(name)}" for name in columns),
    )


def aggregate_by_column(
    df: DataFrame,
    aggregates_by_column: Mapping[str, Mapping[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate multiple columns in one pass, then unpivot to one row per group and column.

    ``aggregates_by_column`` maps each ``column_name`` to its SQL aggregate expressions, keyed by output column.
    """
    structs = (
        f"struct({literal(column)} AS column_name, "
        + ", ".join(f"{sql} AS {quoted(name)}" for name, sql in aggregates.items())
        + ")"
        for column, aggregates in aggregates_by_column.items()
    )
    aggregated_df = df.groupBy(*by).agg(
        F.expr(f"array({', '.join(structs)}) AS figures")
    )
    return aggregated_df.selectExpr(*map(quoted, by), "inline(figures)")


def describe_schema(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the position, name, type and nullability of each column."""
    columns = [
        (position, field.name, field.dataType.simpleString(), field.nullable)
        for position, field in enumerate(df.schema, start=1)
    ]
    schema = "column_no int, column_name string, data_type string, nullable boolean"
    return create_local_table(df.sparkSession, columns, schema)
