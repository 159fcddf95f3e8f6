"""Single-pass approximate quantiles and distinct counts using sketches."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.functions.sqltext import literal, quoted
from tripclock.operators.summaries import QUARTILES
from tripclock.operators.tables import (
    aggregate_by_column,
    fill_missing_groups,
    nullify_non_finite,
    create_names_table,
)

# A KLL sketch of this size has a rank error within 0.03% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 12_000

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

_MERGE_PARTITIONS = 256


def _sketch_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_partial_aggs: Callable[[str], Mapping[str, str]],
    final_aggs: Mapping[str, str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Aggregate each column in two stages so that no single task merges every partition's sketch."""
    salted_df = df.selectExpr(
        "*", f"spark_partition_id() % {_MERGE_PARTITIONS} AS _merger"
    )
    sketches_df = aggregate_by_column(
        salted_df,
        {name: build_partial_aggs(quoted(name)) for name in columns},
        ["_merger"],
    )
    stats_df = sketches_df.groupBy("column_name").agg(
        *(F.expr(f"{sql} AS {quoted(name)}") for name, sql in final_aggs.items())
    )
    return fill_missing_groups(
        stats_df,
        create_names_table(df.sparkSession, "column_name", columns),
        count_cols,
    )


def approximate_summary(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute exact counts, min, max and mean, plus approximate ``quantiles``, of each column's finite values."""

    def build_partial_aggs(column: str) -> dict[str, str]:
        return {
            "rows": "count(*)",
            "n": f"count({column})",
            "low": f"min({column})",
            "total": f"sum({column})",
            "high": f"max({column})",
            "sketch": f"kll_sketch_agg_double({column}, {_QUANTILE_SKETCH_SIZE})",
        }

    sketch_sql = f"kll_merge_agg_double(sketch, {_QUANTILE_SKETCH_SIZE})"
    final_aggs = {
        "n": "sum(n)",
        "missing": "sum(rows - n)",
        "min_value": "min(low)",
        "mean": "try_divide(sum(total), sum(n))",
        "max_value": "max(high)",
        **{
            name: f"if(sum(n) > 0, kll_sketch_get_quantile_double({sketch_sql}, {literal(float(probability))}), NULL)"
            for name, probability in quantiles.items()
        },
    }
    return _sketch_columns(
        nullify_non_finite(df, columns),
        columns,
        build_partial_aggs,
        final_aggs,
        ["n", "missing"],
    )


def approximate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact non-null count and approximate distinct count of each column."""

    def build_partial_aggs(column: str) -> dict[str, str]:
        # Hash values first: the HLL sketch doesn't support doubles or timestamps and ignores empty strings.
        hash_sql = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return {
            "filled": f"count({column})",
            "sketch": f"hll_sketch_agg({hash_sql}, {_DISTINCT_SKETCH_BITS})",
        }

    final_aggs = {
        "filled": "sum(filled)",
        "distinct_values": "hll_sketch_estimate(hll_union_agg(sketch))",
    }
    return _sketch_columns(
        df, columns, build_partial_aggs, final_aggs, list(final_aggs)
    )
