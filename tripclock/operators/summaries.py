"""Exact six-number summaries and box plot statistics.

Null and non-finite values are counted as missing and otherwise skipped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.functions.numbers import finite_sql
from tripclock.functions.sqltext import literal, quoted
from tripclock.operators.lookups import Lookup
from tripclock.operators.quantiles import (
    order_statistics,
    quantile_position,
    weighted_values,
)
from tripclock.operators.tables import fill_missing_groups, create_local_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY_COLUMNS = (
    "n",
    "missing",
    "min_value",
    "q1",
    "median",
    "mean",
    "q3",
    "max_value",
)

# Tukey's hinges lie at this depth from each end of the sorted values.
_HINGE_DEPTH = "((n + 3) DIV 2) / 2"
_WHISKER_IQR_MULTIPLIER = 1.5


def six_number_summary(
    rows: DataFrame, column: str, by: Sequence[str] = (), tally: bool = False
) -> DataFrame:
    """Compute the exact min, max, quartiles and mean of ``column`` for each group.

    ``tally`` reduces the number of passes over highly repetitive values, such as GPS readings.
    """
    positions = {
        name: quantile_position(probability) for name, probability in QUARTILES.items()
    }
    stats_df = order_statistics(weighted_values(rows, column, by, tally), by, positions)
    return stats_df.selectExpr(*map(quoted, by), *SUMMARY_COLUMNS)


def summarize_tables(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
    label: str,
    tally: bool = False,
) -> DataFrame:
    """Compute the :func:`six_number_summary` of selected columns from several named tables in shared passes.

    Returns one row per table and ``column_name``, even for an empty table.
    """
    # Assign each column an integer series ID, since integers are much cheaper to group by than strings.
    series_keys = [
        (name, column) for name, (_, columns) in tables.items() for column in columns
    ]
    unpivoted_dfs = []
    for name, (df, columns) in tables.items():
        stack_args = ", ".join(
            f"{series_keys.index((name, column))}, double({quoted(column)})"
            for column in columns
        )
        unpivoted_dfs.append(
            df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (series, value)")
        )
    values_df = reduce(DataFrame.union, unpivoted_dfs)
    series_df = create_local_table(
        values_df.sparkSession,
        [(series_id, *key) for series_id, key in enumerate(series_keys)],
        f"series int, {quoted(label)} string, column_name string",
    )
    return fill_missing_groups(
        six_number_summary(values_df, "value", ["series"], tally),
        series_df,
        ["n", "missing"],
    ).drop("series")


def _compute_box_bounds(values_df: DataFrame, by: Sequence[str]) -> Lookup:
    """Compute each group's hinges, median and Tukey fences (outlier thresholds)."""
    positions = {
        "low_hinge": _HINGE_DEPTH,
        "median": quantile_position(0.5),
        "high_hinge": f"n + 1 - {_HINGE_DEPTH}",
    }
    fence_offset = f"{literal(_WHISKER_IQR_MULTIPLIER)} * (high_hinge - low_hinge)"
    bounds_df = order_statistics(values_df, by, positions).selectExpr(
        *map(quoted, by),
        "n",
        *positions,
        f"low_hinge - {fence_offset} AS low_fence",
        f"high_hinge + {fence_offset} AS high_fence",
    )
    return Lookup.of(bounds_df)


def box_stats(rows: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact Tukey box plot statistics for each group that has a finite value.

    The whiskers end at the farthest values within 1.5 hinge spreads of the hinges.
    """
    values_df = weighted_values(rows, column, by).where("value IS NOT NULL")
    within_fences = "value BETWEEN low_fence AND high_fence"
    agg_exprs = (
        "max(n) AS n",
        f"min(value) FILTER (WHERE {within_fences}) AS low_whisker",
        "max(low_hinge) AS low_hinge",
        "max(median) AS median",
        "max(high_hinge) AS high_hinge",
        f"max(value) FILTER (WHERE {within_fences}) AS high_whisker",
        f"sum(if({within_fences}, 0, weight)) AS outliers",
    )
    return (
        _compute_box_bounds(values_df, by)
        .attach(values_df, by)
        .groupBy(*by)
        .agg(*map(F.expr, agg_exprs))
    )


def box_outliers(rows: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows outside their group's box plot whiskers, with ``side`` set to ``low`` or ``high``."""
    finite_df = rows.where(finite_sql(column))
    bounds = _compute_box_bounds(weighted_values(finite_df, column, by), by)
    fences = bounds.narrowed("true", *map(quoted, by), "low_fence", "high_fence")
    value_sql = quoted(column)
    return (
        fences.attach(finite_df, by)
        .where(f"{value_sql} < low_fence OR {value_sql} > high_fence")
        .selectExpr(
            *map(quoted, rows.columns),
            f"if({value_sql} < low_fence, 'low', 'high') AS side",
        )
    )
