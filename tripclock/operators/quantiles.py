"""Exact per-group quantiles, without sorting or collecting an entire group.

Spark's ``percentile`` holds all distinct values of a group in one task. This module first builds a
histogram with narrow bins to locate the few that contain the target ranks. Later passes refine only
those bins, until each target rank falls in a single-valued bin. Integers up to 4,094 each get their
own bin, so quantiles of typical durations take one pass. Other data takes two, plus one for each
factor of 65,536 by which a target bin exceeds the sort limit.

Only bin counts are shuffled, so a heavily skewed group costs no more than the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.functions.numbers import finite_or_null_sql
from tripclock.functions.sqltext import literal, partition_by, quoted
from tripclock.operators.lookups import Lookup
from tripclock.sources.scratch import materialize

# Maximum row count of a bin whose distinct values are sorted in a single task.
SORT_LIMIT = 1_000_000

# Larger bins are split into this many equal-width sub-bins.
PARTS = 65_536

# Monotonic log-scale binning with a relative bin width of 1/4096. All doubles fit in 6 million bins.
_COARSE_BIN_SQL = "floor(signum(value) * log1p(abs(value)) * 4096)"

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def quantile_position(share: float) -> str:
    """Build SQL for the 1-based position of quantile ``share`` in ``n`` sorted values (Hyndman and Fan type 7)."""
    return f"1 + (n - 1) * {literal(float(share))}"


def weighted_values(
    rows: DataFrame, column: str, by: Sequence[str], tally: bool | None = None
) -> DataFrame:
    """Return the ``by`` columns, ``value`` and ``weight`` as input for multi-pass statistics.

    ``value`` is null where the column isn't finite. With ``tally``, value counts are materialized in
    the shared directory and later passes read only those counts. This pays off for low-cardinality
    columns and is the default for integer types. It never affects the result.
    """
    values_df = rows.selectExpr(
        *map(quoted, by), f"{finite_or_null_sql(column)} AS value"
    )
    if tally is None:
        tally = dict(rows.dtypes)[column] in _INTEGER_TYPES
    if tally:
        return materialize(
            values_df.groupBy(*by, "value").agg(F.expr("count(*) AS weight"))
        )
    return values_df.selectExpr("*", "1L AS weight")


def order_statistics(
    values_df: DataFrame, by: Sequence[str], positions: Mapping[str, str]
) -> DataFrame:
    """Compute per-group ``n``, ``missing``, ``min_value``, ``mean``, ``max_value`` and values at ``positions``.

    ``values_df`` has the schema returned by :func:`weighted_values` and must be deterministic.
    ``positions`` maps each output column to a SQL expression for a position from 1 to ``n`` in the
    sorted values. Fractional positions are linearly interpolated. Names in ``by`` must not collide
    with output columns or intermediate columns such as ``bin``, ``size`` or ``start``.
    """
    # A bin covers the ranks in (before, before + size].
    weight_exprs = {
        name: f"least(double({position}), before + size) - greatest(double({position}) - 1, before)"
        for name, position in positions.items()
    }
    is_target_bin = " OR ".join(
        ["n = 0", *(f"{weight} > 0" for weight in weight_exprs.values())]
    )

    binned_df = values_df.selectExpr("*", f"{_COARSE_BIN_SQL} AS bin")
    bins = Lookup.of(_aggregate_coarse_bins(binned_df, by).where(is_target_bin))
    target_bins_df = bins.table
    while not bins.table.where("low < high").isEmpty():
        refined_df = _refine_mixed_bins(binned_df, by, bins).where(is_target_bin)
        if bins.table.where(f"low < high AND size > {SORT_LIMIT}").isEmpty():
            target_bins_df = target_bins_df.unionByName(
                refined_df, allowMissingColumns=True
            )
            break
        bins = Lookup.of(refined_df)
        target_bins_df = target_bins_df.unionByName(
            bins.table, allowMissingColumns=True
        )

    summary_exprs = [
        f"max({name}) AS {name}"
        for name in ("n", "missing", "min_value", "mean", "max_value")
    ]
    interpolation_exprs = [
        f"sum(low * ({weight})) FILTER (WHERE low = high AND {weight} > 0) AS {quoted(name)}"
        for name, weight in weight_exprs.items()
    ]
    return target_bins_df.groupBy(*by).agg(
        *map(F.expr, summary_exprs + interpolation_exprs)
    )


def _aggregate_coarse_bins(binned_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group and coarse bin, including the group's summary statistics."""
    group_window = f"OVER ({partition_by(by)} ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    running_window = f"OVER ({partition_by(by)} ORDER BY bin ROWS UNBOUNDED PRECEDING)"
    histogram_df = binned_df.groupBy(*by, "bin").agg(
        F.expr("sum(weight) AS rows"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("sum(value * weight) AS total"),
    )
    return histogram_df.selectExpr("*", "if(bin IS NULL, 0, rows) AS size").selectExpr(
        *map(quoted, by),
        "bin",
        "low",
        "high",
        "size",
        f"sum(size) {running_window} - size AS before",
        f"sum(size) {group_window} AS n",
        f"sum(rows - size) {group_window} AS missing",
        f"min(low) {group_window} AS min_value",
        f"try_divide(sum(total) {group_window}, sum(size) {group_window}) AS mean",
        f"max(high) {group_window} AS max_value",
    )


def _refine_mixed_bins(
    binned_df: DataFrame, by: Sequence[str], bins: Lookup
) -> DataFrame:
    """Re-aggregate multi-valued bins by value, or by sub-bin if they exceed ``SORT_LIMIT``."""
    keys = [*by, "bin"]
    mixed_bins = bins.narrowed(
        "low < high",
        *map(quoted, keys),
        "n",
        "low AS start",
        "high AS end",
        "before AS before_bin",
        f"size <= {SORT_LIMIT} AS can_sort",
    )
    sub_bin_sql = (
        f"if(can_sort, value, double(floor((value - start) / (end - start) * {PARTS})))"
    )
    running_window = f"OVER ({partition_by([*keys, 'start'])} ORDER BY part ROWS UNBOUNDED PRECEDING)"
    return (
        mixed_bins.attach(binned_df, keys)
        .where("value BETWEEN start AND end")
        .groupBy(*keys, "n", "start", "before_bin", F.expr(f"{sub_bin_sql} AS part"))
        .agg(
            F.expr("sum(weight) AS size"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .selectExpr(
            *map(quoted, keys),
            "n",
            "low",
            "high",
            "size",
            f"before_bin + sum(size) {running_window} - size AS before",
        )
    )
