"""Histograms with round-number bin edges, and 2D grid counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.functions.sqltext import quoted
from tripclock.operators.lookups import Lookup
from tripclock.operators.quantiles import weighted_values


def _bin_edge_sql(index: str) -> str:
    return f"({index}) * step / scale"


def _ceil_edge_index_sql(value: str) -> str:
    """Return SQL for the index of the lowest bin edge greater than or equal to ``value``."""
    nearest_index = f"bigint(rint({value} * scale / step))"
    return f"({nearest_index} + int({_bin_edge_sql(nearest_index)} < {value}))"


def _compute_bin_specs(values_df: DataFrame, by: Sequence[str], breaks: int) -> Lookup:
    """Compute each group's number of bins, bin width and lowest edge index.

    The width is stored as the integer ratio ``step / scale``, so that an edge such as 0.3
    evaluates to the nearest double and boundary values are assigned to the correct bin.
    """
    return Lookup.of(
        values_df.groupBy(*by)
        .agg(F.expr("min(value) AS smallest"), F.expr("max(value) AS largest"))
        .selectExpr(
            *map(quoted, by),
            "smallest",
            "if(largest = smallest, NULL, largest - smallest) AS spread",
            f"floor(log10(spread / {breaks})) AS power",
            "pow(10, greatest(power, 0)) AS unit",
            "pow(10, greatest(-power, 0)) AS scale",
            f"""unit * CASE WHEN spread * scale * 10 <= 14 * unit * {breaks} THEN 1
                            WHEN spread * scale * 10 <= 28 * unit * {breaks} THEN 2
                            WHEN spread * scale * 10 <= 70 * unit * {breaks} THEN 5
                            WHEN spread IS NOT NULL THEN 10 END AS step""",
            f"-{_ceil_edge_index_sql('(-smallest)')} AS first_edge",
            f"int(coalesce({_ceil_edge_index_sql('largest')} - first_edge, 1)) AS bins",
        )
        .where("smallest IS NOT NULL")
    )


def histogram(
    rows: DataFrame, column: str, by: Sequence[str] = (), breaks: int = 100
) -> DataFrame:
    """Count each group's finite values in about ``breaks`` equal-width bins, including empty bins.

    The bin width is the range divided by ``breaks``, rounded to 1, 2, 5 or 10 times a power of ten,
    and the edges are multiples of the width. Bins are numbered from 1 and cover ``(lo, hi]``; the
    first also includes ``lo``. A group whose values are all equal gets a single bin.
    """
    values_df = weighted_values(rows, column, by).where("value IS NOT NULL")
    bin_specs = _compute_bin_specs(values_df, by, breaks)
    group_cols = [quoted(name) for name in by]
    binned_df = bin_specs.attach(values_df, by).selectExpr(
        *group_cols,
        f"int(greatest({_ceil_edge_index_sql('value')} - first_edge, 1)) AS bin",
        "weight",
    )
    all_bins_df = bin_specs.table.selectExpr(
        "*", "explode(sequence(1, bins)) AS bin"
    ).selectExpr(
        *group_cols,
        "bin",
        f"coalesce({_bin_edge_sql('first_edge + bin - 1')}, smallest) AS lo",
        f"coalesce({_bin_edge_sql('first_edge + bin')}, smallest) AS hi",
        "0L AS weight",
    )
    return (
        all_bins_df.unionByName(binned_df, allowMissingColumns=True)
        .groupBy(*by, "bin")
        .agg(
            F.expr("max(lo) AS lo"),
            F.expr("max(hi) AS hi"),
            F.expr("sum(weight) AS trips"),
        )
    )


def grid_counts(
    rows: DataFrame, x: str, y: str, low: float, high: float, bin_width: float
) -> DataFrame:
    """Compute a 2D histogram with square bins for points between ``low`` and ``high`` on both axes."""
    x, y = quoted(x), quoted(y)
    return (
        rows.where(f"{x} BETWEEN {low} AND {high} AND {y} BETWEEN {low} AND {high}")
        .selectExpr(
            f"int(floor({x} / {bin_width})) AS x_bin",
            f"int(floor({y} / {bin_width})) AS y_bin",
        )
        .groupBy("x_bin", "y_bin")
        .agg(F.expr("count(*) AS trips"))
    )
