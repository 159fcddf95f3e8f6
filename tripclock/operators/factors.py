"""Count and encode low-cardinality columns as categorical factors. Null is not treated as a level."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.functions.sqltext import Scalar, array_literal, literal, quoted
from tripclock.operators.tables import create_local_table

# Levels become literals in the query plan. Columns above this combined cardinality aren't categorical.
LEVEL_LIMIT = 10_000

OTHER = "(Other)"

_MASK_BITS = 64


def level_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per level of all ``columns`` in a single pass.

    Each output row has the ``factor`` name, the level in that factor's column, and the count in ``trips``.
    """
    when_clauses = " ".join(
        f"WHEN {quoted(name)} IS NOT NULL THEN {literal(name)}" for name in columns
    )
    return (
        rows.groupingSets([[name] for name in columns], *columns)
        .agg(F.expr("count(*) AS trips"))
        .selectExpr(f"CASE {when_clauses} END AS factor", "*")
        .where("factor IS NOT NULL")
    )


def top_levels(
    rows: DataFrame, columns: Sequence[str], max_levels: int = 7
) -> DataFrame:
    """Return each factor's levels as strings, with their counts.

    If a factor has more than ``max_levels`` levels, the ``max_levels - 1`` most frequent are listed
    and the rest are grouped under ``(Other)``. Ties are broken by ascending level.
    """
    quoted_cols = [quoted(name) for name in columns]
    level_sql = f"coalesce({', '.join(f'string({name})' for name in quoted_cols)})"
    rank_sql = f"row_number() OVER (PARTITION BY factor ORDER BY trips DESC, {', '.join(quoted_cols)})"
    is_top_n = f"count(*) OVER (PARTITION BY factor) <= {max_levels} OR {rank_sql} < {max_levels}"
    return (
        level_counts(rows, columns)
        .selectExpr(
            "factor", f"if({is_top_n}, {level_sql}, {literal(OTHER)}) AS level", "trips"
        )
        .groupBy("factor", "level")
        .agg(F.expr("sum(trips) AS trips"))
    )


def fit_levels(
    rows: DataFrame, columns: Sequence[str], by_frequency: bool = False
) -> dict[str, list[Scalar]]:
    """Collect each column's levels, sorted by value, or by descending count then value if ``by_frequency``."""
    count_rows = level_counts(rows, columns).head(LEVEL_LIMIT + 1)
    if len(count_rows) > LEVEL_LIMIT:
        raise ValueError(
            f"{list(columns)} have more than {LEVEL_LIMIT} levels between them"
        )
    levels = {}
    for name in columns:
        counts = {row[name]: row.trips for row in count_rows if row.factor == name}
        levels[name] = most_frequent_first(counts) if by_frequency else sorted(counts)
    return levels


def most_frequent_first(counts: Mapping[Scalar, int]) -> list[Scalar]:
    """Sort levels by descending count, breaking ties by value."""
    return sorted(counts, key=lambda level: (-counts[level], level))


def level_code(column: str, levels: Sequence[Scalar], first_code: int = 1) -> Column:
    """Encode ``column`` as its index in ``levels``, starting at ``first_code``. Unseen values become null."""
    position_sql = (
        f"nullif(int(array_position({array_literal(levels)}, {quoted(column)})), 0)"
    )
    return F.expr(f"{position_sql} + {first_code - 1}")


def count_distinct(column: str, levels_df: DataFrame) -> Column:
    """Return the equivalent of ``count(DISTINCT column)``. ``levels_df`` must have a row for each value.

    Spark shuffles twice for a distinct count. With up to 64 values, a bitmask is used instead,
    which needs only a regular aggregation.
    """
    levels = [row[0] for row in levels_df.select(column).dropna().head(_MASK_BITS + 1)]
    if len(levels) > _MASK_BITS:
        return F.count_distinct(column)
    bitmask_sql = f"shiftleft(1L, int(array_position({array_literal(levels)}, {quoted(column)})) - 1)"
    return F.expr(f"bigint(coalesce(bit_count(bit_or({bitmask_sql})), 0))")


def build_level_table(
    spark: SparkSession, levels: Mapping[str, Sequence[Scalar]]
) -> DataFrame:
    """Build a lookup table of levels, as strings, and the 1-based codes assigned by :func:`level_code`."""
    codes = [
        (factor, str(level), code)
        for factor, values in levels.items()
        for code, level in enumerate(values, start=1)
    ]
    return create_local_table(spark, codes, "factor string, level string, code int")
