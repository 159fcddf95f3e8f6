"""Join per-group aggregates back to their source rows, regardless of key cardinality or skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.functions.sqltext import quoted
from tripclock.sources.scratch import materialize

# Maximum row count (a few megabytes) for broadcasting a lookup table.
BROADCAST_ROW_LIMIT = 100_000


@dataclass(frozen=True)
class Lookup:
    """A materialized table of per-group aggregates. ``is_small`` indicates whether it can be broadcast."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame) -> Lookup:
        """Materialize ``table`` on the driver if it is small, otherwise in the shared scratch directory."""
        # Cache during the size check so that a large table isn't recomputed when it is written.
        cached_df = table.select("*").persist()
        try:
            arrow_table = cached_df.limit(BROADCAST_ROW_LIMIT + 1).toArrow()
            if arrow_table.num_rows > BROADCAST_ROW_LIMIT:
                return cls(materialize(cached_df), is_small=False)
            return cls(
                table.sparkSession.createDataFrame(arrow_table, table.schema),
                is_small=True,
            )
        finally:
            cached_df.unpersist()

    def narrowed(self, condition: str, *columns: str) -> Lookup:
        """Filter and project the lookup with SQL expressions. The result may become small enough to broadcast."""
        table = self.table.where(condition).selectExpr(*columns)
        return Lookup(table, self.is_small or table.count() <= BROADCAST_ROW_LIMIT)

    def attach(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the lookup to ``rows`` using null-safe equality.

        A small lookup is broadcast to avoid shuffling ``rows``. A large one uses a regular join,
        where adaptive query execution splits skewed partitions. With no join keys there is only
        one group, whose aggregates are added as scalar subqueries.
        """
        if not on:
            scalar_cols = {
                name: self.table.select(quoted(name)).scalar()
                for name in self.table.columns
            }
            return rows.withColumns(scalar_cols)
        key_aliases = {name: f"_lookup_{name}" for name in on}
        lookup_df = self.table.withColumnsRenamed(key_aliases)
        join_condition = " AND ".join(
            f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
        )
        joined_df = rows.join(
            F.broadcast(lookup_df) if self.is_small else lookup_df,
            F.expr(join_condition),
            how,
        )
        return joined_df.drop(*key_aliases.values())
