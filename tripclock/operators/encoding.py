"""How a prepared trip becomes the inputs of the duration model.

The slots are an indicator for each month and each hour *below* the largest one seen in training,
then the passenger count and the four coordinates. The value itself is the position, so month 0 has
a slot that is always zero, and the largest month and hour are the baseline. January to June with
all hours gives 6 + 23 + 5 = 34 slots, the same as MLlib's ``OneHotEncoder`` and
``VectorAssembler`` give. Here they are plain expressions that compile with the rest of a query.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.functions.numbers import finite_sql
from tripclock.functions.sqltext import array_literal, literal, quoted
from tripclock.operators.moments import GroupedMoments, Moments, compute_grouped_moments
from tripclock.sources.layouts import COORDINATES, TRIP_ID

NUMERIC_FEATURES = ("passenger_count", *COORDINATES)
CALENDAR_KEYS = {"month": "pickup_month", "hour": "pickup_hour"}

# The largest month and hour when there were no trips: every trip is then out of range.
_NO_LEVEL_SEEN = -1

HAS_INPUTS = f"{finite_sql(*NUMERIC_FEATURES)} AND pickup_month IS NOT NULL AND pickup_hour IS NOT NULL"


def filter_complete_trips(trips: DataFrame) -> DataFrame:
    """The prepared trips whose model inputs are all present and finite."""
    return trips.where(HAS_INPUTS)


@dataclass(frozen=True)
class Indicators:
    """One slot, named ``<name>_<level>``, for each of some levels of a whole-number column."""

    name: str
    column: str
    levels: tuple[int, ...]

    @property
    def slots(self) -> list[str]:
        return [f"{self.name}_{level}" for level in self.levels]

    def values_sql(self) -> list[str]:
        """SQL for each slot: 1.0 for the row's level and 0.0 for the others."""
        return [f"if({quoted(self.column)} = {level}, 1D, 0D)" for level in self.levels]

    def vector(self) -> Column:
        return _vector(self.values_sql())

    def cell_key_sql(self) -> str:
        """SQL for a key that tells the levels apart and lumps all other values together."""
        column = quoted(self.column)
        return (
            f"if(array_contains({array_literal(self.levels)}, {column}), {column}, -1)"
        )

    def weighted_sum_sql(self, weights: Mapping[str, float]) -> str:
        """SQL for the sum of the slots times their ``weights``, as a single array lookup."""
        by_level = [
            weights.get(f"{self.name}_{level}", 0.0)
            for level in range(max(self.levels, default=0) + 1)
        ]
        return f"coalesce(get({array_literal(by_level)}, {quoted(self.column)}), 0D)"


def _vector(values: Sequence[str]) -> Column:
    return F.expr(f"CAST(array({', '.join(values)}) AS array<double>)")


@dataclass(frozen=True)
class FeatureEncoding:
    """The slots for a given largest month and hour, with any ``extras`` after the hours."""

    largest_month: int
    largest_hour: int
    extras: tuple[Indicators, ...] = ()

    @classmethod
    def fit(cls, trips: DataFrame) -> FeatureEncoding:
        """The encoding for the months and hours of prepared ``trips``."""
        largest = (
            f"coalesce(max({column}), {_NO_LEVEL_SEEN})"
            for column in CALENDAR_KEYS.values()
        )
        return cls(*trips.selectExpr(*largest).first())

    @classmethod
    def of_cells(
        cls, cells: GroupedMoments, extras: Sequence[Indicators] = ()
    ) -> FeatureEncoding:
        """The encoding for cells that have the keys ``month`` and ``hour``."""
        month, hour = (
            int(np.max(cells.keys[key], initial=_NO_LEVEL_SEEN))
            for key in CALENDAR_KEYS
        )
        return cls(month, hour, tuple(extras))

    @property
    def months(self) -> Indicators:
        return Indicators(
            "month", CALENDAR_KEYS["month"], tuple(range(self.largest_month))
        )

    @property
    def hours(self) -> Indicators:
        return Indicators(
            "hour", CALENDAR_KEYS["hour"], tuple(range(self.largest_hour))
        )

    @property
    def indicators(self) -> tuple[Indicators, ...]:
        return (self.months, self.hours, *self.extras)

    @property
    def slots(self) -> list[str]:
        return [
            *(slot for family in self.indicators for slot in family.slots),
            *NUMERIC_FEATURES,
        ]

    def features(self) -> Column:
        """All slots as an array. ``pyspark.ml.functions.array_to_vector`` makes it a vector."""
        indicators = (
            value for family in self.indicators for value in family.values_sql()
        )
        return _vector([*indicators, *(f"double({name})" for name in NUMERIC_FEATURES)])

    def obstacle_sql(self) -> str:
        """SQL for the first reason why a trip can't be encoded; null if it can."""
        return f"""CASE
            WHEN ({HAS_INPUTS}) IS NOT TRUE THEN 'missing_input'
            WHEN pickup_month > {self.largest_month} THEN 'month_out_of_range'
            WHEN pickup_hour > {self.largest_hour} THEN 'hour_out_of_range' END"""

    def pool(self, cells: GroupedMoments) -> Moments:
        """The moments of the slots, over those of the cells that are in range."""
        cells = cells.where(
            (cells.keys["month"] <= self.largest_month)
            & (cells.keys["hour"] <= self.largest_hour)
        )
        return cells.pool(
            {
                slot: cells.keys[family.name] == level
                for family in self.indicators
                for slot, level in zip(family.slots, family.levels)
            }
        )


def scaled_slots(trips: DataFrame) -> DataFrame:
    """Divide each slot of the complete ``trips`` by its sample standard deviation.

    Nothing is subtracted, so the result stays sparse: one row per ``trip_id`` and ``slot`` whose
    ``scaled_value`` isn't zero. A constant slot scales to zero.
    """
    cells = compute_grouped_moments(trips, NUMERIC_FEATURES, CALENDAR_KEYS)
    encoding = FeatureEncoding.of_cells(cells)
    slots = encoding.slots
    deviations = dict(
        zip(slots, encoding.pool(cells).select(slots).deviations(ddof=1).tolist())
    )

    # A trip has at most one month and one hour set, so only these and the numbers are computed.
    inverses = {
        slot: 1 / deviation for slot, deviation in deviations.items() if deviation > 0
    }
    entries = [
        (
            f"{slots.index(family.slots[0])} + {family.column}",
            family.weighted_sum_sql(inverses),
        )
        for family in encoding.indicators
        if family.levels
    ]
    entries += [
        (slots.index(name), f"try_divide(double({name}), {literal(deviations[name])})")
        for name in NUMERIC_FEATURES
    ]
    structs = ", ".join(
        f"struct({slot} AS slot, {value} AS scaled_value)" for slot, value in entries
    )
    return (
        filter_complete_trips(trips)
        .selectExpr(TRIP_ID, f"inline(array({structs}))")
        .where("scaled_value != 0")
    )
