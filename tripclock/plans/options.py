"""User-configurable study options."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripclock.operators import cleaning, splitting
from tripclock.operators.ridge import PENALTY


@dataclass(frozen=True)
class StudyOptions:
    """Study settings: holdout ``seed`` and fraction (``share``), duration ``cap`` in seconds and ridge ``penalty``."""

    seed: int = splitting.SEED
    share: float = splitting.HOLDOUT_FRACTION
    cap: int = cleaning.DURATION_CAP
    penalty: float = PENALTY

    def __post_init__(self) -> None:
        if not (0 <= self.share <= 1 and self.penalty > 0):
            raise ValueError(
                f"the share must lie between 0 and 1 and the penalty must be positive, got {self}"
            )

    def split(self, meter_df: DataFrame) -> DataFrame:
        """Clean meter records and assign each trip to train or holdout in the ``side`` column."""
        return splitting.split_by_key(
            cleaning.clean_trips(meter_df, self.cap), self.share, seed=self.seed
        )
