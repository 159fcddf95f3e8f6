"""Input scans shared by multiple runs of a study.

Runs differ in which trips they filter and hold out, not in how trips are read and prepared. One scan
per source therefore serves every model fit, and one more scan of the meter records finds every holdout.
"""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from tripclock.operators import cleaning, splitting
from tripclock.operators.moments import GroupedMoments
from tripclock.operators.ridge import compute_training_moments
from tripclock.plans.options import StudyOptions
from tripclock.sources.files import listing_digest
from tripclock.sources.layouts import DURATION
from tripclock.sources.scratch import once_per_job

Result = TypeVar("Result")


class SharedScans:
    """Cache of scan results for ``runs``, which must all belong to one job and read the same input.

    Scans run lazily on first use, so runs whose results are already saved read no trips.
    """

    def __init__(self, runs: Iterable[StudyOptions]) -> None:
        self._runs = list(runs)
        self._largest_cap = max(options.cap for options in self._runs)
        self._results: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, threading.Lock] = defaultdict(threading.Lock)

    def listing_digest(self, spark: SparkSession, path: str) -> str:
        """Return the cached digest of the file listing under ``path``."""
        return self._once(("listing", path), lambda: listing_digest(spark, path))

    def cells(
        self, source: str, records: DataFrame, options: StudyOptions
    ) -> GroupedMoments:
        """Return the grouped moments of one run's training trips, computed from the ``records`` of ``source``."""
        moments = self._once(
            ("cells", source),
            lambda: compute_training_moments(
                self._training(source, records), {"run": "run"}
            ),
        )
        return moments.where(moments.keys["run"] == self._runs.index(options))

    def holdout_candidates(self, meter_records: DataFrame) -> DataFrame:
        """Return the meter records held out by any run. With a single run, return the input unfiltered."""
        return (
            once_per_job(self, lambda: self._held_out(meter_records))
            if len(self._runs) > 1
            else meter_records
        )

    def _once(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        with self._locks[key]:
            if key not in self._results:
                self._results[key] = compute()
        return self._results[key]

    def _training(self, source: str, records: DataFrame) -> DataFrame:
        """Return one row per prepared trip and ``run`` that trains on it, so each run's moments match a standalone run."""
        conditions = [f"{DURATION} < {options.cap}" for options in self._runs]
        if source == "meter":
            trips, split_columns = _with_split_columns(
                cleaning.clean_trips(records, self._largest_cap), self._runs
            )
            conditions = [
                f"{under_cap} AND {column} = '{splitting.TRAIN}'"
                for under_cap, column in zip(conditions, split_columns)
            ]
        else:
            trips = cleaning.prepare_labeled_trips(records, self._largest_cap)
        return trips.selectExpr(
            "*", f"posexplode(array({', '.join(conditions)})) AS (run, is_used)"
        ).where("is_used")

    def _held_out(self, meter_records: DataFrame) -> DataFrame:
        # For a given seed, the largest holdout contains the smaller ones, so each ID is hashed only once per seed.
        largest_by_seed = {
            options.seed: options
            for options in sorted(self._runs, key=lambda options: options.share)
        }
        trips, split_columns = _with_split_columns(
            cleaning.clean_trips(meter_records, self._largest_cap),
            list(largest_by_seed.values()),
        )
        holdout = trips.where(
            " OR ".join(f"{column} = '{splitting.HOLDOUT}'" for column in split_columns)
        )
        return holdout.select(
            [name for name in trips.columns if name in meter_records.columns]
        )


def _with_split_columns(
    trips: DataFrame, runs: Sequence[StudyOptions]
) -> tuple[DataFrame, list[str]]:
    """Add a train/holdout split column for each run, and return the DataFrame and the new column names."""
    split_columns = [f"side_{index}" for index in range(len(runs))]
    for column, options in zip(split_columns, runs):
        trips = splitting.split_by_key(
            trips, options.share, seed=options.seed
        ).withColumnRenamed("side", column)
    return trips, split_columns
