"""Random forest regression of trip duration on the linear model's seven inputs, to reveal nonlinear effects.

Duration grows with distance, which no linear combination of the coordinates can express. Trees can,
but axis-aligned splits need a very large training set to do so, so coordinate differences are added
as features. MLlib trains the trees level by level on binned values: each pass over the data shuffles
only per-node bin aggregates, and the model size is determined by its hyperparameters.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.operators.encoding import (
    CALENDAR_KEYS,
    HAS_INPUTS,
    NUMERIC_FEATURES,
    filter_complete_trips,
)
from tripclock.operators.splitting import SEED
from tripclock.sources.layouts import DURATION, PREDICTION
from tripclock.sources.scratch import cached, scoped
from tripclock.sources.store import Store

FORMAT = "forest"
INPUTS = (*CALENDAR_KEYS.values(), *NUMERIC_FEATURES)
_EAST = "(dropoff_longitude - pickup_longitude)"
_NORTH = "(dropoff_latitude - pickup_latitude)"
_DISTANCE_FEATURES = {
    "east_west": f"abs{_EAST}",
    "north_south": f"abs{_NORTH}",
    "straight_line": f"hypot({_EAST}, {_NORTH})",
}
# SQL expression for each feature. Distances are capped at 360 degrees, the widest extent on the globe.
FEATURES = {
    **{name: name for name in INPUTS},
    **{name: f"least({sql}, 360)" for name, sql in _DISTANCE_FEATURES.items()},
}

TREES, DEPTH = 20, 8
# Maximum bins per feature, candidate features per split, and minimum trips per leaf.
BINS, FEATURES_PER_SPLIT, LEAF_TRIPS = 64, 5, 5
# MLlib uses about 200 bytes per trip, many times its size on disk, and each task scans its partition per tree level.
TRIPS_PER_TASK = 400_000

_FEATURES_COLUMN = "_forest_features"


def _with_features(trips: DataFrame) -> DataFrame:
    feature_cols = (F.expr(f"nvl(double({sql}), 0D)") for sql in FEATURES.values())
    return trips.withColumn(_FEATURES_COLUMN, array_to_vector(F.array(*feature_cols)))


@dataclass(frozen=True)
class DurationForest:
    """A fitted random forest and its training label range. ``trees`` is None if the training set was empty."""

    trees: RandomForestRegressionModel | None
    training_trips: int
    shortest: int | None
    longest: int | None

    def score(self, trips: DataFrame) -> DataFrame:
        """Add ``prediction`` to prepared trips. Any month and hour can be scored; missing inputs yield null."""
        if self.trees is None:
            return trips.withColumn(PREDICTION, F.lit(None).cast("double"))
        # Clamp to the training label range, which averaging the trees can slightly exceed through rounding error.
        clamped = F.expr(
            f"if({HAS_INPUTS}, least(greatest({PREDICTION}, {self.shortest}D), {self.longest}D), NULL)"
        )
        scored_df = self.trees.transform(_with_features(trips.drop(PREDICTION)))
        return scored_df.drop(_FEATURES_COLUMN).withColumn(PREDICTION, clamped)

    def importances(self) -> dict[str, float]:
        """Return feature importances: each feature's share of the total reduction in squared error."""
        return (
            dict(zip(FEATURES, self.trees.featureImportances.toArray().tolist()))
            if self.trees is not None
            else {}
        )

    def save(
        self,
        store: Store,
        name: str,
        label: str | None = None,
        options: Mapping[str, Any] | None = None,
    ) -> None:
        """Save the forest and its training ``options`` as ``name``, replacing any existing model."""
        metadata = {
            "format": FORMAT,
            "training_trips": self.training_trips,
            "options": dict(options or {}),
        }
        with store.new_document(
            name, {**metadata, "range": [self.shortest, self.longest]}, label
        ) as model_dir:
            if self.trees is not None:
                self.trees.save(f"{model_dir}/trees")

    @classmethod
    def from_document(
        cls, metadata: Mapping[str, Any], model_dir: str
    ) -> DurationForest:
        trees = (
            RandomForestRegressionModel.load(f"{model_dir}/trees")
            if metadata["training_trips"]
            else None
        )
        return cls(trees, metadata["training_trips"], *metadata["range"])


def _limit_partition_size(
    train_df: DataFrame, row_count: int, max_partition_rows: int
) -> DataFrame:
    """Repartition evenly if the largest partition has more than ``TRIPS_PER_TASK`` rows."""
    if max_partition_rows <= TRIPS_PER_TASK:
        return train_df
    num_partitions = max(
        1 + row_count // TRIPS_PER_TASK,
        train_df.sparkSession.sparkContext.defaultParallelism,
    )
    # Bootstrap sampling depends on row position, so sort to get a deterministic order after the shuffle.
    return train_df.repartition(num_partitions).sortWithinPartitions(*train_df.columns)


@scoped
def fit_forest(
    trips: DataFrame, trees: int = TREES, depth: int = DEPTH, seed: int = SEED
) -> DurationForest:
    """Fit a forest of ``trees`` trees with maximum depth ``depth`` on all prepared trips with complete inputs."""
    train_df = (
        filter_complete_trips(trips)
        .where(f"{DURATION} IS NOT NULL")
        .select(DURATION, *INPUTS)
    )
    agg_exprs = (
        "count(*) AS trips",
        f"min({DURATION}) AS shortest",
        f"max({DURATION}) AS longest",
    )
    partition_stats = train_df.groupBy(F.spark_partition_id()).agg(
        *map(F.expr, agg_exprs)
    )
    totals = partition_stats.selectExpr(
        "nvl(sum(trips), 0)", "nvl(max(trips), 0)", "min(shortest)", "max(longest)"
    )
    row_count, max_partition_rows, min_label, max_label = totals.first()
    # A task reads a cached partition in full, so limit the partition size before caching.
    train_df = cached(_limit_partition_size(train_df, row_count, max_partition_rows))
    regressor = RandomForestRegressor(
        featuresCol=_FEATURES_COLUMN,
        labelCol=DURATION,
        predictionCol=PREDICTION,
        numTrees=trees,
        maxDepth=depth,
        maxBins=BINS,
        featureSubsetStrategy=str(FEATURES_PER_SPLIT),
        minInstancesPerNode=LEAF_TRIPS,
        seed=seed,
    )
    return DurationForest(
        regressor.fit(_with_features(train_df)) if row_count else None,
        row_count,
        min_label,
        max_label,
    )
