"""Trip duration model: ridge regression on encoded and scaled trip features.

It minimises ``mean squared error + penalty / sd(duration) * sum((weight * sd(feature))^2)``, with
population standard deviations and an unpenalised intercept. This is equivalent to MLlib's
``LinearRegression(regParam=penalty)``, but is fitted in one pass rather than four and scored with
a plain SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.functions.sqltext import literal
from tripclock.operators.encoding import (
    CALENDAR_KEYS,
    NUMERIC_FEATURES,
    FeatureEncoding,
    Indicators,
)
from tripclock.operators.least_squares import INTERCEPT
from tripclock.operators.moments import GroupedMoments, compute_grouped_moments
from tripclock.operators.tables import create_local_table
from tripclock.sources.layouts import DURATION, PREDICTION
from tripclock.sources.store import Store

PENALTY = 0.3
FORMAT = "weights"

# Prepared trips, or a callable that returns their grouped moments from a scan shared by several fits.
TrainingTrips = DataFrame | Callable[[], GroupedMoments]


@dataclass(frozen=True)
class DurationModel:
    """A fitted model with its feature encoding and scaling.

    ``weights`` holds the intercept and each feature's coefficient in seconds per unscaled unit.
    ``scales`` holds the feature standard deviations. Both are empty if the training set was empty.
    """

    encoding: FeatureEncoding
    weights: Mapping[str, float]
    scales: Mapping[str, float]
    penalty: float
    training_trips: int

    def prediction_sql(self) -> str:
        """Build the SQL expression for :meth:`prediction`."""
        if not self.weights:
            return "double(NULL)"
        terms = [
            literal(self.weights[INTERCEPT]),
            *(
                indicators.weighted_sum_sql(self.weights)
                for indicators in self.encoding.indicators
            ),
            *(f"{literal(self.weights[name])} * {name}" for name in NUMERIC_FEATURES),
        ]
        return f"if({self.encoding.obstacle_sql()} IS NULL, {' + '.join(terms)}, NULL)"

    def prediction(self) -> Column:
        """Return a prepared trip's predicted duration in seconds, or null if the trip can't be encoded."""
        return F.expr(self.prediction_sql())

    def score(self, trips: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to a batch or streaming DataFrame of prepared trips."""
        return trips.withColumn(PREDICTION, self.prediction())

    def mean_squared_error(self, grouped_moments: GroupedMoments) -> float | None:
        """Compute the mean squared error over scorable trips using only their moments."""
        features = self.encoding.slots
        moments = self.encoding.pool(grouped_moments).select([DURATION, *features])
        if moments.n == 0:
            return None
        residual_weights = np.array([1, *(-self.weights[name] for name in features)])
        bias = residual_weights @ moments.mean - self.weights[INTERCEPT]
        return float(
            bias**2 + np.sum((moments.root @ residual_weights) ** 2) / moments.n
        )

    def to_document(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> DurationModel:
        encoding_doc = document["encoding"]
        extras = tuple(
            Indicators(**{**extra, "levels": tuple(extra["levels"])})
            for extra in encoding_doc["extras"]
        )
        return cls(
            FeatureEncoding(
                encoding_doc["largest_month"], encoding_doc["largest_hour"], extras
            ),
            *(
                document[name]
                for name in ("weights", "scales", "penalty", "training_trips")
            ),
        )

    def save(
        self,
        store: Store,
        name: str,
        label: str | None = None,
        options: Mapping[str, Any] | None = None,
    ) -> None:
        """Save the model and its training ``options`` under ``name``, replacing any existing model."""
        store.save_document(
            name,
            {"format": FORMAT, **self.to_document(), "options": dict(options or {})},
            label,
        )

    @classmethod
    def load(cls, store: Store, name: str) -> DurationModel:
        return cls.from_document(store.document(name))


def model_name(source: str) -> str:
    """Return the store key of the model trained on ``source``."""
    return f"{source}_model"


def compute_training_moments(
    trips: DataFrame,
    keys: Mapping[str, str] | None = None,
    extras: Sequence[Indicators] = (),
) -> GroupedMoments:
    """Compute the moments required by :func:`fit_from_moments` in one pass over prepared trips.

    Additional grouping ``keys`` (name to SQL expression) allow fitting several models on different subsets.
    """
    extra_keys = {indicators.name: indicators.cell_key_sql() for indicators in extras}
    return compute_grouped_moments(
        trips,
        [DURATION, *NUMERIC_FEATURES],
        {**CALENDAR_KEYS, **extra_keys, **(keys or {})},
    )


def fit_from_moments(
    grouped_moments: GroupedMoments,
    penalty: float = PENALTY,
    extras: Sequence[Indicators] = (),
) -> DurationModel:
    """Fit the model from precomputed moments. Constant features get a weight of 0."""
    if not penalty > 0:
        raise ValueError(f"the penalty must be positive, got {penalty}")
    encoding = FeatureEncoding.of_cells(grouped_moments, extras)
    moments = encoding.pool(grouped_moments)
    if moments.n == 0:
        return DurationModel(encoding, {}, {}, penalty, 0)

    means = dict(zip(moments.names, moments.mean.tolist()))
    scales = dict(zip(moments.names, moments.deviations().tolist()))
    duration_scale = scales.pop(DURATION)
    weights = dict.fromkeys(encoding.slots, 0.0)
    if duration_scale > 0:
        features = moments.varying(encoding.slots)
        correlations = moments.select([*features, DURATION]).correlations()
        normal_matrix = correlations[:-1, :-1] + penalty / duration_scale * np.eye(
            len(features)
        )
        scaled_coefs = np.linalg.solve(normal_matrix, correlations[-1, :-1]).tolist()
        weights.update(
            {
                name: coef * duration_scale / scales[name]
                for name, coef in zip(features, scaled_coefs)
            }
        )
    intercept = means[DURATION] - sum(
        weight * means[name] for name, weight in weights.items()
    )
    return DurationModel(
        encoding, {INTERCEPT: intercept, **weights}, scales, penalty, moments.n
    )


def fit_duration_model(trips: TrainingTrips, penalty: float = PENALTY) -> DurationModel:
    """Fit the model on prepared trips, skipping those with a null or non-finite input."""
    return fit_from_moments(
        trips() if callable(trips) else compute_training_moments(trips), penalty
    )


def weights_table(
    spark: SparkSession, models: Mapping[str, DurationModel]
) -> DataFrame:
    """Return one row per model and term, with its weight in seconds per unscaled unit."""
    rows = [
        (name, term, model.weights.get(term), model.training_trips)
        for name, model in models.items()
        for term in (INTERCEPT, *model.encoding.slots)
    ]
    return create_local_table(
        spark, rows, "model string, term string, weight double, training_trips bigint"
    )
