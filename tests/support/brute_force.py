"""Single-node reference implementations of the library's statistics and models."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd

NUMERIC_COLUMNS = [
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
]


def finite_values(values: pd.Series | np.ndarray) -> np.ndarray:
    values = np.asarray(values, dtype=float)
    return values[np.isfinite(values)]


def complete_cases(trips: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    return trips[np.isfinite(trips[columns].to_numpy(dtype=float)).all(axis=1)]


def _integrate(
    integrand: Callable[[np.ndarray], np.ndarray], start: float, end: float
) -> float:
    """Integrate using tanh-sinh quadrature, which handles peaks and singularities at the endpoints."""
    steps = np.linspace(-3.1, 3.1, 4001)
    scaled_sinh = math.pi / 2 * np.sinh(steps)
    points = start + (end - start) / (1 + np.exp(-2 * scaled_sinh))
    return float(
        (end - start)
        * np.sum(integrand(points) * np.cosh(steps) / np.cosh(scaled_sinh) ** 2)
    )


def f_tail(f_value: float, df_model: float, df_error: float) -> float:
    """Return P(F > f_value) by integrating the density with a trigonometric substitution."""

    def density(angle: np.ndarray) -> np.ndarray:
        return np.sin(angle) ** (df_model - 1) * np.abs(np.cos(angle)) ** (df_error - 1)

    angle = math.atan(math.sqrt(df_model * f_value / df_error))
    tail = _integrate(density, angle, math.pi / 2)
    return tail / (tail + _integrate(density, 0, angle))


def reported(p_value: float) -> float:
    return 0.0 if p_value < 1e-9 else p_value


def t_critical(dof: float, confidence: float = 0.95) -> float:
    low, high = 0.0, 1000.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if f_tail(middle**2, 1, dof) > 1 - confidence
            else (low, middle)
        )
    return low


def _t_test(difference: float, std_error: float, dof: float) -> tuple:
    t_value = difference / std_error
    margin = t_critical(dof) * std_error
    return (
        t_value,
        float(dof),
        reported(f_tail(t_value**2, 1, dof)),
        difference - margin,
        difference + margin,
    )


def mean(values: np.ndarray) -> float | None:
    return float(np.mean(values)) if len(values) else None


def welch_t_test(sample_a: pd.Series, sample_b: pd.Series) -> tuple:
    """Return both counts, both means, t-statistic, degrees of freedom, p-value and confidence bounds."""
    sample_a, sample_b = finite_values(sample_a), finite_values(sample_b)
    sample_stats = (len(sample_a), len(sample_b), mean(sample_a), mean(sample_b))
    if min(sample_stats[:2]) < 2 or np.ptp(sample_a) == np.ptp(sample_b) == 0:
        return (*sample_stats, *[None] * 5)
    v1, v2 = (np.var(values, ddof=1) / len(values) for values in (sample_a, sample_b))
    dof = (v1 + v2) ** 2 / (v1**2 / (len(sample_a) - 1) + v2**2 / (len(sample_b) - 1))
    return (
        *sample_stats,
        *_t_test(mean(sample_a) - mean(sample_b), math.sqrt(v1 + v2), dof),
    )


def paired_t_test(differences: pd.Series) -> tuple:
    """Return the count, mean, t-statistic, degrees of freedom, p-value and confidence bounds."""
    values = finite_values(differences)
    if len(values) < 2 or np.ptp(values) == 0:
        return (len(values), mean(values), *[None] * 5)
    std_error = float(np.std(values, ddof=1)) / math.sqrt(len(values))
    return (
        len(values),
        mean(values),
        *_t_test(mean(values), std_error, len(values) - 1),
    )


class Ols:
    """Ordinary least squares, fitted by QR decomposition of the full design matrix."""

    def __init__(self, features: pd.DataFrame, label: pd.Series) -> None:
        self.terms = ["intercept", *features.columns]
        self.n = len(label)
        columns = {
            "intercept": np.ones(self.n),
            **{name: features[name].to_numpy(dtype=float) for name in features},
        }
        independent_cols: dict[str, np.ndarray] = {}
        for name, column in columns.items():
            if self.n and np.linalg.matrix_rank(
                np.column_stack([*independent_cols.values(), column])
            ) > len(independent_cols):
                independent_cols[name] = column
        self.df = self.n - len(independent_cols)
        self.estimates = {}
        self.std_errors = {}
        self.residuals = np.array([])
        self.label = label.to_numpy(dtype=float)
        if independent_cols:
            q, r = np.linalg.qr(np.column_stack(list(independent_cols.values())))
            self.estimates = dict(
                zip(independent_cols, np.linalg.solve(r, q.T @ self.label).tolist())
            )
            self.residuals = self.label - q @ (q.T @ self.label)
            self.leverages = (q**2).sum(axis=1)
            if self.df and np.abs(self.residuals).max() > 1e-6:
                variance = self.residuals @ self.residuals / self.df
                self.std_errors = dict(
                    zip(
                        independent_cols,
                        np.sqrt(
                            variance * (np.linalg.inv(r) ** 2).sum(axis=1)
                        ).tolist(),
                    )
                )

    def test(self, term: str) -> tuple:
        """Return the term's estimate, standard error, t-statistic and p-value."""
        if term not in self.std_errors:
            return self.estimates.get(term), None, None, None
        t_value = self.estimates[term] / self.std_errors[term]
        return (
            self.estimates[term],
            self.std_errors[term],
            t_value,
            reported(f_tail(t_value**2, 1, self.df)),
        )


class Ridge:
    """Ridge regression for trip duration, solved as least squares with one penalty row per feature."""

    def __init__(
        self,
        trips: pd.DataFrame,
        penalty: float = 0.3,
        extras: Mapping[str, Callable[[pd.DataFrame], pd.Series]] | None = None,
    ) -> None:
        trips = complete_cases(trips, [*NUMERIC_COLUMNS, "pickup_month", "pickup_hour"])
        self.extras = extras or {}
        self.training_trips = len(trips)
        self.months, self.hours = (
            int(np.max(trips[name].to_numpy(), initial=-1))
            for name in ("pickup_month", "pickup_hour")
        )
        features = self._inputs(trips)
        self.weights = dict.fromkeys(
            ["intercept", *features], 0.0 if len(trips) else None
        )
        if len(trips):
            label = trips.trip_duration.to_numpy(dtype=float)
            nonconstant = features.loc[:, features.max() > features.min()]
            if np.ptp(label):
                penalties = np.diag(
                    math.sqrt(len(trips) * penalty / label.std())
                    * nonconstant.std(ddof=0).to_numpy()
                )
                design = np.vstack([nonconstant - nonconstant.mean(), penalties])
                target = np.concatenate(
                    [label - label.mean(), np.zeros(len(penalties))]
                )
                self.weights.update(
                    zip(nonconstant, np.linalg.lstsq(design, target)[0].tolist())
                )
            self.weights["intercept"] = float(
                label.mean()
                - features.mean() @ [self.weights[name] for name in features]
            )

    def _inputs(self, trips: pd.DataFrame) -> pd.DataFrame:
        columns = {
            **{
                f"month_{level}": trips.pickup_month == level
                for level in range(self.months)
            },
            **{
                f"hour_{level}": trips.pickup_hour == level
                for level in range(self.hours)
            },
            **{name: indicator(trips) for name, indicator in self.extras.items()},
            **{name: trips[name] for name in NUMERIC_COLUMNS},
        }
        return pd.DataFrame(columns).astype(float)

    def predict(self, trips: pd.DataFrame) -> pd.Series:
        """Return predicted durations, with NaN for trips that cannot be scored."""
        scorable = complete_cases(trips, NUMERIC_COLUMNS).query(
            f"pickup_month <= {self.months} and pickup_hour <= {self.hours}"
        )
        predictions = pd.Series(math.nan, trips.index)
        if len(scorable):
            features = self._inputs(scorable)
            predictions[scorable.index] = self.weights["intercept"] + features @ [
                self.weights[name] for name in features
            ]
        return predictions

    def scores(self, trips: pd.DataFrame, *columns: str) -> list[tuple]:
        """Return each trip's ``columns`` followed by its prediction (None if it cannot be scored)."""
        predictions = [
            None if math.isnan(value) else value for value in self.predict(trips)
        ]
        return list(zip(*(trips[name].tolist() for name in columns), predictions))

    def errors(self, trips: pd.DataFrame, *metric_names: str) -> tuple:
        """Return the requested evaluation metrics over the scorable trips."""
        predictions = self.predict(trips).dropna()
        label = trips.trip_duration[predictions.index].to_numpy(dtype=float)
        predicted = predictions.to_numpy()
        metrics = {"training_trips": self.training_trips, "n": len(label)}
        if len(label):
            mse = mean((label - predicted) ** 2)
            metrics |= {
                "mse": mse,
                "rmse": math.sqrt(mse),
                "r2": float(1 - mse / label.var()) if np.ptp(label) else None,
                "mae": mean(np.abs(label - predicted)),
                "explained_variance": mean((predicted - label.mean()) ** 2),
                "mean_duration": mean(label),
                "mean_prediction": mean(predicted),
            }
        return tuple(metrics.get(name) for name in metric_names)
