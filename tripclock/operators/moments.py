"""Sufficient statistics for fitting any number of linear models from one scan of the trips.

A least-squares fit needs only the count, means and cross-product sums of its variables. Spark
aggregates these per *cell*, a combination of a few categorical keys such as month, hour and fold.
Indicator variables are constant within a cell, so they add no per-row cost, and any subset of cells
can be pooled afterwards. Twenty-five cross-validation fits therefore share one scan, and the data
collected to the driver scales with the number of cells rather than the number of trips.

Forming cross-products loses twice as many digits as working on the rows directly, so one outlier
can wipe out the contribution of the other rows. Ill-conditioned cells are re-aggregated, centred on
their own mean and projected onto their own principal axes. All later steps use only square-root
factors of the sums, as in a QR fit. A cell's statistics are independent of row order and of the
rows in other cells.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.functions.numbers import finite_sql
from tripclock.functions.sqltext import literal, quoted
from tripclock.sources.layouts import TYPICAL_VALUES

# Exceeds the number of months in 10,000 years. Keys with higher cardinality aren't categorical.
CELL_LIMIT = 250_000

# Minimum variance ratio on each principal axis for a cell's sums to retain about ten significant digits.
_SAFE_VARIANCE_RATIO = 1e-6
# First-pass variance ratios below this threshold are rounding noise.
_NOISE_VARIANCE_RATIO = 1e-14
# Squaring larger values may overflow.
_MAX_SQUARABLE_VALUE = 1e140

_ARRAYS = ("n", "mean", "root", "low", "high")


def triangular_factor(rows: np.ndarray) -> np.ndarray:
    """Return the square upper-triangular QR factor ``R``, for which ``R.T @ R == rows.T @ rows``."""
    return np.linalg.qr(np.vstack([rows, np.zeros((rows.shape[1],) * 2)]), mode="r")


@dataclass(frozen=True)
class Moments:
    """Count, means and scatter matrix (``root.T @ root``) of a set of variables.

    A constant variable's column in ``root`` is exactly zero.
    """

    names: tuple[str, ...]
    n: int
    mean: np.ndarray
    root: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The L2 norm of each centred variable."""
        return np.hypot.reduce(self.root, axis=0, initial=0.0)

    def select(self, names: Sequence[str]) -> Moments:
        indices = [self.names.index(name) for name in names]
        return Moments(tuple(names), self.n, self.mean[indices], self.root[:, indices])

    def varying(self, names: Sequence[str]) -> list[str]:
        """Return the non-constant variables in ``names``."""
        norms = dict(zip(self.names, self.lengths))
        return [name for name in names if norms[name] > 0]

    def deviations(self, ddof: int = 0) -> np.ndarray:
        """Return population standard deviations, or sample standard deviations with ``ddof=1``."""
        return self.lengths / np.sqrt(max(self.n - ddof, 1))

    def correlations(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN for constant variables."""
        with np.errstate(invalid="ignore", divide="ignore"):
            unit_vectors = self.root / self.lengths
            return np.clip(unit_vectors.T @ unit_vectors, -1, 1)


@dataclass(frozen=True)
class GroupedMoments:
    """Moments, minima and maxima of the variables in ``names``, with one array entry per cell.

    ``levels`` lists every value of each key, including values whose rows were all skipped.
    """

    names: tuple[str, ...]
    keys: Mapping[str, np.ndarray]
    levels: Mapping[str, list[Any]]
    n: np.ndarray
    mean: np.ndarray
    root: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, mask: np.ndarray) -> GroupedMoments:
        """Return the cells selected by ``mask``."""
        arrays = {name: getattr(self, name)[mask] for name in _ARRAYS}
        return replace(
            self,
            keys={key: values[mask] for key, values in self.keys.items()},
            **arrays,
        )

    def groups(self, keys: Sequence[str]) -> dict[tuple[Any, ...], GroupedMoments]:
        """Group the cells by ``keys``."""
        group_indices: dict[tuple[Any, ...], list[int]] = {}
        for i, values in enumerate(zip(*(self.keys[key].tolist() for key in keys))):
            group_indices.setdefault(values, []).append(i)
        return {
            values: self.where(np.array(indices))
            for values, indices in sorted(group_indices.items())
        }

    def pool(self, derived: Mapping[str, np.ndarray] | None = None) -> Moments:
        """Pool the moments of all cells, adding any ``derived`` variables, which have one value per cell."""
        derived = derived or {}
        names = (*self.names, *derived)
        total_count = int(self.n.sum())
        if total_count == 0:
            return Moments(
                names,
                0,
                np.full(len(names), np.nan),
                np.zeros((len(names), len(names))),
            )
        means, minima, maxima = (
            np.column_stack([stat, *derived.values()])
            for stat in (self.mean, self.low, self.high)
        )
        mean = np.average(means, axis=0, weights=self.n)
        within_factor = np.pad(
            triangular_factor(self.root.reshape(-1, len(self.names))),
            ((0, 0), (0, len(derived))),
        )
        rows = np.vstack([(means - mean) * np.sqrt(self.n)[:, None], within_factor])

        is_constant = minima.min(axis=0) == maxima.max(axis=0)
        rows[:, is_constant] = 0
        return Moments(
            names,
            total_count,
            np.where(is_constant, minima[0], mean),
            triangular_factor(rows),
        )

    def merged_with(self, other: GroupedMoments) -> GroupedMoments:
        """Merge with ``other``, pooling cells that have the same keys."""
        combined = GroupedMoments(
            self.names,
            {
                key: np.array([*values, *other.keys[key]])
                for key, values in self.keys.items()
            },
            {
                key: sorted({*values, *other.levels[key]})
                for key, values in self.levels.items()
            },
            *(
                np.concatenate([getattr(self, name), getattr(other, name)])
                for name in _ARRAYS
            ),
        )
        groups = combined.groups(list(self.keys))
        pooled = [cells.pool() for cells in groups.values()]
        return GroupedMoments.from_document(
            {
                "names": self.names,
                "keys": {
                    key: [values[i] for values in groups]
                    for i, key in enumerate(self.keys)
                },
                "levels": combined.levels,
                "n": [moments.n for moments in pooled],
                "mean": [moments.mean for moments in pooled],
                "root": [moments.root for moments in pooled],
                "low": [cells.low.min(axis=0) for cells in groups.values()],
                "high": [cells.high.max(axis=0) for cells in groups.values()],
            }
        )

    def to_document(self) -> dict[str, Any]:
        """Convert the cells to a JSON-serializable dict."""
        return {
            "names": list(self.names),
            "keys": {key: values.tolist() for key, values in self.keys.items()},
            "levels": dict(self.levels),
            **{name: getattr(self, name).tolist() for name in _ARRAYS},
        }

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> GroupedMoments:
        num_cols = len(document["names"])
        return cls(
            names=tuple(document["names"]),
            keys={key: np.array(values) for key, values in document["keys"].items()},
            levels=document["levels"],
            n=np.array(document["n"], dtype=np.int64),
            mean=np.reshape(document["mean"], (-1, num_cols)),
            root=np.reshape(document["root"], (-1, num_cols, num_cols)),
            low=np.reshape(document["low"], (-1, num_cols)),
            high=np.reshape(document["high"], (-1, num_cols)),
        )


class _CrossProductSums(NamedTuple):
    """Per-cell means and eigendecomposition of the scatter matrix.

    Each variable is first divided by its ``size``. ``shares`` are the descending eigenvalues along ``axes``.
    """

    mean: np.ndarray
    size: np.ndarray
    shares: np.ndarray
    axes: np.ndarray

    @staticmethod
    def aggregates(num_cols: int) -> dict[str, list[str]]:
        """Build SQL aggregates for the sums and cross-product sums of columns ``d0``, ``d1``, etc."""
        # Plain sums fit up to ten columns in one whole-stage codegen stage; covar_pop's buffers would not.
        products = [f"sum(d{i} * d{j})" for i, j in zip(*np.triu_indices(num_cols))]
        return {"sums": [f"sum(d{i})" for i in range(num_cols)], "products": products}

    @classmethod
    def of(cls, cells: pa.Table, is_varying: np.ndarray) -> _CrossProductSums:
        n = cells["n"].to_numpy()[:, None]
        num_cols = is_varying.shape[1]
        upper = np.triu_indices(is_varying.shape[1])
        gram = np.zeros((len(n), num_cols, num_cols))
        mean = _to_matrix(cells["sums"], num_cols) / n
        gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = _to_matrix(
            cells["products"], len(upper[0])
        )
        scale = np.sqrt(gram.diagonal(axis1=1, axis2=2))
        with np.errstate(all="ignore"):
            scatter = (
                (gram - n[:, None] * mean[:, :, None] * mean[:, None, :])
                / scale[:, :, None]
                / scale[:, None, :]
            )
        is_valid = (
            np.isfinite(scatter) & is_varying[:, :, None] & is_varying[:, None, :]
        )
        eigenvalues, eigenvectors = np.linalg.eigh(np.where(is_valid, scatter, 0))
        scale = np.where(np.isfinite(scale) & (scale > 0), scale, 1)
        return cls(
            mean,
            scale,
            eigenvalues[:, ::-1].clip(0),
            eigenvectors[:, :, ::-1].swapaxes(1, 2),
        )

    def root(self, eigenvalues: np.ndarray) -> np.ndarray:
        return np.sqrt(eigenvalues)[:, :, None] * self.axes * self.size[:, None, :]


def _aggregate(
    rows: DataFrame, by: Sequence[str], aggregates: Mapping[str, Sequence[str]]
) -> DataFrame:
    array_exprs = (
        F.expr(f"array({', '.join(sql)}) AS {name}") for name, sql in aggregates.items()
    )
    return rows.groupBy(*by).agg(F.expr("count(*) AS n"), *array_exprs)


def _compute_transformed_sums(
    df: DataFrame, keys: pa.Table, origins: np.ndarray, transforms: np.ndarray
) -> _CrossProductSums:
    """Aggregate ``transform @ (x - origin)`` for each cell in ``keys``, using its own origin and transform."""
    num_cells, num_cols = origins.shape
    cell_params = pa.table(
        {
            "cell": np.arange(num_cells),
            **dict(zip(keys.column_names, keys.columns)),
            "origin": origins.tolist(),
            "weights": transforms.reshape(num_cells, -1).tolist(),
        }
    )
    # Safe to broadcast: the table has at most CELL_LIMIT rows.
    joined_df = df.join(
        F.broadcast(df.sparkSession.createDataFrame(cell_params)), keys.column_names
    )
    centred_df = joined_df.withColumns(
        {f"x{i}": F.expr(f"x{i} - origin[{i}]") for i in range(num_cols)}
    )
    projections = (
        " + ".join(f"weights[{i * num_cols + j}] * x{j}" for j in range(num_cols))
        for i in range(num_cols)
    )
    projected_df = centred_df.selectExpr(
        "cell", *(f"{sql} AS d{i}" for i, sql in enumerate(projections))
    )
    cells = (
        _aggregate(projected_df, ["cell"], _CrossProductSums.aggregates(num_cols))
        .toArrow()
        .sort_by("cell")
    )
    return _CrossProductSums.of(cells, np.ones((num_cells, num_cols), bool))


def compute_grouped_moments(
    rows: DataFrame, columns: Sequence[str], keys: Mapping[str, str]
) -> GroupedMoments:
    """Compute moments of the numeric ``columns`` grouped by ``keys``, a mapping of name to SQL expression.

    Rows with a null key or a null or non-finite value are skipped. ``rows`` may be scanned more than once.
    """
    num_cols = len(columns)
    origin = np.array([TYPICAL_VALUES.get(name, 0.0) for name in columns])
    key_names = [*(f"key_{i}" for i in range(len(keys))), "complete"]
    # Group by completeness instead of filtering on it, which would evaluate derived columns twice.
    values_df = rows.selectExpr(
        *(f"{sql} AS {name}" for name, sql in zip(key_names, keys.values())),
        f"({finite_sql(*columns)}) IS TRUE AS complete",
        *(f"double({quoted(name)}) AS x{i}" for i, name in enumerate(columns)),
    )
    shifted_df = values_df.selectExpr(
        "*", *(f"x{i} - {literal(offset)} AS d{i}" for i, offset in enumerate(origin))
    )
    extrema = {
        name: [f"{func}(x{i})" for i in range(num_cols)]
        for name, func in (("low", "min"), ("high", "max"))
    }
    all_cells = (
        _aggregate(
            shifted_df, key_names, _CrossProductSums.aggregates(num_cols) | extrema
        )
        .limit(CELL_LIMIT + 1)
        .toArrow()
    )
    if all_cells.num_rows > CELL_LIMIT:
        raise ValueError(
            f"the keys {list(keys)} have more than {CELL_LIMIT} combinations"
        )
    # Sort so that pooling sums the cells in a deterministic order.
    all_cells = all_cells.drop_null().sort_by(
        [(name, "ascending") for name in key_names]
    )
    cells = all_cells.filter(all_cells["complete"])

    n = cells["n"].to_numpy()
    low = _to_matrix(cells["low"], num_cols)
    high = _to_matrix(cells["high"], num_cols)
    is_varying = low < high
    first_pass = _CrossProductSums.of(cells, is_varying)
    # Rank is at most min(n - 1, number of non-constant columns); the remaining eigenvalues are exactly zero.
    within_rank = (
        np.arange(num_cols) < np.minimum(n - 1, is_varying.sum(axis=1))[:, None]
    )
    mean = (origin + first_pass.mean).clip(low, high)
    root = first_pass.root(first_pass.shares * within_rank)
    ill_conditioned = np.flatnonzero(
        (within_rank & (first_pass.shares < _SAFE_VARIANCE_RATIO)).any(axis=1)
    )
    if len(ill_conditioned):
        # A column whose squares overflowed is scaled by its range, which requires an extra pass.
        scale = np.maximum(first_pass.size, high / 2 - low / 2)
        sums = _CrossProductSums(
            *(array[ill_conditioned] for array in first_pass._replace(size=scale))
        )
        whitening = unwhitening = np.eye(num_cols)
        for _ in range(
            2 if (scale[ill_conditioned] > _MAX_SQUARABLE_VALUE).any() else 1
        ):
            eigenvalues = sums.shares.clip(_NOISE_VARIANCE_RATIO)
            whitening = (
                sums.axes
                / np.sqrt(eigenvalues)[:, :, None]
                / sums.size[:, None, :]
                @ whitening
            )
            unwhitening = sums.root(eigenvalues) @ unwhitening
            sums = _compute_transformed_sums(
                values_df,
                cells.select(key_names).take(ill_conditioned),
                mean[ill_conditioned],
                whitening,
            )
            mean[ill_conditioned] += (sums.mean[:, None, :] @ unwhitening)[:, 0]
        root[ill_conditioned] = sums.root(sums.shares) @ unwhitening
    return GroupedMoments(
        names=tuple(columns),
        keys={
            key: np.array(cells[name].to_pylist()) for key, name in zip(keys, key_names)
        },
        levels={
            key: sorted(all_cells[name].unique().to_pylist())
            for key, name in zip(keys, key_names)
        },
        n=n,
        mean=mean.clip(low, high),
        root=root * is_varying[:, None, :],
        low=low,
        high=high,
    )


def _to_matrix(list_column: pa.ChunkedArray, num_cols: int) -> np.ndarray:
    return (
        list_column.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, num_cols)
    )
