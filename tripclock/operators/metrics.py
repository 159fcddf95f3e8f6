"""Regression metrics, computed over rows with a finite label and prediction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.functions.numbers import finite_sql
from tripclock.functions.sqltext import quoted
from tripclock.operators.ridge import DurationModel
from tripclock.operators.tables import aggregate_by_column
from tripclock.sources.layouts import DURATION, PREDICTION

METRICS = ("n", "mse", "rmse", "r2", "mae", "explained_variance")


def _metrics_sql(label: str, prediction: str, metrics: Sequence[str]) -> dict[str, str]:
    """Return the SQL aggregate expression for each of the requested ``metrics``."""
    # Mask invalid rows with nulls. A filter would make Spark compute each prediction twice.
    y, p = (
        f"if({finite_sql(label, prediction)}, double({quoted(name)}), NULL)"
        for name in (label, prediction)
    )
    mse = f"avg(({y} - {p}) * ({y} - {p}))"
    metric_exprs = {
        "n": f"count({y})",
        "mse": mse,
        "rmse": f"sqrt({mse})",
        "r2": f"if(min({y}) < max({y}), 1 - try_divide({mse}, var_pop({y})), NULL)",
        "mae": f"avg(abs({y} - {p}))",
        "explained_variance": f"var_pop({p}) + pow(avg({p}) - avg({y}), 2)",
        "mean_duration": f"avg({y})",
        "mean_prediction": f"avg({p})",
    }
    return {name: metric_exprs[name] for name in metrics}


def error_metrics(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    metrics: Sequence[str] = METRICS,
    *,
    label: str = DURATION,
    prediction: str = PREDICTION,
) -> DataFrame:
    """Compute ``metrics`` per group on a batch or streaming DataFrame. They are null where ``n`` is 0.

    Supports ``mean_duration`` and ``mean_prediction`` in addition to ``METRICS``. ``r2`` is null if
    the labels are all equal. ``explained_variance`` is the mean squared deviation of the predictions
    from the mean label, in squared units. These two are not symmetric in ``label`` and
    ``prediction``, so both arguments are keyword-only.
    """
    metric_exprs = _metrics_sql(label, prediction, metrics)
    return scored_df.groupBy(*by).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in metric_exprs.items())
    )


def compare_models(
    trips: DataFrame,
    models: Mapping[str, DurationModel],
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Evaluate all ``models`` on prepared trips in a single pass.

    Returns one row per ``model`` with its ``training_trips`` and its ``metrics`` on the trips it can score.
    """
    prediction_cols = {name: f"prediction_{index}" for index, name in enumerate(models)}
    scored_df = trips.withColumns(
        {column: models[name].prediction() for name, column in prediction_cols.items()}
    )
    metric_exprs = {
        name: {
            "training_trips": f"{models[name].training_trips}L",
            **_metrics_sql(DURATION, column, metrics),
        }
        for name, column in prediction_cols.items()
    }
    return aggregate_by_column(scored_df, metric_exprs).withColumnRenamed(
        "column_name", "model"
    )
