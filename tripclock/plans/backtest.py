"""Walk-forward backtest of monthly retraining, evaluating the models on out-of-time trips."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.operators import cleaning
from tripclock.operators.metrics import error_metrics
from tripclock.operators.ridge import (
    PENALTY,
    DurationModel,
    fit_from_moments,
    model_name,
    compute_training_moments,
)
from tripclock.operators.saved_models import load_model
from tripclock.operators.tables import fill_missing_groups, create_local_table
from tripclock.plans import prepared
from tripclock.plans.steps import run_together
from tripclock.sources import inputs
from tripclock.sources.layouts import CONTEST_PICKUP, DURATION, METER_PICKUP, PREDICTION
from tripclock.sources.scratch import scoped
from tripclock.sources.store import Store

BACKTEST_ERRORS = "backtest_errors"
YEAR, FIRST_MONTH, LAST_MONTH = 2016, 2, 6


class RetrainedModel(NamedTuple):
    """A reloaded model and the calendar month of its latest training trip."""

    model: DurationModel
    latest_month: int


def _month_index_sql(year: int, pickup: str) -> str:
    """Return SQL for a pickup's month index: 1 for January of ``year``, and 0 or less for earlier months."""
    return f"12 * (year({pickup}) - {year}) + month({pickup})"


def retrain_monthly(
    store: Store,
    source: str,
    trips: DataFrame,
    pickup: str,
    year: int,
    months: range,
    penalty: float = PENALTY,
) -> dict[int, RetrainedModel]:
    """For each month in ``months``, retrain on all earlier trips and replace the source's saved model.

    The trips are scanned once to compute moments by month. Each fit combines the moments of earlier months.
    """
    period_sql = _month_index_sql(year, pickup)
    moments = compute_training_moments(
        trips.where(f"{period_sql} < {months[-1]}"), {"period": period_sql}
    )
    retrained = {}
    for month in months:
        prior_moments = moments.where(moments.keys["period"] < month)
        options = {"penalty": penalty, "trained_before": f"{year}-{month:02d}"}
        fit_from_moments(prior_moments, penalty).save(
            store, model_name(source), options["trained_before"], options
        )
        retrained[month] = RetrainedModel(
            load_model(store, source),
            int(max(prior_moments.keys["period"], default=1) - 1) % 12 + 1,
        )
    return retrained


def _score_trips(
    trips: DataFrame, retrained: Mapping[str, Mapping[int, RetrainedModel]]
) -> DataFrame:
    """Return one row per trip and ``model``, scored with the model version for the trip's ``test_month``."""

    def build_month_case(values: Mapping[int, object]) -> str:
        return f"CASE test_month {' '.join(f'WHEN {month} THEN {value}' for month, value in values.items())} END"

    for source, fits in retrained.items():
        # The test month is unseen in training, so substitute the model's latest training month.
        trips = trips.withColumn(
            "pickup_month",
            F.expr(
                build_month_case(
                    {month: fit.latest_month for month, fit in fits.items()}
                )
            ),
        )
        trips = trips.withColumn(
            source,
            F.expr(
                build_month_case(
                    {month: fit.model.prediction_sql() for month, fit in fits.items()}
                )
            ),
        )
    return trips.unpivot(["test_month", DURATION], list(retrained), "model", PREDICTION)


@scoped
def backtest_monthly_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = YEAR,
    first_month: int = FIRST_MONTH,
    last_month: int = LAST_MONTH,
    penalty: float = PENALTY,
) -> DataFrame:
    """Retrain and replace both saved models before each month, and evaluate them on that month's clean trips.

    A random holdout covers the same months as the training set, so it overestimates performance on future
    trips. The result, also saved as ``backtest_errors``, has one row per ``model`` and ``test_month``,
    with its ``training_trips`` and the ``rmse`` and ``mae`` of its ``n`` scorable trips.
    """
    if not 1 <= first_month <= last_month <= 12:
        raise ValueError(
            f"need months from 1 to 12 in rising order, got {first_month} and {last_month}"
        )
    store = Store(spark, output_dir)
    months = range(first_month, last_month + 1)
    meter_df = prepared.load_clean_trips(spark, data_dir)
    contest_df = cleaning.prepare_labeled_trips(
        inputs.contest_train(spark, data_dir), keep=[CONTEST_PICKUP]
    )
    sources = {
        "meter": (meter_df, METER_PICKUP),
        "contest": (contest_df, CONTEST_PICKUP),
    }
    steps = {
        name: partial(retrain_monthly, store, name, *args, year, months, penalty)
        for name, args in sources.items()
    }
    retrained = run_together(spark, steps)

    test_df = meter_df.withColumn(
        "test_month", F.expr(_month_index_sql(year, METER_PICKUP))
    )
    scored_df = _score_trips(
        test_df.where(f"test_month BETWEEN {first_month} AND {last_month}"), retrained
    )
    training_sizes = [
        (name, month, fit.model.training_trips)
        for name, fits in retrained.items()
        for month, fit in fits.items()
    ]
    runs_df = create_local_table(
        spark, training_sizes, "model string, test_month int, training_trips bigint"
    )
    metrics_df = error_metrics(scored_df, ["model", "test_month"], ["n", "rmse", "mae"])
    store.save_table(BACKTEST_ERRORS, fill_missing_groups(metrics_df, runs_df))
    return store.table(BACKTEST_ERRORS)
