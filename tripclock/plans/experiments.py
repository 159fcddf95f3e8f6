"""Experiments on the duration model's data source, duration cap, features, training size and penalty.

Regardless of how many models a job compares, it scans its trips once to fit and at most once to score.
"""

from __future__ import annotations

import math
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.operators import cleaning, splitting
from tripclock.operators.encoding import Indicators
from tripclock.operators.metrics import compare_models, error_metrics
from tripclock.operators.ridge import (
    fit_from_moments,
    fit_duration_model,
    compute_training_moments,
)
from tripclock.operators.tables import create_local_table, union_labeled
from tripclock.plans import prepared
from tripclock.plans.training import fit_models_by_source
from tripclock.sources.layouts import DURATION, METER_PICKUP
from tripclock.sources.scratch import scoped

CAPS = (3600, 7200)
TRAIN_PERCENTS = (1, 5, 20, 80)
PENALTIES = (0.03, 0.3, 3.0, 30.0, 300.0)
FOLDS = 5

# One-hot encode Monday to Saturday (baseline: Sunday) and 1 to 6 passengers (baseline: any other count).
WEEKDAY_INDICATORS = Indicators("weekday", "dow_number", (2, 3, 4, 5, 6, 7))
PASSENGER_INDICATORS = Indicators("passengers", "passenger_count", (1, 2, 3, 4, 5, 6))
VARIANTS = {
    "base": (),
    "weekday": (WEEKDAY_INDICATORS,),
    "passengers": (PASSENGER_INDICATORS,),
    "both": (WEEKDAY_INDICATORS, PASSENGER_INDICATORS),
}

_ERROR_METRICS = ("n", "rmse", "mae")


def _tier_sql(column: str, thresholds: list[int]) -> str:
    """Return SQL that counts how many of the ascending ``thresholds`` the column meets or exceeds."""
    return " + ".join(f"int({column} >= {threshold})" for threshold in thresholds)


@scoped
def cross_source_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each source's model on every source's full dataset to measure how well it generalizes."""
    sources = {
        "meter": prepared.load_clean_trips(spark, data_dir),
        "contest": prepared.contest_training(spark, data_dir),
    }
    models = fit_models_by_source(spark, sources)
    metrics_by_source = {
        name: compare_models(trips, models, [*_ERROR_METRICS, "r2"])
        for name, trips in sources.items()
    }
    return union_labeled(metrics_by_source, "scored_on").selectExpr(
        "model AS trained_on", "scored_on", *_ERROR_METRICS, "r2"
    )


@scoped
def errors_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the meter model's errors by weekday and hour to show the effect of omitting the weekday feature."""
    trips = prepared.load_clean_trips(spark, data_dir)
    metrics = ["n", "mean_duration", "mean_prediction", "rmse", "mae"]
    return error_metrics(
        fit_duration_model(trips).score(trips), ["pickup_dow", "pickup_hour"], metrics
    ).where("n > 0")


@scoped
def duration_cap_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with a one-hour cap, a two-hour cap and no cap, and evaluate on trips under an hour."""
    trips = prepared.load_uncapped_trips(spark, data_dir)
    moments = compute_training_moments(trips, {"tier": _tier_sql(DURATION, list(CAPS))})
    cap_names = [*map(str, CAPS), "none"]
    models = {
        name: fit_from_moments(moments.where(moments.keys["tier"] <= tier))
        for tier, name in enumerate(cap_names)
    }
    return compare_models(
        cleaning.filter_by_duration_cap(trips), models, _ERROR_METRICS
    ).withColumnRenamed("model", "cap")


@scoped
def extra_indicator_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether indicators for the weekday or the passenger count would improve the model."""
    trips = prepared.load_clean_trips(spark, data_dir).withColumn(
        WEEKDAY_INDICATORS.column, F.dayofweek(METER_PICKUP)
    )
    train_df, test_df = splitting.get_train_and_holdout(
        splitting.split_by_key(trips, splitting.TEST_FRACTION)
    )
    moments = compute_training_moments(train_df, extras=VARIANTS["both"])
    models = {
        name: fit_from_moments(moments, extras=extras)
        for name, extras in VARIANTS.items()
    }
    return compare_models(test_df, models, _ERROR_METRICS).selectExpr(
        "model AS variant", *_ERROR_METRICS
    )


@scoped
def training_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a learning curve by fitting on nested samples of 1% to 80% of the trips and scoring a fixed test set."""
    trips = prepared.load_clean_trips(spark, data_dir).withColumn(
        "bucket", splitting.bucket()
    )
    test_buckets = round(splitting.TEST_FRACTION * splitting.BUCKETS)
    sample_bounds = [
        test_buckets + percent * splitting.BUCKETS // 100 for percent in TRAIN_PERCENTS
    ]
    # Tier 0 is the test set. Training samples are cumulative: sample k contains tiers 1 through k.
    moments = compute_training_moments(
        trips, {"tier": _tier_sql("bucket", [test_buckets, *sample_bounds])}
    )
    tiers = moments.keys["tier"]
    models = {
        str(percent): fit_from_moments(moments.where((tiers >= 1) & (tiers <= tier)))
        for tier, percent in enumerate(TRAIN_PERCENTS, start=1)
    }
    metrics_df = compare_models(
        trips.where(f"bucket < {test_buckets}"), models, _ERROR_METRICS
    )
    return metrics_df.selectExpr(
        "int(model) AS train_percent", "training_trips", *_ERROR_METRICS
    )


@scoped
def tune_ridge_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridge penalties using five-fold cross-validation and flag the best one.

    A fold's squared error can be derived from its moments, so all fits and errors need only one pass.
    """
    moments = compute_training_moments(
        prepared.load_clean_trips(spark, data_dir),
        {"fold": f"{splitting.bucket_sql()} % {FOLDS}"},
    )
    validation_masks = (moments.keys["fold"] == fold for fold in range(FOLDS))
    folds = [(moments.where(~mask), moments.where(mask)) for mask in validation_masks]

    mean_rmse = {}
    for penalty in PENALTIES:
        fold_mses = (
            fit_from_moments(training, penalty).mean_squared_error(validation)
            for training, validation in folds
        )
        fold_rmses = [math.sqrt(mse) for mse in fold_mses if mse is not None]
        if fold_rmses:
            mean_rmse[penalty] = fmean(fold_rmses)
    best_penalty = min(
        mean_rmse, key=lambda penalty: (mean_rmse[penalty], penalty), default=None
    )
    rows = [
        (penalty, mean_rmse.get(penalty), penalty == best_penalty)
        for penalty in PENALTIES
    ]
    return create_local_table(
        spark, rows, "penalty double, mean_rmse double, best boolean"
    )
