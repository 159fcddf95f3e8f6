"""Jobs that compare two models using their stored predictions for the same holdout set."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripclock.functions.numbers import finite_sql
from tripclock.operators import summaries
from tripclock.operators.cleaning import DURATION_CAP
from tripclock.operators.histograms import grid_counts
from tripclock.operators.metrics import error_metrics
from tripclock.operators.pairing import pair_scores
from tripclock.operators.significance import paired_tests, welch_tests
from tripclock.operators.sketches import approximate_summary
from tripclock.operators.tables import (
    fill_missing_groups,
    create_names_table,
    union_labeled,
)
from tripclock.plans.steps import run_together
from tripclock.sources import inputs
from tripclock.sources.exports import get_predictions_name, read_predictions
from tripclock.sources.layouts import DURATION, PREDICTION
from tripclock.sources.scratch import materialize, scoped
from tripclock.sources.store import Store

# The scatter plot shows predictions from 0 to 2000 seconds, in 20-second bins.
SCATTER_RANGE = (0, 2000)
SCATTER_CELL = 20

CALIBRATION_BIN = 100
ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

Scores = Mapping[str, DataFrame]


def _load_all_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_labeled(inputs.read_model_scores(spark, data_dir), "model")


def _summarize_scores(scores: Scores) -> DataFrame:
    return summaries.summarize_tables(
        {name: (df, [DURATION, PREDICTION]) for name, df in scores.items()}, "model"
    )


def _compute_box_stats(scores: Scores) -> DataFrame:
    return summaries.box_stats(union_labeled(scores, "model"), PREDICTION, ["model"])


def _compute_scatter_counts(scores: Scores) -> DataFrame:
    return grid_counts(
        pair_scores(**scores),
        "prediction_meter",
        "prediction_contest",
        *SCATTER_RANGE,
        SCATTER_CELL,
    )


def _run_mean_tests(scores: Scores) -> DataFrame:
    measures = [PREDICTION, DURATION]
    scores_df = union_labeled(scores, "model")
    results_df = welch_tests(
        scores_df, measures, "model", inputs.SOURCES
    ).withColumnRenamed("column_name", "measure")
    measures_df = create_names_table(scores_df.sparkSession, "measure", measures)
    return fill_missing_groups(
        results_df, measures_df, [f"n_{name}" for name in inputs.SOURCES]
    )


def _parse_export(exports: Store, model: str) -> DataFrame:
    """Parse and materialize a model's export so that later passes do not parse it again."""
    name = get_predictions_name(model)
    export_dir = (
        exports.current_folder(name) if exports.has(name) else exports.path(name)
    )
    return materialize(read_predictions(exports.spark, export_dir))


@scoped
def compare_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize two models' CSV exports and test whether their means differ.

    Reads the scoring jobs' ``meter_predictions`` and ``contest_predictions`` from ``data_dir``.
    Writes ``export_summaries``, ``export_boxes`` and ``export_scatter`` to the output directory.
    Returns Welch's t-test results for the predictions and for the actual durations; the latter is a
    sanity check that both models scored the same trips.
    """
    exports = Store(spark, data_dir)
    store = Store(spark, output_dir)
    scores = run_together(
        spark,
        {model: partial(_parse_export, exports, model) for model in inputs.SOURCES},
    )
    write_steps = {
        "summaries": lambda: store.save_table(
            "export_summaries", _summarize_scores(scores)
        ),
        "boxes": lambda: store.save_table("export_boxes", _compute_box_stats(scores)),
        "scatter": lambda: store.save_table(
            "export_scatter", _compute_scatter_counts(scores)
        ),
    }
    run_together(spark, write_steps)
    return _run_mean_tests(scores)


@scoped
def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the actual and predicted durations for each model."""
    return _summarize_scores(inputs.read_model_scores(spark, data_dir))


@scoped
def prediction_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each model's predictions."""
    return _compute_box_stats(inputs.read_model_scores(spark, data_dir))


@scoped
def prediction_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rows whose prediction is outside the whiskers of its model's box plot."""
    return summaries.box_outliers(
        _load_all_scores(spark, data_dir), PREDICTION, ["model"]
    ).distinct()


@scoped
def pair_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two models' predictions for each trip that both scored."""
    return pair_scores(**inputs.read_model_scores(spark, data_dir))


@scoped
def prediction_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of the meter model's predictions against the contest model's."""
    return _compute_scatter_counts(inputs.read_model_scores(spark, data_dir))


@scoped
def export_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's five error metrics from its stored predictions."""
    scores = inputs.read_model_scores(spark, data_dir)
    return union_labeled(
        {model: error_metrics(df) for model, df in scores.items()}, "model"
    )


@scoped
def paired_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run paired t-tests on the two models' per-trip predictions and absolute errors.

    Pairing removes between-trip variance, so it detects differences that Welch's t-test misses.
    """
    differences_df = (
        pair_predictions(spark, data_dir)
        .where(
            f"same_label AND {finite_sql(DURATION, 'prediction_meter', 'prediction_contest')}"
        )
        .selectExpr(
            "prediction_meter - prediction_contest AS prediction",
            f"abs({DURATION} - prediction_meter) - abs({DURATION} - prediction_contest) AS absolute_error",
        )
    )
    return paired_tests(differences_df, differences_df.columns).withColumnRenamed(
        "column_name", "measure"
    )


@scoped
def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predictions with the actual durations, in 100-second prediction bins.

    Negative predictions go in the lowest bin, and those at or above the duration cap in the highest.
    """
    capped_prediction = f"least({PREDICTION}, {DURATION_CAP})"
    binned_df = _load_all_scores(spark, data_dir).selectExpr(
        "*",
        f"if({PREDICTION} < 0, -1, int(floor({capped_prediction} / {CALIBRATION_BIN}))) AS bin",
    )
    return error_metrics(
        binned_df, ["model", "bin"], ["n", "mean_prediction", "mean_duration", "mae"]
    ).where("n > 0")


@scoped
def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each model's absolute error, which mean metrics do not capture."""
    errors_df = _load_all_scores(spark, data_dir).selectExpr(
        *(
            f"if(model = '{model}', abs({DURATION} - {PREDICTION}), NULL) AS {model}"
            for model in inputs.SOURCES
        )
    )
    summary_df = approximate_summary(errors_df, inputs.SOURCES, ERROR_QUANTILES)
    return summary_df.selectExpr(
        "column_name AS model", "n", *ERROR_QUANTILES, "max_value AS max_error"
    )
