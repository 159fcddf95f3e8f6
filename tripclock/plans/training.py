"""Jobs that train a duration model on each source, save it and score trips with it.

Both models score the same meter holdout, so the contest model is evaluated across sources.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.functions.sqltext import literal, quoted
from tripclock.operators import cleaning, forest, mllib, splitting
from tripclock.operators.encoding import FeatureEncoding, filter_complete_trips
from tripclock.operators.metrics import compare_models, error_metrics
from tripclock.operators.pairing import count_duplicates
from tripclock.operators.ridge import (
    DurationModel,
    TrainingTrips,
    fit_duration_model,
    model_name,
    weights_table,
)
from tripclock.operators.saved_models import Model, load_model, model_format
from tripclock.operators.tables import (
    fill_missing_groups,
    create_local_table,
    create_names_table,
    union_labeled,
)
from tripclock.plans import prepared
from tripclock.plans.options import StudyOptions
from tripclock.plans.steps import run_together
from tripclock.sources import exports, inputs
from tripclock.sources.layouts import (
    CONTEST_PICKUP,
    DURATION,
    METER_PICKUP,
    PREDICTION,
    TRIP_ID,
)
from tripclock.sources.scratch import materialize, scoped
from tripclock.sources.store import Store

FOREST_PREDICTIONS = "forest_predictions"
FOREST_ERRORS = "forest_errors"
FOREST_IMPORTANCES = "forest_importances"

_HAS_LEAKED = "(meter_copies + contest_copies > 0)"


def train_and_save(
    store: Store,
    source: str,
    trips: TrainingTrips,
    label: str | None = None,
    options: StudyOptions = StudyOptions(),
) -> DurationModel:
    """Fit a model on prepared trips, replace the source's saved model and return the reloaded model."""
    fit_duration_model(trips, options.penalty).save(
        store, model_name(source), label, asdict(options)
    )
    return DurationModel.load(store, model_name(source))


def fit_models_by_source(
    spark: SparkSession, training: Mapping[str, DataFrame]
) -> dict[str, DurationModel]:
    """Fit a model on each source's prepared trips."""
    return run_together(
        spark,
        {
            source: partial(fit_duration_model, trips)
            for source, trips in training.items()
        },
    )


def _load_training_and_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[Mapping[str, DataFrame], DataFrame]:
    """Return each source's training trips and the meter holdout."""
    clean_trips = prepared.load_clean_trips(spark, data_dir)
    training, holdout = splitting.get_train_and_holdout(
        splitting.split_by_key(clean_trips)
    )
    return {
        "meter": training,
        "contest": prepared.contest_training(spark, data_dir),
    }, holdout


@scoped
def train_duration_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save ``meter_model`` and ``contest_model``, and return the saved weights."""
    store = Store(spark, output_dir)
    training, _ = _load_training_and_holdout(spark, data_dir)
    training_steps = {
        source: partial(train_and_save, store, source, trips)
        for source, trips in training.items()
    }
    return weights_table(spark, run_together(spark, training_steps))


@scoped
def train_mllib_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the contest model as a standard MLlib pipeline, save it and return the saved weights.

    Replaces ``contest_model``. If there are no training trips, nothing is saved and the result is empty.
    """
    trips = prepared.contest_training(spark, data_dir)
    store = Store(spark, output_dir)
    name = model_name("contest")
    weights = {}
    if trip_count := filter_complete_trips(trips).count():
        mllib.save_pipeline(mllib.fit_pipeline(trips), store, name, trip_count)
        weights = mllib.pipeline_weights(mllib.load_pipeline(store, name))
    return create_local_table(spark, weights.items(), "term string, weight double")


def _add_model_predictions(trips: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add a ``<name>_prediction`` column for each model, so all models score in a single scan."""
    for name, model in models.items():
        trips = model.score(trips).withColumnRenamed(PREDICTION, f"{name}_{PREDICTION}")
    return trips


def _compute_metrics_by_model(scored: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute error metrics per ``model`` from the output of :func:`_add_model_predictions`."""
    stack_args = ", ".join(
        f"{literal(name)}, {quoted(f'{name}_{PREDICTION}')}" for name in names
    )
    unpivoted = scored.selectExpr(
        DURATION, f"stack({len(names)}, {stack_args}) AS (model, {PREDICTION})"
    )
    return fill_missing_groups(
        error_metrics(unpivoted, ["model"]),
        create_names_table(scored.sparkSession, "model", names),
    )


@scoped
def train_duration_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "forest",
    trees: int = forest.TREES,
    depth: int = forest.DEPTH,
) -> DataFrame:
    """Fit and save a random forest on 80% of the clean trips, and score the rest with it.

    Replaces the saved model ``name``. Also writes its predictions to ``forest_predictions`` and five error
    metrics to ``forest_errors``, alongside those of a ridge baseline trained on the same trips.
    Feature importances are written to ``forest_importances``.
    """
    store = Store(spark, output_dir)
    training, test = splitting.get_train_and_holdout(
        splitting.split_by_key(
            prepared.load_clean_trips(spark, data_dir), splitting.TEST_FRACTION
        )
    )

    def train_forest() -> Model:
        options = {"trees": trees, "depth": depth}
        forest.fit_forest(training, **options).save(
            store, model_name(name), options=options
        )
        return load_model(store, name)

    models = run_together(
        spark, {"forest": train_forest, "ridge": partial(fit_duration_model, training)}
    )
    columns = (
        TRIP_ID,
        DURATION,
        *(f"{model_type}_{PREDICTION}" for model_type in models),
    )
    store.save_table(
        FOREST_PREDICTIONS,
        _add_model_predictions(filter_complete_trips(test), models).select(*columns),
    )
    scored = store.table(FOREST_PREDICTIONS)
    store.save_table(FOREST_ERRORS, _compute_metrics_by_model(scored, list(models)))
    importances = models["forest"].importances().items()
    store.save_table(
        FOREST_IMPORTANCES,
        create_local_table(spark, importances, "feature string, importance double"),
    )
    return scored.selectExpr(TRIP_ID, DURATION, f"forest_{PREDICTION} AS {PREDICTION}")


@scoped
def score_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save both models, and export each model's holdout predictions as a CSV file.

    The exports are ``meter_predictions`` and ``contest_predictions``. If either exists, the job
    fails before changing anything. Returns the union of both exports, read back from storage.
    """
    store = Store(spark, output_dir)
    export_dirs = {
        source: store.path(exports.get_predictions_name(source))
        for source in inputs.SOURCES
    }
    for export_dir in export_dirs.values():
        if store.files.exists(export_dir):
            raise FileExistsError(f"the export {export_dir} exists already")

    training, holdout = _load_training_and_holdout(spark, data_dir)
    # Computing the holdout scans all trips, so materialize it rather than recompute it for each model.
    holdout = materialize(holdout)

    def train_and_export(source: str) -> None:
        exports.write_predictions(
            train_and_save(store, source, training[source]).score(holdout),
            export_dirs[source],
        )

    run_together(
        spark, {source: partial(train_and_export, source) for source in training}
    )
    exported = {
        source: exports.read_predictions(spark, export_dir)
        for source, export_dir in export_dirs.items()
    }
    return union_labeled(exported, "model")


@scoped
def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two sources' models on the meter holdout using five error metrics."""
    training, holdout = _load_training_and_holdout(spark, data_dir)
    return compare_models(holdout, fit_models_by_source(spark, training)).drop(
        "training_trips"
    )


@scoped
def score_contest_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the contest model, and export its prediction for each unlabeled contest trip.

    The export is ``contest_test_predictions``. Trips that can't be encoded get a null prediction.
    """
    store = Store(spark, output_dir)
    model = train_and_save(store, "contest", prepared.contest_training(spark, data_dir))
    scored = model.score(
        cleaning.prepare_unlabeled_trips(inputs.contest_test(spark, data_dir))
    ).selectExpr(TRIP_ID, PREDICTION)
    export_dir = store.path("contest_test_predictions")
    exports.write_export(scored, export_dir, single_file=False)
    return exports.read_export(spark, export_dir, scored.schema)


@scoped
def unscorable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clean meter trips that the contest model can't encode, with the reason."""
    encoding = FeatureEncoding.fit(
        filter_complete_trips(prepared.contest_training(spark, data_dir))
    )
    return (
        prepared.load_clean_trips(spark, data_dir)
        .selectExpr(
            TRIP_ID,
            "pickup_month",
            "pickup_hour",
            f"{encoding.obstacle_sql()} AS reason",
        )
        .where("reason IS NOT NULL")
    )


@scoped
def score_new_files(
    spark: SparkSession,
    data_dir: str,
    models_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] = inputs.SOURCES,
) -> DataFrame:
    """Score the contest's unlabeled files with the models that an earlier job saved in ``models_dir``.

    Only the models named in ``sources`` need to exist. The latest version of each is used, regardless
    of format. Nothing is trained and no training data is read. Each model's predictions are exported to
    ``<name>_new_predictions`` as CSV with a header, with nulls for trips that it can't encode.
    """
    models = {
        source: load_model(Store(spark, models_dir), source) for source in sources
    }
    store = Store(spark, output_dir)
    trips = cleaning.prepare_unlabeled_trips(
        inputs.records(spark, data_dir, "contest_test_lines", store)
    )
    # Materialize the predictions so the input is parsed only once for all models.
    scored = materialize(
        _add_model_predictions(trips, models).drop(*set(trips.columns) - {TRIP_ID})
    )

    def export_predictions(source: str) -> DataFrame:
        name = f"{source}_new_predictions"
        predictions = scored.withColumnRenamed(
            f"{source}_{PREDICTION}", PREDICTION
        ).select(TRIP_ID, PREDICTION)
        with store.new_version(name) as version_dir:
            exports.write_export(predictions, version_dir, single_file=False)
        return exports.read_export(
            spark, store.current_folder(name), predictions.schema
        )

    return union_labeled(
        run_together(
            spark, {source: partial(export_predictions, source) for source in models}
        ),
        "model",
    )


@scoped
def evaluate_saved_models(
    spark: SparkSession,
    data_dir: str,
    models_dir: str,
    sources: Sequence[str] = inputs.SOURCES,
) -> DataFrame:
    """Evaluate the current models in ``models_dir`` on the standard meter holdout, regardless of format.

    This shows how the latest retraining affected the models used for scoring. Nothing is trained or saved.
    """
    store = Store(spark, models_dir)
    models = {name: load_model(store, name) for name in sources}
    _, holdout = splitting.get_train_and_holdout(
        splitting.split_by_key(prepared.load_clean_trips(spark, data_dir))
    )
    formats = create_local_table(
        spark,
        [(name, model_format(store, name)) for name in models],
        "model string, format string",
    )
    return fill_missing_groups(
        _compute_metrics_by_model(
            _add_model_predictions(holdout, models), list(models)
        ),
        formats,
    )


def _load_holdout_with_duplicate_counts(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the holdout trips with counts of their duplicates among the trips actually used to fit each model."""
    training, holdout = _load_training_and_holdout(spark, data_dir)
    contest_trips = cleaning.prepare_labeled_trips(
        inputs.contest_train(spark, data_dir), keep=[CONTEST_PICKUP]
    )
    trips_by_source = {
        "meter": training["meter"],
        "contest": contest_trips.withColumnRenamed(CONTEST_PICKUP, METER_PICKUP),
    }
    return count_duplicates(
        holdout,
        {
            f"{source}_copies": filter_complete_trips(trips)
            for source, trips in trips_by_source.items()
        },
    )


@scoped
def leaked_holdout_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the holdout trips that leaked into a model's training data under a different ID.

    Duplicate meter records can end up in both splits, and the contest data includes some of
    the meter trips. Both kinds of leakage make the holdout errors overly optimistic.
    """
    return (
        _load_holdout_with_duplicate_counts(spark, data_dir)
        .where(_HAS_LEAKED)
        .select(TRIP_ID, "meter_copies", "contest_copies")
    )


@scoped
def holdout_errors_without_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' holdout errors, excluding trips that leaked into either training set."""
    models = fit_models_by_source(spark, _load_training_and_holdout(spark, data_dir)[0])
    holdout = materialize(_load_holdout_with_duplicate_counts(spark, data_dir))
    scored = union_labeled(
        {source: model.score(holdout) for source, model in models.items()}, "model"
    )
    leak_counts = (
        scored.where(_HAS_LEAKED)
        .groupBy("model")
        .agg(F.count(PREDICTION).alias("leaked"))
    )
    errors = compare_models(
        holdout.where(f"NOT {_HAS_LEAKED}"), models, ["n", "rmse", "mae"]
    )
    return fill_missing_groups(leak_counts, errors, ["leaked"]).select(
        "model", "leaked", "n", "rmse", "mae"
    )
