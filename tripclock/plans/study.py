"""The end-to-end study as one restartable job: read both sources, then train and evaluate two models."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripclock.operators import cleaning, splitting
from tripclock.operators.metrics import compare_models
from tripclock.operators.ridge import PENALTY, DurationModel, TrainingTrips, model_name
from tripclock.operators.tables import union_labeled
from tripclock.plans import preparation
from tripclock.plans.options import StudyOptions
from tripclock.plans.shared_passes import SharedScans
from tripclock.plans.steps import run_together
from tripclock.plans.training import train_and_save
from tripclock.sources import inputs
from tripclock.sources.catalog import Catalog
from tripclock.sources.exports import get_predictions_name, write_predictions
from tripclock.sources.files import listing_digest
from tripclock.sources.scratch import scoped
from tripclock.sources.store import Store

HOLDOUT_ERRORS = "holdout_errors"

# The standard run, one with a 100x larger holdout, and one that also changes the seed, cap and penalty.
COMPARED_RUNS = {
    "standard": StudyOptions(),
    "wide": StudyOptions(share=0.05),
    "loose": StudyOptions(seed=7, share=0.05, cap=7200, penalty=30.0),
}

_RAW_INPUTS = {"meter": "meter_lines", "contest": "contest_train_lines"}
_TYPED_INPUTS = {"meter": "meter_trips", "contest": "contest_train"}


@scoped
def run_duration_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: str = "study",
    seed: int = splitting.SEED,
    share: float = splitting.HOLDOUT_FRACTION,
    cap: int = cleaning.DURATION_CAP,
    penalty: float = PENALTY,
) -> DataFrame:
    """Prepare both sources' raw files, train a model on each and compare them on the meter holdout.

    Writes the following to the output directory:

    - ``meter_split`` and ``contest_training``, the prepared trips;
    - ``meter_model`` and ``contest_model``, each with its training options;
    - ``meter_predictions`` and ``contest_predictions``, each a single CSV file with a header;
    - ``holdout_errors``, with MSE, RMSE, R squared, MAE and explained variance per model.

    Each output is saved with a fingerprint of its input files, the options and the ``run`` name. A rerun
    skips outputs whose fingerprint is unchanged and replaces the rest.
    """
    store = Store(spark, output_dir)
    options = StudyOptions(seed, share, cap, penalty)

    def prepare_and_train(source: str) -> tuple[str, DurationModel]:
        fingerprint = _compute_fingerprint(
            spark, data_dir, _RAW_INPUTS[source], run, options
        )
        read_records = partial(
            inputs.records, spark, data_dir, _RAW_INPUTS[source], store
        )
        if source == "meter":
            if not store.has(preparation.METER_SPLIT, fingerprint):
                preparation.save_meter_split(
                    store, read_records(), fingerprint, options
                )
            return fingerprint, _model(
                store,
                source,
                preparation.open_meter_split(store)[0],
                fingerprint,
                options,
            )
        if not store.has(preparation.CONTEST_TRAINING, fingerprint):
            Catalog(store).publish(
                preparation.CONTEST_TRAINING,
                cleaning.prepare_labeled_trips(read_records(), cap),
                label=fingerprint,
            )
        return fingerprint, _model(
            store,
            source,
            Catalog(store).table(preparation.CONTEST_TRAINING),
            fingerprint,
            options,
        )

    results = run_together(
        spark, {source: partial(prepare_and_train, source) for source in inputs.SOURCES}
    )
    label = "-".join(fingerprint for fingerprint, _ in results.values())
    models = _get_models(results)
    _, holdout = preparation.open_meter_split(store)
    write_steps = {
        get_predictions_name(source): partial(
            _export_predictions,
            store,
            get_predictions_name(source),
            model.score(holdout),
            label,
        )
        for source, model in models.items()
    }
    write_steps[HOLDOUT_ERRORS] = partial(
        store.save_table, HOLDOUT_ERRORS, compare_models(holdout, models), label=label
    )
    run_together(
        spark,
        {
            name: step
            for name, step in write_steps.items()
            if not store.has(name, label)
        },
    )
    return store.table(HOLDOUT_ERRORS).selectExpr(
        "model", "training_trips", "n", "rmse", "mae"
    )


@scoped
def run_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = splitting.SEED,
    share: float = splitting.HOLDOUT_FRACTION,
    cap: int = cleaning.DURATION_CAP,
    penalty: float = PENALTY,
    *,
    passes: SharedScans | None = None,
) -> DataFrame:
    """Train and compare both models on the typed tables, with the given seed, holdout fraction, cap and penalty.

    The models are saved with those options, alongside ``holdout_errors``. They are reused only if the
    options and input files are unchanged. Runs within one job can share input scans through ``passes``.
    """
    store = Store(spark, output_dir)
    options = StudyOptions(seed, share, cap, penalty)
    records = {
        "meter": inputs.meter_trips(spark, data_dir),
        "contest": inputs.contest_train(spark, data_dir),
    }
    passes = passes or SharedScans([options])

    def load_or_train(source: str) -> tuple[str, DurationModel]:
        fingerprint = _compute_fingerprint(
            spark,
            data_dir,
            _TYPED_INPUTS[source],
            "typed",
            options,
            passes.listing_digest,
        )
        return fingerprint, _model(
            store,
            source,
            partial(passes.cells, source, records[source], options),
            fingerprint,
            options,
        )

    results = run_together(
        spark, {source: partial(load_or_train, source) for source in inputs.SOURCES}
    )
    label = "-".join(fingerprint for fingerprint, _ in results.values())
    if not store.has(HOLDOUT_ERRORS, label):
        _, holdout = splitting.get_train_and_holdout(
            options.split(passes.holdout_candidates(records["meter"]))
        )
        store.save_table(
            HOLDOUT_ERRORS, compare_models(holdout, _get_models(results)), label=label
        )
    return store.table(HOLDOUT_ERRORS)


@scoped
def run_study_with_options(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the study with three configurations, each in a subdirectory named after it, and compare their errors."""
    store = Store(spark, output_dir)
    shared_scans = SharedScans(COMPARED_RUNS.values())
    runs = {
        name: partial(
            run_study,
            spark,
            data_dir,
            store.path(name),
            **asdict(options),
            passes=shared_scans,
        )
        for name, options in COMPARED_RUNS.items()
    }
    return union_labeled(run_together(spark, runs), "run").select(
        "run", "model", "training_trips", "n", "rmse"
    )


def _compute_fingerprint(
    spark: SparkSession,
    data_dir: str,
    name: str,
    run: str,
    options: StudyOptions,
    digest: Callable[[SparkSession, str], str] = listing_digest,
) -> str:
    """Hash everything that affects outputs derived from input ``name``: files, quoting, run name and options."""
    files_digest = digest(spark, inputs.resolve_source_path(spark, data_dir, name))
    quoting = spark.conf.get(inputs.QUOTING_SETTING, "false")
    return hashlib.sha256(
        repr((files_digest, quoting, run, options)).encode()
    ).hexdigest()[:16]


def _model(
    store: Store, source: str, trips: TrainingTrips, label: str, options: StudyOptions
) -> DurationModel:
    if store.has(model_name(source), label):
        return DurationModel.load(store, model_name(source))
    return train_and_save(store, source, trips, label, options)


def _get_models(
    results: Mapping[str, tuple[str, DurationModel]],
) -> dict[str, DurationModel]:
    return {source: model for source, (_, model) in results.items()}


def _export_predictions(store: Store, name: str, scored: DataFrame, label: str) -> None:
    with store.new_version(name, label) as version_dir:
        write_predictions(scored, version_dir)
