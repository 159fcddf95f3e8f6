"""The duration model as a standard MLlib pipeline, for serving with tools that load ``PipelineModel``.

It has the same features and weights as :mod:`tripclock.operators.ridge`, which is several times faster.
Scoring fails on missing inputs and on a month or hour above the maximum seen in training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tripclock.operators.encoding import (
    CALENDAR_KEYS,
    NUMERIC_FEATURES,
    FeatureEncoding,
    filter_complete_trips,
)
from tripclock.operators.least_squares import INTERCEPT
from tripclock.operators.ridge import PENALTY, DurationModel
from tripclock.sources.layouts import DURATION
from tripclock.sources.scratch import cached, scoped
from tripclock.sources.store import Store

FORMAT = "pipeline"


def build_duration_pipeline(penalty: float = PENALTY) -> Pipeline:
    """Build a ridge regression pipeline that one-hot encodes month and hour and scales features without centring."""
    calendar_cols = list(CALENDAR_KEYS.values())
    one_hot_cols = [f"{column}_dummy" for column in calendar_cols]
    return Pipeline(
        stages=[
            OneHotEncoder(inputCols=calendar_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=[*one_hot_cols, *NUMERIC_FEATURES], outputCol="features"
            ),
            StandardScaler(inputCol="features", outputCol="scaled_features"),
            LinearRegression(
                featuresCol="scaled_features",
                labelCol=DURATION,
                regParam=penalty,
                solver="normal",
            ),
        ]
    )


@scoped
def fit_pipeline(trips: DataFrame, penalty: float = PENALTY) -> PipelineModel:
    """Fit the pipeline from :func:`build_duration_pipeline` on prepared trips with complete inputs."""
    # Each stage makes a separate pass over the data, so cache the few required columns while fitting.
    train_df = cached(
        filter_complete_trips(trips).select(
            DURATION, *CALENDAR_KEYS.values(), *NUMERIC_FEATURES
        )
    )
    return build_duration_pipeline(penalty).fit(train_df)


def save_pipeline(
    model: PipelineModel, store: Store, name: str, training_trips: int = 0
) -> None:
    """Save the pipeline as ``name`` in MLlib's native format, replacing any existing model."""
    options = {"penalty": model.stages[-1].getRegParam()}
    metadata = {"format": FORMAT, "training_trips": training_trips, "options": options}
    with store.new_document(name, metadata) as model_dir:
        model.save(f"{model_dir}/pipeline")


def read_pipeline(model_dir: str) -> PipelineModel:
    """Load the pipeline from a saved model version's directory."""
    return PipelineModel.load(f"{model_dir}/pipeline")


def load_pipeline(store: Store, name: str) -> PipelineModel:
    """Load the current version of model ``name``, which must have been saved as a pipeline."""
    version = store.current_version(name)
    if store.document(name, version)["format"] != FORMAT:
        raise ValueError(
            f"the model that was saved last as {name!r} is not an MLlib pipeline"
        )
    return read_pipeline(store.written_folder(name, version))


def pipeline_weights(model: PipelineModel) -> dict[str, float]:
    """Return the intercept and each feature's weight, in seconds per unscaled unit."""
    encoder, _, scaler, regression = model.stages
    encoding = FeatureEncoding(*(size - 1 for size in encoder.categorySizes))
    weights = (
        weight / scale if scale else 0.0
        for weight, scale in zip(regression.coefficients, scaler.std)
    )
    return {
        INTERCEPT: regression.intercept,
        **dict(zip(encoding.slots, map(float, weights))),
    }


def as_duration_model(model: PipelineModel) -> DurationModel:
    """Convert to an expression-based ``DurationModel``, which predicts null where the pipeline would fail.

    A pipeline doesn't store its training row count, so ``training_trips`` is set to 0.
    """
    encoder, _, scaler, regression = model.stages
    encoding = FeatureEncoding(*(size - 1 for size in encoder.categorySizes))
    scales = dict(zip(encoding.slots, map(float, scaler.std)))
    return DurationModel(
        encoding,
        pipeline_weights(model),
        scales,
        regression.getRegParam(),
        training_trips=0,
    )
