"""Incrementally retrain the contest model as labeled trips arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripclock.operators.cleaning import prepare_labeled_trips
from tripclock.operators.moments import GroupedMoments
from tripclock.operators.ridge import (
    PENALTY,
    fit_from_moments,
    model_name,
    compute_training_moments,
)
from tripclock.sources.store import Store
from tripclock.streaming.plumbing import commit_batches

MODEL_STATE = "contest_model_state"


def refresh_contest_model(
    contest: DataFrame,
    store: Store,
    interval: str | None = None,
    penalty: float = PENALTY,
) -> StreamingQuery:
    """Refit ``contest_model`` after each batch on all labeled trips seen so far.

    Each batch merges its moments into those stored by month and hour in ``contest_model_state``.
    Earlier trips are never reread, and a later batch may introduce a new maximum month or hour.
    """

    def refit(batch_df: DataFrame, label: str) -> None:
        moments = compute_training_moments(batch_df)
        if store.has(MODEL_STATE):
            moments = GroupedMoments.from_document(
                store.document(MODEL_STATE)
            ).merged_with(moments)
        # Commit the state last. If the job stops between the two writes, the batch is refitted on restart.
        fit_from_moments(moments, penalty).save(store, model_name("contest"), label)
        store.save_document(MODEL_STATE, moments.to_document(), label)

    return commit_batches(
        prepare_labeled_trips(contest), "append", refit, store, MODEL_STATE, interval
    )
