"""Streaming jobs that process predictions from the meter and contest models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripclock.operators.metrics import error_metrics
from tripclock.operators.pairing import (
    IS_PAIRED,
    PAIR_VALUES,
    union_score_exports,
    merge_scores_by_trip,
)
from tripclock.operators.tables import union_labeled
from tripclock.sources.layouts import TRIP_ID
from tripclock.sources.store import Store
from tripclock.streaming.plumbing import (
    commit_batches,
    build_large_state_settings,
    overwrite_rows,
    with_settings,
)

RUNNING_METRICS = "running_error_metrics"
PAIRED_PREDICTIONS = "paired_predictions"


def track_error_metrics(
    meter: DataFrame, contest: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain cumulative error metrics for both models in ``running_error_metrics``."""
    metrics_df = error_metrics(
        union_labeled({"meter": meter, "contest": contest}, "model"), ["model"]
    )
    return overwrite_rows(metrics_df.where("n > 0"), store, RUNNING_METRICS, interval)


def pair_arriving_scores(
    meter: DataFrame,
    contest: DataFrame,
    store: Store,
    interval: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Append each trip to ``paired_predictions`` exactly once, as soon as both models have scored it.

    The two predictions may arrive arbitrarily far apart, so state never expires. A streaming aggregation
    keeps one state row per trip and combines duplicates before the shuffle. Deduplication followed by a
    stream-stream join would keep six rows per trip and send all of its duplicates to one task.

    The number of state ``partitions`` is fixed on the first run and defaults to the session's
    shuffle partition count. About one partition per core works best.
    """
    scores_df = union_score_exports(meter, contest)
    paired_df = (
        merge_scores_by_trip(scores_df)
        .where(IS_PAIRED)
        .selectExpr("*", "true AS is_paired")
    )
    # A duplicate of an already paired trip re-emits its row. Subtracting the current batch's counts
    # from the totals identifies the trips that were missing a prediction before this batch.
    negated_counts_df = scores_df.selectExpr(
        TRIP_ID, "-meter_rows AS meter_rows", "-contest_rows AS contest_rows"
    )
    changes_df = paired_df.unionByName(negated_counts_df, allowMissingColumns=True)
    aggregations = [
        F.expr(
            "any(is_paired) AND (sum(meter_rows) = 0 OR sum(contest_rows) = 0) AS is_new"
        ),
        *(F.expr(f"max({name}) AS {name}") for name in PAIR_VALUES),
    ]

    def append_new_pairs(batch_df: DataFrame, label: str) -> None:
        new_pairs_df = (
            batch_df.groupBy(TRIP_ID)
            .agg(*aggregations)
            .where("is_new")
            .selectExpr(TRIP_ID, *PAIR_VALUES)
        )
        store.save_table(PAIRED_PREDICTIONS, new_pairs_df, append=True, label=label)

    store.create_table(
        PAIRED_PREDICTIONS, paired_df.selectExpr(TRIP_ID, *PAIR_VALUES).schema
    )
    changes_df = with_settings(changes_df, build_large_state_settings(partitions))
    return commit_batches(
        changes_df, "update", append_new_pairs, store, PAIRED_PREDICTIONS, interval
    )
