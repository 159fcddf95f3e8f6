"""Tests for physical plan properties that determine whether a job scales to a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support.settings import query_settings
from tripclock.operators import lookups, prefilter
from tripclock.operators.prefilter import prefilter_by_keys
from tripclock.operators.ridge import fit_duration_model
from tripclock.plans import (
    comparison,
    experiments,
    ingestion,
    preparation,
    prepared,
    profiling,
    selection,
    times,
    training,
)


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df) -> str:
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
        with query_settings(spark, settings):
            df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "job",
    [
        ingestion.read_meter_csv,
        preparation.explore_trips,
        preparation.seeded_random_split,
        times.clock_change_trips,
    ],
    ids=lambda job: job.__name__,
)
def test_row_level_jobs_have_no_shuffles_or_python_udfs(spark, awkward, plan_of, job):
    plan = plan_of(job(spark, awkward.folder))
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_cleaning_uses_predicate_pushdown_and_column_pruning(spark, awkward, plan_of):
    plan = plan_of(profiling.trips_per_weekday(spark, awkward.folder))
    assert "Not(EqualTo(pickup_longitude,0.0))" in plan
    assert not re.search("trip_id|passenger_count|total_amount", plan)
    assert count_shuffles(plan) == 1 and "partial_count" in plan


def test_csv_lines_are_validated_and_split_once(spark, awkward, plan_of):
    plan = plan_of(
        ingestion.read_meter_csv(spark, awkward.folder).where(
            "passenger_count > 1 AND total_amount < 9"
        )
    )
    assert plan.count("split(") == 1
    assert plan.count("Filter ") == 2


def test_scoring_is_a_projection_without_shuffles_or_udfs(spark, awkward, plan_of):
    trips = prepared.load_clean_trips(spark, awkward.folder)
    plan = plan_of(fit_duration_model(trips).score(trips))
    assert count_shuffles(plan) == 0 and "UDF" not in plan and "*(1) Project" in plan


def test_pairing_uses_partial_aggregation_and_single_shuffle(spark, awkward, plan_of):
    plan = plan_of(comparison.pair_predictions(spark, awkward.folder))
    assert count_shuffles(plan) == 1 and "partial_max" in plan and "Join" not in plan


def test_reconciliation_shuffles_meter_records_once_and_uses_salted_join(
    spark, awkward, plan_of
):
    plan = plan_of(preparation.reconcile_contest_labels(spark, awkward.folder))
    assert count_shuffles(plan) == 3 and "partial_min_by" in plan
    assert re.search(r"SortMergeJoin \[[^\]]*salt", plan)


def test_pickup_points_are_shuffled_once(spark, awkward, plan_of):
    plan = plan_of(profiling.trips_per_pickup_point(spark, awkward.folder))
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    ("limit", "join"), [(100, "BroadcastHashJoin"), (99, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(
    spark, plan_of, monkeypatch, limit, join
):
    monkeypatch.setattr(lookups, "BROADCAST_ROW_LIMIT", limit)
    lookup = lookups.Lookup.of(
        spark.range(100).selectExpr("nullif(id, 0) AS key", "id AS figure")
    )
    joined_df = lookup.attach(
        spark.range(300).selectExpr("nullif(id % 150, 0) AS key"), ["key"]
    )
    assert join in plan_of(joined_df)
    assert joined_df.count() == 200
    assert lookup.narrowed("figure < 10", "key").is_small


def test_large_lookup_is_computed_once(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_ROW_LIMIT", 10)
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: call_count.add(1) or value, "long")
    assert (
        lookups.Lookup.of(
            spark.range(100).select(counting_udf("id").alias("key"))
        ).table.count()
        == 100
    )
    assert call_count.value == 100


def test_prefilter_keeps_all_matches_and_shuffles_only_keys(spark, plan_of):
    df = spark.range(100_000).toDF("key")
    keys_df = spark.range(0, 100_000, 100).toDF("key")
    filtered_df = prefilter_by_keys(df, keys_df, ["key"])
    assert (
        filtered_df.where("key % 100 = 0").count() == 1000
        and filtered_df.count() < 1010
    )
    assert (
        filtered_df.count()
        + prefilter_by_keys(df, keys_df, ["key"], absent=True).count()
        == 100_000
    )
    assert count_shuffles(plan_of(filtered_df)) == 1 and "BroadcastHashJoin" in plan_of(
        filtered_df
    )


def test_prefilter_has_low_false_positive_rate_with_fifty_million_keys(spark):
    key_filter = prefilter.KeyFilter.of(spark.range(50_000_000).toDF("key"), ["key"])
    filtered_df = key_filter.passed(spark.range(49_900_000, 50_200_000).toDF("key"))
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(key < 50000000)", "count_if(key >= 50000000)"
    ).first()
    assert (
        key_filter.blocks == prefilter.MAX_BLOCKS
        and true_positives == 100_000
        and false_positives < 0.02 * 200_000
    )


def test_oversized_prefilter_skips_broadcast_and_loses_no_rows(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(prefilter, "MAX_BLOCKS", 4)
    df = spark.range(3000).selectExpr("nullif(id % 1500, 0) AS key")
    key_filter = prefilter.KeyFilter.of(df.where("key IS NULL OR key < 500"), ["key"])
    assert "Broadcast" not in plan_of(key_filter.passed(df))
    assert (key_filter.passed(df).count(), key_filter.stopped(df).count()) == (
        1000,
        2000,
    )


def test_holdout_leakage_check_prefilters_large_tables_before_shuffle(
    spark, awkward, plan_of
):
    plan = plan_of(training.leaked_holdout_trips(spark, awkward.folder))
    assert plan.index("partial_count") < plan.index("_filter_bits")


@pytest.mark.parametrize(
    "job",
    [experiments.tune_ridge_penalty, selection.backward_elimination],
    ids=lambda job: job.__name__,
)
def test_multiple_fits_reuse_one_aggregation(spark, sample, job):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job.__name__)
    try:
        job(spark, sample.folder)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    # One shuffle runs as two Spark jobs: the map side and the reduce side.
    assert len(sc.statusTracker().getJobIdsForGroup(job.__name__)) == 2
