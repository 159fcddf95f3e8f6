"""Test cleaning rules at boundary values and the reproducibility of train/holdout splits."""

import pytest

from tests.support.assertions import assert_rows, collect_rows
from tests.support.datasets import to_contest_trip, bucket_of, meter_trip
from tests.support.settings import query_settings
from tests.support.tables import column, input_table
from tripclock.operators import cleaning, splitting

# Overrides for a valid trip, and whether the located, uncapped, clean and labeled outputs should include it.
BOUNDARY_CASES = [
    ({"pickup_longitude": 0.0}, (False, False, False, True)),
    ({"dropoff_latitude": None}, (False, False, False, True)),
    ({"seconds": 0}, (True, False, False, True)),
    ({"seconds": -120}, (True, True, True, True)),
    ({"seconds": 3599}, (True, True, True, True)),
    ({"seconds": 3600}, (True, True, False, False)),
    ({"tpep_dropoff_datetime": None}, (True, False, False, False)),
    ({"passenger_count": 0}, (True, True, True, True)),
]


def test_cleaning_filters_handle_boundary_cases(spark):
    trips = [
        meter_trip(trip_id, **overrides)
        for trip_id, (overrides, _) in enumerate(BOUNDARY_CASES)
    ]
    meter_df = input_table(spark, "meter_trips", trips)
    contest_df = input_table(
        spark,
        "contest_train",
        [to_contest_trip(trip, trip["trip_id"]) for trip in trips],
    )
    output_dfs = [
        cleaning.prepare_located_trips(meter_df),
        cleaning.prepare_uncapped_trips(meter_df),
        cleaning.clean_trips(meter_df),
        cleaning.prepare_labeled_trips(contest_df),
    ]
    retained_ids = [{row.trip_id for row in df.collect()} for df in output_dfs]
    for trip_id, (overrides, expected) in enumerate(BOUNDARY_CASES):
        assert tuple(trip_id in ids for ids in retained_ids) == expected, overrides


@pytest.mark.parametrize(("day_of_year", "day"), [(False, 15), (True, 106)])
def test_calendar_features(spark, day_of_year, day):
    trips_df = cleaning.prepare_located_trips(
        input_table(spark, "meter_trips", [meter_trip(1)]), day_of_year
    )
    assert trips_df.first()[-6:] == (4, day, 8, 7, "Fri", 600)


def test_buckets_match_md5_reference(spark):
    ids = [0, 1, -5, 2**63 - 1, -(2**63), 1_000_003_200_000]
    assert_rows(
        column(spark, "trip_id bigint", ids).select("trip_id", splitting.bucket()),
        zip(ids, map(bucket_of, ids)),
    )


def test_split_by_key_is_independent_of_partitioning_and_preserves_all_rows(spark):
    trips_df = spark.range(5000).toDF("trip_id")
    for num_partitions in (1, 7):
        train_df, holdout_df = splitting.get_train_and_holdout(
            splitting.split_by_key(trips_df.repartition(num_partitions), share=0.2)
        )
        assert_rows(
            holdout_df,
            [(trip_id,) for trip_id in range(5000) if bucket_of(trip_id) < 2000],
        )
        assert_rows(train_df.union(holdout_df), collect_rows(trips_df))


def test_split_by_position_separates_equal_values_and_is_independent_of_file_split_size(
    spark, tmp_path
):
    input_dir = str(tmp_path / "rows")
    df = spark.range(0, 20_000, numPartitions=2).selectExpr("id", "1 AS same")
    df.write.option("parquet.block.size", 8192).parquet(input_dir)

    def collect_holdout(seed, split_size):
        with query_settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
            _, holdout_df = splitting.get_train_and_holdout(
                splitting.split_by_position(spark.read.parquet(input_dir), 0.1, seed)
            )
            return set(collect_rows(holdout_df))

    holdout_rows = collect_holdout(1, "128m")
    assert abs(len(holdout_rows) - 2000) < 220
    assert collect_holdout(1, "10k") == holdout_rows
    assert len(collect_holdout(2, "128m") & holdout_rows) < 400


def test_random_split_after_shuffle_is_stable_across_actions(spark):
    train_df, holdout_df = splitting.get_train_and_holdout(
        splitting.split_at_random(spark.range(10_000).repartition(5), 0.1)
    )
    assert abs(holdout_df.count() - 1000) < 150
    assert_rows(holdout_df, collect_rows(holdout_df))
    assert_rows(train_df.union(holdout_df), [(row_id,) for row_id in range(10_000)])


@pytest.mark.parametrize(
    ("share", "buckets"), [(0.00025, 3), (0.00001, 1), (0.0051, 51), (0.07, 700)]
)
def test_holdout_includes_all_buckets_below_share_threshold(spark, share, buckets):
    _, holdout_df = splitting.get_train_and_holdout(
        splitting.split_by_key(spark.range(150_000).toDF("trip_id"), share)
    )
    assert (
        holdout_df.selectExpr(f"max({splitting.bucket_sql()}) + 1").first()[0]
        == buckets
    )
