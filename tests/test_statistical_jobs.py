"""Tests comparing the hypothesis testing, estimation and sampling jobs with exact results on the full dataset."""

import math
from datetime import timezone
from zoneinfo import ZoneInfo

import numpy as np

from tests.support import brute_force
from tests.support.assertions import assert_rows, assert_table, collect_rows
from tests.support.brute_force import NUMERIC_COLUMNS, finite_values, welch_t_test
from tripclock.plans import common_sql as sql
from tripclock.plans import comparison, comparison_sql, preparation, profiling, times
from tripclock.sources import exports, inputs
from tripclock.sources.layouts import METER

TOLERANCE = 1e-6


def assert_near_quantile(
    estimate: float, values: np.ndarray, probability: float
) -> None:
    """Assert that the estimate's rank error is at most 0.1% of the row count."""
    sorted_values, n = np.sort(values), len(values)
    min_rank, max_rank = np.clip(
        [
            math.floor((probability - 0.001) * n),
            math.ceil((probability + 0.001) * n) + 1,
        ],
        1,
        n,
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_source_duration_tests(spark, data):
    meter = data.frame(sql.CLEAN_TRIPS)
    contest = data.frame(sql.LABELED_TRIPS).dropna(subset="pickup_hour")
    expected = [
        (
            int(hour),
            *welch_t_test(
                *(
                    trips.trip_duration[trips.pickup_hour == hour]
                    for trips in (meter, contest)
                )
            ),
        )
        for hour in {*meter.pickup_hour, *contest.pickup_hour}
    ]
    assert_rows(
        profiling.source_duration_tests(spark, data.folder), expected, TOLERANCE
    )


def test_split_balance_check(spark, data):
    holdout, train = (
        data.frame(f"{sql.CLEAN_TRIPS} WHERE {sql.BUCKET} {operator} 5")
        for operator in ("<", ">=")
    )
    expected = [
        (name, *welch_t_test(holdout[name], train[name]))
        for name in ["trip_duration", *NUMERIC_COLUMNS, "pickup_month", "pickup_hour"]
    ]
    assert_rows(profiling.split_balance_check(spark, data.folder), expected, TOLERANCE)


def test_paired_model_tests(spark, data):
    pairs = data.frame(f"({comparison_sql.PAIRED_PREDICTIONS}) WHERE same_label")
    pairs = brute_force.complete_cases(
        pairs, ["trip_duration", "prediction_meter", "prediction_contest"]
    )
    meter_error, contest_error = (
        abs(pairs.trip_duration - pairs[f"prediction_{name}"])
        for name in ("meter", "contest")
    )
    expected = [
        (
            "prediction",
            *brute_force.paired_t_test(
                pairs.prediction_meter - pairs.prediction_contest
            ),
        ),
        ("absolute_error", *brute_force.paired_t_test(meter_error - contest_error)),
    ]
    assert_rows(comparison.paired_model_tests(spark, data.folder), expected, TOLERANCE)


def test_compare_exports(spark, data, store):
    for name, scores in inputs.read_model_scores(spark, data.folder).items():
        exports.write_predictions(scores, store.path(f"{name}_predictions"))
    actual = comparison.compare_exports(spark, store.root, store.root)

    meter = data.frame("meter_model_scores")
    contest = data.frame("contest_model_scores")
    assert_rows(
        actual,
        [
            (name, *welch_t_test(meter[name], contest[name]))
            for name in ("prediction", "trip_duration")
        ],
        TOLERANCE,
    )
    assert_table(
        store.table("export_summaries"), data.query(comparison_sql.SCORE_SUMMARIES)
    )
    assert_table(
        store.table("export_boxes"), data.query(comparison_sql.PREDICTION_BOX_PLOTS)
    )
    assert_table(
        store.table("export_scatter"), data.query(comparison_sql.SCATTER_CELLS)
    )


def test_approx_trip_summary(spark, data):
    meter = data.frame(
        f"(SELECT *, {sql.DURATION_SECONDS} AS trip_duration FROM meter_trips)"
    )
    actual = profiling.approx_trip_summary(spark, data.folder).collect()
    assert sorted(row.column_name for row in actual) == sorted(
        [*NUMERIC_COLUMNS, "trip_duration"]
    )
    for row in actual:
        values = finite_values(meter[row.column_name])
        assert (row.n, row.missing) == (len(values), len(meter) - len(values))
        if row.n == 0:
            assert set(row[3:]) == {None}
            continue
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        assert math.isclose(row.mean, values.mean())
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert_near_quantile(estimate, values, probability)


def test_approx_error_quantiles(spark, data):
    scores = data.frame(sql.USABLE_SCORES)
    actual = comparison.approx_error_quantiles(spark, data.folder).collect()
    assert sorted(row.model for row in actual) == ["contest", "meter"]
    for row in actual:
        errors = finite_values(
            abs(scores.trip_duration - scores.prediction)[scores.model == row.model]
        )
        assert row.n == len(errors)
        if row.n == 0:
            assert set(row[2:]) == {None}
            continue
        assert row.max_error == errors.max()
        for estimate, probability in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_near_quantile(estimate, errors, probability)


def test_approx_distinct_values(spark, data):
    actual = profiling.approx_distinct_values(spark, data.folder).collect()
    assert sorted(row.column_name for row in actual) == sorted(METER.fields)
    for name, non_null_count, estimate in actual:
        ((expected_non_null, expected_distinct),) = collect_rows(
            data.query(f"SELECT count({name}), count(DISTINCT {name}) FROM meter_trips")
        )
        assert non_null_count == expected_non_null
        assert abs(estimate - expected_distinct) <= 0.05 * expected_distinct


def test_clock_change_trips(spark, data):
    expected = []
    for trip_id, *timestamps in collect_rows(
        data.query(
            "SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime FROM meter_trips"
        )
    ):
        if all(timestamps):
            start, end = (
                ts.replace(microsecond=0, tzinfo=ZoneInfo("America/New_York"))
                for ts in timestamps
            )
            wall_clock = int((end - start).total_seconds())
            elapsed = int(
                (
                    end.astimezone(timezone.utc) - start.astimezone(timezone.utc)
                ).total_seconds()
            )
            if wall_clock != elapsed:
                expected.append(
                    (
                        trip_id,
                        wall_clock,
                        elapsed,
                        (wall_clock < 3600) != (elapsed < 3600),
                    )
                )
    assert_rows(times.clock_change_trips(spark, data.folder), expected)


def test_seeded_random_split(spark, data):
    split_df = preparation.seeded_random_split(spark, data.folder)
    assert_table(
        split_df.drop("side"),
        data.query(f"SELECT trip_id, trip_duration FROM {sql.CLEAN_TRIPS}"),
    )
    rows = collect_rows(split_df)
    expected = 0.0005 * len(rows)
    assert {split for *_, split in rows} <= {"train", "holdout"}
    assert (
        abs(sum(split == "holdout" for *_, split in rows) - expected)
        <= 5 * math.sqrt(expected) + 3
    )
    assert_rows(preparation.seeded_random_split(spark, data.folder), rows)
