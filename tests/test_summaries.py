"""Tests for quantiles, box plots, histograms and factors, including code paths used only for large datasets."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.assertions import assert_rows, assert_table, collect_rows
from tests.support.brute_force import finite_values
from tests.support.tables import column, table
from tripclock.operators import factors, lookups, quantiles, summaries
from tripclock.operators.histograms import histogram
from tripclock.operators.sketches import (
    approximate_distinct_counts,
    approximate_summary,
)
from tripclock.plans import (
    comparison,
    comparison_sql,
    profiling,
    profiling_sql,
    training,
    training_sql,
)

SKEWED = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0]


def exact_summary(values) -> tuple:
    finite = finite_values([math.nan if value is None else value for value in values])
    if not len(finite):
        return (0, len(values), *[None] * 6)
    min_value, q1, median, q3, max_value = np.quantile(
        finite, [0, 0.25, 0.5, 0.75, 1]
    ).tolist()
    return (
        len(finite),
        len(values) - len(finite),
        min_value,
        q1,
        median,
        math.fsum(finite) / len(finite),
        q3,
        max_value,
    )


def assert_summaries(spark, groups, tolerance=1e-9, **options):
    df = table(
        spark,
        "name string, x double",
        [(name, value) for name, values in groups.items() for value in values],
    )
    actual = summaries.six_number_summary(df, "x", ["name"], **options)
    assert_rows(
        actual,
        [(name, *exact_summary(values)) for name, values in groups.items()],
        tolerance,
    )


@pytest.fixture
def tight_bins(monkeypatch):
    """Lower the limits so small inputs trigger the iterative bin refinement used for billions of rows."""
    monkeypatch.setattr(quantiles, "SORT_LIMIT", 5)
    monkeypatch.setattr(quantiles, "PARTS", 16)


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Treat every lookup table as too large to broadcast."""
    monkeypatch.setattr(lookups, "BROADCAST_ROW_LIMIT", 0)


def test_quartiles_interpolate_and_hinges_do_not(spark):
    df = column(spark, "x double", [*SKEWED, None, math.nan])
    assert_rows(
        summaries.six_number_summary(df, "x"),
        [(6, 2, 1.0, 2.25, 3.5, 115 / 6, 4.75, 100.0)],
    )
    assert_rows(summaries.box_stats(df, "x"), [(6, 1.0, 2.0, 3.5, 5.0, 5.0, 1)])
    assert_rows(summaries.box_outliers(df, "x"), [(100.0, "high")])


@pytest.mark.parametrize("tally", [False, True])
def test_quantiles_of_tightly_clustered_values_are_exact(spark, tight_bins, tally):
    rng = np.random.default_rng(3)
    groups = {
        "crowded": (40.75 + rng.normal(0, 1e-7, 900)).tolist(),
        "around zero": rng.normal(0, 1e-6, 301).tolist(),
        "one hot value": [-73.99] * 500 + (-73.99 + rng.normal(0, 1e-4, 700)).tolist(),
        "neighbouring doubles": [1.0, math.nextafter(1.0, 2)] * 50,
        "all missing": [None, math.inf],
        None: [7.0],
    }
    assert_summaries(spark, groups, tolerance=1e-13, tally=tally)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.none() | st.floats(0, 1e300) | st.integers(0, 3).map(float), min_size=1
        ),
        min_size=20,
        max_size=40,
    )
)
def test_quantiles_of_arbitrary_groups_are_exact(spark, groups):
    assert_summaries(spark, {str(index): values for index, values in enumerate(groups)})


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (comparison.prediction_box_stats, comparison_sql.PREDICTION_BOX_PLOTS),
        (profiling.duration_histograms, profiling_sql.DURATION_HISTOGRAMS),
        (profiling.trips_per_pickup_point, profiling_sql.TRIPS_PER_POINT),
        (training.leaked_holdout_trips, training_sql.LEAKED_HOLDOUT_TRIPS_QUERY),
    ],
    ids=["box plots", "histograms", "pickup points", "leaks"],
)
def test_non_broadcast_lookups_match_reference_sql(
    spark, awkward, no_broadcasts, tight_bins, job, statement
):
    assert_table(job(spark, awkward.folder), awkward.query(statement))


def test_bins_are_right_closed_and_first_includes_lower_edge(spark):
    actual = histogram(column(spark, "x int", [0, 10, 11, 20, 30, None]), "x", breaks=3)
    assert_rows(actual, [(1, 0, 10, 2), (2, 10, 20, 2), (3, 20, 30, 1)])


def test_bin_widths_are_round_numbers(spark):
    # Each case is (min value, max value, bin count, lowest bin edge, highest bin edge).
    cases = [
        (1, 3599, 72, 0, 3600),
        (0, 1400, 140, 0, 1400),
        (0, 1401, 71, 0, 1420),
        (0, 280, 140, 0, 280),
        (0, 281, 57, 0, 285),
        (0, 7, 140, 0, 7),
        (-71, 0, 71, -71, 0),
        (0.07, 1.14, 107, 0.07, 1.14),
        (5, 5, 1, 5, 5),
    ]
    df = table(
        spark,
        "test int, x double",
        [(index, float(x)) for index, case in enumerate(cases) for x in case[:2]],
    )
    bin_stats_df = (
        histogram(df, "x", ["test"])
        .groupBy("test")
        .agg({"bin": "count", "lo": "min", "hi": "max", "trips": "sum"})
    )
    actual = bin_stats_df.select(
        "test", "count(bin)", "min(lo)", "max(hi)", "sum(trips)"
    )
    assert_rows(
        actual, [(index, *case[2:], 2) for index, case in enumerate(cases)], tolerance=0
    )


def test_estimates_stay_within_tolerance_after_sketch_compaction(spark):
    df = spark.range(0, 600_000, numPartitions=12).selectExpr(
        "double(id * 7919 % 600000) AS x"
    )
    summary = approximate_summary(df, ["x"]).first()
    assert [summary.q1, summary.median, summary.q3] == pytest.approx(
        [150_000, 300_000, 450_000], abs=600
    )
    assert approximate_distinct_counts(
        df, ["x"]
    ).first().distinct_values == pytest.approx(600_000, rel=0.05)


def test_top_levels_groups_rare_levels_and_breaks_ties_by_smaller_value(spark):
    df = table(
        spark,
        "few int, many int",
        [(1, 10), (1, 10), (2, 9), (3, 11), (None, 100), (None, None)],
    )
    expected = [
        ("few", "1", 2),
        ("few", "2", 1),
        ("few", "3", 1),
        ("many", "10", 2),
        ("many", "9", 1),
        ("many", "(Other)", 2),
    ]
    assert_rows(factors.top_levels(df, ["few", "many"], max_levels=3), expected)


def test_levels_are_ordered_by_value_or_frequency(spark, monkeypatch):
    days_df = column(spark, "day string", ["Tue", "Mon", "Wed", "Wed", None])
    assert factors.fit_levels(days_df, ["day"]) == {"day": ["Mon", "Tue", "Wed"]}
    assert factors.fit_levels(days_df, ["day"], by_frequency=True) == {
        "day": ["Wed", "Mon", "Tue"]
    }
    codes_df = days_df.select(factors.level_code("day", ["Wed", "Mon"], first_code=0))
    assert collect_rows(codes_df) == [(None,), (1,), (0,), (0,), (None,)]
    monkeypatch.setattr(factors, "LEVEL_LIMIT", 2)
    with pytest.raises(ValueError, match="levels"):
        factors.fit_levels(days_df, ["day"])


@pytest.mark.parametrize("levels", [0, 1, 64, 65])
def test_distinct_counts_at_low_and_high_cardinality(spark, levels):
    df = column(spark, "x int", [*range(-1, levels - 1), *range(-1, levels - 1), None])
    assert df.agg(factors.count_distinct("x", df.distinct())).first()[0] == levels
