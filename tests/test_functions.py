"""Tests for timestamp, weekday, SQL escaping and tail probability functions."""

import math
from datetime import datetime
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tests.support import brute_force
from tests.support.assertions import assert_rows, collect_rows
from tests.support.settings import query_settings
from tests.support.tables import column, table
from tripclock.functions import clock, tails
from tripclock.functions.catalog import register_sql_functions
from tripclock.functions.sqltext import literal, quoted
from tripclock.functions.weekdays import weekday_name, weekday_number

# Includes time zones with a one-hour DST gap, a half-hour DST gap and a skipped calendar day.
TIME_ZONES = ["UTC", "America/New_York", "Australia/Lord_Howe", "Pacific/Apia"]


@pytest.fixture(params=TIME_ZONES)
def any_zone(spark, request):
    with query_settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def test_timestamp_functions_ignore_session_time_zone(spark, any_zone):
    timestamps = [
        datetime(2016, 3, 13, 2, 30, 15, 999_999),
        datetime(2016, 10, 2, 2, 15),
        datetime(2011, 12, 30, 12, 0),
        datetime(1969, 12, 31, 23, 59, 58, 700_000),
        datetime(1900, 1, 1),
    ]
    actual = (
        column(spark, "time timestamp_ntz", [*timestamps, None])
        .withColumns(
            {
                "seconds": clock.epoch_seconds("time"),
                "hour": clock.hour_epoch_seconds("time"),
            }
        )
        .select(
            "seconds",
            clock.from_epoch_seconds("hour"),
            clock.format_time("time"),
            clock.format_time("time", "EEE, MM/dd/yyyy"),
            weekday_name("time"),
        )
    )
    expected = [
        (
            math.floor((ts - datetime(1970, 1, 1)).total_seconds()),
            ts.replace(minute=0, second=0, microsecond=0),
            *(f"{ts:%Y-%m-%d %H:%M:%S}", f"{ts:%a, %m/%d/%Y}", f"{ts:%a}"),
        )
        for ts in timestamps
    ]
    assert_rows(actual, [*expected, (None,) * 5])


def test_wall_clock_and_time_zone_aware_durations(spark, any_zone):
    trips = [
        (datetime(2016, 3, 13, 1, 55), datetime(2016, 3, 13, 3, 5)),
        (datetime(2016, 3, 13, 2, 30), datetime(2016, 3, 13, 3, 10)),
        (datetime(2016, 11, 6, 1, 30), datetime(2016, 11, 6, 2, 0)),
        (datetime(2016, 1, 1, 0, 1, 30), datetime(2016, 1, 1)),
        (
            datetime(2016, 1, 1, 0, 0, 0, 900_000),
            datetime(2016, 1, 1, 0, 0, 59, 100_000),
        ),
        (datetime(2016, 1, 1), None),
    ]
    actual = table(spark, "`from` timestamp_ntz, `to` timestamp_ntz", trips).select(
        clock.duration_seconds("from", "to"),
        clock.duration_minutes("from", "to"),
        clock.elapsed_seconds("from", "to", "America/New_York"),
    )
    assert collect_rows(actual) == [
        (4200, 70, 600),
        (2400, 40, -1200),
        (1800, 30, 5400),
        (-90, -1, -90),
        (59, 0, 59),
        (None,) * 3,
    ]


def test_weekday_numbers_in_python_and_sql(spark):
    expected = {
        "SUNDAY": 1,
        "Monday": 2,
        "tue": 3,
        "sat": 7,
        " Friday": None,
        "Frid": None,
        "": None,
        None: None,
    }
    register_sql_functions(spark)
    actual = column(spark, "day string", expected).select(
        "day", weekday_number("day"), F.expr("weekday_number(day)")
    )
    assert_rows(actual, [(name, number, number) for name, number in expected.items()])


@pytest.mark.parametrize(
    "value",
    ["it's", "back\\slash\\n", "50%_ü", 0.1 + 0.2, -1e-320, math.inf, -(2**63), True],
)
def test_sql_literals_round_trip(spark, value):
    assert spark.sql(
        f"SELECT {literal(value)} AS {quoted('a `b`.c')}"
    ).first().asDict() == {"a `b`.c": value}


def test_tail_probabilities_match_numerical_integration(spark):
    cases = [
        (value, dof)
        for value in (0.0, 1e-4, 0.7, 1.73, 1.74, 2.5, 5.9, 40.0)
        for dof in (1.0, 1.3, 5.88, 30.0, 25_000.0)
    ]
    actual = (
        table(spark, "value double, df double", cases)
        .selectExpr("*", "7 AS terms")
        .select(
            "value",
            "df",
            tails.t_p_value("value", "df"),
            tails.f_p_value("value", "terms", "df"),
        )
    )
    f_tail = brute_force.f_tail
    expected = [
        (
            value,
            dof,
            *map(
                brute_force.reported, (f_tail(value**2, 1, dof), f_tail(value, 7, dof))
            ),
        )
        for value, dof in cases
    ]
    assert_rows(actual, expected, 1e-8)


@pytest.mark.parametrize("confidence", [0.5, 0.95, 0.99])
def test_critical_values_match_numerical_integration(spark, confidence):
    dofs = [1.0, 1.3, 5.88, 300.0, 25_000.0]
    actual = column(spark, "df double", dofs).select(
        "df", tails.t_critical_value("df", confidence)
    )
    assert_rows(
        actual, [(dof, brute_force.t_critical(dof, confidence)) for dof in dofs], 1e-8
    )


def test_t_distribution_approaches_normal_for_large_degrees_of_freedom(spark):
    t_values = [0.001, 1.0, 2.0, 5.0]
    actual = table(spark, "t double, df double", [(t, 1e12) for t in t_values]).select(
        "t", tails.t_p_value("t", "df"), tails.t_critical_value("df")
    )
    assert_rows(
        actual,
        [(t, 2 * NormalDist().cdf(-t), NormalDist().inv_cdf(0.975)) for t in t_values],
        1e-5,
    )


def test_p_values_for_null_and_infinite_statistics(spark):
    input_df = table(
        spark,
        "t double, df double",
        [(None, 5.0), (2.0, None), (2.0, 0.0), (math.inf, 5.0)],
    )
    assert collect_rows(input_df.select(tails.t_p_value("t", "df"))) == [
        (None,),
        (None,),
        (None,),
        (0.0,),
    ]
