"""DuckDB reference queries for the jobs in :mod:`tripclock.plans.selection` that can be expressed in SQL."""

from itertools import combinations

from tripclock.plans import common_sql as sql

_VARIABLES = (
    f"trip_duration, {sql.COORDINATES}, pickup_month, pickup_day, pickup_hour, pickup_minute, pickup_dow,"
    " passenger_count"
).split(", ")

# Mean-centre the values, since DuckDB's corr loses precision when the mean is large and the variance small.
_CENTRED = ", ".join(f"{name} - avg({name}) OVER () AS {name}" for name in _VARIABLES)

_PAIRS = " UNION ALL ".join(
    f"""SELECT '{variable_a}' AS variable_a, '{variable_b}' AS variable_b, count(*) AS n,
               CASE WHEN min({variable_a}) < max({variable_a}) AND min({variable_b}) < max({variable_b})
                    THEN corr({variable_a}, {variable_b}) END AS correlation
        FROM centred"""
    for variable_a, variable_b in combinations(_VARIABLES, 2)
)

TERM_CORRELATIONS = f"""
WITH coded AS (SELECT * REPLACE (dense_rank() OVER (ORDER BY pickup_dow) AS pickup_dow) FROM {sql.UNCAPPED_TRIPS}),
centred AS MATERIALIZED (SELECT {_CENTRED} FROM (SELECT * FROM coded WHERE {sql.HAS_INPUTS}))
{_PAIRS}"""
