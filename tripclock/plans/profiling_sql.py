"""DuckDB reference queries for the jobs in :mod:`tripclock.plans.profiling`."""

from tripclock.plans import common_sql as sql

_DURATIONS = f"""(
    SELECT 'meter' AS source, trip_duration FROM {sql.UNCAPPED_TRIPS}
    UNION ALL SELECT 'contest', trip_duration FROM contest_train WHERE trip_duration IS NOT NULL)"""


def _histogram(durations_sql: str, group_columns: str) -> str:
    # Compute bin widths and edges in hundredths of a second so they stay integers.
    return f"""
    WITH ranges AS (
        SELECT {group_columns}, min(trip_duration) AS smallest, max(trip_duration) AS largest, largest - smallest AS spread,
               (10 ** (length(spread::VARCHAR) - 1))::BIGINT AS unit,
               unit * CASE WHEN 10 * spread <= 14 * unit THEN 1 WHEN 10 * spread <= 28 * unit THEN 2
                           WHEN spread <= 7 * unit THEN 5 ELSE 10 END AS width,
               floor(100 * smallest / width)::BIGINT AS first_edge,
               greatest(ceil(100 * largest / width)::BIGINT - first_edge, 1) AS bins
        FROM {durations_sql} GROUP BY {group_columns}),
    edges AS (
        SELECT {group_columns}, bin::INT AS bin,
               CASE WHEN spread = 0 THEN smallest ELSE (first_edge + bin - 1) * width / 100 END AS lo,
               CASE WHEN spread = 0 THEN smallest ELSE (first_edge + bin) * width / 100 END AS hi
        FROM (SELECT *, unnest(range(1, bins + 1)) AS bin FROM ranges))
    SELECT {group_columns}, bin, lo, hi,
           count(*) FILTER (trip_duration <= hi AND (trip_duration > lo OR bin = 1)) AS trips
    FROM edges JOIN {durations_sql} USING ({group_columns}) GROUP BY ALL"""


def _top_levels(pickups_sql: str) -> str:
    return f"""
    WITH fields AS (
        SELECT dayofweek(pickup) + 1 AS pickup_dow, month(pickup) AS pickup_month, day(pickup) AS pickup_day,
               hour(pickup) AS pickup_hour, minute(pickup) AS pickup_minute
        FROM {pickups_sql}),
    counts AS (
        SELECT factor, level, count(*) AS trips
        FROM (UNPIVOT fields ON COLUMNS(*) INTO NAME factor VALUE level) GROUP BY ALL),
    ranked AS (
        SELECT *, count(*) OVER (PARTITION BY factor) AS levels,
               row_number() OVER (PARTITION BY factor ORDER BY trips DESC, level) AS place
        FROM counts)
    SELECT factor, level::VARCHAR AS level, trips FROM ranked WHERE levels <= 7 OR place <= 6
    UNION ALL
    SELECT factor, '(Other)', sum(trips)::BIGINT FROM ranked WHERE levels > 7 AND place > 6 GROUP BY factor"""


SOURCE_SUMMARIES = " UNION ALL ".join(
    [
        sql.summary_rows(
            "source",
            "meter",
            sql.UNCAPPED_TRIPS,
            f"{sql.RIDE_COLUMNS}, trip_duration, pickup_month, pickup_day, pickup_hour, pickup_minute",
        ),
        sql.summary_rows(
            "source", "contest", "contest_train", f"{sql.RIDE_COLUMNS}, trip_duration"
        ),
    ]
)

TOP_METER_LEVELS = _top_levels(
    f"(SELECT tpep_pickup_datetime AS pickup FROM {sql.UNCAPPED_TRIPS})"
)

TOP_CONTEST_LEVELS = _top_levels(
    "(SELECT pickup_datetime AS pickup FROM contest_train)"
)

TRIPS_PER_WEEKDAY = (
    f"SELECT pickup_dow, count(*) AS trips FROM {sql.CLEAN_TRIPS} GROUP BY pickup_dow"
)

TRIPS_PER_POINT = f"""
SELECT pickup_longitude, pickup_latitude, count(*) AS trips, count(DISTINCT vendor_id) AS vendors,
       avg(trip_duration) AS mean_duration, count(*) / sum(count(*)) OVER () AS share
FROM {sql.CLEAN_TRIPS} JOIN (SELECT trip_id, vendor_id FROM meter_trips) USING (trip_id)
WHERE isfinite(pickup_longitude) AND isfinite(pickup_latitude)
GROUP BY pickup_longitude, pickup_latitude"""

TRIPS_PER_BAND = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, {cutoff} AS cut_seconds, '{band}' AS band, count(*) AS trips,
               avg(trip_duration) AS mean_duration
        FROM {_DURATIONS} AS durations WHERE durations.source = '{source}' AND trip_duration {operator} {cutoff}"""
    for source in ("meter", "contest")
    for cutoff in (3600, 7200)
    for band, operator in (("short", "<"), ("long", ">"), ("neither", "="))
)

DURATION_HISTOGRAMS = _histogram(_DURATIONS, "source")

BANDED_HISTOGRAMS = _histogram(
    f"""(SELECT *, CASE WHEN trip_duration < 3600 THEN 'short' ELSE 'long' END AS band
         FROM {_DURATIONS} WHERE trip_duration <> 3600)""",
    "source, band",
)

HOURLY_BOX_PLOTS = sql.box_plot(
    f"(SELECT pickup_hour, trip_duration::DOUBLE AS value FROM {sql.UNCAPPED_TRIPS})",
    "pickup_hour",
)

AREA_SUMMARIES = f"""
SELECT floor(100 * pickup_longitude)::INT AS lon_cell, floor(100 * pickup_latitude)::INT AS lat_cell,
       count(*) AS n, {sql.summary_aggregates("trip_duration::DOUBLE")}
FROM {sql.CLEAN_TRIPS}
WHERE pickup_longitude BETWEEN -180 AND 180 AND pickup_latitude BETWEEN -90 AND 90
GROUP BY lon_cell, lat_cell"""
