"""DuckDB reference query for the job in :mod:`tripclock.plans.loading`."""

from tripclock.plans.common_sql import METER_RECORDS, select_clean_trips

MONTHLY_TOTALS = f"""
SELECT year(tpep_pickup_datetime)::INT AS pickup_year, pickup_month, count(*) AS trips,
       count(DISTINCT file_name) AS files, sum(trip_duration)::BIGINT AS total_seconds
FROM {select_clean_trips(METER_RECORDS)} JOIN meter_lines ON line_id = trip_id GROUP BY ALL"""
