"""DuckDB reference queries for the jobs in :mod:`tripclock.plans.ingestion`."""

from tripclock.plans.common_sql import (
    IS_METER_HEADER,
    HAS_COORDINATES,
    METER_RECORDS,
    split_fields,
    is_valid_field,
    is_valid_record,
)
from tripclock.sources.layouts import METER

_LINES = split_fields("meter_lines")
_FIELD_CHECKS = ", ".join(
    is_valid_field(f"fields[{position}]", data_type)
    for position, data_type in enumerate(METER.fields.values(), start=1)
)

TYPED_METER_RECORDS = f"SELECT * FROM {METER_RECORDS}"

REJECTED_METER_LINES = f"""
SELECT line_id, file_name, line,
       CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
            WHEN {IS_METER_HEADER} THEN 'header'
            WHEN len(fields) <> 11 THEN 'field_count'
            ELSE 'bad_value' END AS reason,
       CASE WHEN reason = 'bad_value' THEN list_position([{_FIELD_CHECKS}], false)::INT END AS bad_field
FROM {_LINES} WHERE NOT {is_valid_record(METER)}"""

LINES_PER_FILE = f"""
SELECT file_name, count(*) AS total_lines,
       count(*) FILTER ({IS_METER_HEADER}) AS header_lines,
       count(*) FILTER (NOT {IS_METER_HEADER}) AS data_lines,
       count(*) FILTER ({is_valid_record(METER)}) AS well_formed,
       data_lines - well_formed AS malformed,
       first({IS_METER_HEADER} ORDER BY line_id) AS starts_with_header
FROM {_LINES} GROUP BY file_name"""

INFERRED_COLUMN_TYPES = f"""
WITH header AS (SELECT fields AS names FROM {_LINES} WHERE {IS_METER_HEADER} ORDER BY line_id LIMIT 1),
columns AS (SELECT generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM header),
cells AS (
    SELECT generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
    FROM {_LINES} WHERE NOT {IS_METER_HEADER} AND len(fields) = (SELECT len(names) FROM header))
SELECT column_no::INT AS column_no, column_name,
       CASE WHEN count(*) FILTER (field <> '') = 0 THEN 'string'
            WHEN bool_and({is_valid_field("field", "int")}) THEN 'int'
            WHEN bool_and({is_valid_field("field", "bigint")}) THEN 'bigint'
            WHEN bool_and({is_valid_field("field", "double")}) THEN 'double'
            WHEN bool_and({is_valid_field("field", "timestamp_ntz")}) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       true AS nullable,
       count(*) FILTER (field = '') AS empty_values
FROM columns LEFT JOIN cells USING (column_no) GROUP BY column_no, column_name"""

TRIPS_PER_VENDOR_AND_WEEKDAY = f"""
SELECT 'vendor_id' AS dimension, coalesce(vendor_id::VARCHAR, 'missing') AS value, count(*) AS trips
FROM {METER_RECORDS} GROUP BY ALL
UNION ALL
SELECT 'pickup_dow', coalesce(strftime(tpep_pickup_datetime, '%a'), 'missing'), count(*)
FROM {METER_RECORDS} WHERE {HAS_COORDINATES} GROUP BY ALL"""

RECORD_NUMBERS = f"""
SELECT line_id, file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS record_no,
       row_number() OVER (ORDER BY file_name, line_id) AS new_trip_id
FROM {_LINES} WHERE {is_valid_record(METER)}"""
