"""DuckDB SQL reference queries for the file checks."""

from fleet_telemetry.turbines_sql import PARSING_CTES

_EXPECTED_HEADER = (
    "['timestamp', 'turbine_id', 'wind_speed', 'wind_direction', 'power_output']"
)

QUARANTINE_MALFORMED_LINES = f"""WITH {PARSING_CTES}
SELECT source_file, line_no, line_text,
    CASE WHEN fields[1] = 'timestamp' THEN 'repeated_header'
        WHEN len(fields) <> 5 THEN 'field_count'
        WHEN reading_time IS NULL THEN 'bad_time'
        WHEN turbine_id IS NULL THEN 'bad_turbine'
        WHEN (wind_speed IS NULL AND fields[3] <> '') OR (wind_direction IS NULL AND fields[4] <> '')
            OR (power_output IS NULL AND fields[5] <> '') THEN 'bad_measure' END AS reason
FROM parsed WHERE is_data AND reason IS NOT NULL"""

CHECK_FILE_SCHEMAS = f"""WITH {PARSING_CTES},
headers AS (
    SELECT source_file, list_transform(fields, lambda field: lower(trim(ltrim(field, chr(65279)), ' '))) AS names
    FROM parsed WHERE line_no = header_line_no
)
SELECT source_file,
    CASE WHEN names = {_EXPECTED_HEADER} THEN 'ok' WHEN list_sort(names) = list_sort({_EXPECTED_HEADER}) THEN 'reordered'
        WHEN names[1:5] = {_EXPECTED_HEADER} THEN 'extra_columns' ELSE 'mismatch' END AS header_status,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND len(fields) <> len(names)) AS wrong_width_lines,
    header_status = 'ok' AND wrong_width_lines * 100 <= data_lines AS passed
FROM parsed LEFT JOIN headers USING (source_file) GROUP BY source_file, names"""
