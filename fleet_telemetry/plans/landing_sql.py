"""DuckDB SQL reference query for the landed file catalog."""

from fleet_telemetry.turbines_sql import PARSING_CTES

CATALOG_LANDED_FILES = f"""WITH {PARSING_CTES},
landed AS (
    SELECT 'drop_2/' || source_file AS source_path, * FROM parsed
    UNION ALL
    SELECT 'drop_1/' || source_file, * FROM parsed QUALIFY line_no <= max(line_no) OVER (PARTITION BY source_file) / 2
),
marked AS (
    SELECT *, is_data AND reading_time IS NOT NULL AND turbine_id IS NOT NULL AS is_reading,
        source_path = min(source_path) OVER (PARTITION BY is_data, turbine_id, reading_time) AS is_new
    FROM landed
)
SELECT source_path, source_file, count(*) AS line_count, count(*) FILTER (is_reading) AS reading_count,
    count(DISTINCT turbine_id) FILTER (is_reading) AS turbine_count,
    min(reading_time) FILTER (is_reading) AS first_time, max(reading_time) FILTER (is_reading) AS last_time,
    count(DISTINCT (turbine_id, reading_time)) FILTER (is_reading AND is_new) AS new_key_count
FROM marked GROUP BY source_path, source_file"""
