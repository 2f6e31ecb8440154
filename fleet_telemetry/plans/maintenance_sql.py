"""DuckDB SQL reference queries for the table maintenance jobs."""

from fleet_telemetry.turbines_sql import WITH_CLEANED

RETENTION_ROLLUP = f"""{WITH_CLEANED},
aged AS (SELECT *, event_date > max(event_date) OVER () - 14 AS is_kept FROM cleaned)
SELECT turbine_id, if(is_kept, reading_time, event_date::TIMESTAMP) AS period_start,
    if(is_kept, 'hour', 'day') AS grain, count(*) AS slot_count,
    count(*) FILTER (NOT is_missing_record) AS observed_count, min(power_output_clean) AS min_power_mw,
    max(power_output_clean) AS max_power_mw, avg(power_output_clean) AS avg_power_mw
FROM aged GROUP BY ALL"""

COMPACT_RAW_READINGS = (
    "SELECT *, reading_time::DATE AS event_date FROM turbine_readings"
)
