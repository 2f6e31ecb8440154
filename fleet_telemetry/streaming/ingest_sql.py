"""DuckDB SQL reference queries for the final output of the append-only streaming jobs."""

from fleet_telemetry.turbines_sql import PARSING_CTES, WITH_CLEANED

STREAM_INGEST_CSV = f"""WITH {PARSING_CTES}
SELECT reading_time, turbine_id, wind_speed, wind_direction, power_output, source_file,
    reading_time::DATE AS event_date
FROM ingested"""

STREAM_CLEAN_READINGS = f"""{WITH_CLEANED},
medians AS (SELECT DISTINCT turbine_id, wind_speed_entity_median, power_output_entity_median FROM cleaned)
SELECT DISTINCT ingest_seq, turbine_id, reading_time,
    coalesce(wind_speed < 0 OR NOT isfinite(wind_speed) OR wind_speed < wind_speed_lower_fence
        OR wind_speed > wind_speed_upper_fence, false) AS wind_speed_outlier,
    coalesce(power_output < 0 OR NOT isfinite(power_output) OR power_output < power_output_lower_fence
        OR power_output > power_output_upper_fence, false) AS power_output_outlier,
    coalesce(wind_direction NOT BETWEEN 0 AND 359, false) AS wind_direction_outlier,
    coalesce(if(wind_speed_outlier, NULL, wind_speed), wind_speed_entity_median) AS wind_speed_clean,
    coalesce(if(power_output_outlier, NULL, power_output), power_output_entity_median) AS power_output_clean,
    if(wind_direction_outlier, NULL, wind_direction) AS wind_direction_valid
FROM keyed LEFT JOIN fences USING (turbine_id) LEFT JOIN medians USING (turbine_id)"""
