"""DuckDB SQL reference queries for the loading jobs."""

from fleet_telemetry.turbines_sql import PARSING_CTES, WITH_CLEANED

INCREMENTAL_FILE_LOAD = f"""WITH {PARSING_CTES}
SELECT source_file, line_no, reading_time, turbine_id, wind_speed, wind_direction, power_output,
    if(2 * line_no <= last_line_no, 1, 2) AS load_run
FROM ingested JOIN (SELECT source_file, max(line_no) AS last_line_no FROM csv_lines GROUP BY ALL) USING (source_file)"""

UPSERT_READINGS = f"""{WITH_CLEANED}
SELECT turbine_id, reading_time, reading_time::DATE AS event_date, ingest_seq, wind_speed, wind_direction,
    power_output, source_file, min(ingested_at) OVER pair AS first_ingested_at,
    count(DISTINCT ingest_seq) OVER pair > 1 AS was_resent
FROM keyed WINDOW pair AS (PARTITION BY turbine_id, reading_time)
QUALIFY row_number() OVER (PARTITION BY turbine_id, reading_time ORDER BY ingest_seq DESC) = 1"""
