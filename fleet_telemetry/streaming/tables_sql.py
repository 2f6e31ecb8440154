"""DuckDB reference SQL for the final table state of the streaming update jobs."""

from fleet_telemetry.turbines_sql import (
    EDIT_CTES,
    WITH_CLEANED,
    build_apply_edits_query,
)

_IS_VALID_SPEED = "isfinite(wind_speed) AND wind_speed >= 0"
_IS_VALID_POWER = "isfinite(power_output) AND power_output >= 0"
_IS_VALID_DIRECTION = "wind_direction BETWEEN 0 AND 359"
_ORDER_BY_LATEST = "ORDER BY reading_time DESC, ingest_seq"

STREAM_DAILY_POWER_STATS = f"""{WITH_CLEANED},
kept AS (
    SELECT *, CASE WHEN {_IS_VALID_POWER} THEN power_output END AS mw
    FROM keyed WHERE ingested_at <= reading_time + INTERVAL 36 HOUR
    QUALIFY row_number() OVER (PARTITION BY turbine_id, reading_time ORDER BY ingest_seq) = 1
)
SELECT reading_time::DATE AS event_date, turbine_id, count(*) AS reading_count, count(mw) AS valid_count,
    min(mw) AS min_power_mw, max(mw) AS max_power_mw, avg(mw) AS avg_power_mw, stddev_samp(mw) AS stddev_power_mw
FROM kept GROUP BY ALL"""

STREAM_LATEST_STATE = f"""{WITH_CLEANED}
SELECT turbine_id, max(reading_time) AS last_reading_time,
    first(keyed.wind_speed {_ORDER_BY_LATEST}) FILTER ({_IS_VALID_SPEED}) AS wind_speed,
    max(reading_time) FILTER ({_IS_VALID_SPEED}) AS speed_time,
    first(keyed.wind_direction {_ORDER_BY_LATEST}) FILTER ({_IS_VALID_DIRECTION}) AS wind_direction,
    max(reading_time) FILTER ({_IS_VALID_DIRECTION}) AS direction_time,
    first(keyed.power_output {_ORDER_BY_LATEST}) FILTER ({_IS_VALID_POWER}) AS power_output,
    max(reading_time) FILTER ({_IS_VALID_POWER}) AS power_time
FROM keyed GROUP BY turbine_id"""

STREAM_QUALITY_MONITOR = f"""
WITH windowed AS (
    SELECT source_file,
        time_bucket(INTERVAL 6 HOUR, coalesce(reading_time, ingested_at)) - to_hours(unnest([0, 6, 12, 18]))
            AS window_start,
        CASE WHEN turbine_id IS NULL OR reading_time IS NULL THEN 'keyless'
            WHEN wind_speed IS NULL OR wind_direction IS NULL OR power_output IS NULL THEN 'null'
            WHEN NOT ({_IS_VALID_SPEED} AND {_IS_VALID_POWER} AND {_IS_VALID_DIRECTION}) THEN 'invalid' END AS fault
    FROM turbine_readings
)
SELECT source_file, window_start, count(*) AS row_count, count(*) FILTER (fault = 'keyless') AS keyless_count,
    count(*) FILTER (fault = 'null') AS null_count, count(*) FILTER (fault = 'invalid') AS invalid_count,
    count(fault) * 10 > count(*) AS alert
FROM windowed GROUP BY ALL"""

STREAM_APPLY_EDITS = f"""{WITH_CLEANED}, {EDIT_CTES},
kept AS (FROM survivors ANTI JOIN deletions USING (turbine_id, reading_time))
SELECT turbine_id, reading_time, wind_speed, wind_direction, power_output, last_edit_id FROM ({build_apply_edits_query("kept")})"""
