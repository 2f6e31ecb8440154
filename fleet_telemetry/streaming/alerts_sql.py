"""DuckDB SQL reference queries for the final output of the streaming alert jobs."""

from fleet_telemetry.turbines_sql import WITH_CLEANED, WITH_SCORED

STREAM_ANOMALY_ALERTS = f"""{WITH_SCORED}
SELECT event_date, turbine_id, avg_power_output_mw, fleet_mean_power_mw, z_score, completeness_pct
FROM scored WHERE is_anomaly"""

STREAM_SILENCE_ALERTS = f"""{WITH_CLEANED},
gaps AS (
    SELECT turbine_id, reading_time AS silent_since,
        lead(reading_time) OVER (PARTITION BY turbine_id ORDER BY reading_time) AS resumed_at,
        epoch_us(coalesce(resumed_at, max(reading_time) OVER ())) - epoch_us(reading_time) AS micros
    FROM survivors
)
SELECT turbine_id, silent_since, resumed_at, micros // 1000000 AS silent_seconds FROM gaps WHERE micros > 3 * 3600e6"""
