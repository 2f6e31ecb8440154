"""DuckDB SQL reference queries for the monitoring jobs."""

from fleet_telemetry.turbines_sql import WITH_CLEANED, WITH_SCORED

QUALITY_GATE = f"""{WITH_CLEANED}
SELECT event_date, turbine_id, count(*) AS expected_count, count(*) FILTER (NOT is_missing_record) AS observed_count,
    observed_count - count(wind_speed) AS null_speed_count,
    observed_count - count(wind_direction) AS null_direction_count,
    observed_count - count(power_output) AS null_power_count,
    CASE WHEN observed_count * 10 < expected_count * 9 THEN 'incomplete'
        WHEN greatest(null_speed_count, null_direction_count, null_power_count) * 10 > observed_count
        THEN 'too_many_nulls' ELSE 'pass' END AS verdict
FROM cleaned GROUP BY event_date, turbine_id"""

DAILY_RUN_METRICS = f"""{WITH_SCORED},
raw AS (
    SELECT coalesce(reading_time, ingested_at)::DATE AS event_date, count(*) AS n, count(DISTINCT source_file) AS files
    FROM turbine_readings GROUP BY ALL
),
usable AS (
    SELECT reading_time::DATE AS event_date, count(*) AS n, count(DISTINCT (turbine_id, reading_time)) AS pairs,
        max(floor((epoch_us(ingested_at) - epoch_us(reading_time)) / 1e6))::BIGINT AS latency
    FROM keyed GROUP BY ALL
),
hours AS (
    SELECT event_date, count(*) AS n, count(*) FILTER (is_missing_record) AS missing,
        avg(wind_speed_imputed::INT + power_output_imputed::INT + wind_direction_imputed::INT) / 3 AS rate
    FROM cleaned GROUP BY ALL
),
anomalies AS (SELECT event_date, count(*) AS n FROM scored WHERE is_anomaly GROUP BY ALL)
SELECT event_date, coalesce(raw.n, 0) AS row_count, coalesce(files, 0) AS file_count,
    row_count - coalesce(usable.n, 0) AS failed_count, coalesce(usable.n - pairs, 0) AS duplicate_count,
    latency AS max_latency_seconds, coalesce(hours.n, 0) AS slot_count, coalesce(missing, 0) AS missing_count,
    rate AS imputation_rate, coalesce(anomalies.n, 0) AS anomaly_count
FROM raw FULL JOIN hours USING (event_date)
LEFT JOIN usable USING (event_date) LEFT JOIN anomalies USING (event_date)"""
