"""DuckDB SQL reference queries for the profiling jobs."""

from fleet_telemetry.turbines_sql import WITH_CLEANED, WITH_SCORED

_LINEAR_MEASURES = ("wind_speed", "power_output")

DATASET_PROFILE = f"""{WITH_SCORED}
SELECT count(DISTINCT source_file) AS file_count, count(DISTINCT turbine_id) AS turbine_count,
    count(*) AS row_count, count(DISTINCT reading_time) AS timestamp_count,
    min(reading_time) AS first_time, max(reading_time) AS last_time,
    5 * count(*) - count(reading_time) - count(turbine_id) - count(wind_speed) - count(wind_direction)
        - count(power_output) AS null_cell_count,
    (SELECT count(*) FROM cleaned) AS expected_slot_count,
    (SELECT count(*) FROM cleaned WHERE is_missing_record) AS missing_slot_count,
    (SELECT count(*) FROM scored WHERE is_anomaly) AS anomaly_count
FROM turbine_readings"""

MONTHLY_POWER_STATS = f"""{WITH_CLEANED}
SELECT turbine_id, date_trunc('month', event_date)::DATE AS month_start, count(*) AS slot_count,
    avg(power_output_clean) AS mean_power_mw, min(power_output_clean) AS min_power_mw,
    max(power_output_clean) AS max_power_mw
FROM cleaned GROUP BY ALL"""

DEDUPE_READINGS = f"""{WITH_CLEANED}
SELECT survivors.*, copy_count FROM survivors
JOIN (SELECT turbine_id, reading_time, count(*) AS copy_count FROM keyed GROUP BY ALL)
    USING (turbine_id, reading_time)"""

TURBINE_FENCES = WITH_CLEANED + " UNION ALL ".join(f"""
    SELECT turbine_id, '{name}' AS measure_name, count(*) FILTER (isfinite({name})) AS value_count,
        min({name}_q1) AS q1, min({name}_q3) AS q3,
        min({name}_lower_fence) AS lower_fence, min({name}_upper_fence) AS upper_fence,
        count(*) FILTER ({name}_outlier) AS outlier_count, quantile_disc({name}_clean_raw, 0.5) AS valid_median
    FROM cleaned GROUP BY turbine_id""" for name in _LINEAR_MEASURES)

IMPUTATION_SOURCES = f"""{WITH_CLEANED}
SELECT turbine_id, 'wind_direction' AS measure_name, count(wind_direction_clean_raw) AS measured_count,
    0 AS day_median_count, 0 AS turbine_median_count,
    count(wind_direction_previous) - count(wind_direction_clean_raw) AS previous_count,
    count(wind_direction_clean) - count(wind_direction_previous) AS next_count,
    count(*) - count(wind_direction_clean) AS unfilled_count
FROM cleaned GROUP BY turbine_id""" + "".join(
    f"""
    UNION ALL
    SELECT turbine_id, '{name}', count({name}_clean_raw),
        count({name}_period_median) - count({name}_clean_raw), count({name}_clean) - count({name}_period_median),
        0, 0, count(*) - count({name}_clean)
    FROM cleaned GROUP BY turbine_id""" for name in _LINEAR_MEASURES
)
