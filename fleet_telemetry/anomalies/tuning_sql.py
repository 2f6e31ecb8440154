"""DuckDB reference queries for the tuning jobs."""

from fleet_telemetry.turbines_sql import (
    WITH_SCORED,
    build_cleaning_ctes,
    build_scoring_ctes,
)

THRESHOLD_SWEEP = " UNION ALL ".join(
    f"""(WITH {build_cleaning_ctes(multiplier=multiplier)}, {build_scoring_ctes()}
    SELECT {multiplier}::DOUBLE AS iqr_multiplier, threshold::DOUBLE AS stddev_threshold,
        (SELECT count(*) FROM cleaned WHERE wind_speed_outlier) AS speed_outlier_count,
        (SELECT count(*) FROM cleaned WHERE power_output_outlier) AS power_outlier_count,
        count(turbine_id) AS turbine_day_count,
        count(*) FILTER (z_score < -threshold) AS low_anomaly_count,
        count(*) FILTER (z_score > threshold) AS high_anomaly_count,
        count(DISTINCT turbine_id) FILTER (abs(z_score) > threshold) AS flagged_turbine_count
    FROM (VALUES (1.5), (2.0), (2.5), (3.0)) thresholds(threshold) LEFT JOIN scored ON true GROUP BY threshold)"""
    for multiplier in (1.0, 1.5, 3.0)
)

EVALUATE_ANOMALY_RULE = f"""{WITH_SCORED},
reviewed AS (
    SELECT coalesce(abs(z_score), 0) AS distance, bool_or(fault_found) AS faulty
    FROM fault_reviews JOIN scored USING (event_date, turbine_id) WHERE fault_found IS NOT NULL
    GROUP BY event_date, turbine_id, z_score
)
SELECT threshold::DOUBLE AS stddev_threshold,
    count(*) FILTER (distance > threshold AND faulty) AS true_positives,
    count(*) FILTER (distance > threshold AND NOT faulty) AS false_positives,
    count(*) FILTER (distance <= threshold AND faulty) AS false_negatives,
    count(*) FILTER (distance <= threshold AND NOT faulty) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM (VALUES (1.0), (1.5), (2.0), (2.5), (3.0)) thresholds(threshold) LEFT JOIN reviewed ON true GROUP BY threshold"""
