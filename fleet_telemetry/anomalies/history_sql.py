"""DuckDB reference queries for the history jobs."""

from fleet_telemetry.turbines_sql import (
    WITH_SCORED,
    build_cleaning_ctes,
    build_scoring_ctes,
    z_score,
)

OWN_HISTORY_ANOMALIES = f"""{WITH_SCORED},
ratios AS (
    SELECT event_date, turbine_id, avg_power_output_mw / fleet_mean_power_mw AS fleet_ratio
    FROM scored WHERE avg_power_output_mw IS NOT NULL AND fleet_mean_power_mw > 1e-9
)
SELECT *, count(*) OVER past AS history_days,
    CASE WHEN history_days >= 7 THEN avg(fleet_ratio) OVER past END AS history_mean,
    CASE WHEN history_days >= 7 THEN stddev_samp(fleet_ratio) OVER past END AS history_stddev,
    {z_score("fleet_ratio", "history_mean", "history_stddev")} AS z_score, abs(z_score) > 2 AS is_anomaly
FROM ratios
WINDOW past AS (
    PARTITION BY turbine_id ORDER BY event_date RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)"""

ANOMALY_STREAKS = f"""{WITH_SCORED},
labelled AS (
    SELECT *, if(z_score < 0, 'low', 'high') AS side,
        event_date - (row_number() OVER (PARTITION BY turbine_id, side ORDER BY event_date))::INT AS run
    FROM scored WHERE is_anomaly
)
SELECT turbine_id, min(event_date) AS first_date, max(event_date) AS last_date, side, count(*) AS day_count,
    arg_max(z_score, abs(z_score)) AS peak_z_score,
    sum((avg_power_output_mw - fleet_mean_power_mw) * expected_reading_count) AS energy_gap_mwh,
    last_date = (SELECT max(event_date) FROM scored) AS is_ongoing
FROM labelled GROUP BY turbine_id, side, run"""

CUMULATIVE_DRIFT_ALARMS = f"""WITH RECURSIVE {build_cleaning_ctes()}, {build_scoring_ctes()},
walk AS (
    SELECT min(event_date) - 1 AS event_date, turbine_id, 0::DOUBLE AS drift_sum FROM scored GROUP BY turbine_id
    UNION ALL
    SELECT s.event_date, s.turbine_id,
        CASE WHEN z_score IS NOT NULL AND completeness_pct >= 50
            THEN greatest(0, if(drift_sum > 4, 0, drift_sum) - z_score - 0.5) ELSE if(drift_sum > 4, 0, drift_sum) END
    FROM walk JOIN scored s ON s.turbine_id = walk.turbine_id AND s.event_date = walk.event_date + 1
)
SELECT *, drift_sum > 4 AS is_alarm,
    count(*) FILTER (drift_sum > 4) OVER (PARTITION BY turbine_id ORDER BY event_date) AS alarm_count
FROM walk SEMI JOIN scored USING (event_date, turbine_id)"""
