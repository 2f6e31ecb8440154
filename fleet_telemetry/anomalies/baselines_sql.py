"""DuckDB reference queries for the alternative baseline jobs."""

from fleet_telemetry.turbines_sql import (
    MODEL_KEY_EXPR,
    WITH_CLEANED,
    WITH_SCORED,
    z_score,
)

_PEER_SCORE_COLUMNS = f"""
    {z_score("avg_power_output_mw", "peer_mean_mw", "peer_stddev_mw")} AS z_score, abs(z_score) > 2 AS is_anomaly"""

SITE_PEER_ANOMALIES = f"""{WITH_SCORED},
days AS (
    SELECT event_date, turbine_id, site_id, {MODEL_KEY_EXPR} AS model_key, avg_power_output_mw
    FROM summary LEFT JOIN turbines USING (turbine_id)
),
peers AS (
    SELECT event_date, site_id, model_key, count(avg_power_output_mw) AS n, avg(avg_power_output_mw) AS peer_mean_mw,
        stddev_samp(avg_power_output_mw) AS peer_stddev_mw
    FROM days GROUP BY ALL
)
SELECT days.*, coalesce(n, 0) AS peer_count, peer_mean_mw, peer_stddev_mw, {_PEER_SCORE_COLUMNS}
FROM days LEFT JOIN peers USING (event_date, site_id, model_key)"""

LEAVE_ONE_OUT_ANOMALIES = f"""{WITH_SCORED},
days AS (
    SELECT event_date, turbine_id, site_id, avg_power_output_mw FROM summary JOIN turbines USING (turbine_id)
    WHERE site_id IS NOT NULL AND avg_power_output_mw IS NOT NULL
),
compared AS (
    SELECT own.*, count(other.turbine_id) AS peer_count, avg(other.avg_power_output_mw) AS peer_mean_mw,
        stddev_samp(other.avg_power_output_mw) AS spread
    FROM days own LEFT JOIN days other
        ON other.event_date = own.event_date AND other.site_id = own.site_id AND other.turbine_id <> own.turbine_id
    GROUP BY ALL
)
SELECT * EXCLUDE (spread), if(spread < 1e-6, 0, spread) AS peer_stddev_mw, {_PEER_SCORE_COLUMNS} FROM compared"""

ROBUST_FLEET_ANOMALIES = f"""{WITH_SCORED},
centred AS (
    SELECT event_date, turbine_id, avg_power_output_mw,
        quantile_disc(avg_power_output_mw, 0.5) OVER (PARTITION BY event_date) AS fleet_median_mw
    FROM summary WHERE avg_power_output_mw IS NOT NULL
)
SELECT *, quantile_disc(abs(avg_power_output_mw - fleet_median_mw), 0.5) OVER (PARTITION BY event_date) AS fleet_mad_mw,
    0.6745 * {z_score("avg_power_output_mw", "fleet_median_mw", "fleet_mad_mw")} AS robust_score,
    abs(robust_score) > 3.5 AS is_anomaly
FROM centred"""

_CLIPPING_CTES = ",".join(f"""
    clipped_{iteration} AS (
        SELECT event_date, turbine_id, mw,
            coalesce(removed, CASE WHEN spread > 1e-9 AND abs(mw - mean) > 2 * spread THEN {iteration} END) AS removed
        FROM (
            SELECT *, avg(mw) FILTER (removed IS NULL) OVER (PARTITION BY event_date) AS mean,
                stddev_samp(mw) FILTER (removed IS NULL) OVER (PARTITION BY event_date) AS spread
            FROM clipped_{iteration - 1}
        )
    )""" for iteration in range(1, 11))

SIGMA_CLIPPED_ANOMALIES = f"""{WITH_SCORED},
clipped_0 AS (
    SELECT event_date, turbine_id, avg_power_output_mw AS mw, NULL::INT AS removed FROM summary WHERE mw IS NOT NULL
), {_CLIPPING_CTES}
SELECT event_date, turbine_id, removed AS removed_in_round, removed IS NOT NULL AS is_anomaly,
    count(*) FILTER (removed IS NULL) OVER one_date AS clipped_count,
    avg(mw) FILTER (removed IS NULL) OVER one_date AS clipped_mean_mw,
    stddev_samp(mw) FILTER (removed IS NULL) OVER one_date AS clipped_stddev_mw
FROM clipped_10 WINDOW one_date AS (PARTITION BY event_date)"""

ROLLING_24H_ANOMALIES = f"""{WITH_CLEANED},
rolling AS (
    SELECT turbine_id, reading_time, avg(power_output_clean) OVER trail AS rolling_avg_mw FROM cleaned
    WINDOW trail AS (PARTITION BY turbine_id ORDER BY reading_time ROWS 23 PRECEDING)
    QUALIFY count(power_output_clean) OVER trail = 24
)
SELECT *, avg(rolling_avg_mw) OVER one_hour AS fleet_mean_mw,
    stddev_samp(rolling_avg_mw) OVER one_hour AS fleet_stddev_mw,
    {z_score("rolling_avg_mw", "fleet_mean_mw", "fleet_stddev_mw")} AS z_score, abs(z_score) > 2 AS is_anomaly
FROM rolling WINDOW one_hour AS (PARTITION BY reading_time)"""

MEASURED_ONLY_ANOMALIES = f"""{WITH_SCORED},
measured AS (
    SELECT event_date, turbine_id, count(power_output_clean_raw) AS measured_count,
        CASE WHEN measured_count >= 12 THEN avg(power_output_clean_raw) END AS measured_avg_mw
    FROM cleaned GROUP BY event_date, turbine_id
),
peers AS (
    SELECT event_date, avg(measured_avg_mw) AS mean, stddev_samp(measured_avg_mw) AS spread FROM measured GROUP BY ALL
)
SELECT measured.*,
    CASE WHEN measured_avg_mw IS NOT NULL THEN {z_score("measured_avg_mw", "mean", "spread")} END AS measured_z_score,
    CASE WHEN measured_avg_mw IS NULL THEN 'unknown'
        WHEN is_anomaly AND abs(measured_z_score) > 2 THEN 'confirmed' WHEN is_anomaly THEN 'created'
        WHEN abs(measured_z_score) > 2 THEN 'hidden' ELSE 'normal' END AS verdict
FROM measured JOIN peers USING (event_date) JOIN scored USING (event_date, turbine_id)"""
