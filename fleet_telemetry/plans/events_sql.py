"""DuckDB reference query for the event series scoring job."""

from fleet_telemetry.turbines_sql import z_score

SCORE_EVENT_SERIES = f"""
WITH kept AS (
    SELECT user_id, time_bucket(INTERVAL 6 HOUR, ts) AS slot, value FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, slot ORDER BY ts, event_id, value NULLS LAST) = 1
),
spine AS (SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 6 HOUR)) AS slot FROM kept),
slots AS (
    SELECT *, kept.slot IS NOT NULL AS observed, date_trunc('week', grid.slot)::DATE AS week_start,
        quantile_disc(value, 0.25) FILTER (isfinite(value)) OVER (PARTITION BY user_id) AS q1,
        quantile_disc(value, 0.75) FILTER (isfinite(value)) OVER (PARTITION BY user_id) AS q3
    FROM (SELECT * FROM (SELECT DISTINCT user_id FROM kept), spine) grid LEFT JOIN kept USING (user_id, slot)
),
flagged AS (
    SELECT *, coalesce(value < 0 OR NOT isfinite(value) OR value < q1 - 3 * (q3 - q1)
        OR value > q3 + 3 * (q3 - q1), false) AS outlier, if(outlier, NULL, value) AS masked
    FROM slots
),
filled AS (
    SELECT *, coalesce(masked, quantile_disc(masked, 0.5) OVER (PARTITION BY user_id, week_start),
        quantile_disc(masked, 0.5) OVER (PARTITION BY user_id)) AS final_value
    FROM flagged
),
weeks AS (
    SELECT user_id, week_start, count(*) AS expected_count, count(*) FILTER (observed) AS observed_count,
        count(*) FILTER (outlier) AS outlier_count, count(final_value) - count(masked) AS imputed_count,
        avg(final_value) AS avg_value
    FROM filled GROUP BY ALL
),
peers AS (SELECT week_start, avg(avg_value) AS peer_mean, stddev_samp(avg_value) AS spread FROM weeks GROUP BY ALL)
SELECT weeks.*, peer_mean, {z_score("avg_value", "peer_mean", "spread")} AS z_score, abs(z_score) > 2 AS is_anomaly
FROM weeks JOIN peers USING (week_start)"""
