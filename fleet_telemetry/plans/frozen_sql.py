"""DuckDB reference query for the summary with frozen fences. Each date reflects the last load that touched it."""

from fleet_telemetry.turbines_sql import build_scoring_ctes

_IS_OUTLIER = """coalesce(power_output < 0 OR NOT isfinite(power_output) OR power_output < lower_fence_mw
    OR power_output > upper_fence_mw, false)"""

FROZEN_FENCE_REFRESH = f"""
WITH keyed AS (
    SELECT *, reading_time::DATE AS event_date, date_trunc('month', reading_time) AS month_start,
        greatest(ingested_at::DATE, DATE '2024-03-31') AS loaded
    FROM turbine_readings WHERE turbine_id IS NOT NULL AND reading_time IS NOT NULL
),
seen AS (SELECT turbine_id, min(loaded) AS first_seen FROM keyed GROUP BY ALL),
built AS (
    SELECT turbine_id, month_start, event_date, min(loaded) AS first_built
    FROM seen JOIN (SELECT DISTINCT month_start, event_date, loaded FROM keyed) ON loaded >= first_seen GROUP BY ALL
),
basis AS (
    SELECT turbine_id, frozen.month_start, power_output
    FROM (SELECT turbine_id, month_start, min(first_built) AS frozen_at FROM built GROUP BY ALL) frozen
    JOIN keyed USING (turbine_id)
    WHERE loaded <= frozen_at AND reading_time = date_trunc('hour', reading_time)
    QUALIFY row_number() OVER (PARTITION BY turbine_id, frozen.month_start, reading_time ORDER BY ingest_seq) = 1
),
fences AS (
    SELECT turbine_id, month_start, quantile_disc(power_output, 0.25) AS q1, quantile_disc(power_output, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence_mw, q3 + 1.5 * (q3 - q1) AS upper_fence_mw
    FROM basis WHERE isfinite(power_output) GROUP BY turbine_id, month_start
),
medians AS (
    SELECT turbine_id, month_start, quantile_disc(power_output, 0.5) AS fallback
    FROM basis JOIN fences USING (turbine_id, month_start) WHERE NOT {_IS_OUTLIER} GROUP BY ALL
),
survivors AS (
    SELECT turbine_id, reading_time, power_output, ingest_seq FROM keyed
    QUALIFY row_number() OVER (PARTITION BY turbine_id, reading_time ORDER BY ingest_seq) = 1
),
masked AS (
    SELECT *, ingest_seq IS NULL AS is_missing_record, {_IS_OUTLIER} AS power_output_outlier,
        if(power_output_outlier, NULL, power_output) AS believed
    FROM (SELECT built.*, event_date + INTERVAL 1 HOUR * step AS reading_time FROM built, range(24) AS steps(step))
    LEFT JOIN survivors USING (turbine_id, reading_time)
    LEFT JOIN fences USING (turbine_id, month_start)
    LEFT JOIN medians USING (turbine_id, month_start)
),
cleaned AS (
    SELECT *, coalesce(believed, quantile_disc(believed, 0.5) OVER (PARTITION BY turbine_id, event_date), fallback)
            AS power_output_clean,
        believed IS NULL AND power_output_clean IS NOT NULL AS power_output_imputed
    FROM masked
), {build_scoring_ctes()}
SELECT * FROM scored
JOIN (SELECT DISTINCT event_date, turbine_id, lower_fence_mw, upper_fence_mw FROM masked) USING (event_date, turbine_id)
"""
