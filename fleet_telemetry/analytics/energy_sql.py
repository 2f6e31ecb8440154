"""DuckDB reference queries for the energy jobs."""

from fleet_telemetry.turbines_sql import MODEL_KEY_EXPR, WITH_CLEANED

_WITH_MEASURED = f"""{WITH_CLEANED},
measured AS (
    SELECT turbine_id, event_date, wind_speed_clean_raw AS speed, power_output_clean_raw AS mw,
        floor(speed * 2) / 2 AS bin_start
    FROM cleaned WHERE speed IS NOT NULL AND mw IS NOT NULL
)"""

ENERGY_ROLLUP = f"""{WITH_CLEANED},
scoped AS (
    SELECT *, unnest(['turbine', if(site_id IS NULL, 'unassigned', 'site'), 'fleet']) AS scope,
        unnest([turbine_id, coalesce(site_id, 0), 0]) AS scope_id
    FROM cleaned LEFT JOIN turbines USING (turbine_id)
)
SELECT date_trunc('month', event_date)::DATE AS month_start, scope, scope_id,
    count(DISTINCT turbine_id) AS turbine_count,
    coalesce(sum(power_output_clean) FILTER (NOT power_output_imputed), 0) AS measured_mwh,
    coalesce(sum(power_output_clean) FILTER (power_output_imputed), 0) AS imputed_mwh
FROM scoped GROUP BY ALL"""

POWER_CURVES = f"""{_WITH_MEASURED}
SELECT turbine_id, bin_start, count(*) AS hour_count, avg(speed) AS avg_wind_speed, avg(mw) AS avg_power_mw,
    quantile_disc(mw, 0.5) AS median_power_mw, stddev_samp(mw) AS stddev_power_mw
FROM measured GROUP BY ALL"""

LOST_ENERGY = f"""{_WITH_MEASURED},
modelled AS (
    SELECT *, {MODEL_KEY_EXPR} AS model_key, quantile_disc(mw, 0.5) OVER (PARTITION BY model_key, bin_start) AS expected
    FROM measured JOIN turbines USING (turbine_id) WHERE model_key IS NOT NULL
)
SELECT event_date, turbine_id, model_key, count(*) AS hour_count, sum(mw) AS actual_mwh,
    sum(expected) AS expected_mwh, sum(greatest(expected - mw, 0)) AS lost_mwh
FROM modelled GROUP BY ALL"""

WIND_ROSE = f"""{WITH_CLEANED},
used AS (
    SELECT *, (wind_direction_clean_raw + 15) // 30 % 12 * 30 AS sector_degrees
    FROM cleaned JOIN turbines USING (turbine_id)
    WHERE wind_direction_clean_raw IS NOT NULL AND wind_speed_clean_raw IS NOT NULL AND site_id IS NOT NULL
),
sectors AS (
    SELECT site_id, count(*) AS site_hours, unnest(range(0, 360, 30))::INT AS sector_degrees FROM used GROUP BY site_id
)
SELECT site_id, sector_degrees, count(turbine_id) AS hour_count, hour_count / site_hours AS share,
    avg(wind_speed_clean_raw) AS avg_wind_speed, avg(power_output_clean_raw) AS avg_power_mw
FROM sectors LEFT JOIN used USING (site_id, sector_degrees) GROUP BY site_id, sector_degrees, site_hours"""
