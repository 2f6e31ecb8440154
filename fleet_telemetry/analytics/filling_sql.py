"""DuckDB reference queries for the gap-filling jobs."""

from fleet_telemetry.turbines_sql import NEIGHBOUR_CTES, WITH_CLEANED

RESAMPLE_TO_HOURS = f"""{WITH_CLEANED}
SELECT turbine_id, date_trunc('hour', reading_time) AS hour_start, count(*) AS reading_count,
    avg(wind_speed) FILTER (isfinite(wind_speed) AND wind_speed >= 0) AS avg_wind_speed,
    avg(power_output) FILTER (isfinite(power_output) AND power_output >= 0) AS avg_power_output,
    arg_max(wind_direction, reading_time) FILTER (wind_direction BETWEEN 0 AND 359) AS last_wind_direction
FROM survivors GROUP BY ALL"""

INTERPOLATE_SHORT_GAPS = f"""{WITH_CLEANED},
series AS (
    SELECT turbine_id, reading_time, row_number() OVER (PARTITION BY turbine_id ORDER BY reading_time) AS n,
        unnest(['wind_speed', 'power_output']) AS measure_name,
        unnest([wind_speed_clean_raw, power_output_clean_raw]) AS masked
    FROM cleaned
),
anchors AS (FROM series WHERE masked IS NOT NULL)
SELECT g.turbine_id, g.reading_time, g.measure_name,
    coalesce(b.n, (SELECT count(*) + 1 FROM spine)) - coalesce(a.n, 0) - 1 AS gap_hours,
    CASE WHEN b.n - a.n <= 7 THEN a.masked + (b.masked - a.masked) * (g.n - a.n) / (b.n - a.n) END AS filled_value
FROM (FROM series WHERE masked IS NULL) g
ASOF LEFT JOIN anchors a ON a.turbine_id = g.turbine_id AND a.measure_name = g.measure_name AND a.n < g.n
ASOF LEFT JOIN anchors b ON b.turbine_id = g.turbine_id AND b.measure_name = g.measure_name AND b.n > g.n"""

NEAREST_DIRECTION_FILL = f"""{WITH_CLEANED},
donors AS (FROM cleaned WHERE wind_direction_clean_raw IS NOT NULL),
sides AS (
    SELECT g.turbine_id, g.reading_time, g.wind_direction_clean,
        a.wind_direction AS earlier, date_diff('hour', g.reading_time, a.reading_time) AS back,
        b.wind_direction AS later, date_diff('hour', g.reading_time, b.reading_time) AS ahead,
        coalesce(-back <= ahead, ahead IS NULL) AS use_earlier
    FROM (FROM cleaned WHERE wind_direction_clean_raw IS NULL) g
    ASOF LEFT JOIN donors a ON a.turbine_id = g.turbine_id AND a.reading_time < g.reading_time
    ASOF LEFT JOIN donors b ON b.turbine_id = g.turbine_id AND b.reading_time > g.reading_time
)
SELECT turbine_id, reading_time, if(use_earlier, earlier, later) AS nearest_direction,
    if(use_earlier, back, ahead) AS offset_hours, wind_direction_clean AS carried_direction
FROM sides"""

NEIGHBOUR_WIND_FILL = f"""{WITH_CLEANED}, {NEIGHBOUR_CTES}
SELECT g.turbine_id, g.reading_time, count(d.wind_speed_clean_raw) AS donor_count,
    avg(d.wind_speed_clean_raw) AS neighbour_wind_speed,
    coalesce(neighbour_wind_speed, g.wind_speed_clean) AS filled_wind_speed
FROM (FROM cleaned WHERE wind_speed_clean_raw IS NULL) g LEFT JOIN neighbours USING (turbine_id)
LEFT JOIN cleaned d ON d.turbine_id = neighbour_id AND d.reading_time = g.reading_time
GROUP BY g.turbine_id, g.reading_time, g.wind_speed_clean"""

IMPUTATION_BACKTEST = f"""{WITH_CLEANED},
trials AS (
    SELECT turbine_id, power_output_clean_raw AS mw, lag(mw) OVER history AS earlier, lead(mw) OVER history AS later,
        list_sort(list(mw) FILTER (mw IS NOT NULL) OVER rest_of_day) AS rest
    FROM cleaned
    WINDOW history AS (PARTITION BY turbine_id ORDER BY reading_time),
        rest_of_day AS (
            PARTITION BY turbine_id, event_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        )
    QUALIFY mw + earlier + later IS NOT NULL
)
SELECT turbine_id, count(*) AS trial_count, avg(abs(mw - rest[(len(rest) + 1) // 2])) AS day_median_mae,
    avg(abs(mw - earlier)) AS carry_mae, avg(abs(mw - (earlier + later) / 2)) AS midpoint_mae
FROM trials GROUP BY turbine_id"""
