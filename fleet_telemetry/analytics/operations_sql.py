"""DuckDB reference queries for the fleet operations jobs."""

from fleet_telemetry.turbines_sql import WORK_ORDER_CTES, WITH_CLEANED, WITH_SCORED

_WITH_RATIOS = f"""{WITH_SCORED},
ratios AS (
    SELECT event_date, turbine_id, avg_power_output_mw / fleet_mean_power_mw AS ratio,
        (event_date - DATE '2024-01-01') / 30 AS age
    FROM scored WHERE completeness_pct >= 50 AND fleet_mean_power_mw > 1e-9 AND avg_power_output_mw IS NOT NULL
)"""

TURBINE_AVAILABILITY = f"""{WITH_CLEANED},
hours AS (SELECT *, wind_speed_clean_raw AS speed, if(power_output = 0, 0, power_output_clean_raw) AS mw FROM cleaned)
SELECT turbine_id, date_trunc('month', event_date)::DATE AS month_start, count(mw) FILTER (speed >= 5) AS windy_hours,
    count(*) FILTER (speed >= 5 AND mw = 0) AS standstill_hours, count(*) - count(speed + mw) AS unknown_hours,
    avg((mw > 0)::INT) FILTER (speed >= 5) AS availability
FROM hours GROUP BY ALL"""

DEGRADATION_TRENDS = f"""{_WITH_RATIOS},
running AS (SELECT * FROM ratios WHERE ratio > 0.05),
fits AS (
    SELECT turbine_id, regr_slope(ratio, age) AS slope, regr_intercept(ratio, age) AS intercept
    FROM running GROUP BY turbine_id HAVING count(*) >= 14
),
sides AS (
    SELECT turbine_id, cut.age AS cut_age, var_pop(one.ratio) * count(*) AS squares
    FROM running one JOIN running cut USING (turbine_id) GROUP BY turbine_id, cut.age, one.age <= cut.age
),
steps AS (
    SELECT turbine_id, min(squares) AS step_squares
    FROM (SELECT turbine_id, sum(squares) AS squares FROM sides GROUP BY turbine_id, cut_age) GROUP BY turbine_id
)
SELECT turbine_id, count(*) AS day_count, avg(ratio) AS mean_ratio, slope AS change_per_30_days,
    sqrt(sum((ratio - intercept - slope * age) ** 2) / (count(*) - 2) / regr_sxx(ratio, age)) AS standard_error,
    coalesce(slope + 3 * standard_error < -1e-9 AND sum((ratio - intercept - slope * age) ** 2) < step_squares, false)
        AS is_degrading
FROM running JOIN steps USING (turbine_id) LEFT JOIN fits USING (turbine_id) GROUP BY turbine_id, slope, step_squares"""

MAINTENANCE_EFFECTS = f"""{_WITH_RATIOS}, {WORK_ORDER_CTES},
finished AS (
    SELECT work_order_id, turbine_id, started_at::DATE AS start_date, ended_at::DATE AS end_date
    FROM valid_orders WHERE ended_at IS NOT NULL
)
SELECT finished.*,
    avg(ratio) FILTER (start_date - ratios.event_date BETWEEN 1 AND 7 AND a.event_date IS NOT NULL) AS ratio_before,
    avg(ratio) FILTER (ratios.event_date - end_date BETWEEN 1 AND 7 AND b.event_date IS NOT NULL) AS ratio_after,
    ratio_after - ratio_before AS ratio_gain
FROM finished LEFT JOIN ratios USING (turbine_id)
LEFT JOIN fleet a ON a.event_date = start_date LEFT JOIN fleet b ON b.event_date = end_date
GROUP BY work_order_id, finished.turbine_id, start_date, end_date"""

SITE_POWER_RAMPS = f"""{WITH_CLEANED},
changes AS (
    SELECT site_id, b.event_date, sum(b.power_output_clean_raw - a.power_output_clean_raw) AS mw
    FROM cleaned a JOIN cleaned b ON b.turbine_id = a.turbine_id AND b.reading_time = a.reading_time + INTERVAL 1 HOUR
    JOIN turbines ON turbines.turbine_id = a.turbine_id
    WHERE site_id IS NOT NULL GROUP BY site_id, b.event_date, b.reading_time HAVING mw IS NOT NULL
)
SELECT site_id, event_date, count(*) AS hour_count, max(greatest(mw, 0)) AS largest_rise_mw,
    max(greatest(-mw, 0)) AS largest_fall_mw, avg(abs(mw)) AS mean_swing_mw
FROM changes GROUP BY ALL"""
