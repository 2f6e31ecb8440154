"""DuckDB SQL reference queries for the sensor checks."""

from fleet_telemetry.turbines_sql import NEIGHBOUR_CTES, WITH_CLEANED

REPORTING_CADENCE = f"""{WITH_CLEANED},
gaps AS (
    SELECT *, (epoch_us(reading_time) - lag(epoch_us(reading_time)) OVER history) // 1000000 AS gap
    FROM survivors WINDOW history AS (PARTITION BY turbine_id ORDER BY reading_time)
)
SELECT turbine_id, count(*) AS time_count,
    count(*) FILTER (reading_time <> date_trunc('hour', reading_time)) AS off_hour_count,
    min(gap) AS min_interval_seconds, quantile_disc(gap, 0.5) AS median_interval_seconds,
    max(gap) AS max_interval_seconds, median_interval_seconds IS NOT DISTINCT FROM 3600 AS is_hourly
FROM gaps GROUP BY turbine_id"""

STUCK_SENSOR_RUNS = f"""{WITH_CLEANED},
measures AS (
    SELECT turbine_id, reading_time, unnest(['wind_speed', 'wind_direction', 'power_output']) AS measure_name,
        unnest([wind_speed, wind_direction::DOUBLE, power_output]) AS stuck_value
    FROM survivors WHERE reading_time = date_trunc('hour', reading_time)
),
labelled AS (
    SELECT *, reading_time - to_hours(
        row_number() OVER (PARTITION BY turbine_id, measure_name, stuck_value ORDER BY reading_time)) AS run
    FROM measures WHERE isfinite(stuck_value) AND NOT (measure_name = 'power_output' AND stuck_value = 0)
)
SELECT turbine_id, measure_name, min(reading_time) AS run_start, max(reading_time) AS run_end,
    count(*) AS reading_count, stuck_value
FROM labelled GROUP BY turbine_id, measure_name, stuck_value, run HAVING count(*) >= 6"""

VANE_OFFSETS = f"""{WITH_CLEANED},
vanes AS (
    SELECT turbine_id, site_id, reading_time, radians(wind_direction_clean_raw) AS angle
    FROM cleaned JOIN turbines USING (turbine_id) WHERE wind_direction_clean_raw IS NOT NULL AND site_id IS NOT NULL
),
differences AS (
    SELECT *, sum(sin(angle)) OVER rest AS y, sum(cos(angle)) OVER rest AS x, angle - atan2(y, x) AS difference
    FROM vanes
    WINDOW rest AS (
        PARTITION BY site_id, reading_time
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
    QUALIFY count(*) OVER rest >= 2 AND sqrt(x * x + y * y) >= 1e-6
),
means AS (
    SELECT turbine_id, site_id, count(*) AS hour_count, avg(sin(difference)) AS y, avg(cos(difference)) AS x
    FROM differences GROUP BY ALL
)
SELECT turbine_id, site_id, hour_count,
    CASE WHEN sqrt(x * x + y * y) >= 1e-6 THEN degrees(atan2(if(abs(y) < 1e-9, 0, y), x)) END AS offset_degrees,
    sqrt(x * x + y * y) AS steadiness
FROM means"""

NEIGHBOUR_CORRELATION = f"""{WITH_CLEANED}, {NEIGHBOUR_CTES},
measured AS (SELECT turbine_id, reading_time, power_output_clean_raw AS mw FROM cleaned WHERE mw IS NOT NULL),
shared AS (
    SELECT n.turbine_id, neighbour_id, count(*) AS hours,
        CASE WHEN hours >= 24 AND min(a.mw) < max(a.mw) AND min(b.mw) < max(b.mw) THEN corr(a.mw, b.mw) END AS pearson
    FROM neighbours n JOIN measured a USING (turbine_id)
    JOIN measured b ON b.turbine_id = neighbour_id AND b.reading_time = a.reading_time
    GROUP BY n.turbine_id, neighbour_id
)
SELECT turbine_id, neighbour_id, distance_m, coalesce(hours, 0) AS shared_hours, pearson AS correlation
FROM neighbours LEFT JOIN shared USING (turbine_id, neighbour_id) WHERE turbine_id < neighbour_id"""
