"""DuckDB SQL reference queries for the outage jobs."""

from fleet_telemetry.turbines_sql import WORK_ORDER_CTES, WITH_CLEANED

_WITH_MISSING = f"""{WITH_CLEANED},
missing AS (
    SELECT turbine_id, reading_time,
        reading_time - to_hours(row_number() OVER (PARTITION BY turbine_id ORDER BY reading_time)) AS run
    FROM slots WHERE is_missing_record
)"""

OUTAGE_INTERVALS = f"""{_WITH_MISSING},
ends AS (SELECT min(reading_time) AS first_slot, max(reading_time) AS last_slot FROM spine)
SELECT turbine_id, min(reading_time) AS outage_start, max(reading_time) AS outage_end, count(*) AS missing_hours,
    CASE WHEN outage_start = first_slot AND outage_end = last_slot THEN 'whole'
        WHEN outage_start = first_slot THEN 'leading' WHEN outage_end = last_slot THEN 'trailing'
        ELSE 'inner' END AS placement
FROM missing, ends GROUP BY turbine_id, run, first_slot, last_slot"""

EXPLAIN_OUTAGES = f"""{_WITH_MISSING}, {WORK_ORDER_CTES}
SELECT m.turbine_id, min(reading_time) AS outage_start, count(DISTINCT reading_time) AS missing_hours,
    count(DISTINCT reading_time) FILTER (work_order_id IS NOT NULL) AS covered_hours,
    count(DISTINCT work_order_id) AS order_count, min(work_order_id) AS first_work_order_id
FROM missing m LEFT JOIN valid_orders o
    ON o.turbine_id = m.turbine_id AND started_at <= reading_time AND reading_time < coalesce(ended_at, 'infinity')
GROUP BY m.turbine_id, run"""

SERVICE_COMPLETENESS = f"""{WITH_CLEANED},
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(reading_time) - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR,
        max(reading_time), INTERVAL 1 HOUR)) AS reading_time
    FROM keyed
),
due AS (
    SELECT turbine_id, reading_time FROM turbines, hours
    WHERE reading_time::DATE BETWEEN coalesce(in_service_from, '-infinity') AND coalesce(in_service_to, 'infinity')
),
seen AS (SELECT turbine_id, reading_time FROM survivors SEMI JOIN hours USING (reading_time)),
counts AS (
    SELECT turbine_id, count(due.reading_time) AS expected, count(seen.reading_time) AS reported,
        count(*) FILTER (due.reading_time = seen.reading_time) AS observed
    FROM due FULL JOIN seen USING (turbine_id, reading_time) GROUP BY ALL
)
SELECT turbine_id, coalesce(expected, 0) AS expected_hours, coalesce(observed, 0) AS observed_hours,
    coalesce(reported - observed, 0) AS unexpected_hours, observed / nullif(expected, 0) AS completeness,
    CASE WHEN turbine_id NOT IN (SELECT turbine_id FROM turbines) THEN 'unregistered'
        WHEN turbine_id NOT IN (SELECT turbine_id FROM keyed) THEN 'silent' ELSE 'reporting' END AS status
FROM (SELECT turbine_id FROM turbines UNION SELECT turbine_id FROM keyed) LEFT JOIN counts USING (turbine_id)"""
