"""DuckDB reference queries for the triage jobs."""

from fleet_telemetry.turbines_sql import (
    NEIGHBOUR_CTES,
    WORK_ORDER_CTES,
    WITH_SCORED,
    build_cleaning_ctes,
    build_scoring_ctes,
)

WORST_TURBINES_PER_DAY = f"""{WITH_SCORED}
SELECT event_date,
    (row_number() OVER (PARTITION BY event_date ORDER BY round(avg_power_output_mw, 6), turbine_id))::INT
        AS severity_rank,
    turbine_id, avg_power_output_mw, fleet_mean_power_mw, z_score, completeness_pct
FROM scored WHERE is_anomaly AND z_score < 0 AND completeness_pct >= 75 QUALIFY severity_rank <= 5"""

UNEXPLAINED_ANOMALIES = f"""{WITH_SCORED}, {WORK_ORDER_CTES},
unexplained AS (
    SELECT * FROM scored s WHERE is_anomaly AND z_score < 0 AND NOT EXISTS (
        FROM valid_orders o
        WHERE o.turbine_id = s.turbine_id
            AND started_at < event_date + 1 AND coalesce(ended_at, 'infinity') > event_date
    )
)
SELECT event_date, u.turbine_id, z_score, completeness_pct, work_order_id AS last_work_order_id,
    (event_date - ended_at::DATE)::INT AS days_since_work
FROM unexplained u LEFT JOIN valid_orders o ON o.turbine_id = u.turbine_id AND ended_at <= event_date
QUALIFY row_number() OVER (PARTITION BY event_date, u.turbine_id ORDER BY ended_at DESC, work_order_id DESC) = 1"""

ANOMALY_LINEAGE = f"""{WITH_SCORED}
SELECT event_date, turbine_id, source_file, delivery_id, count(*) AS reading_count,
    count(*) FILTER (power_output_outlier) AS power_outlier_count, max(ingested_at) AS last_ingested_at
FROM cleaned JOIN scored USING (event_date, turbine_id) WHERE is_anomaly AND NOT is_missing_record GROUP BY ALL"""

ANOMALY_INCIDENTS = f"""WITH RECURSIVE {build_cleaning_ctes()}, {build_scoring_ctes()}, {NEIGHBOUR_CTES},
weak AS MATERIALIZED (
    SELECT event_date, turbine_id, row_number() OVER (ORDER BY event_date, turbine_id) AS node
    FROM scored WHERE is_anomaly AND z_score < 0
),
links AS MATERIALIZED (
    SELECT a.node, b.node AS other FROM weak a JOIN weak b USING (turbine_id) WHERE abs(a.event_date - b.event_date) = 1
    UNION ALL
    SELECT a.node, b.node FROM weak a JOIN neighbours USING (turbine_id)
    JOIN weak b ON b.turbine_id = neighbour_id AND b.event_date = a.event_date
),
reach AS (
    SELECT node AS origin, node FROM weak
    UNION
    SELECT origin, other FROM reach JOIN links USING (node) WHERE origin < other
),
members AS (SELECT node, min(origin) AS first_node FROM reach GROUP BY node)
SELECT w.event_date, w.turbine_id, f.event_date AS incident_date, f.turbine_id AS incident_turbine_id,
    count(*) OVER incident AS incident_size, count(DISTINCT w.turbine_id) OVER incident AS incident_turbines
FROM members JOIN weak w USING (node) JOIN weak f ON f.node = first_node WINDOW incident AS (PARTITION BY first_node)"""
