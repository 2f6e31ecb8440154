"""DuckDB SQL reference queries for the delivery checks."""

from fleet_telemetry.turbines_sql import WITH_CLEANED

QUARANTINE_CONFLICTING_DUPLICATES = f"""{WITH_CLEANED}
SELECT turbine_id, reading_time, min(ingest_seq) AS first_ingest_seq, wind_speed, wind_direction, power_output,
    count(DISTINCT ingest_seq) AS send_count, count(*) OVER (PARTITION BY turbine_id, reading_time) AS variant_count
FROM keyed GROUP BY turbine_id, reading_time, wind_speed, wind_direction, power_output QUALIFY variant_count > 1"""

RECONCILE_DELIVERIES = """
WITH loaded AS (SELECT delivery_id, count(DISTINCT ingest_seq) AS row_count FROM turbine_readings GROUP BY ALL)
SELECT delivery_id, source_file, declared_rows, coalesce(row_count, 0) AS loaded_rows,
    loaded_rows - declared_rows AS difference,
    CASE WHEN listed.delivery_id IS NULL THEN 'unlisted' WHEN declared_rows IS NULL THEN 'undeclared'
        WHEN difference = 0 THEN 'ok' WHEN loaded_rows = 0 THEN 'lost' WHEN difference < 0 THEN 'short'
        ELSE 'surplus' END AS status
FROM (SELECT DISTINCT * FROM file_deliveries) listed FULL JOIN loaded USING (delivery_id)"""

ARRIVAL_LATENCY = f"""{WITH_CLEANED},
delays AS (
    SELECT source_file, list_sort(list(floor((epoch_us(ingested_at) - epoch_us(reading_time)) / 1e6)::BIGINT)) AS sorted
    FROM survivors GROUP BY source_file
)
SELECT source_file, len(sorted) AS reading_count, sorted[(reading_count + 1) // 2] AS median_delay_seconds,
    sorted[(95 * reading_count + 99) // 100] AS p95_delay_seconds, sorted[-1] AS max_delay_seconds,
    len(list_filter(sorted, lambda delay: delay > 36 * 3600)) AS late_count,
    late_count * 20 <= reading_count AS meets_target
FROM delays"""

SOURCE_GROUP_VIOLATIONS = f"""{WITH_CLEANED},
stays AS (
    SELECT turbine_id, source_file, count(DISTINCT reading_time) AS reading_count,
        min(reading_time) AS first_time, max(reading_time) AS last_time
    FROM keyed GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY turbine_id ORDER BY reading_count DESC, first_time, source_file) = 1 AS is_home
FROM stays QUALIFY count(*) OVER (PARTITION BY turbine_id) > 1"""
