"""DuckDB SQL reference queries for the incremental jobs."""

from fleet_telemetry.turbines_sql import (
    WITH_SCORED,
    build_cleaning_ctes,
    build_scoring_ctes,
)

INCREMENTAL_REFRESH = f"{WITH_SCORED} SELECT * FROM scored"

LATE_DATA_RESTATEMENT = f"""
WITH on_time AS (SELECT * FROM turbine_readings WHERE ingested_at <= reading_time + INTERVAL 36 HOUR),
earlier AS (WITH {build_cleaning_ctes("on_time")}, {build_scoring_ctes()} SELECT * FROM scored),
later AS ({WITH_SCORED} SELECT * FROM scored)
SELECT event_date, turbine_id,
    earlier.observed_reading_count AS observed_before, later.observed_reading_count AS observed_after,
    earlier.avg_power_output_mw AS avg_before_mw, later.avg_power_output_mw AS avg_after_mw,
    earlier.is_anomaly AS anomaly_before, later.is_anomaly AS anomaly_after
FROM earlier FULL JOIN later USING (event_date, turbine_id)
WHERE observed_before IS DISTINCT FROM observed_after OR anomaly_before IS DISTINCT FROM anomaly_after"""
