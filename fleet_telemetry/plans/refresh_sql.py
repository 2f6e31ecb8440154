"""DuckDB SQL reference queries for the refresh jobs."""

from fleet_telemetry.turbines_sql import (
    ORDER_BY_VALUE,
    CLEANED_COLUMNS,
    PARSING_CTES,
    WITH_CLEANED,
    WITH_SCORED,
    build_cleaning_ctes,
    build_scoring_ctes,
)

FULL_REFRESH = f"WITH {PARSING_CTES}, {build_cleaning_ctes('ingested', ORDER_BY_VALUE)}, {build_scoring_ctes()} SELECT * FROM scored"

INGEST_CSV_FILES = f"""WITH {PARSING_CTES}
SELECT reading_time, turbine_id, wind_speed, wind_direction, power_output, source_file FROM ingested"""

CLEAN_READINGS = f"{WITH_CLEANED} SELECT {CLEANED_COLUMNS} FROM cleaned"

_FIRST = "TIMESTAMP '2024-02-22 00:00:00'"
_LAST = "TIMESTAMP '2024-04-03 23:00:00'"

BOUNDED_CLEAN_READINGS = f"""WITH inside AS (
    FROM (SELECT *, 0 AS origin FROM turbine_readings UNION ALL SELECT *, 1 FROM stray_readings)
    WHERE reading_time BETWEEN {_FIRST} AND {_LAST}
), {build_cleaning_ctes("inside", "ingest_seq, origin", span=f"{_FIRST}, {_LAST}")} SELECT {CLEANED_COLUMNS} FROM cleaned"""

SCORED_DAILY_SUMMARY = f"{WITH_SCORED} SELECT * FROM scored"

ANOMALY_REPORT = f"""{WITH_SCORED}
SELECT event_date, turbine_id, avg_power_output_mw, fleet_mean_power_mw, z_score, completeness_pct
FROM scored WHERE is_anomaly ORDER BY event_date, turbine_id LIMIT 100"""
