"""DuckDB SQL reference query for the layered load's line reconciliation."""

from fleet_telemetry.turbines_sql import (
    ORDER_BY_VALUE,
    PARSING_CTES,
    build_cleaning_ctes,
)

LAYERED_LOAD = f"""WITH {PARSING_CTES}, {build_cleaning_ctes("ingested", f"{ORDER_BY_VALUE}, line_no")},
fates AS (
    SELECT source_file,
        CASE WHEN NOT parsed.is_data THEN 'skipped'
            WHEN parsed.reading_time IS NULL OR parsed.turbine_id IS NULL THEN 'keyless'
            WHEN survivors.line_no IS NULL THEN 'duplicate'
            WHEN parsed.reading_time NOT IN (FROM spine) THEN 'off_grid'
            ELSE 'published' END AS fate
    FROM parsed LEFT JOIN survivors USING (source_file, line_no)
)
SELECT source_file, count(*) AS line_count,
    count(*) FILTER (fate = 'skipped') AS skipped_lines, count(*) FILTER (fate = 'keyless') AS keyless_lines,
    count(*) FILTER (fate = 'duplicate') AS duplicate_lines, count(*) FILTER (fate = 'off_grid') AS off_grid_lines,
    count(*) FILTER (fate = 'published') AS published_rows
FROM fates GROUP BY source_file"""
