"""DuckDB reference queries for the correction jobs."""

from fleet_telemetry.turbines_sql import (
    ORDER_BY_VALUE,
    CLEANED_COLUMNS,
    EDIT_CTES,
    PARSING_CTES,
    WITH_SCORED,
    build_cleaning_ctes,
    build_apply_edits_query,
    build_scoring_ctes,
)

_AFTER_DELETIONS = "SELECT * FROM turbine_readings ANTI JOIN deletions USING (turbine_id, reading_time)"

DELETE_BY_KEYS = f"WITH {EDIT_CTES} {_AFTER_DELETIONS}"

PATCH_BY_KEYS = f"WITH {EDIT_CTES} SELECT * EXCLUDE (last_edit_id) FROM ({build_apply_edits_query('turbine_readings')})"

REFRESH_AFTER_EDITS = f"""WITH {EDIT_CTES}, kept AS ({_AFTER_DELETIONS}), edited AS ({build_apply_edits_query("kept")}),
{build_cleaning_ctes("edited")}, {build_scoring_ctes()} SELECT * FROM scored"""

EDIT_AND_RELOAD_FEEDS = f"""WITH {PARSING_CTES}, {EDIT_CTES},
kept AS (SELECT * FROM ingested ANTI JOIN deletions USING (turbine_id, reading_time)), edited AS ({build_apply_edits_query("kept")}),
{build_cleaning_ctes("edited", ORDER_BY_VALUE)} SELECT {CLEANED_COLUMNS} FROM cleaned"""

BACKFILL_DATE_RANGE = f"""
SELECT *, 1 AS revision FROM ({WITH_SCORED} SELECT * FROM scored)
WHERE event_date NOT BETWEEN DATE '2024-03-11' AND DATE '2024-03-17'
UNION ALL
SELECT *, 2 FROM ({REFRESH_AFTER_EDITS}) WHERE event_date BETWEEN DATE '2024-03-11' AND DATE '2024-03-17'"""
