"""DuckDB SQL reference queries for each refresh stage."""

from fleet_telemetry.turbines_sql import PARSING_CTES, WITH_CLEANED, WITH_SCORED

_FIELDS = "reading_time, turbine_id, wind_speed, wind_direction, power_output"
_BASELINE_COLUMNS = "avg_power_output_mw, fleet_mean_power_mw, fleet_stddev_power_mw"
_BOUND_COLUMNS = "anomaly_lower_bound_mw, anomaly_upper_bound_mw"
_LINEAR_MEASURES = ("wind_speed", "power_output")
_DIRECTION_MEASURES = ("wind_direction",)


def _hourly_query(measures: tuple[str, ...], *suffixes: str) -> str:
    columns = ", ".join(measure + suffix for measure in measures for suffix in suffixes)
    return f"{WITH_CLEANED} SELECT turbine_id, reading_time, {columns} FROM cleaned"


def _daily_query(columns: str) -> str:
    return f"{WITH_SCORED} SELECT event_date, turbine_id, {columns} FROM scored"


CSV_SCAN = f"WITH {PARSING_CTES} SELECT {_FIELDS} FROM parsed WHERE is_data"
SOURCE_LINEAGE = (
    f"WITH {PARSING_CTES} SELECT {_FIELDS}, source_file FROM parsed WHERE is_data"
)
REQUIRE_KEYS = f"{WITH_CLEANED} SELECT * FROM keyed"
DEDUPE_BY_KEY = f"{WITH_CLEANED} SELECT * FROM survivors"
TIME_BOUNDS = f"{WITH_CLEANED} SELECT min(reading_time) AS first_time, max(reading_time) AS last_time FROM keyed"
TIME_SPINE = f"{WITH_CLEANED} SELECT * FROM spine"
ENTITY_ROSTER = f"{WITH_CLEANED} SELECT DISTINCT turbine_id FROM keyed"
EXPECTED_GRID = f"{WITH_CLEANED} SELECT * FROM grid"
MARK_GAPS = f"""{WITH_CLEANED}
SELECT turbine_id, reading_time, wind_speed, wind_direction, power_output, source_file, is_missing_record FROM slots"""
ASSIGN_PERIOD = f"{WITH_CLEANED} SELECT turbine_id, reading_time, event_date FROM slots"

ENTITY_QUARTILES = f"{WITH_CLEANED} SELECT * FROM quartiles"
ATTACH_QUARTILES = _hourly_query(_LINEAR_MEASURES, "", "_q1", "_q3")
IQR_FENCES = f"{WITH_CLEANED} SELECT * FROM fences"
FLAG_IQR_OUTLIERS = _hourly_query(
    _LINEAR_MEASURES, "", "_lower_fence", "_upper_fence", "_outlier"
)
FLAG_OUT_OF_RANGE = _hourly_query(_DIRECTION_MEASURES, "", "_outlier")
MASK_FLAGGED = _hourly_query(
    _LINEAR_MEASURES + _DIRECTION_MEASURES, "", "_outlier", "_clean_raw"
)

PERIOD_MEDIANS = f"""{WITH_CLEANED}
SELECT DISTINCT turbine_id, event_date, wind_speed_period_median, power_output_period_median FROM cleaned"""
ENTITY_MEDIANS = f"""{WITH_CLEANED}
SELECT DISTINCT turbine_id, wind_speed_entity_median, power_output_entity_median FROM cleaned"""
ATTACH_MEDIANS = _hourly_query(
    _LINEAR_MEASURES, "_clean_raw", "_period_median", "_entity_median"
)
IMPUTE_MEDIAN = _hourly_query(_LINEAR_MEASURES, "_clean_raw", "_clean")
FORWARD_FILL = _hourly_query(_DIRECTION_MEASURES, "_clean_raw", "_previous")
BACKWARD_FILL = _hourly_query(_DIRECTION_MEASURES, "_clean_raw", "_next")
IMPUTE_CARRY = _hourly_query(_DIRECTION_MEASURES, "_clean_raw", "_clean")
FLAG_IMPUTED = _hourly_query(_LINEAR_MEASURES + _DIRECTION_MEASURES, "_imputed")

PERIOD_STATS = _daily_query(
    "min_power_output_mw, max_power_output_mw, avg_power_output_mw, stddev_power_output_mw"
)
QUALITY_COUNTS = _daily_query(
    "expected_reading_count, observed_reading_count, imputed_power_reading_count, power_outlier_reading_count"
)
COMPLETENESS = _daily_query(
    "expected_reading_count, observed_reading_count, completeness_pct"
)

PEER_BASELINE = f"""{WITH_SCORED}
SELECT event_date, count(avg_power_output_mw) AS peer_count, avg(avg_power_output_mw) AS peer_mean,
    stddev_samp(avg_power_output_mw) AS peer_stddev
FROM summary GROUP BY event_date"""
ATTACH_PEER_BASELINE = _daily_query(_BASELINE_COLUMNS)
SIGMA_BOUNDS = _daily_query(f"{_BASELINE_COLUMNS}, {_BOUND_COLUMNS}")
Z_SCORE = _daily_query(f"{_BASELINE_COLUMNS}, z_score")
FLAG_PEER_ANOMALIES = _daily_query(f"avg_power_output_mw, {_BOUND_COLUMNS}, is_anomaly")

SINK_READINGS = f"""{WITH_CLEANED}
SELECT event_date, count(*) AS row_count, count(*) FILTER (is_missing_record) AS missing_count,
    sum(power_output_clean) AS energy_mwh
FROM cleaned GROUP BY event_date"""
SINK_SUMMARY = f"""{WITH_SCORED}
SELECT event_date, count(*) AS row_count, count(*) FILTER (is_anomaly) AS anomaly_count,
    sum(observed_reading_count)::BIGINT AS observed_count
FROM scored GROUP BY event_date"""
