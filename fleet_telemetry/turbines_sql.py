"""DuckDB reference SQL for the cleaning and scoring rules, used by the tests to validate the Spark jobs.

Each ``*_sql`` module defines the expected results of its sibling module and is written for clarity, not scale.
"""


def build_cleaning_ctes(
    source: str = "turbine_readings",
    order_by: str = "ingest_seq",
    multiplier: float = 1.5,
    span: str = "min(reading_time), max(reading_time)",
) -> str:
    """Build the CTEs that derive ``cleaned`` from the raw rows in ``source``."""
    return f"""
keyed AS (SELECT * FROM {source} WHERE turbine_id IS NOT NULL AND reading_time IS NOT NULL),
survivors AS (
    SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY turbine_id, reading_time ORDER BY {order_by}) = 1
),
spine AS (
    SELECT unnest(slot_times) AS reading_time
    FROM (SELECT count(*), generate_series({span}, INTERVAL 1 HOUR) AS slot_times FROM keyed)
),
grid AS (SELECT * FROM (SELECT DISTINCT turbine_id FROM keyed), spine),
slots AS (
    SELECT *, survivors.turbine_id IS NULL AS is_missing_record, grid.reading_time::DATE AS event_date
    FROM grid LEFT JOIN survivors USING (turbine_id, reading_time)
),
quartiles AS (
    SELECT turbine_id,
        quantile_disc(wind_speed, 0.25) FILTER (isfinite(wind_speed)) AS wind_speed_q1,
        quantile_disc(wind_speed, 0.75) FILTER (isfinite(wind_speed)) AS wind_speed_q3,
        quantile_disc(power_output, 0.25) FILTER (isfinite(power_output)) AS power_output_q1,
        quantile_disc(power_output, 0.75) FILTER (isfinite(power_output)) AS power_output_q3
    FROM slots GROUP BY turbine_id
),
fences AS (
    SELECT *,
        wind_speed_q1 - {multiplier} * (wind_speed_q3 - wind_speed_q1) AS wind_speed_lower_fence,
        wind_speed_q3 + {multiplier} * (wind_speed_q3 - wind_speed_q1) AS wind_speed_upper_fence,
        power_output_q1 - {multiplier} * (power_output_q3 - power_output_q1) AS power_output_lower_fence,
        power_output_q3 + {multiplier} * (power_output_q3 - power_output_q1) AS power_output_upper_fence
    FROM quartiles
),
flagged AS (
    SELECT *,
        coalesce(wind_speed < 0 OR NOT isfinite(wind_speed) OR wind_speed < wind_speed_lower_fence
            OR wind_speed > wind_speed_upper_fence, false) AS wind_speed_outlier,
        coalesce(power_output < 0 OR NOT isfinite(power_output) OR power_output < power_output_lower_fence
            OR power_output > power_output_upper_fence, false) AS power_output_outlier,
        coalesce(wind_direction < 0 OR wind_direction >= 360, false) AS wind_direction_outlier
    FROM slots JOIN fences USING (turbine_id)
),
masked AS (
    SELECT *,
        if(wind_speed_outlier, NULL, wind_speed) AS wind_speed_clean_raw,
        if(power_output_outlier, NULL, power_output) AS power_output_clean_raw,
        if(wind_direction_outlier, NULL, wind_direction) AS wind_direction_clean_raw
    FROM flagged
),
fallbacks AS (
    SELECT *,
        quantile_disc(wind_speed_clean_raw, 0.5) OVER one_day AS wind_speed_period_median,
        quantile_disc(power_output_clean_raw, 0.5) OVER one_day AS power_output_period_median,
        quantile_disc(wind_speed_clean_raw, 0.5) OVER all_days AS wind_speed_entity_median,
        quantile_disc(power_output_clean_raw, 0.5) OVER all_days AS power_output_entity_median,
        last_value(wind_direction_clean_raw IGNORE NULLS) OVER forwards AS wind_direction_previous,
        last_value(wind_direction_clean_raw IGNORE NULLS) OVER backwards AS wind_direction_next
    FROM masked
    WINDOW one_day AS (PARTITION BY turbine_id, event_date), all_days AS (PARTITION BY turbine_id),
        forwards AS (PARTITION BY turbine_id ORDER BY reading_time),
        backwards AS (PARTITION BY turbine_id ORDER BY reading_time DESC)
),
cleaned AS (
    SELECT *,
        coalesce(wind_speed_clean_raw, wind_speed_period_median, wind_speed_entity_median) AS wind_speed_clean,
        coalesce(power_output_clean_raw, power_output_period_median, power_output_entity_median) AS power_output_clean,
        coalesce(wind_direction_previous, wind_direction_next) AS wind_direction_clean,
        wind_speed_clean_raw IS NULL AND wind_speed_clean IS NOT NULL AS wind_speed_imputed,
        power_output_clean_raw IS NULL AND power_output_clean IS NOT NULL AS power_output_imputed,
        wind_direction_clean_raw IS NULL AND wind_direction_clean IS NOT NULL AS wind_direction_imputed
    FROM fallbacks
)"""


def z_score(value: str, mean: str, stddev: str) -> str:
    """Return a z-score SQL expression that evaluates to 0 when the standard deviation is null or near zero."""
    return f"CASE WHEN {stddev} > 1e-9 THEN ({value} - {mean}) / {stddev} ELSE 0 END"


def build_scoring_ctes(threshold: float = 2.0) -> str:
    """Build the CTEs that derive ``summary`` and ``scored`` from ``cleaned``."""
    return f"""
summary AS (
    SELECT event_date, turbine_id,
        min(power_output_clean) AS min_power_output_mw,
        max(power_output_clean) AS max_power_output_mw,
        avg(power_output_clean) AS avg_power_output_mw,
        stddev_samp(power_output_clean) AS stddev_power_output_mw,
        count(*) AS expected_reading_count,
        count(*) FILTER (NOT is_missing_record) AS observed_reading_count,
        count(*) FILTER (power_output_imputed) AS imputed_power_reading_count,
        count(*) FILTER (power_output_outlier) AS power_outlier_reading_count,
        round(observed_reading_count * 100 / expected_reading_count, 2) AS completeness_pct
    FROM cleaned GROUP BY event_date, turbine_id
),
fleet AS (
    SELECT event_date, avg(avg_power_output_mw) AS fleet_mean_power_mw,
        stddev_samp(avg_power_output_mw) AS fleet_stddev_power_mw
    FROM summary GROUP BY event_date
),
scored AS (
    SELECT *,
        fleet_mean_power_mw - {threshold} * fleet_stddev_power_mw AS anomaly_lower_bound_mw,
        fleet_mean_power_mw + {threshold} * fleet_stddev_power_mw AS anomaly_upper_bound_mw,
        {z_score("avg_power_output_mw", "fleet_mean_power_mw", "fleet_stddev_power_mw")} AS z_score,
        abs(z_score) > {threshold} AS is_anomaly
    FROM summary JOIN fleet USING (event_date)
)"""


WITH_CLEANED = f"WITH {build_cleaning_ctes()}"
WITH_SCORED = f"{WITH_CLEANED}, {build_scoring_ctes()}"

CLEANED_COLUMNS = """
    turbine_id, reading_time, wind_speed, wind_direction, power_output, source_file, is_missing_record,
    wind_speed_outlier, power_output_outlier, wind_direction_outlier,
    wind_speed_clean_raw, power_output_clean_raw, wind_direction_clean_raw, event_date,
    wind_speed_clean, power_output_clean, wind_direction_clean,
    wind_speed_imputed, power_output_imputed, wind_direction_imputed"""

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_INTEGER_PATTERN = r"[+-]?\d+"
_DOUBLE_PATTERN = r" *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN) *"


def _parse_field_expr(index: int, pattern: str, data_type: str) -> str:
    return f"if(regexp_full_match(fields[{index}], '{pattern}'), try_cast(fields[{index}] AS {data_type}), NULL)"


# CTEs that parse ``csv_lines`` into ``parsed`` (all lines) and ``ingested`` (data rows with non-null keys).
PARSING_CTES = rf"""
split_lines AS (
    SELECT *,
        min(line_no) FILTER (trim(line_text, ' ') <> '') OVER (PARTITION BY source_file) AS header_line_no,
        list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda field: regexp_replace(field, '^"(.*)"$', '\1')
        ) AS fields
    FROM csv_lines
),
parsed AS (
    SELECT *, trim(line_text, ' ') <> '' AND line_no > header_line_no AS is_data,
        {_parse_field_expr(1, _TIMESTAMP_PATTERN, "TIMESTAMP")} AS reading_time,
        {_parse_field_expr(2, _INTEGER_PATTERN, "BIGINT")} AS turbine_id,
        {_parse_field_expr(3, _DOUBLE_PATTERN, "DOUBLE")} AS wind_speed,
        {_parse_field_expr(4, _INTEGER_PATTERN, "INTEGER")} AS wind_direction,
        {_parse_field_expr(5, _DOUBLE_PATTERN, "DOUBLE")} AS power_output
    FROM split_lines
),
ingested AS (SELECT * FROM parsed WHERE is_data AND reading_time IS NOT NULL AND turbine_id IS NOT NULL)"""

ORDER_BY_VALUE = "wind_speed NULLS LAST, wind_direction NULLS LAST, power_output NULLS LAST, source_file"

# CTEs for the deleted keys and for the latest edit per key and measure.
EDIT_CTES = """
deletions AS (SELECT turbine_id, reading_time FROM reading_edits WHERE edit_kind = 'delete'),
winning AS (
    SELECT * FROM reading_edits
    WHERE edit_kind = 'set' AND measure_name IN ('wind_speed', 'wind_direction', 'power_output')
    QUALIFY row_number() OVER (PARTITION BY turbine_id, reading_time, measure_name ORDER BY edit_id DESC) = 1
)"""


def build_apply_edits_query(source: str) -> str:
    """Build a query that applies the latest edits (the ``winning`` CTE) to the rows of ``source``."""
    return f"""
    SELECT r.* REPLACE (
        if(s.edit_id IS NULL, r.wind_speed, s.new_value) AS wind_speed,
        if(p.edit_id IS NULL, r.power_output, p.new_value) AS power_output,
        CASE WHEN d.edit_id IS NULL THEN r.wind_direction
            WHEN d.new_value = floor(d.new_value) THEN try_cast(d.new_value AS INTEGER) END AS wind_direction),
        (s.edit_id IS NOT NULL)::INT + (p.edit_id IS NOT NULL)::INT + (d.edit_id IS NOT NULL)::INT AS patched_measures,
        greatest(s.edit_id, p.edit_id, d.edit_id) AS last_edit_id
    FROM {source} r
    LEFT JOIN (FROM winning WHERE measure_name = 'wind_speed') s USING (turbine_id, reading_time)
    LEFT JOIN (FROM winning WHERE measure_name = 'power_output') p USING (turbine_id, reading_time)
    LEFT JOIN (FROM winning WHERE measure_name = 'wind_direction') d USING (turbine_id, reading_time)"""


# All ordered pairs of distinct turbines at the same site that are at most 1000 metres apart.
NEIGHBOUR_CTES = """
neighbours AS (
    SELECT a.turbine_id, b.turbine_id AS neighbour_id,
        sqrt((a.east_m::DOUBLE - b.east_m) ** 2 + (a.north_m::DOUBLE - b.north_m) ** 2) AS distance_m
    FROM turbines a JOIN turbines b ON a.site_id = b.site_id AND a.turbine_id <> b.turbine_id
    WHERE distance_m <= 1000
)"""

# Work orders with a turbine ID and a positive duration, including those still open.
WORK_ORDER_CTES = """
valid_orders AS (
    SELECT * FROM work_orders
    WHERE turbine_id IS NOT NULL AND started_at IS NOT NULL AND (ended_at IS NULL OR ended_at > started_at)
)"""

MODEL_KEY_EXPR = "nullif(upper(trim(model_name, ' ')), '')"
