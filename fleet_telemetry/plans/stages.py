"""Intermediate output of each refresh stage, for tracing a published value back to its inputs."""

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.numeric import finite_or_null
from fleet_telemetry.functions.sql import aliased_columns
from fleet_telemetry.operators import grid, impute, keys, outliers, peers
from fleet_telemetry.operators.cleaning import clean_with_intermediates
from fleet_telemetry.operators.quantiles import bounded_median, bounded_quantiles
from fleet_telemetry.plans.refresh import (
    clean_readings,
    restore_feeds,
    scored_daily_summary,
)
from fleet_telemetry.sources.csv_files import read_feeds
from fleet_telemetry.sources.dataset import load_readings
from fleet_telemetry.spec import MISSING, Measure
from fleet_telemetry.turbines import (
    INGESTION_COLUMNS,
    DAILY_MEAN_COLUMN,
    DAY_KEY,
    DIRECTION,
    READING_KEY,
    POWER,
    READINGS,
    SPEED,
    load_cleaned,
    load_scored,
    summarise_days,
)

_LINEAR_MEASURES = (SPEED, POWER)
_BASELINE_COLUMNS = [
    *DAY_KEY,
    DAILY_MEAN_COLUMN,
    "fleet_mean_power_mw",
    "fleet_stddev_power_mw",
]
_BOUND_COLUMNS = ["anomaly_lower_bound_mw", "anomaly_upper_bound_mw"]


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV data rows with the declared schema, including rows with null keys."""
    return source_lineage(spark, data_dir).drop("source_file")


def source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV data rows along with their source file."""
    return read_feeds(spark, restore_feeds(spark, data_dir))


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings that have a non-null turbine ID and timestamp."""
    return keys.require_keys(load_readings(spark, data_dir), READINGS)


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw readings by turbine ID and timestamp."""
    return keys.dedupe(load_readings(spark, data_dir), READINGS)


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest reading times."""
    return grid.get_time_bounds(load_readings(spark, data_dir), READINGS)


def time_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly time spine from the earliest reading to the latest."""
    return grid.build_time_spine(
        spark, READINGS, grid.infer_grid(load_readings(spark, data_dir), READINGS)
    )


def entity_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct turbines in the readings."""
    return grid.get_distinct_entities(load_readings(spark, data_dir), READINGS)


def expected_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every turbine-hour that is expected to have a reading."""
    readings = load_readings(spark, data_dir)
    return grid.build_expected_slots(
        grid.get_distinct_entities(readings, READINGS),
        READINGS,
        grid.infer_grid(readings, READINGS),
    )


def mark_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every turbine-hour with its reading, flagging those with no reading as missing."""
    return grid.restore_gaps(load_readings(spark, data_dir), READINGS).drop(
        *INGESTION_COLUMNS
    )


def assign_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the UTC date to every turbine-hour."""
    return impute.assign_period(expected_grid(spark, data_dir), READINGS)


def entity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's speed and power quartiles before outliers are masked."""
    quartile_exprs = {
        measure.column(
            name
        ): f"{bounded_quantiles(finite_or_null(measure.name), (0.25, 0.75))}[{index}]"
        for measure in _LINEAR_MEASURES
        for index, name in enumerate(("q1", "q3"))
    }
    return (
        mark_gaps(spark, data_dir)
        .groupBy("turbine_id")
        .agg(*aliased_columns(**quartile_exprs))
    )


def attach_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly speed and power with the turbine's quartiles."""
    return _select_intermediate_columns(
        spark, data_dir, _LINEAR_MEASURES, "", "q1", "q3"
    )


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's quartiles and IQR fences."""
    return outliers.add_fences(entity_quartiles(spark, data_dir), READINGS)


def flag_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly speed and power values that are negative, non-finite or outside the IQR fences."""
    return _select_intermediate_columns(
        spark, data_dir, _LINEAR_MEASURES, "", "lower_fence", "upper_fence", "outlier"
    )


def flag_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly wind directions outside the range of 0 to 359 degrees."""
    return _select_intermediate_columns(spark, data_dir, (DIRECTION,), "", "outlier")


def mask_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly measures before and after flagged values are set to null."""
    return _select_intermediate_columns(
        spark, data_dir, READINGS.measures, "", "outlier", "clean_raw"
    )


def period_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median of masked speed and power per turbine-day."""
    median_exprs = {
        measure.column("period_median"): bounded_median(measure.masked)
        for measure in _LINEAR_MEASURES
    }
    return (
        load_cleaned(spark, data_dir)
        .groupBy("turbine_id", "event_date")
        .agg(*aliased_columns(**median_exprs))
    )


def entity_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median of masked speed and power per turbine."""
    median_exprs = {
        measure.column("entity_median"): bounded_median(measure.masked)
        for measure in _LINEAR_MEASURES
    }
    return (
        load_cleaned(spark, data_dir)
        .groupBy("turbine_id")
        .agg(*aliased_columns(**median_exprs))
    )


def attach_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly masked speed and power with their turbine-day and turbine medians."""
    return _select_intermediate_columns(
        spark, data_dir, _LINEAR_MEASURES, "clean_raw", "period_median", "entity_median"
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly speed and power before and after median imputation."""
    return _select_intermediate_columns(
        spark, data_dir, _LINEAR_MEASURES, "clean_raw", "clean"
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last valid wind direction at or before each hour."""
    return _select_intermediate_columns(
        spark, data_dir, (DIRECTION,), "clean_raw", "previous"
    )


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid wind direction at or after each hour."""
    return _select_intermediate_columns(
        spark, data_dir, (DIRECTION,), "clean_raw", "next"
    )


def impute_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly wind direction before and after forward and backward filling."""
    return _select_intermediate_columns(
        spark, data_dir, (DIRECTION,), "clean_raw", "clean"
    )


def flag_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of each hour's final values were imputed."""
    return _select_intermediate_columns(spark, data_dir, READINGS.measures, "imputed")


def period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum, mean and standard deviation of power per turbine-day."""
    stat_columns = [
        f"{name}_power_output_mw" for name in ("min", "max", "avg", "stddev")
    ]
    return summarise_days(load_cleaned(spark, data_dir)).select(*DAY_KEY, *stat_columns)


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count expected, observed, imputed and outlier readings per turbine-day."""
    count_columns = [
        f"{name}_reading_count"
        for name in ("expected", "observed", "imputed_power", "power_outlier")
    ]
    return summarise_days(load_cleaned(spark, data_dir)).select(
        *DAY_KEY, *count_columns
    )


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of expected readings received per turbine-day."""
    summary_df = summarise_days(load_cleaned(spark, data_dir))
    return summary_df.select(
        *DAY_KEY, "expected_reading_count", "observed_reading_count", "completeness_pct"
    )


def peer_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and standard deviation of the turbines' daily mean power for each date."""
    return peers.peer_baseline(
        summarise_days(load_cleaned(spark, data_dir)), ["event_date"], DAILY_MEAN_COLUMN
    )


def attach_peer_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine-day's mean power with the fleet mean and standard deviation."""
    return load_scored(spark, data_dir).select(*_BASELINE_COLUMNS)


def sigma_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower and upper anomaly bounds for each turbine-day."""
    return load_scored(spark, data_dir).select(*_BASELINE_COLUMNS, *_BOUND_COLUMNS)


def z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine-day's z-score relative to the fleet."""
    return load_scored(spark, data_dir).select(*_BASELINE_COLUMNS, "z_score")


def flag_peer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag turbine-days whose mean power is outside the anomaly bounds."""
    return load_scored(spark, data_dir).select(
        *DAY_KEY, DAILY_MEAN_COLUMN, *_BOUND_COLUMNS, "is_anomaly"
    )


def sink_readings(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the cleaned table and return per-partition statistics."""
    agg_exprs = aliased_columns(
        row_count="count(*)",
        missing_count=f"count_if({MISSING})",
        energy_mwh=f"sum({POWER.final})",
    )
    return (
        clean_readings(spark, data_dir, database).groupBy("event_date").agg(*agg_exprs)
    )


def sink_summary(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the summary table and return per-partition statistics."""
    agg_exprs = aliased_columns(
        row_count="count(*)",
        anomaly_count="count_if(is_anomaly)",
        observed_count="sum(observed_reading_count)",
    )
    return (
        scored_daily_summary(spark, data_dir, database)
        .groupBy("event_date")
        .agg(*agg_exprs)
    )


def _select_intermediate_columns(
    spark: SparkSession, data_dir: str, measures: tuple[Measure, ...], *suffixes: str
) -> DataFrame:
    """Select the requested intermediate cleaning columns. Spark prunes the steps they do not depend on."""
    column_names = [
        measure.column(suffix) if suffix else measure.name
        for measure in measures
        for suffix in suffixes
    ]
    return clean_with_intermediates(load_readings(spark, data_dir), READINGS).select(
        *READING_KEY, *column_names
    )
