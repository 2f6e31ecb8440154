"""Profile a dataset and the effects of cleaning it."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.numeric import finite_or_null, sum_or_zero
from fleet_telemetry.functions.sql import identifier_list, aliased_columns
from fleet_telemetry.functions.time import period_start
from fleet_telemetry.operators.cleaning import clean_with_intermediates
from fleet_telemetry.operators.impute import FALLBACKS
from fleet_telemetry.operators.keys import require_keys
from fleet_telemetry.operators.summary import aggregate_by_measure
from fleet_telemetry.sources.csv_files import FIELDS
from fleet_telemetry.sources.dataset import load_readings
from fleet_telemetry.spec import Measure
from fleet_telemetry.turbines import (
    DEFAULT_IQR_MULTIPLIER,
    READING_KEY,
    READINGS,
    load_cleaned,
    score_readings,
    build_series_spec,
)

_SOURCE_COUNTS = {
    "clean_raw": "measured_count",
    "period_median": "day_median_count",
    "entity_median": "turbine_median_count",
    "previous": "previous_count",
    "next": "next_count",
    "nothing": "unfilled_count",
}


def profile_readings(readings: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Return one row of profiling metrics for the raw readings and their scored summary."""
    raw_metrics = aliased_columns(
        row_count="count(*)",
        timestamp_count="count(DISTINCT reading_time)",
        first_time="min(reading_time)",
        last_time="max(reading_time)",
        null_cell_count=" + ".join(f"count_if({name} IS NULL)" for name in FIELDS),
    )
    scored_metrics = aliased_columns(
        expected_slot_count=sum_or_zero("expected_reading_count"),
        missing_slot_count=sum_or_zero(
            "expected_reading_count - observed_reading_count"
        ),
        anomaly_count="count_if(is_anomaly)",
    )
    # Run each distinct count as its own single-column scan, partially aggregated before the shuffle.
    # Computing them in one aggregation would expand every row into three.
    metric_dfs = [
        readings.selectExpr("count(DISTINCT source_file) AS file_count"),
        readings.selectExpr("count(DISTINCT turbine_id) AS turbine_count"),
        readings.agg(*raw_metrics),
        scored_df.agg(*scored_metrics),
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    return combined_df.selectExpr(
        *[f"max({name}) AS {name}" for name in combined_df.columns]
    )


def power_by_month(cleaned: DataFrame) -> DataFrame:
    """Compute mean, minimum and maximum power per turbine and calendar month, weighting all hours equally."""
    aggregations = aliased_columns(
        slot_count="count(*)",
        mean_power_mw="avg(power_output_clean)",
        min_power_mw="min(power_output_clean)",
        max_power_mw="max(power_output_clean)",
    )
    return cleaned.groupBy(
        "turbine_id", *aliased_columns(month_start=period_start("event_date", "month"))
    ).agg(*aggregations)


def deduplicate_with_counts(readings: DataFrame) -> DataFrame:
    """Return the first-ingested row for each turbine and time, with the number of rows sharing that key."""
    value_columns = identifier_list(
        name for name in readings.columns if name not in READING_KEY
    )
    return (
        require_keys(readings, READINGS)
        .groupBy(*READING_KEY)
        .agg(
            *aliased_columns(
                first=f"min_by(struct({value_columns}), ingest_seq)",
                copy_count="count(*)",
            )
        )
        .select(*READING_KEY, "first.*", "copy_count")
        .select(*readings.columns, "copy_count")
    )


def build_fence_table(
    readings: DataFrame, iqr_multiplier: float = DEFAULT_IQR_MULTIPLIER
) -> DataFrame:
    """Return the quartiles, outlier fences and fallback median used to clean each turbine's speed and power."""
    spec = build_series_spec(readings, iqr_multiplier)

    def build_stat_exprs(measure: Measure) -> dict[str, str]:
        return {
            "value_count": f"count({finite_or_null(measure.name)})",
            **{
                name: f"max({measure.column(name)})"
                for name in ("q1", "q3", "lower_fence", "upper_fence")
            },
            "outlier_count": f"count_if({measure.outlier})",
            "valid_median": f"max({measure.column('entity_median')})",
        }

    return aggregate_by_measure(
        clean_with_intermediates(readings, spec),
        spec.entity,
        spec.fenced,
        build_stat_exprs,
    )


def count_value_sources(readings: DataFrame) -> DataFrame:
    """Count, per turbine and measure, how many final values were measured and how many each fallback imputed."""
    spec = build_series_spec(readings)

    def build_count_exprs(measure: Measure) -> dict[str, str]:
        candidate_sources = ("clean_raw", *FALLBACKS[measure.fill])
        when_clauses = " ".join(
            f"WHEN {measure.column(name)} IS NOT NULL THEN '{name}'"
            for name in candidate_sources
        )
        source_expr = f"CASE {when_clauses} ELSE 'nothing' END"
        return {
            count_column: f"count_if({source_expr} = '{name}')"
            for name, count_column in _SOURCE_COUNTS.items()
        }

    return aggregate_by_measure(
        clean_with_intermediates(readings, spec),
        spec.entity,
        spec.measures,
        build_count_exprs,
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row dataset profile: files, turbines, rows, time range, nulls, missing hours and anomalies."""
    readings = load_readings(spark, data_dir)
    return profile_readings(readings, score_readings(readings))


def monthly_power_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's mean, minimum and maximum power per month."""
    return power_by_month(load_cleaned(spark, data_dir))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw readings by turbine and time, so that re-sent data is not double-counted."""
    return deduplicate_with_counts(load_readings(spark, data_dir))


def turbine_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics used to detect outliers in each turbine's readings."""
    return build_fence_table(load_readings(spark, data_dir))


def imputation_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each turbine's final values by imputation source."""
    return count_value_sources(load_readings(spark, data_dir))
