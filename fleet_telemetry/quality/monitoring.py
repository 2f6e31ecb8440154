"""Data quality gate for publication and daily metrics for monitoring ingestion."""

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.sql import (
    columns,
    double,
    identifier_list,
    aliased_columns,
)
from fleet_telemetry.functions.time import SECOND, steps_between
from fleet_telemetry.operators.keys import has_key
from fleet_telemetry.sources.dataset import load_readings
from fleet_telemetry.sources.scratch import materialize, short_lived_scratch
from fleet_telemetry.sources.warehouse import Warehouse
from fleet_telemetry.spec import MISSING
from fleet_telemetry.turbines import (
    DAY_KEY,
    DIRECTION,
    POWER,
    READINGS,
    SPEED,
    clean_turbines,
    load_cleaned,
    score_fleet,
    summarise_days,
)

PASSED_TABLE = "passed_turbine_readings"
VERDICTS_TABLE = "quality_verdicts"
ALERTS_TABLE = "quality_alerts"
METRICS_TABLE = "run_metrics"

_NULL_COUNTS = {
    "null_speed_count": SPEED,
    "null_direction_count": DIRECTION,
    "null_power_count": POWER,
}


@short_lived_scratch()
def gate(
    warehouse: Warehouse,
    cleaned: DataFrame,
    min_complete_pct: float = 90,
    max_null_pct: float = 10,
) -> DataFrame:
    """Publish hourly rows for turbine-days that meet both thresholds, write alerts for the rest, return all verdicts.

    Thresholds are inclusive. Null counts cover only nulls in received readings, not gaps or masked outliers.
    """
    count_exprs = {
        "expected_count": "count(*)",
        "observed_count": f"count_if(NOT {MISSING})",
        **{
            name: f"count_if(NOT {MISSING} AND {measure.name} IS NULL)"
            for name, measure in _NULL_COUNTS.items()
        },
    }
    verdict_expr = f"""CASE
        WHEN observed_count * 100 < expected_count * {double(min_complete_pct)} THEN 'incomplete'
        WHEN greatest({identifier_list(_NULL_COUNTS)}) * 100 > observed_count * {double(max_null_pct)} THEN 'too_many_nulls'
        ELSE 'pass' END"""
    daily_count_exprs = {
        name: f"{expr} OVER (PARTITION BY turbine_id, event_date)"
        for name, expr in count_exprs.items()
    }
    validated_df = materialize(
        cleaned.withColumns(columns(**daily_count_exprs)).withColumns(
            columns(verdict=verdict_expr)
        )
    )
    verdicts_df = warehouse.replace(
        VERDICTS_TABLE,
        validated_df.select(*DAY_KEY, *count_exprs, "verdict").distinct(),
    )
    warehouse.replace(
        PASSED_TABLE,
        validated_df.filter("verdict = 'pass'").select(*cleaned.columns),
        "event_date",
    )
    warehouse.replace(ALERTS_TABLE, verdicts_df.filter("verdict != 'pass'"))
    return verdicts_df


def run_metrics(readings: DataFrame) -> DataFrame:
    """Compute daily metrics for raw rows, files, failures, duplicates, latency, gaps, imputation and anomalies.

    Rows with a null reading time are attributed to their ingestion date.
    """
    dated_df = readings.withColumns(
        columns(event_date="date(coalesce(reading_time, ingested_at))")
    )
    has_key_expr = has_key(READINGS)
    delay_expr = steps_between("reading_time", "ingested_at", SECOND)
    row_aggs = aliased_columns(
        row_count="count(*)",
        failed_count=f"count_if(NOT {has_key_expr})",
        duplicate_count=f"count_if({has_key_expr}) - count(DISTINCT turbine_id, reading_time)",
        max_latency_seconds=f"max(if({has_key_expr}, {delay_expr}, NULL))",
    )
    slot_aggs = aliased_columns(
        slot_count="sum(expected_reading_count)",
        missing_count="sum(expected_reading_count - observed_reading_count)",
        imputation_rate=f"sum(imputed_values) / sum(expected_reading_count * {len(READINGS.measures)})",
        anomaly_count="count_if(is_anomaly)",
    )
    imputed_count_expr = " + ".join(
        f"count_if({measure.imputed})" for measure in READINGS.measures
    )
    scored_df = score_fleet(
        summarise_days(clean_turbines(readings), imputed_values=imputed_count_expr)
    )

    row_metrics_df = dated_df.groupBy("event_date").agg(*row_aggs)
    file_counts_df = dated_df.groupBy("event_date").agg(
        *aliased_columns(file_count="count(DISTINCT source_file)")
    )
    slot_metrics_df = scored_df.groupBy("event_date").agg(*slot_aggs)
    metrics_df = row_metrics_df.join(file_counts_df, "event_date").join(
        slot_metrics_df, "event_date", "full"
    )
    leading_columns = ["event_date", "row_count", "file_count"]
    count_columns = [name for name in metrics_df.columns if name.endswith("_count")]
    return metrics_df.fillna(0, count_columns).select(
        *leading_columns, *metrics_df.drop(*leading_columns).columns
    )


def store_metrics(warehouse: Warehouse, metrics_df: DataFrame) -> DataFrame:
    """Upsert ``metrics_df`` into the metrics table by ``event_date`` and return the full table."""
    warehouse.replace_keys(METRICS_TABLE, metrics_df, ["event_date"])
    return warehouse.read(METRICS_TABLE)


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    min_complete_pct: float = 90,
    max_null_pct: float = 10,
) -> DataFrame:
    """Exclude turbine-days that fail the completeness or null-rate threshold, and publish the rest."""
    return gate(
        Warehouse(spark, database),
        load_cleaned(spark, data_dir),
        min_complete_pct,
        max_null_pct,
    )


def daily_run_metrics(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Compute and store the daily monitoring metrics."""
    return store_metrics(
        Warehouse(spark, database), run_metrics(load_readings(spark, data_dir))
    )
