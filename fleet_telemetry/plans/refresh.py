"""Full refresh pipeline: build the cleaned hourly and scored daily tables from raw readings and report anomalies."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from fleet_telemetry.functions.sql import columns
from fleet_telemetry.functions.time import instant
from fleet_telemetry.operators.keys import require_keys
from fleet_telemetry.operators.peers import DEFAULT_THRESHOLD
from fleet_telemetry.sources.csv_files import read_feeds, restore_files
from fleet_telemetry.sources.dataset import load, load_readings
from fleet_telemetry.sources.scratch import scratch_path, short_lived_scratch
from fleet_telemetry.sources.warehouse import Warehouse
from fleet_telemetry.spec import Bounds
from fleet_telemetry.turbines import (
    CLEANED_TABLE,
    DAILY_MEAN_COLUMN,
    DAY_KEY,
    DEFAULT_IQR_MULTIPLIER,
    READINGS,
    SUMMARY_TABLE,
    clean_turbines,
    load_scored,
    score_fleet,
    score_readings,
    summarise_days,
)

DEFAULT_DATABASE = "wind_turbine"
OUT_OF_BOUNDS_TABLE = "out_of_bounds_readings"
REPORT_COLUMNS = [
    *DAY_KEY,
    DAILY_MEAN_COLUMN,
    "fleet_mean_power_mw",
    "z_score",
    "completeness_pct",
]

log = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    """The stored cleaned and summary tables, and the earliest anomalies."""

    cleaned: DataFrame
    summary: DataFrame
    anomalies: list[Row]


def get_earliest_anomalies(scored_df: DataFrame, limit: int = 100) -> DataFrame:
    """Return the earliest anomalous turbine-days, above or below the fleet mean, ordered by date and turbine."""
    return (
        scored_df.filter("is_anomaly")
        .select(*REPORT_COLUMNS)
        .orderBy(*DAY_KEY)
        .limit(limit)
    )


def describe_anomaly(anomaly: Row) -> str:
    """Format a row from ``get_earliest_anomalies`` as a one-line message for the operator."""
    return "{} turbine {}: {:.3f} MW against a fleet mean of {:.3f} MW, z = {:+.2f}, {:.0f}% complete".format(
        *anomaly
    )


def publish_cleaned(
    warehouse: Warehouse,
    readings: DataFrame,
    iqr_multiplier: float = DEFAULT_IQR_MULTIPLIER,
    bounds: Bounds | None = None,
) -> DataFrame:
    """Clean raw readings and overwrite the cleaned table. If ``bounds`` is set, rows outside it are dropped first."""
    if bounds:
        readings = readings.filter(_is_within_bounds(bounds))
    return warehouse.replace(
        CLEANED_TABLE, clean_turbines(readings, iqr_multiplier, bounds), "event_date"
    )


def quarantine_out_of_bounds(
    warehouse: Warehouse, readings: DataFrame, bounds: Bounds
) -> None:
    """Overwrite the quarantine table with the unmodified out-of-bounds readings that have non-null keys."""
    warehouse.replace(
        OUT_OF_BOUNDS_TABLE,
        require_keys(readings, READINGS).filter(f"NOT {_is_within_bounds(bounds)}"),
    )


def _is_within_bounds(bounds: Bounds) -> str:
    return "(reading_time BETWEEN {} AND {})".format(*map(instant, bounds))


def publish_summary(
    warehouse: Warehouse, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Rebuild the summary table from the stored cleaned table, so that the two stay consistent."""
    scored_df = score_fleet(summarise_days(warehouse.read(CLEANED_TABLE)), threshold)
    return warehouse.replace(SUMMARY_TABLE, scored_df, "event_date")


@short_lived_scratch()
def refresh_from_csv(
    spark: SparkSession,
    input_path: str,
    database: str | None = DEFAULT_DATABASE,
    threshold: float = DEFAULT_THRESHOLD,
    iqr_multiplier: float = DEFAULT_IQR_MULTIPLIER,
    bounds: Bounds | None = None,
) -> RefreshResult:
    """Rebuild both published tables from the CSV files under a path or glob, and log the earliest anomalies.

    The CSV text is parsed once. The job does not depend on previously stored state, so it is idempotent.
    ``bounds`` sets the first and last hour to publish and defaults to the time range of the readings.
    Out-of-bounds readings are written to a quarantine table.
    """
    warehouse = Warehouse(spark, database)
    readings = require_keys(read_feeds(spark, input_path), READINGS)
    if bounds:
        quarantine_out_of_bounds(warehouse, readings, bounds)
    cleaned_df = publish_cleaned(warehouse, readings, iqr_multiplier, bounds)
    summary_df = publish_summary(warehouse, threshold)
    anomalies = get_earliest_anomalies(summary_df).collect()
    for anomaly in anomalies:
        log.info(describe_anomaly(anomaly))
    return RefreshResult(cleaned_df, summary_df, anomalies)


def restore_feeds(spark: SparkSession, data_dir: str) -> str:
    """Restore the dataset's archived lines to CSV files and return the output directory."""
    output_dir = scratch_path(spark, "feeds")
    restore_files(load(spark, data_dir, "csv_lines"), output_dir)
    return output_dir


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    iqr_multiplier: float = DEFAULT_IQR_MULTIPLIER,
) -> DataFrame:
    """Run the full pipeline on the dataset's CSV files and return the stored summary table."""
    return refresh_from_csv(
        spark, restore_feeds(spark, data_dir), database, threshold, iqr_multiplier
    ).summary


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset's CSV rows that have a non-null timestamp and turbine ID, including duplicates."""
    return require_keys(read_feeds(spark, restore_feeds(spark, data_dir)), READINGS)


def clean_readings(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    iqr_multiplier: float = DEFAULT_IQR_MULTIPLIER,
) -> DataFrame:
    """Clean the raw readings into an hourly series, publish it and return the stored table."""
    return publish_cleaned(
        Warehouse(spark, database), load_readings(spark, data_dir), iqr_multiplier
    )


@short_lived_scratch()
def bounded_clean_readings(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    bounds: Bounds = (datetime(2024, 2, 22), datetime(2024, 4, 3, 23)),
) -> DataFrame:
    """Publish the cleaned series within fixed time bounds, so that logger clock errors cannot shift the time grid."""
    warehouse = Warehouse(spark, database)
    sources = [load_readings(spark, data_dir), load(spark, data_dir, "stray_readings")]
    quarantine_out_of_bounds(warehouse, sources[0].union(sources[1]), bounds)
    # Each table has its own ingest_seq numbering, so break ties in favour of the first table.
    ranked_dfs = [
        df.withColumns(columns(ingest_seq=f"struct(ingest_seq, {rank})"))
        for rank, df in enumerate(sources)
    ]
    return publish_cleaned(warehouse, ranked_dfs[0].union(ranked_dfs[1]), bounds=bounds)


@short_lived_scratch()
def scored_daily_summary(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Publish power statistics, quality metrics and anomaly scores per turbine-day, and return the stored table."""
    scored_df = score_readings(load_readings(spark, data_dir), threshold=threshold)
    return Warehouse(spark, database).replace(SUMMARY_TABLE, scored_df, "event_date")


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest 100 anomalous turbine-days for the operator's end-of-run report."""
    return get_earliest_anomalies(load_scored(spark, data_dir))
