"""Wind turbine configuration for the time series operators, plus output table and column names."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.sql import aliased_columns
from fleet_telemetry.functions.time import interval
from fleet_telemetry.operators.cleaning import clean
from fleet_telemetry.operators.peers import DEFAULT_THRESHOLD, score_against_peers
from fleet_telemetry.operators.summary import summarise
from fleet_telemetry.sources.dataset import load, load_readings
from fleet_telemetry.spec import Bounds, Measure, SeriesSpec

DEFAULT_IQR_MULTIPLIER = 1.5
LATENESS_THRESHOLD = timedelta(hours=36)

SPEED = Measure("wind_speed", iqr_multiplier=DEFAULT_IQR_MULTIPLIER)
POWER = Measure("power_output", iqr_multiplier=DEFAULT_IQR_MULTIPLIER)
DIRECTION = Measure("wind_direction", below=360, iqr_multiplier=None, fill="carry")
READINGS = SeriesSpec(
    entity=("turbine_id",),
    time="reading_time",
    measures=(SPEED, POWER, DIRECTION),
    precedence=("ingest_seq",),
)

READING_KEY = READINGS.key
DAY_KEY = ["event_date", "turbine_id"]
DAILY_MEAN_COLUMN = "avg_power_output_mw"
INGESTION_COLUMNS = ("ingest_seq", "delivery_id", "ingested_at")

# Per-turbine window in time order. It matches the layout of the cleaned output, avoiding an extra shuffle and sort.
HOURLY_WINDOW_SPEC = "PARTITION BY turbine_id ORDER BY event_date, reading_time"
# Normalised model name from the asset register: trimmed, upper-cased and null if empty.
MODEL_KEY_EXPR = "nullif(upper(trim(model_name)), '') AS model_key"

# Output table names, and the output names of the summary and score columns.
CLEANED_TABLE = "cleaned_turbine_readings"
SUMMARY_TABLE = "daily_turbine_summary"
_SUMMARY_RENAMES = {
    "min_value": "min_power_output_mw",
    "max_value": "max_power_output_mw",
    "avg_value": "avg_power_output_mw",
    "stddev_value": "stddev_power_output_mw",
    "expected_count": "expected_reading_count",
    "observed_count": "observed_reading_count",
    "imputed_count": "imputed_power_reading_count",
    "outlier_count": "power_outlier_reading_count",
}
_SCORE_RENAMES = {
    "peer_mean": "fleet_mean_power_mw",
    "peer_stddev": "fleet_stddev_power_mw",
    "lower_bound": "anomaly_lower_bound_mw",
    "upper_bound": "anomaly_upper_bound_mw",
}


def build_series_spec(
    readings: DataFrame, iqr_multiplier: float = DEFAULT_IQR_MULTIPLIER
) -> SeriesSpec:
    """Build the turbine series spec for the measures present in ``readings``.

    Without an ``ingest_seq`` column (e.g. CSV input), deduplication orders rows by their values instead.
    """
    measures = (
        replace(SPEED, iqr_multiplier=iqr_multiplier),
        replace(POWER, iqr_multiplier=iqr_multiplier),
        DIRECTION,
    )
    return replace(
        READINGS,
        measures=tuple(
            measure for measure in measures if measure.name in readings.columns
        ),
        precedence=READINGS.precedence if "ingest_seq" in readings.columns else (),
    )


def clean_turbines(
    readings: DataFrame,
    iqr_multiplier: float = DEFAULT_IQR_MULTIPLIER,
    bounds: Bounds | None = None,
) -> DataFrame:
    """Clean raw readings into a gap-filled hourly series per turbine, within ``bounds`` if given."""
    return clean(
        readings, replace(build_series_spec(readings, iqr_multiplier), bounds=bounds)
    ).drop(*INGESTION_COLUMNS)


def summarise_days(cleaned: DataFrame, **extra: str) -> DataFrame:
    """Compute power statistics, data quality counts and any ``extra`` aggregates per date and turbine."""
    return summarise(cleaned, READINGS, POWER, **extra).withColumnsRenamed(
        _SUMMARY_RENAMES
    )


def score_fleet(summary: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Score each turbine's daily mean power against all turbines on the same date."""
    scored = score_against_peers(summary, ["event_date"], DAILY_MEAN_COLUMN, threshold)
    return scored.drop("peer_count").withColumnsRenamed(_SCORE_RENAMES)


def score_readings(
    readings: DataFrame,
    iqr_multiplier: float = DEFAULT_IQR_MULTIPLIER,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Clean raw readings, aggregate them by day and score them against the fleet."""
    return score_fleet(
        summarise_days(clean_turbines(readings, iqr_multiplier)), threshold
    )


def filter_underperforming(scored: DataFrame) -> DataFrame:
    """Return the anomalous turbine-days whose mean power is below the fleet mean."""
    return scored.filter("is_anomaly AND z_score < 0")


def late_arrival_condition(max_delay: timedelta = LATENESS_THRESHOLD) -> str:
    """Return a SQL predicate matching readings ingested more than ``max_delay`` after their event time."""
    return f"(ingested_at > reading_time + {interval(max_delay)})"


def get_turbine_sites(asset_register: DataFrame) -> DataFrame:
    """Return the turbine-to-site mapping, excluding turbines with a null ``site_id``."""
    return asset_register.select("turbine_id", "site_id").filter("site_id IS NOT NULL")


def valid_orders(work_orders: DataFrame) -> DataFrame:
    """Return work orders with a turbine ID and a positive duration. A null ``ended_at`` means still open."""
    return work_orders.filter(
        "turbine_id IS NOT NULL AND started_at IS NOT NULL AND (ended_at IS NULL OR ended_at > started_at)"
    )


def add_masked_measures(cleaned: DataFrame) -> DataFrame:
    """Add the outlier-masked measures under the aliases ``speed``, ``power`` and ``direction``."""
    aliases = {SPEED: "speed", POWER: "power", DIRECTION: "direction"}
    return cleaned.selectExpr(
        "*", *[f"{measure.masked} AS {alias}" for measure, alias in aliases.items()]
    )


def get_measured_hours(cleaned: DataFrame) -> DataFrame:
    """Return the rows from ``add_masked_measures`` where both speed and power are non-null."""
    return add_masked_measures(cleaned).filter(
        "speed IS NOT NULL AND power IS NOT NULL"
    )


def get_fault_labels(reviews: DataFrame) -> DataFrame:
    """Return a ``fault_label`` per turbine-day, true if any review found a fault. Reviews with nulls are dropped."""
    return (
        reviews.dropna()
        .groupBy(*DAY_KEY)
        .agg(*aliased_columns(fault_label="bool_or(fault_found)"))
    )


def load_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dataset's readings and return the cleaned hourly series."""
    return clean_turbines(load_readings(spark, data_dir))


def load_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dataset's readings and return the scored daily summary."""
    return score_readings(load_readings(spark, data_dir))


def load_asset_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dataset's asset register: one row per turbine, with its site, model and position."""
    return load(spark, data_dir, "turbines")
