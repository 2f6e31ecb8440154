"""Table maintenance: retention and compaction."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.sql import aliased_columns
from fleet_telemetry.functions.time import start_of_day
from fleet_telemetry.operators.impute import assign_period
from fleet_telemetry.plans.refresh import publish_cleaned
from fleet_telemetry.sources.dataset import load_readings
from fleet_telemetry.sources.scratch import scratch_path
from fleet_telemetry.sources.warehouse import Warehouse, filter_by_dates
from fleet_telemetry.spec import MISSING
from fleet_telemetry.turbines import (
    CLEANED_TABLE,
    DAY_KEY,
    READING_KEY,
    POWER,
    READINGS,
)

ARCHIVE_TABLE = "daily_power_archive"
ROWS_PER_FILE = 5_000_000

_STATISTICS = ("min", "max", "avg")


def enforce_retention(warehouse: Warehouse, keep_days: int = 14) -> None:
    """Archive all but the latest ``keep_days`` dates of the cleaned table as daily aggregates, then drop them.

    The archive table's note checkpoints the last fully archived date. After an interrupted run, dates up to it
    are only dropped: their hourly rows may be partially deleted, so archiving them again would lose data.
    """
    if keep_days < 1:
        raise ValueError(f"keep_days must be at least 1, got {keep_days}")
    hourly_df = warehouse.read(CLEANED_TABLE)
    dates = warehouse.dates(CLEANED_TABLE)
    expired_dates = [
        day for day in dates if day <= dates[-1] - timedelta(days=keep_days)
    ]
    archived_through = warehouse.note(ARCHIVE_TABLE) or ""
    dates_to_archive = [
        day for day in expired_dates if day.isoformat() > archived_through
    ]
    warehouse.overwrite(
        ARCHIVE_TABLE,
        _aggregate_daily_stats(
            filter_by_dates(hourly_df, "event_date", dates_to_archive)
        ),
        "event_date",
    )
    if dates_to_archive:
        warehouse.set_note(ARCHIVE_TABLE, dates_to_archive[-1].isoformat())
    warehouse.drop_dates(CLEANED_TABLE, "event_date", expired_dates)
    warehouse.set_note(ARCHIVE_TABLE, "")


def read_retained_history(warehouse: Warehouse) -> DataFrame:
    """Union the retained hourly rows with the daily archive. A date present in both is returned only at hourly grain."""
    hourly_df = warehouse.read(CLEANED_TABLE).selectExpr(
        "turbine_id",
        "reading_time AS period_start",
        "'hour' AS grain",
        "1L AS slot_count",
        f"bigint(NOT {MISSING}) AS observed_count",
        *[f"{POWER.final} AS {statistic}_power_mw" for statistic in _STATISTICS],
    )
    expired_dates = set(warehouse.dates(ARCHIVE_TABLE)).difference(
        warehouse.dates(CLEANED_TABLE)
    )
    daily_df = filter_by_dates(
        warehouse.read(ARCHIVE_TABLE), "event_date", expired_dates
    ).selectExpr(
        "* EXCEPT (event_date)",
        f"{start_of_day('event_date')} AS period_start",
        "'day' AS grain",
    )
    return hourly_df.unionByName(daily_df)


def compact(
    readings: DataFrame, output_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Rewrite raw readings, unchanged, to a new directory, partitioned by date and sorted by turbine and time.

    Rows are range-partitioned into about ``rows_per_file`` each, so a high-volume turbine spans more files. The
    input partition ID is a tiebreaker, which lets large runs of duplicate or null keys be split across ranges.
    """
    sort_columns = ["event_date", *READING_KEY]
    dated_df = assign_period(readings, READINGS)
    num_partitions = max(
        -(-readings.count() // rows_per_file),
        readings.sparkSession.sparkContext.defaultParallelism,
    )
    (
        dated_df.selectExpr("*", "spark_partition_id() AS _input")
        .repartitionByRange(num_partitions, *sort_columns, "_input")
        .drop("_input")
        .sortWithinPartitions(*sort_columns)
        .write.partitionBy("event_date")
        .option("maxRecordsPerFile", rows_per_file)
        .parquet(output_dir)
    )
    return readings.sparkSession.read.schema(dated_df.schema).parquet(output_dir)


def retention_rollup(
    spark: SparkSession, data_dir: str, database: str | None = None, keep_days: int = 14
) -> DataFrame:
    """Publish the cleaned table, apply the retention policy, and return the retained and archived rows."""
    warehouse = Warehouse(spark, database)
    publish_cleaned(warehouse, load_readings(spark, data_dir))
    enforce_retention(warehouse, keep_days)
    return read_retained_history(warehouse)


def compact_raw_readings(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Rewrite the raw readings from arrival order into date partitions, and read the result back."""
    return compact(
        load_readings(spark, data_dir),
        folder or scratch_path(spark, "compacted"),
        rows_per_file,
    )


def _aggregate_daily_stats(hourly_df: DataFrame) -> DataFrame:
    power_exprs = {
        f"{statistic}_power_mw": f"{statistic}({POWER.final})"
        for statistic in _STATISTICS
    }
    count_exprs = {
        "slot_count": "count(*)",
        "observed_count": f"count_if(NOT {MISSING})",
    }
    return hourly_df.groupBy(*DAY_KEY).agg(
        *aliased_columns(**count_exprs, **power_exprs)
    )
