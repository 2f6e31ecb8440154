"""Incremental ingestion of raw data: append new lines from growing files, and upsert batches of readings."""

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.sql import identifier_list, aliased_columns
from fleet_telemetry.functions.time import (
    EPOCH,
    MICROSECOND,
    SECOND,
    instant,
    micros_between,
)
from fleet_telemetry.operators.impute import assign_period
from fleet_telemetry.operators.joins import join_lookup
from fleet_telemetry.operators.keys import reduce_groups, require_keys
from fleet_telemetry.settings import compact_parquet_settings
from fleet_telemetry.sources.csv_files import FIELDS, parse_lines
from fleet_telemetry.sources.dataset import load, load_readings
from fleet_telemetry.sources.lines import (
    get_file_line_bounds,
    truncate_files_to_half,
    mark_data_lines,
)
from fleet_telemetry.sources.loads import split_by_week
from fleet_telemetry.sources.scratch import materialize, short_lived_scratch
from fleet_telemetry.sources.warehouse import Warehouse
from fleet_telemetry.turbines import READING_KEY, READINGS

LINES_TABLE = "loaded_lines"
MANIFEST_TABLE = "file_manifest"
CURRENT_TABLE = "current_readings"

_LINE_KEY = ["source_file", "line_no"]
_VALUE_COLUMNS = [
    "ingest_seq",
    "wind_speed",
    "wind_direction",
    "power_output",
    "source_file",
]


@short_lived_scratch()
def load_new_lines(warehouse: Warehouse, lines: DataFrame, run: int) -> None:
    """Append the readings past each file's high-water mark in the manifest, then advance the marks.

    ``lines`` is the current snapshot of the files. ``run`` must be strictly increasing; only an interrupted
    run may be retried. Rows written by such a run are not in the manifest yet, so they are excluded by an
    anti join against its partition. Stored rows are never rewritten.
    """
    manifest_df = warehouse.resume(MANIFEST_TABLE, like=get_file_line_bounds(lines))
    last_completed_run = int(warehouse.note(MANIFEST_TABLE) or 0)
    if run <= last_completed_run:
        raise ValueError(
            f"Run {run} does not come after run {last_completed_run}, which has finished"
        )

    new_lines = materialize(
        join_lookup(lines, manifest_df, ["source_file"])
        .filter("last_line_no IS NULL OR line_no > last_line_no")
        .select(*lines.columns)
    )
    updated_manifest_df = materialize(
        manifest_df.unionByName(get_file_line_bounds(new_lines))
        .groupBy("source_file")
        .agg(
            *aliased_columns(
                header_line_no="min(header_line_no)", last_line_no="max(last_line_no)"
            )
        )
    )
    data_lines = mark_data_lines(new_lines, updated_manifest_df).filter("is_data")
    parsed_df = require_keys(parse_lines(data_lines), READINGS).selectExpr(
        *_LINE_KEY, *FIELDS, f"{run} AS load_run"
    )
    uncommitted_df = warehouse.resume(LINES_TABLE, parsed_df, "load_run").filter(
        f"load_run > {last_completed_run}"
    )
    warehouse.append(
        LINES_TABLE, parsed_df.join(uncommitted_df, _LINE_KEY, "anti"), "load_run"
    )
    warehouse.rewrite(MANIFEST_TABLE, updated_manifest_df)
    warehouse.set_note(MANIFEST_TABLE, str(run))


@short_lived_scratch()
def upsert(warehouse: Warehouse, readings: DataFrame) -> None:
    """Merge one batch into the current readings table; a higher ``ingest_seq`` replaces the entire row.

    The table stores only minima and maxima over all rows received, so the merge is idempotent and
    independent of batch order.
    """
    updates_df = assign_period(require_keys(readings, READINGS), READINGS).selectExpr(
        *READING_KEY,
        "event_date",
        *_VALUE_COLUMNS,
        "ingested_at AS first_ingested_at",
        "ingest_seq AS first_ingest_seq",
    )
    with compact_parquet_settings(warehouse.spark):
        warehouse.merge(
            CURRENT_TABLE,
            updates_df,
            _get_latest_versions,
            "event_date",
            READINGS.entity,
        )


def current_readings(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by ``upsert``, flagging readings that were sent more than once."""
    was_resent = "first_ingest_seq < ingest_seq AS was_resent"
    return warehouse.read(CURRENT_TABLE).selectExpr(
        *READING_KEY, "event_date", *_VALUE_COLUMNS, "first_ingested_at", was_resent
    )


def incremental_file_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load three snapshots of the dataset's CSV files: half-written, complete, and again unchanged."""
    warehouse = Warehouse(spark, database)
    lines = load(spark, data_dir, "csv_lines")
    for run, snapshot_df in enumerate(
        (truncate_files_to_half(lines), lines, lines), start=1
    ):
        load_new_lines(warehouse, snapshot_df, run)
    return warehouse.read(LINES_TABLE)


def upsert_readings(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Upsert the raw readings into the current readings table, in weekly batches by ingestion time."""
    warehouse = Warehouse(spark, database)
    with compact_parquet_settings(spark):
        for batch_df in split_by_week(load_readings(spark, data_dir), "ingested_at"):
            upsert(warehouse, batch_df)
    return current_readings(warehouse)


def _get_latest_versions(rows: DataFrame, load_sizes: DataFrame) -> DataFrame:
    """Return the latest row per key, from the incoming rows and the stored rows they may replace.

    Rows are shuffled into buckets by turbine, date and fractional second. A bucket holds at most 86,400 stored
    rows at any sampling rate, so only the incoming batch can cause skew and the table does not need to be counted.
    """
    aggregations = aliased_columns(
        latest=f"max_by(struct({identifier_list(_VALUE_COLUMNS)}), ingest_seq)",
        first_ingested_at="min(first_ingested_at)",
        first_ingest_seq="min(first_ingest_seq)",
    )
    subsecond_micros = f"pmod({micros_between(instant(EPOCH), 'reading_time')}, {SECOND // MICROSECOND})"
    bucketed_df = rows.selectExpr(f"hash(event_date, {subsecond_micros}) AS _lot", "*")
    bucket_key = [*READINGS.entity, "_lot"]
    latest_df = reduce_groups(
        bucketed_df,
        bucket_key,
        lambda df: df.groupBy(*READING_KEY, "_lot").agg(*aggregations),
        load_sizes,
    )
    return (
        assign_period(latest_df, READINGS).select("*", "latest.*").select(*rows.columns)
    )
