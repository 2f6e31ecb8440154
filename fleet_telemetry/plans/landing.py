"""Catalog a landing zone by file path, since sources repeatedly deliver growing files under the same names."""

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.sql import aliased_columns, text_literal
from fleet_telemetry.operators.keys import require_keys
from fleet_telemetry.sources.csv_files import FIELDS, read_feed_lines, restore_files
from fleet_telemetry.sources.dataset import load
from fleet_telemetry.sources.lines import truncate_files_to_half
from fleet_telemetry.sources.scratch import (
    absolute_path,
    scratch_path,
    short_lived_scratch,
)
from fleet_telemetry.sources.warehouse import Warehouse
from fleet_telemetry.turbines import READING_KEY, READINGS

LANDED_TABLE = "landed_readings"
CATALOGUE_TABLE = "landed_files"


@short_lived_scratch()
def catalogue(warehouse: Warehouse, root: str) -> DataFrame:
    """Store the readings under ``root`` with their full paths, and one catalog row per file with its relative path.

    A (turbine, time) key counts as new for the first file, in path order, that contains it. Both tables are replaced.
    """
    lines = read_feed_lines(warehouse.spark, root)
    keyed_df = require_keys(lines.filter("is_data"), READINGS)
    readings = warehouse.replace(
        LANDED_TABLE, keyed_df.select(*FIELDS, "source_file", "source_path")
    )
    file_stats_df = readings.groupBy("source_path").agg(
        *aliased_columns(
            reading_count="count(*)",
            turbine_count="count(DISTINCT turbine_id)",
            first_time="min(reading_time)",
            last_time="max(reading_time)",
        )
    )
    first_seen_df = readings.groupBy(*READING_KEY).agg(
        *aliased_columns(source_path="min(source_path)")
    )
    prefix = text_literal(absolute_path(warehouse.spark, root).rstrip("/") + "/")
    relative_path = f"substr(regexp_replace(source_path, '^[^/]*:(//[^/]*)?', ''), length({prefix}) + 1) AS source_path"
    catalog_df = (
        lines.groupBy("source_path", "source_file")
        .agg(*aliased_columns(line_count="count(*)"))
        .join(file_stats_df, "source_path", "left")
        .join(
            first_seen_df.groupBy("source_path").agg(
                *aliased_columns(new_key_count="count(*)")
            ),
            "source_path",
            "left",
        )
    )
    return warehouse.replace(
        CATALOGUE_TABLE,
        catalog_df.fillna(0).selectExpr(relative_path, "* EXCEPT (source_path)"),
    )


@short_lived_scratch()
def catalog_landed_files(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Land the dataset's CSV files twice, half-written and then complete, and report the new data in each delivery."""
    lines = load(spark, data_dir, "csv_lines")
    root = scratch_path(spark, "landing")
    restore_files(truncate_files_to_half(lines), f"{root}/drop_1")
    restore_files(lines, f"{root}/drop_2")
    return catalogue(Warehouse(spark, database), root)
