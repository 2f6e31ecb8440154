"""Jobs that apply bulk corrections to raw readings and republish the affected outputs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleet_telemetry.functions.csv_fields import split_fields
from fleet_telemetry.functions.sql import columns
from fleet_telemetry.operators.edits import (
    apply_edits,
    delete_keys,
    resolve_edits,
    overlay_edits,
    patch_values,
)
from fleet_telemetry.operators.joins import join_lookup
from fleet_telemetry.plans.refresh import refresh_from_csv
from fleet_telemetry.settings import compact_parquet_settings
from fleet_telemetry.sources.csv_files import (
    FIELDS,
    HEADER,
    export_csv,
    parse_lines,
    read_export,
    restore_files,
)
from fleet_telemetry.sources.dataset import load, load_readings
from fleet_telemetry.sources.lines import mark_data_lines
from fleet_telemetry.sources.scratch import (
    is_written,
    materialize,
    scratch_path,
    short_lived_scratch,
)
from fleet_telemetry.sources.warehouse import Warehouse
from fleet_telemetry.turbines import (
    READINGS,
    SUMMARY_TABLE,
    clean_turbines,
    score_fleet,
    score_readings,
    summarise_days,
)


def score_edited_copy(
    readings: DataFrame, edits_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write the edited readings as CSV files to a new directory and score that copy. The source is not modified.

    The files contain the five feed fields followed by the sequence number, so they also load as a regular feed.
    """
    spark = readings.sparkSession
    edited_df = apply_edits(readings, edits_df, READINGS).select(*FIELDS, "ingest_seq")
    feed_df = edited_df.toDF(*HEADER, "ingest_seq")
    export_csv(feed_df, output_dir)
    with compact_parquet_settings(spark):
        return score_readings(
            materialize(
                read_export(spark, output_dir, feed_df.schema).toDF(*edited_df.columns)
            )
        )


def edit_lines(lines_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Apply keyed edits to raw feed lines. Only the edited fields are rewritten; all other text is preserved."""
    joined_df = join_lookup(
        parse_lines(mark_data_lines(lines_df)),
        resolve_edits(edits_df, READINGS),
        READINGS.key,
    )
    edited_df = overlay_edits(
        joined_df.filter("(is_data AND is_deleted) IS NOT TRUE"), READINGS
    )
    edited_index_exprs, when_clauses = [], []
    for measure in READINGS.measures:
        field_index = list(FIELDS).index(measure.name)
        is_edited = f"{measure.column('edit_id')} IS NOT NULL"
        edited_index_exprs.append(f"if({is_edited}, {field_index}, NULL)")
        # The feed format has no infinity literal, but 1e999 overflows to infinity when parsed.
        when_clauses.append(
            f"WHEN place = {field_index} AND {is_edited} THEN replace(string({measure.name}), 'Infinity', '1e999')"
        )
    field_expr = f"CASE {' '.join(when_clauses)} ELSE get(fields, place) END"
    rewritten_line = f"array_join(transform(sequence(0, greatest(last_set, size(fields) - 1)), place -> {field_expr}), ',', '')"
    return (
        edited_df.withColumns(
            columns(
                last_set=f"if(is_data, greatest({', '.join(edited_index_exprs)}), NULL)"
            )
        )
        .withColumns(
            columns(
                fields=f"if(last_set IS NULL, NULL, {split_fields('line_text', keep_quotes=True)})"
            )
        )
        .selectExpr(
            "source_file",
            "line_no",
            f"if(last_set IS NULL, line_text, {rewritten_line}) AS line_text",
        )
    )


@short_lived_scratch()
def backfill(
    warehouse: Warehouse,
    readings: DataFrame,
    first_date: date,
    last_date: date,
    revision: int,
) -> None:
    """Overwrite only the summary partitions from ``first_date`` to ``last_date`` inclusive.

    Fences and medians are computed from the full history in ``readings``, not just the date range.
    """
    if first_date > last_date:
        raise ValueError(f"The range {first_date} to {last_date} is empty")
    daily_df = summarise_days(clean_turbines(readings)).filter(
        col("event_date").between(first_date, last_date)
    )
    partition_dates = [
        first_date + timedelta(days=offset)
        for offset in range((last_date - first_date).days + 1)
    ]
    warehouse.overwrite(
        SUMMARY_TABLE,
        score_fleet(daily_df).withColumn("revision", lit(revision)),
        "event_date",
        partition_dates,
    )


def delete_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings, excluding those whose turbine and timestamp are marked for deletion."""
    return delete_keys(
        load_readings(spark, data_dir), load(spark, data_dir, "reading_edits"), READINGS
    )


def patch_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings with individual measures overwritten or set to null by the keyed corrections."""
    return patch_values(
        load_readings(spark, data_dir), load(spark, data_dir, "reading_edits"), READINGS
    )


def refresh_after_edits(
    spark: SparkSession, data_dir: str, copy_folder: str | None = None
) -> DataFrame:
    """Return the scored daily summary of a corrected copy of the raw readings."""
    output_dir = copy_folder or scratch_path(spark, "edited")
    return score_edited_copy(
        load_readings(spark, data_dir),
        load(spark, data_dir, "reading_edits"),
        output_dir,
    )


@short_lived_scratch()
def edit_and_reload_feeds(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    copy_folder: str | None = None,
) -> DataFrame:
    """Write corrected feed files to a new directory, refresh from it, and return the cleaned table."""
    output_dir = copy_folder or scratch_path(spark, "edited")
    if is_written(spark, output_dir):
        raise FileExistsError(f"{output_dir} already holds a copy")
    restore_files(
        edit_lines(
            load(spark, data_dir, "csv_lines"), load(spark, data_dir, "reading_edits")
        ),
        output_dir,
    )
    return refresh_from_csv(spark, output_dir, database).cleaned


@short_lived_scratch()
def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    first_date: date = date(2024, 3, 11),
    last_date: date = date(2024, 3, 17),
) -> DataFrame:
    """Publish the summary as revision 1, then backfill a date range with corrections as revision 2."""
    warehouse = Warehouse(spark, database)
    readings = load_readings(spark, data_dir)
    original_df = score_readings(readings).withColumn("revision", lit(1))
    warehouse.replace(SUMMARY_TABLE, original_df, "event_date")
    corrected_df = apply_edits(
        readings, load(spark, data_dir, "reading_edits"), READINGS
    )
    backfill(warehouse, corrected_df, first_date, last_date, revision=2)
    return warehouse.read(SUMMARY_TABLE).select(*original_df.columns)
