"""Validate CSV files and lines against the feed schema instead of assuming that column positions are correct."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.csv_fields import split_fields
from fleet_telemetry.functions.sql import columns, aliased_columns, text_literal
from fleet_telemetry.sources.csv_files import FIELDS, HEADER, parse_lines
from fleet_telemetry.sources.dataset import load
from fleet_telemetry.sources.lines import (
    NON_BLANK_LINE_NO,
    LINE_COLUMNS,
    mark_data_lines,
)
from fleet_telemetry.sources.scratch import materialize, short_lived_scratch
from fleet_telemetry.sources.warehouse import Warehouse

ACCEPTED_TABLE = "accepted_lines"
QUARANTINE_TABLE = "malformed_lines"

_BYTE_ORDER_MARK = "\ufeff"


@short_lived_scratch()
def sort_out_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Write each data line to either the typed accepted table or the quarantine table; return the quarantined lines."""
    validated_df = materialize(
        parse_lines(mark_data_lines(lines).filter("is_data"))
        .withColumns(columns(reason=_rejection_reason()))
        .withColumns(columns(line_text="if(reason IS NULL, NULL, line_text)"))
        .select(*LINE_COLUMNS, "reason", *FIELDS)
    )
    warehouse.replace(
        ACCEPTED_TABLE,
        validated_df.filter("reason IS NULL").drop("line_text", "reason"),
    )
    return warehouse.replace(
        QUARANTINE_TABLE, validated_df.filter("reason IS NOT NULL").drop(*FIELDS)
    )


def check_schemas(lines: DataFrame) -> DataFrame:
    """Validate each file's header and count the lines whose field count differs from the header's.

    Lines are aggregated by field count first, which avoids joining the header back to them. A file passes if it
    has the expected header and at most 1% of its data lines have the wrong field count.
    """
    field_count_aggs = aliased_columns(
        lines=f"count({NON_BLANK_LINE_NO})",
        first_line_no=f"min({NON_BLANK_LINE_NO})",
        first_line=f"min_by(line_text, {NON_BLANK_LINE_NO})",
    )
    file_aggs = aliased_columns(
        header="min_by(first_line, first_line_no)",
        data_lines="greatest(sum(lines) - 1, 0)",
        wrong_width_lines="coalesce(sum(lines) - min_by(lines, first_line_no), 0)",
    )
    return (
        lines.groupBy(
            "source_file", *aliased_columns(width=f"size({split_fields('line_text')})")
        )
        .agg(*field_count_aggs)
        .groupBy("source_file")
        .agg(*file_aggs)
        .selectExpr(
            "source_file",
            f"{_header_status('header')} AS header_status",
            "data_lines",
            "wrong_width_lines",
        )
        .withColumns(
            columns(
                passed="header_status = 'ok' AND wrong_width_lines * 100 <= data_lines"
            )
        )
    )


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Quarantine malformed CSV lines with a rejection reason instead of silently dropping them or nulling fields."""
    return sort_out_lines(
        Warehouse(spark, database), load(spark, data_dir, "csv_lines")
    )


def check_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the CSV files for schema drift in the header or field count."""
    return check_schemas(load(spark, data_dir, "csv_lines"))


def _rejection_reason() -> str:
    """Build a SQL expression for a parsed line's first validation error, or null if the line is valid.

    Empty and implausible measure values are not treated as errors.
    """
    parse_error_conditions = [
        f"({name} IS NULL AND get(fields, {index}) != '')"
        for index, name in enumerate(FIELDS)
    ]
    return f"""CASE
        WHEN get(fields, 0) = '{HEADER[0]}' THEN 'repeated_header'
        WHEN size(fields) != {len(HEADER)} THEN 'field_count'
        WHEN reading_time IS NULL THEN 'bad_time'
        WHEN turbine_id IS NULL THEN 'bad_turbine'
        WHEN {" OR ".join(parse_error_conditions)} THEN 'bad_measure' END"""


def _header_status(header: str) -> str:
    without_bom = f"regexp_replace({header}, '^{_BYTE_ORDER_MARK}', '')"
    lowercased = f"translate({without_bom}, '{ascii_uppercase}', '{ascii_lowercase}')"
    actual_names = f"transform({split_fields(lowercased)}, name -> trim(name))"
    expected_names = f"array({', '.join(map(text_literal, HEADER))})"
    return f"""CASE
        WHEN {actual_names} = {expected_names} THEN 'ok'
        WHEN sort_array({actual_names}) = sort_array({expected_names}) THEN 'reordered'
        WHEN slice({actual_names}, 1, {len(HEADER)}) = {expected_names} THEN 'extra_columns'
        ELSE 'mismatch' END"""
