"""Read CSV files as a table of numbered lines, for jobs that must account for every line."""

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.csv_fields import is_blank
from fleet_telemetry.functions.sql import aliased_columns
from fleet_telemetry.operators.joins import join_lookup
from fleet_telemetry.sources.scratch import materialize

LINE_COLUMNS = ["source_file", "line_no", "line_text"]
NON_BLANK_LINE_NO = f"if({is_blank('line_text')}, NULL, line_no)"


def read_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read the text files under a path or glob as ``source_file`` (a URI), ``line_no`` (1-based) and ``line_text``.

    Large files are read in parallel blocks. Each block's line numbers are offset by the line count of the
    preceding blocks, so no task has to read a whole file. ``options`` are passed to Spark's text source;
    with ``modifiedAfter``, an incremental load skips unchanged files without opening them.
    """
    block_keys = ["source_file", "block_start"]
    lines = materialize(
        spark.read.options(**options)
        .text(path)
        .selectExpr(
            "_metadata.file_path AS source_file",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS position",
            "value AS line_text",
        )
    )
    block_offsets = (
        lines.groupBy(*block_keys)
        .agg(*aliased_columns(size="count(*)", last_position="max(position)"))
        .selectExpr(
            *block_keys,
            "sum(size) OVER (PARTITION BY source_file ORDER BY block_start) - last_position AS shift",
        )
    )
    return join_lookup(lines, block_offsets, block_keys).selectExpr(
        "source_file", "position + shift AS line_no", "line_text"
    )


def get_file_line_bounds(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_line_no`` (its first non-blank line, or null) and ``last_line_no``."""
    bound_aggs = aliased_columns(
        header_line_no=f"min({NON_BLANK_LINE_NO})", last_line_no="max(line_no)"
    )
    return lines.groupBy("source_file").agg(*bound_aggs)


def mark_data_lines(
    lines: DataFrame, line_bounds: DataFrame | None = None
) -> DataFrame:
    """Add ``is_data``, which is false for each file's header and for blank lines.

    Pass ``line_bounds`` if ``lines`` does not include the start of each file.
    """
    with_bounds = join_lookup(
        lines,
        get_file_line_bounds(lines) if line_bounds is None else line_bounds,
        ["source_file"],
    )
    return with_bounds.select(
        *lines.columns,
        *aliased_columns(is_data=f"({NON_BLANK_LINE_NO} > header_line_no) IS TRUE"),
    )


def truncate_files_to_half(lines: DataFrame) -> DataFrame:
    """Simulate partially written files by keeping lines up to half of each file's last line number."""
    with_bounds = join_lookup(lines, get_file_line_bounds(lines), ["source_file"])
    return with_bounds.filter("line_no <= last_line_no - line_no").select(
        *lines.columns
    )
