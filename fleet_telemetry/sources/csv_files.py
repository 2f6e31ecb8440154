"""CSV I/O for turbine feeds: read feed files, restore them from archived lines, and export copies."""

import uuid
from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from fleet_telemetry.functions.csv_fields import (
    BYTE_ORDER_MARK,
    is_blank,
    parse_field,
    split_fields,
)
from fleet_telemetry.functions.numeric import floor_div
from fleet_telemetry.functions.sql import columns, aliased_columns
from fleet_telemetry.operators.joins import join_lookup
from fleet_telemetry.settings import (
    rows_per_task,
    session_settings,
    get_shuffle_partitions,
)
from fleet_telemetry.sources.scratch import materialize

# Feed schema: the header names, and the column and type each field maps to by position.
HEADER = ("timestamp", "turbine_id", "wind_speed", "wind_direction", "power_output")
FIELDS = {
    "reading_time": "timestamp_ntz",
    "turbine_id": "bigint",
    "wind_speed": "double",
    "wind_direction": "int",
    "power_output": "double",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LINES_PER_PART = 10_000
_NAME_CHARS_PER_FOLDER = 200
# Matches the URI of a restored file part. Captures the folder, the part number and the encoded file name.
_RESTORED_PART_PATTERN = "'^(.*)/restored=(-?[0-9]+)~(.*)/[^/]*$'"
_LINE_LOCATION_COLUMNS = (
    "_metadata.file_path AS uri",
    "_metadata.file_block_start AS block_start",
    "value AS line_text",
)
_LOSSLESS_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_feeds(spark: SparkSession, path: str, with_path: bool = False) -> DataFrame:
    """Read the CSV files under a path or glob into one typed row per data line, tagged with its file name.

    Each file's first non-blank line is treated as its header, regardless of content. Missing or unparseable fields
    become null without affecting the rest of the line, and any extra fields are ignored.
    ``with_path`` adds the full ``source_path``, which distinguishes files with the same name.
    """
    data_lines = read_feed_lines(spark, path).filter("is_data")
    return data_lines.select(*FIELDS, "source_file", *["source_path"] * with_path)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under a path or glob and apply ``parse_feed_lines``. Large files are read in blocks."""
    with limit_listing_parallelism(spark):
        lines = spark.read.text(path, recursiveFileLookup=True)
    return parse_feed_lines(lines.selectExpr(*_LINE_LOCATION_COLUMNS))


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing at two tasks per core instead of one task per folder.

    The metadata each task sends to the driver is several times larger than the listing entry for a feed file.
    """
    max_tasks = min(
        2 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get(_LISTING_PARALLELISM_KEY)),
    )
    return session_settings(spark, {_LISTING_PARALLELISM_KEY: max_tasks})


def stream_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Stream the lines of files arriving under ``path``. Each micro-batch can be passed to ``parse_feed_lines``."""
    return spark.readStream.text(path, recursiveFileLookup=True).selectExpr(
        *_LINE_LOCATION_COLUMNS
    )


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse each line once and add ``source_file``, ``source_path`` and ``is_data``.

    ``lines`` must contain complete files. Lines with a null key also retain their raw ``fields`` as strings.
    """
    parsed = materialize(
        parse_lines(
            lines.selectExpr("*", "monotonically_increasing_id() AS position")
        ).selectExpr(
            *FIELDS,
            "uri",
            "block_start",
            f"if({is_blank('line_text')}, NULL, position) AS position",
            "if(reading_time IS NULL OR turbine_id IS NULL, fields, NULL) AS fields",
        )
    )
    folder, part_no, file_name = (
        f"regexp_extract(uri, {_RESTORED_PART_PATTERN}, {group})" for group in (1, 2, 3)
    )
    file_name = f"translate(regexp_replace({file_name}, '/more[0-9]+=~', ''), '@', '%')"
    file_metadata = (
        parsed.groupBy("uri")
        .agg(
            *aliased_columns(
                first="min(struct(block_start, position)) FILTER (WHERE position IS NOT NULL)"
            )
        )
        .withColumns(
            columns(
                rank=f"if(first IS NULL, NULL, coalesce(try_cast({part_no} AS bigint), 0))",
                source_file=_decode_uri(
                    f"if({part_no} = '', substring_index(uri, '/', -1), {file_name})"
                ),
                source_path=_decode_uri(
                    f"if({part_no} = '', uri, {folder} || '/' || {file_name})"
                ),
            )
        )
        .selectExpr(
            "* EXCEPT (first, rank)",
            "min_by(first.position, rank) OVER (PARTITION BY source_path) AS header",
        )
    )
    is_data = "(position != header) IS TRUE AS is_data"
    return join_lookup(parsed, file_metadata, ["uri"]).selectExpr(
        *FIELDS, "source_file", "source_path", "fields", is_data
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split each line into raw string ``fields`` and add the five typed feed columns."""
    field_exprs = [f"get(fields, {index})" for index in range(len(FIELDS))]
    return lines.withColumns(columns(fields=split_fields("line_text"))).selectExpr(
        "*", cast_fields(field_exprs)
    )


def restore_files(lines: DataFrame, folder: str) -> None:
    """Append archived lines (``source_file``, ``line_no``, ``line_text``) to ``folder`` as CSV files.

    Spark controls output file names, so the original name is encoded in a ``restored=<part>~<name>`` partition
    folder, with long names continuing in subfolders. Large files are split into parts to limit the rows written
    per task; the parts are read back as a single file.
    """
    spark = lines.sparkSession
    encoded_name = "translate(replace(replace(url_encode(source_file), '+', '%20'), '*', '%2A'), '%', '@')"
    line_count, max_name_length = lines.selectExpr(
        "count(*)", "3 * coalesce(max(octet_length(source_file)), 0)"
    ).first()
    part_size = min(
        max(line_count // get_shuffle_partitions(spark), _MIN_LINES_PER_PART),
        rows_per_task(spark),
    )
    partition_columns = {
        "restored": f"{floor_div('line_no', part_size)} || '~' || left({encoded_name}, {_NAME_CHARS_PER_FOLDER})"
    }
    for start in range(_NAME_CHARS_PER_FOLDER, max_name_length, _NAME_CHARS_PER_FOLDER):
        partition_columns[f"more{start}"] = (
            f"'~' || substr({encoded_name}, {start + 1}, {_NAME_CHARS_PER_FOLDER})"
        )
    # Readers strip a BOM at the start of a file. Double it on BOM-only lines so they are not read back as blank.
    escaped_text = f"if(rtrim(line_text) = '{BYTE_ORDER_MARK}', '{BYTE_ORDER_MARK}' || line_text, line_text)"
    (
        lines.select(
            *aliased_columns(**partition_columns, line_text=escaped_text), "line_no"
        )
        .repartition(get_shuffle_partitions(spark), *partition_columns)
        .sortWithinPartitions(*partition_columns, "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy(*partition_columns)
        .text(folder)
    )


def export_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` at full precision as CSV files with a header. ``folder`` must not already exist.

    Timestamps use the feed format, with fractional seconds only when nonzero.
    """
    formatted_columns = (
        df[name].cast("string") if dtype == "timestamp_ntz" else df[name]
        for name, dtype in df.dtypes
    )
    df.select(*formatted_columns).write.options(**_LOSSLESS_OPTIONS).csv(folder)


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``export_csv``. String columns may contain newlines, so files with them are not splittable."""
    has_strings = any(isinstance(field.dataType, StringType) for field in schema)
    # An empty field is null for any nullValue. With the default, a quoted empty string would be read as null too.
    return spark.read.options(**_LOSSLESS_OPTIONS).csv(
        folder, schema, nullValue=uuid.uuid4().hex, multiLine=has_strings
    )


def cast_fields(field_exprs: Iterable[str]) -> str:
    """Build a SQL expression that casts the five string fields to the typed feed columns.

    The casts are wrapped in a generator to block predicate pushdown, which would parse the fields twice.
    """
    cast_exprs = [
        f"{parse_field(expr, dtype)} AS {name}"
        for expr, (name, dtype) in zip(field_exprs, FIELDS.items())
    ]
    return f"inline(array(struct({', '.join(cast_exprs)})))"


def _decode_uri(uri: str) -> str:
    return f"url_decode(replace({uri}, '+', '%2B'))"
