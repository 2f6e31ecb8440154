"""Recover readings that positional parsing dropped or misread after a sender changed its layout or formats."""

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.csv_fields import is_blank, split_fields, strip_bom
from fleet_telemetry.functions.sql import (
    columns,
    identifier_list,
    aliased_columns,
    text_literal,
)
from fleet_telemetry.operators.joins import join_lookup
from fleet_telemetry.operators.keys import has_key
from fleet_telemetry.sources.csv_files import FIELDS, HEADER, parse_lines, cast_fields
from fleet_telemetry.sources.dataset import load
from fleet_telemetry.sources.lines import LINE_COLUMNS, mark_data_lines
from fleet_telemetry.sources.scratch import materialize, short_lived_scratch
from fleet_telemetry.sources.warehouse import Warehouse
from fleet_telemetry.turbines import READINGS

RAW_TABLE = "line_readings"
UNREADABLE_TABLE = "unreadable_lines"

_LINE_KEY = ["source_file", "line_no"]
_REPAIRS = {"timestamp_ntz": "replace({}, 'T', ' ')", "double": "replace({}, ',', '.')"}


def reparse_lines(lines: DataFrame) -> DataFrame:
    """Reparse each data line using the layout inferred from its file's first non-blank line.

    That line determines whether the delimiter is a semicolon. If it contains all five header names, fields are
    mapped by name; otherwise it is treated as data. A ``T`` separator in timestamps and decimal commas are accepted.
    The ``ordinary`` column holds the result of the default positional parse, if any.
    """
    default_parsed = parse_lines(mark_data_lines(lines)).selectExpr(
        *LINE_COLUMNS,
        f"if(is_data AND {has_key(READINGS)}, struct({identifier_list(FIELDS)}), NULL) AS ordinary",
    )
    first_line_numbers = materialize(
        lines.groupBy("source_file").agg(*aliased_columns(start_no="min(line_no)"))
    )

    def drop_blank_lines(df: DataFrame) -> DataFrame:
        text_expr = (
            f"if(line_no = start_no, {strip_bom('line_text')}, line_text) AS text"
        )
        return (
            join_lookup(df, first_line_numbers, ["source_file"])
            .selectExpr("*", text_expr)
            .filter(f"NOT {is_blank('text')}")
        )

    def split_by_delimiter(text: str) -> str:
        return f"if(by_semicolon, {split_fields(text, ';')}, {split_fields(text)})"

    normalized_name = "translate(trim(name), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    header_indexes = [
        f"int(array_position(names, {text_literal(name)})) - 1" for name in HEADER
    ]
    field_indexes = {
        f"place_{default_index}": f"if(has_header, {index}, {default_index})"
        for default_index, index in enumerate(header_indexes)
    }
    layouts = (
        drop_blank_lines(lines)
        .groupBy("source_file")
        .agg(
            *aliased_columns(
                first_no="min(line_no)", first_text="min_by(text, line_no)"
            )
        )
        .withColumns(
            columns(
                by_semicolon="contains(first_text, ';') AND NOT contains(first_text, ',')"
            )
        )
        .withColumns(
            columns(
                names=f"transform({split_by_delimiter(strip_bom('first_text'))}, name -> {normalized_name})"
            )
        )
        .withColumns(columns(has_header=f"least({', '.join(header_indexes)}) >= 0"))
        .select(
            "source_file",
            "first_no",
            "by_semicolon",
            "has_header",
            *aliased_columns(**field_indexes),
        )
    )
    field_exprs = [
        _REPAIRS.get(dtype, "{}").format(f"get(fields, {index})")
        for dtype, index in zip(FIELDS.values(), field_indexes)
    ]
    return (
        join_lookup(drop_blank_lines(default_parsed), layouts, ["source_file"])
        .filter("line_no > first_no OR NOT has_header")
        .withColumns(columns(fields=split_by_delimiter("text")))
        .selectExpr(*LINE_COLUMNS, "ordinary", cast_fields(field_exprs))
    )


@short_lived_scratch()
def mend_raw_table(warehouse: Warehouse, reread: DataFrame) -> DataFrame:
    """Upsert recovered and corrected lines into the raw table and return those changes.

    The quarantine table is overwritten with the data lines that still lack a key. The operation is idempotent.
    """
    warehouse.replace(
        UNREADABLE_TABLE,
        reread.filter(f"NOT {has_key(READINGS)}").select(*LINE_COLUMNS),
    )
    changes = reread.filter(
        f"{has_key(READINGS)} AND NOT ordinary <=> struct({identifier_list(FIELDS)})"
    ).selectExpr(
        *_LINE_KEY, "if(ordinary IS NULL, 'recovered', 'corrected') AS outcome", *FIELDS
    )
    warehouse.replace_keys(RAW_TABLE, changes.drop("outcome"), _LINE_KEY)
    return changes


def recover_misread_lines(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load the raw table with the default CSV parser, repair it, and return the recovered or corrected lines."""
    warehouse = Warehouse(spark, database)
    reparsed = materialize(reparse_lines(load(spark, data_dir, "csv_lines")))
    warehouse.replace(
        RAW_TABLE,
        reparsed.filter("ordinary IS NOT NULL").select(*_LINE_KEY, "ordinary.*"),
    )
    return mend_raw_table(warehouse, reparsed)
