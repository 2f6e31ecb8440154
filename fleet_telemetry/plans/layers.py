"""Load CSV lines through the raw, cleaned and summary layers, and reconcile the line counts."""

from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from fleet_telemetry.functions.numeric import sum_or_zero
from fleet_telemetry.functions.sql import columns, aliased_columns
from fleet_telemetry.operators.changes import fingerprint
from fleet_telemetry.operators.grid import OFF_GRID, infer_grid
from fleet_telemetry.operators.keys import dedupe, has_key
from fleet_telemetry.operators.peers import DEFAULT_THRESHOLD
from fleet_telemetry.plans.refresh import publish_cleaned, publish_summary
from fleet_telemetry.sources.csv_files import FIELDS, parse_lines
from fleet_telemetry.sources.dataset import load
from fleet_telemetry.sources.lines import LINE_COLUMNS, mark_data_lines
from fleet_telemetry.sources.scratch import materialize, short_lived_scratch
from fleet_telemetry.sources.warehouse import Warehouse
from fleet_telemetry.spec import MISSING
from fleet_telemetry.turbines import (
    CLEANED_TABLE,
    DEFAULT_IQR_MULTIPLIER,
    READINGS,
    SUMMARY_TABLE,
    build_series_spec,
)

RAW_TABLE = "raw_lines"
KEYLESS_TABLE = "keyless_lines"
RECONCILIATION_TABLE = "load_reconciliation"
OUTCOME_COLUMNS = [
    "skipped_lines",
    "keyless_lines",
    "duplicate_lines",
    "off_grid_lines",
    "published_rows",
]


class ReconciliationError(RuntimeError):
    """Raised when the published row counts do not reconcile with the ingested lines."""


@short_lived_scratch()
def load_layers(
    warehouse: Warehouse,
    lines: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    iqr_multiplier: float = DEFAULT_IQR_MULTIPLIER,
) -> DataFrame:
    """Build each layer from the previous stored layer, and return line counts per file and outcome.

    Each completed layer is tagged with a fingerprint of the input and settings. A rerun resumes at the
    first layer without a matching fingerprint; different input or settings trigger a full rebuild.
    """
    lines = lines.select(*LINE_COLUMNS)
    run_fingerprint = (
        f"{lines.agg(fingerprint(lines)).collect()[0][0]}/{threshold}/{iqr_multiplier}"
    )
    layers = [RAW_TABLE, KEYLESS_TABLE, CLEANED_TABLE, SUMMARY_TABLE]
    pending_layers = list(
        dropwhile(lambda table: warehouse.note(table) == run_fingerprint, layers)
    )

    if RAW_TABLE in pending_layers:
        warehouse.replace(RAW_TABLE, lines.withColumn("loaded_at", current_timestamp()))
        warehouse.set_note(RAW_TABLE, run_fingerprint)
    parsed_df = _parse(warehouse.read(RAW_TABLE))
    readings = parsed_df.filter("is_data AND NOT is_keyless").select(
        *FIELDS, "source_file"
    )
    builders = {
        KEYLESS_TABLE: lambda: warehouse.replace(
            KEYLESS_TABLE, parsed_df.filter("is_keyless").select(*LINE_COLUMNS)
        ),
        CLEANED_TABLE: lambda: publish_cleaned(warehouse, readings, iqr_multiplier),
        SUMMARY_TABLE: lambda: publish_summary(warehouse, threshold),
    }
    for table, build in builders.items():
        if table in pending_layers:
            build()
            warehouse.set_note(table, run_fingerprint)

    outcomes_df = warehouse.replace(
        RECONCILIATION_TABLE,
        _count_line_outcomes(parsed_df, readings, warehouse.read(CLEANED_TABLE)),
    )
    _reconcile(outcomes_df, warehouse.read(SUMMARY_TABLE))
    return outcomes_df


def layered_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load the dataset's CSV lines through all layers, and return the per-file reconciliation report."""
    return load_layers(Warehouse(spark, database), load(spark, data_dir, "csv_lines"))


def _parse(raw_df: DataFrame) -> DataFrame:
    """Parse and materialize all lines, keeping the raw text only for those to be quarantined."""
    return materialize(
        parse_lines(mark_data_lines(raw_df))
        .withColumns(columns(is_keyless=f"is_data AND NOT {has_key(READINGS)}"))
        .withColumns(columns(line_text="if(is_keyless, line_text, NULL)"))
        .select(*LINE_COLUMNS, "is_data", "is_keyless", *FIELDS)
    )


def _count_line_outcomes(
    parsed_df: DataFrame, readings: DataFrame, cleaned_df: DataFrame
) -> DataFrame:
    """Count each file's lines by outcome.

    Dropped lines are counted from the raw layer and published rows from the cleaned layer, so they can disagree.
    """
    spec = build_series_spec(readings)
    slot = infer_grid(readings, spec).slot_of(spec.time)

    def count_by_file(df: DataFrame, **count_exprs: str) -> DataFrame:
        return df.groupBy("source_file").agg(*aliased_columns(**count_exprs))

    ingested_counts = count_by_file(
        parsed_df,
        line_count="count(*)",
        skipped_lines="count_if(NOT is_data)",
        keyless_lines="count_if(is_keyless)",
    )
    deduped_counts = count_by_file(
        dedupe(readings, spec),
        survivors="count(*)",
        off_grid_lines=f"count_if({slot} = {OFF_GRID})",
    )
    published_counts = count_by_file(
        cleaned_df.filter(f"NOT {MISSING}"), published_rows="count(*)"
    )
    return (
        ingested_counts.join(deduped_counts, "source_file", "left")
        .join(published_counts, "source_file", "full")
        .fillna(0)
        .withColumns(
            columns(
                duplicate_lines="line_count - skipped_lines - keyless_lines - survivors"
            )
        )
        .select("source_file", "line_count", *OUTCOME_COLUMNS)
    )


def _reconcile(outcomes_df: DataFrame, summary_df: DataFrame) -> None:
    checks_df = outcomes_df.selectExpr(
        f"count_if(line_count != {' + '.join(OUTCOME_COLUMNS)})",
        sum_or_zero("published_rows"),
    )
    mismatch_count, published_count = checks_df.collect()[0]
    if mismatch_count:
        raise ReconciliationError(
            f"The lines of {mismatch_count} file(s) do not add up; see table {RECONCILIATION_TABLE}"
        )
    observed_count = summary_df.selectExpr(
        sum_or_zero("observed_reading_count")
    ).collect()[0][0]
    if observed_count != published_count:
        raise ReconciliationError(
            f"The summary counts {observed_count} readings, the cleaned layer {published_count}"
        )
