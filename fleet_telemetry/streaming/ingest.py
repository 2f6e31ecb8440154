"""Append-only streaming jobs: CSV ingestion, deduplication, and cleaning against precomputed statistics."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleet_telemetry.functions.sql import aliased_columns
from fleet_telemetry.operators.impute import assign_period
from fleet_telemetry.operators.joins import join_lookup, split_by_candidate_keys
from fleet_telemetry.operators.keys import has_key, keep_first_per_key, require_keys
from fleet_telemetry.operators.outliers import flag_outliers, mask_flagged
from fleet_telemetry.plans.profile import turbine_fences
from fleet_telemetry.sources.csv_files import (
    FIELDS,
    limit_listing_parallelism,
    parse_feed_lines,
    parse_lines,
    restore_files,
    stream_feeds,
)
from fleet_telemetry.sources.dataset import load
from fleet_telemetry.sources.loads import split_by_hash
from fleet_telemetry.sources.warehouse import Warehouse, distinct_dates, filter_by_dates
from fleet_telemetry.streaming.runner import StreamTarget, land_batch, replay_as_stream
from fleet_telemetry.turbines import DAY_KEY, DIRECTION, READING_KEY, READINGS

RAW_TABLE = "raw_readings"
KEYLESS_TABLE = "keyless_readings"
UNIQUE_TABLE = "unique_readings"
FENCES_TABLE = "turbine_fences"
CHECKED_TABLE = "checked_readings"


def start_ingest(feeds: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append each file from ``stream_feeds`` to the raw table exactly once, quarantining rows with null keys."""

    def to_raw_records(df: DataFrame) -> DataFrame:
        return assign_period(
            require_keys(df, READINGS).select(*FIELDS, "source_file"), READINGS
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = (
            parse_feed_lines(batch_df)
            .filter("is_data")
            .select(*FIELDS, "source_file", "fields")
        )
        target.warehouse.append_batch(
            RAW_TABLE, to_raw_records(parsed_df), batch_id, "event_date"
        )
        target.warehouse.append_batch(
            KEYLESS_TABLE, parsed_df.filter(f"NOT {has_key(READINGS)}"), batch_id
        )

    schema_df = to_raw_records(
        parse_lines(feeds.withColumnRenamed("uri", "source_file"))
    )
    target.warehouse.create_batched(RAW_TABLE, schema_df, "event_date")
    return target.start(feeds, process_batch)


def start_dedupe(readings: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Deduplicate readings by turbine and timestamp, keeping the first to arrive, with no limit on lateness."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _append_new_keys(target.warehouse, UNIQUE_TABLE, batch_df, READING_KEY)

    dated_df = assign_period(require_keys(readings, READINGS), READINGS)
    value_cols = ["ingest_seq", "wind_speed", "wind_direction", "power_output"]
    return target.start(
        dated_df.select(*READING_KEY, "event_date", *value_cols), process_batch
    )


def start_cleaning(readings: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Flag outliers and impute values using the stored IQR fences and medians, appending each ingested row once."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        cleaned_df = clean_with_fences(batch_df, target.warehouse.read(FENCES_TABLE))
        _append_new_keys(
            target.warehouse,
            CHECKED_TABLE,
            assign_period(cleaned_df, READINGS),
            ["ingest_seq"],
        )

    return target.start(require_keys(readings, READINGS), process_batch)


def clean_with_fences(readings: DataFrame, fences_df: DataFrame) -> DataFrame:
    """Flag outliers and impute values row by row. Turbines without IQR fences get only the physical range checks."""
    stat_exprs = {
        measure.column(
            name
        ): f"max({name}) FILTER (WHERE measure_name = '{measure.name}')"
        for measure in READINGS.fenced
        for name in ("lower_fence", "upper_fence", "valid_median")
    }
    joined_df = join_lookup(
        readings,
        fences_df.groupBy("turbine_id").agg(*aliased_columns(**stat_exprs)),
        ["turbine_id"],
    )
    return mask_flagged(flag_outliers(joined_df, READINGS), READINGS).selectExpr(
        "ingest_seq",
        *READING_KEY,
        *[measure.outlier for measure in READINGS.measures],
        *[
            f"coalesce({m.masked}, {m.column('valid_median')}) AS {m.final}"
            for m in READINGS.fenced
        ],
        f"{DIRECTION.masked} AS wind_direction_valid",
    )


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Land the dataset's CSV files in two incremental loads, ingest them as a stream, and return the raw table."""
    target = StreamTarget.within(Warehouse(spark, database), start_ingest)
    feeds = None
    with limit_listing_parallelism(spark):
        for load_index, lines_df in enumerate(
            split_by_hash(load(spark, data_dir, "csv_lines"), "source_file")
        ):
            landing_dir = land_batch(
                target, "feeds", load_index, partial(restore_files, lines_df)
            )
            if feeds is None:
                # Defining a stream triggers a full file listing, so define it once and reuse it for later loads.
                feeds = stream_feeds(spark, landing_dir)
            start_ingest(feeds, target).awaitTermination()
    return target.warehouse.read(RAW_TABLE).drop("batch_id")


def stream_dedupe_readings(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Replay the raw readings as a stream and return the deduplicated readings."""
    deduped_df = replay_as_stream(
        Warehouse(spark, database), data_dir, start_dedupe
    ).read(UNIQUE_TABLE)
    return deduped_df.select(
        *READING_KEY, "event_date", *deduped_df.drop(*READING_KEY, "event_date").columns
    )


def stream_clean_readings(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Compute and store IQR fences in a batch run, then use them to clean a stream of the raw readings."""
    warehouse = Warehouse(spark, database)
    warehouse.replace(FENCES_TABLE, turbine_fences(spark, data_dir))
    return (
        replay_as_stream(warehouse, data_dir, start_cleaning)
        .read(CHECKED_TABLE)
        .drop("event_date")
    )


def _append_new_keys(
    warehouse: Warehouse, table: str, df: DataFrame, keys: Sequence[str]
) -> None:
    """Append one row per new key. Rows with the same key share a turbine-day, so only those days are searched."""
    existing_df = filter_by_dates(
        warehouse.resume(table, df, "event_date"),
        "event_date",
        distinct_dates(df, "event_date"),
    )
    candidates_df, _ = split_by_candidate_keys(existing_df, df, DAY_KEY)
    warehouse.append(
        table,
        keep_first_per_key(df, keys, ["ingest_seq"]).join(
            candidates_df, list(keys), "anti"
        ),
        "event_date",
    )
