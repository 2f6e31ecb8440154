"""Delivery checks for completeness, latency, conflicting duplicates and source file consistency."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.sql import columns, identifier_list, aliased_columns
from fleet_telemetry.functions.time import SECOND, steps_between
from fleet_telemetry.operators.bitsets import pack_bits
from fleet_telemetry.operators.joins import join_lookup, join_sparse
from fleet_telemetry.operators.keys import dedupe, reduce_groups, require_keys
from fleet_telemetry.operators.quantiles import exact_quantiles
from fleet_telemetry.settings import compact_parquet_settings
from fleet_telemetry.sources.dataset import load, load_readings
from fleet_telemetry.sources.scratch import materialize, short_lived_scratch
from fleet_telemetry.sources.warehouse import Warehouse
from fleet_telemetry.turbines import READING_KEY, LATENESS_THRESHOLD, READINGS

CONSISTENT_TABLE = "agreed_readings"
CONFLICTS_TABLE = "conflicting_readings"

_MEASURES = ["wind_speed", "wind_direction", "power_output"]


@short_lived_scratch()
def sort_out_conflicts(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    """Write one row per consistent key and one row per conflicting variant to separate tables; return the conflicts.

    A key's duplicates are consistent if and only if the min and max of their measures are equal, so a single
    aggregation detects conflicts. Variants are then counted only for the few conflicting keys.
    """
    keyed_df = require_keys(readings, READINGS)
    measures_struct = f"struct({identifier_list(_MEASURES)})"
    values_struct = f"struct({identifier_list(keyed_df.drop(*READING_KEY).columns)})"
    consistency_aggs = aliased_columns(
        agrees=f"min({measures_struct}) = max({measures_struct})",
        first=f"min_by({values_struct}, ingest_seq)",
    )
    with compact_parquet_settings(warehouse.spark):
        consistency_df = materialize(
            reduce_groups(
                keyed_df,
                READINGS.entity,
                lambda df: df.groupBy(*READING_KEY).agg(*consistency_aggs),
            )
        )
        warehouse.replace(
            CONSISTENT_TABLE,
            consistency_df.filter("agrees").select(*READING_KEY, "first.*"),
        )
    variants_df = materialize(
        join_sparse(
            keyed_df,
            consistency_df.filter("NOT agrees").select(*READING_KEY),
            READING_KEY,
            "semi",
        )
        .groupBy(*READING_KEY, *_MEASURES)
        .agg(
            *aliased_columns(
                first_ingest_seq="min(ingest_seq)",
                send_count="count(DISTINCT ingest_seq)",
            )
        )
    )
    conflicts_df = join_lookup(
        variants_df,
        variants_df.groupBy(*READING_KEY).agg(
            *aliased_columns(variant_count="count(*)")
        ),
        READING_KEY,
    )
    return warehouse.replace(
        CONFLICTS_TABLE,
        conflicts_df.select(
            *READING_KEY, "first_ingest_seq", *_MEASURES, "send_count", "variant_count"
        ),
    )


def reconcile_with_manifest(readings: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare each delivery's declared and loaded row counts and assign a status. Replayed rows are counted once."""
    seq_bitsets_df = pack_bits(readings, ["delivery_id"], "ingest_seq")
    loaded_counts_df = seq_bitsets_df.groupBy("delivery_id").agg(
        *aliased_columns(loaded_rows="sum(bit_count(bits))")
    )
    status_expr = """CASE
        WHEN is_listed IS NULL THEN 'unlisted'
        WHEN declared_rows IS NULL THEN 'undeclared'
        WHEN loaded_rows = declared_rows THEN 'ok'
        WHEN loaded_rows = 0 THEN 'lost'
        WHEN loaded_rows < declared_rows THEN 'short'
        ELSE 'surplus' END"""
    return (
        manifest.selectExpr(
            "delivery_id", "source_file", "declared_rows", "true AS is_listed"
        )
        .dropDuplicates(["delivery_id"])
        .join(loaded_counts_df, "delivery_id", "full")
        .fillna({"loaded_rows": 0})
        .withColumns(
            columns(difference="loaded_rows - declared_rows", status=status_expr)
        )
        .drop("is_listed")
    )


def latency_by_file(
    readings: DataFrame, lateness_threshold: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Compute exact ingestion latency percentiles per source file. The target is at most 5% late readings."""
    delay_expr = steps_between("reading_time", "ingested_at", SECOND)
    delays_df = materialize(
        dedupe(readings, READINGS).selectExpr("source_file", f"{delay_expr} AS delay")
    )
    quantiles = {"median_delay_seconds": 0.5, "p95_delay_seconds": 0.95}
    delay_aggs = aliased_columns(
        max_delay_seconds="max(delay)",
        late_count=f"count_if(delay > {lateness_threshold // SECOND})",
    )
    return (
        exact_quantiles(delays_df, ["source_file"], "delay", quantiles)
        .withColumnRenamed("value_count", "reading_count")
        .join(delays_df.groupBy("source_file").agg(*delay_aggs), "source_file")
        .withColumns(columns(meets_target="late_count * 20 <= reading_count"))
    )


def find_file_changes(readings: DataFrame) -> DataFrame:
    """Return per-file statistics for turbines that appear in multiple source files.

    ``is_home`` marks each turbine's primary file, which is the one with the most readings.
    """
    keyed_df = require_keys(readings, READINGS).select(*READING_KEY, "source_file")
    multi_file_turbines_df = (
        keyed_df.groupBy("turbine_id")
        .agg(*aliased_columns(files="count(DISTINCT source_file)"))
        .filter("files > 1")
    )
    file_aggs = aliased_columns(
        reading_count="count(DISTINCT reading_time)",
        first_time="min(reading_time)",
        last_time="max(reading_time)",
    )
    file_stats_df = materialize(
        join_lookup(keyed_df, multi_file_turbines_df, ["turbine_id"], "semi")
        .groupBy("turbine_id", "source_file")
        .agg(*file_aggs)
    )
    primary_file_agg = aliased_columns(
        home="min_by(source_file, struct(-reading_count, first_time, source_file))"
    )
    with_primary_file_df = join_lookup(
        file_stats_df,
        file_stats_df.groupBy("turbine_id").agg(*primary_file_agg),
        ["turbine_id"],
    )
    return with_primary_file_df.selectExpr(
        *file_stats_df.columns, "source_file = home AS is_home"
    )


def quarantine_conflicting_duplicates(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Quarantine duplicate readings with conflicting values instead of silently keeping one of them."""
    return sort_out_conflicts(
        Warehouse(spark, database), load_readings(spark, data_dir)
    )


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, incomplete and unlisted deliveries by reconciling the senders' manifest with the loaded rows."""
    return reconcile_with_manifest(
        load_readings(spark, data_dir), load(spark, data_dir, "file_deliveries")
    )


def arrival_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's ingestion latency and whether it meets the SLA."""
    return latency_by_file(load_readings(spark, data_dir))


def source_group_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find turbines that violate the assumption of one source file per turbine."""
    return find_file_changes(load_readings(spark, data_dir))
