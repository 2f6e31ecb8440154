"""Incremental refresh of the published tables, and restatements caused by late-arriving data."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.operators.changes import find_changed_dates
from fleet_telemetry.operators.joins import join_sparse
from fleet_telemetry.operators.peers import DEFAULT_THRESHOLD
from fleet_telemetry.plans.ledger import Revision, revising
from fleet_telemetry.settings import compact_parquet_settings
from fleet_telemetry.sources.dataset import load_readings
from fleet_telemetry.sources.loads import split_at
from fleet_telemetry.sources.scratch import materialize, short_lived_scratch
from fleet_telemetry.sources.warehouse import (
    Warehouse,
    distinct_dates,
    needs_repartition,
    filter_by_dates,
)
from fleet_telemetry.turbines import (
    CLEANED_TABLE,
    DAILY_MEAN_COLUMN,
    DAY_KEY,
    DEFAULT_IQR_MULTIPLIER,
    SUMMARY_TABLE,
    late_arrival_condition,
    score_fleet,
    score_readings,
)

HISTORY_TABLE = "reading_history"


def store_revision(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    revision: Revision,
    known_changed_dates: Sequence[date] = (),
) -> list[date]:
    """Write a revision's rows to the date partitions that changed, and return the dates to rescore.

    Returns the changed dates, or all dates if the scores may be out of sync with the table.
    Dates in ``known_changed_dates`` do not need to be compared with the stored data.
    """
    if revision.days is not None:
        return _upsert_turbine_days(warehouse, table, df, revision, known_changed_dates)
    changed_dates = _store_changed_dates(
        warehouse, table, df, revision.dates, whole_table=True
    )
    return (
        changed_dates
        if revision.in_step
        else sorted({*changed_dates, *warehouse.dates(table)})
    )


@short_lived_scratch()
def absorb_load(
    warehouse: Warehouse,
    readings: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    iqr_multiplier: float = DEFAULT_IQR_MULTIPLIER,
) -> None:
    """Apply one batch so that the cleaned and summary tables match a full refresh of all batches so far.

    Only changed date partitions are written. After an interrupted run, all stored data is compared,
    so the next run also repairs any inconsistencies left behind.
    """
    if warehouse.has(HISTORY_TABLE):
        # Merging a batch into existing history takes several passes, so materialize it to avoid recomputation.
        with compact_parquet_settings(warehouse.spark):
            readings = materialize(readings)
    with revising(
        warehouse, HISTORY_TABLE, readings, threshold, iqr_multiplier
    ) as revision:
        known_changed_dates = (
            []
            if revision.altered is None
            else distinct_dates(revision.altered, "event_date")
        )
        stale_dates = store_revision(
            warehouse, CLEANED_TABLE, revision.cleaned, revision, known_changed_dates
        )
        if revision.in_step and not stale_dates:
            return
        if not revision.in_step and warehouse.has(SUMMARY_TABLE):
            stale_dates = sorted({*stale_dates, *warehouse.dates(SUMMARY_TABLE)})
        daily_df = revision.summary
        if revision.days is not None:
            # Unaffected turbine-days keep their stored aggregates and are only rescored.
            stored_df = warehouse.read(SUMMARY_TABLE).select(*daily_df.columns)
            daily_df = daily_df.unionByName(
                join_sparse(stored_df, revision.days, DAY_KEY, "anti")
            )
        # The rows are partitioned by turbine; without a rebalance each task would write a small file per date.
        daily_df = filter_by_dates(daily_df, "event_date", stale_dates).hint(
            "rebalance", "event_date"
        )
        _store_changed_dates(
            warehouse,
            SUMMARY_TABLE,
            score_fleet(daily_df, threshold),
            stale_dates,
            decimals=9,
        )


def find_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the turbine-days whose reading count or anomaly flag differs between two scored summaries."""

    def select_with_suffix(scored_df: DataFrame, suffix: str) -> DataFrame:
        return scored_df.selectExpr(
            *DAY_KEY,
            f"observed_reading_count AS observed_{suffix}",
            f"{DAILY_MEAN_COLUMN} AS avg_{suffix}_mw",
            f"is_anomaly AS anomaly_{suffix}",
        )

    return (
        select_with_suffix(before, "before")
        .join(select_with_suffix(after, "after"), DAY_KEY, "full")
        .filter(
            "observed_before IS DISTINCT FROM observed_after OR anomaly_before IS DISTINCT FROM anomaly_after"
        )
        .select(
            *DAY_KEY,
            "observed_before",
            "observed_after",
            "avg_before_mw",
            "avg_after_mw",
            "anomaly_before",
            "anomaly_after",
        )
    )


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    load_starts: Sequence[datetime] = (datetime(2024, 4, 1), datetime(2024, 4, 2)),
) -> DataFrame:
    """Split the raw readings into batches at ``load_starts``, apply them in order, and return the summary."""
    warehouse = Warehouse(spark, database)
    for readings in split_at(
        load_readings(spark, data_dir), "ingested_at", load_starts
    ):
        absorb_load(warehouse, readings)
    summary_df = warehouse.read(SUMMARY_TABLE)
    return summary_df.select(*DAY_KEY, *summary_df.drop(*DAY_KEY).columns)


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turbine-days whose published metrics change when rows arriving over 36 hours late are included."""
    readings = load_readings(spark, data_dir)
    return find_restatements(
        score_readings(readings.filter(f"NOT {late_arrival_condition()}")),
        score_readings(readings),
    )


def _store_changed_dates(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    dates: list[date],
    whole_table: bool = False,
    decimals: int | None = None,
) -> list[date]:
    """Overwrite the date partitions that differ from ``df``, which holds all rows for ``dates``; return those dates.

    If ``whole_table`` is set, stored partitions missing from ``df`` are dropped and reported as changed.
    """
    stored_df = warehouse.resume(table, df, "event_date")
    if not warehouse.dates(table):
        warehouse.append(table, df, "event_date", needs_repartition(dates))
        return warehouse.dates(table)
    df = materialize(df)
    if not whole_table:
        stored_df = filter_by_dates(stored_df, "event_date", dates)
    changed_dates = find_changed_dates(stored_df, df, "event_date", decimals)
    if changed_dates:
        repartition = needs_repartition(changed_dates)
        warehouse.overwrite(
            table,
            filter_by_dates(df, "event_date", changed_dates),
            "event_date",
            changed_dates,
            repartition,
        )
    return changed_dates


def _upsert_turbine_days(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    revision: Revision,
    known_changed_dates: Sequence[date],
) -> list[date]:
    """Upsert the revised turbine-days into the date partitions that changed, and return those dates.

    Rows are written once, directly to the table. If the write is interrupted, the next run restores it from history.
    """
    stored_df = filter_by_dates(
        warehouse.resume(table, df, "event_date"), "event_date", revision.dates
    )
    replaced_df, retained_df = (
        join_sparse(stored_df, revision.days, DAY_KEY, how) for how in ("semi", "anti")
    )
    dates_to_compare = set(revision.dates).difference(known_changed_dates)
    before_df, after_df = (
        filter_by_dates(side_df, "event_date", dates_to_compare)
        for side_df in (replaced_df, df)
    )
    changed_dates = sorted(
        [*known_changed_dates, *find_changed_dates(before_df, after_df, "event_date")]
    )
    if changed_dates:
        merged_df = filter_by_dates(
            df.unionByName(retained_df), "event_date", changed_dates
        )
        warehouse.overwrite(
            table, merged_df, "event_date", regroup=needs_repartition(changed_dates)
        )
    return changed_dates
