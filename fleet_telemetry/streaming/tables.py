"""Streaming jobs that maintain the daily power, latest state, feed quality and edited readings tables."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from fleet_telemetry.functions.sql import (
    columns,
    double,
    identifier_list,
    aliased_columns,
)
from fleet_telemetry.functions.time import calendar_date
from fleet_telemetry.operators.edits import resolve_edits, overlay_edits
from fleet_telemetry.operators.impute import assign_period
from fleet_telemetry.operators.joins import join_sparse, split_by_candidate_keys
from fleet_telemetry.operators.keys import (
    dedupe,
    has_key,
    keep_first_per_key,
    require_keys,
)
from fleet_telemetry.operators.outliers import in_range, value_in_range
from fleet_telemetry.sources.scratch import materialize
from fleet_telemetry.sources.warehouse import (
    Warehouse,
    distinct_dates,
    needs_repartition,
    filter_by_dates,
)
from fleet_telemetry.streaming.runner import StreamTarget, replay_as_stream
from fleet_telemetry.turbines import (
    DAY_KEY,
    DIRECTION,
    READING_KEY,
    LATENESS_THRESHOLD,
    POWER,
    READINGS,
    SPEED,
    late_arrival_condition,
)

ON_TIME_TABLE = "on_time_readings"
LATE_TABLE = "late_readings"
DAILY_TABLE = "daily_power"
CLOSED_TABLE = "closed_daily_power"
WATERMARK_TABLE = "fleet_clock"
ACCEPTED_TABLE = "readings_before_closing"
REJECTED_TABLE = "readings_after_closing"
STATE_TABLE = "turbine_state"
WINDOWS_TABLE = "feed_quality_windows"
JOURNAL_TABLE = "readings_and_edits"
EDITED_TABLE = "edited_readings"

_TIME_COLUMN_BY_MEASURE = {
    SPEED: "speed_time",
    DIRECTION: "direction_time",
    POWER: "power_time",
}
_MEASURES = [measure.name for measure in _TIME_COLUMN_BY_MEASURE]
_ERROR_COUNT_COLUMNS = ["keyless_count", "null_count", "invalid_count"]


def start_daily_power(
    readings: DataFrame,
    target: StreamTarget,
    late_after: timedelta = LATENESS_THRESHOLD,
) -> StreamingQuery:
    """Upsert power statistics per turbine-day, and route late rows to a side table.

    Lateness is based on each row's ingestion delay rather than a watermark, so results are independent of batching.
    A resent row can supersede an earlier one, so the turbine-days in each batch are recomputed from a journal table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.warehouse.append_batch(
            LATE_TABLE, batch_df.filter(late_arrival_condition(late_after)), batch_id
        )
        on_time_df = batch_df.filter(
            f"NOT {late_arrival_condition(late_after)}"
        ).select(*READING_KEY, "ingest_seq", POWER.name, "event_date")
        journal_df, _ = _append_to_journal(target.warehouse, ON_TIME_TABLE, on_time_df)
        candidates_df, _ = split_by_candidate_keys(journal_df, on_time_df, DAY_KEY)
        daily_df = (
            dedupe(candidates_df, READINGS).groupBy(*DAY_KEY).agg(*_power_aggregates())
        )
        target.warehouse.replace_keys(DAILY_TABLE, daily_df, DAY_KEY, "event_date")

    return target.start(
        assign_period(require_keys(readings, READINGS), READINGS), process_batch
    )


def start_closed_days(
    readings: DataFrame, target: StreamTarget, wait: timedelta = LATENESS_THRESHOLD
) -> StreamingQuery:
    """Append final power statistics for each turbine-day once the fleet's max event time is ``wait`` past its end.

    Intended for consumers that cannot handle restatements. Future-dated readings (later than their ingestion time)
    do not advance the watermark, so a logger with a bad clock cannot close a day. No rows are lost: they are buffered
    in a journal table while their day is open, or routed to a side table if it has closed. Deduplication keeps the
    row with the lowest ``ingest_seq`` per key.
    """
    warehouse = target.warehouse

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_max_time_df = batch_df.filter("reading_time <= ingested_at").selectExpr(
            "max(reading_time) AS latest"
        )
        warehouse.append_batch(WATERMARK_TABLE, batch_max_time_df, batch_id)
        max_times_df = warehouse.read(WATERMARK_TABLE).selectExpr(
            *(
                f"max(latest) FILTER (WHERE batch_id < {bound})"
                for bound in (batch_id, batch_id + 1)
            )
        )
        was_closed, is_closed = (
            (
                f"event_date < {calendar_date((max_time - wait).date())}"
                if max_time
                else "false"
            )
            for max_time in max_times_df.first()
        )
        warehouse.append_batch(REJECTED_TABLE, batch_df.filter(was_closed), batch_id)
        accepted_df = batch_df.filter(f"NOT ({was_closed})").select(
            *READING_KEY, "ingest_seq", POWER.name, "event_date"
        )
        warehouse.append_batch(ACCEPTED_TABLE, accepted_df, batch_id, "event_date")
        newly_closed_df = warehouse.read(ACCEPTED_TABLE).filter(
            f"{is_closed} AND NOT ({was_closed})"
        )
        daily_df = (
            keep_first_per_key(newly_closed_df, READING_KEY, ["ingest_seq", "batch_id"])
            .groupBy(*DAY_KEY)
            .agg(*_power_aggregates())
        )
        warehouse.append_batch(CLOSED_TABLE, daily_df, batch_id, "event_date")

    return target.start(
        assign_period(require_keys(readings, READINGS), READINGS), process_batch
    )


def start_latest_state(readings: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert each turbine's last reading time and latest valid value per measure; the first ingested row wins ties.

    The streaming state is one row per turbine, and partial aggregation reduces each task to that before the shuffle.
    """

    def process_batch(updates_df: DataFrame, _: int) -> None:
        target.warehouse.replace_keys(STATE_TABLE, updates_df, ["turbine_id"])

    agg_exprs = {"last_reading_time": "max(reading_time)"}
    for measure, time_col in _TIME_COLUMN_BY_MEASURE.items():
        latest_expr = f"max(if({in_range(measure)}, struct(reading_time, ~ingest_seq, {measure.name} AS value), NULL))"
        agg_exprs |= {
            measure.name: f"{latest_expr}.value",
            time_col: f"{latest_expr}.reading_time",
        }
    return target.start(
        require_keys(readings, READINGS)
        .groupBy("turbine_id")
        .agg(*aliased_columns(**agg_exprs)),
        process_batch,
        "update",
    )


def start_quality_monitor(
    readings: DataFrame,
    target: StreamTarget,
    length: str = "24 hours",
    slide: str = "6 hours",
    max_faulty_pct: float = 10,
) -> StreamingQuery:
    """Count invalid rows per source file over sliding windows, alerting when they exceed ``max_faulty_pct``.

    Each window stores the ID of the last batch merged into it, so a retried batch is not double-counted.
    """
    window_key = ["source_file", "window_start", "window_date"]
    count_exprs = {
        "row_count": "count(*)",
        **{name: f"count_if(fault = '{name}')" for name in _ERROR_COUNT_COLUMNS},
    }
    alert_column = columns(
        alert=f"({' + '.join(_ERROR_COUNT_COLUMNS)}) * 100 > row_count * {double(max_faulty_pct)}"
    )

    def merge_counts(df: DataFrame, _: DataFrame) -> DataFrame:
        # On a retry, the stored counts already include this batch, so take the max instead of the sum.
        total_exprs = {
            name: f"if(min(batch_id) = max(batch_id), max({name}), sum({name}))"
            for name in count_exprs
        }
        return (
            df.groupBy(*window_key)
            .agg(*aliased_columns(**total_exprs, batch_id="max(batch_id)"))
            .withColumns(alert_column)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            batch_df.groupBy(*window_key)
            .agg(*aliased_columns(**count_exprs, batch_id=f"{batch_id}L"))
            .withColumns(alert_column)
        )
        target.warehouse.merge(
            WINDOWS_TABLE,
            materialize(counts_df),
            merge_counts,
            "window_date",
            ["source_file"],
        )

    error_type_expr = f"""CASE
        WHEN NOT {has_key(READINGS)} THEN 'keyless_count'
        WHEN {" OR ".join(f"{name} IS NULL" for name in _MEASURES)} THEN 'null_count'
        WHEN NOT ({" AND ".join(map(in_range, READINGS.measures))}) THEN 'invalid_count' END"""
    windowed_df = (
        readings.selectExpr(
            "source_file",
            "coalesce(reading_time, ingested_at) AS time",
            f"{error_type_expr} AS fault",
        )
        .withColumn("window", window("time", length, slide))
        .withColumns(
            columns(window_start="window.start", window_date="date(window.start)")
        )
    )
    return target.start(windowed_df.select(*window_key, "fault"), process_batch)


def start_editing(
    readings: DataFrame, edits: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Maintain a table of corrected readings, whether an edit arrives before or after its reading.

    Both streams are appended to one journal table, which retains edits indefinitely until their readings arrive.
    Only the turbine-days in a batch are recomputed; other rows in the same partitions are written once, without a
    shuffle by key. A batch retried after a failure fully rebuilds its date partitions from the journal.
    """
    warehouse = target.warehouse

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal_df, dates = _append_to_journal(warehouse, JOURNAL_TABLE, batch_df)
        can_update_incrementally = warehouse.note(JOURNAL_TABLE) not in (
            None,
            str(batch_id),
        )
        warehouse.set_note(JOURNAL_TABLE, str(batch_id))
        if can_update_incrementally:
            overlapping_dates = set(dates).intersection(warehouse.dates(EDITED_TABLE))
            existing_df = filter_by_dates(
                warehouse.read(EDITED_TABLE), "event_date", overlapping_dates
            )
            changed_keys_df = materialize(
                filter_by_dates(batch_df, "event_date", overlapping_dates)
                .select(*DAY_KEY)
                .distinct()
            )
            candidates_df, _ = split_by_candidate_keys(
                filter_by_dates(journal_df, "event_date", overlapping_dates),
                changed_keys_df,
                DAY_KEY,
            )
            to_recompute_df = candidates_df.unionByName(
                filter_by_dates(
                    journal_df, "event_date", set(dates) - overlapping_dates
                )
            )
            updated_df = apply_journal_edits(to_recompute_df).unionByName(
                split_by_candidate_keys(existing_df, changed_keys_df, DAY_KEY)[1]
            )
        else:
            updated_df = apply_journal_edits(journal_df)
        warehouse.overwrite(
            EDITED_TABLE, updated_df, "event_date", dates, needs_repartition(dates)
        )

    def apply_journal_edits(journal_df: DataFrame) -> DataFrame:
        resolved_edits_df = resolve_edits(
            journal_df.filter("edit_id IS NOT NULL"), READINGS
        )
        joined_df = join_sparse(
            journal_df.filter("ingest_seq IS NOT NULL"), resolved_edits_df, READING_KEY
        )
        edit_id_cols = identifier_list(
            measure.column("edit_id") for measure in READINGS.measures
        )
        edited_df = overlay_edits(
            joined_df.filter("is_deleted IS NOT TRUE"), READINGS
        ).selectExpr(
            *READING_KEY,
            *_MEASURES,
            f"greatest({edit_id_cols}) AS last_edit_id",
            "ingest_seq",
        )
        return materialize(
            assign_period(dedupe(edited_df, READINGS).drop("ingest_seq"), READINGS)
        )

    combined_df = readings.select(*READING_KEY, "ingest_seq", *_MEASURES).unionByName(
        edits.select(*READING_KEY, "edit_id", "edit_kind", "measure_name", "new_value"),
        allowMissingColumns=True,
    )
    return target.start(
        assign_period(require_keys(combined_df, READINGS), READINGS), process_batch
    )


def stream_daily_power_stats(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Stream the raw readings and return daily power statistics per turbine, excluding rows over 36 hours late."""
    daily_df = replay_as_stream(
        Warehouse(spark, database), data_dir, start_daily_power
    ).read(DAILY_TABLE)
    return daily_df.select(*DAY_KEY, *daily_df.drop(*DAY_KEY).columns)


def stream_closed_days(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Return final daily power statistics, each emitted once when the 36-hour watermark passes the end of its day."""
    daily_df = replay_as_stream(
        Warehouse(spark, database), data_dir, start_closed_days
    ).read(CLOSED_TABLE)
    return daily_df.select(*DAY_KEY, *daily_df.drop(*DAY_KEY, "batch_id").columns)


def stream_latest_state(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Stream the raw readings and return each turbine's last reading time and last valid speed, direction and power."""
    return replay_as_stream(
        Warehouse(spark, database), data_dir, start_latest_state
    ).read(STATE_TABLE)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Stream the raw readings and return invalid row counts per feed over sliding 24-hour windows."""
    warehouse = replay_as_stream(
        Warehouse(spark, database), data_dir, start_quality_monitor
    )
    return warehouse.read(WINDOWS_TABLE).drop("batch_id", "window_date")


def stream_apply_edits(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Stream the raw readings and their edits, and return the corrected readings."""
    warehouse = replay_as_stream(
        Warehouse(spark, database),
        data_dir,
        start_editing,
        ("turbine_readings", "reading_edits"),
    )
    return warehouse.read(EDITED_TABLE).drop("event_date")


def _power_aggregates() -> list[Column]:
    valid_power = value_in_range(POWER)
    return aliased_columns(
        reading_count="count(*)",
        valid_count=f"count({valid_power})",
        min_power_mw=f"min({valid_power})",
        max_power_mw=f"max({valid_power})",
        avg_power_mw=f"avg({valid_power})",
        stddev_power_mw=f"stddev_samp({valid_power})",
    )


def _append_to_journal(
    warehouse: Warehouse, table: str, df: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Append ``df`` to a journal table; return all journal rows for the affected dates, and those dates.

    Writes are at-least-once: a retried batch is appended again, so downstream logic must ignore duplicate rows.
    """
    dates = distinct_dates(df, "event_date")
    warehouse.append(table, df, "event_date", needs_repartition(dates))
    return filter_by_dates(warehouse.read(table), "event_date", dates), dates
