"""Streaming jobs that raise alerts and retract them when later data invalidates them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from fleet_telemetry.functions.sql import columns, aliased_columns
from fleet_telemetry.functions.time import (
    SECOND,
    interval,
    steps_since_epoch,
    steps_between,
)
from fleet_telemetry.operators.joins import split_by_candidate_keys
from fleet_telemetry.operators.keys import require_keys
from fleet_telemetry.operators.peers import DEFAULT_THRESHOLD
from fleet_telemetry.operators.runs import merge_spans
from fleet_telemetry.plans.incremental import store_revision
from fleet_telemetry.plans.ledger import revising
from fleet_telemetry.plans.refresh import REPORT_COLUMNS
from fleet_telemetry.sources.scratch import materialize
from fleet_telemetry.sources.warehouse import Warehouse, filter_by_dates
from fleet_telemetry.streaming.runner import StreamTarget, replay_as_stream
from fleet_telemetry.turbines import (
    DAILY_MEAN_COLUMN,
    DAY_KEY,
    DEFAULT_IQR_MULTIPLIER,
    READING_KEY,
    POWER,
    READINGS,
    score_fleet,
)

HISTORY_TABLE = "power_history"
DAILY_MEAN_TABLE = "daily_mean_power"
OPEN_ALERTS_TABLE = "open_anomaly_alerts"
ALERT_LOG_TABLE = "anomaly_alert_log"
CONTACT_TABLE = "contact_spans"
SILENCE_TABLE = "silence_alerts"

SILENCE_LIMIT = timedelta(hours=3)


def update_anomaly_alerts(
    warehouse: Warehouse,
    readings: DataFrame,
    batch_id: int,
    threshold: float = DEFAULT_THRESHOLD,
    iqr_multiplier: float = DEFAULT_IQR_MULTIPLIER,
) -> None:
    """Update the open alerts to match a full refresh over all batches so far, and log each change.

    Only the turbine-days that the batch can affect are cleaned again; the rest reuse their stored daily means.
    Only dates whose means changed are rewritten and rescored, except after a failure, when all are rescored.
    The log is written before the open alerts, which makes retries idempotent: a retry before the alerts are
    updated overwrites its log entries with the same rows, and a retry afterwards has no changes to log.
    """
    with revising(
        warehouse, HISTORY_TABLE, readings, threshold, iqr_multiplier
    ) as revision:
        daily_means_df = revision.summary.select(
            *DAY_KEY, DAILY_MEAN_COLUMN, "completeness_pct"
        )
        stale_dates = store_revision(
            warehouse, DAILY_MEAN_TABLE, daily_means_df, revision
        )
        if revision.in_step and not stale_dates:
            return
        scored_df = score_fleet(
            filter_by_dates(
                warehouse.read(DAILY_MEAN_TABLE), "event_date", stale_dates
            ),
            threshold,
        )
        alerts_df = materialize(scored_df.filter("is_anomaly").select(*REPORT_COLUMNS))
        existing_df = warehouse.resume(OPEN_ALERTS_TABLE, like=alerts_df)
        is_stale = (
            col("event_date").isin(stale_dates) if revision.in_step else lit(True)
        )
        previous_alerts_df = existing_df.filter(is_stale)
        raised_df = alerts_df.join(previous_alerts_df, DAY_KEY, "anti").withColumn(
            "action", lit("raised")
        )
        withdrawn_df = previous_alerts_df.join(alerts_df, DAY_KEY, "anti").withColumn(
            "action", lit("withdrawn")
        )
        warehouse.append_batch(
            ALERT_LOG_TABLE, raised_df.unionByName(withdrawn_df), batch_id
        )
        warehouse.rewrite(
            OPEN_ALERTS_TABLE, alerts_df.unionByName(existing_df.filter(~is_stale))
        )


def start_anomaly_alerts(
    readings: DataFrame,
    target: StreamTarget,
    threshold: float = DEFAULT_THRESHOLD,
    iqr_multiplier: float = DEFAULT_IQR_MULTIPLIER,
) -> StreamingQuery:
    """Start a query that raises and withdraws fleet anomaly alerts by running ``update_anomaly_alerts`` per batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_anomaly_alerts(
            target.warehouse, batch_df, batch_id, threshold, iqr_multiplier
        )

    return target.start(
        require_keys(readings, READINGS).select(*READING_KEY, "ingest_seq", POWER.name),
        process_batch,
    )


def start_silence_alerts(
    readings: DataFrame, target: StreamTarget, limit: timedelta = SILENCE_LIMIT
) -> StreamingQuery:
    """Maintain a table of turbine reporting gaps longer than ``limit``, including ongoing gaps.

    State is stored as spans of continuous reporting, so it grows by one row per gap rather than per reading. A late
    row adds a span that shortens, splits or closes the gap it falls in. Only the turbines in a batch are sorted.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # A time bucket of length `limit` cannot contain a longer gap, so only its first and last readings are needed.
        new_spans_df = (
            batch_df.groupBy(
                "turbine_id",
                *aliased_columns(stretch=steps_since_epoch("reading_time", limit)),
            )
            .agg(
                *aliased_columns(
                    first_time="min(reading_time)", last_time="max(reading_time)"
                )
            )
            .drop("stretch")
        )
        resumed_at_expr = "lead(first_time) OVER (PARTITION BY turbine_id ORDER BY first_time) AS resumed_at"
        existing_df = target.warehouse.resume(
            CONTACT_TABLE, like=new_spans_df.selectExpr("*", resumed_at_expr)
        )
        candidates_df, unaffected_df = split_by_candidate_keys(
            existing_df, batch_df, ["turbine_id"]
        )
        merged_df = merge_spans(
            candidates_df.drop("resumed_at").unionByName(new_spans_df),
            ["turbine_id"],
            limit,
        )
        spans_df = target.warehouse.replace(
            CONTACT_TABLE,
            merged_df.selectExpr("*", resumed_at_expr).unionByName(unaffected_df),
        )
        target.warehouse.replace(SILENCE_TABLE, _find_silences(spans_df, limit))

    return target.start(
        require_keys(readings, READINGS).select(*READING_KEY), process_batch
    )


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Replay the raw readings as a stream and return the fleet anomaly alerts that remain open."""
    return replay_as_stream(
        Warehouse(spark, database), data_dir, start_anomaly_alerts
    ).read(OPEN_ALERTS_TABLE)


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Replay the raw readings as a stream and return all reporting gaps longer than three hours."""
    return replay_as_stream(
        Warehouse(spark, database), data_dir, start_silence_alerts
    ).read(SILENCE_TABLE)


def _find_silences(spans_df: DataFrame, limit: timedelta) -> DataFrame:
    """Return gaps between spans that exceed ``limit``. Ongoing gaps are measured up to the fleet's latest reading."""
    return (
        spans_df.selectExpr("turbine_id", "last_time AS silent_since", "resumed_at")
        .withColumn(
            "silent_until",
            coalesce("resumed_at", spans_df.select(F.max("last_time")).scalar()),
        )
        .filter(f"silent_until > silent_since + {interval(limit)}")
        .withColumns(
            columns(
                silent_seconds=steps_between("silent_since", "silent_until", SECOND)
            )
        )
        .drop("silent_until")
    )
