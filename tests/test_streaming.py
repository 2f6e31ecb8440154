"""Tests for streaming jobs with late data, restarts and replayed micro-batches."""

import pytest

from fleet_telemetry.operators.impute import assign_period
from fleet_telemetry.operators.keys import require_keys
from fleet_telemetry.sources.csv_files import stream_feeds
from fleet_telemetry.sources.dataset import SCHEMAS, load_readings
from fleet_telemetry.streaming import alerts, ingest, tables
from fleet_telemetry.streaming.runner import StreamTarget
from fleet_telemetry.turbines import DAY_KEY, READING_KEY, READINGS
from tests.support import (
    CSV_HEADER,
    START_TIME,
    assert_same_rows,
    create_df,
    hour,
    make_reading,
    create_readings_df,
    run_sql,
    stop_at,
    values,
)


class ReplayingTarget(StreamTarget):
    """Writes every micro-batch twice to simulate a failure after the write but before the checkpoint commit."""

    def start(self, stream, store, mode="append"):
        def write_twice(batch_df, batch_id):
            store(batch_df, batch_id)
            store(batch_df, batch_id)

        return super().start(stream, write_twice, mode)


class LandingZone:
    """A Parquet directory for one table that tests append rows to and read as a stream."""

    def __init__(self, spark, folder, table="turbine_readings"):
        self.spark = spark
        self.folder = f"{folder}/{table}"
        self.schema = SCHEMAS[table]

    def after(self, rows):
        create_df(self.spark, rows, self.schema).coalesce(1).write.mode(
            "append"
        ).parquet(self.folder)
        return self.spark.readStream.schema(self.schema).parquet(self.folder)


@pytest.fixture
def target(warehouse, tmp_path):
    return ReplayingTarget(warehouse, f"{tmp_path}/checkpoint")


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def test_files_are_ingested_exactly_once_across_restart(
    spark, warehouse, target, tmp_path
):
    feed_dir = tmp_path / "feeds"
    feed_dir.mkdir()
    csv_text = f"{CSV_HEADER}\n{hour(0)},1,5,90,2\nyesterday,1,5,90,2\n"
    (feed_dir / "a.csv").write_text(csv_text)
    with stop_at(warehouse, "append_batch", ingest.KEYLESS_TABLE):
        ingest.start_ingest(
            stream_feeds(spark, str(feed_dir)), target
        ).awaitTermination()
    (feed_dir / "copy.csv").write_text(csv_text)
    ingest.start_ingest(stream_feeds(spark, str(feed_dir)), target).awaitTermination()
    assert values(warehouse.read(ingest.RAW_TABLE), "source_file") == [
        "a.csv",
        "copy.csv",
    ]
    assert [
        fields[0] for fields in values(warehouse.read(ingest.KEYLESS_TABLE), "fields")
    ] == ["yesterday"] * 2


def test_emitted_reading_is_never_replaced_or_duplicated(warehouse, target, landing):
    first_batch = [
        make_reading(1, 0, seq=5),
        make_reading(1, 0, seq=5),
        make_reading(1, 5000, seq=6),
        make_reading(None, 0, seq=7),
    ]
    for rows in (
        first_batch,
        [
            make_reading(1, 0, seq=1, delay=6000),
            make_reading(1, 0.5, seq=2, delay=6000),
        ],
    ):
        ingest.start_dedupe(landing.after(rows), target).awaitTermination()
    assert values(
        warehouse.read(ingest.UNIQUE_TABLE), "ingest_seq", by=READING_KEY
    ) == [5, 2, 6]


def test_deduplicated_stream_has_one_source_row_per_key(spark, odd_fleet):
    emitted_df = ingest.stream_dedupe_readings(spark, odd_fleet)
    source_df = assign_period(
        require_keys(load_readings(spark, odd_fleet), READINGS), READINGS
    )
    assert_same_rows(
        emitted_df.select(*READING_KEY), source_df.select(*READING_KEY).distinct()
    )
    assert emitted_df.subtract(source_df.select(*emitted_df.columns)).isEmpty()


def test_turbine_without_outlier_fences_falls_back_to_physical_ranges(spark):
    fences_df = create_df(
        spark,
        [(1, "power_output", 1.0, 3.0, 2.5)],
        "turbine_id bigint, measure_name string, lower_fence double, upper_fence double, valid_median double",
    )
    readings_df = create_readings_df(
        spark,
        [
            make_reading(1, 0, power=50.0),
            make_reading(2, 0, power=50.0),
            make_reading(2, 1, power=-1.0),
        ],
    )
    actual = values(
        ingest.clean_with_fences(readings_df, fences_df),
        "power_output_outlier",
        "power_output_clean",
        by=READING_KEY,
    )
    assert actual == [(True, 2.5), (False, 50.0), (True, None)]


def test_daily_power_routes_late_rows_to_late_table_and_keeps_lowest_sequence(
    warehouse, target, landing
):
    first_batch = [
        make_reading(1, 0, power=9.0, seq=9),
        make_reading(1, 1, power=4.0, seq=3, delay=36),
    ]
    for rows in (
        first_batch,
        [
            make_reading(1, 0, power=2.0, seq=2),
            make_reading(1, 0, power=7.0, seq=1, delay=37),
        ],
    ):
        tables.start_daily_power(landing.after(rows), target).awaitTermination()
    assert values(
        warehouse.read(tables.DAILY_TABLE), "reading_count", "avg_power_mw"
    ) == [(2, 3.0)]
    assert values(warehouse.read(tables.LATE_TABLE), "ingest_seq") == [1]


def test_day_is_published_exactly_once_after_watermark_passes(
    warehouse, target, landing
):
    closed_first_day = [(START_TIME.date(), 2, 3.0)]
    batches = (
        ([(20, 2.0), (20, 2.0), (50, 1.0)], []),
        ([(20, 9.0), (23, 4.0), (61, 1.0)], closed_first_day),
        ([(22, 9.0)], closed_first_day),
    )
    for power_readings, expected in batches:
        rows = [
            make_reading(1, offset, power=power, seq=offset)
            for offset, power in power_readings
        ]
        tables.start_closed_days(landing.after(rows), target).awaitTermination()
        assert (
            values(
                warehouse.read(tables.CLOSED_TABLE),
                "event_date",
                "reading_count",
                "avg_power_mw",
            )
            == expected
        )


def test_closed_days_include_all_on_time_readings(spark, odd_fleet):
    query = """
        SELECT reading_time::DATE AS day, turbine_id, count(DISTINCT reading_time) AS sent,
            count(DISTINCT reading_time) FILTER (ingested_at < reading_time + INTERVAL 35 HOUR) AS in_time
        FROM turbine_readings
        WHERE turbine_id IS NOT NULL AND day + INTERVAL 60 HOUR <= (SELECT max(reading_time) FROM turbine_readings)
        GROUP BY ALL"""
    closed_days = values(
        tables.stream_closed_days(spark, odd_fleet), *DAY_KEY, "reading_count"
    )
    counts = {(day, turbine): count for day, turbine, count in closed_days}
    assert len(counts) == len(closed_days)
    for row in run_sql(query, odd_fleet).to_pylist():
        assert (
            row["in_time"]
            <= counts.pop((row["day"], row["turbine_id"]), 0)
            <= row["sent"]
        )
    assert not counts


def test_late_row_does_not_overwrite_newer_state(warehouse, target, landing):
    with stop_at(warehouse, "overwrite", tables.STATE_TABLE):
        first_batch = [
            make_reading(1, 9, speed=6.0, power=-1.0, seq=1),
            make_reading(2, 3, seq=2),
        ]
        tables.start_latest_state(landing.after(first_batch), target).awaitTermination()
    tables.start_latest_state(
        landing.after([make_reading(1, 2, speed=1.0, power=1.5, seq=3)]), target
    ).awaitTermination()
    state = values(
        warehouse.read(tables.STATE_TABLE),
        "turbine_id",
        "wind_speed",
        "power_output",
        "power_time",
    )
    assert state == [(1, 6.0, 1.5, hour(2)), (2, 10.0, 2.0, hour(3))]


def test_replayed_batch_is_counted_once_in_quality_windows(warehouse, target, landing):
    batches = ([make_reading(1, 0, power=None, seq=1)], [make_reading(1, 1, seq=2)] * 9)
    for rows, expected in zip(batches, ((1, 1, True), (10, 1, False))):
        tables.start_quality_monitor(landing.after(rows), target).awaitTermination()
        assert (
            values(
                warehouse.read(tables.WINDOWS_TABLE), "row_count", "null_count", "alert"
            )
            == [expected] * 4
        )


def test_edits_are_deferred_until_reading_arrives_and_deletes_are_permanent(
    spark, warehouse, target, landing, tmp_path
):
    def make_edit(edit_id, offset, edit_type, value=None):
        return (
            edit_id,
            1,
            hour(offset),
            edit_type,
            "power_output",
            value,
            START_TIME,
            None,
        )

    edits_landing = LandingZone(spark, tmp_path, "reading_edits")
    batches = (
        (
            [make_reading(1, 30, seq=1)],
            [make_edit(7, 0, "set", 7.0)],
            [(hour(30), 2.0, None)],
        ),
        (
            [make_reading(1, 0, seq=2), make_reading(1, 30, seq=3)],
            [
                make_edit(5, 0, "set", 5.0),
                make_edit(6, 30, "delete"),
                make_edit(8, 30, "set", 8.0),
            ],
            [(hour(0), 7.0, 7)],
        ),
    )
    for rows, edits, expected in batches:
        tables.start_editing(
            landing.after(rows), edits_landing.after(edits), target
        ).awaitTermination()
        assert (
            values(
                warehouse.read(tables.EDITED_TABLE),
                "reading_time",
                "power_output",
                "last_edit_id",
            )
            == expected
        )


def test_partition_lost_during_edit_is_restored_from_journal(
    spark, warehouse, landing, tmp_path
):
    def run_stream(rows):
        tables.start_editing(
            landing.after(rows), edits_landing.after([]), non_replaying_target
        ).awaitTermination()

    edits_landing = LandingZone(spark, tmp_path, "reading_edits")
    non_replaying_target = StreamTarget(warehouse, f"{tmp_path}/checkpoint")
    run_stream([make_reading(1, 0, seq=1)])
    with stop_at(warehouse, "overwrite", tables.EDITED_TABLE):
        run_stream([make_reading(2, 0, seq=2)])
    warehouse.drop_dates(tables.EDITED_TABLE, "event_date", [START_TIME.date()])
    run_stream([make_reading(3, 0, seq=3)])
    assert values(warehouse.read(tables.EDITED_TABLE), "turbine_id") == [1, 2, 3]


def test_alert_is_withdrawn_when_fleet_baseline_shifts_and_changes_are_logged_once(
    warehouse, target, landing
):
    fleet_rows = [
        make_reading(turbine, 0, power=3.0 if turbine else 0.0, seq=turbine)
        for turbine in range(6)
    ]
    with stop_at(warehouse, "rewrite", alerts.OPEN_ALERTS_TABLE):
        alerts.start_anomaly_alerts(
            landing.after(fleet_rows), target
        ).awaitTermination()
    alerts.start_anomaly_alerts(
        landing.after([make_reading(6, 0, power=0.0, seq=6)]), target
    ).awaitTermination()
    log_entries = values(
        warehouse.read(alerts.ALERT_LOG_TABLE), "batch_id", "turbine_id", "action"
    )
    assert log_entries == [(0, 0, "raised"), (1, 0, "withdrawn")]
    assert warehouse.read(alerts.OPEN_ALERTS_TABLE).isEmpty()


def test_late_rows_split_and_close_reporting_gaps(warehouse, target, landing):
    batches = (
        ([(1, 0), (1, 12), (2, 8)], [(1, hour(0), hour(12)), (2, hour(8), None)]),
        ([(1, 4), (1, 7), (2, 11)], [(1, hour(0), hour(4)), (1, hour(7), hour(12))]),
    )
    for reading_keys, expected in batches:
        rows = [
            make_reading(turbine, offset, seq=offset)
            for turbine, offset in reading_keys
        ]
        alerts.start_silence_alerts(landing.after(rows), target).awaitTermination()
        assert (
            values(
                warehouse.read(alerts.SILENCE_TABLE),
                "turbine_id",
                "silent_since",
                "resumed_at",
            )
            == expected
        )


def test_clock_skew_does_not_close_days_early_or_lose_rows(warehouse, target, landing):
    batches = (
        [
            make_reading(1, 0, power=9.0, seq=9),
            make_reading(2, 9000, seq=1, delay=-8999),
        ],
        [
            make_reading(1, 0, power=2.0, seq=2),
            make_reading(1, 1, power=4.0, seq=3),
            make_reading(1, 60, seq=4),
        ],
        [make_reading(1, 2, seq=5, delay=70)],
    )
    for rows in batches:
        tables.start_closed_days(landing.after(rows), target).awaitTermination()
    assert values(
        warehouse.read(tables.CLOSED_TABLE), "reading_count", "avg_power_mw"
    ) == [(2, 3.0)]
    assert values(warehouse.read(tables.ACCEPTED_TABLE), "ingest_seq") == [
        1,
        2,
        3,
        4,
        9,
    ]
    assert values(warehouse.read(tables.REJECTED_TABLE), "ingest_seq") == [5]


def test_rerunning_job_on_same_database_is_idempotent(spark, warehouse, tmp_path):
    create_readings_df(
        spark, [make_reading(1, offset) for offset in range(9)]
    ).write.parquet(f"{tmp_path}/turbine_readings.parquet")
    for _ in range(2):
        assert (
            sum(
                values(
                    tables.stream_quality_monitor(
                        spark, str(tmp_path), warehouse.database
                    ),
                    "row_count",
                )
            )
            == 36
        )
