"""Tests for jobs that persist tables: expected output, untouched partitions and failure recovery."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from fleet_telemetry.functions.time import instant
from fleet_telemetry.plans import (
    corrections,
    incremental,
    layers,
    loading,
    maintenance,
    refresh,
)
from fleet_telemetry.quality import deliveries, files, monitoring
from fleet_telemetry.sources.scratch import (
    materialize,
    scratch_path,
    short_lived_scratch,
)
from fleet_telemetry.sources.warehouse import Warehouse
from fleet_telemetry.streaming import alerts
from fleet_telemetry.turbines import (
    CLEANED_TABLE,
    DAY_KEY,
    READING_KEY,
    SUMMARY_TABLE,
    clean_turbines,
    score_readings,
)
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    create_df,
    hour,
    create_csv_lines_df,
    make_reading,
    create_readings_df,
    stop_at,
    values,
)

FIRST_DAY, SECOND_DAY, THIRD_DAY = (date(2024, 3, day) for day in (1, 2, 3))


def make_three_day_readings(turbines=(1, 2)):
    return [
        make_reading(
            turbine, offset, power=2.0 + offset % 3, seq=turbine * 100 + offset
        )
        for turbine in turbines
        for offset in range(72)
    ]


def get_partition_files(warehouse, table, day):
    return {path for path in warehouse.read(table).inputFiles() if f"={day}" in path}


def feed(*hours, turbine=1):
    return [f"{hour(offset)},{turbine},5,90,2" for offset in hours]


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    path = scratch_path(spark, "probe")
    assert path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_context_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch():
        scoped_df = materialize(materialize(outer_df).filter("id > 0"))
        assert scoped_df.count() == 2
    assert outer_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        scoped_df.collect()


def test_database_name_is_escaped_as_single_identifier(spark):
    with pytest.raises(AnalysisException, match="smuggled` -- "):
        Warehouse(spark, "smuggled` -- ")
    assert not spark.catalog.databaseExists("smuggled")


def test_partition_overwrite_rejects_table_not_created_by_warehouse(spark, warehouse):
    days_df = create_df(
        spark, [(1, FIRST_DAY), (2, SECOND_DAY)], "id int, event_date date"
    )
    days_df.write.saveAsTable(
        f"{warehouse.database}.foreign_days", partitionBy="event_date"
    )
    with pytest.raises(ValueError):
        warehouse.overwrite("foreign_days", days_df.filter("id = 1"), "event_date")
    assert warehouse.read("foreign_days").count() == 2


def test_resume_recovers_partitions_missing_from_catalog(spark, tmp_path):
    warehouse = Warehouse(spark, location=str(tmp_path))
    days_df = create_df(spark, [(1, FIRST_DAY)], "id int, event_date date")
    with stop_at(warehouse, "_insert", "days"):
        warehouse.append("days", days_df, "event_date")
    days_df.write.parquet(f"{tmp_path}/days", mode="append", partitionBy="event_date")
    assert_same_rows(warehouse.resume("days", days_df, "event_date"), days_df)


def test_load_layers_resumes_from_first_incomplete_layer(spark, warehouse):
    lines_df = create_csv_lines_df(
        spark, {"a.csv": [CSV_HEADER, *feed(0, 1, 1, 1.5, 2), "", "junk"]}
    )
    with stop_at(warehouse, "replace", SUMMARY_TABLE):
        layers.load_layers(warehouse, lines_df)
    completed_files = {
        table: warehouse.read(table).inputFiles()
        for table in (layers.RAW_TABLE, CLEANED_TABLE)
    }

    assert list(layers.load_layers(warehouse, lines_df).first()) == [
        "a.csv",
        8,
        2,
        1,
        1,
        1,
        3,
    ]
    assert completed_files == {
        table: warehouse.read(table).inputFiles() for table in completed_files
    }
    assert values(warehouse.read(layers.KEYLESS_TABLE), "line_no", "line_text") == [
        (8, "junk")
    ]

    other_lines_df = create_csv_lines_df(spark, {"b.csv": [CSV_HEADER, *feed(0)]})
    assert list(layers.load_layers(warehouse, other_lines_df).first()) == [
        "b.csv",
        2,
        1,
        0,
        0,
        0,
        1,
    ]


@pytest.mark.parametrize("damaged", [CLEANED_TABLE, SUMMARY_TABLE])
def test_reconciliation_fails_when_layer_is_missing_rows(spark, warehouse, damaged):
    lines_df = create_csv_lines_df(spark, {"a.csv": [CSV_HEADER, *feed(23, 24)]})
    layers.load_layers(warehouse, lines_df)
    warehouse.drop_dates(damaged, "event_date", [SECOND_DAY])
    with pytest.raises(layers.ReconciliationError):
        layers.load_layers(warehouse, lines_df)


def test_failure_before_manifest_update_does_not_duplicate_lines(spark, warehouse):
    def create_lines_df(count):
        return create_csv_lines_df(spark, {"a.csv": [CSV_HEADER, *feed(*[0] * count)]})

    loading.load_new_lines(warehouse, create_lines_df(1), run=1)
    with stop_at(warehouse, "rewrite", loading.MANIFEST_TABLE):
        loading.load_new_lines(warehouse, create_lines_df(3), run=2)
    existing_files = set(warehouse.read(loading.LINES_TABLE).inputFiles())
    loading.load_new_lines(warehouse, create_lines_df(4), run=3)

    stored_df = warehouse.read(loading.LINES_TABLE)
    assert values(stored_df, "line_no", "load_run") == [(2, 1), (3, 2), (4, 2), (5, 3)]
    assert existing_files < set(stored_df.inputFiles())
    with pytest.raises(ValueError):
        loading.load_new_lines(warehouse, create_lines_df(5), run=3)


def test_upsert_rewrites_only_affected_partitions_and_recovers_from_partial_overwrite(
    spark, warehouse
):
    initial_df = create_readings_df(spark, make_three_day_readings())
    resent_df = create_readings_df(
        spark, [make_reading(1, 30, power=None, seq=999, delay=90)]
    )
    loading.upsert(warehouse, initial_df)
    first_day_files = get_partition_files(warehouse, loading.CURRENT_TABLE, FIRST_DAY)
    with stop_at(warehouse, "overwrite", loading.CURRENT_TABLE):
        loading.upsert(warehouse, resent_df)
    warehouse.drop_dates(loading.CURRENT_TABLE, "event_date", [SECOND_DAY])

    loading.upsert(warehouse, resent_df)
    assert (
        get_partition_files(warehouse, loading.CURRENT_TABLE, FIRST_DAY)
        == first_day_files
    )
    merged_df = loading.current_readings(warehouse)
    assert merged_df.count() == 144
    assert values(
        merged_df.filter("was_resent"), "power_output", "first_ingested_at"
    ) == [(None, hour(31))]

    before_replay = merged_df.toArrow()
    loading.upsert(warehouse, initial_df)
    assert_same_rows(loading.current_readings(warehouse), before_replay)


def test_incremental_load_matches_full_refresh_and_skips_unchanged_partitions(
    spark, warehouse
):
    def load_and_verify(rows):
        loaded_rows.extend(rows)
        incremental.absorb_load(warehouse, create_readings_df(spark, rows))
        all_readings_df = create_readings_df(spark, loaded_rows)
        expected_by_table = {
            CLEANED_TABLE: clean_turbines(all_readings_df),
            SUMMARY_TABLE: score_readings(all_readings_df),
        }
        for table, expected_df in expected_by_table.items():
            assert_same_rows(
                warehouse.read(table).select(*expected_df.columns), expected_df
            )
        return [
            get_partition_files(warehouse, table, FIRST_DAY)
            for table in expected_by_table
        ]

    loaded_rows, rows = [], make_three_day_readings()
    late_row = rows.pop(30)
    first_day_files = load_and_verify(rows)
    assert load_and_verify([late_row]) == first_day_files
    assert load_and_verify([make_reading(1, 80, power=3.0, seq=999)]) == first_day_files

    new_turbine_rows = [make_reading(3, 60, power=9.0, seq=1000)]
    with stop_at(warehouse, "overwrite", SUMMARY_TABLE):
        incremental.absorb_load(warehouse, create_readings_df(spark, new_turbine_rows))
    loaded_rows.extend(new_turbine_rows)
    assert load_and_verify([]) != first_day_files


def test_backfill_overwrites_date_range_and_removes_stale_rows(spark, warehouse):
    original_df = score_readings(
        create_readings_df(spark, make_three_day_readings())
    ).withColumn("revision", lit(1))
    warehouse.replace(SUMMARY_TABLE, original_df, "event_date")
    first_day_files = get_partition_files(warehouse, SUMMARY_TABLE, FIRST_DAY)
    for _ in range(2):
        corrections.backfill(
            warehouse,
            create_readings_df(spark, make_three_day_readings([1])[:48]),
            SECOND_DAY,
            THIRD_DAY,
            revision=2,
        )
        stored_rows = values(warehouse.read(SUMMARY_TABLE), *DAY_KEY, "revision")
        assert stored_rows == [(FIRST_DAY, 1, 1), (FIRST_DAY, 2, 1), (SECOND_DAY, 1, 2)]
    assert get_partition_files(warehouse, SUMMARY_TABLE, FIRST_DAY) == first_day_files


def test_retention_preserves_history_after_partial_partition_drop(spark, warehouse):
    cleaned_df = refresh.publish_cleaned(
        warehouse, create_readings_df(spark, make_three_day_readings())
    )
    partial_day_df = materialize(
        cleaned_df.filter(f"reading_time < {instant(hour(5))}")
    )
    with stop_at(warehouse, "drop_dates", CLEANED_TABLE):
        maintenance.enforce_retention(warehouse, keep_days=1)
    assert (
        sum(values(maintenance.read_retained_history(warehouse), "slot_count")) == 144
    )
    warehouse.overwrite(CLEANED_TABLE, partial_day_df, "event_date")

    for _ in range(2):
        maintenance.enforce_retention(warehouse, keep_days=1)
        assert warehouse.dates(CLEANED_TABLE) == [THIRD_DAY]
        assert (
            sum(values(maintenance.read_retained_history(warehouse), "slot_count"))
            == 144
        )


def test_compacted_files_are_sorted_and_within_row_limit_despite_key_skew(
    spark, tmp_path
):
    rows = make_three_day_readings() + [make_reading(1, 5, seq=1)] * 300
    maintenance.compact(
        create_readings_df(spark, rows).repartition(6),
        f"{tmp_path}/compact",
        rows_per_file=40,
    )
    parts = [
        pq.ParquetFile(path).read(READING_KEY).select(READING_KEY).to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    keys_per_file = [[tuple(row.values()) for row in part] for part in parts]
    assert sum(map(len, keys_per_file)) == len(rows)
    assert all(len(keys) <= 40 and keys == sorted(keys) for keys in keys_per_file)


def test_each_data_line_is_accepted_or_quarantined_exactly_once(spark, warehouse):
    lines_df = create_csv_lines_df(
        spark,
        {
            "a.csv": [
                CSV_HEADER,
                *feed(0),
                "",
                CSV_HEADER,
                f"{hour(1)},1,fast,90,2",
                f"{hour(2)},1,,,",
            ]
        },
    )
    for _ in range(2):
        quarantined_df = files.sort_out_lines(warehouse, lines_df)
    assert values(quarantined_df, "line_no", "reason") == [
        (4, "repeated_header"),
        (5, "bad_measure"),
    ]
    assert values(warehouse.read(files.ACCEPTED_TABLE), "line_no", "power_output") == [
        (2, 2.0),
        (6, None),
    ]


def test_matching_readings_are_deduplicated_and_conflicts_reported(spark, warehouse):
    matching_rows = [
        make_reading(1, 0, speed=math.nan, power=None, file=name)
        for name in ("a.csv", "b.csv")
    ]
    conflicting_rows = [
        make_reading(2, 0, power=math.nan),
        make_reading(2, 0, power=None),
    ]
    conflicts_df = deliveries.sort_out_conflicts(
        warehouse, create_readings_df(spark, matching_rows + conflicting_rows)
    )
    assert values(conflicts_df, "turbine_id", "variant_count") == [(2, 2), (2, 2)]
    assert values(
        warehouse.read(deliveries.CONSISTENT_TABLE), "turbine_id", "source_file"
    ) == [(1, "a.csv")]


def test_quality_gate_thresholds_are_inclusive(spark, warehouse):
    rows = [
        make_reading(1, offset, power=None if offset == 0 else 2.0)
        for offset in range(10)
    ]
    rows += [make_reading(2, offset) for offset in range(9)] + [
        make_reading(3, offset) for offset in range(8)
    ]
    rows += [
        make_reading(4, offset, speed=None if offset < 2 else 5.0)
        for offset in range(10)
    ]
    monitoring.gate(warehouse, clean_turbines(create_readings_df(spark, rows)))
    assert (
        values(warehouse.read(monitoring.PASSED_TABLE), "turbine_id")
        == [1] * 10 + [2] * 10
    )
    alerts_df = warehouse.read(monitoring.ALERTS_TABLE)
    assert values(alerts_df, "turbine_id", "verdict") == [
        (3, "incomplete"),
        (4, "too_many_nulls"),
    ]


def test_store_metrics_overwrites_only_incoming_dates(spark, warehouse):
    schema = "event_date date, row_count bigint"
    monitoring.store_metrics(
        warehouse, create_df(spark, [(FIRST_DAY, 1), (SECOND_DAY, 1)], schema)
    )
    stored_df = monitoring.store_metrics(
        warehouse, create_df(spark, [(SECOND_DAY, 2)], schema)
    )
    assert values(stored_df, "event_date", "row_count") == [
        (FIRST_DAY, 1),
        (SECOND_DAY, 2),
    ]


def test_failed_replace_preserves_existing_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(5))
    with pytest.raises(Exception, match="on purpose"):
        warehouse.replace(
            "numbers",
            spark.range(5).selectExpr(
                "if(id < 4, id, raise_error('on purpose')) AS id"
            ),
        )
    assert warehouse.read("numbers").count() == 5
    assert warehouse.replace("numbers", spark.range(2)).count() == 2


def test_resume_completes_interrupted_table_swap(spark, warehouse):
    numbers_df = warehouse.replace("numbers", spark.range(5))
    with stop_at(warehouse, "_promote", "numbers"):
        warehouse.replace("numbers", numbers_df.filter("id > 2"))
    assert values(warehouse.resume("numbers", numbers_df), "id") == [3, 4]


def test_stale_partition_is_dropped_when_time_grid_shifts(spark, warehouse):
    for hours in ([22, 23, 24], [21.5]):
        incremental.absorb_load(
            warehouse,
            create_readings_df(spark, [make_reading(1, offset) for offset in hours]),
        )
    assert (
        warehouse.dates(CLEANED_TABLE) == warehouse.dates(SUMMARY_TABLE) == [FIRST_DAY]
    )


def spy_on_scored_dates(monkeypatch, module):
    """Patch the module's ``score_fleet`` and return a list that records the dates scored in each call."""
    scored_dates, score_fleet = [], module.score_fleet

    def score_fleet_spy(daily_df, threshold):
        scored_dates.append(
            values(daily_df.select("event_date").distinct(), "event_date")
        )
        return score_fleet(daily_df, threshold)

    monkeypatch.setattr(module, "score_fleet", score_fleet_spy)
    return scored_dates


def test_incremental_load_scores_only_new_date_unless_threshold_changes(
    spark, warehouse, monkeypatch
):
    scored_dates = spy_on_scored_dates(monkeypatch, incremental)
    for hours, threshold in (([0, 23], 2.0), ([24], 2.0), ([48], 3.0)):
        incremental.absorb_load(
            warehouse,
            create_readings_df(spark, [make_reading(1, offset) for offset in hours]),
            threshold,
        )
    assert scored_dates == [
        [FIRST_DAY],
        [SECOND_DAY],
        [FIRST_DAY, SECOND_DAY, THIRD_DAY],
    ]


def test_batch_rescores_only_changed_dates_and_preserves_other_alerts(
    spark, warehouse, monkeypatch
):
    def create_batch_with_stopped_turbine(stopped_id, offset):
        return create_readings_df(
            spark,
            [
                make_reading(turbine, offset, power=2.0 * (turbine != stopped_id))
                for turbine in range(8)
            ],
        )

    scored_dates = spy_on_scored_dates(monkeypatch, alerts)
    alerts.update_anomaly_alerts(warehouse, create_batch_with_stopped_turbine(3, 23), 0)
    alerts.update_anomaly_alerts(warehouse, create_batch_with_stopped_turbine(5, 24), 1)
    assert scored_dates == [[FIRST_DAY], [SECOND_DAY]]
    assert values(warehouse.read(alerts.OPEN_ALERTS_TABLE), *DAY_KEY) == [
        (FIRST_DAY, 3),
        (SECOND_DAY, 5),
    ]

    earlier_duplicate_df = create_readings_df(spark, [make_reading(3, 23, seq=0)])
    with stop_at(warehouse, "rewrite", alerts.OPEN_ALERTS_TABLE):
        alerts.update_anomaly_alerts(warehouse, earlier_duplicate_df, 2)
    for _ in range(2):
        alerts.update_anomaly_alerts(warehouse, earlier_duplicate_df, 2)
    assert scored_dates[2:] == [[FIRST_DAY], [FIRST_DAY, SECOND_DAY]]
    assert values(warehouse.read(alerts.OPEN_ALERTS_TABLE), *DAY_KEY) == [
        (SECOND_DAY, 5)
    ]
    log_entries = values(
        warehouse.read(alerts.ALERT_LOG_TABLE), "batch_id", "turbine_id", "action"
    )
    assert log_entries == [(0, 3, "raised"), (1, 5, "raised"), (2, 3, "withdrawn")]
