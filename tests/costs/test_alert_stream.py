"""The alert stream compresses each batch and appends it to the history without a shuffle or redundant scans."""

from fleet_telemetry.plans.refresh import REPORT_COLUMNS
from fleet_telemetry.sources.warehouse import Warehouse
from fleet_telemetry.streaming import alerts
from fleet_telemetry.streaming.runner import replay_as_stream
from fleet_telemetry.turbines import score_readings
from tests.support import assert_same_rows, make_reading, create_readings_df, values


def test_batches_are_compressed_and_appended_to_history_without_shuffle(
    spark, tmp_path, plans
):
    create_readings_df(spark, [make_reading(1, 0), make_reading(1, 9)]).write.parquet(
        f"{tmp_path}/turbine_readings.parquet"
    )
    warehouse = Warehouse(spark, location=f"{tmp_path}/database")
    replay_as_stream(warehouse, str(tmp_path), alerts.start_anomaly_alerts, waves=2)
    assert values(warehouse.read(alerts.HISTORY_TABLE), "ingest_seq") == [1, 2]
    assert "Exchange" not in plans[alerts.HISTORY_TABLE]
    assert {
        path.suffixes[-2] for path in tmp_path.glob("database/*/wave_*/part-*")
    } == {".zstd"}


def test_batch_is_profiled_once_and_aggregated_once(
    spark, warehouse, landed, plans, scans
):
    fleet_rows = [
        make_reading(turbine, 0, power=3.0 if turbine else 0.0, seq=10 + turbine)
        for turbine in range(8)
    ]
    alerts.update_anomaly_alerts(warehouse, create_readings_df(spark, fleet_rows), 0)
    edge_cases = [
        make_reading(0, 0, power=3.0, seq=1),
        make_reading(1, 0, power=0.0, seq=2),
        make_reading(8, 0, power=None, seq=3),
    ] * 2
    edge_cases += [
        fleet_rows[2],
        make_reading(None, 0, seq=4),
        make_reading(9, None, seq=5),
        make_reading(10, 0.5, seq=6),
    ]
    alerts.update_anomaly_alerts(warehouse, landed(edge_cases), 1)

    expected_df = (
        score_readings(create_readings_df(spark, fleet_rows + edge_cases))
        .filter("is_anomaly")
        .select(*REPORT_COLUMNS)
    )
    assert_same_rows(warehouse.read(alerts.OPEN_ALERTS_TABLE), expected_df)
    alert_log = values(
        warehouse.read(alerts.ALERT_LOG_TABLE), "batch_id", "turbine_id", "action"
    )
    assert alert_log == [(0, 0, "raised"), (1, 0, "withdrawn"), (1, 1, "raised")]
    assert values(warehouse.read(alerts.DAILY_MEAN_TABLE), "turbine_id") == [
        *range(9),
        10,
    ]
    assert "Aggregate" not in plans[alerts.DAILY_MEAN_TABLE]
    assert (
        scans()["landed"] == 3
    ), "one scan measures the batch, one is for crowded turbines and one for the others"
