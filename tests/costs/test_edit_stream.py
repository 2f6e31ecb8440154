"""The edit stream journals each batch and rewrites the affected date partitions without a shuffle."""

from fleet_telemetry.settings import BROADCAST_BYTES
from fleet_telemetry.sources.dataset import SCHEMAS
from fleet_telemetry.streaming import tables
from fleet_telemetry.streaming.runner import replay_as_stream
from fleet_telemetry.turbines import READING_KEY
from tests.support import (
    START_TIME,
    create_df,
    make_reading,
    create_readings_df,
    settings,
    values,
)


def test_batch_above_broadcast_threshold_keeps_unedited_rows_exactly_once(
    spark, warehouse, tmp_path, plans
):
    rows = [make_reading(turbine, 0) for turbine in range(200)] + [
        make_reading(turbine, 9) for turbine in range(30)
    ]
    create_readings_df(spark, rows).write.parquet(
        f"{tmp_path}/turbine_readings.parquet"
    )
    edits_df = create_df(
        spark,
        [(1, 0, START_TIME, "set", "power_output", 7.0, START_TIME, None)],
        SCHEMAS["reading_edits"],
    )
    edits_df.write.parquet(f"{tmp_path}/reading_edits.parquet")
    with settings(spark, {BROADCAST_BYTES: 100}):
        replay_as_stream(
            warehouse,
            str(tmp_path),
            tables.start_editing,
            ("turbine_readings", "reading_edits"),
            waves=2,
        )
    assert (
        values(warehouse.read(tables.EDITED_TABLE), "power_output", by=READING_KEY)
        == [7.0] + [2.0] * 229
    )
    assert (
        "Exchange hashpartitioning"
        not in plans[tables.JOURNAL_TABLE] + plans[tables.EDITED_TABLE]
    )
