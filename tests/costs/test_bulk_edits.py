"""When edits exceed the broadcast threshold, only the readings that might match them are shuffled."""

from fleet_telemetry.operators import joins
from fleet_telemetry.operators.edits import apply_edits
from fleet_telemetry.settings import BROADCAST_BYTES
from fleet_telemetry.sources.dataset import SCHEMAS
from fleet_telemetry.turbines import READING_KEY, READINGS
from tests.support import (
    START_TIME,
    create_df,
    hour,
    make_reading,
    create_readings_df,
    settings,
    values,
)


def test_unedited_readings_bypass_shuffle(spark, monkeypatch):
    shuffled_counts = []
    original_salted_join = joins.salted_join

    def spy_salted_join(df, *args):
        shuffled_counts.append(df.count())
        return original_salted_join(df, *args)

    monkeypatch.setattr(joins, "salted_join", spy_salted_join)
    readings_df = create_readings_df(
        spark, [make_reading(1, offset) for offset in range(2000)]
    )
    edits = [
        (offset, 1, hour(offset), "set", "power_output", 7.0, START_TIME, None)
        for offset in range(100)
    ]
    with settings(spark, {BROADCAST_BYTES: 2000}):
        edited_df = apply_edits(
            readings_df, create_df(spark, edits, SCHEMAS["reading_edits"]), READINGS
        )
    assert (
        values(edited_df, "power_output", by=READING_KEY) == [7.0] * 100 + [2.0] * 1900
    )
    assert 100 <= sum(shuffled_counts) < 200
