"""An upsert copies unchanged rows in affected partitions without a shuffle, unless that would create small files."""

import pytest

from fleet_telemetry.plans import loading
from fleet_telemetry.turbines import READING_KEY
from tests.support import (
    LOW_THRESHOLD_CONF,
    hour,
    make_reading,
    create_readings_df,
    settings,
    values,
)


def test_rebalances_only_when_many_partitions_are_rewritten(spark, warehouse, plans):
    for rows in ([make_reading(1, 0), make_reading(2, 0)], [make_reading(1, 0, seq=9)]):
        loading.upsert(warehouse, create_readings_df(spark, rows))
    assert values(loading.current_readings(warehouse), "ingest_seq", "was_resent") == [
        (2, False),
        (9, True),
    ]
    assert "REBALANCE" not in plans[loading.CURRENT_TABLE]

    loading.upsert(
        warehouse,
        create_readings_df(spark, [make_reading(3, 24 * day) for day in range(101)]),
    )
    assert "REBALANCE" in plans[loading.CURRENT_TABLE]


def test_counts_incoming_rows_once_and_does_not_count_stored_rows(
    spark, warehouse, landed, scans
):
    loading.upsert(
        warehouse, create_readings_df(spark, [make_reading(1, 0), make_reading(2, 0)])
    )
    loading.upsert(warehouse, landed([make_reading(1, 0, seq=9)]))
    # Each table has one scan for skewed turbines and one for the rest. The third counts the load or copies stored rows.
    scan_counts = scans()
    assert scan_counts["landed"] == scan_counts[loading.CURRENT_TABLE] == 3


@pytest.mark.parametrize("limits", [{}, LOW_THRESHOLD_CONF], ids=["usual", "crowded"])
def test_handles_null_keys_duplicates_empty_loads_and_subsecond_timestamps(
    spark, warehouse, limits
):
    subsecond_offset = 0.0001
    initial_rows = [
        make_reading(1, 0, seq=5),
        make_reading(1, subsecond_offset, seq=6),
        make_reading(2, 0, seq=7),
        make_reading(3, 0, seq=8),
    ]
    update_rows = [
        make_reading(1, subsecond_offset, power=None, seq=9),
        make_reading(1, 0, power=7.0, seq=1),
        make_reading(1, 24, seq=10),
        initial_rows[2],
    ]
    null_key_rows = [make_reading(None, 0, seq=11), make_reading(1, None, seq=12)]
    with settings(spark, limits):
        for rows in (
            [],
            initial_rows * 2,
            update_rows * 2 + null_key_rows,
            null_key_rows,
        ):
            loading.upsert(warehouse, create_readings_df(spark, rows))
    assert values(
        loading.current_readings(warehouse),
        *READING_KEY,
        "ingest_seq",
        "power_output",
        "was_resent"
    ) == [
        (1, hour(0), 5, 2.0, True),
        (1, hour(subsecond_offset), 9, None, True),
        (1, hour(24), 10, 2.0, False),
        (2, hour(0), 7, 2.0, False),
        (3, hour(0), 8, 2.0, False),
    ]
