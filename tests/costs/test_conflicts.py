"""Duplicates are compared after the shuffle, so it moves raw readings instead of three partial aggregates each."""

import re

from fleet_telemetry.quality import deliveries
from fleet_telemetry.settings import ROWS_PER_TASK
from tests.support import make_reading, create_readings_df, settings, values


def test_only_skewed_turbines_are_aggregated_before_shuffle(spark, warehouse, plans):
    skewed_rows = [make_reading(1, 0)] * 8 + [
        make_reading(1, 0, power=3.0),
        make_reading(1, 1),
    ]
    non_skewed_rows = [
        make_reading(2, 0),
        make_reading(2, 0, power=None),
        make_reading(2, 1),
    ]
    with settings(spark, {ROWS_PER_TASK: 50}):
        conflicts_df = deliveries.sort_out_conflicts(
            warehouse, create_readings_df(spark, skewed_rows + non_skewed_rows)
        )
    assert values(conflicts_df, "turbine_id", "send_count") == [
        (1, 1),
        (1, 8),
        (2, 1),
        (2, 1),
    ]
    assert values(warehouse.read(deliveries.CONSISTENT_TABLE), "ingest_seq") == [10, 13]
    assert re.search(r"Exchange .*REPARTITION_BY_COL.*\n.*LeftAnti", plans["scratch"])
