"""Deduplication applies a map-side sort only to the rows of skewed turbines."""

import re

from fleet_telemetry.operators.keys import dedupe, group_sizes, split_skewed_groups
from fleet_telemetry.settings import ROWS_PER_TASK
from fleet_telemetry.turbines import READINGS
from tests.support import (
    get_physical_plan,
    make_reading,
    create_readings_df,
    settings,
    values,
)


def test_non_skewed_turbines_are_not_sorted_before_shuffle(spark):
    rows = [make_reading(1, 0)] * 9 + [
        make_reading(1, 1),
        make_reading(2, 0),
        make_reading(2, 0),
        make_reading(None, 0),
    ]
    with settings(spark, {ROWS_PER_TASK: 50}):
        deduped_df = dedupe(create_readings_df(spark, rows), READINGS)
    assert re.search(
        r"Exchange .*REPARTITION_BY_COL.*\n.*LeftAnti", get_physical_plan(deduped_df)
    )
    assert values(deduped_df, "ingest_seq") == [1, 10, 11]


def test_precomputed_group_sizes_detect_same_skewed_turbines(spark):
    df = create_readings_df(
        spark,
        [make_reading(1, i % 3) for i in range(6)]
        + [make_reading(2, 0)] * 5
        + [make_reading(None, 0)],
    )
    for sizes in (None, group_sizes(df, READINGS.key)):
        with settings(spark, {ROWS_PER_TASK: 50}):
            skewed_df, non_skewed_df = split_skewed_groups(df, READINGS.entity, sizes)
        assert values(skewed_df, "turbine_id") == [1] * 6
        assert values(non_skewed_df, "turbine_id") == [None] + [2] * 5
