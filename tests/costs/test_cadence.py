"""Cadence is computed without a map-side aggregation over every input timestamp."""

import re

import pytest

from fleet_telemetry.quality.sensors import compute_cadence
from fleet_telemetry.settings import ROWS_PER_TASK
from tests.support import (
    get_physical_plan,
    make_reading,
    create_readings_df,
    settings,
    values,
)


@pytest.mark.parametrize("rows_per_task", [50, 1000])
def test_only_skewed_days_are_preaggregated_by_second_and_results_are_unchanged(
    spark, rows_per_task
):
    high_frequency_rows = [
        make_reading(1, second / 3600)
        for second in (0, 0, 0.25, 0.5, 1.25, 10, 10, 86_400)
    ]
    hourly_rows = [make_reading(2, offset) for offset in (22, 23, 23, 24, 26)]
    with settings(spark, {ROWS_PER_TASK: rows_per_task}):
        cadence_df = compute_cadence(
            create_readings_df(spark, high_frequency_rows + hourly_rows)
        )
    assert re.search(
        r"Exchange hashpartitioning\(turbine_id\S+ day.*\n.*Union",
        get_physical_plan(cadence_df),
    )
    assert values(cadence_df, *cadence_df.columns) == [
        (1, 6, 4, 0, 0, 86_390, False),
        (2, 4, 0, 3600, 3600, 7200, True),
    ]
