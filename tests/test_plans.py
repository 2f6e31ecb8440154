"""Check the physical plan properties required to run at scale."""

import re

import pytest

from fleet_telemetry.analytics import energy, filling
from fleet_telemetry.models import power
from fleet_telemetry.operators.grid import infer_grid
from fleet_telemetry.operators.keys import dedupe
from fleet_telemetry.plans import profile
from fleet_telemetry.sources.dataset import load_readings
from fleet_telemetry.turbines import (
    READINGS,
    clean_turbines,
    load_cleaned,
    summarise_days,
)
from tests.support import get_physical_plan, make_reading, create_readings_df


@pytest.mark.parametrize(
    "analysis",
    [
        summarise_days,
        profile.power_by_month,
        filling.interpolate,
        filling.nearest_direction,
        filling.backtest_fills,
        energy.bin_power,
        power.score_shortfall,
        power.score_combinations,
    ],
)
def test_per_turbine_analysis_reuses_the_single_cleaning_shuffle(spark, analysis):
    readings_df = create_readings_df(
        spark,
        [make_reading(turbine, offset) for turbine in range(4) for offset in range(4)],
    )
    plan = get_physical_plan(analysis(clean_turbines(readings_df)))
    assert len(re.findall(r"\bExchange ", plan)) == 1
    assert not re.search(r"Join|CartesianProduct|EvalPython", plan)
    assert "currentrow$(), unboundedfollowing$()" not in plan


def test_daily_summary_prunes_columns_and_pushes_down_filters(spark, small_fleet):
    plan = get_physical_plan(summarise_days(load_cleaned(spark, small_fleet)))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "ingest_seq:bigint,reading_time:timestamp_ntz,turbine_id:bigint,power_output:double"
    }
    assert "PushedFilters: [IsNotNull(turbine_id), IsNotNull(reading_time)]" in plan


def test_duplicates_are_dropped_before_the_shuffle(spark, small_fleet):
    readings_df = load_readings(spark, small_fleet)
    for df in (
        dedupe(readings_df, READINGS),
        clean_turbines(readings_df.union(readings_df)),
    ):
        assert re.search(
            r"Exchange .*\n.*WindowGroupLimit .*Partial", get_physical_plan(df)
        )


def test_only_turbines_with_far_more_rows_than_slots_are_flagged_as_skewed(spark):
    regular_rows = [
        make_reading(turbine, offset) for turbine in range(30) for offset in range(10)
    ]
    skewed_rows = [make_reading(1, 3)] * 100 + [
        make_reading(2, offset / 100) for offset in range(100)
    ]
    assert infer_grid(create_readings_df(spark, regular_rows), READINGS).crowded == ()
    assert (
        len(
            infer_grid(
                create_readings_df(spark, regular_rows + skewed_rows), READINGS
            ).crowded
        )
        == 2
    )
