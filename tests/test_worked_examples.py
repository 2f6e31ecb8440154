"""Tests for the analyses using small, hand-calculated examples, mostly at boundary conditions."""

import re
from datetime import date, timedelta

import pytest

from fleet_telemetry.analytics import energy, filling, operations
from fleet_telemetry.anomalies import triage, tuning
from fleet_telemetry.plans import profile
from fleet_telemetry.quality import outages, sensors
from fleet_telemetry.sources.dataset import SCHEMAS
from fleet_telemetry.turbines import clean_turbines
from tests.support import (
    create_df,
    hour,
    get_physical_plan,
    make_reading,
    create_readings_df,
    values,
)

SCORED_SCHEMA = (
    "event_date date, turbine_id bigint, avg_power_output_mw double, fleet_mean_power_mw double, "
    "fleet_stddev_power_mw double, z_score double, is_anomaly boolean, completeness_pct double"
)


def day(offset):
    return date(2024, 3, 1) + timedelta(days=offset)


def make_scored_day(turbine, day_offset, power, complete=100.0):
    """Build a scored turbine-day row for a fleet with a mean of 4 MW and a standard deviation of 1 MW."""
    return (
        day(day_offset),
        turbine,
        power,
        4.0,
        1.0,
        power - 4,
        abs(power - 4) > 2,
        complete,
    )


def cleaned(spark, rows):
    return clean_turbines(create_readings_df(spark, rows), iqr_multiplier=100)


def create_asset_register_df(spark, *eastings):
    rows = [
        (turbine, 1, "m", easting, 0, None, None)
        for turbine, easting in enumerate(eastings, start=1)
    ]
    return create_df(spark, rows, SCHEMAS["turbines"])


def test_degradation_flags_gradual_decline_but_not_shutdown_or_step_change(spark):
    power_by_turbine = {
        1: [4 - 0.02 * day_offset for day_offset in range(42)],
        2: [4.0] * 38 + [0.0] * 4,
        3: [4.0] * 21 + [3.0] * 21,
        4: [
            0.0 if day_offset in (3, 4) else 4 - 0.02 * day_offset
            for day_offset in range(42)
        ],
    }
    rows = [
        make_scored_day(turbine, *entry)
        for turbine, powers in power_by_turbine.items()
        for entry in enumerate(powers)
    ]
    trends = (
        operations.fit_trends(create_df(spark, rows, SCORED_SCHEMA))
        .orderBy("turbine_id")
        .collect()
    )
    assert [row.is_degrading for row in trends] == [True, False, False, True]
    assert trends[3].change_per_30_days == pytest.approx(-0.15)


def test_stuck_sensor_requires_six_constant_hours_and_ignores_outlier_timestamp(spark):
    hours = [*range(20, 26), *range(27, 32), -470_000]
    rows = [
        make_reading(1, offset, speed=7.0, direction=offset % 360, power=0.0)
        for offset in hours
    ]
    runs_df = sensors.find_stuck_runs(create_readings_df(spark, rows))
    assert values(runs_df, *runs_df.columns) == [
        (1, "wind_speed", hour(20), hour(25), 6, 7.0)
    ]
    assert "sequence(" not in get_physical_plan(runs_df)


def test_wind_speed_is_imputed_from_neighbours_within_one_kilometre(spark):
    rows = [
        make_reading(turbine, 0, speed=speed)
        for turbine, speed in enumerate([None, 4.0, 8.0, 50.0, None], start=1)
    ]
    imputed_df = filling.impute_wind_from_neighbours(
        cleaned(spark, rows), create_asset_register_df(spark, 0, 0, 1000, 1001, None)
    )
    assert values(imputed_df, "turbine_id", "donor_count", "filled_wind_speed") == [
        (1, 2, 6.0),
        (5, 0, None),
    ]
    assert not re.search(
        r"hashpartitioning\(spot#\w+, \d+\)", get_physical_plan(imputed_df)
    )


def test_interpolates_six_hour_gap_but_not_seven_hour_gap(spark):
    rows = [
        make_reading(1, offset, power=power)
        for offset, power in [(0, 0.0), (7, 7.0), (15, 3.0)]
    ]
    gaps_df = filling.interpolate(cleaned(spark, rows)).filter(
        "measure_name = 'power_output'"
    )
    assert values(gaps_df, "filled_value", by=["reading_time"]) == pytest.approx(
        [1, 2, 3, 4, 5, 6] + [None] * 7
    )


def test_nearest_direction_breaks_ties_by_earlier_reading(spark):
    imputed_df = filling.nearest_direction(
        cleaned(
            spark, [make_reading(1, 0, direction=10), make_reading(1, 4, direction=20)]
        )
    )
    assert values(imputed_df, "nearest_direction", by=["reading_time"]) == [10, 10, 20]


def test_speed_bin_includes_lower_bound_and_uses_lower_median(spark):
    rows = [
        make_reading(1, offset, speed=speed, power=1.0 + offset)
        for offset, speed in enumerate([5.0, 5.49, 5.5])
    ]
    bins_df = energy.bin_power(cleaned(spark, rows))
    assert values(bins_df, "bin_start", "avg_power_mw", "median_power_mw") == [
        (5.0, 1.5, 1.0),
        (5.5, 3.0, 3.0),
    ]


def test_null_reading_ends_outage_but_off_hour_reading_does_not(spark):
    rows = [
        make_reading(1, 1),
        make_reading(1, 2.5),
        make_reading(1, 4, None, None, None),
        *(make_reading(2, offset) for offset in range(6)),
    ]
    outages_df = outages.find_outages(create_readings_df(spark, rows))
    expected = [
        (hour(0), 1, "leading"),
        (hour(2), 2, "inner"),
        (hour(5), 1, "trailing"),
    ]
    assert values(outages_df, "outage_start", "missing_hours", "placement") == expected


def test_worst_five_ranking_requires_75_percent_completeness_and_breaks_ties_by_id(
    spark,
):
    rows = [make_scored_day(turbine, 0, 1.0) for turbine in range(1, 7)]
    rows += [
        make_scored_day(7, 0, 0.5, complete=75.0),
        make_scored_day(8, 0, 0.0, complete=74.99),
        make_scored_day(9, 0, 9.0),
    ]
    assert values(
        triage.rank_worst_turbines(create_df(spark, rows, SCORED_SCHEMA)),
        "turbine_id",
        by=["severity_rank"],
    ) == [7, 1, 2, 3, 4]


def test_score_at_threshold_is_not_flagged_and_any_positive_review_labels_a_fault(
    spark,
):
    scored_df = create_df(
        spark,
        [
            make_scored_day(1, 0, 2.0),
            make_scored_day(2, 0, 1.0),
            make_scored_day(3, 0, 7.0),
        ],
        SCORED_SCHEMA,
    )
    reviews = [
        (1, 1, day(0), True),
        (2, 2, day(0), False),
        (3, 2, day(0), True),
        (4, 3, day(0), False),
    ]
    metrics_df = tuning.evaluate_rule(
        scored_df, create_df(spark, reviews, SCHEMAS["fault_reviews"]), [2.0]
    )
    assert values(metrics_df, *metrics_df.columns) == [(2.0, 1, 1, 1, 0, 0.5, 0.5)]


def test_outlier_fences_are_inclusive_and_quartiles_include_negative_values(spark):
    rows = [
        make_reading(1, offset, power=power)
        for offset, power in enumerate([-0.5, 1.0, 2.0, 3.0, 6.0])
    ]
    fences_df = profile.build_fence_table(create_readings_df(spark, rows)).filter(
        "measure_name = 'power_output'"
    )
    assert values(fences_df, *fences_df.columns[2:]) == [
        (5, 1.0, 3.0, -2.0, 6.0, 1, 2.0)
    ]


def test_fleet_energy_total_includes_unregistered_turbines(spark):
    rows = [
        make_reading(1, 0, power=1.0),
        make_reading(1, 2, power=3.0),
        make_reading(2, 1, power=5.0),
    ]
    rollup_df = energy.aggregate_monthly_energy(
        cleaned(spark, rows), create_asset_register_df(spark, 0)
    ).filter("scope != 'turbine'")
    expected = [("fleet", 9.0, 11.0), ("site", 4.0, 1.0), ("unassigned", 5.0, 10.0)]
    assert values(rollup_df, "scope", "measured_mwh", "imputed_mwh") == expected


def test_power_above_expected_does_not_offset_energy_losses(spark):
    rows = [
        make_reading(1, offset, power=power)
        for offset, power in enumerate([1.0, 3.0, 8.0])
    ]
    losses_df = energy.estimate_energy_losses(
        cleaned(spark, rows), create_asset_register_df(spark, 0)
    )
    assert values(losses_df, "actual_mwh", "expected_mwh", "lost_mwh") == [
        (12.0, 9.0, 2.0)
    ]


def test_north_sector_spans_345_to_14_degrees(spark):
    rows = [
        make_reading(1, offset, direction=direction)
        for offset, direction in enumerate([344, 345, 14, 15])
    ]
    wind_rose_df = energy.aggregate_wind_by_sector(
        cleaned(spark, rows), create_asset_register_df(spark, 0)
    )
    assert values(wind_rose_df, "share", by=["sector_degrees"]) == [
        0.5,
        0.25,
        *[0] * 9,
        0.25,
    ]


def test_standstill_counts_only_at_or_above_minimum_operating_wind_speed(spark):
    measurements = [(4.9, 0.0), (5.0, 0.0), (5.0, 1.0), (6.0, None)]
    rows = [
        make_reading(1, offset, speed=speed, power=power)
        for offset, (speed, power) in enumerate(measurements)
    ]
    availability_df = operations.compute_availability(cleaned(spark, rows))
    assert values(
        availability_df,
        "windy_hours",
        "standstill_hours",
        "unknown_hours",
        "availability",
    ) == [(2, 1, 1, 0.5)]


def test_data_gap_is_not_counted_as_power_ramp(spark):
    rows = [
        make_reading(1, offset, power=power)
        for offset, power in enumerate([1.0, 4.0, 3.0])
    ] + [make_reading(2, 1, power=9.0)]
    ramps_df = operations.compute_power_ramps(
        cleaned(spark, rows), create_asset_register_df(spark, 0, 500)
    )
    assert values(
        ramps_df, "hour_count", "largest_rise_mw", "largest_fall_mw", "mean_swing_mw"
    ) == [(2, 3.0, 1.0, 2.0)]


def test_maintenance_comparison_uses_seven_day_windows_excluding_maintenance_days(
    spark,
):
    scored_df = create_df(
        spark,
        [
            make_scored_day(1, *entry)
            for entry in {0: 9.0, 1: 2.0, 8: 0.0, 15: 4.0}.items()
        ],
        SCORED_SCHEMA,
    )
    work_orders_df = create_df(
        spark, [(1, 1, hour(8 * 24), hour(8 * 24 + 5), None)], SCHEMAS["work_orders"]
    )
    assert values(
        operations.compare_before_after_maintenance(scored_df, work_orders_df),
        "ratio_before",
        "ratio_after",
    ) == [(0.5, 1.0)]


def test_overlapping_work_orders_count_each_hour_once_and_exclude_end_hour(spark):
    work_orders = [
        (7, 1, hour(22), hour(25), None),
        (8, 1, hour(23.5), hour(26), None),
        (5, 1, hour(30), None, None),
    ]
    readings_df = create_readings_df(spark, [make_reading(1, 0), make_reading(1, 30)])
    matched_df = outages.match_outages_to_work_orders(
        readings_df, create_df(spark, work_orders, SCHEMAS["work_orders"])
    )
    assert values(
        matched_df,
        "missing_hours",
        "covered_hours",
        "order_count",
        "first_work_order_id",
    ) == [(29, 4, 2, 7)]


def test_in_service_completeness_includes_silent_and_unregistered_turbines(spark):
    readings_df = create_readings_df(
        spark,
        [
            make_reading(1, 0),
            make_reading(1, 0),
            make_reading(1, 1.5),
            make_reading(3, 3),
        ],
    )
    completeness_df = outages.completeness_in_service(
        readings_df, create_asset_register_df(spark, 0, 500)
    )
    expected = [("reporting", 4, 1, 0), ("silent", 4, 0, 0), ("unregistered", 0, 0, 1)]
    assert (
        values(
            completeness_df,
            "status",
            "expected_hours",
            "observed_hours",
            "unexpected_hours",
        )
        == expected
    )
