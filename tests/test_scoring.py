"""Test peer-based anomaly scoring and keyed edits to readings."""

import statistics

import pytest

from fleet_telemetry import score_fleet
from fleet_telemetry.operators.edits import apply_edits
from fleet_telemetry.operators.peers import attach_leave_one_out_baseline, sigma_bounds
from fleet_telemetry.sources.dataset import SCHEMAS
from fleet_telemetry.turbines import DAILY_MEAN_COLUMN, READINGS, clean_turbines
from tests.support import (
    START_TIME,
    create_df,
    hour,
    make_reading,
    create_readings_df,
    values,
)


def compute_scores(spark, means, *columns):
    rows = [(START_TIME.date(), turbine, mean) for turbine, mean in enumerate(means)]
    scored_df = score_fleet(
        create_df(
            spark,
            rows,
            f"event_date date, turbine_id bigint, {DAILY_MEAN_COLUMN} double",
        )
    )
    return values(scored_df, *(columns or ("z_score", "is_anomaly")), by=["turbine_id"])


def test_only_the_stopped_turbine_is_flagged_as_anomalous(spark):
    stat_columns = [
        "fleet_mean_power_mw",
        "fleet_stddev_power_mw",
        "anomaly_lower_bound_mw",
        "anomaly_upper_bound_mw",
    ]
    stopped, *running = compute_scores(
        spark, [0.0] + [10.0] * 14, *stat_columns, "z_score", "is_anomaly"
    )
    assert stopped[:-1] == pytest.approx(
        (9.333333, 2.581989, 4.169356, 14.497311, -3.614784), abs=1e-6
    )
    assert stopped[-1] and not any(row[-1] for row in running)


@pytest.mark.parametrize(
    ("size", "z", "flagged"), [(5, -1.789, False), (6, -2.041, True)]
)
def test_anomaly_detection_requires_at_least_six_turbines(spark, size, z, flagged):
    assert compute_scores(spark, [0.0] + [10.0] * (size - 1))[0] == (
        pytest.approx(z, abs=1e-3),
        flagged,
    )


@pytest.mark.parametrize(
    "means",
    [[3.0], [3.0, 3.0, None], [0.1 + 0.2] + [0.3] * 9],
    ids=["alone", "equal", "noise"],
)
def test_zero_variance_produces_no_anomalies(spark, means):
    assert set(compute_scores(spark, means)) == {(0.0, False)}


def test_null_mean_has_null_score_when_fleet_variance_is_nonzero(spark):
    assert compute_scores(spark, [None, 1.0, 2.0])[0] == (None, None)


def test_negative_threshold_is_rejected():
    with pytest.raises(ValueError):
        sigma_bounds(-1.0)


def test_leave_one_out_baseline_is_numerically_stable_with_extreme_values(spark):
    groups = [
        [1e9, 1.0, 1.001, 1.002],
        [5e8, 0.7, 0.7],
        [2.0, 2.0, 2.0],
        [1.0, 4.0],
        [3.0],
    ]
    rows = [
        (group, index, value)
        for group, members in enumerate(groups)
        for index, value in enumerate(members)
    ]
    baseline_df = attach_leave_one_out_baseline(
        create_df(spark, rows, "site int, place int, mw double"), ["site"], "mw"
    )
    for site, index, count, mean, stddev in values(
        baseline_df, "site", "place", "peer_count", "peer_mean", "peer_stddev"
    ):
        peers = groups[site][:index] + groups[site][index + 1 :]
        assert count == len(peers)
        assert mean == (
            pytest.approx(statistics.mean(peers), rel=1e-9) if peers else None
        )
        assert stddev == (
            pytest.approx(statistics.stdev(peers), rel=1e-9) if count > 1 else None
        )


def test_each_edit_type_sets_expected_quality_flags(spark):
    rows = [
        make_reading(
            turbine, offset, 10.0 + offset % 3, 90 + offset, 2.0 + offset % 3 / 5
        )
        for turbine in range(1, 6)
        for offset in range(24)
    ]
    changes = [
        ("delete", None, None),
        ("set", "power_output", None),
        ("set", "wind_speed", 100.0),
        ("set", "power_output", -5.0),
        ("set", "wind_direction", 999.0),
    ]
    edits = [
        (turbine, turbine, hour(12), *change, START_TIME, None)
        for turbine, change in enumerate(changes, start=1)
    ]
    edited_df = apply_edits(
        create_readings_df(spark, rows),
        create_df(spark, edits, SCHEMAS["reading_edits"]),
        READINGS,
    )
    noon_rows = (
        clean_turbines(edited_df)
        .filter("hour(reading_time) = 12")
        .orderBy("turbine_id")
        .collect()
    )
    assert [
        {name for name, value in row.asDict().items() if value is True}
        for row in noon_rows
    ] == [
        {
            "is_missing_record",
            "wind_speed_imputed",
            "power_output_imputed",
            "wind_direction_imputed",
        },
        {"power_output_imputed"},
        {"wind_speed_outlier", "wind_speed_imputed"},
        {"power_output_outlier", "power_output_imputed"},
        {"wind_direction_outlier", "wind_direction_imputed"},
    ]
