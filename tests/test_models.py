"""Check fitted models against brute force, and evaluate learned models on held-out data and for data leakage."""

import random
from datetime import timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from fleet_telemetry.anomalies.history import detect_change_points
from fleet_telemetry.functions.kernels import estimate_weibull_parameters
from fleet_telemetry.functions.time import calendar_date, start_of_day
from fleet_telemetry.models import faults, levels, peer_groups, power, wind
from fleet_telemetry.models.fitting import SCORING_START_DATE, attach_curve, fit_linear
from fleet_telemetry.plans.refresh_sql import CLEAN_READINGS
from fleet_telemetry.sources.dataset import load
from fleet_telemetry.sources.scratch import materialize
from fleet_telemetry.turbines import (
    DAY_KEY,
    READING_KEY,
    POWER,
    SPEED,
    clean_turbines,
    load_cleaned,
    load_asset_register,
)
from tests.support import (
    START_TIME,
    assert_same_rows,
    create_df,
    hour,
    make_reading,
    create_readings_df,
    run_sql,
    values,
)


@pytest.fixture(scope="module")
def hours(fleet):
    """Return the fleet's cleaned hourly readings, computed without Spark."""
    cleaned_pdf = run_sql(CLEAN_READINGS, fleet).to_pandas()
    return cleaned_pdf.assign(
        speed=cleaned_pdf[SPEED.masked], power=cleaned_pdf[POWER.masked]
    )


@pytest.fixture(scope="module")
def odd_cleaned(spark, odd_fleet):
    return materialize(load_cleaned(spark, odd_fleet))


def to_pandas(df):
    return df.toArrow().to_pandas()


def assert_finite_and_non_negative(estimates):
    assert np.isfinite(estimates).all() and (estimates >= 0).all()


@pytest.mark.parametrize(
    "job",
    [
        power.expected_power_model,
        power.forecast_power,
        power.multivariate_outlier_scores,
        wind.weibull_wind_fit,
        wind.learned_wind_imputation,
        faults.fault_classifier,
        peer_groups.cluster_peer_groups,
        levels.weather_adjusted_levels,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_fleet, job):
    assert job(spark, empty_fleet).collect() == []


def test_curve_interpolates_bin_medians_and_is_flat_outside_fitted_bins(spark):
    train_points = [(1.2, 10.0), (1.5, 0.0), (1.8, 12.0), (4.5, 40.0)]
    test_points = [(0.0, 99.0), (1.25, 99.0), (3.0, 99.0), (9.0, 99.0), (None, 99.0)]
    rows = (
        [(1, x, y, True) for x, y in train_points]
        + [(1, x, y, False) for x, y in test_points]
        + [(2, 1.0, 99.0, False)]
    )
    points_df = create_df(
        spark, rows, "turbine_id int, x double, y double, known boolean"
    )
    fitted_df = attach_curve(
        points_df, "x", "y", 1.0, "fitted", learn_from="known"
    ).where("NOT known")
    assert values(fitted_df, "fitted", by=["turbine_id", "x"]) == [
        None,
        5.0,
        7.5,
        25.0,
        45.0,
        None,
    ]


def test_grouped_linear_fit_handles_collinear_features(spark):
    df = spark.range(203).selectExpr(
        "id div 100 AS kind", "double(id) AS a", "2D * id AS b", "0D AS c"
    )
    df = df.selectExpr("*", "if(kind = 0, 1 + a, 5 - 3 * a) AS y")
    predictions = df.selectExpr(
        "y", f"{fit_linear(df, ['a', 'b', 'c'], 'y', 'kind', ridge=0)} AS fitted"
    ).collect()
    assert all(row.fitted == pytest.approx(row.y) for row in predictions)


@pytest.mark.parametrize(("count", "expected"), [(0, 2), (1, 6), (3, 8), (799, 9.99)])
def test_ridge_fit_moves_smoothly_from_prior_to_data_as_sample_grows(
    spark, count, expected
):
    prediction = fit_linear(
        spark.range(count).selectExpr("10D AS y"), [], "y", prior="2D"
    )
    assert spark.range(1).selectExpr(prediction).first()[0] == pytest.approx(expected)


def test_expected_power_outperforms_median_baseline(spark, fleet, hours):
    measured = hours.dropna(subset=["speed", "power"])
    median_power = (
        measured[measured.event_date < SCORING_START_DATE]
        .groupby("turbine_id")
        .power.median()
    )
    scored = to_pandas(power.expected_power_model(spark, fleet))
    assert (
        len(scored)
        == (
            (measured.event_date >= SCORING_START_DATE)
            & measured.turbine_id.isin(median_power.index)
        ).sum()
    )
    assert_finite_and_non_negative(scored.expected_power_mw)
    assert (
        scored.shortfall_mw.abs().mean()
        <= (scored.actual_power_mw - scored.turbine_id.map(median_power)).abs().mean()
        / 4
    )


def test_expected_power_has_no_target_leakage(odd_cleaned):
    in_scoring_period = f"event_date >= {calendar_date(SCORING_START_DATE)}"
    perturbed_df = odd_cleaned.withColumn(
        POWER.masked, expr(f"{POWER.masked} * if({in_scoring_period}, 3, 1)")
    )
    estimates = (
        power.score_shortfall(df).select(*READING_KEY, "expected_power_mw")
        for df in (odd_cleaned, perturbed_df)
    )
    assert_same_rows(*estimates)


def test_forecast_outperforms_persistence_and_fleet_mean_baselines(spark, fleet, hours):
    def mean_squared_error(estimate):
        return ((estimate - forecasts.actual_power_mw) ** 2).mean()

    forecasts = to_pandas(power.forecast_power(spark, fleet))
    measured = hours.dropna(subset="power").set_index(READING_KEY).power
    future_power = measured.rename(lambda time: time - timedelta(hours=6), level=1)
    expected = pd.concat(
        [measured, future_power.rename("ahead")], axis=1, join="inner"
    ).query(f"reading_time >= '{SCORING_START_DATE}'")
    actual = forecasts.sort_values(["turbine_id", "origin_time"])[
        ["origin_power_mw", "actual_power_mw"]
    ]
    assert np.array_equal(actual, expected.sort_index())
    assert_finite_and_non_negative(forecasts.forecast_power_mw)
    fleet_mean = hours.power[hours.event_date < SCORING_START_DATE].mean()
    assert mean_squared_error(forecasts.forecast_power_mw) < min(
        mean_squared_error(forecasts.origin_power_mw), mean_squared_error(fleet_mean)
    )


def test_forecast_has_no_lookahead_bias(odd_cleaned):
    cutoff = start_of_day(calendar_date(SCORING_START_DATE))
    columns = (POWER.masked, SPEED.masked, POWER.final, SPEED.final)
    perturbed_df = odd_cleaned.withColumns(
        {name: expr(f"{name} * if(reading_time > {cutoff}, 3, 1)") for name in columns}
    )
    cutoff_forecasts = [
        power.forecast(df).where(f"origin_time = {cutoff}")
        for df in (odd_cleaned, perturbed_df)
    ]
    assert not cutoff_forecasts[0].isEmpty()
    assert_same_rows(*(df.drop("actual_power_mw") for df in cutoff_forecasts))


def test_wind_imputation_outperforms_daily_median_on_held_out_readings(
    spark, fleet, hours
):
    is_held_out = hours.speed.notna() & (
        (hours.turbine_id + hours.reading_time.dt.hour) % 12 == 0
    )
    train_speeds = hours.speed.mask(is_held_out)
    daily_median, turbine_median = (
        train_speeds.groupby([hours[name] for name in keys]).transform(
            "quantile", 0.5, interpolation="lower"
        )
        for keys in (DAY_KEY, ["turbine_id"])
    )
    imputed = to_pandas(wind.learned_wind_imputation(spark, fleet))
    assert len(imputed) == (train_speeds.isna() & turbine_median.notna()).sum()
    assert (
        imputed.is_hidden.sum()
        == imputed.hidden_wind_speed.count()
        == is_held_out.sum()
    )
    assert_finite_and_non_negative(imputed.estimated_wind_speed)
    mae = (imputed.estimated_wind_speed - imputed.hidden_wind_speed).abs().mean()
    assert (
        mae
        <= 0.4
        * (daily_median.fillna(turbine_median) - hours.speed)[is_held_out].abs().mean()
    )


def test_held_out_wind_does_not_leak_into_estimates(spark, odd_fleet, odd_cleaned):
    holdout_condition = "hour(reading_time) = 5"
    register_df = load_asset_register(spark, odd_fleet)
    perturbed_df = odd_cleaned.withColumn(
        SPEED.masked, expr(f"{SPEED.masked} + if({holdout_condition}, 50, 0)")
    )
    original_estimates, perturbed_estimates = (
        wind.estimate_wind(df, register_df, holdout_condition)
        .drop("hidden_wind_speed")
        .toArrow()
        for df in (odd_cleaned, perturbed_df)
    )
    assert_finite_and_non_negative(
        original_estimates["estimated_wind_speed"].to_numpy()
    )
    assert_same_rows(original_estimates, perturbed_estimates, tolerance=1e-6)


def test_fault_classifier_ranks_faulty_days_above_healthy_days(spark, fleet, hours):
    predictions = to_pandas(faults.fault_classifier(spark, fleet))
    assert (
        len(predictions)
        == hours[hours.event_date >= SCORING_START_DATE].groupby(DAY_KEY).ngroups
    )
    assert predictions.fault_probability.between(0, 1).all()
    faulty, healthy = (
        predictions.fault_probability[predictions.fault_label == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(faulty[:, None] - healthy).mean() + 1) / 2 >= 0.9


def test_scoring_period_labels_are_excluded_from_training(
    spark, odd_fleet, odd_cleaned
):
    scoring_reviews_df = load(spark, odd_fleet, "fault_reviews").where(
        col("event_date") >= SCORING_START_DATE
    )
    predictions = to_pandas(faults.classify_faults(odd_cleaned, scoring_reviews_df))
    assert predictions.fault_label.nunique() == 2 and set(
        predictions.fault_probability
    ) == {0.5}


def test_only_implausible_combinations_are_flagged_as_outliers(spark):
    rng = random.Random(4)
    speeds = [rng.uniform(4, 12) for _ in range(600)]
    rows = [
        make_reading(1, offset, speed, 100, speed / 4 + rng.gauss(0, 0.02))
        for offset, speed in enumerate(speeds)
    ]
    rows += [make_reading(1, 600 + offset, 4.5, 200, 1.125) for offset in range(200)]
    rows += [
        make_reading(1, 800, 11.0, 100, 1.0),
        make_reading(1, 801, 11.5, 200, 2.875),
    ]
    scores_df = power.score_combinations(
        clean_turbines(create_readings_df(spark, rows))
    )
    assert scores_df.count() == len(rows)
    outliers = values(scores_df.where("is_outlier"), "reading_time", "main_cause")
    assert outliers == [(hour(800), "power_output"), (hour(801), "wind_speed")]


def test_peer_groups_are_compact_and_labelled_by_lowest_turbine_id(spark, fleet, hours):
    assignments = (
        to_pandas(peer_groups.cluster_peer_groups(spark, fleet))
        .set_index("turbine_id")
        .sort_index()
    )
    in_bands = hours[(hours.speed >= 4) & (hours.speed < 12)].dropna(subset="power")
    medians = in_bands.groupby(["turbine_id", in_bands.speed // 2]).power.quantile(
        0.5, interpolation="lower"
    )
    features = assignments[list(peer_groups.WIND_SPEED_BANDS)]
    assert np.array_equal(features, medians.unstack().dropna())

    centroids = features.groupby(assignments.peer_group).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert len(centroids) == 5 and all(
        members.index.min() == label
        for label, members in assignments.groupby("peer_group")
    )
    assert np.array_equal(
        centroids.index[distances.argmin(axis=1)], assignments.peer_group
    )
    assert (
        distances.min(axis=1).sum()
        <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    ("sizes", "groups"),
    [([1.0, 2.0, 1.0], 2), ([1.0] * 50 + [1.001, 1.002, 1.003, 1.004, 900.0], 5)],
)
def test_few_distinct_curves_each_get_their_own_peer_group(spark, sizes, groups):
    schema = "turbine_id bigint, " + ", ".join(
        f"{name} double" for name in peer_groups.WIND_SPEED_BANDS
    )
    features_df = create_df(
        spark, [(turbine, *[size] * 4) for turbine, size in enumerate(sizes)], schema
    )
    assignments = to_pandas(peer_groups.assign_peer_groups(features_df))
    assert assignments.peer_group.nunique() == groups
    assert (assignments.groupby("power_4_mw").peer_group.nunique() == 1).all()


def weibull_log_likelihood(speeds, shape, scale):
    return (
        np.log(shape / scale)
        + (shape - 1) * np.log(speeds / scale)
        - (speeds / scale) ** shape
    ).sum()


def test_weibull_parameters_maximise_the_likelihood(odd_cleaned):
    speeds = to_pandas(odd_cleaned).groupby("turbine_id")[SPEED.masked]
    fits = wind.fit_weibull(odd_cleaned).collect()
    assert len(fits) == speeds.ngroups
    for turbine, count, mean, shape, scale in fits:
        positive_speeds = speeds.get_group(turbine).loc[lambda speed: speed > 0]
        assert (count, mean) == (
            len(positive_speeds),
            pytest.approx(positive_speeds.mean() if count else None),
        )
        if count < 24 or positive_speeds.nunique() == 1:
            assert (shape, scale) == (None, None)
            continue
        candidates = [
            (shape * a, scale * b)
            for a in (0.9999, 1, 1.0001)
            for b in (0.9999, 1, 1.0001)
        ]
        assert max(
            candidates,
            key=lambda parameters: weibull_log_likelihood(positive_speeds, *parameters),
        ) == (shape, scale)


@pytest.mark.parametrize(
    ("speeds", "counts"),
    [([7, 7.1], [999, 1]), ([7, 7.1], [1, 999]), ([1e-9, 50], [9, 15])],
)
def test_weibull_solver_converges_on_skewed_samples(speeds, counts):
    shape, scale = estimate_weibull_parameters(np.array(speeds), np.array(counts))
    scaled_speeds = np.repeat(speeds, counts) / scale
    assert (scaled_speeds**shape).mean() == pytest.approx(1)
    assert (
        (scaled_speeds**shape - 1) * np.log(scaled_speeds)
    ).mean() * shape == pytest.approx(1)


@pytest.mark.parametrize("connected", [True, False])
def test_fixed_effects_match_least_squares_solution(spark, connected):
    rng = random.Random(5)
    components = [
        [
            (turbine, day)
            for turbine in range(6)
            for day in range(8)
            if turbine == 0 or rng.random() < 0.6
        ]
    ]
    if not connected:
        chain = [(10 + i, 20 + i + step) for i in range(7) for step in (0, 1)]
        components += [chain, [(30, 40), (31, 40)]]
    rows, expected = [], {}
    for component in components:
        turbines, days = (sorted({pair[axis] for pair in component}) for axis in (0, 1))
        observed = [rng.uniform(0, 3) for _ in component]
        design_matrix = [
            [turbine == t for t in turbines] + [day == d for d in days]
            for turbine, day in component
        ]
        zero_sum_constraint = [0] * len(turbines) + [1] * len(days)
        expected.update(
            zip(
                turbines,
                np.linalg.lstsq(
                    np.array([*design_matrix, zero_sum_constraint]), [*observed, 0]
                )[0],
            )
        )
        rows += [
            (turbine, START_TIME.date() + timedelta(days=day), y)
            for (turbine, day), y in zip(component, observed)
        ]
    levels_df = levels.fit_fixed_effects(
        create_df(spark, rows, "turbine_id bigint, event_date date, value double")
    )
    assert dict(values(levels_df, "turbine_id", "level_mw")) == pytest.approx(
        expected, abs=1e-9
    )


def test_levels_use_only_days_with_enough_measured_hours(spark, fleet, hours):
    daily_means = (
        hours.groupby(DAY_KEY)
        .power.agg(["count", "mean"])
        .query("count >= 12")["mean"]
        .unstack()
    )
    day_effects = pd.Series(0.0, daily_means.index)
    for _ in range(50):
        day_effects = (daily_means - daily_means.sub(day_effects, axis=0).mean()).mean(
            axis=1
        )
    expected = pd.concat(
        [
            daily_means.count(),
            daily_means.mean(),
            daily_means.sub(day_effects - day_effects.mean(), axis=0).mean(),
        ],
        axis=1,
    )
    actual = to_pandas(levels.weather_adjusted_levels(spark, fleet)).set_index(
        "turbine_id"
    )
    assert np.allclose(actual.sort_index(), expected.sort_index(), rtol=0, atol=1e-9)


def test_change_points_minimise_segmentation_cost(spark):
    def segmentation_cost(scores, change_points):
        return sum(
            ((segment - segment.mean()) ** 2).sum()
            for segment in np.split(scores, change_points)
        ) + 6 * len(change_points)

    rng = np.random.default_rng(6)
    series = [
        rng.normal(size=size) + np.repeat(rng.normal(0, 3, 4), 4)[:size]
        for size in [*range(1, 16)] * 3
    ]
    rows = [
        (
            START_TIME.date() + timedelta(days=3 * day + offset),
            turbine,
            score,
            completeness,
        )
        for turbine, scores in enumerate(series)
        for day, valid_score in enumerate(scores)
        for offset, (score, completeness) in enumerate(
            [(valid_score, 50.0), (99.0, 49.99), (None, 100.0)]
        )
    ]
    scored_df = create_df(
        spark,
        rows,
        "event_date date, turbine_id bigint, z_score double, completeness_pct double",
    )
    segments_by_turbine = (
        to_pandas(detect_change_points(scored_df))
        .sort_values("first_date")
        .groupby("turbine_id")
    )
    for turbine, scores in enumerate(series):
        segments, size = segments_by_turbine.get_group(turbine), len(scores)
        change_points = tuple(segments.day_count.cumsum()[:-1])
        candidates = [
            candidate
            for count in range(5)
            for candidate in combinations(range(size), count)
        ]
        feasible = [
            candidate
            for candidate in candidates
            if not candidate or np.diff([0, *candidate, size]).min() >= 3
        ]
        assert change_points in feasible and list(segments.segment_no) == list(
            range(1, len(change_points) + 2)
        )
        assert segmentation_cost(scores, change_points) == pytest.approx(
            min(segmentation_cost(scores, candidate) for candidate in feasible),
            abs=1e-9,
        )
        assert list(segments.mean_z_score) == pytest.approx(
            [segment.mean() for segment in np.split(scores, change_points)]
        )
