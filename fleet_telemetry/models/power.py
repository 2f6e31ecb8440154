"""Power models: expected power by wind speed, six-hour forecasts and multivariate outlier scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.sql import columns, double, aliased_columns
from fleet_telemetry.functions.time import HOUR, calendar_date, interval, start_of_day
from fleet_telemetry.models.fitting import SCORING_START_DATE, attach_curve, fit_linear
from fleet_telemetry.operators.joins import join_lookup
from fleet_telemetry.operators.quantiles import bounded_median
from fleet_telemetry.sources.scratch import materialize
from fleet_telemetry.turbines import (
    DIRECTION,
    HOURLY_WINDOW_SPEC,
    READING_KEY,
    POWER,
    SPEED,
    add_masked_measures,
    load_cleaned,
    get_measured_hours,
)

_SPEED_BIN_WIDTH = 1.0
_SECTOR_DEGREES = 45
_SIGMA_PER_MAD = 1.4826


def with_expected_power(hourly: DataFrame, training_filter: str = "true") -> DataFrame:
    """Add ``expected``, the power predicted by the turbine's power curve at each row's ``speed``."""
    predictions = attach_curve(
        hourly, "speed", "power", _SPEED_BIN_WIDTH, "expected", training_filter
    )
    return predictions.withColumns(columns(expected="if(expected < 0, 0, expected)"))


def score_shortfall(
    cleaned: DataFrame, score_from: date = SCORING_START_DATE
) -> DataFrame:
    """Fit each turbine's power curve before ``score_from`` and compute the hourly shortfall from that date on."""
    is_training = f"event_date < {calendar_date(score_from)}"
    return (
        with_expected_power(get_measured_hours(cleaned), is_training)
        .filter(f"NOT {is_training} AND expected IS NOT NULL")
        .selectExpr(
            *READING_KEY,
            "power AS actual_power_mw",
            "expected AS expected_power_mw",
            "expected - power AS shortfall_mw",
        )
    )


def forecast(
    cleaned: DataFrame, hours_ahead: int = 6, score_from: date = SCORING_START_DATE
) -> DataFrame:
    """Forecast measured power ``hours_ahead`` of each hour from ``score_from`` on, alongside the actual value.

    A single linear model is fitted for the fleet. Its features are the turbine's current wind speed and power, its
    rolling 24-hour and cumulative mean power, the current fleet means and the time of day. To prevent data leakage,
    imputed values are excluded because they use future readings, and no training target falls in the scoring period.
    """
    window_cols = aliased_columns(
        day_power=f"avg(power) OVER ({HOURLY_WINDOW_SPEC} ROWS 23 PRECEDING)",
        usual_power=f"avg(power) OVER ({HOURLY_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)",
        outcome=f"lead(power, {hours_ahead}) OVER ({HOURLY_WINDOW_SPEC})",
    )
    hourly = materialize(
        add_masked_measures(cleaned)
        .select(*READING_KEY, "power", "speed", *window_cols)
        .filter("power IS NOT NULL")
    )
    hour_angle = "hour(reading_time) * pi() / 12"
    fleet_features = {
        **{
            f"fleet_{name}": f"coalesce(avg({name}), 0)"
            for name in ("power", "speed", "day_power")
        },
        "clock_sin": f"sin({hour_angle})",
        "clock_cos": f"cos({hour_angle})",
    }
    fleet_hourly = hourly.groupBy("reading_time").agg(
        *aliased_columns(
            target_time=f"reading_time + {interval(hours_ahead * HOUR)}",
            **fleet_features,
        )
    )
    examples = join_lookup(
        hourly.filter("outcome IS NOT NULL"), fleet_hourly, ["reading_time"]
    ).withColumns(columns(speed="coalesce(speed, fleet_speed)"))
    scoring_start = start_of_day(calendar_date(score_from))
    features = ["power", "speed", "day_power", "usual_power", *fleet_features]
    prediction = fit_linear(
        examples.filter(f"target_time < {scoring_start}"),
        features,
        "outcome",
        prior="day_power",
    )
    return examples.filter(f"reading_time >= {scoring_start}").selectExpr(
        "turbine_id",
        "reading_time AS origin_time",
        "target_time",
        "power AS origin_power_mw",
        "outcome AS actual_power_mw",
        f"greatest({prediction}, 0) AS forecast_power_mw",
    )


def score_combinations(cleaned: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Score fully measured hours for multivariate outliers: unlikely combinations of individually plausible values.

    The joint density is factorized per turbine into direction, speed given direction, and power given speed.
    ``outlier_score`` combines the three deviations like a Mahalanobis distance; ``main_cause`` names the largest.
    """
    turbine_window = "OVER (PARTITION BY turbine_id)"
    speed_bin_window = (
        f"OVER (PARTITION BY turbine_id, floor(speed / {_SPEED_BIN_WIDTH}))"
    )
    sector_window = "OVER (PARTITION BY turbine_id, sector)"
    baseline_stats = columns(
        usual_miss=f"{bounded_median('abs(power - expected)')} {speed_bin_window}",
        sector_speed=f"avg(speed) {sector_window}",
        sector_spread=f"stddev_pop(speed) {sector_window}",
        sector_hours=f"count(*) {sector_window}",
    )
    # Floor the scales so that sparse sectors and zero power below cut-in speed do not inflate tiny deviations.
    power_scale = f"greatest(usual_miss * {_SIGMA_PER_MAD}, max(power) {turbine_window} / 100, 1e-6)"
    deviations = columns(
        power_deviation=f"(power - expected) / {power_scale}",
        speed_deviation="(speed - sector_speed) / greatest(sector_spread, 1)",
        direction_rarity=f"sqrt(2 * ln(max(sector_hours) {turbine_window} / sector_hours))",
    )
    score = f"sqrt({' + '.join(f'pow({name}, 2)' for name in deviations)})"
    causes = [
        f"(abs({name}) AS size, '{m.name}' AS cause)"
        for name, m in zip(deviations, (POWER, SPEED, DIRECTION))
    ]
    outlier_cols = aliased_columns(
        outlier_score=score,
        is_outlier=f"{score} > {double(threshold)}",
        main_cause=f"greatest({', '.join(causes)}).cause",
    )
    return (
        with_expected_power(get_measured_hours(cleaned).filter("direction IS NOT NULL"))
        .withColumns(columns(sector=f"direction div {_SECTOR_DEGREES}"))
        .withColumns(baseline_stats)
        .withColumns(deviations)
        .withColumnRenamed("expected", "expected_power_mw")
        .select(
            *READING_KEY,
            SPEED.name,
            DIRECTION.name,
            POWER.name,
            "expected_power_mw",
            *deviations,
            *outlier_cols,
        )
    )


def expected_power_model(
    spark: SparkSession, data_dir: str, score_from: date = SCORING_START_DATE
) -> DataFrame:
    """Compare hourly power in the scoring period with the power expected from each turbine's historical curve."""
    return score_shortfall(load_cleaned(spark, data_dir), score_from)


def forecast_power(
    spark: SparkSession, data_dir: str, score_from: date = SCORING_START_DATE
) -> DataFrame:
    """Forecast each turbine's power six hours ahead."""
    return forecast(load_cleaned(spark, data_dir), score_from=score_from)


def multivariate_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unsupervised outlier scores for each hour's combination of speed, direction and power."""
    return score_combinations(load_cleaned(spark, data_dir))
