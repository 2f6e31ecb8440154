"""Alternative resampling and imputation methods for time series, and a backtest that compares them."""

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.sql import columns, aliased_columns
from fleet_telemetry.functions.time import HOUR, floor_time
from fleet_telemetry.neighbours import RADIUS_M, build_location_index
from fleet_telemetry.operators.impute import next_valid, previous_valid
from fleet_telemetry.operators.joins import join_lookup
from fleet_telemetry.operators.keys import dedupe
from fleet_telemetry.operators.outliers import in_range, value_in_range
from fleet_telemetry.operators.summary import measure_struct_array
from fleet_telemetry.sources.dataset import load_readings
from fleet_telemetry.sources.scratch import materialize
from fleet_telemetry.spec import Measure
from fleet_telemetry.turbines import (
    DIRECTION,
    HOURLY_WINDOW_SPEC,
    READING_KEY,
    POWER,
    READINGS,
    SPEED,
    add_masked_measures,
    load_cleaned,
    load_asset_register,
)


def resample_hourly(readings: DataFrame) -> DataFrame:
    """Average in-range speed and power per turbine-hour. Direction takes the latest valid value, not an average."""
    aggregations = aliased_columns(
        reading_count="count(*)",
        avg_wind_speed=f"avg({value_in_range(SPEED)})",
        avg_power_output=f"avg({value_in_range(POWER)})",
        last_wind_direction=f"max_by(wind_direction, reading_time) FILTER (WHERE {in_range(DIRECTION)})",
    )
    hour_bucket = aliased_columns(hour_start=floor_time("reading_time", HOUR))
    return (
        dedupe(readings, READINGS)
        .groupBy("turbine_id", *hour_bucket)
        .agg(*aggregations)
    )


def interpolate(cleaned: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return each null speed and power with its gap length, linearly interpolating gaps up to ``max_gap_hours``.

    Leading and trailing gaps have a valid value on only one side and are not filled.
    """
    measures = (SPEED, POWER)
    measure_structs = measure_struct_array(
        measures,
        lambda m: {name: m.column(name) for name in ("clean_raw", "before", "after")},
    )
    gap_hours = "coalesce(after.slot, slot_count + 1) - coalesce(before.slot, 0) - 1"
    interpolated = "before.value + (after.value - before.value) * ((slot - before.slot) / (after.slot - before.slot))"
    fill_cols = aliased_columns(
        gap_hours=gap_hours,
        filled_value=f"if({gap_hours} <= {max_gap_hours}, {interpolated}, NULL)",
    )
    return (
        _with_interpolation_bounds(cleaned, measures)
        .withColumns(columns(slot_count="count(*) OVER (PARTITION BY turbine_id)"))
        .filter(" OR ".join(f"{measure.masked} IS NULL" for measure in measures))
        .selectExpr(*READING_KEY, "slot", "slot_count", f"inline({measure_structs})")
        .filter("clean_raw IS NULL")
        .select(*READING_KEY, "measure_name", *fill_cols)
    )


def nearest_direction(cleaned: DataFrame) -> DataFrame:
    """For each null direction, return the nearest valid value in time (earlier on ties) and the forward-filled one."""
    before = DIRECTION.column("before")
    after = DIRECTION.column("after")
    nearest = f"if({after}.slot - slot < slot - {before}.slot OR {before} IS NULL, {after}, {before})"
    fill_cols = aliased_columns(
        nearest_direction=f"{nearest}.value",
        offset_hours=f"bigint({nearest}.slot - slot)",
        carried_direction=DIRECTION.final,
    )
    return (
        _with_interpolation_bounds(cleaned, (DIRECTION,))
        .filter(f"{DIRECTION.masked} IS NULL")
        .select(*READING_KEY, *fill_cols)
    )


def impute_wind_from_neighbours(
    cleaned: DataFrame, asset_register: DataFrame, radius_m: float = RADIUS_M
) -> DataFrame:
    """Impute each null wind speed with the mean measured by neighbouring turbines in the same hour.

    The mean is computed once per location and hour with a gap, regardless of how many turbines share the location.
    Null speeds are excluded from the mean, so a turbine never counts as its own neighbour.
    """
    location_index = build_location_index(asset_register, radius_m)
    hourly = add_masked_measures(cleaned).select(*READING_KEY, "speed", SPEED.final)
    hourly = materialize(hourly.join(location_index.members, "turbine_id", "left"))
    location_totals = (
        hourly.filter("spot IS NOT NULL AND speed IS NOT NULL")
        .groupBy(*aliased_columns(neighbour="spot"), "reading_time")
        .agg(*aliased_columns(donors="count(*)", speed_sum="sum(speed)"))
    )
    gaps = hourly.filter("speed IS NULL")
    gap_keys = gaps.filter("spot IS NOT NULL").select("spot", "reading_time").distinct()
    neighbour_means = (
        join_lookup(gap_keys, location_index.nearby, ["spot"], "inner")
        .join(location_totals, ["neighbour", "reading_time"])
        .groupBy("spot", "reading_time")
        .agg(
            *aliased_columns(
                donors="sum(donors)",
                neighbour_wind_speed="sum(speed_sum) / sum(donors)",
            )
        )
    )
    return join_lookup(gaps, neighbour_means, ["spot", "reading_time"]).selectExpr(
        *READING_KEY,
        "coalesce(donors, 0) AS donor_count",
        "neighbour_wind_speed",
        f"coalesce(neighbour_wind_speed, {SPEED.final}) AS filled_wind_speed",
    )


def backtest_fills(cleaned: DataFrame) -> DataFrame:
    """Compute the leave-one-out mean absolute error of three imputation methods on each turbine's measured power.

    Holding out a value shifts the daily median by at most one rank, so each day is sorted once, not once per hour.
    """
    trials = (
        add_masked_measures(cleaned)
        .withColumns(
            columns(
                before=f"lag(power) OVER ({HOURLY_WINDOW_SPEC})",
                after=f"lead(power) OVER ({HOURLY_WINDOW_SPEC})",
            )
        )
        .filter("power IS NOT NULL")
        .groupBy("turbine_id", "event_date")
        .agg(
            *aliased_columns(
                sorted="sort_array(collect_list(struct(power, before, after)))",
                half="int(count(*) div 2)",
            )
        )
        .withColumns(
            columns(
                lower="get(sorted, half - 1).power", upper="get(sorted, half).power"
            )
        )
        .selectExpr("turbine_id", "lower", "upper", "inline(sorted)")
        .filter("before IS NOT NULL AND after IS NOT NULL")
    )
    error_metrics = aliased_columns(
        trial_count="count(*)",
        day_median_mae="avg(abs(power - if(power <= lower, upper, lower)))",
        carry_mae="avg(abs(power - before))",
        midpoint_mae="avg(abs(power - (before + after) / 2))",
    )
    return trials.groupBy("turbine_id").agg(*error_metrics)


def resample_to_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample sub-hourly and clock-shifted readings to the hour so they are not dropped from the hourly grid."""
    return resample_hourly(load_readings(spark, data_dir))


def interpolate_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate gaps of up to six hours in speed and power."""
    return interpolate(load_cleaned(spark, data_dir))


def nearest_direction_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute wind direction from the nearest valid reading, for comparison with forward fill."""
    return nearest_direction(load_cleaned(spark, data_dir))


def neighbour_wind_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute wind speed from nearby turbines, which also works for long outages and failed sensors."""
    return impute_wind_from_neighbours(
        load_cleaned(spark, data_dir), load_asset_register(spark, data_dir)
    )


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of the power imputation methods for each turbine."""
    return backtest_fills(load_cleaned(spark, data_dir))


def _with_interpolation_bounds(
    cleaned: DataFrame, measures: tuple[Measure, ...]
) -> DataFrame:
    """Add a per-turbine row number, ``slot``, and each measure's previous and next valid ``(slot, value)``."""
    bound_exprs = {}
    for measure in measures:
        point = f"if({measure.masked} IS NULL, NULL, struct(slot, {measure.masked} AS value))"
        bound_exprs[measure.column("before")] = previous_valid(
            point, HOURLY_WINDOW_SPEC
        )
        bound_exprs[measure.column("after")] = next_valid(point, HOURLY_WINDOW_SPEC)
    return cleaned.withColumns(
        columns(slot=f"row_number() OVER ({HOURLY_WINDOW_SPEC})")
    ).withColumns(columns(**bound_exprs))
