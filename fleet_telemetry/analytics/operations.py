"""Fleet operations metrics: availability, degradation, maintenance impact and site power ramps."""

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.numeric import EPSILON
from fleet_telemetry.functions.sql import columns, double, aliased_columns
from fleet_telemetry.functions.time import period_start
from fleet_telemetry.operators.joins import join_lookup
from fleet_telemetry.sources.dataset import load
from fleet_telemetry.sources.scratch import materialize
from fleet_telemetry.turbines import (
    DAILY_MEAN_COLUMN,
    DAY_KEY,
    HOURLY_WINDOW_SPEC,
    READING_KEY,
    POWER,
    add_masked_measures,
    load_cleaned,
    load_asset_register,
    load_scored,
    get_turbine_sites,
    valid_orders,
)


def compute_availability(cleaned: DataFrame, min_wind_speed: float = 5.0) -> DataFrame:
    """Compute each turbine's monthly share of hours at or above ``min_wind_speed`` in which it produced power.

    A reported zero counts as standstill even if it was masked as an outlier, since downtime is what this measures.
    Hours without a valid speed or power are counted separately as unknown.
    """
    is_known = f"(speed IS NOT NULL AND (power IS NOT NULL OR {POWER.name} <=> 0))"
    is_windy = f"{is_known} AND speed >= {double(min_wind_speed)}"
    hour_counts = aliased_columns(
        windy_hours=f"count_if({is_windy})",
        standstill_hours=f"count_if({is_windy} AND {POWER.name} = 0)",
        unknown_hours=f"count_if(NOT {is_known})",
    )
    return (
        add_masked_measures(cleaned)
        .groupBy(
            "turbine_id",
            *aliased_columns(month_start=period_start("event_date", "month")),
        )
        .agg(*hour_counts)
        .withColumns(
            columns(availability="1 - try_divide(standstill_hours, windy_hours)")
        )
    )


def fit_trends(
    scored: DataFrame,
    min_days: int = 14,
    t_threshold: float = 3.0,
    standstill_ratio: float = 0.05,
) -> DataFrame:
    """Fit a least-squares trend to each turbine's daily power ratio to the fleet, reported as change per 30 days.

    A turbine is degrading if the slope is more than ``t_threshold`` standard errors below zero and the line fits
    better than any single step change, which would indicate a sudden fault. Standstill days are excluded because
    they carry no information about wear.
    """
    if min_days < 3:
        raise ValueError(f"A trend's error needs at least three days, not {min_days}")
    regression_stats = aliased_columns(
        day_count="count(*)",
        mean_ratio="avg(fleet_ratio)",
        slope="regr_slope(fleet_ratio, months)",
        variance_ratio="try_divide(var_pop(fleet_ratio), var_pop(months))",
        trend_explains="regr_slope(fleet_ratio, months) * regr_sxy(fleet_ratio, months)",
        step_explains="max(pow(mean_so_far - overall_mean, 2) * try_divide(days_so_far * days, days - days_so_far))",
    )
    standard_error = (
        "sqrt(greatest(variance_ratio - slope * slope, 0) / (day_count - 2))"
    )
    trend_cols = aliased_columns(
        change_per_30_days=f"if(day_count >= {min_days}, slope, NULL)",
        standard_error=f"if(day_count >= {min_days}, {standard_error}, NULL)",
    )
    is_declining = (
        f"change_per_30_days + {double(t_threshold)} * standard_error < -{EPSILON}"
    )
    is_degrading = f"({is_declining} AND trend_explains > step_explains) IS TRUE"
    running_window = "OVER (PARTITION BY turbine_id ORDER BY event_date)"
    turbine_window = "OVER (PARTITION BY turbine_id)"
    return (
        _compute_fleet_ratios(scored)
        .filter(f"fleet_ratio > {double(standstill_ratio)}")
        .withColumns(columns(months="unix_date(event_date) / 30"))
        .withColumns(
            columns(
                days_so_far=f"count(*) {running_window}",
                mean_so_far=f"avg(fleet_ratio) {running_window}",
            )
        )
        .withColumns(
            columns(
                days=f"count(*) {turbine_window}",
                overall_mean=f"avg(fleet_ratio) {turbine_window}",
            )
        )
        .groupBy("turbine_id")
        .agg(*regression_stats)
        .select("*", *trend_cols)
        .withColumns(columns(is_degrading=is_degrading))
        .drop("slope", "variance_ratio", "trend_explains", "step_explains")
    )


def compare_before_after_maintenance(
    scored: DataFrame, work_orders: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compare the turbine's mean fleet ratio over the ``window_days`` before and after each completed work order.

    Both rolling means are precomputed per turbine-day, so each order needs only two lookups. A mean is null if its
    window has no usable days, or if the order's corresponding start or end date is outside the scored date range.
    """
    window_spec = "PARTITION BY turbine_id ORDER BY unix_date(event_date)"
    rolling_means = materialize(
        _compute_fleet_ratios(scored).selectExpr(
            *DAY_KEY,
            f"avg(fleet_ratio) OVER ({window_spec} RANGE BETWEEN {window_days} PRECEDING AND 1 PRECEDING) AS ratio_before",
            f"avg(fleet_ratio) OVER ({window_spec} RANGE BETWEEN 1 FOLLOWING AND {window_days} FOLLOWING) AS ratio_after",
        )
    )
    orders = (
        valid_orders(work_orders)
        .filter("ended_at IS NOT NULL")
        .selectExpr(
            "work_order_id",
            "turbine_id",
            "date(started_at) AS start_date",
            "date(ended_at) AS end_date",
        )
    )
    for date_col, ratio_col in (
        ("start_date", "ratio_before"),
        ("end_date", "ratio_after"),
    ):
        lookup = rolling_means.selectExpr(
            "turbine_id", f"event_date AS {date_col}", ratio_col
        )
        orders = join_lookup(orders, lookup, ["turbine_id", date_col]).select(
            *orders.columns, ratio_col
        )
    return orders.withColumns(columns(ratio_gain="ratio_after - ratio_before"))


def compute_power_ramps(cleaned: DataFrame, asset_register: DataFrame) -> DataFrame:
    """Compute the largest hourly rise and fall in total power, and the mean absolute change, per site and date.

    Only turbines measured in both consecutive hours contribute to a change, so missing data never appears as a ramp.
    """
    aggregations = aliased_columns(
        hour_count="count(*)",
        largest_rise_mw="greatest(max(change), 0)",
        largest_fall_mw="greatest(-min(change), 0)",
        mean_swing_mw="avg(abs(change))",
    )
    return (
        add_masked_measures(cleaned)
        .selectExpr(
            *READING_KEY,
            "event_date",
            f"power - lag(power) OVER ({HOURLY_WINDOW_SPEC}) AS change",
        )
        .filter("change IS NOT NULL")
        .join(get_turbine_sites(asset_register), "turbine_id")
        .groupBy("site_id", "event_date", "reading_time")
        .agg(*aliased_columns(change="sum(change)"))
        .groupBy("site_id", "event_date")
        .agg(*aggregations)
    )


def turbine_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's monthly share of windy hours in which it produced power."""
    return compute_availability(load_cleaned(spark, data_dir))


def degradation_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag turbines whose output is gradually declining relative to the fleet, a typical sign of wear."""
    return fit_trends(load_scored(spark, data_dir))


def maintenance_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare turbine output relative to the fleet in the week before and after each completed work order."""
    return compare_before_after_maintenance(
        load_scored(spark, data_dir), load(spark, data_dir, "work_orders")
    )


def site_power_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's largest hourly ramp-up and ramp-down per day, which the power grid has to balance."""
    return compute_power_ramps(
        load_cleaned(spark, data_dir), load_asset_register(spark, data_dir)
    )


def _compute_fleet_ratios(scored: DataFrame) -> DataFrame:
    """Compute each turbine-day's mean power divided by the fleet mean; null for days that are mostly imputed."""
    is_usable = f"completeness_pct >= 50 AND fleet_mean_power_mw > {EPSILON}"
    return scored.selectExpr(
        *DAY_KEY,
        f"if({is_usable}, {DAILY_MEAN_COLUMN} / fleet_mean_power_mw, NULL) AS fleet_ratio",
    )
