"""Two-way fixed effects model that separates turbine power levels from daily weather effects.

Eliminating the turbine levels from the normal equations leaves one unknown per date. The number of dates is
bounded, so the system is solved by the conjugate gradient method, with one fleet-wide aggregation per iteration.
"""

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleet_telemetry.functions.sql import columns, aliased_columns
from fleet_telemetry.operators.components import connected_components
from fleet_telemetry.sources.scratch import materialize
from fleet_telemetry.turbines import POWER, load_cleaned

_TOLERANCE = 1e-12


def fit_turbine_levels(cleaned: DataFrame, min_hours: int = 12) -> DataFrame:
    """Estimate each turbine's raw mean and weather-adjusted level from days with ``min_hours`` or more power readings."""
    turbine_days = (
        cleaned.groupBy("turbine_id", "event_date")
        .agg(
            *aliased_columns(
                value=f"avg({POWER.masked})", hours=f"count({POWER.masked})"
            )
        )
        .filter(f"hours >= {min_hours}")
    )
    return fit_fixed_effects(turbine_days)


def fit_fixed_effects(turbine_days: DataFrame) -> DataFrame:
    """Fit ``value = turbine level + date effect``, with date effects summing to 0 in each connected component."""
    turbine_aggs = aliased_columns(
        day_count="count(*)",
        plain_mean_mw="avg(value)",
        cells="sort_array(collect_list(struct(unix_date(event_date) AS day, value)))",
    )
    turbines = materialize(turbine_days.groupBy("turbine_id").agg(*turbine_aggs))
    # One row per date is collected to the driver, here and in each solver iteration.
    daily_stats = (
        turbines.selectExpr("plain_mean_mw", "inline(cells)")
        .groupBy("day")
        .agg(
            *aliased_columns(
                cells="count(*)",
                surplus="sum(value - plain_mean_mw)",
                largest="max(abs(value))",
            )
        )
        .collect()
    )
    if not daily_stats:
        return turbines.drop("cells").withColumn("level_mw", col("plain_mean_mw"))

    first_day = min(daily_stats).day
    obs_counts, demeaned_sums = np.zeros((2, max(daily_stats).day - first_day + 1))
    for row in daily_stats:
        obs_counts[row.day - first_day], demeaned_sums[row.day - first_day] = (
            row.cells,
            row.surplus,
        )
    turbines = turbines.withColumns(
        columns(days=f"transform(cells.day, day -> day - ({first_day}))")
    )
    # Group turbines by their observed dates: most share the same dates and so contribute identical terms.
    date_patterns = materialize(
        turbines.groupBy("days").agg(*aliased_columns(turbines="count(*)"))
    )

    effects = _solve_date_effects(
        date_patterns,
        obs_counts,
        demeaned_sums,
        _TOLERANCE * max(row.largest for row in daily_stats),
    )
    for days in _find_connected_days(date_patterns, np.flatnonzero(obs_counts)):
        effects[days] -= effects[days].mean()
    level_expr = f"plain_mean_mw - {_mean_over_days(effects)} AS level_mw"
    return turbines.selectExpr("turbine_id", "day_count", "plain_mean_mw", level_expr)


def weather_adjusted_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather-adjusted power levels that are comparable across turbines observed on different days."""
    return fit_turbine_levels(load_cleaned(spark, data_dir))


def _solve_date_effects(
    date_patterns: DataFrame, obs_counts: np.ndarray, rhs: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve for the date effects by conjugate gradient, preconditioned with the observation count per date."""

    def matvec(vector: np.ndarray) -> np.ndarray:
        absorbed = (
            date_patterns.selectExpr(
                "days", f"{_mean_over_days(vector)} * turbines AS absorbed"
            )
            .selectExpr("explode(days) AS day", "absorbed")
            .groupBy("day")
            .sum("absorbed")
        )
        product = obs_counts * vector
        for day, amount in absorbed.collect():
            product[day] -= amount
        return product

    preconditioner = np.maximum(obs_counts, 1)
    effects = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / preconditioner
    for _ in range(10 * len(rhs)):
        if np.abs(residual / preconditioner).max() <= tolerance:
            return effects
        direction_product = matvec(direction)
        residual_norm_sq = residual @ (residual / preconditioner)
        step_size = residual_norm_sq / (direction @ direction_product)
        effects = effects + step_size * direction
        residual = residual - step_size * direction_product
        direction = (
            residual / preconditioner
            + residual @ (residual / preconditioner) / residual_norm_sq * direction
        )
    raise ArithmeticError("The date effects did not converge")


def _find_connected_days(date_patterns: DataFrame, days: np.ndarray) -> list[list[int]]:
    """Group dates into connected components, linked by shared turbines. Collects at most one row per date."""
    if not date_patterns.filter(f"size(days) = {len(days)}").isEmpty():
        return [days.tolist()]
    component_by_day = dict(
        connected_components(
            date_patterns.selectExpr("days[0] AS a", "explode(days) AS b")
        ).collect()
    )
    days_by_component = {}
    for day in days.tolist():
        days_by_component.setdefault(component_by_day.get(day, day), []).append(day)
    return list(days_by_component.values())


def _mean_over_days(daily_values: np.ndarray) -> str:
    """Build SQL that averages ``daily_values`` over a row's ``days``. JSON passes the vector as a single literal."""
    array_expr = f"from_json('{json.dumps(daily_values.tolist())}', 'array<double>')"
    return f"(aggregate(days, 0D, (so_far, day) -> so_far + {array_expr}[day]) / size(days))"
