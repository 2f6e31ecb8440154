"""Approximate quantiles and distinct counts with known error, using sketches that stay small at any data volume."""

from pyspark.sql import DataFrame, GroupedData, SparkSession

from fleet_telemetry.functions.numeric import finite_or_null
from fleet_telemetry.functions.sql import double, aliased_columns
from fleet_telemetry.functions.time import period_start
from fleet_telemetry.operators.impute import assign_period
from fleet_telemetry.operators.keys import dedupe, require_keys
from fleet_telemetry.operators.summary import aggregate_by_measure
from fleet_telemetry.sources.dataset import load_readings
from fleet_telemetry.sources.warehouse import Warehouse
from fleet_telemetry.spec import Measure
from fleet_telemetry.turbines import (
    POWER,
    READINGS,
    SPEED,
    add_masked_measures,
    load_cleaned,
)

POWER_SKETCHES_TABLE = "daily_power_sketches"
COVERAGE_SKETCHES_TABLE = "daily_coverage_sketches"

# A KLL sketch of this size takes about 50 KB and has a rank error of about 0.15%.
_KLL_K = 2000
# An HLL sketch with 2**15 registers takes at most 32 KB and has a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def estimate_quartiles(readings: DataFrame, rank_error: float = 1e-4) -> DataFrame:
    """Estimate each turbine's speed and power quartiles, with a relative rank error of at most ``rank_error``.

    The sketches use four times the required accuracy, so the bound holds regardless of merge order.
    """

    def build_quartile_exprs(measure: Measure) -> dict[str, str]:
        value = finite_or_null(measure.name)
        estimates = f"percentile_approx({value}, array(0.25, 0.5, 0.75), {round(4 / rank_error)})"
        return {
            "value_count": f"count({value})",
            **{f"q{i + 1}": f"{estimates}[{i}]" for i in range(3)},
        }

    quartiles = aggregate_by_measure(
        dedupe(readings, READINGS),
        READINGS.entity,
        (SPEED, POWER),
        build_quartile_exprs,
    )
    return quartiles.filter("value_count > 0")


def build_power_sketches(cleaned: DataFrame) -> DataFrame:
    """Build one mergeable KLL sketch of the fleet's measured power per date."""
    aggregations = aliased_columns(
        value_count="count(*)", sketch=f"kll_sketch_agg_double(power, {_KLL_K})"
    )
    return (
        add_masked_measures(cleaned)
        .filter("power IS NOT NULL")
        .groupBy("event_date")
        .agg(*aggregations)
    )


def estimate_power_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of power per day, per month and overall from daily sketches."""
    aggregations = aliased_columns(
        first_date="min(event_date)",
        value_count="sum(value_count)",
        sketch=f"kll_merge_agg_double(sketch, {_KLL_K})",
    )
    percentile_exprs = [
        f"kll_sketch_get_quantile_double(sketch, {double(pct / 100)}) AS p{pct:02}_mw"
        for pct in (5, 50, 95)
    ]
    return (
        _group_by_period(sketches, "day", "month", "all")
        .agg(*aggregations)
        .selectExpr(
            "grain",
            "coalesce(period_start, first_date) AS period_start",
            "value_count",
            *percentile_exprs,
        )
    )


def build_coverage_sketches(readings: DataFrame) -> DataFrame:
    """Per date, count rows with non-null keys and build mergeable HLL sketches of distinct turbines and readings."""
    aggregations = aliased_columns(
        row_count="count(*)",
        turbines=f"hll_sketch_agg(turbine_id, {_HLL_LG_CONFIG_K})",
        readings=f"hll_sketch_agg(xxhash64(turbine_id, reading_time), {_HLL_LG_CONFIG_K})",
    )
    return (
        assign_period(require_keys(readings, READINGS), READINGS)
        .groupBy("event_date")
        .agg(*aggregations)
    )


def estimate_coverage_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct turbine and reading counts per day and per week from daily sketches."""
    counts = aliased_columns(
        row_count="sum(row_count)",
        turbine_estimate="hll_sketch_estimate(hll_union_agg(turbines))",
        reading_estimate="hll_sketch_estimate(hll_union_agg(readings))",
    )
    return _group_by_period(sketches, "day", "week").agg(*counts)


def approx_turbine_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each turbine's quartiles, for histories too long or too dense for exact quantiles."""
    return estimate_quartiles(load_readings(spark, data_dir))


def approx_fleet_power_bands(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Persist daily power sketches and estimate percentiles for longer periods from the stored sketches alone."""
    sketches = build_power_sketches(load_cleaned(spark, data_dir))
    return estimate_power_percentiles(
        Warehouse(spark, database).replace(POWER_SKETCHES_TABLE, sketches)
    )


def approx_coverage_counts(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Persist daily coverage sketches and estimate distinct turbines and readings from them, without deduplicating."""
    sketches = build_coverage_sketches(load_readings(spark, data_dir))
    return estimate_coverage_counts(
        Warehouse(spark, database).replace(COVERAGE_SKETCHES_TABLE, sketches)
    )


def _group_by_period(daily: DataFrame, *grains: str) -> GroupedData:
    """Group daily rows by each ``grain`` and its ``period_start``, which is null for the ``all`` grain."""
    start_exprs = {
        grain: "date(NULL)" if grain == "all" else period_start("event_date", grain)
        for grain in grains
    }
    stack_args = ", ".join(
        f"'{grain}', {start}" for grain, start in start_exprs.items()
    )
    stacked = daily.selectExpr(
        "*", f"stack({len(grains)}, {stack_args}) AS (grain, period_start)"
    )
    return stacked.groupBy("grain", "period_start")
