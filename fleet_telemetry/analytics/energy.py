"""Wind resource and energy yield analytics. Readings are hourly, so summing power in MW gives energy in MWh."""

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.numeric import sum_or_zero
from fleet_telemetry.functions.sql import columns, double, aliased_columns
from fleet_telemetry.functions.time import period_start
from fleet_telemetry.operators.quantiles import attach_quantiles, bounded_median
from fleet_telemetry.turbines import (
    DAY_KEY,
    MODEL_KEY_EXPR,
    POWER,
    add_masked_measures,
    load_cleaned,
    load_asset_register,
    get_measured_hours,
    get_turbine_sites,
)

BIN_WIDTH = 0.5
SECTOR_DEGREES = 30


def aggregate_monthly_energy(
    cleaned: DataFrame, asset_register: DataFrame
) -> DataFrame:
    """Aggregate monthly measured and imputed energy at turbine, site and fleet level.

    Turbines without a site are grouped under the ``unassigned`` scope, so site totals add up to the fleet total.
    """
    scopes_expr = """stack(3,
        'turbine', turbine_id,
        if(site_id IS NULL, 'unassigned', 'site'), coalesce(site_id, 0),
        'fleet', 0L) AS (scope, scope_id)"""
    return (
        cleaned.groupBy(
            "turbine_id",
            *aliased_columns(month_start=period_start("event_date", "month")),
        )
        .agg(
            *aliased_columns(
                measured=f"sum({POWER.masked})",
                imputed=f"sum({POWER.final}) FILTER (WHERE {POWER.imputed})",
            )
        )
        .join(get_turbine_sites(asset_register), "turbine_id", "left")
        .selectExpr("month_start", scopes_expr, "measured", "imputed")
        .groupBy("month_start", "scope", "scope_id")
        .agg(
            *aliased_columns(
                turbine_count="count(*)",
                measured_mwh=sum_or_zero("measured"),
                imputed_mwh=sum_or_zero("imputed"),
            )
        )
    )


def bin_power(cleaned: DataFrame, bin_width: float = BIN_WIDTH) -> DataFrame:
    """Aggregate measured power by turbine and wind speed bin, excluding imputed values."""
    aggregations = aliased_columns(
        hour_count="count(*)",
        avg_wind_speed="avg(speed)",
        avg_power_mw="avg(power)",
        median_power_mw=bounded_median("power"),
        stddev_power_mw="stddev_samp(power)",
    )
    return (
        _bin_by_wind_speed(cleaned, bin_width)
        .groupBy("turbine_id", "bin_start")
        .agg(*aggregations)
    )


def estimate_energy_losses(
    cleaned: DataFrame, asset_register: DataFrame, bin_width: float = BIN_WIDTH
) -> DataFrame:
    """Estimate lost energy per turbine-day against the median power for the same turbine model and wind speed bin.

    With only a few turbine models the groups are large, so the medians are computed without collecting any group.
    """
    models = asset_register.selectExpr("turbine_id", MODEL_KEY_EXPR).filter(
        "model_key IS NOT NULL"
    )
    hourly = (
        _bin_by_wind_speed(cleaned, bin_width)
        .select(*DAY_KEY, "bin_start", "power")
        .join(models, "turbine_id")
    )
    with_expected = attach_quantiles(
        hourly, ["model_key", "bin_start"], {"power": {"expected": 0.5}}, split=True
    )
    aggregations = aliased_columns(
        hour_count="count(*)",
        actual_mwh="sum(power)",
        expected_mwh="sum(expected)",
        lost_mwh="sum(greatest(expected - power, 0))",
    )
    return with_expected.groupBy(*DAY_KEY, "model_key").agg(*aggregations)


def aggregate_wind_by_sector(
    cleaned: DataFrame, asset_register: DataFrame
) -> DataFrame:
    """Compute the share of hours, mean speed and mean power per site and compass sector (keyed by centre angle)."""
    centre_expr = f"int((direction + {SECTOR_DEGREES // 2}) % 360 div {SECTOR_DEGREES}) * {SECTOR_DEGREES}"
    metric_cols = aliased_columns(
        hour_count="coalesce(sector.hours, 0)",
        share="coalesce(sector.hours, 0) / site_hours",
        avg_wind_speed="sector.speed",
        avg_power_mw="sector.power",
    )
    return (
        add_masked_measures(cleaned)
        .filter("direction IS NOT NULL AND speed IS NOT NULL")
        .join(get_turbine_sites(asset_register), "turbine_id")
        .groupBy("site_id", *aliased_columns(centre=centre_expr))
        .agg(
            *aliased_columns(
                sector="struct(count(*) AS hours, avg(speed) AS speed, avg(power) AS power)"
            )
        )
        .groupBy("site_id")
        .agg(
            *aliased_columns(
                rose="map_from_entries(collect_list(struct(centre, sector)))",
                site_hours="sum(sector.hours)",
            )
        )
        .withColumns(
            columns(sector_degrees=f"explode(sequence(0, 359, {SECTOR_DEGREES}))")
        )
        .withColumns(columns(sector="try_element_at(rose, sector_degrees)"))
        .select("site_id", "sector_degrees", *metric_cols)
    )


def energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly energy by turbine, site and fleet, reporting measured and imputed energy separately."""
    return aggregate_monthly_energy(
        load_cleaned(spark, data_dir), load_asset_register(spark, data_dir)
    )


def power_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's measured power curve."""
    return bin_power(load_cleaned(spark, data_dir))


def lost_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lost energy per turbine-day relative to the expected yield of the turbine's model."""
    return estimate_energy_losses(
        load_cleaned(spark, data_dir), load_asset_register(spark, data_dir)
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's wind rose: frequency, mean wind speed and mean power by direction sector."""
    return aggregate_wind_by_sector(
        load_cleaned(spark, data_dir), load_asset_register(spark, data_dir)
    )


def _bin_by_wind_speed(cleaned: DataFrame, width: float) -> DataFrame:
    return get_measured_hours(cleaned).withColumns(
        columns(bin_start=f"floor(speed / {double(width)}) * {double(width)}")
    )
