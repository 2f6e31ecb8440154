"""Wind speed models: per-turbine distribution fitting and imputation of missing values."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from fleet_telemetry.functions.kernels import estimate_weibull_parameters
from fleet_telemetry.functions.numeric import ceil_div
from fleet_telemetry.functions.sql import columns, identifier_list, aliased_columns
from fleet_telemetry.models.fitting import attach_curve, fit_linear
from fleet_telemetry.operators.joins import join_lookup
from fleet_telemetry.settings import compact_parquet_settings
from fleet_telemetry.sources.scratch import materialize
from fleet_telemetry.turbines import (
    READING_KEY,
    add_masked_measures,
    load_cleaned,
    load_asset_register,
    get_turbine_sites,
)

# Outside this range (as a fraction of peak power), the power curve is flat and says little about wind speed.
_LOWEST_LOAD, _HIGHEST_LOAD = 0.01, 0.7
_LOAD_BIN_WIDTH = 0.05
# Sites with more turbines than this are split across multiple tasks.
_TURBINES_PER_BLOCK = 256


def fit_weibull(cleaned_df: DataFrame, min_values: int = 24) -> DataFrame:
    """Fit maximum-likelihood Weibull parameters to each turbine's positive measured wind speeds.

    Readings are aggregated into one histogram per turbine, and only the histogram is passed to the solver.
    The parameters are null if there are fewer than ``min_values`` values or all values are equal.
    """

    @pandas_udf("weibull_shape double, weibull_scale double")
    def fit_histograms(speeds: pd.Series, counts: pd.Series) -> pd.DataFrame:
        fits = [
            (
                estimate_weibull_parameters(values, weights)
                if len(values) > 1 and weights.sum() >= min_values
                else (None, None)
            )
            for values, weights in zip(speeds, counts)
        ]
        return pd.DataFrame(
            fits, columns=["weibull_shape", "weibull_scale"], dtype="float64"
        )

    turbine_aggs = aliased_columns(
        value_count="sum(hours)",
        mean_wind_speed="try_divide(sum(speed * hours), sum(hours))",
        histogram="collect_list(struct(speed, hours)) FILTER (WHERE hours > 0)",
    )
    return (
        add_masked_measures(cleaned_df)
        .groupBy("turbine_id", "speed")
        .agg(*aliased_columns(hours="count_if(speed > 0)"))
        .groupBy("turbine_id")
        .agg(*turbine_aggs)
        .withColumn("fit", fit_histograms("histogram.speed", "histogram.hours"))
        .select("turbine_id", "value_count", "mean_wind_speed", "fit.*")
    )


def estimate_wind(
    cleaned_df: DataFrame, register_df: DataFrame, holdout_condition: str = "false"
) -> DataFrame:
    """Estimate null wind speeds, plus measured speeds that ``holdout_condition`` selects for validation.

    The model uses four features: the mean of the site's other turbines, the mean of the rest of the fleet, the
    adjacent hours, and the speed implied by the turbine's power. All are normalized by the turbine's mean speed.
    One linear model is fitted per combination of available features, trained on measured hours outside the holdout.

    Rows are repartitioned by site while they are still narrow, so the site feature is computed with a window. Only
    the fleet aggregates and those of the few sites that span multiple blocks are joined back.
    """
    turbine_sites_df = get_turbine_sites(register_df)
    block_counts_df = turbine_sites_df.groupBy("site_id").agg(
        *aliased_columns(blocks=ceil_div("count(*)", _TURBINES_PER_BLOCK))
    )
    block_expr = "hash(site_id, coalesce(pmod(xxhash64(turbine_id), blocks), turbine_id)) AS block"
    readings_df = add_masked_measures(cleaned_df).join(
        join_lookup(turbine_sites_df, block_counts_df, ["site_id"]),
        "turbine_id",
        "left",
    )
    turbine_features_df = _build_turbine_features(
        readings_df.selectExpr("*", block_expr).repartition("block"), holdout_condition
    )

    group_aggs = {"group_sum": "sum(relative)", "group_size": "count(relative)"}
    block_aggs = {
        name: f"{agg_expr} OVER (PARTITION BY block, site_id, reading_time)"
        for name, agg_expr in group_aggs.items()
    }
    leave_one_out_mean = "try_divide(group_sum - coalesce(relative, 0), group_size - int(relative IS NOT NULL))"
    with compact_parquet_settings(cleaned_df.sparkSession):
        hourly_df = materialize(
            turbine_features_df.withColumns(columns(**block_aggs)).drop("block")
        )
    large_sites_df = (
        hourly_df.where("blocks > 1")
        .groupBy("site_id", "reading_time")
        .agg(*aliased_columns(**group_aggs))
    )
    features_df = hourly_df.withColumns(
        columns(site=f"if(blocks = 1, {leave_one_out_mean}, NULL)")
    ).drop(*group_aggs)
    features_df = join_lookup(features_df, large_sites_df, ["site_id", "reading_time"])
    features_df = features_df.withColumns(
        columns(site=f"coalesce(site, {leave_one_out_mean})")
    ).drop(*group_aggs)
    features_df = join_lookup(
        features_df,
        hourly_df.groupBy("reading_time").agg(*aliased_columns(**group_aggs)),
        ["reading_time"],
    )
    features_df = features_df.withColumns(columns(fleet=leave_one_out_mean))

    feature_cols = ["site", "implied", "adjacent", "fleet"]
    availability_mask = " + ".join(
        f"if({feature} IS NULL, 0, {2**bit})"
        for bit, feature in enumerate(feature_cols)
    )
    examples_df = features_df.withColumns(
        columns(
            at_hand=availability_mask,
            best_clue=f"coalesce({identifier_list(feature_cols)}, 1)",
        )
    ).fillna(0.0, feature_cols)
    prediction_expr = fit_linear(
        examples_df.where("relative IS NOT NULL"),
        feature_cols,
        "relative",
        "at_hand",
        prior="best_clue",
    )
    estimate_expr = f"greatest({prediction_expr}, 0) * usual AS estimated_wind_speed"
    return examples_df.where("NOT is_visible").selectExpr(
        *READING_KEY, "is_hidden", "hidden_wind_speed", estimate_expr
    )


def weibull_wind_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution, the standard wind resource model, to each turbine's wind speeds."""
    return fit_weibull(load_cleaned(spark, data_dir))


def learned_wind_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all missing wind speeds, plus a validation holdout of two measured hours per turbine per day."""
    holdout_condition = "(turbine_id % 12 + hour(reading_time)) % 12 = 0"
    return estimate_wind(
        load_cleaned(spark, data_dir),
        load_asset_register(spark, data_dir),
        holdout_condition,
    )


def _build_turbine_features(masked_df: DataFrame, holdout_condition: str) -> DataFrame:
    """Build hourly features from each turbine's own data, dropping turbines with no speed outside the holdout."""
    turbine_window = "OVER (PARTITION BY block, turbine_id)"
    ordered_window = "OVER (PARTITION BY block, turbine_id ORDER BY reading_time)"
    holdout_cols = columns(
        is_hidden=f"speed IS NOT NULL AND ({holdout_condition})",
        visible=f"if({holdout_condition}, NULL, speed)",
    )
    hourly_df = (
        masked_df.withColumns(holdout_cols)
        .withColumns(
            columns(
                usual=f"avg(visible) {turbine_window}",
                load=f"try_divide(power, max(power) {turbine_window})",
            )
        )
        .where("usual IS NOT NULL")
        .withColumns(columns(relative="try_divide(visible, usual)"))
        .withColumns(
            columns(
                before=f"lag(relative) {ordered_window}",
                after=f"lead(relative) {ordered_window}",
                load=f"if(load BETWEEN {_LOWEST_LOAD} AND {_HIGHEST_LOAD}, load, NULL)",
            )
        )
    )
    return attach_curve(
        hourly_df,
        "load",
        "relative",
        _LOAD_BIN_WIDTH,
        "implied",
        turbine=("block", "turbine_id"),
    ).selectExpr(
        *READING_KEY,
        "site_id",
        "blocks",
        "block",
        "is_hidden",
        "visible IS NOT NULL AS is_visible",
        "if(is_hidden, speed, NULL) AS hidden_wind_speed",
        "usual",
        "relative",
        "implied",
        "coalesce((before + after) / 2, before, after) AS adjacent",
    )
