"""Turbine anomaly scoring against alternatives to the fleet-wide mean baseline."""

import math

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.numeric import EPSILON, zero_if_negligible
from fleet_telemetry.functions.sql import columns, double, aliased_columns
from fleet_telemetry.operators.joins import join_by_date
from fleet_telemetry.operators.peers import (
    DEFAULT_THRESHOLD,
    add_scores,
    attach_leave_one_out_baseline,
    is_outside,
    peer_baseline,
    score_against_peers,
    sigma_bounds,
    z_score,
)
from fleet_telemetry.operators.quantiles import exact_quantiles
from fleet_telemetry.sources.scratch import materialize
from fleet_telemetry.turbines import (
    DAILY_MEAN_COLUMN,
    DAY_KEY,
    HOURLY_WINDOW_SPEC,
    READING_KEY,
    MODEL_KEY_EXPR,
    POWER,
    load_cleaned,
    load_asset_register,
    score_fleet,
    get_turbine_sites,
    summarise_days,
)

# The median absolute deviation of a normal distribution in standard deviations (Iglewicz and Hoaglin, 1993).
_MAD_PER_SIGMA = 0.6745
_MIN_SPREAD_MW = 1e-6
_PEER_SCORE_COLUMNS = [
    "peer_count",
    "peer_mean AS peer_mean_mw",
    "peer_stddev AS peer_stddev_mw",
    "z_score",
    "is_anomaly",
]


def compute_daily_means(cleaned_df: DataFrame) -> DataFrame:
    """Return the mean power per turbine-day, excluding null means."""
    return (
        summarise_days(cleaned_df)
        .select(*DAY_KEY, DAILY_MEAN_COLUMN)
        .filter(f"{DAILY_MEAN_COLUMN} IS NOT NULL")
    )


def score_against_site_peers(
    cleaned_df: DataFrame, register_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each turbine-day against turbines of the same site and model; a null site or model means no peers."""
    daily_df = (
        summarise_days(cleaned_df)
        .join(
            register_df.selectExpr("turbine_id", "site_id", MODEL_KEY_EXPR),
            "turbine_id",
            "left",
        )
        .select(*DAY_KEY, "site_id", "model_key", DAILY_MEAN_COLUMN)
    )
    scored_df = score_against_peers(
        daily_df, ["event_date", "site_id", "model_key"], DAILY_MEAN_COLUMN, threshold
    )
    return scored_df.fillna({"peer_count": 0}).selectExpr(
        *daily_df.columns, *_PEER_SCORE_COLUMNS
    )


def score_leave_one_out(
    cleaned_df: DataFrame, register_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each turbine-day against the other turbines at its site, excluding its own value from the baseline."""
    daily_df = (
        compute_daily_means(cleaned_df)
        .join(get_turbine_sites(register_df), "turbine_id")
        .select(*DAY_KEY, "site_id", DAILY_MEAN_COLUMN)
    )
    with_baseline_df = attach_leave_one_out_baseline(
        daily_df, ["event_date", "site_id"], DAILY_MEAN_COLUMN
    )
    with_baseline_df = with_baseline_df.withColumns(
        columns(peer_stddev=zero_if_negligible("peer_stddev", _MIN_SPREAD_MW))
    )
    return add_scores(with_baseline_df, DAILY_MEAN_COLUMN, threshold).selectExpr(
        *daily_df.columns, *_PEER_SCORE_COLUMNS
    )


def score_with_mad(cleaned_df: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score each turbine-day against the fleet's exact median and median absolute deviation (MAD)."""

    def attach_median(
        daily_df: DataFrame, value_expr: str, output_col: str
    ) -> DataFrame:
        medians_df = exact_quantiles(
            daily_df, ["event_date"], value_expr, {output_col: 0.5}
        ).drop("value_count")
        return join_by_date(daily_df, materialize(medians_df), "event_date")

    with_median_df = attach_median(
        materialize(compute_daily_means(cleaned_df)),
        DAILY_MEAN_COLUMN,
        "fleet_median_mw",
    )
    score_expr = f"{_MAD_PER_SIGMA} * {z_score(DAILY_MEAN_COLUMN, 'fleet_median_mw', 'fleet_mad_mw')}"
    return (
        attach_median(
            with_median_df,
            f"abs({DAILY_MEAN_COLUMN} - fleet_median_mw)",
            "fleet_mad_mw",
        )
        .withColumns(columns(robust_score=score_expr))
        .withColumns(columns(is_anomaly=f"abs(robust_score) > {double(threshold)}"))
    )


def apply_sigma_clipping(
    cleaned_df: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    num_iterations: int = 10,
) -> DataFrame:
    """Iteratively remove outliers from the fleet baseline and record the iteration that removed each turbine-day.

    The values retained for a date always lie in one interval. Each iteration therefore only tightens the bounds
    per date with a single aggregation, and the turbine-day rows are never shuffled or rewritten.
    """
    daily_df = materialize(
        compute_daily_means(cleaned_df).withColumnRenamed(DAILY_MEAN_COLUMN, "mean")
    )
    lower_bound, upper_bound = sigma_bounds(
        threshold, stddev=f"if(peer_stddev > {EPSILON}, peer_stddev, NULL)"
    )
    group_cols = ["event_date", "low", "high", "cuts"]
    baseline_df = peer_baseline(daily_df, ["event_date"], "mean").withColumns(
        columns(low=double(-math.inf), high=double(math.inf), cuts="array()")
    )
    for _ in range(num_iterations):
        bounds_df = baseline_df.selectExpr(
            "event_date",
            f"greatest(low, {lower_bound}) AS low",
            f"least(high, {upper_bound}) AS high",
            f"concat(cuts, array(struct({lower_bound} AS low, {upper_bound} AS high))) AS cuts",
        )
        clipped_df = join_by_date(daily_df, bounds_df, "event_date").selectExpr(
            *group_cols, "if(mean BETWEEN low AND high, mean, NULL) AS mean"
        )
        baseline_df = peer_baseline(clipped_df, group_cols, "mean")

    removal_round_expr = "int(nullif(array_position(transform(cuts, cut -> mean NOT BETWEEN cut.low AND cut.high), true), 0))"
    output_cols = aliased_columns(
        removed_in_round=removal_round_expr,
        is_anomaly=f"{removal_round_expr} IS NOT NULL",
        clipped_count="peer_count",
        clipped_mean_mw="peer_mean",
        clipped_stddev_mw="peer_stddev",
    )
    return join_by_date(daily_df, baseline_df, "event_date").select(
        *DAY_KEY, *output_cols
    )


def score_rolling(
    cleaned_df: DataFrame, window_hours: int = 24, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each turbine's rolling mean power against the fleet's at the same hour, skipping incomplete windows."""
    rolling_window = f"OVER ({HOURLY_WINDOW_SPEC} ROWS {window_hours - 1} PRECEDING)"
    rolling_df = (
        cleaned_df.select(
            *READING_KEY,
            *aliased_columns(
                rolling_avg_mw=f"avg({POWER.final}) {rolling_window}",
                size=f"count({POWER.final}) {rolling_window}",
            ),
        )
        .filter(f"size = {window_hours}")
        .drop("size")
    )
    return score_against_peers(
        rolling_df, ["reading_time"], "rolling_avg_mw", threshold
    ).selectExpr(
        *rolling_df.columns,
        "peer_mean AS fleet_mean_mw",
        "peer_stddev AS fleet_stddev_mw",
        "z_score",
        "is_anomaly",
    )


def score_measured_only(
    cleaned_df: DataFrame, min_hours: int = 12, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each turbine-day without imputed values and compare the result with the published anomaly flag."""
    count_expr = f"count({POWER.masked})"
    mean_expr = f"if({count_expr} >= {min_hours}, avg({POWER.masked}), NULL)"
    daily_df = materialize(
        summarise_days(cleaned_df, measured_count=count_expr, measured_avg_mw=mean_expr)
    )
    baseline_df = peer_baseline(daily_df, ["event_date"], "measured_avg_mw")
    is_measured_anomaly = is_outside("measured_avg_mw", threshold)
    comparison_cols = aliased_columns(
        measured_z_score=f"if(measured_avg_mw IS NULL, NULL, {z_score('measured_avg_mw')})",
        verdict=f"""CASE
            WHEN measured_avg_mw IS NULL THEN 'unknown'
            WHEN is_anomaly THEN if({is_measured_anomaly}, 'confirmed', 'created')
            ELSE if({is_measured_anomaly}, 'hidden', 'normal') END""",
    )
    joined_df = join_by_date(
        score_fleet(daily_df, threshold), baseline_df, "event_date"
    )
    return joined_df.select(
        *DAY_KEY, "measured_count", "measured_avg_mw", *comparison_cols
    )


def site_peer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies within each site and model, so weather and turbine size are not mistaken for faults."""
    return score_against_site_peers(
        load_cleaned(spark, data_dir), load_asset_register(spark, data_dir)
    )


def leave_one_out_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies against a leave-one-out site baseline, which works for sites with as few as three turbines."""
    return score_leave_one_out(
        load_cleaned(spark, data_dir), load_asset_register(spark, data_dir)
    )


def robust_fleet_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies against a median/MAD baseline, which is robust to a few failed turbines."""
    return score_with_mad(load_cleaned(spark, data_dir))


def sigma_clipped_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies by iterative sigma clipping, so large outliers do not mask smaller ones."""
    return apply_sigma_clipping(load_cleaned(spark, data_dir))


def rolling_24h_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies over a rolling 24-hour window to catch deviations that span midnight."""
    return score_rolling(load_cleaned(spark, data_dir))


def measured_only_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify anomalies that were introduced or masked by imputation."""
    return score_measured_only(load_cleaned(spark, data_dir))
