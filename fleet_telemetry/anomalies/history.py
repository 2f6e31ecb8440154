"""Time-series analysis of each turbine's performance relative to the fleet.

The input has one row per turbine and date, so every window and array here is bounded by the number of dates.
"""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pandas_udf

from fleet_telemetry.functions.kernels import assign_segments
from fleet_telemetry.functions.numeric import EPSILON
from fleet_telemetry.functions.sql import columns, double, aliased_columns
from fleet_telemetry.operators.peers import DEFAULT_THRESHOLD, add_scores
from fleet_telemetry.operators.runs import aggregate_runs
from fleet_telemetry.turbines import DAILY_MEAN_COLUMN, DAY_KEY, load_scored

# Null out the scores of mostly imputed days, which do not reliably reflect turbine performance.
_USABLE_SCORE = "if(completeness_pct >= 50, z_score, NULL) AS score"


def score_against_own_history(
    scored_df: DataFrame,
    lookback_days: int = 14,
    min_days: int = 7,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score each turbine's daily ratio to the fleet mean against its own ratios over the lookback window."""
    lookback_window = f"""OVER (
        PARTITION BY turbine_id ORDER BY unix_date(event_date)
        RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING)"""
    history_cols = columns(
        history_days=f"count(*) {lookback_window}",
        history_mean=f"if(count(*) {lookback_window} >= {min_days}, avg(fleet_ratio) {lookback_window}, NULL)",
        history_stddev=f"if(count(*) {lookback_window} >= {min_days}, stddev_samp(fleet_ratio) {lookback_window}, NULL)",
    )
    with_history_df = (
        scored_df.where(
            f"{DAILY_MEAN_COLUMN} IS NOT NULL AND fleet_mean_power_mw > {EPSILON}"
        )
        .selectExpr(
            *DAY_KEY, f"{DAILY_MEAN_COLUMN} / fleet_mean_power_mw AS fleet_ratio"
        )
        .withColumns(history_cols)
    )
    return add_scores(
        with_history_df, "fleet_ratio", threshold, "history_mean", "history_stddev"
    )


def find_streaks(scored_df: DataFrame) -> DataFrame:
    """Return each turbine's streaks of consecutive high or low anomalies, with the energy gained or lost."""
    streaks_df = aggregate_runs(
        scored_df.where("is_anomaly").withColumns(
            columns(side="if(z_score < 0, 'low', 'high')")
        ),
        ["turbine_id", "side"],
        "unix_date(event_date)",
        first_date="min(event_date)",
        last_date="max(event_date)",
        day_count="count(*)",
        peak_z_score="max_by(z_score, abs(z_score))",
        energy_gap_mwh=f"sum(({DAILY_MEAN_COLUMN} - fleet_mean_power_mw) * expected_reading_count)",
    )
    is_ongoing = (
        col("last_date") == scored_df.select(F.max("event_date")).scalar()
    ).alias("is_ongoing")
    return streaks_df.select(
        "turbine_id",
        "first_date",
        "last_date",
        "side",
        "day_count",
        "peak_z_score",
        "energy_gap_mwh",
        is_ongoing,
    )


def compute_cusum(
    scored_df: DataFrame, allowance: float = 0.5, alarm_threshold: float = 4.0
) -> DataFrame:
    """Compute a one-sided CUSUM of each turbine's daily scores, resetting to 0 after each alarm.

    Each day adds ``-score - allowance`` to the sum, which is floored at 0. Days without a usable score add nothing.
    """
    prev_sum_expr = (
        f"if(element_at(sums, -1) > {double(alarm_threshold)}, 0, element_at(sums, -1))"
    )
    next_sum_expr = f"greatest(coalesce({prev_sum_expr} - day.score - {double(allowance)}, {prev_sum_expr}), 0)"
    cusum_expr = f"aggregate(days, array(0D), (sums, day) -> array_append(sums, {next_sum_expr}))"
    return (
        _collect_daily_scores(scored_df.selectExpr(*DAY_KEY, _USABLE_SCORE))
        .withColumns(columns(drift_sum=f"slice({cusum_expr}, 2, size(days))"))
        .selectExpr("turbine_id", "inline(arrays_zip(days, drift_sum))")
        .selectExpr(
            "days.event_date",
            "turbine_id",
            "drift_sum",
            f"drift_sum > {double(alarm_threshold)} AS is_alarm",
        )
        .withColumns(
            columns(
                alarm_count="count_if(is_alarm) OVER (PARTITION BY turbine_id ORDER BY event_date)"
            )
        )
    )


def detect_change_points(
    scored_df: DataFrame, penalty: float = 6.0, min_days: int = 3
) -> DataFrame:
    """Split each turbine's usable daily scores into the best-fitting piecewise-constant segments.

    A change point must reduce the squared error by more than ``penalty`` and have at least ``min_days`` values
    on each side.
    """

    @pandas_udf("array<int>")
    def assign_segments_udf(scores: pd.Series) -> pd.Series:
        return scores.map(lambda values: assign_segments(values, penalty, min_days))

    aggregations = aliased_columns(
        first_date="min(days.event_date)",
        last_date="max(days.event_date)",
        day_count="count(*)",
        mean_z_score="avg(days.score)",
    )
    return (
        _collect_daily_scores(
            scored_df.selectExpr(*DAY_KEY, _USABLE_SCORE).where("score IS NOT NULL")
        )
        .withColumn("segment_no", assign_segments_udf("days.score"))
        .selectExpr("turbine_id", "inline(arrays_zip(days, segment_no))")
        .groupBy("turbine_id", "segment_no")
        .agg(*aggregations)
    )


def own_history_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a turbine's performance relative to the fleet deviates from its own history."""
    return score_against_own_history(load_scored(spark, data_dir))


def anomaly_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive anomalous days into streaks."""
    return find_streaks(load_scored(spark, data_dir))


def cumulative_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag small but sustained underperformance that never exceeds the daily anomaly threshold."""
    return compute_cusum(load_scored(spark, data_dir))


def performance_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's periods of stable relative performance, whose boundaries mark fault onset and repair."""
    return detect_change_points(load_scored(spark, data_dir))


def _collect_daily_scores(daily_df: DataFrame) -> DataFrame:
    return daily_df.groupBy("turbine_id").agg(
        *aliased_columns(days="sort_array(collect_list(struct(event_date, score)))")
    )
