"""Parameter sweeps and evaluation metrics for tuning the IQR multiplier and the anomaly threshold."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.sql import columns, double, aliased_columns
from fleet_telemetry.operators.cleaning import clean_slots
from fleet_telemetry.operators.grid import infer_grid, restore_gaps
from fleet_telemetry.operators.peers import attach_peer_baseline, is_outside
from fleet_telemetry.sources.dataset import load, load_readings
from fleet_telemetry.spec import Measure
from fleet_telemetry.turbines import (
    DAY_KEY,
    READING_KEY,
    POWER,
    READINGS,
    SPEED,
    get_fault_labels,
    load_scored,
)

_PARAM_COLUMNS = ["iqr_multiplier", "stddev_threshold"]


def sweep_parameters(
    readings_df: DataFrame,
    multipliers: Sequence[float] = (1.0, 1.5, 3.0),
    thresholds: Sequence[float] = (1.5, 2.0, 2.5, 3.0),
) -> DataFrame:
    """Count outliers and anomalies for every combination of multiplier and threshold, including zero counts."""
    daily_df = attach_peer_baseline(
        _daily_stats_by_multiplier(readings_df, multipliers),
        ["iqr_multiplier", "event_date"],
        "mean",
    )
    is_flagged = is_outside("mean", "stddev_threshold")
    aggregations = aliased_columns(
        speed_outlier_count="sum(speed_outliers)",
        power_outlier_count="sum(power_outliers)",
        turbine_day_count="count(*)",
        low_anomaly_count=f"count_if({is_flagged} AND mean < peer_mean)",
        high_anomaly_count=f"count_if({is_flagged} AND mean > peer_mean)",
        flagged_turbine_count=f"count(DISTINCT if({is_flagged}, turbine_id, NULL))",
    )
    counts_df = (
        _explode_values(daily_df, "stddev_threshold", thresholds)
        .groupBy(*_PARAM_COLUMNS)
        .agg(*aggregations)
    )
    param_grid_df = _explode_values(
        _create_values_df(readings_df.sparkSession, "iqr_multiplier", multipliers),
        "stddev_threshold",
        thresholds,
    )
    return param_grid_df.join(counts_df, _PARAM_COLUMNS, "left").fillna(0)


def evaluate_rule(
    scored_df: DataFrame,
    reviews_df: DataFrame,
    thresholds: Sequence[float] = (1.0, 1.5, 2.0, 2.5, 3.0),
) -> DataFrame:
    """Compute the fleet rule's confusion matrix, precision and recall per threshold on reviewed turbine-days."""
    is_flagged = "((abs(z_score) > stddev_threshold) IS TRUE)"
    aggregations = aliased_columns(
        true_positives=f"count_if({is_flagged} AND fault_label)",
        false_positives=f"count_if({is_flagged} AND NOT fault_label)",
        false_negatives=f"count_if(NOT {is_flagged} AND fault_label)",
        true_negatives=f"count_if(NOT {is_flagged} AND NOT fault_label)",
    )
    rate_cols = columns(
        precision_rate="try_divide(true_positives, true_positives + false_positives)",
        recall_rate="try_divide(true_positives, true_positives + false_negatives)",
    )
    labelled_df = scored_df.join(get_fault_labels(reviews_df), DAY_KEY)
    counts_df = (
        _explode_values(labelled_df, "stddev_threshold", thresholds)
        .groupBy("stddev_threshold")
        .agg(*aggregations)
    )
    thresholds_df = _create_values_df(
        scored_df.sparkSession, "stddev_threshold", thresholds
    )
    return (
        thresholds_df.join(counts_df, "stddev_threshold", "left")
        .fillna(0)
        .withColumns(rate_cols)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier and anomaly counts across a grid of IQR multipliers and anomaly thresholds."""
    return sweep_parameters(load_readings(spark, data_dir))


def evaluate_anomaly_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fleet anomaly rule against the operators' fault labels at several thresholds."""
    return evaluate_rule(
        load_scored(spark, data_dir), load(spark, data_dir, "fault_reviews")
    )


def _daily_stats_by_multiplier(
    readings_df: DataFrame, multipliers: Sequence[float]
) -> DataFrame:
    """Compute the mean power and outlier counts per turbine-day for each multiplier.

    The readings are shuffled once. The speed and power columns are then copied per multiplier, which avoids
    duplicating rows.
    """

    def make_variant(measure: Measure, index: int) -> Measure:
        return replace(
            measure, name=measure.column(str(index)), iqr_multiplier=multipliers[index]
        )

    def build_stats_expr(index: int) -> str:
        speed = make_variant(SPEED, index)
        power = make_variant(POWER, index)
        return f"""struct(
            {double(multipliers[index])} AS iqr_multiplier, avg({power.final}) AS mean,
            count_if({speed.outlier}) AS speed_outliers, count_if({power.outlier}) AS power_outliers)"""

    indices = range(len(multipliers))
    variant_to_measure = {
        make_variant(measure, index): measure
        for index in indices
        for measure in (SPEED, POWER)
    }
    grid = infer_grid(readings_df, READINGS)
    slots_df = restore_gaps(readings_df, READINGS, grid).selectExpr(
        *READING_KEY,
        *[
            f"{measure.name} AS {variant.name}"
            for variant, measure in variant_to_measure.items()
        ],
    )
    return (
        clean_slots(
            slots_df, replace(READINGS, measures=tuple(variant_to_measure)), grid
        )
        .groupBy(*DAY_KEY)
        .agg(
            *aliased_columns(
                figures=f"array({', '.join(map(build_stats_expr, indices))})"
            )
        )
        .selectExpr(*DAY_KEY, "inline(figures)")
    )


def _explode_values(
    df: DataFrame, output_col: str, values: Sequence[float]
) -> DataFrame:
    return df.selectExpr(
        "*", f"explode(array({', '.join(map(double, values))})) AS {output_col}"
    )


def _create_values_df(
    spark: SparkSession, output_col: str, values: Sequence[float]
) -> DataFrame:
    return _explode_values(spark.range(1, numPartitions=1), output_col, values).drop(
        "id"
    )
