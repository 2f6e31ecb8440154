"""Cluster turbines by power curve, for fleets whose rated capacities are unknown."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, struct, var_pop

from fleet_telemetry.functions.sql import aliased_columns
from fleet_telemetry.operators.quantiles import bounded_median
from fleet_telemetry.sources.scratch import materialize
from fleet_telemetry.turbines import load_cleaned, get_measured_hours

# Each feature is the median power within a half-open wind speed range [low, high).
WIND_SPEED_BANDS = {
    "power_4_mw": (4, 6),
    "power_6_mw": (6, 8),
    "power_8_mw": (8, 10),
    "power_10_mw": (10, 12),
}

_MAX_KMEANS_RUNS = 12
_ACCEPTABLE_COST_RATIO = 0.25


def build_curve_features(cleaned: DataFrame) -> DataFrame:
    """Compute the ``WIND_SPEED_BANDS`` features for each turbine that has measurements in every band."""
    medians = {
        name: bounded_median(f"if(speed >= {low} AND speed < {high}, power, NULL)")
        for name, (low, high) in WIND_SPEED_BANDS.items()
    }
    return (
        get_measured_hours(cleaned)
        .groupBy("turbine_id")
        .agg(*aliased_columns(**medians))
        .dropna()
    )


def assign_peer_groups(features: DataFrame, num_groups: int = 5) -> DataFrame:
    """Add ``peer_group``, the lowest turbine id in the turbine's k-means cluster.

    If there are at most ``num_groups`` distinct feature vectors, each forms its own group.
    """
    features = materialize(features)
    if features.select(*WIND_SPEED_BANDS).distinct().count() <= num_groups:
        clustered = features.withColumn("prediction", struct(*WIND_SPEED_BANDS))
    else:
        vectors = VectorAssembler(
            inputCols=list(WIND_SPEED_BANDS), outputCol="features"
        ).transform(features)
        total_sum_of_squares = features.agg(
            sum(map(var_pop, WIND_SPEED_BANDS)) * count("*")
        ).collect()[0][0]
        clustered = _fit_best_kmeans(
            vectors, num_groups, total_sum_of_squares
        ).transform(vectors)
    group_ids = clustered.groupBy("prediction").agg(
        F.min("turbine_id").alias("peer_group")
    )
    # Safe to broadcast: one row per group, so at most ``num_groups`` rows.
    return clustered.join(broadcast(group_ids), "prediction").select(
        *features.columns, "peer_group"
    )


def cluster_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster turbines into five peer groups by their measured power curves."""
    return assign_peer_groups(build_curve_features(load_cleaned(spark, data_dir)))


def _fit_best_kmeans(
    vectors: DataFrame, num_groups: int, total_sum_of_squares: float
) -> KMeansModel:
    """Fit k-means with restarts to avoid poor local optima and empty clusters, and return the best model."""
    runs = []
    for seed in range(_MAX_KMEANS_RUNS):
        model = KMeans(
            k=num_groups, seed=seed, initSteps=2 + seed, maxIter=200, tol=1e-6
        ).fit(vectors)
        num_empty_groups = num_groups - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        runs.append((num_empty_groups, model.summary.trainingCost, seed, model))
        if (
            not num_empty_groups
            and model.summary.trainingCost
            <= _ACCEPTABLE_COST_RATIO * total_sum_of_squares
        ):
            break
    num_empty_groups, *_, best_model = min(runs)
    if num_empty_groups:
        raise ArithmeticError(
            f"K-means left a group empty in each of {_MAX_KMEANS_RUNS} starts"
        )
    return best_model
