"""Fault classification for turbine-days, trained on labels from operator reviews."""

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from fleet_telemetry.functions.sql import columns
from fleet_telemetry.models.fitting import SCORING_START_DATE
from fleet_telemetry.models.power import with_expected_power
from fleet_telemetry.operators.quantiles import bounded_quantiles
from fleet_telemetry.sources.dataset import load
from fleet_telemetry.sources.scratch import materialize
from fleet_telemetry.turbines import (
    DAY_KEY,
    add_masked_measures,
    get_fault_labels,
    load_cleaned,
    score_fleet,
    summarise_days,
)

FEATURES = [
    "yield_ratio",
    "yield_against_good_days",
    "recent_yield",
    "stalled_share",
    "expected_mw",
    "avg_power_output_mw",
    "stddev_power_output_mw",
    "z_score",
    "completeness_pct",
    "power_outlier_reading_count",
]
# Lower than any valid value of a nullable feature, so a tree can split off the missing values.
_MISSING_SENTINEL = -1000.0


def build_daily_features(cleaned: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each turbine-day using only the readings.

    The main feature is the ratio of actual daily energy to the energy expected from the turbine's power curve. A
    prolonged fault also biases the curve downward, so the ratio is also normalized by the turbine's 80th percentile.
    """
    operating_filter = "FILTER (WHERE power IS NOT NULL AND expected > 0)"
    daily = summarise_days(
        with_expected_power(add_masked_measures(cleaned)),
        yield_ratio=f"try_divide(sum(power) {operating_filter}, sum(expected) {operating_filter})",
        stalled_share=f"avg(int(power * 10 < expected)) {operating_filter}",
        expected_mw="avg(expected)",
    )
    p80_yield = (
        f"({bounded_quantiles('yield_ratio', [0.8])} OVER (PARTITION BY turbine_id))[0]"
    )
    three_day_window = (
        "OVER (PARTITION BY turbine_id ORDER BY event_date ROWS 2 PRECEDING)"
    )
    daily = daily.withColumns(
        columns(yield_against_good_days=f"try_divide(yield_ratio, {p80_yield})")
    ).withColumns(
        columns(recent_yield=f"avg(yield_against_good_days) {three_day_window}")
    )
    return (
        score_fleet(daily)
        .select(*DAY_KEY, *FEATURES)
        .fillna(_MISSING_SENTINEL, FEATURES)
    )


def classify_faults(
    cleaned: DataFrame, reviews: DataFrame, score_from: date = SCORING_START_DATE
) -> DataFrame:
    """Train a random forest on labeled days before ``score_from`` and predict fault probabilities from that date on.

    If the training set does not contain both classes, no model is fitted and every day gets the smoothed base rate.
    """
    daily = materialize(
        build_daily_features(cleaned).join(get_fault_labels(reviews), DAY_KEY, "left")
    )
    daily = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(daily)
    training_set = daily.filter(
        (col("event_date") < score_from) & isnotnull("fault_label")
    )
    scoring_set = daily.filter(col("event_date") >= score_from)

    labeled_count, fault_count = training_set.agg(
        count("*"), count_if("fault_label")
    ).collect()[0]
    if 0 < fault_count < labeled_count:
        classifier = RandomForestClassifier(
            numTrees=40, maxDepth=6, minInstancesPerNode=3, seed=0
        )
        scoring_set = classifier.fit(
            training_set.withColumn("label", col("fault_label").cast("double"))
        ).transform(scoring_set)
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((fault_count + 1) / (labeled_count + 2))
    return scoring_set.select(
        *DAY_KEY, "fault_label", probability.alias("fault_probability")
    )


def fault_classifier(
    spark: SparkSession, data_dir: str, score_from: date = SCORING_START_DATE
) -> DataFrame:
    """Return the fault probability of each turbine-day in the scoring period, with its label if available."""
    return classify_faults(
        load_cleaned(spark, data_dir),
        load(spark, data_dir, "fault_reviews"),
        score_from,
    )
