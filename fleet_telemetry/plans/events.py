"""Apply the generic cleaning and peer scoring operators to a non-turbine series of user events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.sql import columns
from fleet_telemetry.functions.time import floor_time
from fleet_telemetry.operators.cleaning import clean
from fleet_telemetry.operators.peers import DEFAULT_THRESHOLD, score_against_peers
from fleet_telemetry.operators.summary import summarise
from fleet_telemetry.sources.dataset import load
from fleet_telemetry.spec import Measure, SeriesSpec

EVENT_VALUE = Measure("value", iqr_multiplier=3.0)
USER_EVENTS = SeriesSpec(
    entity=("user_id",),
    time="slot_time",
    measures=(EVENT_VALUE,),
    step=timedelta(hours=6),
    grain="week",
    period="week_start",
    precedence=("ts", "event_id", "value"),
)


def score_series(
    df: DataFrame,
    spec: SeriesSpec,
    measure: Measure,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Clean a series, summarise one measure per entity and period, and score each entity against its peers."""
    return score_against_peers(
        summarise(clean(df, spec), spec, measure), [spec.period], threshold=threshold
    )


def score_event_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's weekly mean event value, sampled every six hours, against all users."""
    events_df = load(spark, data_dir, "events").withColumns(
        columns(slot_time=floor_time("ts", USER_EVENTS.step))
    )
    count_cols = ["expected_count", "observed_count", "outlier_count", "imputed_count"]
    return score_series(events_df, USER_EVENTS, EVENT_VALUE).select(
        "user_id",
        "week_start",
        *count_cols,
        "avg_value",
        "peer_mean",
        "z_score",
        "is_anomaly"
    )
