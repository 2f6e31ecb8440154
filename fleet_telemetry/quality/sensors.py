"""Detect logger and sensor faults that single-value validation cannot catch."""

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.numeric import zero_if_negligible, finite_or_null
from fleet_telemetry.functions.sql import columns, aliased_columns
from fleet_telemetry.functions.time import (
    DAY,
    HOUR,
    SECOND,
    interval,
    is_aligned,
    period_start,
    steps_since_epoch,
    steps_between,
)
from fleet_telemetry.neighbours import RADIUS_M, find_neighbour_pairs
from fleet_telemetry.operators.joins import join_lookup
from fleet_telemetry.operators.keys import dedupe, require_keys, split_skewed_groups
from fleet_telemetry.operators.runs import aggregate_runs
from fleet_telemetry.operators.summary import measure_struct_array
from fleet_telemetry.settings import get_shuffle_partitions
from fleet_telemetry.sources.dataset import load_readings
from fleet_telemetry.sources.scratch import materialize
from fleet_telemetry.spec import Measure
from fleet_telemetry.turbines import (
    DIRECTION,
    READING_KEY,
    POWER,
    READINGS,
    add_masked_measures,
    load_cleaned,
    load_asset_register,
    get_turbine_sites,
)

# Below this length, a sum of unit vectors has no meaningful direction.
_MIN_VECTOR_LENGTH = 1e-6


def compute_cadence(readings: DataFrame) -> DataFrame:
    """Return each turbine's distinct timestamp count and its min, median and max gap in whole seconds.

    To avoid sorting a high-volume logger's full history in one task, skewed days are reduced to one row per second,
    and every day to a gap histogram of at most a few hundred rows. The per-turbine windows only see these histograms.
    """
    prior_days_window = "PARTITION BY turbine_id ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # Timestamps in the same second as an earlier one produce gaps of 0, which rank lowest. A turbine's first
    # second has no preceding gap, so its row is reused to represent them.
    rank_columns = columns(
        rank="""sum(times - seconds) OVER (PARTITION BY turbine_id)
            + sum(if(gap IS NULL, 0, seconds)) OVER (PARTITION BY turbine_id ORDER BY gap)""",
        gap_count="sum(times) OVER (PARTITION BY turbine_id) - 1",
    )
    metrics = aliased_columns(
        time_count="sum(times)",
        off_hour_count="sum(times - on_hour)",
        min_interval_seconds="min(gap)",
        median_interval_seconds="min(gap) FILTER (WHERE rank * 2 >= gap_count)",
        max_interval_seconds="max(gap)",
    )
    return (
        _daily_gap_histograms(readings)
        .withColumns(columns(eve=f"max(last_time) OVER ({prior_days_window})"))
        .withColumns(
            columns(gap=f"coalesce(gap, {steps_between('eve', 'first_time', SECOND)})")
        )
        .withColumns(rank_columns)
        .withColumns(columns(gap="if(rank > 0, coalesce(gap, 0), NULL)"))
        .groupBy("turbine_id")
        .agg(*metrics)
        .withColumns(columns(is_hourly=f"median_interval_seconds <=> {HOUR // SECOND}"))
    )


def find_stuck_runs(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of consecutive on-the-hour readings in which a measure repeats the same finite value.

    Zero power is excluded because it indicates a stopped turbine.
    """
    if min_readings < 2:
        raise ValueError(f"A run has at least two readings, not {min_readings}")

    def build_repeat_fields(measure: Measure) -> dict[str, str]:
        window = "OVER (PARTITION BY turbine_id ORDER BY reading_time)"
        is_consecutive = f"lag(reading_time) {window} + {interval(HOUR)} = reading_time"
        previous_value = f"if({is_consecutive}, lag({measure.name}) {window}, NULL)"
        return {
            "value": f"if({measure.name} = {previous_value}, double({finite_or_null(measure.name)}), NULL)"
        }

    repeats = (
        dedupe(readings.filter(is_aligned("reading_time", HOUR)), READINGS)
        .selectExpr(
            *READING_KEY,
            f"{measure_struct_array(READINGS.measures, build_repeat_fields)} AS repeats",
        )
        .selectExpr(*READING_KEY, "inline(repeats)")
        .filter(
            f"value IS NOT NULL AND NOT (measure_name = '{POWER.name}' AND value = 0)"
        )
    )
    runs = aggregate_runs(
        repeats,
        ["turbine_id", "measure_name"],
        steps_since_epoch("reading_time", HOUR),
        run_start=f"min(reading_time) - {interval(HOUR)}",
        run_end="max(reading_time)",
        reading_count="count(*) + 1",
        stuck_value="min(value)",
    )
    return runs.filter(f"reading_count >= {min_readings}")


def compute_vane_offsets(cleaned: DataFrame, asset_register: DataFrame) -> DataFrame:
    """Compute the circular mean and steadiness of each turbine's wind direction relative to the rest of its site.

    The reference direction is the site's vector sum minus the turbine's own vector, which avoids a pairwise self-join.
    """
    site_hour_keys = ["site_id", "reading_time"]
    angles = cleaned.selectExpr(
        *READING_KEY, f"radians({DIRECTION.masked}) AS angle"
    ).filter("angle IS NOT NULL")
    angles = materialize(angles.join(get_turbine_sites(asset_register), "turbine_id"))
    site_sums = angles.groupBy(*site_hour_keys).agg(
        *aliased_columns(
            vanes="count(*)", east="sum(sin(angle))", north="sum(cos(angle))"
        )
    )
    return (
        join_lookup(angles, site_sums.filter("vanes > 2"), site_hour_keys, "inner")
        .withColumns(columns(east="east - sin(angle)", north="north - cos(angle)"))
        .filter(f"sqrt(east * east + north * north) >= {_MIN_VECTOR_LENGTH}")
        .withColumns(columns(turn="angle - atan2(east, north)"))
        .groupBy("turbine_id", "site_id")
        .agg(
            *aliased_columns(
                hour_count="count(*)",
                across=zero_if_negligible("avg(sin(turn))"),
                along="avg(cos(turn))",
            )
        )
        .selectExpr(
            "* EXCEPT (across, along)",
            f"if(hypot(across, along) >= {_MIN_VECTOR_LENGTH}, degrees(atan2(across, along)), NULL) AS offset_degrees",
            "least(hypot(across, along), 1) AS steadiness",
        )
    )


def correlate_neighbours(
    cleaned: DataFrame,
    asset_register: DataFrame,
    radius_m: float = RADIUS_M,
    min_hours: int = 24,
) -> DataFrame:
    """Compute the Pearson correlation of measured power for each neighbour pair over their shared hours.

    All turbines use the same grid, so weekly power arrays align by index across turbines. The joins operate
    on these arrays, which are exploded into hours only for the aggregation.
    """
    pair_keys = ["turbine_id", "neighbour_id"]
    pairs = materialize(find_neighbour_pairs(asset_register, radius_m))
    weekly_power = materialize(
        add_masked_measures(cleaned)
        .groupBy(
            "turbine_id", *aliased_columns(week=period_start("event_date", "week"))
        )
        .agg(
            *aliased_columns(
                own="sort_array(collect_list(struct(reading_time, power))).power"
            )
        )
    )
    is_defined = (
        f"count(*) >= {min_hours} AND min(own) < max(own) AND min(other) < max(other)"
    )
    pearson = "try_divide(covar_pop(own, other), stddev_pop(own) * stddev_pop(other))"
    correlations = (
        weekly_power.join(pairs, "turbine_id")
        .join(
            weekly_power.toDF("neighbour_id", "week", "other"), ["neighbour_id", "week"]
        )
        .selectExpr(*pair_keys, "inline(arrays_zip(own, other))")
        .filter("own IS NOT NULL AND other IS NOT NULL")
        .groupBy(*pair_keys)
        .agg(
            *aliased_columns(
                shared_hours="count(*)",
                correlation=f"if({is_defined}, {pearson}, NULL)",
            )
        )
    )
    return pairs.join(correlations, pair_keys, "left").fillna({"shared_hours": 0})


def reporting_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that turbines report hourly, and find loggers whose readings the hourly grid would drop."""
    return compute_cadence(load_readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stuck sensors that repeat the same value for six hours or more."""
    return find_stuck_runs(load_readings(spark, data_dir))


def vane_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misaligned wind vanes."""
    return compute_vane_offsets(
        load_cleaned(spark, data_dir), load_asset_register(spark, data_dir)
    )


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the power output of nearby turbines, for selecting peers and detecting faulty meters."""
    return correlate_neighbours(
        load_cleaned(spark, data_dir), load_asset_register(spark, data_dir)
    )


def _daily_gap_histograms(readings: DataFrame) -> DataFrame:
    """Count one-second buckets per turbine, day and preceding ``gap``, which is null for a day's first bucket.

    On days that are not skewed, each distinct timestamp is its own bucket.
    """
    second_aggs = aliased_columns(
        times="count(DISTINCT reading_time)",
        first_time="min(reading_time)",
        last_time="max(reading_time)",
    )
    gap_aggs = aliased_columns(
        seconds="count(*)",
        times="sum(times)",
        on_hour=f"count_if({is_aligned('first_time', HOUR)})",
        first_time="min(first_time)",
        last_time="max(last_time)",
    )
    timestamps = require_keys(readings, READINGS).select(
        *READING_KEY, *aliased_columns(day=steps_since_epoch("reading_time", DAY))
    )
    skewed, non_skewed = split_skewed_groups(timestamps, ["turbine_id", "day"])
    downsampled = skewed.groupBy(
        "turbine_id",
        "day",
        *aliased_columns(second=steps_since_epoch("reading_time", SECOND)),
    ).agg(*second_aggs)
    return (
        non_skewed.selectExpr(
            "turbine_id",
            "day",
            "1L AS times",
            "reading_time AS first_time",
            "reading_time AS last_time",
        )
        .unionByName(downsampled.drop("second"))
        .repartition(get_shuffle_partitions(readings.sparkSession), "turbine_id", "day")
        .withColumns(
            columns(
                previous="lag(last_time) OVER (PARTITION BY turbine_id, day ORDER BY first_time)"
            )
        )
        .filter("previous IS DISTINCT FROM first_time")
        .groupBy(
            "turbine_id",
            "day",
            *aliased_columns(gap=steps_between("previous", "first_time", SECOND)),
        )
        .agg(*gap_aggs)
    )
