"""Anomaly triage: severity ranking, work order matching, incident grouping and data lineage."""

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.sql import columns, double, aliased_columns
from fleet_telemetry.functions.time import MICROSECOND, interval, start_of_day
from fleet_telemetry.neighbours import RADIUS_M, build_location_index
from fleet_telemetry.operators.cleaning import clean
from fleet_telemetry.operators.components import connected_components
from fleet_telemetry.operators.joins import join_lookup
from fleet_telemetry.operators.runs import label_runs
from fleet_telemetry.sources.dataset import load, load_readings
from fleet_telemetry.sources.scratch import materialize
from fleet_telemetry.spec import MISSING
from fleet_telemetry.turbines import (
    DAILY_MEAN_COLUMN,
    DAY_KEY,
    POWER,
    READINGS,
    load_asset_register,
    load_scored,
    score_fleet,
    filter_underperforming,
    valid_orders,
)


def rank_worst_turbines(
    scored_df: DataFrame, top_n: int = 5, min_completeness_pct: float = 75
) -> DataFrame:
    """Return the ``top_n`` worst underperformers per date among those that meet the completeness threshold.

    Power is rounded for ranking so floating-point error cannot break ties. Each task shuffles only its local top N.
    """
    rank_expr = f"row_number() OVER (PARTITION BY event_date ORDER BY round({DAILY_MEAN_COLUMN}, 6), turbine_id)"
    metric_cols = [
        DAILY_MEAN_COLUMN,
        "fleet_mean_power_mw",
        "z_score",
        "completeness_pct",
    ]
    return (
        filter_underperforming(scored_df)
        .filter(f"completeness_pct >= {double(min_completeness_pct)}")
        .selectExpr(
            "event_date", f"{rank_expr} AS severity_rank", "turbine_id", *metric_cols
        )
        .filter(f"severity_rank <= {top_n}")
    )


def find_unexplained_anomalies(
    scored_df: DataFrame, work_orders_df: DataFrame
) -> DataFrame:
    """Return underperforming days with no overlapping work order, along with the latest order that ended before each.

    Each order becomes a start event on its start date and an end event on the first midnight at or after its end.
    Events and anomalies are aggregated to one row per turbine and date, then scanned once in date order with a
    running window to avoid a range join.
    """
    orders_df = valid_orders(work_orders_df)
    start_events_df = orders_df.selectExpr(
        "turbine_id",
        "date(started_at) AS event_date",
        "struct(ended_at IS NULL AS is_open, ended_at) AS started",
    )
    end_events_df = orders_df.filter("ended_at IS NOT NULL").selectExpr(
        "turbine_id",
        f"date(ended_at - {interval(MICROSECOND)}) + 1 AS event_date",
        "struct(ended_at, work_order_id) AS finished",
    )
    anomalies_df = filter_underperforming(scored_df).selectExpr(
        *DAY_KEY, "struct(z_score, completeness_pct) AS anomaly"
    )
    running_window = "OVER (PARTITION BY turbine_id ORDER BY event_date)"
    return (
        anomalies_df.unionByName(start_events_df, allowMissingColumns=True)
        .unionByName(end_events_df, allowMissingColumns=True)
        .groupBy(*DAY_KEY)
        .agg(
            *aliased_columns(
                anomaly="max(anomaly)", started="max(started)", finished="max(finished)"
            )
        )
        .withColumns(
            columns(
                started=f"max(started) {running_window}",
                finished=f"max(finished) {running_window}",
            )
        )
        .filter(
            f"anomaly IS NOT NULL AND (started.is_open OR started.ended_at > {start_of_day('event_date')}) IS NOT TRUE"
        )
        .selectExpr(
            *DAY_KEY,
            "anomaly.*",
            "finished.work_order_id AS last_work_order_id",
            "datediff(event_date, date(finished.ended_at)) AS days_since_work",
        )
    )


def trace_anomaly_lineage(readings_df: DataFrame) -> DataFrame:
    """Return the source files and deliveries of the retained readings for each anomalous turbine-day.

    Readings are cleaned once and aggregated by turbine-day and source. The scores reuse that aggregate.
    """
    aggregations = aliased_columns(
        reading_count="count(*)",
        power_outlier_count=f"count_if({POWER.outlier})",
        last_ingested_at="max(ingested_at)",
        energy=f"sum({POWER.final})",
        hours=f"count({POWER.final})",
    )
    group_cols = [*DAY_KEY, "source_file", "delivery_id", MISSING]
    source_stats_df = materialize(
        clean(readings_df, READINGS).groupBy(*group_cols).agg(*aggregations)
    )
    daily_df = source_stats_df.groupBy(*DAY_KEY).agg(
        *aliased_columns(avg_power_output_mw="try_divide(sum(energy), sum(hours))")
    )
    anomalies_df = score_fleet(daily_df).filter("is_anomaly")
    return (
        source_stats_df.filter(f"NOT {MISSING}")
        .join(anomalies_df, DAY_KEY, "semi")
        .drop(MISSING, "energy", "hours")
    )


def group_incidents(
    scored_df: DataFrame, register_df: DataFrame, radius_m: float = RADIUS_M
) -> DataFrame:
    """Group underperforming turbine-days into incidents using connected components.

    Turbine-days are connected if they are neighbours on the same date or consecutive days of the same turbine.
    An incident is identified by its first member. Each turbine's consecutive days are collapsed into one node
    up front, and on each date one representative node per location is used for the neighbour join.
    """
    location_index = build_location_index(register_df, radius_m)
    streak_id_expr = "struct(min(event_date) OVER (PARTITION BY turbine_id, _run) AS first_date, turbine_id)"
    anomalies_df = materialize(
        label_runs(
            filter_underperforming(scored_df), ["turbine_id"], "unix_date(event_date)"
        )
        .selectExpr(*DAY_KEY, f"{streak_id_expr} AS node")
        .join(location_index.members, "turbine_id", "left")
    )
    location_keys = ["event_date", "spot"]
    representatives_df = materialize(
        anomalies_df.filter("spot IS NOT NULL")
        .groupBy(*location_keys)
        .agg(*aliased_columns(a="min(node)"))
    )
    colocated_edges_df = join_lookup(
        anomalies_df, representatives_df, location_keys, "inner"
    ).selectExpr("a", "node AS b")
    neighbour_edges_df = representatives_df.join(
        location_index.nearby.filter("spot < neighbour"), "spot"
    ).join(
        representatives_df.toDF("event_date", "neighbour", "b"),
        ["event_date", "neighbour"],
    )
    components_df = connected_components(
        colocated_edges_df.unionByName(neighbour_edges_df.select("a", "b"))
    )

    members_df = anomalies_df.join(components_df, "node", "left").withColumns(
        columns(component="coalesce(component, node)")
    )
    members_df = materialize(members_df)
    aggregations = {
        "incident_date": "min(node).first_date",
        "incident_turbine_id": "min(node).turbine_id",
        "incident_size": "count(*)",
        "incident_turbines": "count(DISTINCT turbine_id)",
    }
    incidents_df = members_df.groupBy("component").agg(*aliased_columns(**aggregations))
    return join_lookup(members_df, incidents_df, ["component"]).select(
        *DAY_KEY, *aggregations
    )


def worst_turbines_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five worst underperformers per day for maintenance crews."""
    return rank_worst_turbines(load_scored(spark, data_dir))


def unexplained_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return underperforming turbine-days that are not explained by maintenance work."""
    return find_unexplained_anomalies(
        load_scored(spark, data_dir), load(spark, data_dir, "work_orders")
    )


def anomaly_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source files and deliveries for each anomaly."""
    return trace_anomaly_lineage(load_readings(spark, data_dir))


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group underperforming turbine-days into incidents so that each root cause raises a single ticket."""
    return group_incidents(
        load_scored(spark, data_dir), load_asset_register(spark, data_dir)
    )
