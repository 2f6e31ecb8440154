"""Neighbour search for turbines on the same site and within a given radius."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_telemetry.operators.joins import join_lookup
from fleet_telemetry.operators.spatial import find_pairs_within_radius
from fleet_telemetry.sources.scratch import materialize

RADIUS_M = 1000
_POSITION_COLUMNS = ["site_id", "east_m", "north_m"]


class LocationIndex(NamedTuple):
    """``members`` maps turbines to location IDs (``spot``); ``nearby`` maps each to its ``neighbour`` IDs, including itself."""

    members: DataFrame
    nearby: DataFrame


def find_neighbour_pairs(
    register_df: DataFrame, radius_m: float = RADIUS_M
) -> DataFrame:
    """Return each pair of neighbours once, with ``turbine_id`` < ``neighbour_id`` and their ``distance_m``."""
    pairs_df = find_pairs_within_radius(
        register_df, "turbine_id", ["site_id"], "east_m", "north_m", radius_m
    )
    return pairs_df.filter("turbine_id < neighbour").toDF(
        "turbine_id", "neighbour_id", "distance_m"
    )


def build_location_index(
    register_df: DataFrame, radius_m: float = RADIUS_M
) -> LocationIndex:
    """Build a neighbour index keyed by distinct location rather than by turbine.

    Any number of turbines in the register can share a placeholder location. Jobs that pre-aggregate by
    location handle this in linear time, whereas pairing individual turbines would take quadratic time.
    """
    locations_df = materialize(
        register_df.dropna(subset=_POSITION_COLUMNS)
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.min("turbine_id").alias("spot"))
    )
    members_df = join_lookup(
        register_df, locations_df, _POSITION_COLUMNS, "inner"
    ).select("turbine_id", "spot")
    return LocationIndex(
        members_df,
        find_pairs_within_radius(
            locations_df, "spot", ["site_id"], "east_m", "north_m", radius_m
        ).drop("distance"),
    )
