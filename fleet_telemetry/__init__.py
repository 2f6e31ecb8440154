"""Clean sensor time series and score each device against its peers, on Spark."""

from fleet_telemetry.operators.cleaning import clean
from fleet_telemetry.operators.edits import apply_edits
from fleet_telemetry.operators.grid import restore_gaps
from fleet_telemetry.operators.impute import impute
from fleet_telemetry.operators.keys import dedupe, require_keys
from fleet_telemetry.operators.outliers import mask_outliers
from fleet_telemetry.operators.peers import score_against_peers
from fleet_telemetry.operators.summary import summarise
from fleet_telemetry.sources.csv_files import read_feeds
from fleet_telemetry.sources.warehouse import Warehouse
from fleet_telemetry.spec import Measure, SeriesSpec
from fleet_telemetry.turbines import (
    clean_turbines,
    score_fleet,
    score_readings,
    summarise_days,
)

__all__ = [
    "Measure",
    "SeriesSpec",
    "Warehouse",
    "apply_edits",
    "clean",
    "clean_turbines",
    "dedupe",
    "impute",
    "mask_outliers",
    "read_feeds",
    "require_keys",
    "restore_gaps",
    "score_against_peers",
    "score_fleet",
    "score_readings",
    "summarise",
    "summarise_days",
]
