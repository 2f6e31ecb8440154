"""Gaps-and-islands operators for finding runs of consecutive rows and merging time spans."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from fleet_telemetry.functions.sql import identifier_list, aliased_columns
from fleet_telemetry.functions.time import interval


def label_runs(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Add ``_run``, an ID that identifies each run of consecutive integer positions within a key.

    Each key must have at most one row per position, as with slots or dates, so the time range bounds its row count.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {identifier_list(keys)} ORDER BY _place)"
    )
    return df.selectExpr("*", f"{position} AS _place").selectExpr(
        "* EXCEPT (_place)", f"_place - {row_number} AS _run"
    )


def aggregate_runs(
    df: DataFrame, keys: Sequence[str], position: str, **aggregates: str
) -> DataFrame:
    """Aggregate to one row per key and run of consecutive positions."""
    return (
        label_runs(df, keys, position)
        .groupBy(*keys, "_run")
        .agg(*aliased_columns(**aggregates))
        .drop("_run")
    )


def merge_spans(
    spans_df: DataFrame, keys: Sequence[str], tolerance: timedelta
) -> DataFrame:
    """Merge each key's spans (``first_time``, ``last_time``) that overlap or are at most ``tolerance`` apart."""
    window = f"PARTITION BY {identifier_list(keys)} ORDER BY first_time, last_time"
    max_previous_end = f"max(last_time) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans_df.selectExpr(
            "*", f"first_time > {max_previous_end} + {interval(tolerance)} AS _opens"
        )
        .selectExpr("*", f"count_if(_opens) OVER ({window}) AS _span")
        .groupBy(*keys, "_span")
        .agg(*aliased_columns(first_time="min(first_time)", last_time="max(last_time)"))
        .drop("_span")
    )
