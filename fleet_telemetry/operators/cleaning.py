"""End-to-end time series cleaning: deduplicate, insert missing records, flag and mask outliers, and impute."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleet_telemetry.functions.sql import columns, quoted
from fleet_telemetry.operators.grid import Grid, infer_grid, restore_gaps
from fleet_telemetry.operators.impute import assign_period, impute
from fleet_telemetry.operators.outliers import mask_flagged, mask_outliers
from fleet_telemetry.sources.scratch import materialize
from fleet_telemetry.spec import MISSING, SeriesSpec


def clean(df: DataFrame, spec: SeriesSpec, grid: Grid | None = None) -> DataFrame:
    """Return one row per entity and slot, with raw, masked and final values plus missing, outlier and imputed flags."""
    return clean_with_intermediates(df, spec, grid).selectExpr(
        *map(quoted, get_output_columns(df, spec))
    )


def get_output_columns(df: DataFrame, spec: SeriesSpec) -> tuple[str, ...]:
    """Return the ordered column names produced by cleaning ``df``."""
    payload_cols = [name for name in df.columns if name not in (*spec.key, spec.period)]
    return (
        *spec.key,
        *payload_cols,
        MISSING,
        *[measure.outlier for measure in spec.measures],
        *[measure.masked for measure in spec.measures],
        spec.period,
        *[measure.final for measure in spec.measures],
        *[measure.imputed for measure in spec.measures],
    )


def clean_with_intermediates(
    df: DataFrame, spec: SeriesSpec, grid: Grid | None = None
) -> DataFrame:
    """Like ``clean``, but keep the intermediate quartile, outlier fence and fallback columns.

    Rows are shuffled by entity once, and all later steps reuse that partitioning and a single local sort.
    An entity's row count is bounded by the grid size rather than its input volume. If that is still too large
    for one task (e.g. years of per-second readings), each step splits the entity across tasks instead.
    """
    grid = grid or infer_grid(df, spec)
    return clean_slots(restore_gaps(df, spec, grid), spec, grid)


def clean_slots(dense_df: DataFrame, spec: SeriesSpec, grid: Grid) -> DataFrame:
    """Flag, mask and impute rows that have already been densified to the grid."""
    split_entities = grid.outgrows_task(dense_df.sparkSession)
    dense_df = assign_period(dense_df, spec)
    if not split_entities:
        dense_df = dense_df.sortWithinPartitions(*spec.entity, spec.period, spec.time)
    return impute(mask_outliers(dense_df, spec, split_entities), spec, split_entities)


def materialize_cleaned(
    cleaned_df: DataFrame,
    spec: SeriesSpec,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Materialize cleaned rows without storing masked and final values that duplicate the raw value."""
    imputed_exprs = {
        m.final: f"if({quoted(m.masked)} IS NULL, {quoted(m.final)}, NULL)"
        for m in spec.measures
    }
    materialized_df = materialize_fn(
        cleaned_df.withColumns(columns(**imputed_exprs)).drop(
            *[m.masked for m in spec.measures]
        )
    )
    final_exprs = {
        m.final: f"coalesce({quoted(m.masked)}, {quoted(m.final)})"
        for m in spec.measures
    }
    return (
        mask_flagged(materialized_df, spec)
        .withColumns(columns(**final_exprs))
        .select(*map(quoted, cleaned_df.columns))
    )
