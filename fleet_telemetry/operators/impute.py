"""Imputation of null masked values from other readings of the same entity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleet_telemetry.functions.sql import (
    columns,
    identifier_list,
    aliased_columns,
    quoted,
)
from fleet_telemetry.functions.time import period_start
from fleet_telemetry.operators.quantiles import attach_quantiles
from fleet_telemetry.sources.scratch import materialize
from fleet_telemetry.spec import SeriesSpec

# The derived columns that each fill method uses to replace a null value, in priority order.
FALLBACKS = {
    "median": ("period_median", "entity_median"),
    "carry": ("previous", "next"),
}


def assign_period(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Add the period column: the UTC start date of the row's day, week or month."""
    return df.withColumn(spec.period, expr(period_start(quoted(spec.time), spec.grain)))


def previous_valid(value: str, window_spec: str) -> str:
    """Return SQL for the last non-null value at or before the row. ``window_spec`` gives the partitioning and order."""
    return f"last({value}) IGNORE NULLS OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"


def next_valid(value: str, window_spec: str) -> str:
    """Return SQL for the first non-null value at or after the row.

    Spark recomputes an ``UNBOUNDED FOLLOWING`` frame for every row, which takes quadratic time; ``lead`` scans once.
    """
    return f"coalesce({value}, lead({value}) IGNORE NULLS OVER ({window_spec}))"


def attach_medians(
    df: DataFrame, spec: SeriesSpec, split_entities: bool = False
) -> DataFrame:
    """Add ``<measure>_period_median`` and ``_entity_median``, both computed from masked values."""
    for keys, suffix in (
        ([*spec.entity], "entity_median"),
        ([*spec.entity, spec.period], "period_median"),
    ):
        quantiles_by_col = {
            quoted(m.masked): {m.column(suffix): 0.5} for m in spec.filled_by("median")
        }
        df = attach_quantiles(df, keys, quantiles_by_col, split_entities)
    return df


def attach_nearest_valid(
    df: DataFrame, spec: SeriesSpec, split_entities: bool = False
) -> DataFrame:
    """Add ``<measure>_previous`` and ``_next``: the forward- and backward-filled masked values, with no gap limit."""
    if split_entities and spec.filled_by("carry"):
        return _attach_nearest_valid_by_period(materialize(df), spec)
    window_spec = f"PARTITION BY {identifier_list(spec.entity)} ORDER BY {identifier_list([spec.period, spec.time])}"
    return df.withColumns(columns(**_nearest_valid_exprs(spec, window_spec)))


def fill_gaps(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Add ``<measure>_clean`` and ``_imputed``. ``df`` must already include the fallback columns."""
    final_exprs, imputed_flag_exprs = {}, {}
    for measure in spec.measures:
        masked_col = quoted(measure.masked)
        fallback_expr = (
            f"coalesce({identifier_list(map(measure.column, FALLBACKS[measure.fill]))})"
        )
        final_exprs[measure.final] = f"coalesce({masked_col}, {fallback_expr})"
        imputed_flag_exprs[measure.imputed] = (
            f"{masked_col} IS NULL AND {fallback_expr} IS NOT NULL"
        )
    return df.withColumns(columns(**final_exprs, **imputed_flag_exprs))


def impute(
    masked_df: DataFrame, spec: SeriesSpec, split_entities: bool = False
) -> DataFrame:
    """Add the period, fallbacks, final values and imputation flags to masked rows."""
    with_period_df = (
        masked_df
        if spec.period in masked_df.columns
        else assign_period(masked_df, spec)
    )
    return fill_gaps(
        attach_nearest_valid(
            attach_medians(with_period_df, spec, split_entities), spec, split_entities
        ),
        spec,
    )


def _nearest_valid_exprs(spec: SeriesSpec, window_spec: str) -> dict[str, str]:
    fill_exprs = {}
    for measure in spec.filled_by("carry"):
        fill_exprs[measure.column("previous")] = previous_valid(
            quoted(measure.masked), window_spec
        )
        fill_exprs[measure.column("next")] = next_valid(
            quoted(measure.masked), window_spec
        )
    return fill_exprs


def _attach_nearest_valid_by_period(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Forward- and backward-fill within each period, then across periods using only their first and last non-null values."""
    period_keys = [*spec.entity, spec.period]
    time_col = quoted(spec.time)
    cross_period_window = (
        f"(PARTITION BY {identifier_list(spec.entity)} ORDER BY {quoted(spec.period)})"
    )
    boundary_aggs, cross_period_exprs = {}, {}
    for measure in spec.filled_by("carry"):
        masked_col = quoted(measure.masked)
        for direction, agg_fn, offset_fn in (
            ("previous", "max_by", "lag"),
            ("next", "min_by", "lead"),
        ):
            name = f"_{measure.column(direction)}"
            boundary_aggs[name] = (
                f"{agg_fn}({masked_col}, {time_col}) FILTER (WHERE {masked_col} IS NOT NULL)"
            )
            cross_period_exprs[name] = (
                f"{offset_fn}({quoted(name)}) IGNORE NULLS OVER {cross_period_window}"
            )
    within_period_exprs = _nearest_valid_exprs(
        spec, f"PARTITION BY {identifier_list(period_keys)} ORDER BY {time_col}"
    )
    return (
        df.join(
            df.groupBy(*period_keys)
            .agg(*aliased_columns(**boundary_aggs))
            .withColumns(columns(**cross_period_exprs)),
            period_keys,
        )
        .withColumns(
            columns(
                **{
                    name: f"coalesce({value}, {quoted('_' + name)})"
                    for name, value in within_period_exprs.items()
                }
            )
        )
        .drop(*cross_period_exprs)
    )
