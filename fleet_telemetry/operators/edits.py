"""Bulk updates and deletes driven by a table of keyed edits.

Each edit has the key of a reading, an ``edit_id`` and an ``edit_kind`` of ``delete`` or ``set``. A ``set`` edit also
has a ``measure_name`` and a ``new_value``. Kinds and measure names must match exactly; other edits are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, IntegralType

from fleet_telemetry.functions.sql import columns, aliased_columns, quoted, text_literal
from fleet_telemetry.operators.joins import join_sparse
from fleet_telemetry.operators.keys import has_key
from fleet_telemetry.spec import Measure, SeriesSpec


def delete_keys(df: DataFrame, edits_df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Drop rows whose key matches a ``delete`` edit. Null keys never match, so those rows are kept."""
    deleted_keys_df = (
        edits_df.filter(f"{has_key(spec)} AND edit_kind = 'delete'")
        .select(*spec.key)
        .distinct()
    )
    return join_sparse(df, deleted_keys_df, spec.key, "anti").select(*df.columns)


def patch_values(df: DataFrame, edits_df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Apply ``set`` edits to all rows with a matching key, and count the updated measures in ``patched_measures``."""
    joined_df = join_sparse(
        df, resolve_edits(edits_df.filter("edit_kind = 'set'"), spec), spec.key
    )
    patched_count_expr = " + ".join(
        f"int({_is_edited(measure)})" for measure in spec.measures
    )
    return overlay_edits(joined_df, spec).select(
        *df.columns, *aliased_columns(patched_measures=patched_count_expr)
    )


def apply_edits(df: DataFrame, edits_df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Apply deletes and updates in a single join. A delete takes precedence over all other edits to the same key."""
    joined_df = join_sparse(df, resolve_edits(edits_df, spec), spec.key)
    return overlay_edits(joined_df.filter("is_deleted IS NOT TRUE"), spec).select(
        *df.columns
    )


def resolve_edits(edits_df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return one row per key with ``is_deleted`` and each measure's latest ``_edit_id`` and ``_edit_value``.

    The edit with the highest ID takes precedence. The ID also distinguishes a measure set to null from an unedited one.
    """
    latest_edit_aggs = {}
    for measure in spec.measures:
        filter_clause = f"FILTER (WHERE edit_kind = 'set' AND measure_name = {text_literal(measure.name)})"
        latest_edit_aggs[measure.column("edit_id")] = f"max(edit_id) {filter_clause}"
        latest_edit_aggs[measure.column("edit_value")] = (
            f"max_by(new_value, edit_id) {filter_clause}"
        )
    grouped_edits = edits_df.filter(has_key(spec)).groupBy(*spec.key)
    return grouped_edits.agg(
        *aliased_columns(
            is_deleted="bool_or(edit_kind <=> 'delete')", **latest_edit_aggs
        )
    )


def overlay_edits(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Overwrite measures with their edited values. ``df`` must include the columns from ``resolve_edits``."""
    update_exprs = {}
    for measure in spec.measures:
        new_value = _cast_or_null(
            quoted(measure.column("edit_value")), df.schema[measure.name].dataType
        )
        update_exprs[measure.name] = (
            f"if({_is_edited(measure)}, {new_value}, {quoted(measure.name)})"
        )
    return df.withColumns(columns(**update_exprs))


def _is_edited(measure: Measure) -> str:
    return f"{quoted(measure.column('edit_id'))} IS NOT NULL"


def _cast_or_null(value: str, data_type: DataType) -> str:
    """Return SQL that casts ``value`` to ``data_type``, yielding null if an integer type cannot represent it exactly."""
    cast_expr = f"try_cast({value} AS {data_type.simpleString()})"
    return (
        f"if({cast_expr} = {value}, {cast_expr}, NULL)"
        if isinstance(data_type, IntegralType)
        else cast_expr
    )
