"""Incremental cleaning: reprocess only the days affected by new readings, with the same result as a full refresh.

A day depends on the rest of its entity's history only through the fences, the entity medians and the forward-filled
value. Per-entity value counts give the first two exactly, and a one-row digest of each cleaned day shows whether a
change in them affects that day. Periods must be days, and the fenced measures must be the median-imputed ones.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from fleet_telemetry.functions.numeric import finite_or_null
from fleet_telemetry.functions.sql import identifier_list, aliased_columns, quoted
from fleet_telemetry.functions.time import calendar_date
from fleet_telemetry.operators.grid import Grid, densify_days
from fleet_telemetry.operators.impute import (
    FALLBACKS,
    fill_gaps,
    next_valid,
    previous_valid,
)
from fleet_telemetry.operators.outliers import (
    add_fences,
    flag_outliers,
    mask_flagged,
    value_in_range,
)
from fleet_telemetry.operators.quantiles import (
    attach_weighted_quantiles,
    attach_quantiles,
)
from fleet_telemetry.spec import Measure, SeriesSpec


def to_value_counts(
    slots_df: DataFrame, spec: SeriesSpec, weight: int = 1
) -> DataFrame:
    """Emit one row per finite value of a fenced measure, with ``copies`` set to ``weight`` and other measures null."""
    names = [measure.name for measure in spec.fenced]
    stack_args = (
        f"double({finite_or_null(quoted(name)) if name == row_measure else 'NULL'})"
        for row_measure in names
        for name in names
    )
    stack_expr = (
        f"stack({len(names)}, {', '.join(stack_args)}) AS ({identifier_list(names)})"
    )
    return slots_df.selectExpr(
        *map(quoted, spec.entity), stack_expr, f"{weight}L AS copies"
    ).dropna("all", subset=names)


def value_counts(counts_df: DataFrame) -> DataFrame:
    """Sum the counts per entity and value. Sensor resolution bounds the number of rows as history grows."""
    return (
        counts_df.groupBy(*counts_df.drop("copies").columns)
        .agg(*aliased_columns(copies="sum(copies)"))
        .filter("copies != 0")
    )


def limits(counts_df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Compute each entity's exact fences and fallback medians from its ``value_counts``."""
    fenced_spec = replace(spec, measures=tuple(spec.fenced))
    quartile_specs = {
        m.name: {m.column("q1"): 0.25, m.column("q3"): 0.75}
        for m in fenced_spec.measures
    }
    median_specs = {
        m.masked: {m.column("entity_median"): 0.5} for m in fenced_spec.measures
    }
    counts_df = counts_df.selectExpr(
        "*", f"coalesce({identifier_list(quartile_specs)}) AS _value"
    )
    counts_df = attach_weighted_quantiles(
        counts_df, spec.entity, quartile_specs, "_value"
    )
    counts_df = mask_flagged(
        flag_outliers(add_fences(counts_df, fenced_spec), fenced_spec), fenced_spec
    )
    counts_df = attach_weighted_quantiles(
        counts_df, spec.entity, median_specs, "_value"
    )
    median_cols = (m.column("entity_median") for m in fenced_spec.measures)
    return counts_df.select(*spec.entity, *fence_columns(spec), *median_cols).distinct()


def fence_columns(spec: SeriesSpec) -> list[str]:
    """Return the fence column names, which ``build_daily_digests`` needs in addition to the published columns."""
    return [
        measure.column(suffix)
        for measure in spec.fenced
        for suffix in ("lower_fence", "upper_fence")
    ]


def build_daily_digests(
    cleaned_df: DataFrame, spec: SeriesSpec, summarise: Callable[..., DataFrame]
) -> DataFrame:
    """Build a digest per entity-day: the nearest values on both sides of each fence, and dependencies on other days.

    These are passed to ``summarise`` as extra aggregates, so the digest and the summary are computed in one pass.
    """
    time_col = quoted(spec.time)
    aggregates = _boundary_value_aggregates(spec)
    for measure in spec.measures:
        masked_col = quoted(measure.masked)
        same_day_value = (
            f"max({masked_col})"
            if measure.fill == "median"
            else f"min_by({masked_col}, {time_col})"
        )
        aggregates[measure.column("borrows")] = f"{same_day_value} IS NULL"
        aggregates[measure.column("opening")] = (
            f"min_by({quoted(measure.final)}, {time_col})"
        )
    for measure in spec.fenced:
        value, (lower, upper) = value_in_range(measure), _derived_columns(
            measure, "lower_fence", "upper_fence"
        )
        aggregates |= {
            measure.column("under"): f"max({value}) FILTER (WHERE {value} < {lower})",
            measure.column("lowest"): f"min({quoted(measure.masked)})",
            measure.column("highest"): f"max({quoted(measure.masked)})",
            measure.column("over"): f"min({value}) FILTER (WHERE {value} > {upper})",
        }
    return summarise(cleaned_df, slot_count="count(*)", **aggregates)


def find_stale_days(
    digests_df: DataFrame,
    entities_df: DataFrame,
    touched_readings_df: DataFrame,
    counts_df: DataFrame,
    spec: SeriesSpec,
    grid: Grid,
) -> DataFrame:
    """Return the entity-days to reprocess, with the fences and fallback values that ``clean_days`` needs.

    ``touched_readings_df`` holds all current readings for the days a load touched. Any other day is stale if it has
    gained slots, if a fence has moved past one of its values, or if a fallback value it uses has changed.
    ``is_altered`` marks days whose cleaned rows must change. A touched day may not, as the load may be a replay.
    """
    day_keys = [*spec.entity, spec.period]
    date_bounds = (
        calendar_date(timestamp.date()) for timestamp in (grid.start, grid.end)
    )
    touched_days_df = (
        touched_readings_df.groupBy(*day_keys)
        .agg(
            *aliased_columns(
                _touched="count(*) > 0", **_boundary_value_aggregates(spec, "new_")
            )
        )
        .repartition(*spec.entity)
    )
    days_df = (
        entities_df.selectExpr(
            "*", f"explode(sequence({', '.join(date_bounds)})) AS {quoted(spec.period)}"
        )
        .join(digests_df, day_keys, "left")
        .join(touched_days_df, day_keys, "left")
        .join(limits(counts_df, spec), list(spec.entity), "left")
    )
    entity_window = (
        f"PARTITION BY {identifier_list(spec.entity)} ORDER BY {quoted(spec.period)}"
    )
    for measure in spec.filled_by("carry"):
        new_old_pairs = (
            _derived_columns(measure, f"new_{boundary}", boundary)
            for boundary in ("first", "last")
        )
        first_value, last_value = (
            f"if(_touched, {new}, {old})" for new, old in new_old_pairs
        )
        fill_value = f"coalesce(lag({last_value}) IGNORE NULLS OVER ({entity_window}), {next_valid(first_value, entity_window)})"
        days_df = days_df.selectExpr(
            "*", f"{fill_value} AS {quoted(_final_fallback(measure))}"
        )

    first_slot, last_slot = grid.slots_on(quoted(spec.period))
    slot_count_changed = f"slot_count IS DISTINCT FROM {last_slot} - {first_slot} + 1"
    stale_conditions = ["_touched", slot_count_changed]
    for measure in spec.measures:
        uses_fallback, opening_value = _derived_columns(measure, "borrows", "opening")
        stale_conditions.append(
            f"({uses_fallback} AND {opening_value} IS DISTINCT FROM {quoted(_final_fallback(measure))})"
        )
    for measure in spec.fenced:
        max_low_outlier, min_valid, max_valid, min_high_outlier = _derived_columns(
            measure, "under", "lowest", "highest", "over"
        )
        lower, upper = _derived_columns(measure, "lower_fence", "upper_fence")
        stale_conditions += [
            f"{max_low_outlier} >= {lower}",
            f"{min_valid} < {lower}",
            f"{max_valid} > {upper}",
            f"{min_high_outlier} <= {upper}",
        ]
    stale_df = days_df.filter(" OR ".join(stale_conditions))
    altered_cols = aliased_columns(
        is_altered=f"_touched IS NULL OR {slot_count_changed}"
    )
    return stale_df.select(
        *day_keys,
        *fence_columns(spec),
        *map(_final_fallback, spec.measures),
        *altered_cols,
    )


def clean_days(
    raw_df: DataFrame,
    stale_days_df: DataFrame,
    spec: SeriesSpec,
    grid: Grid,
    sizes_df: DataFrame | None = None,
) -> DataFrame:
    """Clean the raw readings of the days returned by ``find_stale_days``. No group is larger than one entity-day."""
    day_keys = [*spec.entity, spec.period]
    masked_df = mask_flagged(
        flag_outliers(
            densify_days(raw_df, stale_days_df, spec, grid, sizes=sizes_df), spec
        ),
        spec,
    )
    median_specs = {
        quoted(m.masked): {m.column("period_median"): 0.5}
        for m in spec.filled_by("median")
    }
    day_window = (
        f"PARTITION BY {identifier_list(day_keys)} ORDER BY {quoted(spec.time)}"
    )
    forward_fill_exprs = {
        m.column("previous"): previous_valid(quoted(m.masked), day_window)
        for m in spec.filled_by("carry")
    }
    return fill_gaps(
        attach_quantiles(masked_df, day_keys, median_specs).select(
            "*", *aliased_columns(**forward_fill_exprs)
        ),
        spec,
    )


def _boundary_value_aggregates(spec: SeriesSpec, prefix: str = "") -> dict[str, str]:
    """Return aggregates for a day's first and last valid value of each forward-filled measure."""
    aggregates = {}
    for measure in spec.filled_by("carry"):
        value = value_in_range(measure)
        for boundary, agg_func in (("first", "min_by"), ("last", "max_by")):
            aggregates[measure.column(prefix + boundary)] = (
                f"{agg_func}({value}, if({value} IS NULL, NULL, {quoted(spec.time)}))"
            )
    return aggregates


def _final_fallback(measure: Measure) -> str:
    """Return the name of the fallback column used when the day itself provides no fill value."""
    return measure.column(FALLBACKS[measure.fill][-1])


def _derived_columns(measure: Measure, *suffixes: str) -> list[str]:
    return [quoted(measure.column(suffix)) for suffix in suffixes]
