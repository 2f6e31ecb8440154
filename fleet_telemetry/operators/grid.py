"""The time grid of expected readings, and densification to insert rows for missing slots."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.numeric import ceil_div
from fleet_telemetry.functions.sql import identifier_list, aliased_columns, quoted
from fleet_telemetry.functions.time import (
    EPOCH,
    MICROSECOND,
    instant,
    interval,
    micros_between,
    start_of_day,
    naive_utc,
)
from fleet_telemetry.operators.keys import (
    dedupe,
    keep_first_per_key,
    precedence,
    require_keys,
    split_skewed_groups,
)
from fleet_telemetry.settings import rows_per_task, get_shuffle_partitions
from fleet_telemetry.spec import MISSING, SeriesSpec

ENTITY_BUCKETS = 1024
OFF_GRID = -1

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Grid:
    """A regular grid of ``slot_count`` timestamps, spaced ``step`` apart from ``start``. Slots are zero-indexed.

    ``crowded`` lists the skewed hash buckets: those containing an entity with far more rows than the grid has slots.
    """

    start: datetime
    step: timedelta
    slot_count: int
    crowded: tuple[int, ...] = ()

    @property
    def last_slot(self) -> int:
        """The index of the last slot."""
        return self.slot_count - 1

    @property
    def end(self) -> datetime:
        """The timestamp of the last slot."""
        return self.start + self.step * self.last_slot

    def reaching(self, timestamp: datetime) -> Grid:
        """Return a copy of this grid, extended if necessary to include all slots up to ``timestamp``."""
        return replace(
            self,
            slot_count=max(self.slot_count, (timestamp - self.start) // self.step + 1),
        )

    def time_of(self, slot_expr: str) -> str:
        """Return SQL for the timestamp of a slot index."""
        return f"({instant(self.start)} + {interval(self.step)} * ({slot_expr}))"

    def slot_of(self, time_expr: str) -> str:
        """Return SQL for the index of the slot at exactly this timestamp, or ``OFF_GRID`` if there is none."""
        elapsed_micros = micros_between(instant(self.start), time_expr)
        step_micros = self.step // MICROSECOND
        clamped_slot = (
            f"least(greatest({elapsed_micros} div {step_micros}, 0), {self.last_slot})"
        )
        return f"if({clamped_slot} * {step_micros} = {elapsed_micros}, {clamped_slot}, {OFF_GRID})"

    def first_slot_from(self, time_expr: str) -> str:
        """Return SQL for the index of the first slot at or after a timestamp, without clamping to the grid bounds."""
        return ceil_div(
            micros_between(instant(self.start), time_expr), self.step // MICROSECOND
        )

    def slots_on(self, date_expr: str) -> tuple[str, str]:
        """Return SQL for the indexes of the grid's first and last slots on a date."""
        day_start_slot, next_day_start_slot = (
            self.first_slot_from(start_of_day(f"{date_expr} + {days}"))
            for days in (0, 1)
        )
        return (
            f"greatest({day_start_slot}, 0)",
            f"least({next_day_start_slot} - 1, {self.last_slot})",
        )

    def outgrows_task(self, spark: SparkSession) -> bool:
        """Return whether a single entity's slots exceed the per-task row limit."""
        return self.slot_count > rows_per_task(spark)


def get_time_bounds(rows: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return a single row with the ``first_time`` and ``last_time`` of all rows with a non-null key."""
    time_col = quoted(spec.time)
    return require_keys(rows, spec).selectExpr(
        f"min({time_col}) AS first_time", f"max({time_col}) AS last_time"
    )


def get_distinct_entities(rows: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return the entities that have at least one row with a non-null key."""
    return require_keys(rows, spec).select(*spec.entity).distinct()


def infer_grid(rows: DataFrame, spec: SeriesSpec) -> Grid:
    """Infer the grid and detect skewed entities in a single pass over the key columns.

    Unless the spec sets bounds, the grid runs from the earliest timestamp (not rounded) up to the latest.
    At most ``ENTITY_BUCKETS`` rows are collected to the driver.
    """
    time_col = quoted(spec.time)
    bucket_stats = (
        require_keys(rows, spec)
        .groupBy(*spec.entity)
        .agg(
            *aliased_columns(
                _first=f"min({time_col})", _last=f"max({time_col})", _rows="count(*)"
            )
        )
        .groupBy(*aliased_columns(number=_bucket(spec)))
        .agg(
            *aliased_columns(
                first="min(_first)", last="max(_last)", most_rows="max(_rows)"
            )
        )
        .collect()
    )
    if spec.bounds:
        start_time, end_time = map(naive_utc, spec.bounds)
    elif bucket_stats:
        start_time = min(bucket.first for bucket in bucket_stats)
        end_time = max(bucket.last for bucket in bucket_stats)
    else:
        return Grid(EPOCH, spec.step, 0)
    slot_count = (end_time - start_time) // spec.step + 1
    if not spec.bounds and all(
        bucket.most_rows * 100 < slot_count for bucket in bucket_stats
    ):
        log.warning(
            "The grid from %s to %s is over 99%% empty; set bounds if a stray time stretched it",
            start_time,
            end_time,
        )
    skewed_buckets = sorted(
        bucket.number for bucket in bucket_stats if bucket.most_rows > 2 * slot_count
    )
    return Grid(start_time, spec.step, slot_count, tuple(skewed_buckets))


def build_time_spine(spark: SparkSession, spec: SeriesSpec, grid: Grid) -> DataFrame:
    """Return one row per grid slot."""
    return spark.range(grid.slot_count).selectExpr(
        f"{grid.time_of('id')} AS {quoted(spec.time)}"
    )


def build_expected_slots(
    entities_df: DataFrame, spec: SeriesSpec, grid: Grid
) -> DataFrame:
    """Return one row per entity and slot, repartitioning by entity and block of slots before exploding each block."""
    block_size = rows_per_task(entities_df.sparkSession)
    last_slot = f"{grid.last_slot}L"
    return (
        entities_df.selectExpr(
            "*", f"{_explode_range('0L', last_slot, block_size)} AS _first"
        )
        .repartition(
            get_shuffle_partitions(entities_df.sparkSession), *spec.entity, "_first"
        )
        .selectExpr(
            "*",
            f"{_explode_range('_first', f'least(_first + {block_size - 1}, {last_slot})')} AS _slot",
        )
        .selectExpr(
            *map(quoted, spec.entity), f"{grid.time_of('_slot')} AS {quoted(spec.time)}"
        )
    )


def restore_gaps(
    rows: DataFrame, spec: SeriesSpec, grid: Grid | None = None
) -> DataFrame:
    """Return exactly one row per entity and slot. Missing slots have null values and ``is_missing_record`` set to true.

    Duplicate keys are resolved by precedence. Off-grid rows are dropped, but their entity still gets a row
    for every slot. All entities end up with the same row count, which removes any skew in the raw data
    for downstream steps.
    """
    grid = grid or infer_grid(rows, spec)
    densify_fn = (
        _densify_by_join
        if grid.outgrows_task(rows.sparkSession)
        else _densify_by_window
    )
    return densify_fn(rows, spec, grid)


def densify_days(
    rows: DataFrame,
    entity_days_df: DataFrame,
    spec: SeriesSpec,
    grid: Grid,
    partition_cols: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Like ``restore_gaps``, but only for the days in ``entity_days_df``. Each slot inherits its day's columns.

    Day rows are unioned with the readings and sort ahead of them. Both are shuffled once, by entity and day or by the
    subset in ``partition_cols``, so windows over those keys need no further shuffle. See ``split_skewed_groups`` for ``sizes``.
    """
    day_keys = [*spec.entity, spec.period]
    time_col = quoted(spec.time)
    order_by = precedence(rows, spec)
    payload_cols = [quoted(name) for name in rows.columns if name not in spec.key]
    slotted_df = require_keys(rows, spec).selectExpr(
        *map(quoted, spec.entity),
        f"date({time_col}) AS {quoted(spec.period)}",
        f"{grid.slot_of(time_col)} AS _own",
        *payload_cols,
    )
    skewed_df, non_skewed_df = split_skewed_groups(
        slotted_df.filter(f"_own != {OFF_GRID}"), partition_cols or day_keys, sizes
    )
    window_prefix = f"OVER (PARTITION BY {identifier_list(day_keys)} ORDER BY {', '.join(['_own', *order_by])}"
    day_exprs = {
        name: f"first({quoted(name)}) {window_prefix} ROWS UNBOUNDED PRECEDING)"
        for name in entity_days_df.drop(*day_keys).columns
    }
    first_slot, last_slot = grid.slots_on(quoted(spec.period))
    slot_range_cols = aliased_columns(
        _is_listed=f"first(_own) {window_prefix} ROWS UNBOUNDED PRECEDING) = {OFF_GRID}",
        _from=f"greatest(lag(_own) {window_prefix}) + 1, {first_slot})",
        _to=f"if(lead(_own) {window_prefix}) IS NULL, {last_slot}, _own)",
    )
    return (
        non_skewed_df.unionByName(
            keep_first_per_key(skewed_df, [*spec.entity, "_own"], order_by)
        )
        .unionByName(
            entity_days_df.selectExpr("*", f"{OFF_GRID}L AS _own"),
            allowMissingColumns=True,
        )
        .repartition(*map(quoted, partition_cols or day_keys))
        .select(
            *map(quoted, day_keys),
            "_own",
            *payload_cols,
            *aliased_columns(**day_exprs),
            *slot_range_cols,
        )
        .filter("_is_listed")
        .selectExpr("*", f"{_explode_range('_from', '_to')} AS _slot")
        .selectExpr(
            *map(quoted, entity_days_df.columns),
            f"{grid.time_of('_slot')} AS {time_col}",
            *[f"if(_slot = _own, {name}, NULL) AS {name}" for name in payload_cols],
            f"_slot != _own AS {MISSING}",
        )
        .sortWithinPartitions(*map(quoted, day_keys), time_col)
    )


def _densify_by_window(rows: DataFrame, spec: SeriesSpec, grid: Grid) -> DataFrame:
    """Densify with one shuffle by entity and no join: each row emits the slots after the previous row's, up to its own.

    A duplicate has the same slot as the previous row and so emits nothing, and the last row emits the rest of the
    grid. Skewed entities are first deduplicated to one row per slot, with the work distributed across the cluster.
    """
    entity_cols = list(map(quoted, spec.entity))
    order_by = precedence(rows, spec)
    payload_cols = [quoted(name) for name in rows.columns if name not in spec.key]
    slotted_df = require_keys(rows, spec).selectExpr(
        *entity_cols, f"{grid.slot_of(quoted(spec.time))} AS _own", *payload_cols
    )
    if len(grid.crowded) > ENTITY_BUCKETS // 2:
        slotted_df = keep_first_per_key(slotted_df, [*spec.entity, "_own"], order_by)
    elif grid.crowded:
        is_skewed = f"{_bucket(spec)} IN ({', '.join(map(str, grid.crowded))})"
        deduped_df = keep_first_per_key(
            slotted_df.filter(is_skewed), [*spec.entity, "_own"], order_by
        )
        slotted_df = slotted_df.filter(f"NOT {is_skewed}").unionByName(deduped_df)

    entity_window = f"(PARTITION BY {identifier_list(spec.entity)} ORDER BY {', '.join(['_own', *order_by])})"
    return (
        slotted_df.selectExpr(
            "*",
            f"lag(_own, 1, {OFF_GRID}) OVER {entity_window} + 1 AS _from",
            f"if(lead(_own) OVER {entity_window} IS NULL, {grid.last_slot}, _own) AS _to",
        )
        .selectExpr("*", f"{_explode_range('_from', '_to')} AS _slot")
        .selectExpr(
            *entity_cols,
            f"{grid.time_of('_slot')} AS {quoted(spec.time)}",
            *[f"if(_slot = _own, {name}, NULL) AS {name}" for name in payload_cols],
            f"_slot != _own AS {MISSING}",
        )
    )


def _densify_by_join(rows: DataFrame, spec: SeriesSpec, grid: Grid) -> DataFrame:
    """Densify with a join partitioned by entity and time, for series too long for a single task."""
    return _join_to_slots(
        build_expected_slots(get_distinct_entities(rows, spec), spec, grid), rows, spec
    )


def _join_to_slots(slots_df: DataFrame, rows: DataFrame, spec: SeriesSpec) -> DataFrame:
    observed_df = dedupe(rows, spec).selectExpr("*", f"false AS {MISSING}")
    return slots_df.join(observed_df, spec.key, "left").fillna({MISSING: True})


def _explode_range(first: str, last: str, step: int = 1) -> str:
    """Return SQL that explodes an inclusive range. If ``last`` < ``first``, it yields no rows instead of counting down."""
    return f"explode(if({first} <= {last}, sequence({first}, {last}, {step}L), NULL))"


def _bucket(spec: SeriesSpec) -> str:
    return f"pmod(xxhash64({identifier_list(spec.entity)}), {ENTITY_BUCKETS})"
