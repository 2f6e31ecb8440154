"""Persisted incremental state that determines which turbine-days each batch must clean."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fleet_telemetry.operators.cleaning import (
    clean_with_intermediates,
    materialize_cleaned,
    get_output_columns,
)
from fleet_telemetry.operators.grid import OFF_GRID, Grid, infer_grid
from fleet_telemetry.operators.impute import assign_period
from fleet_telemetry.operators.joins import join_sparse, split_by_candidate_keys
from fleet_telemetry.operators.keys import (
    dedupe,
    group_sizes,
    require_keys,
    unit_group_sizes,
)
from fleet_telemetry.operators.revision import (
    clean_days,
    build_daily_digests,
    fence_columns,
    find_stale_days,
    to_value_counts,
    value_counts,
)
from fleet_telemetry.settings import compact_parquet_settings, session_settings
from fleet_telemetry.sources.scratch import materialize, materialize_bucketed
from fleet_telemetry.sources.warehouse import (
    Warehouse,
    distinct_dates,
    needs_repartition,
    filter_by_dates,
)
from fleet_telemetry.spec import SeriesSpec
from fleet_telemetry.turbines import (
    INGESTION_COLUMNS,
    DAY_KEY,
    build_series_spec,
    summarise_days,
)

_PENDING_STATE = "{}"
# Lets tables partitioned by turbine join on turbine and date without a shuffle.
_COLOCATED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class Revision(NamedTuple):
    """The recomputed ``cleaned`` hourly rows for some turbine-days on ``dates``, or for all if ``days`` is ``None``.

    ``summary`` holds their unscored daily aggregates.
    ``days`` lists the recomputed turbine-days on previously cleaned dates, whose stored rows must be replaced.
    ``altered`` lists the turbine-days known to have changed without comparing against the stored rows.
    ``in_step`` is true if the last run completed with the same settings, so the stored tables are consistent.
    """

    cleaned: DataFrame
    summary: DataFrame
    in_step: bool
    dates: list[date]
    days: DataFrame | None = None
    altered: DataFrame | None = None


class _LoadBatch(NamedTuple):
    """A batch's ``rows`` and its single-pass statistics: row counts per turbine-day, dates and time range."""

    rows: DataFrame
    sizes: DataFrame
    dates: list[date]
    first_time: datetime
    last_time: datetime


@contextmanager
def revising(
    warehouse: Warehouse,
    table: str,
    readings: DataFrame,
    threshold: float,
    iqr_multiplier: float,
) -> Iterator[Revision]:
    """Append a batch to the history in ``table``, and yield the cleaned turbine-days it may have changed.

    These are the batch's own turbine-days, new ones, and existing ones whose flags or fallback values it affects.
    A full rebuild runs only if the grid start moves, the settings change, or the last ``with`` block did not complete.
    """
    spec = build_series_spec(readings, iqr_multiplier)
    state = _IncrementalState(warehouse, table, spec)
    batch_df = assign_period(require_keys(readings, spec), spec)
    history_df = warehouse.resume(table, batch_df, spec.period)
    last_run = json.loads(warehouse.note(table) or _PENDING_STATE)
    settings = [iqr_multiplier, threshold]
    warehouse.set_note(table, _PENDING_STATE)

    in_sync = last_run.get("settings") == settings
    revision = None
    with compact_parquet_settings(warehouse.spark):
        if in_sync and last_run["slots"]:
            batch = _profile_load(batch_df, spec)
            old_grid = Grid(
                datetime.fromisoformat(last_run["start"]), spec.step, last_run["slots"]
            )
            if batch.first_time >= old_grid.start:
                grid = old_grid.reaching(batch.last_time)
                revision = state.extend(history_df, batch, old_grid, grid)
        if revision is None:
            cleaned_df, summary_df, grid = state.rebuild(history_df, batch_df)
            revision = Revision(cleaned_df, summary_df, in_sync, _grid_dates(grid))
        yield revision
    warehouse.set_note(
        table,
        json.dumps(
            {"start": str(grid.start), "slots": grid.slot_count, "settings": settings}
        ),
    )


@dataclass(frozen=True)
class _IncrementalState:
    """The date-partitioned raw history and two tables that can be rebuilt from it: value counts and daily digests.

    The value counts are bucketed by turbine, so each batch shuffles only the rows it adds to them.
    """

    warehouse: Warehouse
    history: str
    spec: SeriesSpec

    @property
    def counts(self) -> str:
        return f"{self.history}_value_counts"

    @property
    def digests(self) -> str:
        return f"{self.history}_day_digests"

    def rebuild(
        self, history_df: DataFrame, batch_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, Grid]:
        """Append a batch and clean the full history. Rows already appended by an interrupted run are deduplicated."""
        warehouse, spec = self.warehouse, self.spec
        grid = infer_grid(history_df.unionByName(batch_df), spec)
        warehouse.append(
            self.history, batch_df, spec.period, needs_repartition(_grid_dates(grid))
        )
        history_df = warehouse.read(self.history).drop(spec.period)
        materialize_by_turbine = partial(
            materialize_bucketed, keys=spec.entity, database=warehouse.database
        )
        materialize_fn = (
            materialize
            if grid.outgrows_task(warehouse.spark)
            else materialize_by_turbine
        )
        cleaned_df = materialize_cleaned(
            self._published(clean_with_intermediates(history_df, spec, grid), batch_df),
            spec,
            materialize_fn,
        )
        warehouse.replace(
            self.counts,
            value_counts(to_value_counts(cleaned_df, spec)),
            bucket_by=self._buckets(grid),
        )
        digests_df, summary_df = self._digest(cleaned_df)
        warehouse.replace(self.digests, digests_df, bucket_by=self._buckets(grid))
        return cleaned_df.drop(*fence_columns(spec)), summary_df, grid

    def extend(
        self, history_df: DataFrame, batch: _LoadBatch, old_grid: Grid, grid: Grid
    ) -> Revision:
        """Append a batch to the history, and clean the turbine-days it invalidates."""
        warehouse, spec = self.warehouse, self.spec
        on_grid = f"{grid.slot_of(spec.time)} != {OFF_GRID}"
        overlap_dates = set(batch.dates).intersection(warehouse.dates(self.history))
        overlap_df, overlap_keys_df = (
            filter_by_dates(df, spec.period, overlap_dates)
            for df in (history_df, batch.sizes)
        )
        existing_df = materialize(
            split_by_candidate_keys(
                overlap_df, overlap_keys_df, DAY_KEY, keys_stored=True
            )[0]
        )
        before_df = dedupe(existing_df.filter(on_grid), spec)
        deduped_df = self._survivors(existing_df, batch)
        after_df = deduped_df.filter(on_grid).drop("is_new")
        count_deltas_df = to_value_counts(after_df, spec).union(
            to_value_counts(before_df, spec, -1)
        )
        warehouse.append(
            self.counts, value_counts(count_deltas_df.repartition(*spec.entity))
        )
        counts_df = warehouse.replace(
            self.counts,
            value_counts(warehouse.read(self.counts)),
            None,
            self._buckets(grid),
        )
        new_rows_df = deduped_df.filter("is_new").drop("is_new")
        warehouse.append(
            self.history, new_rows_df, spec.period, needs_repartition(batch.dates)
        )

        digests_df = warehouse.read(self.digests)
        turbines_df = (
            digests_df.select(*spec.entity)
            .union(batch.sizes.select(*spec.entity))
            .distinct()
        )
        with session_settings(warehouse.spark, _COLOCATED_JOIN_CONF):
            stale_days_df = materialize(
                find_stale_days(
                    digests_df, turbines_df, after_df, counts_df, spec, grid
                )
            )
        stale_dates = distinct_dates(stale_days_df, spec.period)
        existing_dates = [day for day in stale_dates if day <= old_grid.end.date()]
        reprocess_keys_df = materialize(
            filter_by_dates(stale_days_df, spec.period, existing_dates).select(*DAY_KEY)
        )
        history_df = warehouse.read(self.history)
        # Materialize: cleaning takes several passes, and selecting these few rows scans their entire date partitions.
        reprocess_df = materialize(
            join_sparse(
                filter_by_dates(history_df, spec.period, existing_dates),
                reprocess_keys_df,
                DAY_KEY,
                "semi",
            )
        )
        input_df = filter_by_dates(
            history_df, spec.period, set(stale_dates).difference(existing_dates)
        ).unionByName(reprocess_df)
        # New dates are already deduplicated to one row per slot, so they cannot skew a turbine-day.
        intermediate_df = clean_days(
            input_df.drop(spec.period),
            stale_days_df,
            spec,
            grid,
            unit_group_sizes(reprocess_df.filter(on_grid), DAY_KEY),
        )
        cleaned_df = materialize_cleaned(
            self._published(intermediate_df, batch.rows), spec
        )
        updated_digests_df, summary_df = self._digest(cleaned_df)
        unchanged_digests_df = join_sparse(
            digests_df, reprocess_keys_df, DAY_KEY, "anti"
        )
        warehouse.replace(
            self.digests, updated_digests_df.unionByName(unchanged_digests_df)
        )
        return Revision(
            cleaned_df.drop(*fence_columns(spec)),
            summary_df,
            True,
            stale_dates,
            reprocess_keys_df,
            stale_days_df.filter("is_altered"),
        )

    def _survivors(self, existing_df: DataFrame, batch: _LoadBatch) -> DataFrame:
        """Deduplicate stored and incoming rows by key, flagging incoming ones as ``is_new``. Stored rows win ties."""
        spec = self.spec
        combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
            batch.rows.withColumn("is_new", lit(True))
        )
        dedupe_spec = (
            replace(spec, precedence=(*spec.precedence, "is_new"))
            if spec.precedence
            else spec
        )
        sizes_df = batch.sizes.unionByName(
            unit_group_sizes(existing_df, spec.entity), allowMissingColumns=True
        )
        return materialize(
            assign_period(
                dedupe(combined_df.drop(spec.period), dedupe_spec, sizes_df), spec
            )
        )

    def _digest(self, cleaned_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Compute the daily digests and the daily summary in a single pass over the cleaned hourly rows."""
        daily_df = materialize(
            build_daily_digests(cleaned_df, self.spec, summarise_days)
        )
        summary_columns = summarise_days(cleaned_df).drop(*DAY_KEY).columns
        return daily_df.drop(*summary_columns), daily_df.select(
            *DAY_KEY, *summary_columns
        )

    def _buckets(self, grid: Grid) -> tuple[str, ...]:
        """Return the bucketing columns, or none if cleaning has to split a turbine's history across tasks."""
        return () if grid.outgrows_task(self.warehouse.spark) else self.spec.entity

    def _published(self, intermediate_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Select the output columns and the outlier fence columns."""
        return intermediate_df.select(
            *get_output_columns(batch_df.drop(*INGESTION_COLUMNS), self.spec),
            *fence_columns(self.spec),
        )


def _profile_load(df: DataFrame, spec: SeriesSpec) -> _LoadBatch:
    """Compute batch statistics. An empty batch gets sentinel times that neither precede nor extend any grid."""
    sizes_df = materialize(
        group_sizes(
            df, DAY_KEY, first_time=f"min({spec.time})", last_time=f"max({spec.time})"
        )
    )
    time_ranges = (
        sizes_df.groupBy(spec.period)
        .agg(F.min("first_time"), F.max("last_time"))
        .collect()
    )
    first_time = min((first for _, first, _ in time_ranges), default=datetime.max)
    last_time = max((last for _, _, last in time_ranges), default=datetime.min)
    return _LoadBatch(
        df, sizes_df, [day for day, _, _ in time_ranges], first_time, last_time
    )


def _grid_dates(grid: Grid) -> list[date]:
    """Return every date from the grid's first slot to its last, inclusive."""
    start_date = grid.start.date()
    return [
        start_date + timedelta(days=offset)
        for offset in range((grid.end.date() - start_date).days + 1)
    ]
