"""Managed Parquet tables in a single database, with writes that let any job be safely interrupted and rerun."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence, Sized
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.sql import identifier_list, quoted, text_literal
from fleet_telemetry.functions.time import calendar_date
from fleet_telemetry.operators.joins import split_by_candidate_keys
from fleet_telemetry.operators.keys import group_sizes
from fleet_telemetry.settings import get_shuffle_partitions
from fleet_telemetry.sources.scratch import materialize, scratch_path

# Table properties: a job-defined note, an append-in-progress flag, and a dynamic partition overwrite flag.
_NOTE_PROPERTY = "fleet_telemetry.note"
_APPENDING_PROPERTY = "fleet_telemetry.appending"
_DYNAMIC_OVERWRITE_PROPERTY = "fleet_telemetry.dynamic_overwrite"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DATES_PER_TASK = 100


def distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return a column's sorted, distinct non-null dates. Safe to collect, as the date range bounds the result size."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def filter_by_dates(df: DataFrame, column: str, dates: Iterable[date]) -> DataFrame:
    """Filter to the given dates, using a literal predicate to enable partition pruning."""
    literals = ", ".join(map(calendar_date, dates))
    return df.filter(f"{quoted(column)} IN ({literals})" if literals else "false")


def needs_repartition(dates: Sized) -> bool:
    """Return whether writing these dates without repartitioning would produce too many small files."""
    return len(dates) > _DATES_PER_TASK


class Warehouse:
    """Manage the tables of a database, creating it if needed. Concurrent writes to a table are not supported.

    If no name is given, a temporary database is created in scratch space for the lifetime of the application.
    Tables persist across applications only in a named database backed by a persistent catalog.

    Writes repartition by the partition column to minimize the number of files. With ``regroup=False``, the
    shuffle is skipped and each task writes one file per table partition present in its data.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str | None = None,
        location: str | None = None,
    ):
        if database is None:
            database = f"fleet_{uuid.uuid4().hex}"
            location = location or scratch_path(spark, "database")
        self.spark = spark
        self.database = database
        location_clause = f" LOCATION {text_literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}{location_clause}")

    @property
    def location(self) -> str:
        """The URI of the database directory."""
        return self.spark.catalog.getDatabase(quoted(self.database)).locationUri

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(self._name(table))

    def create(
        self,
        table: str,
        like: DataFrame,
        *partition_by: str | None,
        bucket_by: Sequence[str] = (),
    ) -> None:
        """Create an empty table with the schema of ``like`` if it does not exist.

        Bucketing avoids a shuffle in operations keyed on ``bucket_by``. Partition data by those columns before writing.
        """
        column_defs = ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in like.dtypes
        )
        partition_cols = ", ".join(quoted(name) for name in partition_by if name)
        options = f"OPTIONS (partitionOverwriteMode 'dynamic') TBLPROPERTIES ('{_DYNAMIC_OVERWRITE_PROPERTY}' = 'true')"
        clauses = (
            f"PARTITIONED BY ({partition_cols}) {options}" if partition_cols else ""
        )
        if bucket_by:
            clauses += f" CLUSTERED BY ({identifier_list(bucket_by)}) INTO {get_shuffle_partitions(self.spark)} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({column_defs}) USING parquet {clauses}"
        )

    def read(self, table: str) -> DataFrame:
        """Refresh and read the table. The partition column comes last in the schema."""
        self.spark.catalog.refreshTable(self._name(table))
        return self.spark.table(self._name(table))

    def resume(
        self, table: str, like: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Recover from any interrupted write and return the table's rows, including the recovered ones.

        If the table does not exist, it is created empty with the schema of ``like``.
        """
        if not self.has(table) and self.has(_staging(table)):
            self._promote(table)
        self.create(table, like, partition_by)
        if partition_by and self._property(table, _APPENDING_PROPERTY) == "true":
            # Spark commits data files before registering their partitions in the catalog.
            self.spark.catalog.recoverPartitions(self._name(table))
        self._finish_rewrite(table, partition_by)
        return self.read(table).select(*like.columns)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        bucket_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table with ``df`` and read it back. The old table is kept until the write completes."""
        staging_table = _staging(table) if self.has(table) else table
        self._drop(staging_table)
        self.create(staging_table, df, partition_by, bucket_by=bucket_by)
        self._insert(staging_table, df, partition_by, overwrite=False)
        self._drop(_pending(table))
        if staging_table != table:
            self._drop(table)
            self._promote(table)
        return self.read(table).select(*df.columns)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        regroup: bool = True,
    ) -> None:
        """Append ``df`` to the table without modifying existing rows."""
        self.create(table, df, partition_by)
        self._set_property(table, _APPENDING_PROPERTY, "true")
        self._insert(table, df, partition_by, overwrite=False, regroup=regroup)
        self._set_property(table, _APPENDING_PROPERTY, "false")

    def overwrite(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        dates: Iterable[date] = (),
        regroup: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop any partitions in ``dates`` that are absent from it.

        An unpartitioned table is fully overwritten. ``df`` may be derived from the partitioned target table, but
        only if the caller can rebuild those partitions after a failure; otherwise use ``rewrite``.
        """
        self.create(table, df, partition_by)
        if partition_by and not self._property(table, _DYNAMIC_OVERWRITE_PROPERTY):
            raise ValueError(
                f"Table {table} was made by other means, and overwriting some partitions would empty all"
            )
        dates = set(dates)
        dates_to_drop = (
            dates.difference(distinct_dates(df, partition_by)) if dates else dates
        )
        self._insert(table, df, partition_by, overwrite=True, regroup=regroup)
        self.drop_dates(table, partition_by, dates_to_drop)

    def rewrite(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        dates: Iterable[date] = (),
        regroup: bool = True,
    ) -> None:
        """Perform a recoverable ``overwrite`` with data derived from the target table itself.

        Parquet overwrites are not atomic, and the files being replaced are the only copy of the data. ``df`` is
        therefore written to a pending table first, so that ``resume`` can finish the overwrite after a failure.
        """
        self.replace(_pending(table), df)
        self.set_note(_pending(table), "complete")
        self._finish_rewrite(table, partition_by, dates, regroup)

    def replace_keys(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: str | None = None,
    ) -> None:
        """Upsert ``df`` into the table by ``keys``. ``df`` must have one row per key."""
        df = materialize(df)
        existing_df = self.resume(table, df, partition_by)
        if partition_by:
            existing_df = filter_by_dates(
                existing_df, partition_by, distinct_dates(df, partition_by)
            )
        self.rewrite(
            table,
            existing_df.join(df, list(keys), "anti").unionByName(df),
            partition_by,
        )

    def merge(
        self,
        table: str,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partition_by: str,
        entity_cols: Sequence[str],
    ) -> None:
        """Merge ``changes_df`` into a date-partitioned table, reading and writing only the affected partitions.

        ``merge_fn`` reduces the existing and new rows of each entity and date to one row per key. The merge is
        idempotent if ``merge_fn`` ignores duplicates. Its second argument is the ``group_sizes`` of the changes
        by date and entity, which saves recomputing the counts.
        """
        existing_df = self.resume(table, changes_df, partition_by)
        keys = [partition_by, *entity_cols]
        sizes_df = materialize(group_sizes(changes_df, keys))
        affected_dates = distinct_dates(sizes_df, partition_by)
        regroup = needs_repartition(affected_dates)
        if overlapping_dates := sorted(
            set(affected_dates).intersection(self.dates(table))
        ):
            existing_df, changed_keys_df = (
                filter_by_dates(df, partition_by, overlapping_dates)
                for df in (existing_df, sizes_df)
            )
            candidates_df, unaffected_df = split_by_candidate_keys(
                existing_df, changed_keys_df, keys, keys_stored=True
            )
            merged_df = merge_fn(
                candidates_df.unionByName(changes_df), sizes_df
            ).unionByName(unaffected_df)
            self.rewrite(table, merged_df, partition_by, regroup=regroup)
        elif affected_dates:
            self.overwrite(
                table, merge_fn(changes_df, sizes_df), partition_by, regroup=regroup
            )

    def create_batched(
        self, table: str, like: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create an empty table for ``append_batch`` if it does not exist."""
        self.create(
            table, like.selectExpr("*", "0L AS batch_id"), partition_by, "batch_id"
        )

    def append_batch(
        self, table: str, df: DataFrame, batch_id: int, partition_by: str | None = None
    ) -> None:
        """Append a batch exactly once. Each ``batch_id`` has its own partitions, which a retry overwrites."""
        self.create_batched(table, df, partition_by)
        self.overwrite(
            table,
            df.selectExpr("*", f"{batch_id}L AS batch_id"),
            partition_by or "batch_id",
        )

    def dates(self, table: str) -> list[date]:
        """List the partition dates of a date-partitioned table using only catalog metadata."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self._name(table)}").collect()
        values = (row[0].rpartition("=")[2] for row in partitions)
        return sorted(
            date.fromisoformat(value) for value in values if value != _NULL_PARTITION
        )

    def drop_dates(self, table: str, partition_by: str, dates: Iterable[date]) -> None:
        """Drop the given date partitions from a table."""
        column = quoted(partition_by or "")
        partition_specs = ", ".join(
            f"PARTITION ({column} = '{day.isoformat()}')" for day in dates
        )
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {self._name(table)} DROP IF EXISTS {partition_specs}"
            )

    def note(self, table: str) -> str | None:
        """Return the table's note property, or ``None`` if unset. Replacing the table clears the note."""
        return self._property(table, _NOTE_PROPERTY) if self.has(table) else None

    def set_note(self, table: str, value: str) -> None:
        """Set the table's note property. This is a single catalog update, so it can serve as a commit marker."""
        self._set_property(table, _NOTE_PROPERTY, value)

    def _property(self, table: str, name: str) -> str | None:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._name(table)}").collect()
        ).get(name)

    def _set_property(self, table: str, name: str, value: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._name(table)} SET TBLPROPERTIES ('{name}' = {text_literal(value)})"
        )

    def _name(self, table: str) -> str:
        return f"{quoted(self.database)}.{quoted(table)}"

    def _drop(self, table: str) -> None:
        if self.has(table):
            self.spark.sql(f"DROP TABLE {self._name(table)}")

    def _promote(self, table: str) -> None:
        """Rename the completed staging table to ``table``, which must already have been dropped."""
        self.spark.sql(
            f"ALTER TABLE {self._name(_staging(table))} RENAME TO {self._name(table)}"
        )

    def _insert(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None,
        overwrite: bool,
        regroup: bool = True,
    ) -> None:
        session = df.sparkSession
        session.catalog.refreshTable(self._name(table))
        df = df.selectExpr(*map(quoted, session.table(self._name(table)).columns))
        if partition_by and regroup:
            # Rebalancing writes one file per small partition and splits large partitions across tasks.
            df = df.hint("rebalance", partition_by)
        df.write.insertInto(self._name(table), overwrite=overwrite)

    def _finish_rewrite(
        self,
        table: str,
        partition_by: str | None,
        dates: Iterable[date] = (),
        regroup: bool = True,
    ) -> None:
        if self.note(_pending(table)):
            self.overwrite(
                table, self.read(_pending(table)), partition_by, dates, regroup
            )
            self._drop(_pending(table))


def _staging(table: str) -> str:
    return f"{table}_staging"


def _pending(table: str) -> str:
    return f"{table}_pending"
