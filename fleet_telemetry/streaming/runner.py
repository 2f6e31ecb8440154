"""Helpers for starting streaming jobs and replaying stored tables through them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleet_telemetry.settings import compact_parquet_settings
from fleet_telemetry.sources.dataset import load
from fleet_telemetry.sources.loads import split_evenly
from fleet_telemetry.sources.scratch import is_written, short_lived_scratch
from fleet_telemetry.sources.warehouse import Warehouse

_ARRIVAL_TIME_COLUMNS = {
    "turbine_readings": "ingested_at",
    "reading_edits": "issued_at",
}


@dataclass(frozen=True)
class StreamTarget:
    """The output warehouse, checkpoint location and trigger of a streaming job.

    ``every`` is a processing-time trigger interval such as ``"5 minutes"``. If it is unset, the job processes
    all available data and stops.
    """

    warehouse: Warehouse
    checkpoint: str
    every: str | None = None

    @classmethod
    def within(cls, warehouse: Warehouse, job: Callable) -> StreamTarget:
        """Create a target that checkpoints in the database directory, keeping the checkpoint and tables in sync."""
        return cls(warehouse, f"{warehouse.location}/{job.__name__}.checkpoint")

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its ID."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(short_lived_scratch()(process_batch))
            .outputMode(mode)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.checkpoint)


def land_batch(
    target: StreamTarget, source: str, load_index: int, write_fn: Callable[[str], None]
) -> str:
    """Write one incremental load with ``write_fn`` unless it already exists; return the source's landing directory."""
    landing_dir = f"{target.checkpoint}.{source}"
    if not is_written(
        target.warehouse.spark, load_dir := f"{landing_dir}/wave_{load_index}"
    ):
        write_fn(load_dir)
    return landing_dir


def replay_as_stream(
    warehouse: Warehouse,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    tables: tuple[str, ...] = ("turbine_readings",),
    waves: int = 3,
) -> Warehouse:
    """Replay stored tables through ``job(*streams, target)`` in arrival order and return the warehouse.

    The data lands in ``waves`` incremental loads, and the job restarts from its checkpoint for each, like a scheduled
    job. The landed files and checkpoint are stored with the database, so a rerun processes only the remaining data.
    """
    spark = warehouse.spark
    target = StreamTarget.within(warehouse, job)
    loads = {
        table: split_evenly(
            load(spark, data_dir, table), _ARRIVAL_TIME_COLUMNS[table], waves
        )
        for table in tables
    }
    with compact_parquet_settings(spark):
        for load_index in range(waves):
            streams = []
            for table in tables:
                load_df = loads[table][load_index]
                landing_dir = land_batch(
                    target, table, load_index, load_df.write.mode("append").parquet
                )
                streams.append(
                    spark.readStream.schema(load_df.schema).parquet(
                        landing_dir, recursiveFileLookup=True
                    )
                )
            job(*streams, target).awaitTermination()
    return warehouse
