"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.sql import quoted
from fleet_telemetry.settings import get_shuffle_partitions

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], str] = {}
_materialized: WeakSet[DataFrame] = WeakSet()
_scoped_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("made_in_block")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. Data written there is kept until the application exits."""
    return f"{_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read them back, truncating their lineage.

    Unlike a checkpoint, this gives downstream queries column pruning and accurate size statistics.
    An already materialized DataFrame is returned unchanged unless ``partition_by`` is set, so operators
    can call this without writing the data twice.
    """
    if rows in _materialized and not partition_by:
        return rows
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path, partitionBy=partition_by)
    _scoped_paths.get([]).append((rows.sparkSession, path))
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized.add(materialized_df)
    return materialized_df


def materialize_bucketed(
    rows: DataFrame, keys: Sequence[str], database: str
) -> DataFrame:
    """Materialize rows already partitioned by ``keys`` as a bucketed table, so readers avoid repeating the shuffle.

    Spark only reads bucketing metadata from the catalog, so the table is temporarily registered in ``database``.
    """
    spark = rows.sparkSession
    table = f"{quoted(database)}.scratch_{uuid.uuid4().hex}"
    path = scratch_path(spark, "rows")
    rows.write.bucketBy(get_shuffle_partitions(spark), *keys).saveAsTable(
        table, "parquet", path=path
    )
    _scoped_paths.get([]).append((spark, path))
    materialized_df = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return materialized_df


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch tables materialized within a ``with`` block or decorated function when it exits.

    Use this for work whose results are written to persistent tables. Without it, a long-running stream
    would accumulate scratch tables.
    """
    created_paths = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for spark, folder in created_paths:
            file_system, path = _resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files as soon as it ends, instead of waiting for driver garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def is_written(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    file_system, path = _resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    return file_system.exists(path)


def absolute_path(spark: SparkSession, folder: str) -> str:
    """Return the absolute path of ``folder``, without the URI scheme or host."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(path).toUri().getPath()


def _resolve_hadoop_path(spark: SparkSession, folder: str) -> tuple:
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleet-telemetry-"))
    return sc.getCheckpointDir()


def _run_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder, creating it on first use. Only this folder is deleted on exit."""
    shared_folder = _shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_folder)
    if run_key not in _run_folders:
        folder = f"{shared_folder}/fleet-telemetry-{uuid.uuid4().hex}"
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _run_folders[run_key] = folder
    return _run_folders[run_key]
