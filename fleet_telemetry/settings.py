"""Size thresholds at which operators switch strategy. Both are configurable on the Spark session."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.fleet_telemetry.broadcastBytes"
ROWS_PER_TASK = "spark.fleet_telemetry.rowsPerTask"

_COMPACT_ENCODING_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.writer.version": "v2",
}
_COMPACT_SIZE_CONF = {
    "parquet.block.size": 8 * 2**20,
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.files.openCostInBytes": 2**19,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a group can have before it is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, str(2_000_000)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for stages that cost far more than their input size suggests."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, wanted: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the overridden values on exit."""
    previous_conf = {
        key: old_value
        for key, value in wanted.items()
        if (old_value := spark.conf.get(key, None)) != str(value)
    }
    for key in previous_conf:
        spark.conf.set(key, str(wanted[key]))
    try:
        yield
    finally:
        for key, old_value in previous_conf.items():
            if old_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old_value)


def compact_parquet_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable compact Parquet encoding and reduce partition sizes to suit highly compressed rows.

    A reading is about 20 times larger in memory than on disk, so default-sized partitions would spill when sorted.
    Sizes that are already set lower on the session are preserved.
    """
    size_conf = {
        key: min(limit, _parse_byte_size(spark.conf.get(key, str(limit))))
        for key, limit in _COMPACT_SIZE_CONF.items()
    }
    return session_settings(spark, _COMPACT_ENCODING_CONF | size_conf)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
