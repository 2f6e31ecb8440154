"""Shared helpers for the text operators: table reads, text UDFs, bounded sampling and skew-safe joins."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    crc32,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fleet_telemetry.functions.sql import unique_column_name
from fleet_telemetry.operators.joins import join_lookup

_SLICE_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table (``documents``, ``labels`` or ``pages``) from the corpus in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def apply_text_udf(
    func: Callable, return_type: str, *text_cols: Column | str
) -> Column:
    """Apply ``func`` row by row to the UTF-8 bytes of ``text_cols``, as an Arrow UDF with DDL type ``return_type``."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(*batches: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(batch.to_pylist() for batch in batches))), arrow_type
        )

    return arrow_udf(apply_to_batch, spark_type)(*map(utf8, text_cols))


def map_slices(func: Callable, row_sizes: pa.Array, *columns: pa.Array) -> Iterator:
    """Apply ``func`` to consecutive slices of ``columns`` whose ``row_sizes`` total a few megabytes.

    Rows are never split. Slicing bounds working memory regardless of batch size, and unused memory is released
    after each slice.
    """
    slice_ids = np.cumsum(row_sizes.fill_null(0).to_numpy()) // _SLICE_BYTES
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(slice_ids)]
    ):
        result = func(*(column[start:stop] for column in columns))
        _release_memory()
        yield result


def concat_slices(results: Iterable[pa.Array]) -> pa.Array:
    """Concatenate the results of ``map_slices`` into one array and release the memory of the slices."""
    combined = pa.concat_arrays(list(results))
    _release_memory()
    return combined


def _release_memory() -> None:
    """Return memory freed by Arrow, Python and numpy to the operating system.

    Allocators otherwise retain it, and Spark reuses Python workers, so one job's peak usage would become the next
    job's baseline.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once and add its fields as columns, overwriting existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does no subexpression elimination inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def attach_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``df`` to a lookup table with one row per key. Lookup columns overwrite those of the same name.

    The lookup is broadcast only if its measured size is small; otherwise hot keys are salted.
    """
    value_cols = [name for name in lookup.columns if name not in keys]
    join_key = unique_column_name(df, "lookup_key")
    keyed = (df if how in ("semi", "anti") else df.drop(*value_cols)).withColumn(
        join_key, F.struct(*keys)
    )
    return join_lookup(
        keyed,
        lookup.select(F.struct(*keys).alias(join_key), *value_cols),
        [join_key],
        how,
    ).drop(join_key)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Hash ``seed`` and ``keys`` to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def bounded_sample(
    df: DataFrame, max_rows: int, seed: int, balance: str | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``doc_id``, optionally stratified equally by column ``balance``.

    Rows are filtered map-side, so only about ``max_rows`` of them ever leave their task.
    """
    priority = uniform(seed, "doc_id")
    rate_col = unique_column_name(df, "sampling_rate")
    if balance:
        counts = df.groupBy(balance).agg(count("*").alias(rate_col))
        with_rate = attach_lookup(
            df,
            counts.withColumn(
                rate_col, max_rows / max(counts.count(), 1) / col(rate_col)
            ),
            [balance],
        )
    else:
        with_rate = df.withColumn(rate_col, lit(max_rows / max(df.count(), 1)))
    return (
        with_rate.where(priority < col(rate_col))
        .orderBy(priority / col(rate_col))
        .limit(max_rows)
        .drop(rate_col)
    )


def fold(num_folds: int) -> Column:
    """Assign a fold for held-out evaluation: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return crc32(utf8(col("doc_id").cast("string"))) % num_folds
