"""Skew-tolerant joins to lookup tables that have one row per key."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from fleet_telemetry.functions.numeric import ceil_div, sum_or_zero
from fleet_telemetry.functions.sql import aliased_columns, quoted, unique_column_name
from fleet_telemetry.settings import broadcast_bytes, rows_per_task
from fleet_telemetry.sources.scratch import materialize

# Only the most frequent keys are salted. Any other key has under 1/100,000 of the rows and is joined unsalted.
MAX_SALTED_KEYS = 100_000

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has one or a few rows per key. ``how`` is left, inner, semi or anti.

    The lookup is materialized and its size measured first. A small lookup is broadcast; otherwise a salted join is used.
    """
    lookup = materialize(lookup)
    if _fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def join_sparse(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``join_lookup``, for a lookup that matches few rows. ``rows`` should be cheap to rescan.

    If the lookup is too large to broadcast, a Bloom filter limits the shuffle to rows that may match.
    """
    lookup = materialize(lookup)
    if _fits_broadcast(lookup):
        return join_lookup(rows, lookup, keys, how)
    candidate_df, unmatched_df = _split_by_bloom_filter(rows, lookup, keys)
    joined_df = join_lookup(candidate_df, lookup, keys, how)
    return (
        joined_df
        if how in ("inner", "semi")
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def join_by_date(rows: DataFrame, daily_df: DataFrame, date: str) -> DataFrame:
    """Left-join a table of daily metrics. At 365 rows per year, it is always small enough to broadcast."""
    return rows.join(broadcast(daily_df), date, "left")


def split_by_candidate_keys(
    rows: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    keys_stored: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into rows that may share a key with ``changes_df`` and all other rows.

    This avoids shuffling a large table to merge in a small batch. If the batch has too many keys to broadcast,
    a Bloom filter is used, so the candidates include false positives, which are the same on every call.
    Set ``keys_stored`` if ``changes_df`` is read from a table with one row per key, to skip materializing its distinct keys.
    """
    changed_keys_df = (
        changes_df.select(*keys)
        if keys_stored
        else materialize(changes_df.select(*keys).distinct())
    )
    if not _fits_broadcast(changed_keys_df):
        return _split_by_bloom_filter(rows, changed_keys_df, keys)
    candidate_df, unmatched_df = (
        rows.join(broadcast(changed_keys_df), list(keys), how)
        for how in ("semi", "anti")
    )
    return candidate_df, unmatched_df


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join that salts each hot key across as many tasks as its row count requires.

    Only the lookup rows for hot keys are replicated. The salt is derived from the input partition ID: unlike a row
    hash it also distributes exact duplicates, and unlike a random number it is stable across task retries.
    """
    hash_col, salt_count_col, salt_col = (
        unique_column_name(rows, name) for name in ("_key_hash", "_salts", "_salt")
    )
    key_hash_expr = f"{_key_hash(rows, keys)} AS {hash_col}"
    hot_keys_df = materialize(
        rows.groupBy(expr(key_hash_expr))
        .agg(
            expr(ceil_div("count(*)", rows_per_task(rows.sparkSession))).alias(
                salt_count_col
            )
        )
        .filter(f"{salt_count_col} > 1")
        .orderBy(desc(salt_count_col))
        .limit(MAX_SALTED_KEYS)
    )

    def add_salt(df: DataFrame, value: str) -> DataFrame:
        with_salt_count_df = df.selectExpr("*", key_hash_expr).join(
            broadcast(hot_keys_df), hash_col, "left"
        )
        return with_salt_count_df.selectExpr(
            f"* EXCEPT ({hash_col}, {salt_count_col})", f"{value} AS {salt_col}"
        )

    salted_df = add_salt(
        rows, f"pmod(xxhash64(spark_partition_id()), coalesce({salt_count_col}, 1))"
    )
    replicated_lookup_df = add_salt(
        lookup, f"explode(sequence(0, coalesce({salt_count_col}, 1) - 1))"
    )
    return salted_df.join(replicated_lookup_df, [*keys, salt_col], how).drop(salt_col)


def _split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys_df`` and definite non-matches, using a broadcast Bloom filter.

    Each key sets three bits in one 64-bit word. At four keys per word, the false positive rate is about 1%.
    """
    key_hash_expr, (word_col, bits_col) = _key_hash(rows, keys), (
        unique_column_name(rows, name) for name in ("_word", "_bits")
    )
    word_count = max(
        min(keys_df.count() // 4, broadcast_bytes(rows.sparkSession) // 64), 1
    )
    word_index_expr = f"pmod(shiftright({key_hash_expr}, 18), {word_count})"
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter_df = materialize(
        keys_df.groupBy(*aliased_columns(**{word_col: word_index_expr})).agg(
            *aliased_columns(**{bits_col: f"bit_or({bitmask_expr})"})
        )
    )
    joined_df = rows.join(
        broadcast(bloom_filter_df), expr(f"{word_index_expr} = {word_col}"), "left"
    )
    might_contain = f"((({bitmask_expr}) & ~coalesce({bits_col}, 0L)) = 0)"
    return joined_df.filter(might_contain).drop(word_col, bits_col), joined_df.filter(
        f"NOT {might_contain}"
    ).drop(word_col, bits_col)


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that hashes the join keys, cast to their types in ``rows`` so both sides of a join hash identically."""
    dtypes = dict(rows.dtypes)
    return f"xxhash64({', '.join(f'CAST({quoted(key)} AS {dtypes[key]})' for key in keys)})"


def _fits_broadcast(materialized_df: DataFrame) -> bool:
    if materialized_df not in _size_cache:
        row_size_expr = " + ".join(
            [
                "8",
                *(
                    _size_in_bytes(quoted(field.name), field.dataType)
                    for field in materialized_df.schema
                ),
            ]
        )
        _size_cache[materialized_df] = materialized_df.selectExpr(
            sum_or_zero(row_size_expr)
        ).collect()[0][0]
    return _size_cache[materialized_df] <= broadcast_bytes(materialized_df.sparkSession)


def _size_in_bytes(value: str, data_type: DataType) -> str:
    """Return SQL for a value's size in Spark's row format: eight bytes plus any variable-length data."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _size_in_bytes(f"{value}.{quoted(field.name)}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, (ArrayType, MapType)):
        raise TypeError(f"A lookup table cannot hold the collection {value}")
    return "8"
