"""Key constraints for a time series: drop null keys and deduplicate to one row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import TimestampType

from fleet_telemetry.functions.sql import (
    identifier_list,
    aliased_columns,
    quoted,
    unique_column_name,
)
from fleet_telemetry.functions.time import to_utc_ntz
from fleet_telemetry.settings import rows_per_task
from fleet_telemetry.spec import SeriesSpec

_GROUP_BUCKETS = 2**14


def has_key(spec: SeriesSpec) -> str:
    """Return a SQL predicate that is true when the entity and time columns are all non-null."""
    return "(" + " AND ".join(f"{quoted(name)} IS NOT NULL" for name in spec.key) + ")"


def require_keys(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Drop rows with a null entity or time, and convert a timezone-aware time column to UTC ``timestamp_ntz``."""
    valid_df = df.filter(has_key(spec))
    if isinstance(df.schema[spec.time].dataType, TimestampType):
        return valid_df.withColumn(spec.time, expr(to_utc_ntz(quoted(spec.time))))
    return valid_df


def precedence(df: DataFrame, spec: SeriesSpec) -> list[str]:
    """Return the sort expressions that rank rows with the same key. NaN sorts after all numbers, and nulls sort last."""
    order_cols = spec.precedence or [
        name for name in df.columns if name not in spec.key
    ]
    return [f"{quoted(name)} NULLS LAST" for name in order_cols]


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first complete row for each key, ordered by ``order_by``.

    Spark pushes the rank filter down as a per-task limit before the shuffle, so each task shuffles only one
    row per key, regardless of the number of duplicates.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    rank_expr = f"row_number() OVER (PARTITION BY {identifier_list(keys)} ORDER BY {', '.join(order_by)}) AS _rank"
    return df.selectExpr("*", rank_expr).filter("_rank = 1").drop("_rank")


def group_sizes(
    df: DataFrame, group_cols: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return each group's row count for ``split_skewed_groups``, computing any ``extra_aggs`` in the same pass."""
    return df.groupBy(*map(quoted, group_cols)).agg(
        *aliased_columns(_row_count="count(*)", **extra_aggs)
    )


def unit_group_sizes(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return sizes for ``split_skewed_groups`` without a shuffle by giving each row a count of 1."""
    return df.selectExpr(*map(quoted, group_cols), "1L AS _row_count")


def split_skewed_groups(
    df: DataFrame, group_cols: Sequence[str], sizes_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into groups that may exceed 10% of the per-task row limit and all others.

    Groups are counted by hash bucket to bound the broadcast size. Counting scans ``df`` unless ``sizes_df`` is given,
    which must cover all rows that could cause skew. It may be keyed by a subset of ``group_cols``.
    """
    sizes_df = unit_group_sizes(df, group_cols) if sizes_df is None else sizes_df
    group_cols = [column for column in group_cols if column in sizes_df.columns]
    bucket_expr = expr(
        f"pmod(xxhash64({identifier_list(group_cols)}), {_GROUP_BUCKETS})"
    )
    bucket_col = unique_column_name(df, "_bucket")
    bucket_counts_df = sizes_df.groupBy(bucket_expr.alias(bucket_col)).agg(
        *aliased_columns(count="sum(_row_count)")
    )
    skewed_buckets_df = bucket_counts_df.filter(
        f"count * 10 > {rows_per_task(df.sparkSession)}"
    )
    broadcast_buckets_df = broadcast(skewed_buckets_df.select(bucket_col))
    skewed_df, non_skewed_df = (
        df.join(broadcast_buckets_df, bucket_expr == col(bucket_col), how)
        for how in ("semi", "anti")
    )
    return skewed_df, non_skewed_df


def reduce_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    sizes_df: DataFrame | None = None,
) -> DataFrame:
    """Apply ``reduce_fn``, an aggregation or window whose keys include ``group_cols`` and are nearly unique.

    With nearly unique keys, map-side aggregation saves little and forces each task to buffer all of its input. It is
    used only for skewed groups, which are partitioned by their full key. Other groups are shuffled unaggregated, each
    to a single task. See ``split_skewed_groups`` for ``sizes_df``.
    """
    skewed_df, non_skewed_df = split_skewed_groups(df, group_cols, sizes_df)
    return reduce_fn(non_skewed_df.repartition(*map(quoted, group_cols))).unionByName(
        reduce_fn(skewed_df)
    )


def dedupe(
    df: DataFrame, spec: SeriesSpec, sizes_df: DataFrame | None = None
) -> DataFrame:
    """Keep the first row per entity and time, by the spec's precedence. Rows with a null key are dropped."""
    order_by = precedence(df, spec)
    return reduce_groups(
        require_keys(df, spec),
        spec.entity,
        lambda subset_df: keep_first_per_key(subset_df, spec.key, order_by),
        sizes_df,
    )
