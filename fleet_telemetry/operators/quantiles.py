"""Exact quantiles. Quantile ``p`` of ``n`` values is the value at ascending rank ``ceil(p * n)``, not interpolated."""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from fleet_telemetry.functions.numeric import ceil_div
from fleet_telemetry.functions.sql import identifier_list, aliased_columns, quoted
from fleet_telemetry.operators.joins import join_lookup
from fleet_telemetry.sources.scratch import materialize

# At this accuracy, percentile_approx does not compress groups of under a billion values, so the result is exact.
# It is faster than percentile_disc, preserves the input type and computes several quantiles from one buffer.
_EXACT_ACCURACY = 2**31 - 1


def bounded_quantiles(value: str, probabilities: Iterable[float]) -> str:
    """Return a SQL aggregate for an array of exact quantiles. Use only for groups of small, bounded size."""
    return f"percentile_approx({value}, array({', '.join(map(str, probabilities))}), {_EXACT_ACCURACY})"


def bounded_median(value: str) -> str:
    """Return a SQL aggregate for the lower median. Use only for groups of small, bounded size."""
    return f"percentile_approx({value}, 0.5, {_EXACT_ACCURACY})"


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count`` and one exact quantile per entry of ``probabilities``, for groups of any size.

    Distinct values are counted and range-partitioned, so a large group spans many partitions. Cumulative partition
    counts identify the partition containing each target rank, and only that partition is searched.
    Null values are ignored. Keys that are null or have no values produce no row.
    """
    range_keys = [*keys, "_range"]
    value_counts_df = materialize(
        df.selectExpr(*map(quoted, keys), f"{value} AS _value")
        .filter("_value IS NOT NULL")
        .groupBy(*keys, "_value")
        .agg(*aliased_columns(_copies="count(*)"))
        .repartitionByRange(*keys, "_value")
        .selectExpr("*", "spark_partition_id() AS _range")
    )
    ranks = {
        name: _rank("value_count", probability)
        for name, probability in probabilities.items()
    }
    target_ranges_df = (
        value_counts_df.groupBy(*range_keys)
        .agg(*aliased_columns(_size="sum(_copies)"))
        .selectExpr(
            "*",
            f"sum(_size) OVER (PARTITION BY {identifier_list(keys)} ORDER BY _range) - _size AS _before",
            f"sum(_size) OVER (PARTITION BY {identifier_list(keys)}) AS value_count",
        )
        .filter(
            " OR ".join(
                f"{rank} - _before BETWEEN 1 AND _size" for rank in ranks.values()
            )
        )
    )
    quantile_exprs = {
        name: f"min(_value) FILTER (WHERE _reached >= {rank})"
        for name, rank in ranks.items()
    }
    return (
        value_counts_df.join(target_ranges_df, range_keys)
        .selectExpr(
            "*",
            f"_before + sum(_copies) OVER (PARTITION BY {identifier_list(range_keys)} ORDER BY _value) AS _reached",
        )
        .groupBy(*keys)
        .agg(*aliased_columns(value_count="max(value_count)", **quantile_exprs))
    )


def attach_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantile_specs: Mapping[str, Mapping[str, float]],
    split: bool = False,
) -> DataFrame:
    """Add group quantiles to every row. ``quantile_specs`` maps each expression to ``{output column: probability}``.

    By default this uses a window, which needs no shuffle if the input is already partitioned by the keys.
    With ``split``, no single task has to hold an entire group.
    """
    if not quantile_specs:
        return df
    if split:
        df = result_df = materialize(df)
        for value, probabilities in quantile_specs.items():
            result_df = join_lookup(
                result_df,
                exact_quantiles(df, keys, value, probabilities).drop("value_count"),
                keys,
            )
        return result_df
    array_exprs, quantile_exprs = {}, []
    for spec_index, (value, probabilities) in enumerate(quantile_specs.items()):
        array_col = f"_quantiles_{spec_index}"
        array_exprs[array_col] = (
            f"{bounded_quantiles(value, probabilities.values())} OVER (PARTITION BY {identifier_list(keys)}) AS {array_col}"
        )
        quantile_exprs += [
            f"{array_col}[{index}] AS {quoted(name)}"
            for index, name in enumerate(probabilities)
        ]
    return df.selectExpr("*", *array_exprs.values()).selectExpr(
        f"* EXCEPT ({identifier_list(array_exprs)})", *quantile_exprs
    )


def attach_weighted_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    quantile_specs: Mapping[str, Mapping[str, float]],
    order_col: str,
) -> DataFrame:
    """Add group quantiles to every row, using the ``copies`` column as a frequency weight.

    ``quantile_specs`` maps each column to ``{output column: probability}``. Each of these columns must equal
    ``order_col`` wherever it is not null, so that they can all share one sort.
    """
    partition_by = f"PARTITION BY {identifier_list(keys)}"
    sum_exprs = {}
    quantile_exprs = {}
    for spec_index, (column, probabilities) in enumerate(quantile_specs.items()):
        value = quoted(column)
        cumulative_col = f"_reached_{spec_index}"
        total_col = f"_total_{spec_index}"
        weight_sum = f"sum(if({value} IS NULL, 0, copies))"
        sum_exprs |= {
            cumulative_col: f"{weight_sum} OVER ({partition_by} ORDER BY {quoted(order_col)})",
            total_col: f"{weight_sum} OVER ({partition_by})",
        }
        for name, probability in probabilities.items():
            quantile_exprs[name] = (
                f"min(if({cumulative_col} >= {_rank(total_col, probability)}, {value}, NULL)) OVER ({partition_by})"
            )
    return (
        counts_df.select("*", *aliased_columns(**sum_exprs))
        .select("*", *aliased_columns(**quantile_exprs))
        .drop(*sum_exprs)
    )


def _rank(count: str, probability: float) -> str:
    """Return integer-only SQL for ``ceil(probability * count)``, since ``0.07 * 100`` exceeds 7 in floating point."""
    fraction = Fraction(str(probability))
    return f"greatest({ceil_div(f'{count} * {fraction.numerator}', fraction.denominator)}, 1)"
