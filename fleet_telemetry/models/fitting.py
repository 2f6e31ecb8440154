"""Estimators shared by the models: a robust piecewise-linear curve per turbine, and ridge regression."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from fleet_telemetry.functions.sql import (
    columns,
    double,
    identifier_list,
    aliased_columns,
    quoted,
)
from fleet_telemetry.operators.impute import next_valid, previous_valid
from fleet_telemetry.operators.quantiles import bounded_median

# Default cutoff: models train on earlier dates and score from this date onward.
SCORING_START_DATE = date(2024, 3, 25)


def attach_curve(
    hourly: DataFrame,
    x: str,
    y: str,
    bin_width: float,
    output_col: str,
    learn_from: str = "true",
    turbine: Sequence[str] = ("turbine_id",),
) -> DataFrame:
    """Fit a per-turbine curve of ``y`` against ``x`` and add its value at each row's ``x`` as ``output_col``.

    Each bin of ``x`` contributes a knot at the medians of its ``learn_from`` rows, so the curve is robust to
    downtime and faults in a minority of hours. It is interpolated linearly between knots, extrapolated to the edges
    of the outermost knots' bins, and constant beyond them. The value is null if there are no knots. Fitting and
    evaluation use per-turbine windows, so they add no shuffle if the input is already partitioned by any of the
    ``turbine`` columns, as cleaned readings are.
    """
    width = double(bin_width)
    is_training = f"({learn_from}) AND {x} IS NOT NULL AND {y} IS NOT NULL"
    curve_window = f"PARTITION BY {identifier_list(turbine)} ORDER BY _bin, {x}"

    def bin_median(value: str) -> str:
        return f"{bounded_median(f'if({is_training}, {value}, NULL)')} OVER (PARTITION BY {identifier_list(turbine)}, _bin)"

    segment_slope = "try_divide(_above.y - _below.y, _above.x - _below.x)"
    slope = f"coalesce({previous_valid(segment_slope, curve_window)}, {next_valid(segment_slope, curve_window)}, 0)"
    clamped_x = f"""least(
        greatest({x}, if(_below IS NULL, _above.bin * {width}, NULL)),
        if(_above IS NULL, (_below.bin + 1) * {width}, NULL))"""
    interpolated_y = f"coalesce(_below, _above).y + {slope} * ({clamped_x} - coalesce(_below, _above).x)"
    knot = f"if({x} = {bin_median(x)}, struct({x} AS x, {bin_median(y)} AS y, _bin AS bin), NULL)"
    adjacent_knots = columns(
        _below=previous_valid("_knot", curve_window),
        _above=f"lead(_knot) IGNORE NULLS OVER ({curve_window})",
    )
    return (
        hourly.withColumns(columns(_bin=f"floor({x} / {width})"))
        .sortWithinPartitions(*turbine, "_bin", x)
        .withColumns(columns(_knot=knot))
        .withColumns(adjacent_knots)
        .withColumns(
            columns(**{output_col: f"if({x} IS NULL, NULL, {interpolated_y})"})
        )
        .drop("_bin", "_knot", *adjacent_knots)
    )


def fit_linear(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    group_expr: str = "0",
    prior: str = "0D",
    ridge: float = 1.0,
) -> str:
    """Fit a ridge regression for ``target`` in a single pass and return the prediction as a SQL expression.

    The model is fitted to the residuals from ``prior``, so the prediction equals ``prior`` with no training rows
    and approaches least squares with many. Features and target must not be null. A separate model is fitted for
    each value of ``group_expr``, which must be a low-cardinality integer expression.
    """
    terms = ["1D", *map(quoted, features), f"({quoted(target)} - ({prior}))"]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    moments = (
        f"array({', '.join(f'sum({terms[i]} * {terms[j]})' for i, j in index_pairs)})"
    )
    when_clauses = []
    for group, sums in (
        df.groupBy(*aliased_columns(_case=f"int({group_expr})"))
        .agg(*aliased_columns(_moments=moments))
        .collect()
    ):
        gram = np.zeros((len(terms), len(terms)))
        for (i, j), moment in zip(index_pairs, sums):
            gram[i, j] = gram[j, i] = moment
        weights = np.linalg.lstsq(
            gram[:-1, :-1] + ridge * np.eye(len(terms) - 1), gram[:-1, -1]
        )[0]
        weighted_sum = " + ".join(
            f"{double(weight)} * {term}" for weight, term in zip(weights, terms)
        )
        when_clauses.append(f"WHEN {group} THEN {weighted_sum}")
    return (
        f"({prior} + CASE {group_expr} {' '.join(when_clauses)} ELSE 0 END)"
        if when_clauses
        else f"({prior})"
    )
