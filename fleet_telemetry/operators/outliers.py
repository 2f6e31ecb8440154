"""Outlier detection and masking for sensor readings, using physical ranges and IQR fences."""

from pyspark.sql import DataFrame

from fleet_telemetry.functions.numeric import finite_or_null, is_finite
from fleet_telemetry.functions.sql import columns, double, quoted
from fleet_telemetry.operators.quantiles import attach_quantiles
from fleet_telemetry.spec import Measure, SeriesSpec


def in_range(measure: Measure) -> str:
    """Return a SQL predicate checking that the value is finite and in its physical range; null for null input."""
    value = quoted(measure.name)
    conditions = [is_finite(value)]
    if measure.at_least is not None:
        conditions.append(f"{value} >= {double(measure.at_least)}")
    if measure.below is not None:
        conditions.append(f"{value} < {double(measure.below)}")
    return f"({' AND '.join(conditions)})"


def value_in_range(measure: Measure) -> str:
    """Return a SQL expression that nulls out-of-range values. IQR fences are not applied."""
    return f"if({in_range(measure)}, {quoted(measure.name)}, NULL)"


def attach_quartiles(df: DataFrame, spec: SeriesSpec, split: bool = False) -> DataFrame:
    """Add ``<measure>_q1`` and ``_q3``: the quartiles of each entity's finite values, including out-of-range ones."""
    quantile_specs = {
        finite_or_null(quoted(m.name)): {m.column("q1"): 0.25, m.column("q3"): 0.75}
        for m in spec.fenced
    }
    return attach_quantiles(df, spec.entity, quantile_specs, split)


def add_fences(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Add ``<measure>_lower_fence`` and ``_upper_fence``. Requires the quartile columns."""
    fences = {}
    for measure in spec.fenced:
        q1, q3 = (
            f"double({quoted(measure.column(suffix))})" for suffix in ("q1", "q3")
        )
        margin = f"{double(measure.iqr_multiplier)} * ({q3} - {q1})"
        fences[measure.column("lower_fence")] = f"{q1} - {margin}"
        fences[measure.column("upper_fence")] = f"{q3} + {margin}"
    return df.withColumns(columns(**fences))


def flag_outliers(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Add ``<measure>_outlier``, true when the value is out of range or strictly outside its fences.

    Null values are never flagged, and null fences are ignored.
    """
    flags = {}
    for measure in spec.measures:
        is_valid = in_range(measure)
        if measure in spec.fenced:
            lower, upper = (
                quoted(measure.column(suffix))
                for suffix in ("lower_fence", "upper_fence")
            )
            is_valid += f" AND {quoted(measure.name)} BETWEEN {lower} AND {upper}"
        flags[measure.outlier] = f"({is_valid}) IS FALSE"
    return df.withColumns(columns(**flags))


def mask_flagged(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Add ``<measure>_clean_raw``, a copy of the value with flagged outliers set to null."""
    masked_exprs = {
        m.masked: f"if({quoted(m.outlier)}, NULL, {quoted(m.name)})"
        for m in spec.measures
    }
    return df.withColumns(columns(**masked_exprs))


def mask_outliers(df: DataFrame, spec: SeriesSpec, split: bool = False) -> DataFrame:
    """Add quartiles, fences, outlier flags and masked values. Expects one reading per slot."""
    return mask_flagged(
        flag_outliers(add_fences(attach_quartiles(df, spec, split), spec), spec), spec
    )
