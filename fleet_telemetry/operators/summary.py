"""Summary statistics for a cleaned series, per entity and period."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fleet_telemetry.functions.sql import aliased_columns, quoted, text_literal
from fleet_telemetry.spec import MISSING, Measure, SeriesSpec


def summarise(
    cleaned_df: DataFrame, spec: SeriesSpec, measure: Measure, **extra_aggregates: str
) -> DataFrame:
    """Compute summary statistics and completeness metrics for a measure's final values, per period and entity.

    The statistics include imputed values. A received row counts as observed even if its values were invalid.
    Any ``extra_aggregates`` are computed in the same pass.
    """
    value = quoted(measure.final)
    observed_count = f"count_if(NOT {MISSING})"
    aggregates = aliased_columns(
        min_value=f"min({value})",
        max_value=f"max({value})",
        avg_value=f"avg({value})",
        stddev_value=f"stddev_samp({value})",
        expected_count="count(*)",
        observed_count=observed_count,
        imputed_count=f"count_if({quoted(measure.imputed)})",
        outlier_count=f"count_if({quoted(measure.outlier)})",
        completeness_pct=f"round({observed_count} * 100 / count(*), 2)",
        **extra_aggregates,
    )
    return cleaned_df.groupBy(spec.period, *spec.entity).agg(*aggregates)


def measure_struct_array(
    measures: Sequence[Measure], get_fields: Callable[[Measure], dict[str, str]]
) -> str:
    """Return a SQL array for ``inline``, with one struct per measure holding ``measure_name`` and the given fields."""

    def build_struct(measure: Measure) -> str:
        field_exprs = {
            "measure_name": text_literal(measure.name),
            **get_fields(measure),
        }
        return f"struct({', '.join(f'{expr} AS {quoted(name)}' for name, expr in field_exprs.items())})"

    return f"array({', '.join(map(build_struct, measures))})"


def aggregate_by_measure(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    get_aggregates: Callable[[Measure], dict[str, str]],
) -> DataFrame:
    """Aggregate all measures in one pass, then unpivot to one row per key and ``measure_name``."""
    wide_df = df.groupBy(*keys).agg(
        *aliased_columns(_measures=measure_struct_array(measures, get_aggregates))
    )
    return wide_df.selectExpr(*map(quoted, keys), "inline(_measures)")
