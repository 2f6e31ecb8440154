"""Z-score anomaly detection against peer group baselines. Anomalous rows are flagged, never dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

from fleet_telemetry.functions.numeric import EPSILON
from fleet_telemetry.functions.sql import columns, double, aliased_columns, quoted
from fleet_telemetry.operators.joins import join_by_date, join_lookup
from fleet_telemetry.sources.scratch import materialize

DEFAULT_THRESHOLD = 2.0


def peer_baseline(df: DataFrame, peer_keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``peer_count``, ``peer_mean`` and sample ``peer_stddev`` per group, ignoring null values."""
    value_col = quoted(value_col)
    return df.groupBy(*peer_keys).agg(
        *aliased_columns(
            peer_count=f"count({value_col})",
            peer_mean=f"avg({value_col})",
            peer_stddev=f"stddev_samp({value_col})",
        )
    )


def attach_peer_baseline(
    df: DataFrame, peer_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each row's peer group baseline, which includes the row itself and is null if a group key is null.

    A group can span the whole fleet, so this aggregates and joins back instead of using a window.
    """
    df = materialize(df)
    baseline_df = peer_baseline(df, peer_keys, value_col)
    if len(peer_keys) == 1 and isinstance(df.schema[peer_keys[0]].dataType, DateType):
        return join_by_date(df, baseline_df, peer_keys[0])
    return join_lookup(df, baseline_df, peer_keys)


def attach_leave_one_out_baseline(
    df: DataFrame, peer_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add a baseline computed from the other rows in each row's group. Values and group keys must not be null.

    Each row's contribution is subtracted from the group totals, which avoids a pairwise self-join. When one row
    accounts for nearly all of a group's variance, that subtraction suffers catastrophic cancellation. A group
    has at most one such row, and its baseline is recomputed directly from the remaining rows.
    """
    flagged_df = (
        attach_peer_baseline(df, peer_keys, value_col)
        .withColumns(
            columns(_others="peer_count - 1", _gap=f"{quoted(value_col)} - peer_mean")
        )
        .withColumns(
            columns(
                _squares="pow(peer_stddev, 2) * _others",
                _own="try_divide(pow(_gap, 2) * peer_count, _others)",
            )
        )
        .withColumns(
            columns(
                _dominates=f"_others > 1 AND peer_stddev > {EPSILON} AND _own > 0.99 * _squares"
            )
        )
    )
    non_dominant_value = f"if(_dominates, NULL, {quoted(value_col)})"
    recomputed_df = flagged_df.groupBy(*peer_keys).agg(
        *aliased_columns(
            _needed="bool_or(_dominates)",
            _mean=f"avg({non_dominant_value})",
            _stddev=f"stddev_samp({non_dominant_value})",
        )
    )
    baseline_cols = aliased_columns(
        peer_count="_others",
        peer_mean="if(_dominates, _mean, peer_mean - try_divide(_gap, _others))",
        peer_stddev="""CASE WHEN _dominates THEN _stddev
            WHEN _others > 1 THEN sqrt(greatest(_squares - _own, 0) / (_others - 1)) END""",
    )
    return join_lookup(flagged_df, recomputed_df.filter("_needed"), peer_keys).select(
        *df.columns, *baseline_cols
    )


def z_score(value: str, mean: str = "peer_mean", stddev: str = "peer_stddev") -> str:
    """Return a SQL expression for the z-score, which is 0 when ``stddev`` is null or zero."""
    return f"if({stddev} > {EPSILON}, ({value} - {mean}) / {stddev}, 0D)"


def sigma_bounds(
    threshold: float | str, mean: str = "peer_mean", stddev: str = "peer_stddev"
) -> tuple[str, str]:
    """Return SQL expressions for the bounds ``threshold`` standard deviations below and above the mean.

    Both are null if ``stddev`` is null. ``threshold`` is a number, or a SQL expression if it varies by row.
    """
    if not isinstance(threshold, str):
        if not threshold >= 0:
            raise ValueError(f"threshold must not be negative, got {threshold}")
        threshold = double(threshold)
    return f"({mean} - {threshold} * {stddev})", f"({mean} + {threshold} * {stddev})"


def is_outside(
    value: str,
    threshold: float | str,
    mean: str = "peer_mean",
    stddev: str = "peer_stddev",
) -> str:
    """Return a SQL predicate for values strictly outside the bounds; false when ``stddev`` is null or zero."""
    lower, upper = sigma_bounds(threshold, mean, stddev)
    return f"if({stddev} > {EPSILON}, {value} NOT BETWEEN {lower} AND {upper}, false)"


def add_scores(
    df: DataFrame,
    value_col: str,
    threshold: float,
    mean: str = "peer_mean",
    stddev: str = "peer_stddev",
) -> DataFrame:
    """Add ``z_score`` and ``is_anomaly`` for ``value_col``. Requires the baseline columns."""
    value_col = quoted(value_col)
    return df.withColumns(
        columns(
            z_score=z_score(value_col, mean, stddev),
            is_anomaly=is_outside(value_col, threshold, mean, stddev),
        )
    )


def score_against_peers(
    df: DataFrame,
    peer_keys: Sequence[str],
    value_col: str = "avg_value",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add the peer baseline, ``lower_bound``, ``upper_bound``, ``z_score`` and ``is_anomaly``.

    The score and flag are null for a null value in a group with non-zero variance. Because each row is included in
    its own baseline, a group of five or fewer rows cannot produce an anomaly at two standard deviations.
    """
    lower, upper = sigma_bounds(threshold)
    with_bounds_df = attach_peer_baseline(df, peer_keys, value_col).withColumns(
        columns(lower_bound=lower, upper_bound=upper)
    )
    return add_scores(with_bounds_df, value_col, threshold)
