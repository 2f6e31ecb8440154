"""Check that the approximate jobs stay within their stated error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import DataFrame

from fleet_telemetry.analytics import sketches
from fleet_telemetry.functions.time import instant
from fleet_telemetry.turbines_sql import WITH_CLEANED
from tests.support import START_TIME, run_sql


@pytest.fixture(params=["odd_fleet", "fleet", "empty_fleet"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(table):
    """Return a dict mapping each row's first two columns to its remaining values."""
    rows = (
        table.collect()
        if isinstance(table, DataFrame)
        else [tuple(row.values()) for row in table.to_pylist()]
    )
    return {tuple(row[:2]): row[2:] for row in rows}


def assert_within_rank_error(estimate, sorted_values, probability):
    target_rank = math.ceil(probability * len(sorted_values))
    tolerance = math.ceil(len(sorted_values) / 10_000) + 1
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_turbine_quantiles(spark, data_dir):
    query = f"""{WITH_CLEANED}
        SELECT turbine_id, name, list(value ORDER BY value)
        FROM (UNPIVOT survivors ON wind_speed, power_output) WHERE isfinite(value) GROUP BY ALL"""
    exact = index_by_key(run_sql(query, data_dir))
    approx = index_by_key(sketches.approx_turbine_quantiles(spark, data_dir))
    assert approx.keys() == exact.keys()
    for key, (sorted_values,) in exact.items():
        count, *estimates = approx[key]
        assert count == len(sorted_values)
        for estimate, probability in zip(estimates, (0.25, 0.5, 0.75)):
            assert_within_rank_error(estimate, sorted_values, probability)


def test_turbine_quantiles_when_history_triggers_sketch_compression(spark):
    size = 600_011
    readings_df = spark.range(size).selectExpr(
        "1L AS turbine_id",
        f"{instant(START_TIME)} + INTERVAL 1 SECOND * id AS reading_time",
        "id AS ingest_seq",
        "double(id) AS wind_speed",
        f"double(id * 7919 % {size}) AS power_output",
    )
    for _, *estimates in index_by_key(
        sketches.estimate_quartiles(readings_df)
    ).values():
        for estimate, probability in zip(estimates, (0.25, 0.5, 0.75)):
            assert_within_rank_error(estimate, range(size), probability)


def test_power_bands(spark, data_dir):
    query = f"""{WITH_CLEANED},
        measured AS (SELECT event_date, power_output_clean_raw AS mw FROM cleaned WHERE mw IS NOT NULL),
        periods AS (
            SELECT unnest(['day', 'month', 'all']) AS grain, mw, unnest(
                [event_date, date_trunc('month', event_date)::DATE, (SELECT min(event_date) FROM measured)]) AS start
            FROM measured
        )
        SELECT grain, start, count(*), quantile_disc(mw, [0.04, 0.49, 0.94]), quantile_disc(mw, [0.06, 0.51, 0.96])
        FROM periods GROUP BY ALL"""
    exact = index_by_key(run_sql(query, data_dir))
    approx = index_by_key(sketches.approx_fleet_power_bands(spark, data_dir))
    assert approx.keys() == exact.keys()
    for key, (count, lower_bounds, upper_bounds) in exact.items():
        assert approx[key][0] == count
        assert all(
            low <= estimate <= high
            for low, estimate, high in zip(lower_bounds, approx[key][1:], upper_bounds)
        )


def test_coverage_counts(spark, data_dir):
    query = f"""{WITH_CLEANED}
        SELECT grain, date_trunc(grain, reading_time)::DATE, count(*), count(DISTINCT turbine_id),
            count(DISTINCT (turbine_id, reading_time))
        FROM keyed, (VALUES ('day'), ('week')) grains(grain) GROUP BY ALL"""
    exact = index_by_key(run_sql(query, data_dir))
    approx = index_by_key(sketches.approx_coverage_counts(spark, data_dir))
    assert approx.keys() == exact.keys()
    for key, (row_count, *distinct_counts) in exact.items():
        assert approx[key][0] == row_count
        assert list(approx[key][1:]) == pytest.approx(distinct_counts, rel=0.05, abs=2)
