"""Unit tests for the cleaning rules, plus a property-based test against a pure Python reference implementation."""

import math
from dataclasses import replace
from datetime import date, timedelta

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.sql.functions import col

from fleet_telemetry import (
    Measure,
    SeriesSpec,
    clean,
    clean_turbines,
    dedupe,
    restore_gaps,
    summarise_days,
)
from fleet_telemetry.functions.time import instant
from fleet_telemetry.operators.grid import ENTITY_BUCKETS, infer_grid
from fleet_telemetry.plans.refresh_sql import CLEAN_READINGS
from fleet_telemetry.sources.dataset import load_readings
from fleet_telemetry.spec import MISSING
from fleet_telemetry.turbines import (
    INGESTION_COLUMNS,
    DAILY_MEAN_COLUMN,
    DAY_KEY,
    READING_KEY,
    READINGS,
    load_cleaned,
    build_series_spec,
)
from tests.support import (
    START_TIME,
    assert_same_rows,
    create_df,
    hour,
    make_reading,
    create_readings_df,
    run_sql,
    values,
)


def clean_hourly_series(spark, **columns):
    """Build consecutive hourly readings for one turbine from the given values and clean them."""
    rows = [
        make_reading(1, offset, **dict(zip(columns, row_values)))
        for offset, row_values in enumerate(zip(*columns.values()))
    ]
    return clean_turbines(create_readings_df(spark, rows))


def collect_in_time_order(df, *columns):
    return values(df, *columns, by=READING_KEY)


def test_restore_gaps_inserts_flagged_row_for_missing_hour(spark):
    rows = [
        make_reading(turbine, offset)
        for turbine in (1, 2)
        for offset in range(3)
        if (turbine, offset) != (2, 1)
    ]
    gap_filled_df = restore_gaps(create_readings_df(spark, rows), READINGS)
    assert gap_filled_df.count() == 6
    missing_df = gap_filled_df.filter("is_missing_record")
    assert values(missing_df, *READING_KEY, "power_output", "source_file") == [
        (2, hour(1), None, None)
    ]


def test_invalid_values_are_flagged_imputed_and_counted(spark):
    speed = [10.0 + offset % 3 for offset in range(12)]
    direction = list(range(90, 102))
    power = [2.0 + 0.2 * (offset % 3) for offset in range(12)]
    speed[5:7], direction[6], power[5:7] = (100.0, None), 999, (50.0, None)
    cleaned_df = clean_hourly_series(
        spark, speed=speed, direction=direction, power=power
    )

    flag_columns = [
        name for name in cleaned_df.columns if name.endswith(("_outlier", "_imputed"))
    ]
    clean_columns = ["wind_speed_clean", "power_output_clean", "wind_direction_clean"]
    assert collect_in_time_order(cleaned_df, *flag_columns, *clean_columns)[5:7] == [
        (True, True, False, True, True, False, 11.0, 2.2, 95),
        (False, False, True, True, True, True, 11.0, 2.2, 95),
    ]
    summary_row = summarise_days(cleaned_df).drop(*DAY_KEY).first()
    assert list(summary_row) == pytest.approx(
        [2.0, 2.4, 2.2, 0.147710, 12, 12, 2, 1, 100.0], abs=1e-6
    )


@pytest.mark.parametrize(
    ("power", "flagged"),
    [
        ([5.0, 5.0, 5.0, 5.0, 6.0], [4]),
        ([-1.0, 0.0, 10.0, 20.0, 50.0], [0]),
        ([1.0, 2.0, math.nan, math.nan, math.inf, None], [2, 3, 4]),
        ([math.nan, None], [0]),
    ],
    ids=["no spread", "on the fence", "not finite", "nothing finite"],
)
def test_outlier_rule(spark, power, flagged):
    flags = collect_in_time_order(
        clean_hourly_series(spark, power=power), "power_output_outlier"
    )
    assert flags == [offset in flagged for offset in range(len(power))]


def test_imputation_uses_lower_median(spark):
    assert (
        collect_in_time_order(
            clean_hourly_series(spark, power=[1.0, 2.0, 3.0, 4.0, None]),
            "power_output_clean",
        )[-1]
        == 2.0
    )


def test_direction_is_forward_filled_and_backfilled_only_at_start(spark):
    cleaned_df = clean_hourly_series(spark, direction=[None, 10, 360, None, 350])
    assert collect_in_time_order(cleaned_df, "wind_direction_clean") == [
        10,
        10,
        10,
        10,
        350,
    ]


def test_grid_starts_at_earliest_timestamp_unless_bounds_are_given(spark):
    readings_df = create_readings_df(
        spark,
        [
            make_reading(1, 0.25),
            make_reading(1, 1),
            make_reading(1, 2),
            make_reading(1, 2.1),
        ],
    )
    unbounded_df = restore_gaps(readings_df, READINGS)
    assert collect_in_time_order(unbounded_df, "reading_time", MISSING) == [
        (hour(0.25), False),
        (hour(1.25), True),
    ]
    bounded_df = restore_gaps(readings_df, replace(READINGS, bounds=(hour(0), hour(1))))
    assert collect_in_time_order(bounded_df, "reading_time", MISSING) == [
        (hour(0), True),
        (hour(1), False),
    ]


def test_outlier_timestamp_is_logged_unless_excluded_by_bounds(spark, caplog):
    readings_df = create_readings_df(
        spark, [make_reading(1, 0), make_reading(1, 1), make_reading(1, -400_000)]
    )
    assert collect_in_time_order(
        clean_turbines(readings_df, bounds=(hour(0), hour(1))), "reading_time"
    ) == [hour(0), hour(1)]
    assert "stray time" not in caplog.text
    assert infer_grid(readings_df, READINGS).slot_count == 400_002
    assert "stray time" in caplog.text


def test_day_without_readings_falls_back_to_turbine_median(spark):
    rows = [make_reading(1, 22, power=None)] + [
        make_reading(2, 24 + offset, power=1.0 + offset) for offset in range(3)
    ]
    summary_df = summarise_days(clean_turbines(create_readings_df(spark, rows))).filter(
        col("event_date") == START_TIME.date()
    )
    columns = [
        "turbine_id",
        DAILY_MEAN_COLUMN,
        "stddev_power_output_mw",
        "expected_reading_count",
        "completeness_pct",
    ]
    assert values(summary_df, *columns) == [
        (1, None, None, 2, 50.0),
        (2, 2.0, 0.0, 2, 0.0),
    ]


def test_dedupe_keeps_smallest_values_without_sequence_number(spark):
    duplicates = [
        make_reading(1, 0, speed=speed) for speed in (None, math.nan, 9.0, 3.0)
    ]
    duplicates += [make_reading(2, 0, speed=speed) for speed in (None, math.nan)]
    readings_df = create_readings_df(spark, duplicates).drop(*INGESTION_COLUMNS)
    first, second = collect_in_time_order(
        dedupe(readings_df, build_series_spec(readings_df)), "wind_speed"
    )
    assert first == 3.0 and math.isnan(second)


def test_event_date_uses_utc_for_timezone_aware_timestamps(spark):
    times_expr = "explode(array(TIMESTAMP '2024-03-01 23:00:00Z', TIMESTAMP '2024-03-02 00:00:00Z')) AS reading_time"
    cleaned_df = clean_turbines(
        spark.range(1).selectExpr("id AS turbine_id", times_expr, "1D AS power_output")
    )
    assert values(cleaned_df, "reading_time", "event_date") == [
        (hour(23), date(2024, 3, 1)),
        (hour(24), date(2024, 3, 2)),
    ]


def test_cleaning_is_invariant_to_duplicates_and_row_order(spark, odd_fleet):
    readings_df = load_readings(spark, odd_fleet)
    assert_same_rows(
        clean_turbines(readings_df.union(readings_df).repartition(5)),
        clean_turbines(readings_df),
        tolerance=0,
    )


def test_splitting_long_series_matches_reference_sql(spark, odd_fleet, tight_limits):
    assert_same_rows(
        load_cleaned(spark, odd_fleet), run_sql(CLEAN_READINGS, odd_fleet), tolerance=0
    )


def test_deduplicates_when_every_turbine_has_duplicates(spark):
    readings_df = spark.range(9000).selectExpr(
        "id div 3 AS turbine_id",
        f"{instant(START_TIME)} AS reading_time",
        "-id AS ingest_seq",
        "double(id) AS power_output",
    )
    assert len(infer_grid(readings_df, READINGS).crowded) > ENTITY_BUCKETS // 2
    assert collect_in_time_order(clean_turbines(readings_df), "power_output") == list(
        range(2, 9000, 3)
    )


@pytest.mark.parametrize(
    "change",
    [
        {"step": timedelta(0)},
        {"grain": "year"},
        {"entity": "turbine_id"},
        {"bounds": (hour(1), hour(0))},
    ],
)
def test_invalid_spec_raises_value_error(change):
    with pytest.raises(ValueError):
        replace(READINGS, **change)


def quantile(numbers, probability):
    sorted_values = sorted(
        number for number in numbers if number is not None and math.isfinite(number)
    )
    return (
        sorted_values[math.ceil(probability * len(sorted_values)) - 1]
        if sorted_values
        else None
    )


def reference_clean(rows, step_hours):
    """Return each entity's cleaned values in time order, using a valid range of [-10, 40) and an IQR multiplier of 1."""
    hours = range(
        min(row[1] for row in rows), max(row[1] for row in rows) + 1, step_hours
    )
    cleaned_values = []
    for entity in sorted({row[0] for row in rows}):
        first_values = {
            offset: value
            for row_entity, offset, value in reversed(rows)
            if row_entity == entity
        }
        q1, q3 = (
            quantile(map(first_values.get, hours), probability) or 0
            for probability in (0.25, 0.75)
        )
        valid_values = {
            offset: first_values[offset]
            for offset in hours
            if first_values.get(offset) is not None
            and -10 <= first_values[offset] < 40
            and 2 * q1 - q3 <= first_values[offset] <= 2 * q3 - q1
        }
        for offset in hours:
            same_day_values = [
                value
                for other_offset, value in valid_values.items()
                if other_offset // 24 == offset // 24
            ]
            cleaned_values.append(
                valid_values.get(
                    offset, quantile(same_day_values or valid_values.values(), 0.5)
                )
            )
    return cleaned_values


TEMPERATURES = strategies.integers(-15, 45).map(float) | strategies.sampled_from(
    [None, math.nan, -math.inf]
)
ROWS = strategies.tuples(
    strategies.integers(0, 2),
    strategies.integers(0, 20).map(lambda slot: slot * 4),
    TEMPERATURES,
)


@hypothesis_settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(strategies.lists(ROWS, min_size=20, max_size=80))
def test_clean_matches_reference_implementation(spark, rows):
    measure = Measure("air temp", at_least=-10, below=40, iqr_multiplier=1)
    spec = SeriesSpec(
        ("hall name", "probe"),
        "taken at",
        (measure,),
        timedelta(hours=8),
        precedence=("order",),
    )
    probe_rows = [
        ("north", entity, hour(offset), value, order)
        for order, (entity, offset, value) in enumerate(rows)
    ]
    probes_df = create_df(
        spark, probe_rows, "a string, b int, c timestamp_ntz, d double, e int"
    )
    cleaned_df = clean(probes_df.toDF(*spec.key, measure.name, "order"), spec)
    assert values(cleaned_df, measure.final, by=spec.key) == reference_clean(rows, 8)
