"""Check the distributed operators against brute-force reference results."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, collect_list, count_distinct

from fleet_telemetry.functions.time import (
    EPOCH,
    HOUR,
    floor_time,
    instant,
    steps_since_epoch,
)
from fleet_telemetry.operators.bitsets import find_missing_numbers, pack_bits
from fleet_telemetry.operators.changes import find_changed_dates
from fleet_telemetry.operators.components import connected_components
from fleet_telemetry.operators.joins import join_lookup, salted_join
from fleet_telemetry.operators.quantiles import bounded_quantiles, exact_quantiles
from fleet_telemetry.operators.runs import merge_spans
from fleet_telemetry.operators.spatial import find_pairs_within_radius
from fleet_telemetry.settings import BROADCAST_BYTES
from tests.support import (
    assert_same_rows,
    create_df,
    hour,
    get_physical_plan,
    settings,
    values,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: half the rows are exact duplicates with key 0, and a sixth have a null key."""
    key_expr = "CASE WHEN id < 600 THEN 0 WHEN id >= 800 THEN id END AS k"
    return spark.range(0, 1200, numPartitions=24).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, skewed, tight_limits, how):
    lookup_df = spark.range(0, 1000, 2).selectExpr(
        "int(id) AS k", "string(id) AS label"
    )
    assert_same_rows(
        join_lookup(skewed, lookup_df, ["k"], how), skewed.join(lookup_df, "k", how)
    )


def test_salted_join_spreads_duplicates_and_null_keys_across_partitions(
    spark, skewed, tight_limits
):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = salted_join(skewed, spark.range(5).toDF("k"), ["k"]).selectExpr(
            "k", "spark_partition_id() AS task"
        )
        partition_counts = dict(
            joined_df.groupBy("k").agg(count_distinct("task")).collect()
        )
    assert partition_counts[0] > 2 and partition_counts[None] > 1


def test_lookup_is_broadcast_only_below_size_threshold(spark, skewed):
    def is_lookup_broadcast(label_length):
        lookup_df = spark.range(10).selectExpr(
            "id AS k", f"repeat('x', {label_length}) AS label"
        )
        return "SortMergeJoin" not in get_physical_plan(
            join_lookup(skewed, lookup_df, ["k"])
        )

    with settings(
        spark, {BROADCAST_BYTES: 1000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert is_lookup_broadcast(10) and not is_lookup_broadcast(1000)


def test_exact_quantiles_for_groups_spanning_many_range_partitions(spark):
    rng = random.Random(1)
    groups = {
        "wide": [rng.gauss(0, 1) for _ in range(3000)],
        "tied": [float(rng.randrange(3)) for _ in range(500)],
        "hundred": [float(number) for number in range(100)],
        "single": [4.0],
    }
    rows = [
        (name, value) for name, members in groups.items() for value in [*members, None]
    ] + [("empty", None)]
    percentiles = (0, 7, 50, 95, 100)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        probabilities = {
            f"p{percentile}": percentile / 100 for percentile in percentiles
        }
        actual = exact_quantiles(
            create_df(spark, rows, "name string, x double"),
            ["name"],
            "x",
            probabilities,
        ).collect()
    assert {row.name: list(row[1:]) for row in actual} == {
        name: [
            len(members),
            *[
                sorted(members)[max(-(-percentile * len(members) // 100), 1) - 1]
                for percentile in percentiles
            ],
        ]
        for name, members in groups.items()
    }


def test_bounded_quantiles_are_exact_for_decades_of_hourly_data(spark):
    size = 262_147
    permuted_df = spark.range(0, size, numPartitions=7).selectExpr(
        f"id * 7919 % {size} + 1 AS rank"
    )
    actual = permuted_df.selectExpr(
        bounded_quantiles("rank", (0.25, 0.5, 0.75))
    ).first()[0]
    assert actual == [
        math.ceil(size * probability) for probability in (0.25, 0.5, 0.75)
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(120)] + [
        (200, node) for node in range(201, 260)
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)] + [
        (500, 500)
    ]
    expected = {}
    for a, b in edges:
        merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
        expected.update(dict.fromkeys(merged, merged))

    by_component = connected_components(
        create_df(spark, edges, "a bigint, b bigint")
    ).groupBy("component")
    actual = {
        frozenset(row[1]) for row in by_component.agg(collect_list("node")).collect()
    }
    assert actual == {members for members in expected.values() if len(members) > 1}


def test_finds_pairs_within_radius_with_sharded_cells(spark, tight_limits):
    rng = random.Random(3)
    points = [
        (point_id, rng.randrange(2), rng.randrange(-20, 20), rng.randrange(-20, 20))
        for point_id in range(150)
    ]
    points_with_nulls = [(150, None, 0, 0), (151, 0, None, 0)]
    pairs_df = find_pairs_within_radius(
        create_df(spark, points + points_with_nulls, "id int, area int, x int, y int"),
        "id",
        ["area"],
        "x",
        "y",
        5,
    )
    assert values(pairs_df, "id", "neighbour") == [
        (a[0], b[0])
        for a, b in product(points, points)
        if a[1] == b[1] and math.dist(a[2:], b[2:]) <= 5
    ]


def test_bitsets_count_distinct_numbers_and_find_missing_numbers(spark):
    numbers_by_key = {
        1: [*range(200), 5, 5],
        2: [63, 64, 255, 299],
        3: [-1],
        4: [-(2**63), -65, 130, 300, 2**63 - 1],
    }
    df = create_df(
        spark,
        [
            (key, number)
            for key, numbers in numbers_by_key.items()
            for number in numbers
        ],
        "id int, n bigint",
    )
    bitsets_df = pack_bits(df, ["id"], "n")
    counts_df = bitsets_df.groupBy("id").agg(F.sum(bit_count("bits")))
    assert dict(counts_df.collect()) == {
        key: len(set(numbers)) for key, numbers in numbers_by_key.items()
    }
    assert values(find_missing_numbers(bitsets_df, ["id"], 300, "n"), "id", "n") == [
        (key, number)
        for key, numbers in numbers_by_key.items()
        for number in range(300)
        if number not in numbers
    ]


def test_merge_spans_handles_nested_intervals(spark):
    spans = [
        (1, hour(start), hour(end))
        for start, end in ((0, 20), (2, 3), (10, 11), (23, 24), (27.5, 28))
    ]
    spans_df = create_df(
        spark, spans, "id int, first_time timestamp_ntz, last_time timestamp_ntz"
    )
    merged_df = merge_spans(spans_df, ["id"], timedelta(hours=3))
    assert values(merged_df, "first_time", "last_time") == [
        (hour(0), hour(24)),
        (hour(27.5), hour(28)),
    ]


def test_find_changed_dates_detects_moved_nulls_and_duplicate_rows(spark):
    days = [date(2024, 1, day) for day in range(1, 5)]
    before = [(days[0], 1, 2), (days[0], 3, 4), (days[1], None, 1), (days[2], 5, 5)]
    after = [
        (days[0], 3, 4),
        (days[0], 1, 2),
        (days[1], 1, None),
        *[(days[2], 5, 5)] * 3,
        (days[3], 0, 0),
    ]
    snapshots = (
        create_df(spark, rows, "day date, a int, b int") for rows in (before, after)
    )
    assert find_changed_dates(*snapshots, "day") == days[1:]


@pytest.mark.parametrize(
    "moment",
    [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 999_999)],
)
def test_time_arithmetic_in_dst_gap_and_before_epoch(spark, moment):
    time_expr = instant(moment)
    floored, epoch_hours = (
        spark.range(1)
        .selectExpr(floor_time(time_expr, HOUR), steps_since_epoch(time_expr, HOUR))
        .first()
    )
    assert (
        floored
        == moment.replace(minute=0, second=0, microsecond=0)
        == EPOCH + epoch_hours * HOUR
    )
