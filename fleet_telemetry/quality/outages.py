"""Missing-data analysis: outage detection, work order coverage and in-service completeness."""

from pyspark.sql import DataFrame, SparkSession

from fleet_telemetry.functions.numeric import sum_or_zero
from fleet_telemetry.functions.sql import columns, aliased_columns
from fleet_telemetry.functions.time import EPOCH, HOUR, is_aligned
from fleet_telemetry.operators.bitsets import find_missing_numbers, pack_bits
from fleet_telemetry.operators.grid import Grid, infer_grid, get_time_bounds
from fleet_telemetry.operators.keys import require_keys
from fleet_telemetry.operators.runs import aggregate_runs
from fleet_telemetry.sources.dataset import load, load_readings
from fleet_telemetry.turbines import READINGS, load_asset_register, valid_orders

_SLOTS_PER_BLOCK = 24


def find_outages(readings: DataFrame) -> DataFrame:
    """Return each turbine's runs of missing hours, labelled by whether they touch the start or end of the grid."""
    grid = infer_grid(readings, READINGS)
    placement = f"""CASE
        WHEN missing_hours = {grid.slot_count} THEN 'whole'
        WHEN first_slot = 0 THEN 'leading'
        WHEN last_slot = {grid.last_slot} THEN 'trailing'
        ELSE 'inner' END"""
    return (
        _find_missing_runs(readings, grid)
        .withColumns(columns(outage_end=grid.time_of("last_slot"), placement=placement))
        .select(
            "turbine_id", "outage_start", "outage_end", "missing_hours", "placement"
        )
    )


def match_outages_to_work_orders(
    readings: DataFrame, work_orders: DataFrame
) -> DataFrame:
    """Return, per outage, the hours covered by its turbine's work orders, the order count and the lowest order ID.

    Orders that cover the same slots are pre-aggregated. Both sides are then split into one-day blocks and joined
    on turbine and block, so an outage is only compared with orders in the same blocks. Covered hours are stored
    as a bitmask per block, so overlapping orders are not double-counted.
    """
    grid = infer_grid(readings, READINGS)
    work_slots = aliased_columns(
        work_from=f"greatest({grid.first_slot_from('started_at')}, 0)",
        work_to=f"least({grid.first_slot_from('ended_at')} - 1, {grid.last_slot})",
    )
    order_intervals = (
        valid_orders(work_orders)
        .groupBy("turbine_id", *work_slots)
        .agg(*aliased_columns(orders="count(*)", lowest_id="min(work_order_id)"))
        .filter("work_from <= work_to")
    )
    # Overlap bounds are relative to the block start. An order is counted only in the block where its overlap begins.
    overlap_columns = columns(
        meets="work_from <= last_slot AND work_to >= first_slot",
        begins=f"greatest(first_slot, work_from) - block * {_SLOTS_PER_BLOCK}",
        ends=f"least(last_slot, work_to) - block * {_SLOTS_PER_BLOCK}",
    )
    overlap_mask = f"(2 << int(least(ends, {_SLOTS_PER_BLOCK - 1}))) - (1 << int(greatest(begins, 0)))"
    block_aggs = aliased_columns(
        covered=f"bit_count(bit_or(if(meets, {overlap_mask}, 0)))",
        orders="sum(orders) FILTER (WHERE meets AND begins >= 0)",
        lowest_id="min(lowest_id) FILTER (WHERE meets)",
    )
    outage_keys = ["turbine_id", "outage_start", "missing_hours"]
    return (
        _explode_into_blocks(
            _find_missing_runs(readings, grid), "first_slot", "last_slot"
        )
        .join(
            _explode_into_blocks(order_intervals, "work_from", "work_to"),
            ["turbine_id", "block"],
            "left",
        )
        .withColumns(overlap_columns)
        .groupBy(*outage_keys, "block")
        .agg(*block_aggs)
        .groupBy(*outage_keys)
        .agg(
            *aliased_columns(
                covered_hours="sum(covered)",
                order_count=sum_or_zero("orders"),
                first_work_order_id="min(lowest_id)",
            )
        )
    )


def completeness_in_service(
    readings: DataFrame, asset_register: DataFrame
) -> DataFrame:
    """Compare each turbine's observed on-the-hour readings with those expected from the asset register.

    Expected hours are calculated from the service dates without building a grid. Each day's reported hours
    are aggregated into a bitmask, which deduplicates them before the shuffle.
    """
    first_time, last_time = get_time_bounds(readings, READINGS).collect()[0]
    first_hour, last_hour = (
        (-((EPOCH - first_time) // HOUR), (last_time - EPOCH) // HOUR)
        if first_time
        else (1, 0)
    )
    expected_ranges = asset_register.selectExpr(
        "turbine_id",
        f"greatest(unix_date(in_service_from) * 24L, {first_hour}) AS due_from",
        f"least(unix_date(in_service_to) * 24L + 23, {last_hour}) AS due_to",
    )
    hour_bit = f"if({is_aligned('reading_time', HOUR)}, 1 << hour(reading_time), 0)"
    daily_hours = (
        require_keys(readings, READINGS)
        .groupBy(
            "turbine_id",
            *aliased_columns(day_start="unix_date(date(reading_time)) * 24L"),
        )
        .agg(*aliased_columns(hours=f"bit_count(bit_or({hour_bit}))"))
    )

    expected_hours = "greatest(max(due_to - due_from + 1), 0)"
    observed_hours = sum_or_zero(
        "if(day_start <= due_to AND day_start + 23 >= due_from, hours, 0)"
    )
    metrics = aliased_columns(
        expected_hours=expected_hours,
        observed_hours=observed_hours,
        unexpected_hours=f"{sum_or_zero('hours')} - {observed_hours}",
        completeness=f"try_divide({observed_hours}, {expected_hours})",
        status="""CASE
            WHEN count(due_from) = 0 THEN 'unregistered' WHEN count(hours) = 0 THEN 'silent' ELSE 'reporting' END""",
    )
    return (
        daily_hours.join(expected_ranges, "turbine_id", "full")
        .groupBy("turbine_id")
        .agg(*metrics)
    )


def outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive missing turbine-hours into outages with a start, end and duration."""
    return find_outages(load_readings(spark, data_dir))


def explain_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each outage is covered by maintenance work on its turbine."""
    return match_outages_to_work_orders(
        load_readings(spark, data_dir), load(spark, data_dir, "work_orders")
    )


def service_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness against the asset register.

    Turbines without readings are included, and out-of-service hours do not count as gaps.
    """
    return completeness_in_service(
        load_readings(spark, data_dir), load_asset_register(spark, data_dir)
    )


def _find_missing_runs(readings: DataFrame, grid: Grid) -> DataFrame:
    """Return each turbine's runs of consecutive missing slots.

    Only presence matters, so each reading is shuffled as a single bit and only missing hours are expanded into rows.
    """
    slots = require_keys(readings, READINGS).selectExpr(
        "turbine_id", f"{grid.slot_of('reading_time')} AS slot"
    )
    return aggregate_runs(
        find_missing_numbers(
            pack_bits(slots, ["turbine_id"], "slot"),
            ["turbine_id"],
            grid.slot_count,
            "slot",
        ),
        ["turbine_id"],
        "slot",
        outage_start=grid.time_of("min(slot)"),
        missing_hours="count(*)",
        first_slot="min(slot)",
        last_slot="max(slot)",
    )


def _explode_into_blocks(
    intervals: DataFrame, first_slot: str, last_slot: str
) -> DataFrame:
    return intervals.selectExpr(
        "*",
        f"explode(sequence({first_slot} div {_SLOTS_PER_BLOCK}, {last_slot} div {_SLOTS_PER_BLOCK})) AS block",
    )
