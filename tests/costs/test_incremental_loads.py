"""An incremental load shuffles only incoming rows and avoids redundant scans of both incoming and stored data."""

from fleet_telemetry.operators.revision import limits
from fleet_telemetry.plans.incremental import HISTORY_TABLE, absorb_load
from fleet_telemetry.turbines import (
    CLEANED_TABLE,
    READINGS,
    SUMMARY_TABLE,
    clean_turbines,
    score_readings,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    make_reading,
    create_readings_df,
)


def test_stored_rows_and_value_counts_are_not_shuffled(spark, warehouse, plans):
    for rows in (
        [make_reading(1, 0), make_reading(2, 30)],
        [make_reading(1, 3, power=3.0)],
    ):
        absorb_load(warehouse, create_readings_df(spark, rows))
    assert warehouse.read(CLEANED_TABLE).count() == 62
    assert (
        "Exchange hashpartitioning" not in plans[CLEANED_TABLE] + plans[HISTORY_TABLE]
    )
    assert "Exchange" not in get_physical_plan(
        limits(warehouse.read(f"{HISTORY_TABLE}_value_counts"), READINGS)
    )


def test_incremental_load_and_affected_stored_rows_are_scanned_once(
    warehouse, landed, scans
):
    absorb_load(
        warehouse,
        landed(
            [
                make_reading(1, offset, power=9.0 if offset == 23 else 2.0)
                for offset in range(20, 25)
            ]
        ),
    )
    assert scans()[CLEANED_TABLE] == 0

    absorb_load(
        warehouse, landed([make_reading(1, offset, power=9.0) for offset in (25, 26)])
    )
    scan_counts = scans()
    assert scan_counts["landed"] == scan_counts[CLEANED_TABLE] == 1
    assert (
        scan_counts[HISTORY_TABLE] == 2
    ), "one scan for the readings that the load meets, one for the stale days"
    assert (
        get_physical_plan(
            limits(warehouse.read(f"{HISTORY_TABLE}_value_counts"), READINGS)
        ).count("Sort [")
        == 1
    )
    assert warehouse.read(CLEANED_TABLE).filter("power_output_outlier").isEmpty()


def test_edge_case_loads_match_full_refresh_and_skip_unchanged_partitions(
    spark, warehouse
):
    def list_first_partition_files():
        paths = (
            path
            for table in (CLEANED_TABLE, SUMMARY_TABLE)
            for path in warehouse.read(table).inputFiles()
        )
        return {path for path in paths if "=2024-03-01" in path}

    initial_rows = [
        make_reading(1, offset, power=9.0, seq=offset) for offset in range(23, 28)
    ]
    initial_rows += [
        make_reading(2, 23, None, None, None, seq=1),
        make_reading(3, 24, seq=2),
    ]
    absorb_load(warehouse, create_readings_df(spark, initial_rows))
    files_before = list_first_partition_files()

    edge_cases = [
        initial_rows[0],
        initial_rows[-2],
        make_reading(None, 3, seq=3),
        make_reading(4, None, seq=4),
        make_reading(3, 23.5, seq=5),
    ]
    edge_cases += [make_reading(3, 30, power=float("nan"), seq=6)] * 2
    for rows in (edge_cases, []):
        absorb_load(warehouse, create_readings_df(spark, rows))

    combined_df = create_readings_df(spark, initial_rows + edge_cases)
    for table, expected_df in (
        (CLEANED_TABLE, clean_turbines(combined_df)),
        (SUMMARY_TABLE, score_readings(combined_df)),
    ):
        assert_same_rows(
            warehouse.read(table).select(*expected_df.columns), expected_df
        )
    assert list_first_partition_files() == files_before != set()
