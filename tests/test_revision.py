"""Check that an incremental load cleans exactly the turbine-days it can affect and matches a full refresh."""

import pytest

from fleet_telemetry.plans.incremental import HISTORY_TABLE, store_revision
from fleet_telemetry.plans.ledger import revising
from fleet_telemetry.turbines import CLEANED_TABLE, clean_turbines
from tests.support import assert_same_rows, make_reading, create_readings_df, values


@pytest.fixture
def absorb(spark, warehouse):
    """Return a function that loads a batch and returns the (turbine, day of month) pairs cleaned for it."""
    loaded_rows = []

    def load_batch(rows):
        loaded_rows.extend(rows)
        with revising(
            warehouse, HISTORY_TABLE, create_readings_df(spark, rows), 2.0, 1.5
        ) as revision:
            store_revision(warehouse, CLEANED_TABLE, revision.cleaned, revision)
        expected_df = clean_turbines(create_readings_df(spark, loaded_rows))
        assert_same_rows(
            warehouse.read(CLEANED_TABLE).select(*expected_df.columns), expected_df
        )
        cleaned_days_df = revision.cleaned.selectExpr(
            "turbine_id", "day(event_date) AS day"
        ).distinct()
        return set(values(cleaned_days_df, "turbine_id", "day"))

    return load_batch


def test_new_day_reprocesses_only_past_days_whose_flags_or_fallbacks_change(absorb):
    (
        unchanged,
        wider_bounds,
        narrower_bounds,
        new_median,
        first_direction,
        late_direction,
        new_turbine,
    ) = turbines = range(7)
    absorb(
        [make_reading(unchanged, offset) for offset in (0, 71)]
        + [
            make_reading(wider_bounds, offset, power=9.0 if offset == 24 else 2.0)
            for offset in (0, 1, 24, 25, 48)
        ]
        + [
            make_reading(narrower_bounds, offset, power=3.0 if offset < 2 else 2.0)
            for offset in (0, 1, 24, 48)
        ]
        + [
            make_reading(new_median, offset, power=power)
            for offset, power in ((0, 2.0), (1, 2.0), (48, 3.0))
        ]
        + [
            make_reading(first_direction, 0, direction=None),
            make_reading(late_direction, 0),
            make_reading(late_direction, 48),
        ]
    )
    cleaned_days = absorb(
        [
            make_reading(unchanged, 72),
            make_reading(new_median, 72, power=3.0),
            make_reading(new_median, 73, power=3.0),
        ]
        + [make_reading(wider_bounds, 72 + offset, power=9.0) for offset in range(2)]
        + [make_reading(narrower_bounds, 72 + offset) for offset in range(6)]
        + [
            make_reading(first_direction, 80),
            make_reading(late_direction, 5, direction=7),
            make_reading(new_turbine, 72.5),
        ]
    )
    changed_days = {
        (wider_bounds, 2),
        (narrower_bounds, 1),
        (new_median, 2),
        (late_direction, 1),
        (late_direction, 2),
    }
    backfilled_days = {
        (turbine, day)
        for turbine in (first_direction, new_turbine)
        for day in (1, 2, 3)
    }
    assert (
        cleaned_days
        == {(turbine, 4) for turbine in turbines} | changed_days | backfilled_days
    )


def test_superseded_reading_is_removed_from_counts_and_replay_is_not_duplicated(
    absorb, warehouse
):
    first_batch = [
        make_reading(1, 0, power=1.0, seq=5),
        make_reading(1, 48, power=3.0, seq=6),
        make_reading(2, 48, seq=7),
    ]
    absorb(first_batch)
    assert absorb([first_batch[0], make_reading(1, 0, power=4.0, seq=1)]) == {
        (1, 1),
        (1, 2),
    }
    assert values(warehouse.read(HISTORY_TABLE), "ingest_seq") == [1, 5, 6, 7]
