"""Site wind is estimated within each partition, and results are unchanged when a site spans several tasks."""

from fleet_telemetry.models import wind
from fleet_telemetry.sources.scratch import materialize
from fleet_telemetry.turbines import clean_turbines
from tests.support import assert_same_rows, create_df, make_reading, create_readings_df


def test_only_large_site_aggregates_are_joined_back(spark, monkeypatch):
    site_hour_counts = []
    original_join_lookup = wind.join_lookup

    def spy_join_lookup(df, lookup, keys):
        if keys == ["site_id", "reading_time"]:
            site_hour_counts.append(lookup.count())
        return original_join_lookup(df, lookup, keys)

    monkeypatch.setattr(wind, "join_lookup", spy_join_lookup)
    rows = [
        make_reading(turbine, offset, speed=5.0 + offset % 4 + turbine * offset % 3)
        for turbine in range(9)
        for offset in range(12)
    ]
    cleaned_df = materialize(clean_turbines(create_readings_df(spark, rows)))
    register_df = create_df(
        spark,
        list(enumerate([1, 1, 1, 1, 1, 2, 2, None])),
        "turbine_id bigint, site_id bigint",
    )
    holdout_condition = "hour(reading_time) = turbine_id"
    baseline_df = wind.estimate_wind(cleaned_df, register_df, holdout_condition)
    assert site_hour_counts == [0] and baseline_df.count() == 9

    monkeypatch.setattr(wind, "_TURBINES_PER_BLOCK", 2)
    assert_same_rows(
        wind.estimate_wind(cleaned_df, register_df, holdout_condition), baseline_df
    )
    assert site_hour_counts == [0, 12]
