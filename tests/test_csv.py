"""Tests for reading CSV files from disk and running a full refresh from them. All file contents are synthetic."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from fleet_telemetry.__main__ import main
from fleet_telemetry.operators.keys import require_keys
from fleet_telemetry.plans.corrections import edit_lines, score_edited_copy
from fleet_telemetry.plans.loading import incremental_file_load
from fleet_telemetry.plans.refresh import (
    OUT_OF_BOUNDS_TABLE,
    ingest_csv_files,
    refresh_from_csv,
)
from fleet_telemetry.quality import recovery
from fleet_telemetry.sources.csv_files import (
    export_csv,
    parse_lines,
    read_export,
    read_feeds,
    restore_files,
)
from fleet_telemetry.sources.dataset import SCHEMAS, load_readings
from fleet_telemetry.sources.lines import read_lines
from fleet_telemetry.streaming.ingest import stream_ingest_csv
from fleet_telemetry.turbines import CLEANED_TABLE, READINGS, SUMMARY_TABLE
from tests.support import (
    CSV_HEADER,
    START_TIME,
    assert_same_rows,
    create_df,
    hour,
    create_csv_lines_df,
    make_reading,
    create_readings_df,
    settings,
    values,
)

TIMESTAMP = "2024-03-01 00:00:00"


def write_fleet_csv(output_dir, days):
    """Write one CSV file for each of eight turbines, with one reading per day. Turbine 0 has zero power output."""
    for turbine in range(8):
        lines = [
            f"2024-03-{day:02} 00:00:00,{turbine},9.5,180,{3.0 if turbine else 0.0}"
            for day in days
        ]
        (output_dir / f"feed {turbine}.csv").write_text("\n".join([CSV_HEADER, *lines]))


def test_malformed_field_becomes_null_and_other_fields_are_kept(spark, tmp_path):
    lines = [
        "",
        CSV_HEADER,
        f"{TIMESTAMP},1,abc,90.5,2.5",
        "  ",
        f"{TIMESTAMP},2,4",
        f"{TIMESTAMP},x,1,1,1",
        f'"{TIMESTAMP}",3,"1,5",7,1e1,9',
    ]
    (tmp_path / "a+b 100%.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "notes.txt").write_text(f"{CSV_HEADER}\n{TIMESTAMP},9,1,1,1")
    df = require_keys(read_feeds(spark, f"{tmp_path}/*.csv"), READINGS)
    assert values(df, *df.columns) == [
        (START_TIME, 1, None, None, 2.5, "a+b 100%.csv"),
        (START_TIME, 2, 4.0, None, None, "a+b 100%.csv"),
        (START_TIME, 3, None, 7, 10.0, "a+b 100%.csv"),
    ]


def test_read_feeds_and_parse_lines_agree_on_malformed_lines(spark, tmp_path):
    malformed_lines = [
        f"{TIMESTAMP},1,5,90,2" + ",0" * 600_000,
        f'{TIMESTAMP},2,5,90,"2',
        "\x00#",
        '"' * 9_999,
    ]
    malformed_lines += [f"{TIMESTAMP},3,{'9' * 9_999}x,\\,2"]
    lines_df = create_csv_lines_df(
        spark, {"a.csv": [CSV_HEADER, *malformed_lines, f"{TIMESTAMP},4,5,90,2"]}
    )
    restore_files(lines_df, str(tmp_path))
    expected = [(1, 5.0, 90), (2, 5.0, 90), (3, None, None), (4, 5.0, 90)]
    for df in (read_feeds(spark, str(tmp_path)), parse_lines(lines_df)):
        assert (
            values(
                require_keys(df, READINGS), "turbine_id", "wind_speed", "wind_direction"
            )
            == expected
        )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 3000)]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    (tmp_path / "short.csv").write_text("only\n")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        actual = values(
            read_lines(spark, str(tmp_path)),
            "line_no",
            "line_text",
            by=["source_file", "line_no"],
        )
    assert actual == [*enumerate(lines, start=1), (1, "only")]


def test_export_round_trip_is_lossless(spark, odd_fleet, tmp_path):
    readings_df = load_readings(spark, odd_fleet)
    export_dir = f"{tmp_path}/copy"
    export_csv(readings_df, export_dir)
    assert_same_rows(
        read_export(spark, export_dir, readings_df.schema), readings_df, tolerance=0
    )


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "keep.csv").write_text(CSV_HEADER)
    with pytest.raises(AnalysisException):
        export_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "keep.csv").exists()


def test_full_refresh_overwrites_previous_run(spark, warehouse, tmp_path):
    write_fleet_csv(tmp_path, [1, 2])
    refresh_from_csv(spark, str(tmp_path), warehouse.database)
    write_fleet_csv(tmp_path, [5])
    result = refresh_from_csv(spark, str(tmp_path), warehouse.database)
    assert (
        warehouse.dates(CLEANED_TABLE)
        == warehouse.dates(SUMMARY_TABLE)
        == [date(2024, 3, 5)]
    )
    assert result.cleaned.count() == result.summary.count() == 8
    assert [anomaly.turbine_id for anomaly in result.anomalies] == [0]


def test_cli_prints_anomalies(warehouse, tmp_path, capsys):
    write_fleet_csv(tmp_path, [1])
    args = ["--input", f"{tmp_path}/*.csv", "--database", warehouse.database]
    main(args)
    assert capsys.readouterr().out.startswith(
        "2024-03-01 turbine 0: 0.000 MW against a fleet mean of 2.625 MW"
    )
    main([*args, "--anomaly-stddev", "3"])
    assert capsys.readouterr().out == "No anomalies.\n"


def test_cli_quarantines_out_of_bounds_timestamps(warehouse, tmp_path):
    write_fleet_csv(tmp_path, [1])
    (tmp_path / "stray.csv").write_text(
        f"{CSV_HEADER}\n1970-01-01 00:00:00,77,1,1,1\n2024-02-29 23:53:00,0,1,1,1"
    )
    main(
        [
            "--input",
            str(tmp_path),
            "--database",
            warehouse.database,
            "--bounds",
            TIMESTAMP,
            "2024-03-01 01:00",
        ]
    )
    assert warehouse.read(CLEANED_TABLE).count() == 8 * 2
    assert values(warehouse.read(OUT_OF_BOUNDS_TABLE), "turbine_id") == [0, 77]


def test_all_loaders_handle_unusual_file_names_and_headers(spark, tmp_path):
    headers = {
        "风电场" * 27 + ".csv": CSV_HEADER,
        "tab@*~.csv": "\t",
        "mark.csv": "\ufeff",
        "_a=b%41.csv": f"{TIMESTAMP},9,9,9,9",
    }
    files = {
        name: [header, f"{TIMESTAMP},1,5,90,2"] for name, header in headers.items()
    }
    create_csv_lines_df(spark, files).write.parquet(f"{tmp_path}/csv_lines.parquet")
    for job in (ingest_csv_files, stream_ingest_csv, incremental_file_load):
        assert values(job(spark, str(tmp_path)), "source_file", "turbine_id") == [
            (name, 1) for name in sorted(files)
        ]


def test_reading_file_splits_drops_only_header_and_keeps_source_path(spark, tmp_path):
    paths = [tmp_path / site / "feed.csv" for site in ("site a", "site b")]
    for path in paths:
        path.parent.mkdir()
        path.write_text(
            " \n" * 2000
            + "\n".join(f"{TIMESTAMP},{turbine},5,90,2" for turbine in range(200))
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        actual = values(
            read_feeds(spark, str(tmp_path), with_path=True),
            "source_path",
            "turbine_id",
        )
    assert [turbine for _, turbine in actual] == [*range(1, 200)] * 2
    assert actual[0][0].endswith(str(paths[0])) and actual[-1][0].endswith(
        str(paths[1])
    )


def create_edits_df(spark, *edits):
    rows = [
        (edit_id, 1, hour(offset), *change, START_TIME, None)
        for edit_id, (offset, *change) in enumerate(edits)
    ]
    return create_df(spark, rows, SCHEMAS["reading_edits"])


def test_edited_copy_loads_as_regular_feed(spark, warehouse, tmp_path):
    edits = [
        (1, "delete", None, None),
        (2, "set", "wind_speed", None),
        (3, "set", "power_output", 99.0),
    ]
    edits += [(4, "set", "wind_direction", 500.0), (5, "set", "wind_speed", -3.0)]
    readings_df = create_readings_df(
        spark, [make_reading(1, offset) for offset in range(12)]
    )
    score_edited_copy(readings_df, create_edits_df(spark, *edits), f"{tmp_path}/copy")
    cleaned_rows = (
        refresh_from_csv(spark, f"{tmp_path}/copy", warehouse.database)
        .cleaned.orderBy("reading_time")
        .collect()
    )
    flag_columns = (
        "is_missing_record",
        "wind_speed_imputed",
        "power_output_outlier",
        "wind_direction_outlier",
    )
    assert [
        [offset for offset, row in enumerate(cleaned_rows) if row[flag]]
        for flag in flag_columns
    ] == [[1], [1, 2, 5], [3], [4]]


def test_edit_lines_changes_only_targeted_fields(spark):
    input_lines = [
        f"{hour(0)},1,h",
        f"{hour(0)},1,5,90,2",
        f'"{hour(1)}",1,"a,""b",90,2,x',
        "",
        f"{hour(2)},1",
        "junk",
    ]
    expected_lines = [
        input_lines[0],
        f'"{hour(1)}",1,"a,""b",,0.1,x',
        "",
        f"{hour(2)},1,,7",
        "junk",
    ]
    updates = [
        (1, "set", "power_output", 0.1),
        (1, "set", "wind_direction", 1.5),
        (2, "set", "wind_direction", 7.0),
    ]
    edits_df = create_edits_df(spark, (0, "delete", None, None), *updates)
    edited_once_df = edit_lines(
        create_csv_lines_df(spark, {"a.csv": input_lines}), edits_df
    )
    for edited_df in (edited_once_df, edit_lines(edited_once_df, edits_df)):
        assert values(edited_df, "line_text", by=["line_no"]) == expected_lines


def test_misparsed_lines_are_recovered_or_corrected_idempotently(
    spark, warehouse, tmp_path
):
    files = {
        "fine.csv": [f"\ufeff{CSV_HEADER}", f"{TIMESTAMP},1,NaN,,2", "junk"],
        "formats.csv": [
            CSV_HEADER,
            "2024-03-01T00:00:00,2,5,90,2",
            f'{TIMESTAMP},3,"5,5",90,2',
        ],
        "headless.csv": [f"\ufeff{TIMESTAMP},4,5,90,2", f"{TIMESTAMP},5,5,90,2"],
        "semicolons.csv": [
            "\ufeff",
            CSV_HEADER.replace(",", ";"),
            f'{TIMESTAMP};6;5,5;90;"2,5"',
        ],
        "swapped.csv": [
            "TIMESTAMP, turbine_id,power_output,wind_direction,wind_speed,wind_speed",
            f"{TIMESTAMP},7,2,90,5,1",
        ],
    }
    create_csv_lines_df(spark, files).write.parquet(f"{tmp_path}/csv_lines.parquet")
    for _ in range(2):
        recovered_df = recovery.recover_misread_lines(
            spark, str(tmp_path), warehouse.database
        )
    assert values(
        recovered_df, "turbine_id", "outcome", "wind_speed", "power_output"
    ) == [
        (2, "recovered", 5, 2),
        (3, "corrected", 5.5, 2),
        (4, "recovered", 5, 2),
        (6, "recovered", 5.5, 2.5),
        (7, "corrected", 5, 2),
    ]
    assert values(
        warehouse.read(recovery.RAW_TABLE), "power_output", by=["turbine_id"]
    ) == [2, 2, 2, 2, 2, 2.5, 2]
    assert values(warehouse.read(recovery.UNREADABLE_TABLE), "line_text") == ["junk"]
