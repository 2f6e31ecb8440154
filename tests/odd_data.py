"""A small synthetic test dataset covering every edge case the table schemas allow.

It spans a leap day and two daylight saving time transitions, and its CSV lines are deliberately malformed.
"""

import math
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from fleet_telemetry.sources.dataset import SCHEMAS
from tests.support import CSV_HEADER, create_arrow_table

FIRST = datetime(2024, 2, 28, 21)
NUM_HOURS = 35 * 24 - 7

BUSY = 1
OFF_CLOCK = 20
NO_POWER = 21
FROZEN = 22
ONE_SHOT = 23
UNREGISTERED = 2**40
SILENT = 99
REGULAR_TURBINE_IDS = [-3, 0, *range(1, 15), UNREGISTERED]
LOW_OUTPUT_DAYS = {
    2: range(8, 16),
    3: range(14, 19),
    4: range(27, 31),
    9: range(20, 36),
    UNREGISTERED: range(3, 5),
}


def write_edge_case_dataset(output_dir) -> str:
    rng = random.Random(7)
    readings = _generate_readings(rng)
    tables = {
        "turbine_readings": readings,
        "csv_lines": _generate_csv_lines(rng),
        "file_deliveries": _generate_deliveries(rng, readings),
        "reading_edits": _generate_edits(rng, readings),
        "turbines": _generate_asset_register(),
        "work_orders": _generate_work_orders(rng),
        "fault_reviews": _generate_reviews(rng),
        "events": _generate_events(rng),
        "stray_readings": _generate_clock_skew_readings(),
    }
    return write_dataset(output_dir, **tables)


def write_empty_dataset(output_dir) -> str:
    return write_dataset(output_dir)


def write_dataset(output_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def _timestamp_at(hours: float) -> datetime:
    return FIRST + timedelta(hours=hours)


def _maybe_replace(rng, value, probability, *replacements):
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_measures(rng, turbine, slot):
    speed = round(
        max(
            0.0,
            9 + 3 * math.sin(slot / 9) + 2 * math.sin(slot / 61) + rng.gauss(0, 0.4),
        ),
        1,
    )
    power = min(1.0, (speed / 12) ** 3) * (3 + turbine % 3 * 0.1) + rng.gauss(0, 0.02)
    if slot // 24 in LOW_OUTPUT_DAYS.get(turbine, ()):
        power *= 0.3
    direction = (
        int(350 + 60 * math.sin(slot / 30) + rng.gauss(0, 4) + 180 * (turbine == 5))
        % 360
    )
    if turbine == FROZEN or (turbine == 6 and 100 <= slot < 130):
        speed = 7.5
        direction = 400 if turbine == FROZEN else 12
        power = 0.0 if turbine == 6 else 1.7
    return [
        _maybe_replace(rng, speed, 0.04, None, math.nan, math.inf, -1.0, 99.0, 0.0),
        _maybe_replace(rng, direction, 0.04, None, 360, -1, 2**31 - 1),
        (
            None
            if turbine == NO_POWER
            else _maybe_replace(
                rng, round(power, 3), 0.04, None, math.nan, -math.inf, -5.0, 80.0
            )
        ),
    ]


def _generate_readings(rng):
    keys = [(ONE_SHOT, 50.0), (OFF_CLOCK, NUM_HOURS - 0.5)]
    keys += [(OFF_CLOCK, slot + 0.25) for slot in range(200)]
    keys += [(BUSY, rng.uniform(0, 300)) for _ in range(2500)] + [(BUSY, 40.0)] * 400
    keys += [(BUSY, 7 + micros / 3.6e9) for micros in (1, 400_000, 999_999, 1_200_000)]
    for turbine in [*REGULAR_TURBINE_IDS, NO_POWER, FROZEN]:
        outage_slots = {
            7: range(0, 60),
            8: range(NUM_HOURS - 30, NUM_HOURS),
            10: range(240, 300),
            11: range(500, 503),
        }
        slots = [
            slot
            for slot in range(NUM_HOURS)
            if slot not in outage_slots.get(turbine, ()) and rng.random() > 0.03
        ]
        keys += [(turbine, float(slot)) for slot in slots + rng.sample(slots, 25)]
    rows = []
    for turbine, slot in keys:
        loaded_at = _timestamp_at(
            slot
            + _maybe_replace(rng, rng.uniform(1, 30), 0.05, 36, 36.001, 300, -0.0001)
        )
        default_file = f"feed {turbine % 4}.csv"
        source_file = _maybe_replace(
            rng,
            default_file,
            0.3 * (turbine in (BUSY, 12)),
            default_file.upper(),
            ' a,"b"\n',
            "",
        )
        key = [
            _maybe_replace(rng, _timestamp_at(slot), 0.005, None),
            _maybe_replace(rng, turbine, 0.005, None),
        ]
        rows.append(
            [
                *key,
                *_generate_measures(rng, turbine, int(slot)),
                source_file,
                loaded_at.toordinal() * 4 + turbine % 4,
                loaded_at,
            ]
        )
    rows += [[*row[:-1], row[-1] + timedelta(days=2)] for row in rng.sample(rows, 100)]
    rng.shuffle(rows)
    rows = [[seq, *row] for seq, row in enumerate(rows)]
    return rows + rng.choices(rows, k=300) + [rows[0]] * 200


def _generate_csv_lines(rng):
    def generate_data_lines(turbines, separator=","):
        return [
            separator.join(
                [
                    "%s" % _timestamp_at(slot),
                    str(turbine),
                    f"{rng.uniform(3, 12):.1f}",
                    "90",
                    f"{rng.random():.3f}",
                ]
            )
            for slot in range(230, 280)
            for turbine in turbines
        ]

    time = "2024-03-10 02:00:00"
    malformed_lines = [
        "",
        "   ",
        CSV_HEADER,
        '"timestamp",x',
        f'"{time}","31","1.5","7","2"',
        f'{time},32,"9,6",7,2',
        f"{time},+33, 1e1 ,-0,.5",
        f"{time},34,1.5f,90.5,0x10",
        f"{time},35,NaN, 7,nan",
        f"{time},36,5.,2147483648,1,surplus",
        f"{time},37",
        f"{time},38,,,",
        f'{time},39,""," ",1',
        f"{time}, 40,1,1,1",
        f"{time},9223372036854775808,1,1,1",
        f"{time},1,0.1,,7",
        f"{time},1,0.1,5,",
        f"{time},1,NaN,0,0",
        ",41,1,1,1",
        ',"41",1,1,1',
        f" {time},42,1,1,1",
        "2024-02-30 02:00:00,43,1,1,1",
        "2024-03-10T02:00:00,44,1,1,1",
        "2024-03-10 24:00:00,45,1,1,1",
        "2024-3-10 02:00:00,46,1,1,1",
        "2024-03-10 02:30:00,47,1,1,1",
        "2024-03-10 02:00:00.5,48,1,1,1",
        "#" + "junk" * 3000,
    ]
    valid_lines = generate_data_lines([1, 2, 3])
    files = {
        "plain.csv": [CSV_HEADER, *valid_lines],
        "PLAIN.csv": [CSV_HEADER, *valid_lines[:9], *valid_lines[:3]],
        "_dirty +%20/é=:*.csv.gz": [
            "",
            " ",
            CSV_HEADER,
            *malformed_lines,
            *generate_data_lines([4, 5]),
        ],
        "marked.csv": [
            "\ufeff TIMESTAMP, Turbine_ID ,wind_speed,wind_direction,power_output",
            *generate_data_lines([6, 7]),
            "1,2",
        ],
        "quoted.csv": [
            ",".join(f'"{name}"' for name in CSV_HEADER.split(",")),
            *generate_data_lines([8]),
        ],
        "headless.csv": generate_data_lines([9]),
        "swapped.csv": [
            "timestamp,turbine_id,wind_direction,wind_speed,power_output",
            *generate_data_lines([10]),
        ],
        "wider.csv": [CSV_HEADER + ",", *generate_data_lines([11])],
        "doubled.csv": ["timestamp,turbine_id,wind_speed,wind_speed,power_output"],
        "semicolons.csv": [
            CSV_HEADER.replace(",", ";"),
            *generate_data_lines([12], ";"),
        ],
        "late header.csv": [""] * 60 + [CSV_HEADER, *generate_data_lines([13])],
        "header only.csv": [CSV_HEADER],
        "blank.csv": ["", "  "],
        "": [CSV_HEADER, *generate_data_lines([14])],
    }
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    rng.shuffle(rows)
    return rows


def _generate_deliveries(rng, readings):
    seqs_by_delivery = {}
    for row in readings:
        seqs_by_delivery.setdefault(row[7], set()).add(row[0])
    rows = [
        (
            delivery_id,
            "feed.csv",
            None,
            FIRST,
            _maybe_replace(rng, len(seqs), 0.3, None, 0, len(seqs) + 1),
        )
        for delivery_id, seqs in seqs_by_delivery.items()
        if rng.random() > 0.1
    ]
    never_loaded = [
        (delivery_id, "lost.csv", date(2024, 3, 1), FIRST, row_count)
        for delivery_id, row_count in enumerate((5, 0, None, -1))
    ]
    return rows + rows[:9] + never_loaded


def _generate_edits(rng, readings):
    keys = [(row[2], row[1]) for row in rng.sample(readings, 150)]
    keys += [
        (BUSY, _timestamp_at(40)),
        (None, _timestamp_at(1)),
        (1, None),
        (77, _timestamp_at(3)),
    ]
    rows = [
        (
            edit_id,
            *rng.choice(keys),
            _maybe_replace(
                rng, "set", 0.25, "delete", "delete", "DELETE", "set ", None
            ),
            _maybe_replace(
                rng,
                rng.choice(["wind_speed", "wind_direction", "power_output"]),
                0.1,
                "Wind_Speed",
                None,
            ),
            _maybe_replace(
                rng,
                float(rng.randrange(9)),
                0.5,
                None,
                12.5,
                math.nan,
                math.inf,
                2.0**31,
                -(2.0**31),
            ),
            _timestamp_at(rng.uniform(-100, NUM_HOURS + 100)),
            None,
        )
        for edit_id in range(600)
    ]
    rows.append(
        (
            600,
            ONE_SHOT,
            _timestamp_at(50),
            "delete",
            None,
            None,
            FIRST,
            "removes the turbine",
        )
    )
    return rows + rows[:20]


def _generate_asset_register():
    locations = {
        -3: (1, 0, 0),
        0: (1, 0, 0),
        1: (1, 0, 0),
        2: (1, 600, 800),
        3: (1, 1200, 1599),
        4: (1, -1000, 0),
        5: (1, -708, -708),
        6: (1, None, 0),
        7: (2, 0, 0),
        8: (2, 2**31 - 1, -(2**31)),
        9: (2, 2**31 - 500, -(2**31)),
        10: (3, 5, 5),
        11: (3, 900, 5),
        12: (4, 0, 0),
        13: (None, 0, 0),
        14: (None, 1, 1),
        OFF_CLOCK: (1, 10, 10),
        NO_POWER: (1, 20, 20),
        FROZEN: (2, 30, 30),
        ONE_SHOT: (2, 40, 40),
        SILENT: (1, 50, 50),
    }
    models = {4: " øm-1 ", 6: "ØM-1", 7: "B", 8: "b ", 10: None, 11: "  "}
    service_periods = {
        2: (date(2024, 3, 10), None),
        3: (None, date(2024, 3, 10)),
        4: (date(2024, 3, 20), date(2024, 3, 5)),
        5: (date(2030, 1, 1), None),
        6: (date(2010, 1, 1), date(9999, 12, 31)),
    }
    return [
        (
            turbine,
            site,
            models.get(turbine, "øm-1"),
            easting,
            northing,
            *service_periods.get(turbine, (None, None)),
        )
        for turbine, (site, easting, northing) in locations.items()
    ]


def _generate_work_orders(rng):
    rows = []
    for order_id in range(90):
        start_hour = rng.choice(
            [
                rng.uniform(-50, NUM_HOURS + 50),
                rng.randrange(NUM_HOURS),
                3 + 24 * rng.randrange(35),
            ]
        )
        end_time = _maybe_replace(
            rng,
            _timestamp_at(start_hour + rng.choice([0, -5, 0.2, 3, 24, 48])),
            0.03,
            None,
        )
        turbine = rng.choice([None, 2, 3, 7, 9, 10, 10, OFF_CLOCK, SILENT])
        rows.append(
            (
                order_id,
                turbine,
                _maybe_replace(rng, _timestamp_at(start_hour), 0.05, None),
                end_time,
                None,
            )
        )
    return rows + [(order_id + 100, *rest) for order_id, *rest in rows[:30]]


def _generate_reviews(rng):
    rows = []
    for review_id in range(500):
        turbine = rng.choice([*REGULAR_TURBINE_IDS, NO_POWER, SILENT])
        day = rng.randrange(-2, 38)
        is_fault = _maybe_replace(
            rng, day - 1 in LOW_OUTPUT_DAYS.get(turbine, ()), 0.1, None, True, False
        )
        reviewed_date = _maybe_replace(
            rng, FIRST.date() + timedelta(days=day), 0.02, None
        )
        rows.append(
            (
                review_id,
                _maybe_replace(rng, turbine, 0.02, None),
                reviewed_date,
                is_fault,
            )
        )
    return rows


def _generate_events(rng):
    rows = []
    for i in range(900):
        user = rng.choice([None, *range(9)])
        time = _timestamp_at(rng.randrange(4000) / 8)
        value = _maybe_replace(
            rng,
            rng.random() * (30 if user == 3 else 10),
            0.1,
            None,
            math.nan,
            -1.0,
            1e4,
        )
        rows.append(
            (
                i // 2,
                _maybe_replace(rng, time, 0.02, None),
                user,
                None,
                None if user == 8 else value,
                None,
            )
        )
    return rows + [
        (*row[:4], rng.choice([None, math.nan, 0.5]), None)
        for row in rows[:80]
        if row[2] != 8
    ]


def _generate_clock_skew_readings():
    """Generate readings with skewed timestamps.

    They are years off, just outside or exactly on the default bounds, or share a key with regular readings.
    """
    times = [
        datetime(1970, 1, 1, 0, 7),
        datetime(2099, 1, 1),
        datetime(2024, 2, 21, 23, 59, 59),
        None,
    ]
    keys = [(turbine, time) for turbine in (BUSY, 777) for time in times]
    keys += [
        (2, datetime(2024, 2, 22)),
        (2, datetime(2024, 4, 3, 23)),
        (778, _timestamp_at(0.5)),
    ]
    keys += [(3, _timestamp_at(hour)) for hour in range(20)]
    return [
        ((-1) ** i * 10**9 + i, time, turbine, 7.0, 10, 1.5, "stray.csv", 1, FIRST)
        for i, (turbine, time) in enumerate(keys)
    ]
