"""Synthetic tables that cover the edge cases of every rule, with deliberately corrupted values.

Values are sampled from short lists, so ties, duplicates and exact boundary values are common.
"""

import math
import random
from datetime import datetime, timedelta

from tests.builders import make_accident, at, make_reading

# Around the start and end of 2017, both DST transitions, and the Unix epoch.
_START_TIMES = [
    at(text)
    for text in (
        "2016-12-31 18:00",
        "2017-01-02 18:00",
        "2017-03-11 20:00",
        "2017-11-04 20:00",
        "2017-12-31 18:00",
        "1969-12-31 18:00",
    )
]
_TIME_OFFSETS = [timedelta(0)] * 6 + [
    timedelta(microseconds=n) for n in (-500_000, -1, 1, 20_000_000)
]
_STATIONS = ["Busy"] * 8 + [
    "Jörn",
    "Jo\u0308rn",
    " jörn ",
    "Jorn",
    "Pass, Top",
    "",
    " ",
]

# Positions clustered together, across the antimeridian, and around the North Pole.
_POSITIONS = [
    (47.6, -122.3),
    (47.6, -122.3),
    (47.625, -122.25),
    (47.625, -122.375),
    (47.59, -122.31),
    (47.61, -122.29),
    (-16.5, 179.9995),
    (-16.5, -179.9995),
    (-16.51, 180.0),
    (89.9995, 10.0),
    (89.9995, -170.0),
    (90.0, 0.0),
]
_LOCATIONS = [f"({latitude}, {longitude})" for latitude, longitude in _POSITIONS] + [
    "(47.60, -122.3)",
    "(47, -122)",
    "(0.0, 0.0)",
    "(-122.3, 47.6)",
    "(47.6,-122.3)",
    "(4e1, -122.3)",
    "near (47.6, -122.3)",
    "(47.6, -122.3)\n",
    "",
]
_INVALID_POSITIONS = [
    (0.0, 0.0),
    (-0.0, 0.0),
    (91.0, 0.0),
    (math.nan, 1.0),
    (1.0, math.inf),
    (None, 1.0),
]
_EDGE_CASE_TIMES = [
    "01/02/2017 07:05",
    "1/2/2017 007:5",
    "1/2/17 7:05",
    "1/2/0017 7:05",
    "2/29/2016 8:00",
    "2/29/2017 8:00",
    "4/31/2017 24:00",
    "1/2/2017 24:01",
    "1/2/999999999 7:05",
    "1/2/2017 99999999999:05",
    "0/2/2017 7:05",
    "1/2/2017 7:60",
    "1/2/2017 7:05:00",
    " 1/2/2017 7:05",
    "1/2/2017 7:05\n",
    "1/2/２017 7:05",
    "1/4/2017 12:00",
    "1/5/2017 12:00",
    "",
]
_CSV_TEXTS = [
    "A",
    " b ",
    '"c, d"',
    '"say ""hi"""',
    "back\\slash",
    "#1",
    '""',
    "",
    "路面",
]
_CSV_NUMBERS = ["1.5"] * 9 + [
    "-7",
    '"2.5"',
    "",
    "NaN",
    "1e999",
    "1.5f",
    " 1",
    '"1,5"',
    "+.5e1",
]
_CSV_INTEGERS = ["7"] * 9 + [
    "",
    "-9223372036854775808",
    "9223372036854775808",
    "1.0",
    "x",
]
_CSV_TIMES = ["2017-01-02 07:00:00", "2017-03-12T02:30:00.25"] * 4 + [
    "2017-12-31 23:59:59.5",
    "2017-01-03 07:00:00.1234567",
    "2017-02-30 07:00:00",
    "2017-01-02 24:00:00",
    "2017-01-02 07:00:00Z",
    "2017-01-02",
    "",
]
_OBJECT_KEYS = ["area/2017-01.csv", "a b+c%2F~*=.csv", "路/é.csv", "007", ""]


def generate_edge_case_tables(seed=0):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return choice(_START_TIMES) + timedelta(minutes=15 * rng.randrange(48))

    def inject_nulls(row):
        return tuple(None if rng.random() < 0.03 else value for value in row)

    def random_temperature(time):
        if rng.random() < 0.7:
            return 32.0 if time.hour % 12 < 6 else 36.5
        return choice(
            [22.0, 31.25, 42.0, 46.5, 60.0, -99.99, math.nan, math.inf, -math.inf]
        )

    def random_reading():
        time = random_timestamp() + choice(_TIME_OFFSETS)
        measures = random_temperature(time), random_temperature(time) - rng.randrange(4)
        return inject_nulls(
            (choice(_STATIONS), choice(_LOCATIONS), time, rng.randrange(600), *measures)
        )

    def random_accident():
        latitude, longitude = choice([*_POSITIONS, (47.625, -122.3125)])
        if rng.random() < 0.1:
            latitude, longitude = choice(_INVALID_POSITIONS)
        elif rng.random() < 0.5:
            latitude -= rng.randrange(30) * 0.0002
        time = choice(_EDGE_CASE_TIMES) if rng.random() < 0.15 else random_timestamp()
        event_id = choice(
            [f"E{rng.randrange(1500)}"] * 12 + ["e1", " E1", "é1", "É1", ""]
        )
        return inject_nulls(make_accident(time, event_id, latitude, longitude))

    def inject_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 10)

    def generate_csv_lines(*field_choices):
        def random_line():
            fields = [choice(choices) for choices in field_choices]
            variants = [fields] * 12 + [
                fields[:-1],
                fields[:1],
                [*fields, "extra"],
                [""],
                ["  "],
            ]
            return ",".join(choice(variants))

        headers = ["\ufeffa,b", "", random_line(), "x,y,z", "h"]
        rows = [(key, 1, header) for key, header in zip(_OBJECT_KEYS, headers)]
        rows += [
            (key, line_no, random_line())
            for key in _OBJECT_KEYS
            for line_no in range(2, 60)
        ]
        resent_rows = [
            ("resent.csv", *row[1:]) for row in rows if row[0] == "007" and row[1] < 40
        ]
        return [
            *rows,
            *resent_rows,
            ("header-only.csv", 1, "a,b"),
            ("headless.csv", 5, random_line()),
        ]

    multi_day_times = [
        at("2017-01-01 20:00") + timedelta(hours=2 * step) for step in range(32)
    ]
    stuck_readings = [
        make_reading(time, road=30.0, station="Stuck") for time in multi_day_times
    ]
    remote_accidents = [
        make_accident(_START_TIMES[1], f"R{n}", 47.02 + 0.002 * n, -122.0)
        for n in range(9)
    ]
    single_line_times = [text for text in _EDGE_CASE_TIMES if "\n" not in text]
    return {
        "conditions": inject_duplicates([random_reading() for _ in range(1500)])
        + stuck_readings,
        "accidents": inject_duplicates([random_accident() for _ in range(1200)])
        + remote_accidents,
        "condition_updates": [
            (n, choice([2, 3, 7]), *random_reading()) for n in range(400)
        ],
        "accident_updates": [
            (n, choice([2, 3, 7]), *random_accident(), rng.random() < 0.3)
            for n in range(400)
        ],
        "condition_lines": generate_csv_lines(
            _CSV_TEXTS,
            _CSV_TEXTS,
            _CSV_TIMES,
            _CSV_INTEGERS,
            _CSV_NUMBERS,
            _CSV_NUMBERS,
        ),
        "accident_lines": generate_csv_lines(
            _CSV_TEXTS, single_line_times, _CSV_NUMBERS, _CSV_NUMBERS
        ),
        "report_ranges": [
            ("everything", None, None),
            ("", at("2017-01-01 00:00"), at("2017-01-01 00:00")),
            ("until/é", None, at("2017-03-12 02:30")),
            ("since", at("2017-03-12 02:30"), None),
            ("same since", at("2017-03-12 02:30"), datetime.max),
            ("backwards", at("2017-12-01 00:00"), at("2017-01-01 00:00")),
            ("empty", at("2015-01-01 00:00"), at("2015-02-01 00:00")),
        ],
    }
