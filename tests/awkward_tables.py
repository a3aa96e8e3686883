"""Small synthetic versions of all input tables, with dense edge-case coverage.

Covers nulls, duplicates, ties, boundary values, DST transitions, the poles and the date line,
and a hot key with a third of the rows. The malformed CSV and JSON inputs are intentional.
"""

import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from storepulse import schemas
from tests.building import make_arrow_table, at

HOT_STORE = 1
STORES = [HOT_STORE] * 7 + [-5, 0, *range(2, 12), 2**63 - 1, None]
STATUSES = ["active"] * 7 + ["inactive"] * 9 + ["Active", "active ", "", None]
ZONES = ["America/Chicago", "Europe/London", "Asia/Kathmandu", "America/St_Johns", None]
BAD_ZONES = ["america/chicago", "+02:00", ""]
TIMES = (
    ["00:00:00"] * 5
    + ["23:59:59"] * 3
    + ["01:00:00", "01:30:00", "02:00:00", "17:00:01"]
)
BAD_TIMES = ["24:00:00", "9:00:00", "09:00:00\n", "closed", None]
JITTER = [0, 0, 0, 1, -1, 1_000_000, 599_999_999]

IDS = [f"{n:024x}" for n in range(0xA0, 0xAC)]
EMAILS = [
    "a@b.example",
    "c@d.example",
    " A@B.example ",
    "e@f.example",
    "g@h.i.example",
    "",
]
BAD_EMAILS = ["a@b", "a b@c.example", "a@b..example", "a@b.example\n", "@b.example"]
NAMES = ["Ada", "ada ", "Éli", "ÉLI", 'say "hi"', "line\nbreak", "😀", ""]
COURSES = ["Kites", "kites", "Moss", ""]
GRADES = ["3", "3.0", " 4.0 ", "35e-1", "-1", ".5", "2.", "+1E0", "4.01"]
BAD_GRADES = ["NaN", "Infinity", "1e999", "3,5", "", "3d", "0x1", "\t3"]

PLACES = [
    (0.0, 179.99),
    (0.0, -179.99),
    (89.9, 10.0),
    (89.9, -170.0),
    (-90.0, 0.0),
    (48.0, 11.0),
]
CITIES = [
    "Avon",
    "AVON",
    "Avoné",
    "Ab",
    "",
    "São Telmo",
    "Ёлкино",
    "Long " * 30,
    "😀ville",
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return the directory path."""
    rng = Random(seed)
    polls = _polls(rng)
    tables = {
        "store_status": polls,
        "menu_hours": _generate_business_hours(rng),
        "store_timezone": _generate_timezones(rng),
        "status_feed": _generate_status_feed(rng, polls),
        "csv_lines": _generate_csv_lines(rng),
        "students": _generate_students(rng),
        "student_requests": _generate_student_requests(rng),
        "student_bodies": _generate_student_bodies(rng),
        "cities": _generate_cities(rng),
        "city_requests": _generate_city_requests(rng),
        "observations": _generate_observations(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(schemas.TABLES[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _random_timestamp(rng: Random, start: str, hours: int):
    return at(
        start, minutes=20 * rng.randrange(3 * hours), microseconds=rng.choice(JITTER)
    )


def _polls(rng: Random) -> list[tuple]:
    time_ranges = [
        ("2022-10-29 22:00", 8),
        ("2022-11-06 03:00", 8),
        ("2023-01-14 20:00", 280),
        ("2023-01-21 22:00", 30),
        ("2023-01-25 05:00", 4),
    ]
    polls = [
        (
            rng.choice(STORES),
            rng.choice(STATUSES),
            _random_timestamp(rng, *rng.choice(time_ranges)),
        )
        for _ in range(2000)
    ]
    all_day_outage = [
        (2, "inactive", at("2023-01-18 00:07", hours=hour)) for hour in range(24)
    ]
    chained_outages = [
        (100 + n + offset, "inactive", at("2023-01-10 00:01", seconds=n))
        for n in range(9)
        for offset in (0, 1)
    ]
    null_timestamp_polls = [(store, "active", None) for store in STORES]
    return polls + polls[:200] + all_day_outage + chained_outages + null_timestamp_polls


def _generate_business_hours(rng: Random) -> list[tuple]:
    def random_time():
        return rng.choice(TIMES * 3 + BAD_TIMES)

    days = [*range(7)] * 4 + [-1, 7, None]
    shifts = [
        (rng.choice(STORES), rng.choice(days), random_time(), random_time())
        for _ in range(500)
    ]
    return [shift for shift in shifts + shifts[:30] if shift[0] != 11] + [
        (99, 6, *TIMES[-2:])
    ]


def _generate_timezones(rng: Random) -> list[tuple]:
    rows = [(rng.choice(STORES), rng.choice(ZONES * 2 + BAD_ZONES)) for _ in range(14)]
    chicago_duplicates = [(3, None), (3, "America/Chicago"), (3, None)]
    return rows + chicago_duplicates + [(100, "Mars/Olympus"), (None, "Europe/London")]


def _generate_status_feed(rng: Random, existing_polls: list[tuple]) -> list[tuple]:
    delays = [0, 1, 1, 60, 3000, 7200, 7200, 7201, 40_000, -200_000]
    rows = []
    for _ in range(1200):
        poll = (
            rng.choice(STORES),
            rng.choice(STATUSES),
            _random_timestamp(rng, "2023-01-27", 36),
        )
        received_at = at(poll[2].isoformat(), seconds=rng.choice(delays))
        rows.append((*poll, max(received_at, at("2023-01-27"))))
    redelivered = [
        (store, rng.choice(STATUSES), ts) for store, _, ts in existing_polls[-150:]
    ]
    late_polls = [
        (store, "inactive", _random_timestamp(rng, "2023-01-20", 99))
        for store in STORES * 2
    ]
    return rows + [
        (*poll, _random_timestamp(rng, "2023-01-27", 36))
        for poll in redelivered + late_polls
    ]


def _generate_csv_lines(rng: Random) -> list[tuple]:
    ids = ["1", "+3", '"4"', "007", "-9223372036854775808", "NA", "", "500", "501"]
    texts = [
        "active",
        '"a,""b"""',
        '""',
        "NULL",
        " NA",
        '"NA"',
        "back\\slash",
        "#",
        "é",
        '""""',
    ]
    timestamps = [
        "2023-01-25 06:00:00",
        "2023-01-25 06:00:00.000001 UTC",
        '"2023-01-22 09:00:00.5"',
    ]
    fields = {
        "store_status": [ids, texts, [*timestamps, ""]],
        "menu_hours": [ids, ["0", "2", "-1", "NA"], TIMES + texts, TIMES],
        "store_timezone": [ids, ZONES[:-1] + texts],
        "other": [ids],
    }
    malformed_lines = [
        " ",
        '1,a"b,',
        '1,"a"b,',
        '1,"open,',
        "9223372036854775808,,",
        "1.0,,",
        " 1,",
        "1,2147483648,,",
        "x,y,,",
        "1,,2023-02-29 00:00:00",
        "1,,2023-01-01 24:00:00",
        "1,,2023-01-01T00:00:00",
        "1,,2023-01-01 00:00:00.1234567",
    ]
    rows = []
    for file_id, target in enumerate([*fields] * 4, start=-2):
        lines = [",".join(map(rng.choice, fields[target])) for _ in range(25)]
        lines += malformed_lines if 2 <= file_id < 6 else [""]
        lines = [rng.choice(["", "a,b", lines[0]]), *lines]
        rows += [
            (file_id, line_no, target, line)
            for line_no, line in enumerate(lines, start=1)
        ]
    header_only = (50, 1, "menu_hours", "a,b,c,d")
    no_header = (51, 2, "store_timezone", "777,UTC")
    return [*rows, header_only, no_header]


def _generate_students(rng: Random) -> list[tuple]:
    grades = [3.0, 3.0, 3.5, -1.0, 0.0, 4.5, float("nan"), float("inf")]
    ids = IDS[:8] + [f"{n:024x}" for n in range(0xF00, 0xF00 + 1100)]
    return [
        (
            student_id,
            rng.choice(NAMES) + rng.choice(["", *map(str, range(99))]),
            rng.choice([*EMAILS, *(f"{n}@x.example" for n in range(2000))]),
            rng.choice(COURSES),
            rng.choice([*grades, rng.random()]),
        )
        for student_id in ids
    ] + [("f" * 24, "", "", "Ungraded", float("nan"))]


def _generate_request_fields(rng: Random, absent: int) -> list:
    ids = [IDS[0]] * 8 + IDS + [IDS[1].upper(), IDS[2] + "\n", "xyz", None, None]
    fields = (
        NAMES * 3,
        EMAILS[:2] * 20 + BAD_EMAILS,
        COURSES * 6,
        GRADES * 6 + BAD_GRADES,
    )
    values = [None if rng.randrange(100) < absent else rng.choice(f) for f in fields]
    return [rng.choice(ids), *values]


def _generate_student_requests(rng: Random) -> list[tuple]:
    operations = (
        ["create"] * 3 + ["patch"] * 5 + ["get", "get", "delete", "list", "Create"]
    )
    rows = []
    for seq in rng.sample(range(-1000, 10**6), 900):
        operation = rng.choice(operations)
        fields = _generate_request_fields(
            rng, absent=4 if operation == "create" else 70
        )
        rows.append((seq, None, operation, *fields))
    return rows


def _generate_student_bodies(rng: Random) -> list[tuple]:
    bodies = [None, "", "null", "[]", "{}", "3"]
    for _ in range(300):
        keys = [rng.choice(["_id", "id"]), "name", "email", "course", "gpa"]
        record = dict(zip(keys, _generate_request_fields(rng, absent=3), strict=True))
        if rng.random() < 0.4:
            fuzz_values = [
                3,
                2.5,
                4.5,
                True,
                None,
                ["x"],
                {"gpa": 1},
                int("1" * 24),
                IDS[9],
            ]
            record[rng.choice([*keys, "gpa", "id", "note"])] = rng.choice(fuzz_values)
        text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        bodies.append(
            rng.choice([text] * 12 + [text[:-1], f"[{text}]", f"{text} x", text * 2])
        )
    return list(enumerate(bodies))


def _near(rng: Random, coords: tuple[float, float]) -> tuple[float, float]:
    lat_offset = rng.choice([0, 0, 0.01, 0.2, 0.44, 0.46, 1])
    return coords[0] - lat_offset if coords[0] > 0 else coords[0] + lat_offset, coords[
        1
    ]


def _generate_cities(rng: Random) -> list[tuple]:
    cities = [(name, *rng.choice(PLACES)) for name in CITIES * 2]
    nearby_towns = [(f"Town {n}", *_near(rng, rng.choice(PLACES))) for n in range(40)]
    edge_cases = [
        ("Midway", 10.0, 20.0),
        ("Over the pole", 89.99, 100.0),
        ("Alone", 30.0, 30.0),
    ]
    return cities + cities[:3] + nearby_towns + edge_cases


def _generate_city_requests(rng: Random) -> list[tuple]:
    def add_typos(name: str) -> str:
        for _ in range(rng.choice([0, 0, 0, 1, 2, 3])):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos] + rng.choice(["", "a", "é"]) + name[pos + rng.randrange(2) :]
            )
        return rng.choice([name, name.upper()])

    names = [add_typos(rng.choice(CITIES + CITIES[:1] * 4)) for _ in range(400)] + [
        None
    ]
    rows = [
        (n, name, _random_timestamp(rng, "2023-01-25 04:00", 6))
        for n, name in enumerate(names)
    ]
    return rows + [(-1, "Avon", None)]


def _generate_observations(rng: Random) -> list[tuple]:
    coords = PLACES[1:] + [(None, 11.0), (91.0, 0.0), (48.1, 11.0)]
    temperatures = [1.5, -3.25, 20.0, 7.1, None, float("nan")]
    readings = [
        (
            *rng.choice(coords),
            _random_timestamp(rng, "2023-01-24 23:00", 10),
            rng.choice(temperatures),
        )
        for _ in range(300)
    ]
    equidistant = [
        (10.0, 20.0 + delta, at("2023-01-24 07:00"), delta) for delta in (0.125, -0.125)
    ]
    return [
        (n, *row)
        for n, row in enumerate(readings + equidistant + [(48.0, 11.0, None, 0.0)])
    ]
