"""Small edge-case input tables with nulls, duplicates, ties, malformed lines and unusual text.

All names, posts and malformed lines are synthetic test data.
"""

import datetime as dt
import random
from pathlib import Path

from crowdgauge import schemas
from tests.tables import arrow_schema, write_table

LOG_HEADER = "user_id,content_id,action,timestamp,device,region,session_id"

ANSWER_COLUMNS = (
    "employee_id bigint, survey_wave int, age int, job_role string, industry string, "
    "employer string, years_of_experience int, work_location string, "
    "hours_worked_per_week double, number_of_virtual_meetings int, balance_rating int, "
    "stress_level string, support_program string, has_home_office boolean, "
    "productivity_change string"
)
LINE_ITEM_COLUMNS = (
    "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
    "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
    "l_linestatus string, l_shipdate timestamp_ntz"
)

USER_IDS = [None, -5, 0, 1, 2, 3, 4, 2**40]
CONTENT_IDS = [None, -1, 0, *range(1, 14), 2**40]
ACTIONS = [None, "", "Play", "pause", "skip", "forward", "zap", *["play"] * 7]
DEVICES = [None, "", "mobile", "Mobile", "téléviseur", "😀", "\uffee", 'a "b",\nc']
REGIONS = [None, "", "US", " US", "EU", "EU"]
SESSION_IDS = [None, "", "a", "A", *(f"s{number}" for number in range(25))]
# Includes a DST gap, a Sunday night, a month end and the last seconds before the Unix epoch.
BASE_TIMESTAMPS = [
    dt.datetime(2024, 3, 10, 1, 59, 59),
    dt.datetime(2024, 3, 10, 23, 30),
    dt.datetime(2024, 2, 29, 23, 59, 59),
    dt.datetime(2024, 3, 14, 12),
    dt.datetime(2024, 3, 27, 23),
    dt.datetime(1969, 12, 31, 23, 59, 58),
]
TIME_STEPS_SECONDS = [
    0,
    0,
    0.4,
    1,
    1.7,
    1800,
    1800.4,
    1801,
    3600,
    86_400,
    2 * 86_400,
    7 * 86_400,
]
TEXT_FRAGMENTS = [
    *["remote work", "Remote Work", "work from home", "standing desk"] * 3,
    *["the", "The", "work", "Work", "desks", "desk", "2024"],
    *["café", "cafe\u0301", "在宅", "𝒜𝒷"],
    *[
        "full-time",
        "a--b",
        "x.",
        ".y",
        "e.g.",
        "and/or",
        "snake_case",
        "don't",
        "#tag",
        "½",
    ],
    *[
        '"',
        '""',
        "\\",
        '\\"',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\t",
        "\u00a0",
        "😀",
        "\x00",
        "",
    ],
]


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _sample_row(rng: random.Random, *pools: list) -> tuple:
    return tuple(rng.choice(pool) for pool in pools)


def _generate_activity_logs(rng: random.Random) -> list:
    rows = []
    for _ in range(700):
        timestamp = rng.choice(BASE_TIMESTAMPS) + dt.timedelta(
            seconds=rng.choice(TIME_STEPS_SECONDS)
        )
        day = max(timestamp.date(), dt.date(2024, 2, 28))
        event = _sample_row(
            rng,
            USER_IDS,
            CONTENT_IDS,
            ACTIONS,
            [None, *[timestamp] * 9],
            DEVICES,
            REGIONS,
            SESSION_IDS,
        )
        for delay in rng.sample([-1, 0, 0, 0, 1, 7, 8], rng.choice([1, 1, 1, 2])):
            rows.append((*event, day + dt.timedelta(days=delay)))
    return _add_duplicates(rng, rows)


def _number_lines(key: tuple, header: str, lines: list[str]) -> list:
    return [
        (*key, line_number, line)
        for line_number, line in enumerate([header, *lines], 1)
    ]


def _generate_log_lines(rng: random.Random) -> list:
    ids = [
        "1",
        "2",
        "+3",
        "-4",
        "007",
        "",
        " 5",
        "6 ",
        "1.0",
        "1e3",
        "x",
        "٣",
        str(2**63),
        "9",
    ]
    timestamps = [
        *["2024-03-10 02:30:00", "2024-02-29 23:59:59"] * 4,
        *["", "2023-02-29 00:00:00", "2024-03-01 24:00:00", "2024-03-01 10:00:60"],
        *[
            "2024-3-1 1:02:03",
            "2024-03-01T10:00:00",
            "2024-03-01 10:00:00.5",
            "2024-03-01",
        ],
    ]
    texts = ["play", "play", "skip", "", " play", '"play', "#é\\", "US"]

    def generate_line() -> str:
        fields = _sample_row(
            rng, ids, ids, texts, timestamps, texts, texts, texts, texts
        )
        csv_line = ",".join(fields[: rng.choice([1, 3, 6, 8, *[7] * 10])])
        return rng.choice(["", " ", "# note", LOG_HEADER, *[csv_line] * 12])

    deliveries = [
        ("2024-03-01", 1),
        ("2024-03-01", 10),
        ("2024-03-01", 2),
        ("2024-03-02", 1),
    ]
    deliveries += [
        ("2024-02-29", 3),
        ("2024-03-10", 1),
        ("2024-03-28", 1),
        ("2025-01-01", 2),
    ]
    invalid_folders = [
        "2024-03-01/2024-03-01",
        "2024-03-03 ",
        "2024-03-04\n",
        "2024-13-01",
        "2024-00-10",
    ]
    invalid_folders += [
        "1900-02-29",
        "2024-04-31",
        "2024-3-5",
        "",
        "２０２４-03-06",
        "../up",
    ]
    rows = _number_lines(("2024-03-10", 2, "headers-only.csv"), LOG_HEADER, [""])
    for folder, delivery in [*deliveries, *((name, 2) for name in invalid_folders)]:
        for name in ("a.csv", "b.csv"):
            rows += _number_lines(
                (folder, delivery, name),
                LOG_HEADER,
                [generate_line() for _ in range(25)],
            )
    rng.shuffle(rows)
    return rows


def _generate_content_items(rng: random.Random, count: int) -> list:
    categories = [
        None,
        "",
        "Jazz",
        "jazz",
        *(f"genre {number}" for number in range(10)),
    ]
    pools = [[None, "", "Title"], categories, [None, -1, 0, 1, 4000], [None, "A", "é"]]
    defaults = ("Title", "Jazz", 60, None)
    ids = rng.choices([*CONTENT_IDS[:-3], 99], k=count)
    rows = [
        (content_id, *rng.choice([defaults, _sample_row(rng, *pools)]))
        for content_id in ids
    ]
    return _add_duplicates(rng, rows)


def _generate_content_lines(rng: random.Random) -> list:
    numbers = ["1", "-1", '"2"', "", " 3", "tbd", "2.5", str(2**31), "+7"]
    texts = [
        "plain",
        "",
        '""',
        '"a, b"',
        '"say ""hi"""',
        " padded ",
        "back\\",
        "星",
        "NA",
    ]
    rows = []
    for key in [(1, "a.csv"), (2, "a.csv"), (2, "b.csv")]:
        samples = (
            _sample_row(rng, numbers, texts, texts, numbers, texts, texts)
            for _ in range(40)
        )
        lines = [",".join(fields[: rng.choice([2, 5, 5, 6])]) for fields in samples]
        rows += _number_lines(
            key, "content_id,title,category,length,artist", [*lines, "", " "]
        )
    return rows


def _sample_interest_values(rng: random.Random) -> tuple:
    return _sample_row(rng, *[[None, 0, 100, *[10, 11, 15] * 6]] * 3, [0, 0, 0, 7])


def _generate_interest_over_time(rng: random.Random) -> list:
    rows = [("single", dt.date(2024, 1, 7), 1, 2, 3, 4, None)]
    rows += [
        ("flat", dt.date(2020, 1, 5 + 7 * week), 0, 5, week, None, False)
        for week in range(3)
    ]
    for geo in ("WORLD", "", 'a,"b"'):
        for week in rng.choices(range(75), k=90):
            day = dt.date(2024, 4, 21) - dt.timedelta(weeks=week)
            rows.append(
                (
                    geo,
                    day,
                    *_sample_interest_values(rng),
                    rng.choice([None, True, False]),
                )
            )
    return _add_duplicates(rng, rows)


def _generate_interest_by_region(rng: random.Random) -> list:
    names = [None, "", " Åland ", "NA", "One, Two", "line\nbreak", *"abcdefghij"]
    geos = rng.choices(["WORLD", "WORLD", "", "flat", "no series"], k=160)
    values = (
        rng.choice([(0, 0, 0, 0), (0, 0, None, 0), *[_sample_interest_values(rng)] * 4])
        for _ in geos
    )
    return _add_duplicates(
        rng, [(geo, rng.choice(names), *row) for geo, row in zip(geos, values)]
    )


def _generate_forum_posts(rng: random.Random) -> list:
    def generate_text(fragment_limit: int) -> str:
        fragments = rng.choices(TEXT_FRAGMENTS, k=rng.randrange(fragment_limit))
        return "".join(
            fragment + rng.choice([" ", " ", " ", "", "  "]) for fragment in fragments
        )

    names = [
        None,
        "",
        "remotework",
        "remotework",
        "workfromhome",
        "RemoteWork",
        "small",
    ]
    communities = [None, *({"display_name": name} for name in names)]
    created_times = [
        -0.5,
        1_706_745_599.9,
        1_706_745_600.0,
        1_710_037_800.0,
        1_690_000_000.0,
    ]
    fetches = {(rng.randrange(260), rng.randrange(3)) for _ in range(400)}
    rows = [
        (
            -1,
            "chain",
            "a-" * 20_000 + "z end",
            "x",
            0.0,
            1,
            None,
            dt.datetime(2024, 4, 1),
        )
    ]
    for post_id, fetch_index in sorted(fetches):
        body = rng.choice(
            [None, "", " ", *[f"{generate_text(30)} rare{post_id % 40}"] * 6]
        )
        metadata = _sample_row(
            rng,
            [None, "", "ann", "bo"],
            created_times,
            [None, -3, 0, 5, 5, 2**40],
            communities,
        )
        rows.append(
            (
                post_id,
                generate_text(5),
                body,
                *metadata,
                dt.datetime(2024, 4, 1 + 10 * fetch_index),
            )
        )
    return _add_duplicates(rng, rows)


def _generate_employee_answers(rng: random.Random) -> list:
    texts = [None, "", "NA", "None", "NaN", "nan", "a", "A", "a ", "b"]
    outcomes = [None, "NA", "Lower", "Same", "Same", "Higher"]
    pools = [
        range(50),
        range(1, 6),
        [None, -1, 20, 35, 999],
        texts,
        ["only"],
        texts,
        [None, 5],
    ]
    pools += [
        [None, "NA"],
        [None, float("nan"), 0.0, 37.5, 60.0],
        [None],
        [None, 1, 2, 3],
    ]
    pools += [texts, texts, [None, True, False], outcomes]
    return _add_duplicates(rng, [_sample_row(rng, *pools) for _ in range(200)])


def _generate_answer_lines(rng: random.Random) -> list:
    header = ',count,"ratio, in %",a.b,huge,flag,mixed,blank,absent'
    pools = [
        ["0"],
        ["1", "-2", "+3", "NA", ""],
        ["1", "2.5", ".5", "1e3", "NaN"],
        ["1", "1", " 2"],
    ]
    pools += [
        ["1", str(2**63)],
        ["TRUE", "false", "None"],
        ["true", "1"],
        ["", '""', "NA"],
    ]
    rows = []
    for name, first_line in (("b.csv", "another,header"), ("a.csv", header)):
        lines = [
            ",".join(_sample_row(rng, *pools)[: rng.choice([3, 8, 8])])
            for _ in range(30)
        ]
        rows += _number_lines((name,), first_line, [*lines, ""])
    return rows


def _generate_line_items(rng: random.Random) -> list:
    prices = [rng.uniform(-1e3, 1e6) for _ in range(300)]
    pools = [range(10**6, 10**6 + 300), [None, 0, 2, 12], [None], [5]]
    pools += [
        [float("nan"), 0.0, -0.0, 1.5],
        prices,
        [0.01, 0.02, 0.05, 0.1],
        [None, 1e-9, 2e-9],
    ]
    pools += [[None, "", "A"], [None], BASE_TIMESTAMPS]
    return _add_duplicates(rng, [_sample_row(rng, *pools) for _ in range(301)])


def write_edge_case_tables(data_dir: Path, seed: int, empty: bool = False) -> str:
    """Write all input tables to `data_dir` (with no rows if `empty`) and return its path."""
    rng = random.Random(seed)
    snapshot_days = [dt.date(2024, 3, day) for day in (1, 10, 11, 20, 28)]
    tables = {
        "activity_logs": _generate_activity_logs(rng),
        "log_lines": _generate_log_lines(rng),
        "content_metadata": _generate_content_items(rng, 30),
        "content_snapshots": [
            (*item, day)
            for day in snapshot_days
            for item in _generate_content_items(rng, 16)
        ],
        "content_lines": _generate_content_lines(rng),
        "interest_over_time": _generate_interest_over_time(rng),
        "interest_by_region": _generate_interest_by_region(rng),
        "forum_posts": _generate_forum_posts(rng),
        "stop_words": [("the",), ("from",), ("no",), ("t",), ("a",)],
        "employee_survey": _generate_employee_answers(rng),
        "survey_lines": _generate_answer_lines(rng),
        "lineitem": _generate_line_items(rng),
    }
    table_schemas = {
        **schemas.TABLES,
        "employee_survey": ANSWER_COLUMNS,
        "lineitem": LINE_ITEM_COLUMNS,
    }
    for name, rows in tables.items():
        write_table(
            data_dir, name, [] if empty else rows, arrow_schema(table_schemas[name])
        )
    return str(data_dir)
