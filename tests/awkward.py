"""Generate a small staging dataset with many ties, duplicates, hot keys and malformed values.

All data is synthetic, including the corrupted text. Values are sampled from very short lists so
that otherwise rare edge cases occur frequently.
"""

import random
from datetime import date, timedelta

from tests.builders import (
    make_delivered_file,
    make_episode,
    format_episode_line,
    make_message,
    make_revision,
    make_sheet_row,
    write_staging_tables,
    make_upload,
)
from wardledger.schemas import EPISODE_COLUMNS, SHEET_HEADERS

HRG_CODES = [
    "AA01A",
    "AA01A",
    "aa01a ",
    "BB02B",
    "CC03C",
    " CC03C",
    "",
    'é,"\\\r\n',
    "DD04D",
    "ZZ99Z",
]
JUNK = [
    None,
    "",
    "-",
    " 7 ",
    "+007",
    "-0",
    "1.0",
    "256",
    "n/a",
    "２",
    "1\t",
    "1;2",
    "9" * 25,
]
JUNK += [
    "2017-02-29",
    "2017-06-01T10:00:00",
    "1752-12-31",
    "2017-06-01 24:00:00",
    "x" * 3000,
]
PRICES = [
    "100",
    "£1,250.50",
    " 80 ",
    "0.00005",
    "-40",
    "700",
    "910",
    "333.3333",
    "0",
    "-",
    "- ",
]
EDGE_CASE_PRICES = [
    None,
    " -",
    "",
    "tbc",
    "1e3",
    "999999999999999.9999",
    "1000000000000000",
]
YEAR_ENDS = [
    date(2017, 3, 28),
    date(2017, 12, 28),
    date(2018, 3, 27),
    date(2019, 3, 28),
]
SENT_TIMES = [
    "2017-09-30 23:59:59",
    "2017-10-01",
    "2018-04-01",
    "2018-04-27",
    "2019-06-01",
]
EFFECTIVE_DATES = [
    "2017-03-31",
    "2017-04-01",
    "2018-01-01",
    "2018-03-31",
    "2018-04-01",
    "2019-03-31",
]


def _random_episode(rng, **key):
    start = rng.choice(YEAR_ENDS)
    start += timedelta(rng.choice([0, 0, 1, 2, 3, 5, 31, 33]))
    end = start + timedelta(rng.choice([0, 0, 0, 0, 1, 1, 1, 2, 2, 3, 4, 12, -1, 95]))
    values = {
        "hesid": rng.choice([7, rng.randrange(-3, 60), rng.randrange(-3, 60)]),
        "epiorder": rng.choice(["1", "1", "1", "+1", "2", "2", "3", ""]),
        "admidate": f"{start}{rng.choice(['', ' 00:00:00', ' 23:59:00'])}",
        "epistart": start,
        "epiend": f"{end}{rng.choice(['', 'T00:01:00', ' 23:59:59'])}",
        "elecdate": rng.choice(
            ["1800-01-01", start - timedelta(rng.choice([-1, 0, 126, 127]))]
        ),
        "dob": rng.choice(["2000-02-29", f"1950-03-{rng.randrange(25, 32)} 08:00:00"]),
        "admimeth": rng.choice(["11", "12", "13 ", "21", "2a", "28", "31", "26", ""]),
        "admiage": rng.choice([0, 18, 18, 19, 64, 65, 85, 120, 999]),
        "classpat": rng.choice([None, 1, 2, 2]),
        "numepisodesinspell": rng.choice([1, 1, 2]),
        "diag_01": rng.choice([None, "x01", "X01 ", "Y02", ""]),
        "hrgcode": rng.choice(HRG_CODES),
        "natno": rng.randrange(4000),
        "natno_check": rng.choice(["Y", "y ", "N"]),
        "lopatid": rng.randrange(2000),
    }
    values["spell"] = rng.randrange(200 if values["hesid"] == 7 else 9)
    row = make_episode(**(values | key))
    if rng.random() < 0.08:
        column = rng.choice([*EPISODE_COLUMNS, "hesid", "spell", "epiorder"])
        row[column] = None if isinstance(row[column], int) else rng.choice(JUNK)
    return row


def _random_price_row(rng):
    def random_price():
        return rng.choice(EDGE_CASE_PRICES if rng.random() < 0.1 else PRICES)

    cells = {name: random_price() for name in SHEET_HEADERS}
    return cells | {
        "hrg": rng.choice([*HRG_CODES[:-1], None, "a footnote"]),
        "combined": rng.choice(["-", random_price()]),
        "elective_trim": rng.choice(["1", "3", "3", "-", "-3", None]),
        "nonelective_trim": rng.choice(
            ["1", "2", " 7", "32767", "5", "5", "5", "32768"]
        ),
        "ssem_flag": rng.choice(["Yes", "yes ", "YES", "no ", "No", "n/a", None]),
        "ssem_pct": rng.choice(["30%", " 62.5 % ", "45", "45", None, None, None, "-"]),
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 30
    rng.shuffle(rows)
    return rows


def _random_feed_messages(rng, staged):
    messages = []
    for msg_id in rng.sample(range(10_000), 300):
        episode = rng.choice(
            [
                staged[0],
                rng.choice(staged[:40]),
                rng.choice(staged),
                _random_episode(rng),
            ]
        )
        key = {name: episode[name] for name in ("hesid", "spell", "epiorder")}
        msg_kind = rng.choice(["put"] * 6 + ["delete", "delete", "PUT", None])
        payload = rng.choice([episode, _random_episode(rng, **key)])
        if msg_kind == "delete" and rng.random() < 0.5:
            payload = dict.fromkeys(EPISODE_COLUMNS) | key
        messages.append(
            make_message(msg_id, rng.choice(SENT_TIMES), msg_kind, **payload)
        )
    return _add_duplicates(rng, messages)


def _files(rng):
    valid_lines = [
        format_episode_line(make_episode(n, 1, hrgcode=code, epiend="2018-05-01"))
        for n, code in enumerate(HRG_CODES)
    ]
    valid_lines = [
        line.replace("\r\n", "") or " "
        for line in valid_lines
        if not line.endswith("|")
    ]
    valid_lines.append(format_episode_line(make_episode(50, hrgcode=" ")))
    files = [
        valid_lines,
        [*valid_lines[:3], "", *valid_lines[3:], ""],
        valid_lines[::-1],
        [valid_lines[0], valid_lines[0]],
        [valid_lines[1], valid_lines[1]],
        [],
        [""],
        [
            valid_lines[0] + "|",
            valid_lines[0][2:],
            valid_lines[0].replace("|", ","),
            " ",
            "9" * 19 + valid_lines[0][1:],
        ],
    ]
    files += [
        [format_episode_line(_random_episode(rng)) for _ in range(rng.randrange(1, 6))]
        for _ in range(25)
    ]
    files += [files[7], files[-1]]
    headers = ["", "\ufeffheader", valid_lines[0]]
    return [
        row
        for file_id, lines in enumerate(files)
        for row in make_delivered_file(
            100 - file_id, *lines, header=rng.choice(headers)
        )
    ]


def _random_uploads(rng):
    def random_rows():
        return [_random_price_row(rng) for _ in range(12)]

    shuffled_headers = dict(rng.sample(list(SHEET_HEADERS.items()), len(SHEET_HEADERS)))
    dirty_headers = {
        name: f" {header.upper()}\n".replace(" ", " \t")
        for name, header in shuffled_headers.items()
    }
    incomplete_rows = [[], None, ["EE05E"]]
    return [
        *make_upload(
            2016,
            *random_rows(),
            headers={"note": None, **dirty_headers, "again": "HRG code"},
        ),
        *make_upload(2018, *random_rows(), headers=shuffled_headers),
        *make_upload(2019, *random_rows()),
        *(
            {"sheet_year": 2019, "row_no": 50 + i, "cells": row}
            for i, row in enumerate(incomplete_rows)
        ),
        *make_upload(
            2017, *random_rows(), headers=dict(list(shuffled_headers.items())[1:])
        ),
        *make_upload(2015, *random_rows())[1:],
        *make_upload(10**12, *random_rows()),
    ]


def stage_edge_case_tables(folder, seed=1):
    rng = random.Random(seed)
    staged = [_random_episode(rng) for _ in range(700)]
    return write_staging_tables(
        folder,
        staged_episodes=_add_duplicates(rng, staged),
        price_sheet_1718=[
            make_sheet_row(),
            make_sheet_row(),
            *(_random_price_row(rng) for _ in range(16)),
        ],
        price_sheet_1819=[
            make_sheet_row("FF06F"),
            *(_random_price_row(rng) for _ in range(16)),
        ],
        sheet_uploads=_random_uploads(rng),
        price_revisions=[
            make_revision(
                n,
                rng.choice([None, *EFFECTIVE_DATES]),
                rng.choice(SENT_TIMES[:2]),
                **_random_price_row(rng),
            )
            for n in range(60)
        ],
        episode_feed=_random_feed_messages(rng, staged),
        extract_lines=_files(rng),
    )
