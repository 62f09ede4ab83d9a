"""Generate a small dataset dominated by edge cases. All names and malformed text are synthetic test data."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from navlake import tables
from tests.building import HEADER, august, write_table

LARGE_ID = 2**40
SCHEME_CODES = [
    7,
    1001,
    1002,
    1003,
    1004,
    1005,
    1006,
    1007,
    1010,
    1015,
    LARGE_ID,
    LARGE_ID + 9000,
    10**17,
]
TWINS = (1001, 1002)
FLAT = 1003
SOARING = 1004
COLLAPSING = 1005

EDGE_CASE_PRICES = [
    "",
    "N.A.",
    "NA",
    "NaN",
    "na",
    "-",
    "0",
    "-3.5",
    "+.5",
    "7.",
    "1e2",
    "1,000",
    "1000000",
    "2.00005",
    "٣",
]
EDGE_CASE_DATES = [
    "31-Feb-2025",
    "5-AUG-2025",
    "05-August-2025",
    "2025-08-19",
    "",
    "19-Aug-25",
    "1-jan-0001",
    "21-Aug-2025",
]
EDGE_CASE_CODES = [
    "",
    "-5",
    "+1001",
    "001001",
    "1" * 19,
    "12",
    "10.0",
    "Scheme Code",
    "SCHEME CODE",
    "١٢٣٤",
]
SCHEME_NAMES = [
    "Alpha Sensex Fund",
    "Alpha Nifty 500 Fund - Direct Plan",
    "ALPHA LARGE",
    "Beta Mid-Cap Fund",
    "Beta Small Cap Fund",
    'Bêta "Value" Bond, Series A\\B',
    '"Gamma; ""Large Cap"" Fund" (old)',
    '"never closed',
    " Gamma  Gilt\\",
    "",
]
OTHER_LINES = [
    "",
    " ",
    "Alpha House",
    "ALPHA HOUSE",
    "Beta House",
    "12;Alpha",
    "7;Beta;x",
    "007;",
    ";",
    HEADER,
    "<p>",
]
PAYLOADS = [
    '{{"data": [{{"lastPrice": {0}}}, {{"lastPrice": 1}}]}}',
    '{{"data":\n [{{"lastPrice": " {0} "}}]}}',
    '{{"data": [{{"lastPrice": {0}e-1}}, 3]}}',
    '{{"data": [{{"lastPrice": "1,{0}"}}]}}',
    '{{"data": [{{"lastprice": {0}}}]}}',
    '{{"data": [{{"lastPrice": {0}}}, {{"cut',
    '{{"data": []}}',
    "<html>{0}</html>",
    "",
]


def _date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(days=n) for n in range((end - start).days + 1)]


def _with_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Prepend increasing, non-contiguous IDs (most exceeding 32 bits), then shuffle the rows."""
    rows_with_ids = [
        (n * 700 + (LARGE_ID if n > len(rows) // 3 else 1), *row)
        for n, row in enumerate(rows)
    ]
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def _generate_line(rng: random.Random, latest_date: date) -> str:
    def value_or_edge_case(value: object, edge_cases: list[str]) -> str:
        return str(value) if rng.random() < 0.85 else rng.choice(edge_cases)

    if rng.random() < 0.15:
        return rng.choice(OTHER_LINES)
    day = latest_date - timedelta(days=rng.choice([0, 0, 0, 1, 2, 9, 10, 40]))
    num_price_fields = rng.choice([0, 1, 3, 3, 4])
    prices = [
        value_or_edge_case(rng.choice([10, 10.2, 10.2001, 12.5]), EDGE_CASE_PRICES)
        for _ in range(num_price_fields)
    ]
    code = rng.choice(SCHEME_CODES)
    # Adjacent scheme codes share security IDs, forming chains of five codes.
    chain_id, position = divmod(SCHEME_CODES.index(code), 5)
    security_id = rng.choice(
        ["-", "", f"X{chain_id}-{position}", f"X{chain_id}-{position + 1}"]
    )
    fields = [
        value_or_edge_case(code, EDGE_CASE_CODES),
        rng.choice(["Cap", "", "ELSS"]),
        security_id,
        rng.choice(SCHEME_NAMES),
        *prices,
    ]
    fields.append(value_or_edge_case(f"{day:%d-%b-%Y}", EDGE_CASE_DATES))
    return ";".join(
        value_or_edge_case("{}", [" {}\t", "\xa0{}　", '"{}"']).format(field)
        for field in fields
    )


def _generate_feed_lines(rng: random.Random) -> list[tuple]:
    downloads = [
        ("NAVAll.txt", datetime(2025, 8, day, 23, 0, 0, 1500 * (day % 2)))
        for day in range(11, 21)
    ]
    downloads += [
        ("NAVAll.txt", datetime(2025, 8, 18, 23, 30)),
        ("navall.txt", datetime(2025, 8, 20, 23, 59)),
        ("NAVAll_20-Aug-2025.txt", datetime(2025, 8, 20, 23)),
        ("NAVAll_19-Aug-2025.txt", datetime(2025, 8, 20, 23)),
        ("NAVAll_19-Aug-2025.txt", datetime(2025, 8, 20, 23, 5)),
        ("NAVAll_18-AUG-2025.txt", datetime(2025, 8, 20, 23, 5)),
        ("NAVAll_10-Aug-2025.txt", datetime(2025, 3, 9, 2, 30)),
    ]
    rows = [("NAVAll.txt", datetime(2025, 8, 10, 8), 5, '"' + 'x""' * 20_000)]
    for file_name, downloaded_at in downloads:
        lines = _with_ids(
            rng,
            [
                (_generate_line(rng, downloaded_at.date()),)
                for _ in range(130 if downloaded_at.day == 20 else 45)
            ],
        )
        rows += [(file_name, downloaded_at, *line) for line in lines]
    return rows


def _generate_archive_lines(rng: random.Random) -> list[tuple]:
    file_names = [
        "mf_7.txt",
        "mf_7_b.txt",
        "mf_07_Z.txt",
        "mf_8.old.txt",
        "mf_9_é [1]+%.txt",
        f"mf_{LARGE_ID}.txt",
        "mf_0.txt",
    ]
    file_names += [
        "mf_.txt",
        "mf_x7.txt",
        "MF_7.txt",
        "mf_7.txt.bak",
        f"mf_{'1' * 19}.txt",
    ]
    rows = [("mf_10.txt", 3, "﻿" + HEADER)]
    for file_name in file_names:
        rows += [
            (file_name, *line)
            for line in _with_ids(
                rng, [(_generate_line(rng, august(16)),) for _ in range(40)]
            )
        ]
    return rows


def _generate_navs(rng: random.Random, market_levels: dict[date, float]) -> list[tuple]:
    rows = []
    for code in SCHEME_CODES[:-1]:
        scheme_rng = random.Random(TWINS[0] if code in TWINS else code)
        days = [
            day
            for day in market_levels
            if day.weekday() < 5 and scheme_rng.random() < 0.6
        ]
        days = {1010: days[-8:], 1015: days[:40] + days[90:]}.get(code, days)
        for n, day in enumerate(days):
            trend_navs = {
                FLAT: 10,
                SOARING: 0.0001 * 1.07**n,
                COLLAPSING: 0.0001 + 900_000 * 0.9**n,
            }
            nav = Decimal(
                f"{trend_navs.get(code, 10 * market_levels[day] * scheme_rng.uniform(0.99, 1.01)):.4f}"
            )
            if code not in trend_navs and (
                scheme_rng.random() < 0.04 or (n == 0 and code > 1005)
            ):
                nav = scheme_rng.choice([None, Decimal(0), -nav, nav * 10])
            other_prices = [
                rng.choice([None, Decimal(9), Decimal(11)]) for _ in range(2)
            ]
            amc = rng.choice(
                [None, 0] if code == 7 else [None, 0, *[7 + code % 2 + n // 200] * 9]
            )
            if scheme_rng.random() < 0.1:
                rows.append(
                    (
                        code,
                        day,
                        rng.choice([None, nav, Decimal(5)]),
                        *other_prices,
                        rng.choice([amc, None]),
                    )
                )
            rows.append(
                (code, day, nav, *other_prices, amc, datetime(2025, 3, 9, 2, 30, 0, n))
            )
    return rows


def _generate_index_levels(
    rng: random.Random, market_levels: dict[date, float]
) -> list[tuple]:
    rows = []
    for benchmark_id, days in {
        1: list(market_levels),
        4: list(market_levels)[60:-9],
        5: list(market_levels),
        LARGE_ID: list(market_levels),
    }.items():
        for day in (day for day in days if rng.random() < 0.9):
            level = (
                100.0
                if benchmark_id == 5
                else 1000 * market_levels[day] * rng.uniform(0.99, 1.01)
            )
            is_invalid = rng.random() < 0.03 or (
                benchmark_id == LARGE_ID and day < date(2024, 5, 25)
            )
            rows.append(
                (
                    benchmark_id,
                    day,
                    (
                        rng.choice([None, 0.0, -1.0, math.nan, math.inf])
                        if is_invalid
                        else level
                    ),
                )
            )
    return rows


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    level = 1.0
    market_levels = {}
    for day in _date_range(date(2024, 5, 20), august(21)):
        market_levels[day] = level = level * rng.uniform(0.98, 1.02)
    recent_levels = {
        day: market_levels[day] for day in _date_range(august(8), august(20))
    }

    def generate_rows(count: int, *column_choices: list) -> list[tuple]:
        return [tuple(map(rng.choice, column_choices)) for _ in range(count)]

    bar_dates = [
        f"{day}{suffix}"
        for day in [*recent_levels, date(2014, 12, 31)]
        for suffix in ("", "T23:30-08:00", " x", "x")
    ]
    bar_dates += [None, "", "2025-02-30"]
    timestamps = [
        datetime(2025, 8, day, hour, minute)
        for day in (18, 19, 20)
        for hour in (0, 23)
        for minute in (0, 59)
    ]
    polls = generate_rows(
        150,
        ["NIFTY 50", "nifty 50", "NIFTY 500"],
        [*timestamps, datetime(2025, 3, 9, 2, 30)],
        PAYLOADS,
    )
    rows_by_table = {
        tables.FEED_LINES.name: _generate_feed_lines(rng),
        tables.ARCHIVE_LINES.name: _generate_archive_lines(rng),
        tables.MAPPING.name: [(code, 1) for code in SCHEME_CODES[1:6]]
        + generate_rows(14, [*SCHEME_CODES[4:], 99], [4, 5, LARGE_ID, 77]),
        tables.AUDIT.name: generate_rows(
            30,
            ["a", "A", "b"],
            [None, "", 'x,"y"\r\n'],
            [None, 0, 5],
            [None, *timestamps[::11]],
        ),
    }
    rows_needing_ids = {
        tables.NAV_HISTORY.name: _generate_navs(rng, market_levels),
        tables.CURRENT_NAV.name: _generate_navs(rng, recent_levels),
        tables.BENCHMARK_HISTORY.name: _generate_index_levels(rng, market_levels),
        tables.COMPANIES.name: [
            ("Alpha House",),
            ("ALPHA HOUSE",),
            ("Alpha House",),
            (" #Beta\nHouse ",),
        ],
        tables.SCHEMES.name: generate_rows(
            24,
            [*SCHEME_CODES[1:], 55],
            SCHEME_NAMES,
            [None, "", "Cap", "-"],
            [None, 1, 701, LARGE_ID + 1400, 3],
        ),
        tables.INDEX_BARS.name: generate_rows(
            200,
            ["^NSEI", "^BSESN", "^nsei"],
            bar_dates,
            [None, math.nan, 0, -1, 5.5, 6.5],
        ),
        tables.INDEX_QUOTES.name: [
            (*poll, payload.format(rng.randint(100, 999))) for *poll, payload in polls
        ],
    }
    rows_by_table |= {
        name: _with_ids(rng, rows) for name, rows in rows_needing_ids.items()
    }
    rows_by_table[tables.BENCHMARKS.name] = [
        (1, "NIFTY 50", "^OLD"),
        (4, "NIFTY 500", None),
        (LARGE_ID, "bse sensex", "^BSESN"),
    ]
    raw_tables = (
        tables.FEED_LINES,
        tables.ARCHIVE_LINES,
        tables.INDEX_BARS,
        tables.INDEX_QUOTES,
    )
    for table in (*raw_tables, *tables.STORED_TABLES):
        write_table(folder, table, rows_by_table[table.name])
