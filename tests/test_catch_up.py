"""Tests that catching up on a backlog of downloads in batches matches sequential daily runs."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from navlake.plans.backlog import catch_up
from navlake.queries import inputs_sql, loads, shared_sql
from navlake.queries.trial import RUN_DATE
from navlake.tables import CURRENT_NAV, FEED_LINES, FINISHED_DOWNLOADS, NAV_HISTORY
from tests.building import (
    HEADER,
    august,
    failing_write,
    record,
    write_lines,
    write_table,
)
from tests.comparing import connect_duckdb

COLUMNS = ["scheme_code", "nav_date", "nav", "growth_from_start_pct", "day_return_pct"]


def percent_change(nav, base):
    if nav is None or not base:
        return None
    return float(((nav / base - 1) * 100).quantize(Decimal("0.0001"), ROUND_HALF_UP))


def run_sequentially(data_dir):
    """Simulate one run per download and return the expected history rows (one per key) and current NAV rows."""
    run_sql = connect_duckdb(data_dir).sql
    navs = defaultdict(dict)
    returns = {}
    current = {}
    records = defaultdict(list)
    for code, day, nav in run_sql(
        "SELECT scheme_code, nav_date, nav FROM nav_history ORDER BY nav_id"
    ).fetchall():
        navs[code][day] = nav
    for fetched_at, _, code, _, day, nav, *_ in run_sql(
        f"{inputs_sql.PARSE_QUOTED_FEED} ORDER BY line_no"
    ).fetchall():
        records[fetched_at].append((code, day, nav))

    for (fetched_at,) in run_sql(
        f"SELECT DISTINCT fetched_at FROM {shared_sql.DAILY_LINES} ORDER BY 1"
    ).fetchall():
        for code, day, nav in records[fetched_at]:
            navs[code][day] = nav
            current.setdefault((code, day), (None, None))
        target_date = max((day for _, day in current), default=RUN_DATE)
        for code, nav_by_date in navs.items():
            if target_date in nav_by_date and None in returns.get(
                (code, target_date), (None,)
            ):
                previous_nav = nav_by_date.get(
                    max((day for day in nav_by_date if day < target_date), default=None)
                )
                returns[code, target_date] = (
                    percent_change(
                        nav_by_date[target_date], nav_by_date[min(nav_by_date)]
                    ),
                    percent_change(nav_by_date[target_date], previous_nav) or 0.0,
                )
            if None in current.get((code, target_date), ()):
                current[code, target_date] = returns[code, target_date]

    history = {
        (code, day): (None, None) for code in navs for day in navs[code]
    } | returns
    return [
        Counter(
            (code, day, navs[code][day], *metrics)
            for (code, day), metrics in table.items()
        )
        for table in (history, current)
    ]


def row_counts(df):
    return Counter(map(tuple, df.select(*COLUMNS).collect()))


def test_catch_up_query_matches_sequential_runs(spark, data_dir):
    assert (
        row_counts(loads.daily_catch_up(spark, data_dir))
        == run_sequentially(data_dir)[1]
    )


@pytest.mark.parametrize("downloads_per_step", [3, 8])
def test_tables_match_sequential_runs_across_batch_sizes_and_restarts(
    store, tmp_path, downloads_per_step
):
    rng = random.Random(downloads_per_step)
    codes = list(range(1, 60))
    existing_rows = [
        (rng.choice(codes), august(rng.randint(15, 21)), rng.choice([None, 0, 5, 8]))
        for _ in codes * 3
    ]
    write_table(
        tmp_path,
        NAV_HISTORY,
        [(nav_id, *row) for nav_id, row in enumerate(existing_rows)],
    )
    lines = []
    for hour, latest_day in enumerate([None, 18, 18, 18, 20, None, 20, 21]):
        n_records = 70 if latest_day else 0
        feed_rows = [
            (rng.choice(codes), rng.choice(["", 0, 7, 9]), rng.randint(14, 24))
            for _ in range(n_records)
        ]
        feed = [
            HEADER,
            *(record(code, nav, min(day, latest_day)) for code, nav, day in feed_rows),
        ]
        write_lines(tmp_path / "feeds" / f"20250821T0{hour}0000" / "NAVAll.txt", *feed)
        lines += [
            ("NAVAll.txt", datetime(2025, 8, 21, hour), *line)
            for line in enumerate(feed)
        ]
    write_table(tmp_path, FEED_LINES, lines)

    store.adopt(str(tmp_path), [NAV_HISTORY])

    def run_catch_up(**limits):
        return len(
            catch_up(
                store.reopen(),
                RUN_DATE,
                str(tmp_path / "feeds"),
                downloads_per_step,
                **limits,
            )
        )

    with failing_write(FINISHED_DOWNLOADS):
        run_catch_up()
    assert [run_catch_up(max_steps=1), run_catch_up(), run_catch_up()] == [
        downloads_per_step,
        8 - downloads_per_step,
        0,
    ]
    store = store.reopen()
    expected_history, expected_current = run_sequentially(str(tmp_path))
    assert row_counts(store.read(CURRENT_NAV)) == expected_current
    latest_by_key = {
        row[:2]: tuple(row)
        for row in store.read(NAV_HISTORY).orderBy("nav_id").select(*COLUMNS).collect()
    }
    assert Counter(latest_by_key.values()) == expected_history
    assert store.read(NAV_HISTORY).count() == len(existing_rows) + len(
        latest_by_key.keys() - {row[:2] for row in existing_rows}
    )
