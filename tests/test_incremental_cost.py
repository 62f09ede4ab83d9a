"""Test that the cost of daily runs and micro-batches scales with input size, not history size."""

import re
from datetime import date

import pytest

from navlake import tables
from navlake.operators.returns import nav_returns
from navlake.plans import daily
from navlake.plans.anchors import condensed_history
from navlake.plans.steps import stage
from navlake.sources.store import MAX_FOLDERS
from navlake.streaming import ingest, prices, quotes
from navlake.tables import BENCHMARKS, CURRENT_NAV, NAV_HISTORY
from tests.building import (
    HEADER,
    august,
    populate_table,
    make_df,
    record,
    values,
    write_lines,
)
from tests.comparing import recorded_plans
from tests.test_streams import land_feed, land_poll

OLD_DAYS = [date(2023, 5, day) for day in (2, 3, 4)]
RETURN_COLUMNS = "scheme_code nav_date growth_from_start_pct day_return_pct"


@pytest.fixture
def aged(store):
    history = [(code, day, 10 * day.day) for code in range(1, 301) for day in OLD_DAYS]
    populate_table(store, NAV_HISTORY, "scheme_code nav_date nav", history)
    populate_table(store, BENCHMARKS, "benchmark_id benchmark_name", [(4, "NIFTY 50")])
    return store


def old_record(scheme_code, nav):
    return f"{scheme_code};Open;-;Closed Fund;{nav};;;03-May-2023"


def run_daily_refresh(store, tmp_path, day, *records):
    daily.daily_refresh(
        store,
        august(day),
        write_lines(tmp_path / str(day) / "NAVAll.txt", HEADER, *records),
        None,
    )


def reads_old_years(plans):
    """Return whether any scan of the first history folder lacks a current-year partition filter.

    Only that folder contains rows from prior years.
    """
    scans = [
        scan
        for plan in plans
        for scan in re.findall(r"Location: .*/nav_history/00000001-.*\n.*", plan)
    ]
    return not all(
        re.search(r"PartitionFilters: .*year#\d+ >?= 2025", scan) for scan in scans
    )


def test_only_first_daily_run_scans_prior_year_partitions(aged, tmp_path):
    for day, nav, expected in ((19, 50, True), (20, 60, False)):
        with recorded_plans() as plans:
            run_daily_refresh(aged.reopen(), tmp_path, day, record(1, nav, day))
        assert reads_old_years(plans) == expected
    returns = values(aged.reopen().read(CURRENT_NAV), RETURN_COLUMNS)
    assert returns == [(1, august(19), 150, 25), (1, august(20), 200, 20)]


def test_historical_record_rewrites_only_its_bucket(aged, tmp_path):
    run_daily_refresh(aged, tmp_path, 20, record(1, 50, 20), old_record(7, 33))
    assert aged.spark.read.parquet(aged.folders(NAV_HISTORY)[-1]).count() < 10
    actual = values(aged.reopen().read(NAV_HISTORY, [OLD_DAYS[1]]), "scheme_code nav")
    assert actual == [(code, 33 if code == 7 else 30) for code in range(1, 301)]
    assert aged.read(NAV_HISTORY).count() == 901


def test_price_anchors_stay_consistent_after_each_write_operation(aged):
    def make_nav_df(*rows):
        return make_df(aged.spark, NAV_HISTORY, "scheme_code nav_date nav", list(rows))

    def double_first_day_prices():
        region = stage(make_nav_df((2, OLD_DAYS[0], 0))).region
        aged.rewrite(
            NAV_HISTORY,
            aged.read(NAV_HISTORY, region).selectExpr("* EXCEPT (nav)", "2 * nav nav"),
            region,
        )

    steps = [
        (
            10,
            lambda: aged.append(
                NAV_HISTORY,
                make_nav_df(
                    *((code, august(d), d) for code in (1, 2) for d in (9, 12, 20))
                ),
            ),
        ),
        (
            11,
            lambda: aged.append(
                NAV_HISTORY, make_nav_df((1, date(2020, 1, 1), 5), (2, august(9), 8))
            ),
        ),
        (15, double_first_day_prices),
        (
            15,
            lambda: aged.replace_dates(
                NAV_HISTORY, make_nav_df((2, august(12), 13)), [august(12)]
            ),
        ),
        (3, lambda: None),
        (
            3,
            lambda: aged.replace(
                NAV_HISTORY, make_nav_df((1, august(1), 1), (1, august(20), 2))
            ),
        ),
    ]
    for day, write in steps:
        with aged.publish():
            write()
            history_dfs = condensed_history(aged, august(day)), aged.read(NAV_HISTORY)
        actual, expected = (
            values(
                nav_returns(df).filter(f"nav_date >= '{august(day)}'"), RETURN_COLUMNS
            )
            for df in history_dfs
        )
        assert actual == expected != []


def test_folder_count_stays_bounded_without_rewriting_largest_folder(aged):
    first_folder = aged.folders(NAV_HISTORY)[0]
    expected = dict.fromkeys(range(1, 301), 30)
    for run in range(2 * MAX_FOLDERS + 2):
        code = run % 5 + 1
        region = stage(
            make_df(
                aged.spark, NAV_HISTORY, "scheme_code nav_date", [(code, OLD_DAYS[1])]
            )
        ).region
        nav_expr = f"if(scheme_code = {code}, {run}, nav) AS nav"
        with aged.publish():
            aged.rewrite(
                NAV_HISTORY,
                aged.read(NAV_HISTORY, region).selectExpr("* EXCEPT (nav)", nav_expr),
                region,
            )
        expected[code] = run
        assert (
            len(aged.folders(NAV_HISTORY)) <= MAX_FOLDERS
            and aged.folders(NAV_HISTORY)[0] == first_folder
        )
    history_df = aged.reopen().read(NAV_HISTORY)
    assert values(
        history_df.filter(f"nav_date = '{OLD_DAYS[1]}'"), "scheme_code nav"
    ) == list(expected.items())
    assert history_df.select("nav_id").distinct().count() == history_df.count() == 900


@pytest.mark.parametrize("job", [ingest.ingest_new_feeds, prices.raise_move_alerts])
def test_only_first_batch_of_current_prices_scans_prior_year_partitions(
    aged, tmp_path, job
):
    for day, expected in ((19, True), (20, False)):
        with recorded_plans() as plans:
            job(aged.reopen(), land_feed(tmp_path, day, record(1, 50, day)))
        assert reads_old_years(plans) == expected


def test_redelivered_historical_record_triggers_no_rewrite(aged, tmp_path):
    populate_table(aged, tables.MAPPING, "scheme_code benchmark_id", [(7, 4)])
    poll_dir = land_poll(tmp_path, 1, 30, 100)
    folders = []
    for day in (19, 20):
        feed_dir = land_feed(tmp_path, day, old_record(7, 33), old_record(8, "N.A."))
        ingest.ingest_new_feeds(aged, feed_dir)
        quotes.keep_live_comparison(aged, feed_dir, poll_dir)
        folders.append(
            [
                aged.folders(table)
                for table in (NAV_HISTORY, CURRENT_NAV, tables.LIVE_COMPARISON)
            ]
        )
    assert folders[0] == folders[1]
    assert values(aged.read(CURRENT_NAV), RETURN_COLUMNS) == [
        (7, OLD_DAYS[1], 65, 65),
        (8, OLD_DAYS[1], None, 0),
    ]
