"""Tests for streaming jobs over landed text files: late data, restarts and replayed micro-batches."""

import os
import shutil
from datetime import datetime

import pytest

from navlake import tables
from navlake.sources.store import Store
from navlake.streaming import ingest, prices, quotes
from navlake.tables import CURRENT_NAV, NAV_HISTORY
from tests.building import (
    HEADER,
    august,
    populate_table,
    record,
    values,
    write_lines,
    write_table,
)


def land_feed(tmp_path, day, *lines):
    write_lines(
        tmp_path / "feeds" / f"202508{day}T230000" / "NAVAll.txt", HEADER, *lines
    )
    return str(tmp_path / "feeds")


def land_poll(tmp_path, quote_id, minute, price):
    poll_dir = tmp_path / "polls" / str(quote_id)
    poll_dir.mkdir(parents=True)
    payload = f'{{"data": [{{"lastPrice": {price}}}]}}'
    write_table(
        poll_dir,
        tables.INDEX_QUOTES,
        [(quote_id, "NIFTY 50", datetime(2025, 8, 19, 10, minute), payload)],
    )
    return str(tmp_path / "polls")


def simulate_crash(store, tmp_path, lost="commits"):
    """Return a copy of the store where the first batch is published but not committed in Spark's checkpoint."""
    shutil.copytree(
        tmp_path / "store", tmp_path / "crashed", ignore=shutil.ignore_patterns(lost)
    )
    return Store(store.spark, str(tmp_path / "crashed"))


def test_ingest_computes_returns_for_all_affected_dates_in_both_tables(store, tmp_path):
    populate_table(
        store,
        NAV_HISTORY,
        "scheme_code nav_date nav",
        [(1, august(1), 10), (2, august(5), 4)],
    )
    ingest.ingest_new_feeds(store, land_feed(tmp_path, 19, record(1, 11, 19)))
    ingest.ingest_new_feeds(
        store, land_feed(tmp_path, 20, record(1, 22, 20), record(1, 5, 5))
    )
    columns = "scheme_code nav growth_from_start_pct day_return_pct"
    ingested_rows = [(1, 5, -50, -50), (1, 11, 10, 10), (1, 22, 120, 100)]
    assert values(store.read(CURRENT_NAV), columns) == ingested_rows
    assert set(values(store.read(NAV_HISTORY), columns)) == {
        (1, 10, None, None),
        (2, 4, 0, 0),
        *ingested_rows,
    }


@pytest.mark.parametrize("files_per_batch", [1, 1000])
def test_latest_download_wins_regardless_of_batching_and_mtime(
    store, tmp_path, monkeypatch, files_per_batch
):
    monkeypatch.setattr("navlake.streaming.runner.FILES_PER_BATCH", files_per_batch)
    for mtime_offset, (day, nav) in enumerate([(18, 11), (20, 11), (19, 5)]):
        feeds_dir = land_feed(tmp_path, day, record(1, nav, 18), record(day, 1, 18))
        os.utime(
            f"{feeds_dir}/202508{day}T230000/NAVAll.txt", (0, 1.7e9 + mtime_offset)
        )
    ingest.ingest_new_feeds(store, feeds_dir)
    for table in (NAV_HISTORY, CURRENT_NAV):
        assert values(store.read(table), "scheme_code nav") == [
            (1, 11),
            (18, 1),
            (19, 1),
            (20, 1),
        ]


def test_growth_is_backfilled_after_first_nav_is_corrected(store, tmp_path):
    populate_table(
        store, NAV_HISTORY, "scheme_code nav_date nav", [(1, august(1), None)]
    )
    ingest.ingest_new_feeds(store, land_feed(tmp_path, 19, record(1, 11, 19)))
    ingest.ingest_new_feeds(
        store, land_feed(tmp_path, 20, record(1, 11, 19), record(1, 10, 1))
    )
    for table in (NAV_HISTORY, CURRENT_NAV):
        assert values(store.read(table), "nav growth_from_start_pct") == [
            (10, 0),
            (11, 10),
        ]


def test_day_return_is_recomputed_when_growth_stays_null(store, tmp_path):
    populate_table(
        store,
        NAV_HISTORY,
        "scheme_code nav_date nav",
        [(1, august(1), None), (1, august(18), 10)],
    )
    for day, nav in ((19, 11), (20, 12)):
        ingest.ingest_new_feeds(store, land_feed(tmp_path, day, record(1, nav, 19)))
    assert values(
        store.read(CURRENT_NAV), "nav growth_from_start_pct day_return_pct"
    ) == [(12, None, 20)]


def test_multipart_download_is_not_split_across_batches(store, tmp_path, monkeypatch):
    monkeypatch.setattr("navlake.streaming.runner.FILES_PER_BATCH", 1)
    write_lines(
        tmp_path / "feeds" / "20250819T230000" / "NAVAll.txt.part-00001",
        record(1, 12, 19),
        record(2, 5, 19),
    )
    prices.keep_nav_board(store, land_feed(tmp_path, 19, record(1, 11, 19)))
    assert values(store.read(tables.NAV_BOARD), "scheme_code nav") == [(1, 12), (2, 5)]


@pytest.mark.parametrize(
    "job, table",
    [
        (ingest.ingest_archive_files, NAV_HISTORY),
        (prices.pass_distinct_navs, tables.DISTINCT_NAVS),
        (prices.raise_move_alerts, tables.MOVE_ALERTS),
    ],
)
def test_batch_replay_is_idempotent(store, tmp_path, job, table):
    def land_inputs(day):
        write_lines(tmp_path / "feeds" / f"mf_{day}.txt", record(1, day, day))
        return land_feed(tmp_path, day, record(1, day, day))

    populate_table(store, NAV_HISTORY, "scheme_code nav_date nav", [(1, august(1), 1)])
    job(store, land_inputs(19))
    store = simulate_crash(store, tmp_path)
    job(store, land_inputs(20))
    assert values(store.read(table).filter("nav > 1"), "nav") == [(19,), (20,)]


def test_checkpoint_loss_does_not_skip_or_reload_files(store, tmp_path):
    write_lines(tmp_path / "in" / "mf_1.txt", record(1, 10, 1))
    ingest.ingest_archive_files(store, str(tmp_path / "in"))
    store = simulate_crash(store, tmp_path, lost="streams")
    write_lines(tmp_path / "in" / "mf_2.txt", record(2, 20, 1))
    ingest.ingest_archive_files(store, str(tmp_path / "in"))
    assert values(store.read(NAV_HISTORY), "amc_code nav") == [(1, 10), (2, 20)]


def test_alerts_include_source_line_number(store, tmp_path, set_option):
    set_option("spark.sql.files.minPartitionNum", "1")
    populate_table(
        store,
        NAV_HISTORY,
        "scheme_code nav_date nav",
        [(1, august(18), 100), (1, august(19), 500)],
    )
    land_feed(tmp_path, 19, record(1, 102, 19), "", record(1, 102.0001, 19))
    prices.raise_move_alerts(
        store, land_feed(tmp_path, 20, record(1, 0, 20), record(1, 1, 18))
    )
    assert values(store.read(tables.MOVE_ALERTS), "nav line_no base_nav") == [
        (0, 2, 500),
        (102.0001, 4, 100),
    ]


def test_late_arriving_download_does_not_overwrite_newer_nav(store, tmp_path):
    prices.keep_nav_board(
        store, land_feed(tmp_path, 20, record(1, 12, 19), record(1, 1, 2))
    )
    prices.keep_nav_board(
        store,
        land_feed(tmp_path, 19, record(1, 99, 19), record(1, 10, 18), record(1, 0, 20)),
    )
    board_rows = values(
        store.read(tables.NAV_BOARD), "nav previous_date previous_nav change_pct"
    )
    assert board_rows == [(12, august(18), 10, 20)]


def test_quote_bars_include_late_polls_without_double_counting(store, tmp_path):
    quotes.keep_quote_bars(store, land_poll(tmp_path, 1, 30, 100))
    store = simulate_crash(store, tmp_path)
    land_poll(tmp_path, 2, 50, "null")
    quotes.keep_quote_bars(store, land_poll(tmp_path, 3, 10, 90))
    assert values(
        store.read(tables.QUOTE_BARS), "polls failed_polls open_value close_value"
    ) == [(3, 1, 90, 100)]


def test_live_comparison_updates_when_either_stream_advances(store, tmp_path):
    populate_table(
        store, tables.BENCHMARKS, "benchmark_id benchmark_name", [(4, "NIFTY 50")]
    )
    populate_table(store, tables.MAPPING, "scheme_code benchmark_id", [(1, 4)])
    source_dirs = land_feed(tmp_path, 19, record(1, 10, 19)), land_poll(
        tmp_path, 1, 59, "null"
    )

    def refresh_comparison():
        quotes.keep_live_comparison(store, *source_dirs)
        return values(store.read(tables.LIVE_COMPARISON), "nav index_value")

    assert refresh_comparison() == []
    land_poll(tmp_path, 2, 30, 100)
    assert refresh_comparison() == [(10, 100)]
    land_feed(tmp_path, 20, record(1, "N.A.", 19))
    assert refresh_comparison() == [(None, 100)]
