"""Test jobs on landed files: output tables, reports, and table state after reruns and failures."""

from datetime import date, datetime

import pytest

from navlake import tables
from navlake.errors import UnknownBenchmarkError
from navlake.plans import benchmarks, daily, initial, maintenance, master, steps
from navlake.plans.steps import MergeCount
from navlake.sources.store import Store
from navlake.tables import (
    AUDIT,
    BENCHMARK_HISTORY,
    BENCHMARKS,
    CURRENT_NAV,
    MAPPING,
    NAV_HISTORY,
)
from tests.building import (
    HEADER,
    august,
    failing_write,
    populate_table,
    make_df,
    record,
    values,
    write_lines,
    write_table,
)
from tests.conftest import LOAD_TIME

QUOTE = '{"data": [{"lastPrice": 110}]}'
NAV_COLUMNS = "scheme_code nav_date nav amc_code"
RETURN_COLUMNS = "growth_from_start_pct day_return_pct"
STORED_NAVS = [
    (1, august(18), 10, 7),
    (1, august(19), 11, 7),
    (1, august(19), 12, None),
    (2, august(20), 20, 8),
]


@pytest.fixture
def stocked(store, tmp_path):
    navs = [
        (n, code, day, nav, None, None, amc)
        for n, (code, day, nav, amc) in enumerate(STORED_NAVS, 1)
    ]
    rows_by_table = {
        NAV_HISTORY.name: navs,
        CURRENT_NAV.name: navs[2:],
        BENCHMARKS.name: [(4, "NIFTY 50", "^OLD")],
        BENCHMARK_HISTORY.name: [(1, 4, august(18), 100.0), (2, 4, august(19), 105.0)],
        tables.SCHEMES.name: [
            (1, 1, "One Large Cap"),
            (2, 2, "Two Gilt"),
            (3, 3, "Three Nifty 50"),
            (4, 3, "Midcap"),
        ],
        MAPPING.name: [(1, 9), (1, 4), (2, 4)],
    }
    for table in tables.STORED_TABLES:
        write_table(tmp_path, table, rows_by_table.get(table.name, []))
    return store.adopt(str(tmp_path))


@pytest.fixture
def feed(tmp_path):
    lines = [
        record(1, 99, 20),
        record(1, 15, 20),
        record(1, 12.5, 19),
        record(2, "N.A.", 20),
        record(3, 30, 1),
    ]
    return write_lines(tmp_path / "NAVAll.txt", HEADER, *lines)


@pytest.fixture
def archive_folder(tmp_path):
    folder = tmp_path / "archive"
    write_lines(
        folder / "mf_5.txt",
        HEADER,
        record(1, 1, 1),
        record(1, 2, 1),
        record(1, "junk", 2),
    )
    write_lines(folder / "mf_6.txt", record(2, 3, 20))
    write_lines(folder / "mf_6_copy.txt", record(2, 3, 20))
    write_lines(folder / "mf_9.txt", HEADER)
    write_lines(folder / "mf_misc.txt", record(3, 4, 1))
    return str(folder)


def test_daily_refresh_writes_four_tables_and_is_idempotent_except_for_audit(
    stocked, feed
):
    with failing_write(AUDIT):
        daily.daily_refresh(stocked, august(25), feed, QUOTE)
    store = stocked.reopen()
    report = daily.daily_refresh(store, august(25), feed, QUOTE)
    assert report == daily.RefreshReport(
        august(20), MergeCount(4, 3, 2), MergeCount(4, 2, 2), 4, 110
    )

    expected = [
        (1, august(19), 12.5, 0, None, None),
        (1, august(20), 15, 0, 50, 20),
        (2, august(20), None, 0, None, 0),
        (3, august(1), 30, 0, None, None),
    ]
    assert (
        values(store.read(CURRENT_NAV), f"{NAV_COLUMNS} {RETURN_COLUMNS}") == expected
    )
    assert values(store.read(NAV_HISTORY), f"{NAV_COLUMNS} {RETURN_COLUMNS}") == [
        (*STORED_NAVS[0], None, None),
        expected[0],
        *expected,
    ]
    ids, timestamps = zip(*values(store.read(NAV_HISTORY), "nav_id created_at"))
    assert (ids[:4], len(set(ids)), timestamps) == (
        (1, 2, 3, 4),
        6,
        (*[None] * 4, LOAD_TIME, LOAD_TIME),
    )
    index_levels = values(
        store.read(BENCHMARK_HISTORY), "index_date index_value growth_from_start_pct"
    )
    assert index_levels == [
        (august(18), 100, None),
        (august(19), 105, None),
        (august(20), 110, 10),
    ]

    output_tables = (NAV_HISTORY, CURRENT_NAV, BENCHMARK_HISTORY)
    rows_before_rerun = [sorted(store.read(table).collect()) for table in output_tables]
    daily.daily_refresh(store, august(25), feed, QUOTE)
    assert [
        sorted(store.read(table).collect()) for table in output_tables
    ] == rows_before_rerun
    assert (
        values(store.read(AUDIT), "rows_inserted load_timestamp")
        == [(9, LOAD_TIME)] * 2
    )


def test_daily_refresh_commits_prices_when_benchmark_is_unregistered(store, feed):
    with pytest.raises(UnknownBenchmarkError):
        daily.daily_refresh(store, august(20), feed, QUOTE)
    assert store.reopen().table_names() == [
        CURRENT_NAV.name,
        NAV_HISTORY.name,
        tables.PRICE_ANCHORS.name,
    ]
    assert store.reopen().read(NAV_HISTORY).count() == 4


def test_upsert_rewrites_only_changed_dates(stocked):
    rows = [(1, august(18), 10, None, None, 0), (2, august(20), 21, None, None, 0)]
    batch = steps.stage(
        make_df(stocked.spark, NAV_HISTORY, " ".join(tables.NAV_COLUMNS), rows)
    )
    with stocked.publish():
        steps.upsert_nav_keep_amc(stocked, NAV_HISTORY, batch)
        steps.upsert_nav_keep_amc(stocked, NAV_HISTORY, batch)
    _, rewritten_folder = stocked.folders(NAV_HISTORY)
    assert values(stocked.spark.read.parquet(rewritten_folder), NAV_COLUMNS) == [
        (2, august(20), 21, 8)
    ]


def test_upsert_handles_extreme_dates(store):
    days = [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    with store.publish():
        for nav in (1, 2):
            rows = [(1, day, nav, None, None, 0) for day in days]
            batch = steps.stage(
                make_df(store.spark, NAV_HISTORY, " ".join(tables.NAV_COLUMNS), rows)
            )
            steps.upsert_nav_keep_amc(store, NAV_HISTORY, batch)
    assert values(store.read(NAV_HISTORY), "nav_date nav") == [(day, 2) for day in days]


def test_daily_compare_promotes_run_date_rows_and_stores_invalid_quote_as_null(
    stocked, feed
):
    report = daily.daily_compare(stocked, august(20), feed, "<html>")
    assert (report.upserted, report.promoted, len(report.preview)) == (4, 2, 6)
    promoted_rows = [(1, august(20), 15, 0), (2, august(20), None, 8)]
    assert (
        values(stocked.read(NAV_HISTORY).filter("nav_id > 4"), NAV_COLUMNS)
        == promoted_rows
    )
    assert values(stocked.read(CURRENT_NAV), NAV_COLUMNS) == [
        (1, august(19), 12.5, None),
        *promoted_rows,
        (3, august(1), 30, 0),
    ]
    assert values(stocked.read(BENCHMARK_HISTORY), "index_date index_value")[-1] == (
        august(20),
        None,
    )
    assert values(stocked.read(AUDIT), "table_name file_name rows_inserted") == [
        (*daily.COMPARE_AUDIT, 6)
    ]


def test_backfill_writes_only_run_date_rows_to_current_nav(stocked, feed):
    report = daily.backfill_recent(stocked, august(20), feed, days=2)
    assert (report.history.records, report.current.records) == (3, 2)
    assert values(stocked.read(CURRENT_NAV), NAV_COLUMNS) == [
        STORED_NAVS[2],
        (1, august(20), 15, 0),
        (2, august(20), None, 8),
    ]
    assert values(stocked.read(NAV_HISTORY), "nav_id nav")[:4] == [
        (1, 10),
        (2, 12.5),
        (3, 12.5),
        (4, None),
    ]


def test_reload_snapshots_overwrites_only_dates_with_valid_files(stocked, tmp_path):
    write_lines(
        tmp_path / "in" / "NAVAll_20-Aug-2025.txt",
        "12;House",
        "1001;Open;-;Fund;5;01-Jan-2020",
    )
    write_lines(tmp_path / "in" / "NAVAll_19-Aug-2025.txt", "<html>")
    days = [august(18), august(19), august(20)]
    assert daily.reload_snapshots(stocked, august(20), str(tmp_path / "in"), days) == {
        august(20): 1
    }
    assert values(stocked.read(NAV_HISTORY), NAV_COLUMNS) == [
        *STORED_NAVS[:3],
        (1001, august(20), 5, 12),
    ]
    assert values(stocked.read(CURRENT_NAV), NAV_COLUMNS) == [
        STORED_NAVS[2],
        (1001, august(20), 5, 12),
    ]


def test_map_schemes_requires_benchmarks_and_optionally_audits(stocked, tmp_path):
    with pytest.raises(UnknownBenchmarkError):
        master.map_schemes(Store(stocked.spark, str(tmp_path / "empty")))
    assert (
        master.map_schemes(stocked, audit=False)
        == master.map_schemes(stocked)
        == master.MappingReport(2, 2, 2, 4)
    )
    assert values(stocked.read(MAPPING), "scheme_code benchmark_id") == [
        (1, 4),
        (1, 4),
        (2, 4),
        (3, 4),
    ]
    assert values(stocked.read(AUDIT), "table_name rows_inserted") == [
        (MAPPING.name, 2)
    ]


def test_load_benchmarks_preserves_ids_and_reports_tickers_without_data(stocked):
    bars = [
        (1, "^NSEI", "2025-08-19", 106.0),
        (2, "^NSEI", "2025-08-17", 99.0),
        (3, "^NSEI", "2025-08-20", 1.0),
    ]
    bars = make_df(
        stocked.spark, tables.INDEX_BARS, "seq ticker bar_date close_value", bars
    )
    report = benchmarks.load_benchmarks(stocked, august(20), bars)
    assert report == benchmarks.BenchmarkReport(
        {"NIFTY 50": 2, "BSE Sensex": 0}, ["^BSESN"], 3
    )
    registry = values(stocked.read(BENCHMARKS), "benchmark_id ticker created_at")
    assert registry == [(4, "^NSEI", None), (5, "^BSESN", LOAD_TIME)]
    assert values(stocked.read(BENCHMARK_HISTORY), "history_id index_value")[:2] == [
        (1, 100),
        (2, 106),
    ]


def test_upsert_index_quotes_reports_unregistered_benchmarks(stocked):
    polls = [
        (n, name, datetime(2025, 8, 19, 15), QUOTE)
        for n, name in enumerate(["NIFTY 50", "Other"])
    ]
    polls = make_df(
        stocked.spark,
        tables.INDEX_QUOTES,
        "quote_id benchmark_name fetched_at payload",
        polls,
    )
    assert benchmarks.upsert_index_quotes(stocked, polls) == benchmarks.QuoteReport(
        1, 1
    )
    assert values(
        stocked.read(tables.UNREGISTERED_NAMES), "benchmark_name polled_days"
    ) == [("Other", 1)]
    assert values(
        stocked.read(BENCHMARK_HISTORY), "history_id growth_from_start_pct"
    ) == [(1, None), (2, 10)]


def test_initial_load_creates_all_tables_and_flags_empty_ones(
    store, tmp_path, archive_folder
):
    feed_path = write_lines(
        tmp_path / "NAVAll.txt", "A House", record(1, 10, 20, "One Sensex Fund")
    )
    bars_path = write_lines(
        tmp_path / "bars.csv",
        "seq,ticker,bar_date,close_value,adj_close",
        "1,^BSESN,2025-08-01,50,",
    )
    counts = initial.initial_load(
        store, august(20), feed_path, archive_folder, bars_path
    )
    assert [row.table_name for row in counts if row.is_empty] == [CURRENT_NAV.name]
    assert {table.name for table in tables.STORED_TABLES} < set(
        store.reopen().table_names()
    )
    comparison_df = daily.stored_comparison(store, august(20))
    assert values(comparison_df, "benchmark_id nav index_value") == [
        (2, 1, 50),
        (2, 2, 50),
    ]


def test_maintenance_jobs_persist_repairs_to_history(stocked, feed):
    maintenance.restore_amc_codes(stocked)
    maintenance.dedupe_nav_history(stocked)
    assert values(stocked.reopen().read(NAV_HISTORY), "nav_id amc_code") == [
        (1, 7),
        (3, 7),
        (4, 8),
    ]
    maintenance.repair_returns_after_backfill(stocked, august(20), feed)
    assert values(
        stocked.reopen().read(NAV_HISTORY), f"scheme_code nav {RETURN_COLUMNS}"
    ) == [
        (1, 10, None, None),
        (1, 12.5, 25, 25),
        (1, 15, 50, 20),
        (2, None, None, 0),
    ]


def test_fill_latest_returns_recomputes_only_incomplete_rows(store):
    columns = f"scheme_code nav_date nav {RETURN_COLUMNS}"
    prior_rows = [(code, august(1), 10, None, None) for code in (1, 2)]
    populate_table(
        store,
        NAV_HISTORY,
        columns,
        [*prior_rows, (1, august(2), 11, 77.0, 88.0), (2, august(2), 12, 77.0, None)],
    )
    populate_table(
        store,
        CURRENT_NAV,
        "scheme_code nav_date",
        [(code, august(2)) for code in (1, 2, 3)],
    )
    assert maintenance.fill_latest_returns(store, august(20)) == august(2)
    assert values(store.read(CURRENT_NAV), f"scheme_code {RETURN_COLUMNS}") == [
        (1, 77, 88),
        (2, 20, 20),
        (3, None, None),
    ]
    assert values(store.read(NAV_HISTORY, [august(1)]), columns) == prior_rows


def test_initial_load_continues_without_index_data(
    store, tmp_path, archive_folder, caplog
):
    feed_path = write_lines(
        tmp_path / "NAVAll.txt", "A House", record(1, 10, 20, "One Sensex Fund")
    )

    def get_readiness_counts():
        counts_df = initial.benchmark_readiness(store.reopen(), august(20))
        return values(
            counts_df, "benchmark_id mapped_schemes nav_rows index_rows comparison_rows"
        )

    initial.initial_load(
        store, august(20), feed_path, archive_folder, str(tmp_path / "missing.parquet")
    )
    assert (
        "No data for NIFTY 50" in caplog.text
        and "No data for BSE Sensex" in caplog.text
    )
    (tmp_path / "empty").mkdir()
    no_close_path = write_lines(
        tmp_path / "no_close.csv",
        "seq,ticker,bar_date,adj_close",
        "1,^BSESN,2025-08-01,50",
    )
    for bars_path in (
        str(tmp_path / "empty"),
        write_lines(tmp_path / "empty.csv"),
        no_close_path,
    ):
        assert benchmarks.load_benchmarks(
            store, august(20), bars_path
        ).tickers_without_data == ["^NSEI", "^BSESN"]
    assert get_readiness_counts() == [(1, 0, 0, 0, 0), (2, 1, 2, 0, 0)]
    bars_path = write_lines(
        tmp_path / "bars.csv",
        "seq,ticker,bar_date,close_value",
        "1,^BSESN,2025-08-01,50",
    )
    benchmarks.load_benchmarks(store, august(20), bars_path)
    assert get_readiness_counts() == [(1, 0, 0, 0, 0), (2, 1, 2, 1, 2)]


def test_roll_over_preserves_all_keys_when_retried_after_failure(store):
    populate_table(
        store,
        NAV_HISTORY,
        "nav_id scheme_code nav_date nav",
        [(70, 1, august(1), None)],
    )
    current_rows = [(1, 1, august(1), 5), (9, 1, august(2), 7), (2, 1, august(2), 6)]
    current_rows += [(3, 1, august(3), None), (4, 2, august(1), 0)]
    populate_table(store, CURRENT_NAV, "nav_id scheme_code nav_date nav", current_rows)
    with failing_write(CURRENT_NAV):
        maintenance.roll_over_current_nav(store)
    reports = [maintenance.roll_over_current_nav(store.reopen()) for _ in range(2)]
    assert reports == [
        maintenance.RollOverReport(saved=3, kept=2),
        maintenance.RollOverReport(saved=0, kept=2),
    ]
    assert (
        values(store.reopen().read(CURRENT_NAV), "nav_id scheme_code nav_date nav")
        == current_rows[3:]
    )
    inserted_rows = values(
        store.reopen().read(NAV_HISTORY).filter("nav_id > 70"),
        "scheme_code nav_date nav created_at",
    )
    assert inserted_rows == [
        (1, august(2), 7, LOAD_TIME),
        (1, august(3), None, LOAD_TIME),
        (2, august(1), 0, LOAD_TIME),
    ]


@pytest.mark.parametrize(
    "first_job",
    [maintenance.fill_latest_returns, daily.promote_current_to_history],
    ids=["updates only", "empty"],
)
def test_ids_stay_unique_regardless_of_first_write(stocked, tmp_path, first_job):
    for table in (NAV_HISTORY, CURRENT_NAV):
        write_table(
            tmp_path,
            table,
            [(1, 1, august(20), 10), (2, 2, august(18), 20), (3, 3, august(19), 30)],
        )
    first_job(stocked.adopt(str(tmp_path)), august(25))
    store = stocked.reopen()
    feed_path = write_lines(
        tmp_path / "NAVAll.txt", record(3, 99, 19), record(4, 40, 19)
    )
    daily.daily_compare(store, august(19), feed_path, QUOTE)
    for table, inserted_rows in ((NAV_HISTORY, [(40,), (99,)]), (CURRENT_NAV, [(40,)])):
        ids = values(store.read(table), "nav_id")
        assert (
            len(set(ids)) == len(ids)
            and values(store.read(table).filter("nav_id > 3"), "nav") == inserted_rows
        )
    maintenance.dedupe_nav_history(store)
    assert values(store.read(NAV_HISTORY), "nav") == [(10,), (20,), (40,), (99,)]
