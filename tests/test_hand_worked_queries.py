"""End-to-end query tests for edge cases, using synthetic funds and manually calculated expected results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from navlake import tables
from navlake.cli import main
from navlake.queries.catalog import QUERIES
from tests.building import HEADER, august, record, values, write_table

YEAR_AGO, TODAY = date(2024, 8, 20), august(20)


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that takes input rows by table name. Omitted tables are empty."""

    def run_query(query_name, **rows_by_table):
        for table in (*tables.STORED_TABLES, tables.FEED_LINES, tables.ARCHIVE_LINES):
            write_table(tmp_path, table, rows_by_table.get(table.name, []))
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def with_ids(rows):
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def price(value):
    return None if value is None else Decimal(value)


def nav_rows(*rows):
    return with_ids((code, day, *map(price, prices)) for code, day, *prices in rows)


def feed_line_rows(*files):
    return [
        ("NAVAll.txt", datetime(2025, 8, day), *line)
        for day, lines in enumerate(files, 1)
        for line in enumerate([HEADER, *lines])
    ]


def round_floats(rows):
    return [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


def test_capture_ratios_exclude_flat_benchmark_months(run):
    days = [date(2025, month, 28) for month in range(1, 5)]
    result_df = run(
        "capture_ratios",
        nav_history=nav_rows(*zip([1] * 4, days, [100, 105, 84, 90])),
        benchmark_history=with_ids(zip([4] * 4, days, [100.0, 110.0, 99.0, 99.0])),
        scheme_benchmark_mapping=[(1, 4)],
    )
    assert round_floats(
        values(result_df, "up_months up_capture_pct down_months down_capture_pct")
    ) == [(1, 50, 1, 200)]


def test_direct_plan_advantage_pairs_by_last_plan_keyword_within_fund_house(run):
    plans = [
        ("Regular Savings Fund - Direct Plan - Growth", 1, 112),
        ("Regular Savings Fund - Growth - Regular Plan", 2, 110),
        ("Regular Savings Fund - Regular Plan - Payout", 1, 50),
        ("Regular Savings Fund - Regular Plan - Growth", 3, 70),
    ]
    result_df = run(
        "direct_plan_advantage",
        mutual_fund_company=with_ids([("Alpha",), ("ALPHA",), ("Beta",)]),
        mutual_fund_scheme=[
            (n, n, f"The {name}", None, company)
            for n, (name, company, _) in enumerate(plans)
        ],
        nav_history=nav_rows(
            *(
                (n, *row)
                for n, plan in enumerate(plans)
                for row in [(YEAR_AGO, 100), (TODAY, plan[2])]
            )
        ),
    )
    assert round_floats(values(result_df, "fund_house fund advantage_pct")) == [
        ("alpha", "the regular savings fund", 2)
    ]


def test_load_delays_deduplicate_prices_restore_amc_codes_and_allow_three_day_delay(
    run,
):
    rows = [
        (1, 1, 7, 4),
        (1, 2, 0, 6),
        (1, 2, 0, 19),
        (1, 3, None, 5),
        (2, 1, 0, 1),
        (3, 1, None, 1),
    ]
    history = with_ids(
        (code, august(day), 1, None, None, amc, datetime(2025, 8, load_day))
        for code, day, amc, load_day in rows
    )
    columns = "amc_code prices late_prices mean_delay_days longest_delay_days"
    assert values(run("load_delays", nav_history=history), columns) == [
        (None, 2, 0, 0, 0),
        (7, 3, 1, 3, 4),
    ]


def test_approx_active_schemes_returns_grand_total_when_no_prices_exist(run):
    result_df = run("approx_active_schemes", nav_history=nav_rows((1, TODAY, None)))
    assert values(result_df, "amc_code month_start records approx_schemes") == [
        (None, None, 0, 0)
    ]


def test_frozen_prices_require_five_consecutive_equal_prices(run):
    prices = [1, 1, 1, 1, 2, 2, None, 2, 2, 2, 1, 1, 1, 1, 1]
    result_df = run(
        "frozen_prices",
        nav_history=nav_rows(
            *((1, august(day), nav) for day, nav in enumerate(prices, 1))
        ),
    )
    expected = [(august(5), august(10), 5, False), (august(11), august(15), 5, True)]
    assert values(result_df, "first_date last_date priced_days is_ongoing") == expected


def test_trailing_returns_use_latest_price_as_of_start_date(run):
    result_df = run(
        "trailing_returns",
        nav_history=nav_rows(
            (1, date(2025, 7, 20), 50),
            (1, august(14), 80),
            (1, august(19), 100),
            (1, august(21), 999),
        ),
        benchmark_history=with_ids([(4, august(13), 100.0), (4, TODAY, 110.0)]),
        scheme_benchmark_mapping=[(1, 9), (1, 4)],
    )
    returns = {"1W": (100, 10, 90), "1M": (100, None, None)}
    expected = [
        (horizon, *returns.get(horizon, [None] * 3))
        for horizon in ("1M", "1W", "1Y", "2Y", "3M", "6M")
    ]
    assert (
        round_floats(
            values(result_df, "horizon fund_return_pct benchmark_return_pct excess_pct")
        )
        == expected
    )


GROWTH_TABLES = {
    "nav_history": nav_rows(
        (1, date(2024, 8, 19), 10),
        (1, date(2024, 8, 21), 20),
        (1, TODAY, 1),
        (1, TODAY, 30),
    ),
    "benchmark_history": with_ids(
        [(4, date(2020, 1, 1), 50.0), (4, YEAR_AGO, 100.0), (4, TODAY, 125.0)]
    ),
    "mutual_fund_scheme": [(1, 1, "One")],
    "scheme_benchmark_mapping": [(1, 4), (1, 4)],
}


def alternating_prices(key, even_price, odd_price, days=31):
    return [
        (key, date(2025, 1, 1) + timedelta(days=n), odd_price if n % 2 else even_price)
        for n in range(days)
    ]


# Daily returns alternate between +25% and -20% for index 4, and +100% and -50% for the funds. Fund 2 has only 29 returns.
ALTERNATING_PRICE_TABLES = {
    "nav_history": nav_rows(
        *alternating_prices(1, 1, 2), *alternating_prices(2, 1, 2, days=30)
    ),
    "benchmark_history": with_ids(
        [
            *alternating_prices(3, 5.0, 4.0),
            *alternating_prices(4, 4.0, 5.0),
            *alternating_prices(5, 1.0, 2.0),
        ]
    ),
}


def test_peer_leaderboard_returns_top_ten_breaks_ties_by_code_and_excludes_stale_funds(
    run,
):
    latest_navs = [(code, august(11), 110) for code in range(1, 12)] + [
        (12, TODAY, 111),
        (13, august(10), 999),
    ]
    result_df = run(
        "peer_leaderboard",
        nav_history=nav_rows(
            *((code, YEAR_AGO, 100) for code in range(1, 14)), *latest_navs
        ),
        scheme_benchmark_mapping=[(code, 4) for code in range(1, 14)],
    )
    expected = [(rank, code, 12) for rank, code in enumerate([12, *range(1, 10)], 1)]
    assert (
        values(result_df.filter("horizon = '1Y'"), "place scheme_code peers")
        == expected
    )


def test_top_daily_movers_are_limited_to_ten_and_exclude_unchanged_prices(run):
    latest_navs = [(code, TODAY, 101) for code in range(1, 12)] + [
        (12, TODAY, 100),
        (13, TODAY, 99),
        (14, TODAY, 0),
    ]
    result_df = run(
        "top_daily_movers",
        nav_history=nav_rows(
            *((code, august(1), 100) for code in range(1, 15)), *latest_navs
        ),
    )
    expected = [("gain", code, code, 1) for code in range(1, 11)] + [
        ("loss", 1, 14, -100),
        ("loss", 2, 13, -1),
    ]
    assert values(result_df, "direction place scheme_code day_return_pct") == expected


def test_fund_house_scorecard_requires_strict_outperformance_and_groups_by_company_name(
    run,
):
    end_navs = {1: 110, 2: 120, 3: 100, 4: 500}
    result_df = run(
        "fund_house_scorecard",
        nav_history=nav_rows(
            *(
                (code, *row)
                for code, nav in end_navs.items()
                for row in [(YEAR_AGO, 100), (TODAY, nav)]
            )
        ),
        benchmark_history=with_ids([(4, YEAR_AGO, 100.0), (4, TODAY, 110.0)]),
        scheme_benchmark_mapping=[(code, 4) for code in end_navs],
        mutual_fund_scheme=[(code, code, "Fund", None, code) for code in end_navs],
        mutual_fund_company=with_ids([("House",), ("House",), ("HOUSE",)]),
    )
    company_rows = [
        (name, index, *metrics)
        for name, *metrics in [("HOUSE", 1, 0, -10), ("House", 2, 1, 5)]
        for index in (None, 4)
    ]
    columns = "company_name benchmark_id schemes beating mean_excess_pct"
    assert round_floats(values(result_df, columns)) == [
        (None, None, 3, 1, 0),
        *company_rows,
    ]


def test_integrity_report_counts_rows_and_violations_per_check(run):
    result_df = run(
        "integrity_report",
        nav_history=nav_rows(
            (1, TODAY, 5, 2, 1), (1, TODAY, None, 1, 1), (9, august(21), 0, 1, None)
        ),
        current_nav=nav_rows(
            (1, TODAY, None), (1, TODAY, 5), (1, august(1), 5), (1, august(1), 5)
        ),
        mutual_fund_scheme=with_ids(
            (code, "Fund", None, company)
            for code, company in [(1, 1), (1, None), (2, 7)]
        ),
        mutual_fund_company=[(1, "House")],
        scheme_benchmark_mapping=[(1, 4), (1, 4), (1, 5), (8, 4)],
        benchmark_index=[(4, "Index")],
    )
    assert {
        row.check_name: (row.rows_checked, row.violations)
        for row in result_df.collect()
    } == {
        "history_repeated_key": (3, 1),
        "history_bad_nav": (3, 2),
        "history_crossed_prices": (3, 1),
        "history_future_date": (3, 1),
        "history_unknown_scheme": (3, 1),
        "current_not_in_history": (4, 2),
        "current_differs": (4, 1),
        "scheme_repeated_code": (3, 1),
        "scheme_without_company": (3, 2),
        "mapping_repeated_code": (4, 2),
        "mapping_unknown_scheme": (4, 1),
        "mapping_unknown_benchmark": (4, 1),
    }


def test_reconciliation_is_limited_to_archive_date_range_and_distinguishes_null_from_missing(
    run,
):
    lines = [
        record(1, 9, 2),
        record(1, 1, 2),
        record(1, "N.A.", 3),
        record(1, "N.A.", 5),
        record(1, 6, 6),
    ]
    stored_navs = {1: 1, 2: 1, 3: None, 4: 4, 6: None, 7: 7}
    result_df = run(
        "reconcile_archive_history",
        archive_lines=[("mf_1.txt", *line) for line in enumerate(lines)],
        nav_history=nav_rows(
            *((1, august(day), nav) for day, nav in stored_navs.items())
        ),
    )
    assert values(result_df, "nav_date status archive_nav history_nav") == [
        (august(4), "missing_in_archive", None, 4),
        (august(5), "missing_in_history", None, None),
        (august(6), "nav_differs", 6, None),
    ]


def test_scheme_name_history_starts_new_period_for_reused_name_and_ignores_empty_names(
    run,
):
    lines = [
        record(1, 1, day, name)
        for day, name in [(1, "A"), (2, ""), (5, "A"), (6, "X"), (6, "a"), (9, "A")]
    ]
    result_df = run(
        "scheme_name_history",
        archive_lines=[("mf_1.txt", *line) for line in enumerate(lines)],
    )
    expected = [
        (august(1), august(6), "A", 2),
        (august(6), august(9), "a", 1),
        (august(9), None, "A", 1),
    ]
    assert values(result_df, "valid_from valid_to scheme_name records") == expected


def test_scheme_master_changes_distinguish_null_from_empty_type(run):
    result_df = run(
        "scheme_master_changes",
        feed_lines=feed_line_rows(
            ["House", "1;Open;-;One", "2;;-;Two", "4;Open;-;Four"]
        ),
        mutual_fund_scheme=with_ids(
            [
                (1, "Old", "Open", 1),
                (1, "One", "Open", 1),
                (2, "Two", None, 1),
                (3, "Three"),
            ]
        ),
        mutual_fund_company=[(1, "House")],
    )
    expected = [
        (2, "changed", None, ""),
        (3, "removed", None, None),
        (4, "added", None, "Open"),
    ]
    assert values(result_df, "scheme_code change_kind old_type new_type") == expected


def test_nav_restatements_detect_changes_between_consecutive_downloads(run):
    prices = [[7, 1], ["1.00"], ["N.A."], [""], [1]]
    result_df = run(
        "nav_restatements",
        feed_lines=feed_line_rows(
            *([record(1, nav, 1) for nav in navs] for navs in prices)
        ),
    )
    expected = [(datetime(2025, 8, 3), 1, None), (datetime(2025, 8, 5), None, 1)]
    assert values(result_df, "fetched_at old_nav new_nav") == expected


def test_audit_daily_runs_counts_matched_rows_and_new_keys_in_both_tables(run):
    result_df = run(
        "audit_daily_runs",
        feed_lines=feed_line_rows(
            [record(1, 1, 1), record(1, 2, 1), record(2, 1, 1)], [], [record(2, 1, 1)]
        ),
        nav_history=nav_rows(*[(1, august(1), 2)] * 3),
    )
    assert [
        row_count for _, row_count in values(result_df, "load_timestamp rows_inserted")
    ] == [3 + 1 + 2, 0, 2]


def test_audit_daily_summary_includes_days_without_runs_and_null_timestamps(run):
    runs = [
        (5, datetime(2025, 8, 1, 23, 59)),
        (None, datetime(2025, 8, 1)),
        (0, datetime(2025, 8, 3)),
        (7, None),
    ]
    result_df = run(
        "audit_daily_summary", etl_audit=[("job", None, *entry) for entry in runs]
    )
    expected = [
        (None, 1, 0, 7),
        (august(1), 2, 1, 5),
        (august(2), 0, 0, 0),
        (august(3), 1, 1, 0),
    ]
    assert values(result_df, "run_date runs empty_runs total_rows") == expected
