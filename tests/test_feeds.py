"""Tests for the parsers on one feed that exposes their differences. Its funds and malformed lines are synthetic."""

from functools import partial

import pytest

from navlake.operators import feeds, master
from navlake.tables import FEED_LINES
from tests.building import august, make_df, values

FEED = """Scheme Code;Type;Alt;Scheme Name;Net Asset Value;Date

100000;Open;-;Orphan Fund;9.0000;20-Aug-2025
Equity Schemes
Alpha Mutual Fund
100001;Open;-;Alpha Large Cap Fund;45.5000;20-Aug-2025
12;Alpha AMC
100002;Open;-;Alpha Midcap Fund;N.A.;20-Aug-2025
100003;Open;-;Alpha Sensex Fund;10.0000;9.9500;10.0500;20-Aug-2025
Beta Mutual Fund
100004;Open;-;Beta Value Fund;N.A.;19.9000;20.1000;20-Aug-2025
100005;Open;-;Beta Gilt Fund;30.0000;NA;;20-Aug-2025
100006;Open;-;Beta ELSS;12.0000;-;-;20-Aug-2025
 100007 ; Open ;-; Beta Nifty 500 Fund ; 8.25 ; 5-AUG-2025
100008;Open;-;Beta Bond Fund;7.0000;7.0000;7.0000;31-Feb-2025
100009;Open;-;;5.0000;;;20-Aug-2025
Alpha Mutual Fund
100010;Closed;-;Alpha Tax Saver"""


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        ("NAVAll_19-Aug-2025.txt", "2025-08-20 10:00:00", *line)
        for line in enumerate(FEED.split("\n"), 1)
    ]
    return make_df(
        spark, FEED_LINES, "file_name fetched_at line_no line_text", rows[::-1]
    )


@pytest.mark.parametrize(
    "parse, kept",
    [
        (feeds.parse_nav_snapshot, [3, 6, 14]),
        (partial(feeds.parse_nav_strict, null_tokens=[""]), [9, 16]),
        (feeds.parse_nav_strict, [9, 11, 16]),
        (feeds.parse_quoted_feed, [9, 11, 12, 16]),
        (feeds.parse_nav_lenient, [3, 6, 8, 9, 11, 12, 13, 14, 16]),
        (feeds.parse_nav_sniffed, [9, 11, 12, 13, 14, 15, 16]),
    ],
)
def test_each_parser_accepts_expected_lines(lines, parse, kept):
    assert values(parse(lines), "line_no") == list(zip(kept))


def test_snapshot_record_uses_first_price_as_nav_and_date_from_file_name(lines):
    record_df = feeds.parse_nav_sniffed(lines).filter("line_no = 11")
    assert values(record_df, "nav repurchase_price sale_price nav_date amc_code") == [
        (19.9, 20.1, None, august(19), 12)
    ]


def test_schemes_resolve_to_last_company_matching_heading_name(lines):
    entries = master.parse_master_entries(lines)
    companies = master.extract_companies(entries)
    schemes = master.resolve_company_ids(master.extract_schemes(entries), companies)
    expected_names = [
        "Equity Schemes",
        "Alpha Mutual Fund",
        "Beta Mutual Fund",
        "Alpha Mutual Fund",
    ]
    assert values(companies, "company_id company_name") == list(
        enumerate(expected_names, 1)
    )
    assert values(schemes, "scheme_id company_id") == list(
        enumerate([4, 4, 4, 3, 3, 3, 3, 3, 4], 1)
    )
