"""Tests for boundary conditions and tie-breaking in the analytics, with hand-computed expected values."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from navlake.analytics import peers, performance, quality, risk
from navlake.functions.scheme_names import fund_family, growth_plan
from navlake.sources.parquet import literal_rows
from navlake.tables import BENCHMARK_HISTORY, MAPPING, NAV_HISTORY, SCHEMES
from tests.building import august, make_df, values


@pytest.fixture
def history(spark):
    def make_history(prices):
        """Build NAV history from ``{scheme_code: {date: nav}}`` or per-scheme price lists starting on 1 August."""
        rows = [
            (code, day, nav)
            for code, navs in prices.items()
            for day, nav in (
                navs.items()
                if isinstance(navs, dict)
                else zip(map(august, range(1, 32)), navs)
            )
        ]
        return make_df(
            spark,
            NAV_HISTORY,
            "nav_id scheme_code nav_date nav",
            [(n, *row) for n, row in enumerate(rows)],
        )

    return make_history


def levels(spark, rows):
    rows_with_id = [(n, *row) for n, row in enumerate(rows)]
    return make_df(
        spark,
        BENCHMARK_HISTORY,
        "history_id benchmark_id index_date index_value",
        rows_with_id,
    )


def test_nav_jumps_exceed_25_percent_and_are_classified_by_adjacent_navs(history):
    jumps = quality.nav_jumps(
        history({1: [8, 10, 8], 2: [8, 10.0001], 3: [10, 100, None, 10, 1, 1]})
    )
    expected = [
        (2, 2, "unconfirmed"),
        (3, 2, "spike"),
        (3, 4, "recovery"),
        (3, 5, "shift"),
    ]
    assert values(jumps, "scheme_code nav_date kind") == [
        (code, august(day), kind) for code, day, kind in expected
    ]


def test_drawdown_ties_resolve_to_earliest_trough_and_peak(history):
    drawdowns = risk.max_drawdowns(
        history({1: [3.3, 3.3, 1.1, 3.3, 9.9, 3.3], 2: [1, 1, 2], 3: [4, 3]})
    )
    assert values(
        drawdowns, "scheme_code max_drawdown_pct peak_date trough_date recovery_date"
    ) == [
        (1, pytest.approx(-200 / 3), august(1), august(3), august(4)),
        (2, 0, None, None, None),
        (3, -25, august(1), august(2), None),
    ]


def test_52_week_range_looks_back_364_days_from_any_date(history):
    start_dates = {n: date(2023, 1, 1) + timedelta(days=n) for n in range(366)}
    prices = {
        n: {day: 9, day + timedelta(days=364): 5, day + timedelta(days=365): 1}
        for n, day in start_dates.items()
    }
    ranges = (
        performance.nav_trends(history(prices))
        .select("nav", "year_high", "year_low")
        .distinct()
    )
    assert values(ranges, "nav year_high year_low") == [(1, 5, 1), (5, 9, 5), (9, 9, 9)]


def test_rolling_year_return_requires_base_nav_at_least_365_days_old(history):
    prices = {
        date(2024, 1, 1) + timedelta(days=n): nav
        for n, nav in {0: 10, 364: 20, 365: 9, 900: 18}.items()
    }
    rolling_returns = performance.rolling_year_returns(history({1: prices}))
    assert values(
        rolling_returns, "windows losing_windows worst_pct median_pct best_pct"
    ) == [(2, 1, -10, 45, 100)]


def test_missing_or_tied_month_ends_outperformance_streak(spark):
    excess_returns = {1: 1, 2: 1, 4: 1, 5: 1, 6: 1e-10, 7: 1, 8: None, 9: 1}
    schema = {
        "scheme_code": "bigint",
        "month_start": "date",
        "fund_return_pct": "double",
    }
    monthly_df = literal_rows(
        spark,
        schema,
        [(1, date(2025, month, 1), pct) for month, pct in excess_returns.items()],
    )
    streaks = performance.outperformance_streaks(
        monthly_df.withColumn("benchmark_return_pct", lit(0.0))
    )
    assert values(
        streaks, "months_compared months_won longest_streak streak_start"
    ) == [(7, 6, 2, date(2025, 1, 1))]


def test_equal_returns_on_different_prices_share_a_quartile(spark, history):
    closes = {1: (1, 1.1, 1.1), 2: (3, 3.3, 6.6), 3: (7, 7.7, 15.4), 4: (5, 5, 20)}
    prices = {
        code: {date(2025, month, 28): nav for month, nav in enumerate(navs, 1)}
        for code, navs in closes.items()
    }
    mapping = make_df(
        spark, MAPPING, "scheme_code benchmark_id", [(code, 1) for code in closes]
    )
    transitions = values(
        peers.quartile_transitions(history(prices), mapping),
        "from_quartile to_quartile moves share",
    )
    assert transitions == [(1, 2, 2, 2 / 3), (1, 4, 1, 1 / 3), (4, 1, 1, 1)]


def test_nav_gaps_count_only_days_with_levels_for_two_indices(spark, history):
    closes = [(1, august(day), 5.0) for day in range(1, 9)] + [
        (2, august(day), day - 2.0) for day in (2, 3, 5, 8)
    ]
    gaps = quality.nav_gaps(
        history({1: [1, None, 0, None, None, None, 1]}), levels(spark, closes)
    )
    assert values(gaps, "gap_start gap_end missing_days") == [(august(3), august(5), 2)]


def test_plan_name_variants_normalize_to_same_fund_family(spark):
    cases = [
        (
            "ALPHA GROWTH FUND – DIRECT PLAN – GROWTH (₹500)",
            "alpha growth fund",
            "direct",
        ),
        ("Alpha  Growth Fund - Regular Plan - Payout", "alpha growth fund", ""),
        ("Alpha Growth Fund, Payout Option", "alpha growth fund", ""),
        ("Beta Directional Fund", "beta directional fund", ""),
        ("Beta Gilt Fund - Growth - Direct Plan", "beta gilt fund", "direct"),
        (
            "Beta Regular Savings Fund - Direct Plan - Growth",
            "beta regular savings fund",
            "direct",
        ),
        ("Beta Regular Savings Fund - Growth", "beta regular savings fund", ""),
    ]
    name_col = col("scheme_name")
    schemes = make_df(spark, SCHEMES, "scheme_name", [case[:1] for case in cases])
    result_df = schemes.withColumns(
        {"family": fund_family(name_col), "plan": growth_plan(name_col)}
    )
    assert values(result_df, "scheme_name family plan") == cases
