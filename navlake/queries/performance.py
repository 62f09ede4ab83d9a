"""Queries for fund returns, risk metrics and peer comparisons."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from navlake.analytics import peers, performance, risk
from navlake.operators import returns
from navlake.queries.trial import RUN_DATE
from navlake.sources.parquet import scan_table, scan_tables
from navlake.tables import (
    BENCHMARK_HISTORY,
    COMPANIES,
    CURRENT_NAV,
    MAPPING,
    NAV_HISTORY,
    SCHEMES,
)


def nav_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative and daily returns over each scheme's full history."""
    return returns.nav_returns(scan_table(spark, data_dir, NAV_HISTORY))


def latest_nav_per_scheme(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each scheme's latest NAV across both NAV tables, with its percent change and age in days."""
    return performance.latest_navs(
        *scan_tables(spark, data_dir, CURRENT_NAV, NAV_HISTORY), run_date
    )


def _load_trailing_returns(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    input_dfs = scan_tables(spark, data_dir, NAV_HISTORY, MAPPING, BENCHMARK_HISTORY)
    return performance.trailing_returns(*input_dfs, run_date)


def trailing_returns(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute trailing fund and benchmark returns for horizons from one week to two years."""
    return _load_trailing_returns(spark, data_dir, run_date).drop("priced_on")


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly OHLC bars of NAV, with fund and benchmark returns."""
    return performance.monthly_performance(
        *scan_tables(spark, data_dir, NAV_HISTORY, MAPPING, BENCHMARK_HISTORY)
    )


def outperformance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the months in which each fund outperformed its benchmark and find its longest streak."""
    return performance.outperformance_streaks(monthly_performance(spark, data_dir))


def capture_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's upside and downside capture ratios from monthly returns."""
    return performance.capture_ratios(monthly_performance(spark, data_dir))


def direct_plan_advantage(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the one-year excess return of each fund's direct plan over its regular plan."""
    trailing_df = _load_trailing_returns(spark, data_dir, run_date)
    return peers.direct_plan_advantage(
        trailing_df, *scan_tables(spark, data_dir, SCHEMES, COMPANIES), run_date
    )


def daily_nav_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each scheme's NAV to every calendar day between its first and last NAV dates."""
    return performance.forward_fill_navs(scan_table(spark, data_dir, NAV_HISTORY))


def nav_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each NAV with its moving averages, one-year high and low, and rolling volatility."""
    return performance.nav_trends(scan_table(spark, data_dir, NAV_HISTORY))


def rolling_year_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's minimum, median and maximum rolling one-year return."""
    return performance.rolling_year_returns(scan_table(spark, data_dir, NAV_HISTORY))


def monthly_plan_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualised return of a monthly systematic investment plan (SIP) in each fund."""
    return performance.sip_returns(scan_table(spark, data_dir, NAV_HISTORY))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's maximum drawdown and its recovery date."""
    return risk.max_drawdowns(scan_table(spark, data_dir, NAV_HISTORY))


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's average daily return and volatility, excluding outliers such as incorrect prices."""
    return risk.clipped_volatility(scan_table(spark, data_dir, NAV_HISTORY))


def peer_leaderboard(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the top ten funds by trailing return for each benchmark and horizon."""
    return peers.leaderboard(
        _load_trailing_returns(spark, data_dir, run_date),
        scan_table(spark, data_dir, SCHEMES),
        run_date,
    )


def peer_quartile_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month quartile transitions within each peer group."""
    return peers.quartile_transitions(
        *scan_tables(spark, data_dir, NAV_HISTORY, MAPPING)
    )


def approx_peer_return_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of daily returns per benchmark peer group and month."""
    return peers.return_percentiles(*scan_tables(spark, data_dir, NAV_HISTORY, MAPPING))


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return peers.top_daily_movers(scan_table(spark, data_dir, NAV_HISTORY))


def fund_house_scorecard(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count each fund house's schemes that outperformed their benchmark over one year, with subtotals."""
    trailing_df = _load_trailing_returns(spark, data_dir, run_date)
    return peers.fund_house_scorecard(
        trailing_df, *scan_tables(spark, data_dir, SCHEMES, COMPANIES)
    )


def fund_house_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index for each fund house by compounding the median daily return of its schemes."""
    return peers.fund_house_index(scan_table(spark, data_dir, NAV_HISTORY))


def fund_house_tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact tail percentiles and expected shortfall of daily returns over each fund house's full history."""
    return peers.fund_house_tail_risk(scan_table(spark, data_dir, NAV_HISTORY))
