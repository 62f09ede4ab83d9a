"""Fund performance metrics: latest NAV, trailing and monthly returns, trends and systematic investment plans (SIPs)."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    median,
    min_by,
    pandas_udf,
    pmod,
    sequence,
    size,
    sort_array,
    stddev_samp,
    struct,
    transform,
    trunc,
    unix_date,
    when,
)

from navlake.functions.dates import months_before
from navlake.functions.percent import (
    TICKS_PER_UNIT,
    level_change_pct,
    price_change_pct,
    to_ticks,
)
from navlake.operators.mapping import scheme_benchmarks
from navlake.operators.merge import union_batches
from navlake.operators.series import (
    scheme_window,
    index_levels,
    latest_price_change,
    last_two_prices,
    dedupe_navs,
    price_series,
    running_window,
)
from navlake.tables import NAV_KEY

DAYS_PER_YEAR = 365
HORIZON_MONTHS = {"1M": 1, "3M": 3, "6M": 6, "1Y": 12, "2Y": 24}
# Excess return must exceed this tolerance, so floating-point error does not count as outperformance.
OUTPERFORMANCE_TOLERANCE = 1e-9


def latest_navs(current: DataFrame, history: DataFrame, run_date: date) -> DataFrame:
    """Return each scheme's latest NAV as of ``run_date``, with its change and age. ``current`` overrides ``history``."""
    combined = union_batches(
        history.withColumn("is_current", lit(False)),
        current.withColumn("is_current", lit(True)),
    )
    deduped = dedupe_navs(
        combined.where(col("nav_date") <= run_date), order=["is_current", "nav_id"]
    )
    series = deduped.where(col("nav") > 0)
    age_days = datediff(lit(run_date), "nav_date")
    return (
        latest_price_change(last_two_prices(series))
        .drop("previous_date")
        .withColumn("age_days", age_days)
    )


def _horizon_endpoints(
    df: DataFrame, key_col: str, date_col: str, value_col: str, run_date: date
) -> DataFrame:
    """Return ``value_col`` as of each horizon's ``start`` and ``end`` for every key."""
    start_dates = {"1W": run_date - timedelta(days=7)}
    start_dates |= {
        horizon: months_before(run_date, months)
        for horizon, months in HORIZON_MONTHS.items()
    }
    start_values = [
        struct(
            lit(horizon).alias("horizon"),
            max_by(value_col, when(col(date_col) <= start, col(date_col))).alias(
                "start"
            ),
        )
        for horizon, start in start_dates.items()
    ]
    endpoints = (
        df.where(col(date_col) <= run_date)
        .groupBy(key_col)
        .agg(
            F.max(date_col).alias("priced_on"),
            max_by(value_col, date_col).alias("end"),
            array(*start_values).alias("horizons"),
        )
    )
    return endpoints.select(key_col, "priced_on", "end", inline("horizons"))


def trailing_returns(
    history: DataFrame, mapping: DataFrame, index_history: DataFrame, run_date: date
) -> DataFrame:
    """Compute fund, benchmark and excess returns for each horizon. ``priced_on`` is the fund's latest NAV date."""
    end, start = col("end"), col("start")
    funds = _horizon_endpoints(
        price_series(history), "scheme_code", "nav_date", "nav", run_date
    )
    indices = _horizon_endpoints(
        index_levels(index_history),
        "benchmark_id",
        "index_date",
        "index_value",
        run_date,
    )
    indices = indices.select(
        "benchmark_id",
        "horizon",
        level_change_pct(end, start).alias("benchmark_return_pct"),
    )
    excess_return = col("fund_return_pct") - col("benchmark_return_pct")
    return (
        funds.withColumn("fund_return_pct", price_change_pct(end, start))
        .join(scheme_benchmarks(mapping), "scheme_code", "left")
        .join(indices, ["benchmark_id", "horizon"], "left")
        .select(
            "scheme_code",
            "horizon",
            "benchmark_id",
            "priced_on",
            "fund_return_pct",
            "benchmark_return_pct",
        )
        .withColumn("excess_pct", excess_return)
    )


def previous_month_value(value_col: str, key_col: str) -> Column:
    """Return each key's ``value_col`` for the calendar month before ``month_start``, or null if that row is missing."""
    window = Window.partitionBy(key_col).orderBy("month_start")
    return when(
        lag("month_start").over(window) == add_months("month_start", -1),
        lag(value_col).over(window),
    )


def monthly_bars(history: DataFrame) -> DataFrame:
    """Compute monthly OHLC bars per scheme, with the return since the previous month's close."""
    bars = (
        price_series(history)
        .groupBy("scheme_code", trunc("nav_date", "month").alias("month_start"))
        .agg(
            min_by("nav", "nav_date").alias("open_nav"),
            F.max("nav").alias("high_nav"),
            F.min("nav").alias("low_nav"),
            max_by("nav", "nav_date").alias("close_nav"),
            count("*").alias("priced_days"),
            F.min("nav_date").alias("open_date"),
            F.max("nav_date").alias("close_date"),
        )
    )
    bars = bars.withColumn("previous", previous_month_value("close_nav", "scheme_code"))
    return bars.withColumn(
        "fund_return_pct", price_change_pct(col("close_nav"), col("previous"))
    ).drop("previous")


def monthly_performance(
    history: DataFrame, mapping: DataFrame, index_history: DataFrame
) -> DataFrame:
    """Join :func:`monthly_bars` with the benchmark's return for the same month."""
    indices = (
        index_levels(index_history)
        .groupBy("benchmark_id", trunc("index_date", "month").alias("month_start"))
        .agg(max_by("index_value", "index_date").alias("close"))
        .withColumn(
            "benchmark_return_pct",
            level_change_pct(
                col("close"), previous_month_value("close", "benchmark_id")
            ),
        )
    )
    bar_cols = ["open_nav", "high_nav", "low_nav", "close_nav", "priced_days"]
    return (
        monthly_bars(history)
        .join(scheme_benchmarks(mapping), "scheme_code", "left")
        .join(indices, ["benchmark_id", "month_start"], "left")
        .select(
            "scheme_code",
            "month_start",
            "benchmark_id",
            *bar_cols,
            "fund_return_pct",
            "benchmark_return_pct",
        )
    )


def outperformance_streaks(monthly: DataFrame) -> DataFrame:
    """Summarize :func:`monthly_performance` per scheme: months compared and won, and longest streak (earliest on ties)."""
    excess_return = col("fund_return_pct") - col("benchmark_return_pct")
    outcomes = monthly.where(excess_return.isNotNull()).withColumn(
        "won", excess_return > OUTPERFORMANCE_TOLERANCE
    )
    # Gaps and islands: month minus row number is constant across consecutive months with the same outcome.
    row_number = F.row_number().over(
        Window.partitionBy("scheme_code", "won").orderBy("month_start")
    )
    streaks = (
        outcomes.withColumn("run", add_months("month_start", -row_number))
        .groupBy("scheme_code", "won", "run")
        .agg(count("*").alias("months"), F.min("month_start").alias("start"))
    )
    won_months = when(col("won"), col("months")).otherwise(0)
    streak_sort_key = when(col("won"), struct(-col("months"), "start"))
    return streaks.groupBy("scheme_code").agg(
        F.sum("months").alias("months_compared"),
        F.sum(won_months).alias("months_won"),
        F.max(won_months).alias("longest_streak"),
        F.min(streak_sort_key)["start"].alias("streak_start"),
    )


def capture_ratios(monthly: DataFrame) -> DataFrame:
    """Compute each scheme's upside and downside capture ratios, in percent, from :func:`monthly_performance`."""
    fund_return = col("fund_return_pct")
    index_return = col("benchmark_return_pct")
    aggs = []
    for side, condition in {"up": index_return > 0, "down": index_return < 0}.items():
        capture_pct = (
            100
            * F.sum(when(condition, fund_return))
            / F.sum(when(condition, index_return))
        )
        aggs += [
            count_if(condition).alias(f"{side}_months"),
            capture_pct.alias(f"{side}_capture_pct"),
        ]
    return (
        monthly.where(fund_return.isNotNull() & index_return.isNotNull())
        .groupBy("scheme_code", "benchmark_id")
        .agg(*aggs)
    )


def forward_fill_navs(history: DataFrame) -> DataFrame:
    """Forward-fill NAVs to every calendar day in each scheme's date range. ``priced_on`` is the original NAV date."""
    valid_until = coalesce(
        date_sub(lead("nav_date").over(scheme_window()), 1), "nav_date"
    )
    calendar_date = explode(sequence("nav_date", "until")).alias("calendar_date")
    intervals = price_series(history).withColumn("until", valid_until)
    return intervals.select(
        "scheme_code", calendar_date, "nav", col("nav_date").alias("priced_on")
    )


def _with_year_range(series: DataFrame) -> DataFrame:
    """Add rolling ``year_high`` and ``year_low`` in constant time per row; a sliding frame would rescan a full year.

    Dates are bucketed into 365-day blocks, so a row's trailing year is a prefix of its own block plus a suffix of the
    previous one. Each row is copied into the next block (``echo``), making both parts a running min/max in one block.
    """
    epoch_day = unix_date("nav_date")
    is_copy = col("echo")
    nav = col("nav")
    df = series.withColumn("echo", explode(lit([False, True]))).withColumns(
        {
            "block": floor(epoch_day / DAYS_PER_YEAR) + is_copy.cast("int"),
            "offset": pmod(epoch_day, DAYS_PER_YEAR),
        }
    )
    block_window = Window.partitionBy("scheme_code", "block")
    # A copy at the same offset as a row is 365 days old and must be excluded, so it sorts after that row.
    suffix_window = running_window(block_window.orderBy(desc("offset"), "echo"))
    df = df.withColumns(
        {
            "high": F.max(when(is_copy, nav)).over(suffix_window),
            "low": F.min(when(is_copy, nav)).over(suffix_window),
        }
    )
    prefix_window = running_window(block_window.orderBy("offset"))
    return df.where(~is_copy).select(
        *series.columns,
        greatest("high", F.max(nav).over(prefix_window)).alias("year_high"),
        least("low", F.min(nav).over(prefix_window)).alias("year_low"),
    )


def nav_trends(history: DataFrame) -> DataFrame:
    """Return each NAV with its 50- and 200-row moving averages, one-year range and 30-return rolling volatility."""
    df = price_series(history).withColumns(
        {
            "rows": F.row_number().over(scheme_window()),
            "total": F.sum(to_ticks(col("nav"))).over(running_window(scheme_window())),
            "return_pct": price_change_pct(
                col("nav"), lag("nav").over(scheme_window())
            ),
        }
    )

    def moving_average(n: int) -> Column:
        window_sum = col("total") - lag("total", n, 0).over(scheme_window())
        return when(col("rows") >= n, window_sum / (n * TICKS_PER_UNIT)).alias(
            f"average_{n}"
        )

    volatility = when(
        col("rows") > 30,
        stddev_samp("return_pct").over(scheme_window().rowsBetween(-29, 0)),
    )
    rolling_stats = df.select(
        *NAV_KEY,
        "nav",
        moving_average(50),
        moving_average(200),
        volatility.alias("volatility_30"),
    )
    trends = _with_year_range(rolling_stats)
    return trends.select(
        *NAV_KEY,
        "nav",
        "average_50",
        "average_200",
        "year_high",
        "year_low",
        "volatility_30",
    )


def rolling_year_returns(history: DataFrame) -> DataFrame:
    """Summarize the distribution of each scheme's rolling one-year returns across all end dates."""
    date_window = Window.partitionBy("scheme_code").orderBy(unix_date("nav_date"))
    base_nav = last("nav").over(
        date_window.rangeBetween(Window.unboundedPreceding, -DAYS_PER_YEAR)
    )
    periods = (
        price_series(history)
        .withColumn("base", base_nav)
        .where(col("base").isNotNull())
    )
    return (
        periods.withColumn("return_pct", price_change_pct(col("nav"), col("base")))
        .groupBy("scheme_code")
        .agg(
            count("*").alias("windows"),
            count_if(col("return_pct") < 0).alias("losing_windows"),
            F.min("return_pct").alias("worst_pct"),
            median("return_pct").alias("median_pct"),
            F.max("return_pct").alias("best_pct"),
        )
    )


def _solve_xirr(years: pd.Series, worth: pd.Series) -> pd.Series:
    """Solve for each plan's XIRR: the rate r at which the sum of ``(1 + r) ** years`` equals ``worth``.

    The log of that sum is convex and increasing in log(1 + r), so Newton's method converges from any initial guess.
    Using log-sum-exp prevents intermediate overflow for extreme gains and losses.
    """
    sizes = years.map(len).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    durations = np.concatenate(years.to_list())
    log_growth = np.zeros(len(sizes))
    log_target = np.log(worth.to_numpy())
    unconverged = np.ones(len(sizes), dtype=bool)
    while unconverged.any():
        exponents = np.repeat(log_growth, sizes) * durations
        max_exponent = np.maximum.reduceat(exponents, offsets)
        terms = np.exp(exponents - np.repeat(max_exponent, sizes))
        total = np.add.reduceat(terms, offsets)
        step = (
            (max_exponent + np.log(total) - log_target)
            * total
            / np.add.reduceat(terms * durations, offsets)
        )
        log_growth[unconverged] -= step[unconverged]
        unconverged &= np.abs(step) > 1e-10 * (1 + np.abs(log_growth))
    return pd.Series(np.expm1(log_growth))


def sip_returns(history: DataFrame, instalment: float = 1000.0) -> DataFrame:
    """Compute the final value and XIRR of a SIP that buys at each month's first NAV, for schemes at least a year old."""
    plans = (
        monthly_bars(history)
        .groupBy("scheme_code")
        .agg(
            collect_list(
                struct("open_date", col("open_nav").cast("double").alias("nav"))
            ).alias("purchases"),
            F.min("open_date").alias("first_date"),
            F.max("close_date").alias("last_date"),
            max_by("close_nav", "close_date").cast("double").alias("last_nav"),
        )
        .where(datediff("last_date", "first_date") >= DAYS_PER_YEAR)
    )

    def sum_growth_factors(purchases: Column) -> Column:
        return aggregate(
            purchases,
            lit(0.0),
            lambda acc, purchase: acc + col("last_nav") / purchase.nav,
        )

    purchases = sort_array("purchases")
    # Exclude a purchase on the last day: its value is independent of the rate, so it would only reduce precision.
    xirr_purchases = F.filter(
        purchases, lambda purchase: purchase.open_date < col("last_date")
    )
    years = transform(
        xirr_purchases,
        lambda purchase: datediff("last_date", purchase.open_date) / DAYS_PER_YEAR,
    )
    return plans.select(
        "scheme_code",
        size("purchases").cast("bigint").alias("instalments"),
        (sum_growth_factors(purchases) * instalment).alias("final_value"),
        (
            pandas_udf(_solve_xirr, "double")(years, sum_growth_factors(xirr_purchases))
            * 100
        ).alias("annual_return_pct"),
    )
