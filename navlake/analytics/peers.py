"""Peer comparisons of funds by benchmark, date and fund house.

Benchmark and fund house keys can be heavily skewed, so no group is ever fully sorted in a single task.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    lower,
    percentile_approx,
    product,
    trunc,
    when,
)

from navlake.analytics.performance import (
    OUTPERFORMANCE_TOLERANCE,
    previous_month_value,
    monthly_bars,
)
from navlake.functions.scheme_names import fund_family, growth_plan
from navlake.operators.mapping import scheme_benchmarks
from navlake.operators.master import get_latest_schemes, with_company_names
from navlake.operators.ordering import top_n_per_group
from navlake.operators.ranks import exact_medians, order_statistics, with_rank_counts
from navlake.operators.returns import nav_returns
from navlake.operators.series import daily_returns, price_series, running_window
from navlake.operators.skew import find_hot_keys
from navlake.session import checkpoint
from navlake.tables import PLACEHOLDER_AMC

# A scheme with no price in this many days is considered closed.
ACTIVE_WINDOW_DAYS = 10


def _filter_active_schemes(trailing: DataFrame, run_date: date) -> DataFrame:
    return trailing.filter(
        col("priced_on") > run_date - timedelta(days=ACTIVE_WINDOW_DAYS)
    ).dropna(subset="fund_return_pct")


def leaderboard(
    trailing: DataFrame, schemes: DataFrame, run_date: date, n: int = 10
) -> DataFrame:
    """Return the top ``n`` active schemes by trailing return for each benchmark and horizon."""
    group_cols = ["benchmark_id", "horizon"]
    eligible = _filter_active_schemes(trailing, run_date).dropna(subset="benchmark_id")
    eligible = checkpoint(
        eligible.select(*group_cols, "scheme_code", "fund_return_pct")
    )
    return (
        top_n_per_group(
            eligible, group_cols, [desc("fund_return_pct"), "scheme_code"], n
        )
        .join(eligible.groupBy(*group_cols).agg(count("*").alias("peers")), group_cols)
        .join(get_latest_schemes(schemes, "scheme_name"), "scheme_code", "left")
        .select(
            *group_cols,
            "place",
            "scheme_code",
            "scheme_name",
            "fund_return_pct",
            "peers",
        )
    )


def direct_plan_advantage(
    trailing: DataFrame, schemes: DataFrame, companies: DataFrame, run_date: date
) -> DataFrame:
    """Compute each fund's one-year return spread of direct over regular (commission-paying) growth plans.

    Plans are grouped into funds by their name-derived family and ``fund_house`` (lowercased, or null if unknown).
    """
    name = col("scheme_name")
    plans = with_company_names(
        get_latest_schemes(schemes, "scheme_name", "company_id"), companies
    ).withColumns(
        {
            "fund_house": lower("company_name"),
            "fund": fund_family(name),
            "plan": growth_plan(name),
        }
    )
    return_aggs = (
        avg(when(col("plan") == plan, col("fund_return_pct"))).alias(
            f"{plan}_return_pct"
        )
        for plan in ("direct", "regular")
    )
    one_year_returns = _filter_active_schemes(trailing, run_date).filter(
        col("horizon") == "1Y"
    )
    funds = (
        one_year_returns.join(plans, "scheme_code")
        .groupBy("fund_house", "fund")
        .agg(*return_aggs)
    )
    advantage = col("direct_return_pct") - col("regular_return_pct")
    return funds.withColumn("advantage_pct", advantage).dropna(subset="advantage_pct")


def quartile_transitions(history: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute month-over-month transition counts and rates between return quartiles within each benchmark."""
    returns = checkpoint(
        monthly_bars(history)
        .filter(col("fund_return_pct").isNotNull())
        .join(scheme_benchmarks(mapping), "scheme_code")
        .select("scheme_code", "benchmark_id", "month_start", "fund_return_pct")
    )
    group_size = col("group_size")
    transitions = (
        with_rank_counts(returns, ["benchmark_id", "month_start"], "fund_return_pct")
        .filter(group_size >= 4)
        .withColumn(
            "to_quartile", (1 + floor(4 * col("higher") / group_size)).cast("int")
        )
        .withColumn("from_quartile", previous_month_value("to_quartile", "scheme_code"))
        .filter(col("from_quartile").isNotNull())
        .groupBy("benchmark_id", "from_quartile", "to_quartile")
        .agg(count("*").alias("moves"))
    )
    from_quartile_window = Window.partitionBy("benchmark_id", "from_quartile")
    return transitions.withColumn(
        "share", col("moves") / F.sum("moves").over(from_quartile_window)
    )


def top_daily_movers(history: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` largest gains and ``n`` largest losses for each date."""
    day_return = col("day_return_pct")
    direction = when(day_return > 0, "gain").otherwise("loss")
    nonzero_returns = (
        nav_returns(history).filter(day_return != 0).withColumn("direction", direction)
    )
    movers = top_n_per_group(
        nonzero_returns,
        ["nav_date", "direction"],
        [F.abs(day_return).desc(), "scheme_code"],
        n,
    )
    return movers.select(
        "nav_date", "direction", "place", "scheme_code", "day_return_pct"
    )


def return_percentiles(history: DataFrame, mapping: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of daily returns per benchmark and month, within 0.2% rank error."""
    percentiles = (
        daily_returns(price_series(history))
        .join(scheme_benchmarks(mapping), "scheme_code")
        .groupBy("benchmark_id", trunc("nav_date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_returns"),
            percentile_approx("return_pct", [0.05, 0.5, 0.95], 500).alias("band"),
        )
    )
    return percentiles.withColumns(
        {name: col("band")[i] for i, name in enumerate(("p05", "p50", "p95"))}
    ).drop("band")


def fund_house_scorecard(
    trailing: DataFrame, schemes: DataFrame, companies: DataFrame
) -> DataFrame:
    """Count the schemes that beat their benchmark over one year, by company and benchmark, by company, and overall."""
    one_year_returns = trailing.filter(
        (col("horizon") == "1Y") & col("excess_pct").isNotNull()
    )
    scheme_companies = with_company_names(
        get_latest_schemes(schemes, "company_id"), companies
    ).dropna(subset="company_name")
    return (
        one_year_returns.join(scheme_companies, "scheme_code")
        .rollup("company_name", "benchmark_id")
        .agg(
            count("*").alias("schemes"),
            count_if(col("excess_pct") > OUTPERFORMANCE_TOLERANCE).alias("beating"),
            avg("excess_pct").alias("mean_excess_pct"),
        )
    )


def _fund_house_returns(history: DataFrame) -> DataFrame:
    """Compute daily returns, keeping those whose end-date row has a known fund house."""
    return daily_returns(price_series(history, "amc_code")).filter(
        col("amc_code") != PLACEHOLDER_AMC
    )


def fund_house_index(history: DataFrame) -> DataFrame:
    """Compound each fund house's exact median daily return into an index with base 100."""
    group_cols = ["amc_code", "nav_date"]
    medians = exact_medians(
        _fund_house_returns(history),
        group_cols,
        "return_pct",
        not find_hot_keys(history, group_cols).isEmpty(),
    )
    medians = medians.toDF(*group_cols, "schemes", "median_return_pct")
    window = running_window(Window.partitionBy("amc_code").orderBy("nav_date"))
    return medians.withColumn(
        "index_level", 100 * product(1 + col("median_return_pct") / 100).over(window)
    )


def fund_house_tail_risk(history: DataFrame) -> DataFrame:
    """Compute each fund house's exact 1st and 5th percentile daily returns and its 5% expected shortfall."""
    percentile_ranks = {"p01": lambda n: ceil(n / 100), "p05": lambda n: ceil(n / 20)}
    return order_statistics(
        _fund_house_returns(history), ["amc_code"], "return_pct", percentile_ranks
    ).select(
        "amc_code",
        col("n").alias("n_returns"),
        col("p01.value").alias("p01_pct"),
        col("p05.value").alias("p05_pct"),
        least("p05.mean_up_to", "p05.value").alias("shortfall_pct"),
    )
