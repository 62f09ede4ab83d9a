"""Clean price and index series used as input to every analysis.

Stored history may contain any number of duplicates per key, so it is always deduplicated by scheme and date first.
Each scheme then has at most one row per calendar day, which keeps per-scheme windows and arrays small regardless
of skew in the stored table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, last, lead, lit, max_by, struct, when

from navlake.functions.dates import months_before
from navlake.functions.percent import price_change_pct
from navlake.operators.ordering import dedupe_keep_last, top_n_per_group
from navlake.operators.skew import find_hot_keys
from navlake.tables import INDEX_KEY, NAV_KEY

# Maximum number of hot keys in the IN filter. Above this limit, every scheme is treated as skewed.
_MOST_LISTED_SCHEMES = 200
# Sorting this many price rows several times uses a few hundred megabytes per task.
_ROWS_PER_TASK = 500_000


def scheme_window() -> WindowSpec:
    """Return a window partitioned by scheme and ordered by date. Rows must be unique per scheme and date."""
    return Window.partitionBy("scheme_code").orderBy("nav_date")


def running_window(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def repartition_by_scheme(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition large inputs for per-scheme windows, scaling the partitions with the approximate ``row_count``.

    Spark sizes tasks by compressed bytes, and prices compress so well that one task would sort millions of rows.
    """
    if row_count <= _ROWS_PER_TASK:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        cores * math.ceil(row_count / (cores * _ROWS_PER_TASK)), "scheme_code"
    )


def skewed_scheme_condition(history: DataFrame) -> Column | None:
    """Return a predicate for schemes in ``history`` too large to sort in one task, or ``None`` if there are none."""
    hot_keys = [
        row.scheme_code
        for row in find_hot_keys(history, ["scheme_code"]).take(
            _MOST_LISTED_SCHEMES + 1
        )
    ]
    if not hot_keys:
        return None
    return (
        col("scheme_code").isin(hot_keys).eqNullSafe(True)
        if len(hot_keys) <= _MOST_LISTED_SCHEMES
        else lit(True)
    )


def prune_skewed_versions(
    history: DataFrame, *extra_cols: str, order: Sequence[str] = ("nav_id",)
) -> DataFrame:
    """Select the key, ``order``, ``nav`` and ``extra_cols``, deduplicating schemes too large to sort in one task.

    For schemes skewed by reruns, old versions are dropped by an aggregation, which combines map-side before the
    shuffle. All other schemes skip that shuffle.
    """
    columns = [*order, "nav", *extra_cols]
    df = history.select(*NAV_KEY, *columns)
    is_skewed = skewed_scheme_condition(history)
    if is_skewed is None:
        return df
    return df.filter(~is_skewed).union(
        dedupe_keep_last(df.filter(is_skewed), NAV_KEY, order, columns)
    )


def _version_window(order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("scheme_code").orderBy("nav_date", *order)


def _is_latest_version(order: Sequence[str]) -> Column:
    return ~lead("nav_date").over(_version_window(order)).eqNullSafe(col("nav_date"))


def get_latest_versions(
    versions: DataFrame, order: Sequence[str] = ("nav_id",)
) -> DataFrame:
    """Return the latest row per scheme and date from the output of :func:`prune_skewed_versions`.

    Downstream windows reuse this shuffle and sort.
    """
    return (
        versions.withColumn("is_newest", _is_latest_version(order))
        .filter("is_newest")
        .drop("is_newest", *order)
    )


def dedupe_navs(
    history: DataFrame, *extra_cols: str, order: Sequence[str] = ("nav_id",)
) -> DataFrame:
    """Return ``nav`` and any ``extra_cols`` from the latest stored row per scheme and date."""
    return get_latest_versions(
        repartition_by_scheme(
            prune_skewed_versions(history, *extra_cols, order=order), history.count()
        ),
        order,
    )


def price_series(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rows of :func:`dedupe_navs` that have a positive price."""
    return dedupe_navs(history, *extra_cols).filter(col("nav") > 0)


def daily_returns(series: DataFrame) -> DataFrame:
    """Add the unrounded ``return_pct`` relative to the previous row, dropping each scheme's first row."""
    return_pct = price_change_pct(col("nav"), lag("nav").over(scheme_window()))
    return series.withColumn("return_pct", return_pct).filter(
        col("return_pct").isNotNull()
    )


def index_levels(index_history: DataFrame) -> DataFrame:
    """Return the latest ``index_value`` per benchmark and date, keeping only finite positive values.

    Spark orders NaN above infinity, so the upper bound also excludes NaN.
    """
    latest = dedupe_keep_last(index_history, INDEX_KEY, ["history_id"], ["index_value"])
    return latest.filter((col("index_value") > 0) & (col("index_value") < float("inf")))


def levels_by_nav_date(index_history: DataFrame) -> DataFrame:
    """Return :func:`index_levels` with the date column renamed to ``nav_date`` for joining to prices."""
    return index_levels(index_history).withColumnRenamed("index_date", "nav_date")


def last_two_prices(series: DataFrame) -> DataFrame:
    """Return each scheme's two most recent rows, ranked by ``place`` (1 is the latest)."""
    return top_n_per_group(series, ["scheme_code"], [desc("nav_date")], 2)


def latest_price_change(last_two: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate :func:`last_two_prices` per scheme into both prices and dates, ``change_pct`` and ``extra_aggs``."""
    previous_date = when(col("place") == 2, col("nav_date"))
    summary = last_two.groupBy("scheme_code").agg(
        F.max("nav_date").alias("nav_date"),
        max_by("nav", "nav_date").alias("nav"),
        F.max(previous_date).alias("previous_date"),
        max_by("nav", previous_date).alias("previous_nav"),
        *extra_aggs,
    )
    return summary.withColumn(
        "change_pct", price_change_pct(col("nav"), col("previous_nav"))
    )


def lookup_previous_price(keys: DataFrame, versions: DataFrame) -> DataFrame:
    """Return ``base_date`` and ``base_nav`` of the last positive price strictly before each key (an as-of join).

    To avoid a range join, the distinct keys are unioned with the output of :func:`prune_skewed_versions`, where their
    null ID sorts them before history rows of the same date. Keys without an earlier price are dropped.
    """
    order = ["nav_id"]
    combined = versions.unionByName(
        keys.select(*NAV_KEY).distinct(), allowMissingColumns=True
    )
    price = struct(col("nav_date").alias("base_date"), col("nav").alias("base_nav"))
    return (
        combined.withColumn(
            "price", when(_is_latest_version(order) & (col("nav") > 0), price)
        )
        .withColumn(
            "base",
            last("price", ignorenulls=True).over(
                running_window(_version_window(order))
            ),
        )
        .filter(col("nav_id").isNull() & col("base").isNotNull())
        .select(*NAV_KEY, "base.*")
    )


def filter_recent_days(navs: DataFrame, run_date: date, days: int = 10) -> DataFrame:
    """Keep rows from the last ``days`` days, up to and including ``run_date``."""
    return navs.filter(
        col("nav_date").between(run_date - timedelta(days=days - 1), run_date)
    )


def filter_trailing_months(
    navs: DataFrame, run_date: date, months: int = 1
) -> DataFrame:
    """Keep rows dated ``months`` calendar months before ``run_date`` or later, including future dates."""
    return navs.filter(col("nav_date") >= months_before(run_date, months))


def route_current_rows(navs: DataFrame, run_date: date) -> DataFrame:
    """Return the rows dated ``run_date``, which belong in the current table as well as in history."""
    return navs.filter(col("nav_date") == run_date)
