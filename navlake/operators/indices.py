"""Derive index levels from raw bars and polled quotes."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, when

from navlake.functions.quotes import quoted_level
from navlake.functions.text import as_bar_date
from navlake.operators.ordering import dedupe_keep_last

POLL_ORDER = ("fetched_at", "quote_id")
QUOTE_KEY = ["benchmark_name", "index_date"]


def select_bars(
    bars: DataFrame, tickers: Collection[str], start: date, end: date
) -> DataFrame:
    """Return the raw bars for ``tickers`` from ``start`` (inclusive) to ``end`` (exclusive)."""
    bar_date = as_bar_date(col("bar_date"))
    return bars.filter(
        col("ticker").isin(list(tickers)) & (bar_date >= start) & (bar_date < end)
    )


def clean_index_series(bars: DataFrame) -> DataFrame:
    """Return the latest official close per ticker and date. Nulls are dropped first so they never replace a value."""
    closes = bars.select(
        "ticker",
        as_bar_date(col("bar_date")).alias("index_date"),
        col("close_value").alias("index_value"),
        "seq",
    )
    valid_closes = closes.dropna(subset=["index_date", "index_value"])
    return dedupe_keep_last(
        valid_closes, ["ticker", "index_date"], ["seq"], ["index_value"]
    )


def parse_index_quotes(quotes: DataFrame) -> DataFrame:
    """Replace each poll's ``payload`` with the parsed ``index_value``, which is null for a failed poll."""
    return quotes.withColumn("index_value", quoted_level(col("payload"))).drop(
        "payload"
    )


def last_poll_per_day(polls: DataFrame, value_col: str) -> DataFrame:
    """Return the timestamp, id and ``value_col`` of the latest poll per index and calendar day."""
    dated = polls.withColumn("index_date", col("fetched_at").cast("date"))
    return dedupe_keep_last(dated, QUOTE_KEY, POLL_ORDER, [*POLL_ORDER, value_col])


def get_latest_payload(quotes: DataFrame, benchmark_name: str) -> str | None:
    """Return the payload of the latest poll for ``benchmark_name``, or None if it has no polls."""
    polls = quotes.filter(col("benchmark_name") == benchmark_name)
    latest = polls.orderBy(*map(desc, POLL_ORDER)).select("payload").first()
    return latest.payload if latest else None


def lookup_benchmarks(
    benchmarks: DataFrame, names: Collection[str] | None = None
) -> DataFrame:
    """One ``benchmark_name, benchmark_id`` per registered name, or per one of ``names``."""
    if names is not None:
        benchmarks = benchmarks.filter(col("benchmark_name").isin(list(names)))
    return benchmarks.groupBy("benchmark_name").agg(
        F.max("benchmark_id").alias("benchmark_id")
    )


def attach_benchmark_id(df: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Add ``benchmark_id`` by joining on ``benchmark_name``. Rows with unregistered names are dropped."""
    return df.join(lookup_benchmarks(benchmarks), "benchmark_name")


def validate_polls(polls: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Every poll's ``benchmark_id`` and ``index_value``, and its ``status``: empty, unusable, unregistered or ok."""
    parsed = parse_index_quotes(
        polls.withColumn("is_empty", coalesce("payload", lit("")) == "")
    )
    status = (
        when(col("is_empty"), "empty")
        .when(isnull("index_value"), "unusable")
        .when(isnull("benchmark_id"), "unregistered")
        .otherwise("ok")
    )
    validated = parsed.join(
        lookup_benchmarks(benchmarks), "benchmark_name", "left"
    ).withColumn("status", status)
    return validated.select(
        "quote_id",
        "benchmark_name",
        "fetched_at",
        "benchmark_id",
        "index_value",
        "status",
    )
