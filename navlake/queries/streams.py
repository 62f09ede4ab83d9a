"""Queries that replay raw inputs through a stream, restarting it for each input batch, and return its sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, trunc

from navlake.queries.trial import read_daily_feeds, create_scratch_store
from navlake.sources.parquet import scan_table
from navlake.streaming import ingest, prices, quotes
from navlake.streaming.replay import (
    archive_inbox,
    feed_file_inbox,
    feed_line_inbox,
    quote_inbox,
    replay,
)
from navlake.tables import (
    ARCHIVE_LINES,
    BENCHMARKS,
    CURRENT_NAV,
    DISTINCT_NAVS,
    INDEX_QUOTES,
    LIVE_COMPARISON,
    MAPPING,
    MOVE_ALERTS,
    NAV_BOARD,
    NAV_COLUMNS,
    NAV_HISTORY,
    QUOTE_BARS,
)


def stream_ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily feeds into NAV history in arrival order and return the resulting table."""
    store = create_scratch_store(spark, data_dir, NAV_HISTORY, CURRENT_NAV)
    store = replay(
        ingest.ingest_new_feeds,
        store,
        feed_file_inbox(read_daily_feeds(spark, data_dir)),
    )
    return store.read(NAV_HISTORY).select(*NAV_COLUMNS)


def stream_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archive files to an empty NAV history as they arrive and return totals per fund house and month."""
    inbox = archive_inbox(scan_table(spark, data_dir, ARCHIVE_LINES))
    history_df = replay(
        ingest.ingest_archive_files, create_scratch_store(spark, data_dir), inbox
    ).read(NAV_HISTORY)
    return history_df.groupBy(
        "amc_code", trunc("nav_date", "month").alias("month_start")
    ).agg(
        count("*").alias("records"),
        count("nav").alias("priced_records"),
        F.sum("nav").alias("nav_sum"),
    )


def stream_latest_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily feeds and return each scheme's latest NAV and percent change."""
    store = create_scratch_store(spark, data_dir)
    inbox = feed_line_inbox(read_daily_feeds(spark, data_dir))
    return (
        replay(prices.keep_nav_board, store, inbox, feed_format="parquet")
        .read(NAV_BOARD)
        .drop("versions")
    )


def stream_distinct_navs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily feeds and return the deduplicated NAV records."""
    store = create_scratch_store(spark, data_dir)
    inbox = feed_line_inbox(read_daily_feeds(spark, data_dir))
    return replay(prices.pass_distinct_navs, store, inbox, feed_format="parquet").read(
        DISTINCT_NAVS
    )


def stream_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming NAVs that differ from the previous stored NAV by more than 2%."""
    store = create_scratch_store(spark, data_dir, NAV_HISTORY)
    inbox = feed_line_inbox(read_daily_feeds(spark, data_dir))
    return replay(prices.raise_move_alerts, store, inbox, feed_format="parquet").read(
        MOVE_ALERTS
    )


def stream_quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the polled quotes and return hourly OHLC bars for each index."""
    inbox = quote_inbox(scan_table(spark, data_dir, INDEX_QUOTES))
    return (
        replay(quotes.keep_quote_bars, create_scratch_store(spark, data_dir), inbox)
        .read(QUOTE_BARS)
        .drop("bar_date")
    )


def stream_fund_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and quote streams and return fund NAVs joined to same-day benchmark quotes."""
    store = create_scratch_store(spark, data_dir, MAPPING, BENCHMARKS)
    inboxes = feed_line_inbox(read_daily_feeds(spark, data_dir)), quote_inbox(
        scan_table(spark, data_dir, INDEX_QUOTES)
    )
    return replay(
        quotes.keep_live_comparison, store, *inboxes, feed_format="parquet"
    ).read(LIVE_COMPARISON)
