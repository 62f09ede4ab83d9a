"""Streaming jobs for index polls: hourly OHLC bars and the live comparison with fund prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hour,
    max_by,
    min_by,
    struct,
    timestamp_add,
    when,
)

from navlake.operators import feeds, indices
from navlake.operators.mapping import scheme_benchmarks
from navlake.operators.merge import union_batches
from navlake.plans.steps import stage
from navlake.session import run_concurrently
from navlake.sources.regions import Region
from navlake.sources.store import Store
from navlake.streaming.runner import (
    FeedFormat,
    read_batch_lines,
    feed_stream,
    quote_stream,
    run_batches,
)
from navlake.streaming.versions import VersionedTable
from navlake.tables import (
    BENCHMARKS,
    INDEX_QUOTES,
    LIVE_COMPARISON,
    LIVE_NAVS,
    LIVE_QUOTES,
    MAPPING,
    NAV_KEY,
    QUOTE_BARS,
)

BAR_KEY = ["benchmark_name", "hour_start"]

_NAV_VERSIONS = VersionedTable(LIVE_NAVS, NAV_KEY, feeds.FEED_ORDER)
_QUOTE_VERSIONS = VersionedTable(LIVE_QUOTES, indices.QUOTE_KEY, indices.POLL_ORDER)


def hourly_bars(polls: DataFrame) -> DataFrame:
    """Aggregate batch or streaming polls into OHLC bars with total and failed poll counts, per index and clock hour."""
    value = col("index_value")
    bar_date = col("fetched_at").cast("date")
    # Avoid date_trunc: it converts through the session time zone, where DST may skip or repeat an hour.
    hour_start = timestamp_add(
        "HOUR", hour("fetched_at"), bar_date.cast("timestamp_ntz")
    )
    sort_key = when(value.isNotNull(), struct(*indices.POLL_ORDER))
    return (
        indices.parse_index_quotes(polls)
        .groupBy(
            "benchmark_name", hour_start.alias("hour_start"), bar_date.alias("bar_date")
        )
        .agg(
            count("*").alias("polls"),
            count_if(value.isNull()).alias("failed_polls"),
            min_by(value, sort_key).alias("open_value"),
            F.max(value).alias("high_value"),
            F.min(value).alias("low_value"),
            max_by(value, sort_key).alias("close_value"),
        )
    )


def keep_quote_bars(store: Store, folder: str) -> None:
    """Maintain hourly bars with a stateful aggregation, rewriting only the dates that have a changed bar."""

    def upsert_bars(micro_batch: DataFrame) -> None:
        changed = stage(micro_batch.repartition(*BAR_KEY), "bar_date")
        unchanged = store.read(QUOTE_BARS, changed.dates).join(
            changed.lookup, BAR_KEY, "left_anti"
        )
        store.replace_dates(
            QUOTE_BARS, unchanged.unionByName(changed.rows), changed.dates
        )

    run_batches(
        hourly_bars(quote_stream(store.spark, folder)),
        store,
        QUOTE_BARS.name,
        upsert_bars,
        output_mode="update",
    )


def _compare_with_benchmarks(store: Store, region: Region) -> DataFrame:
    quotes = indices.attach_benchmark_id(
        _QUOTE_VERSIONS.latest(store.read(LIVE_QUOTES, region.dates)),
        store.read(BENCHMARKS),
    )
    quotes = quotes.select(
        "benchmark_id", col("index_date").alias("nav_date"), "index_value"
    )
    navs = _NAV_VERSIONS.latest(store.read(LIVE_NAVS, region)).join(
        scheme_benchmarks(store.read(MAPPING)), "scheme_code"
    )
    return navs.join(quotes, ["benchmark_id", "nav_date"])


def keep_live_comparison(
    store: Store, feed_folder: str, quote_folder: str, feed_format: FeedFormat = "text"
) -> None:
    """Maintain a join of each fund price to its benchmark's last valid quote of the day, regardless of arrival order.

    A stream-stream join is append-only, but a correction must replace a row. Both streams therefore feed one
    query that stores each side's latest version per key in a table and recomputes the join where a value changed.
    """

    def update_comparison(micro_batch: DataFrame) -> None:
        records = feeds.parse_quoted_feed(
            read_batch_lines(micro_batch, feed_format).filter(
                col("line_text").isNotNull()
            )
        )
        polls = indices.parse_index_quotes(
            micro_batch.filter(col("quote_id").isNotNull()).select(
                *INDEX_QUOTES.columns
            )
        )
        quotes = indices.last_poll_per_day(
            polls.filter(col("index_value").isNotNull()), "index_value"
        )
        tasks = [
            lambda: _NAV_VERSIONS.record(store, records),
            lambda: _QUOTE_VERSIONS.record(store, quotes),
        ]
        nav_changes, quote_changes = run_concurrently(store.spark, tasks)
        if changed_region := nav_changes.changed | quote_changes.changed:
            store.replace_dates(
                LIVE_COMPARISON,
                _compare_with_benchmarks(store, changed_region),
                changed_region,
            )

    combined_stream = union_batches(
        feed_stream(store.spark, feed_folder, feed_format),
        quote_stream(store.spark, quote_folder),
    )
    run_batches(combined_stream, store, LIVE_COMPARISON.name, update_comparison)
