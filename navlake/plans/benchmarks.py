"""Jobs that register benchmark indices and load their levels."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from navlake.operators import indices
from navlake.operators.merge import upsert
from navlake.operators.returns import fill_benchmark_growth
from navlake.plans.daily import DAILY_BENCHMARK
from navlake.session import checkpoint, checkpoint_with_metrics
from navlake.sources.indices import scan_index_bars, scan_index_quotes
from navlake.sources.parquet import literal_rows
from navlake.sources.store import Store, conform_to_schema
from navlake.tables import (
    BENCHMARK_HISTORY,
    BENCHMARKS,
    INDEX_BARS,
    INDEX_KEY,
    INDEX_QUOTES,
    UNREGISTERED_NAMES,
    to_ddl,
)

log = logging.getLogger(__name__)

# Default indices with their tickers, and the start date of their closing price history.
MAIN_INDICES = {"NIFTY 50": "^NSEI", "BSE Sensex": "^BSESN"}
HISTORY_START = date(2015, 1, 1)


@dataclass(frozen=True)
class BenchmarkReport:
    """Rows merged per index name, tickers without data, and the final row count of the index history."""

    rows_merged: dict[str, int]
    tickers_without_data: list[str]
    final_rows: int


@dataclass(frozen=True)
class QuoteReport:
    """Counts of merged daily levels and skipped index names. ``unregistered_index_names`` lists the skipped names."""

    levels_merged: int
    unregistered_names: int


def upsert_benchmark_index(store: Store, tickers: Mapping[str, str]) -> DataFrame:
    """Upsert indices by name and return their rows. An existing index keeps its ID and gets the new ticker."""
    registry = store.read(BENCHMARKS)
    existing_ids = dict(indices.lookup_benchmarks(registry, tickers).collect())
    new_ids = count((registry.agg(F.max("benchmark_id")).first()[0] or 0) + 1)
    rows = [
        (
            existing_ids[name] if name in existing_ids else next(new_ids),
            name,
            ticker,
            store.load_time,
        )
        for name, ticker in tickers.items()
    ]
    updates = literal_rows(store.spark, BENCHMARKS.columns, rows)
    store.replace(BENCHMARKS, upsert(registry, updates, ["benchmark_name"], ["ticker"]))
    return updates


def load_benchmarks(
    store: Store,
    run_date: date,
    bars: str | DataFrame,
    tickers: Mapping[str, str] = MAIN_INDICES,
    start: date = HISTORY_START,
) -> BenchmarkReport:
    """Register the given indices and upsert their closing prices from ``start`` to ``run_date`` (exclusive).

    Bars that are missing, empty or lack a close column are treated as no data: the job logs a warning for each
    affected index and continues.
    """
    bars = (
        scan_index_bars(store.spark, bars)
        if isinstance(bars, str)
        else conform_to_schema(bars, INDEX_BARS.columns)
    )
    closes = checkpoint(
        indices.clean_index_series(
            indices.select_bars(bars, tickers.values(), start, run_date)
        )
    )
    with store.publish():
        updates = closes.join(upsert_benchmark_index(store, tickers), "ticker").select(
            *INDEX_KEY, "index_value"
        )
        merged = upsert(
            store.read(BENCHMARK_HISTORY), updates, INDEX_KEY, ["index_value"]
        )
        final_rows = store.replace(BENCHMARK_HISTORY, merged)
    ticker_counts = dict(closes.groupBy("ticker").count().collect())
    rows_merged = {
        name: ticker_counts.get(ticker, 0) for name, ticker in tickers.items()
    }
    for name in (name for name, row_count in rows_merged.items() if not row_count):
        log.warning("No data for %s (%s).", name, tickers[name])
    return BenchmarkReport(
        rows_merged,
        [ticker for ticker in tickers.values() if ticker not in ticker_counts],
        final_rows,
    )


def upsert_index_quotes(store: Store, quotes: str | DataFrame) -> QuoteReport:
    """Upsert the last poll per index and day as the daily level, even if that poll failed, and compute its growth."""
    if isinstance(quotes, str):
        quotes = store.spark.read.schema(to_ddl(INDEX_QUOTES.columns)).parquet(quotes)
    daily_quotes = indices.parse_index_quotes(
        indices.last_poll_per_day(quotes, "payload")
    )
    with_ids = daily_quotes.join(
        indices.lookup_benchmarks(store.read(BENCHMARKS)), "benchmark_name", "left"
    )
    daily_quotes, (matched_count,) = checkpoint_with_metrics(
        with_ids, F.count("benchmark_id")
    )
    with store.publish():
        store.create(BENCHMARK_HISTORY, ["growth_from_start_pct"])
        updates = daily_quotes.dropna(subset="benchmark_id").withColumn(
            "is_quoted", lit(True)
        )
        levels = store.read(BENCHMARK_HISTORY).withColumn("is_quoted", lit(False))
        merged = upsert(levels, updates, INDEX_KEY, ["index_value", "is_quoted"])
        store.replace(
            BENCHMARK_HISTORY, fill_benchmark_growth(merged, col("is_quoted"))
        )
        unregistered = (
            daily_quotes.filter(isnull("benchmark_id"))
            .groupBy("benchmark_name")
            .count()
        )
        return QuoteReport(
            matched_count,
            store.replace(
                UNREGISTERED_NAMES, unregistered.toDF(*UNREGISTERED_NAMES.columns)
            ),
        )


def check_landed_quotes(
    store: Store, folder: str, benchmark_name: str = DAILY_BENCHMARK
) -> DataFrame:
    """List the polls in ``folder`` with their index, level and status. Bare payloads default to ``benchmark_name``."""
    return indices.validate_polls(
        scan_index_quotes(store.spark, folder, benchmark_name), store.read(BENCHMARKS)
    )


def load_landed_quotes(
    store: Store, folder: str, benchmark_name: str = DAILY_BENCHMARK
) -> QuoteReport:
    """Load daily index levels from the polls in ``folder``. Bare payloads default to ``benchmark_name``."""
    polls = scan_index_quotes(store.spark, folder, benchmark_name)
    return upsert_index_quotes(store, polls.dropna(subset="fetched_at"))
