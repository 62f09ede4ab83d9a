"""Jobs that load one day's downloads."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, isnull

from navlake.errors import EmptyInputError, UnknownBenchmarkError
from navlake.functions.dates import months_before, is_in_dates
from navlake.operators import feeds
from navlake.operators.comparison import (
    COMPARISON_COLUMNS,
    fund_vs_benchmark,
    growth_comparison,
)
from navlake.operators.indices import lookup_benchmarks, parse_index_quotes
from navlake.operators.merge import distinct_batch_dates, upsert
from navlake.operators.ordering import preview_rows
from navlake.operators.returns import (
    fill_benchmark_growth,
    nav_returns_on,
    overlay_batch,
)
from navlake.operators.series import filter_recent_days, route_current_rows
from navlake.plans import steps
from navlake.plans.anchors import condensed_history
from navlake.plans.steps import Batch, MergeCount
from navlake.session import checkpoint, run_concurrently
from navlake.sources.parquet import literal_rows
from navlake.sources.store import Store
from navlake.sources.text import LineSource, as_lines, scan_dated_snapshots
from navlake.tables import (
    BENCHMARK_HISTORY,
    BENCHMARKS,
    CURRENT_NAV,
    INDEX_KEY,
    MAPPING,
    NAV_COLUMNS,
    NAV_HISTORY,
    NAV_KEY,
    SCHEMES,
)

# The index whose quote is polled every day.
DAILY_BENCHMARK = "NIFTY 50"
# Audit log labels (table, source) for each daily job.
REFRESH_AUDIT = ("current_nav + nav_history + benchmark_history", "AMFI/NSE daily")
COMPARE_AUDIT = ("current_nav + nav_history", "daily_run")


@dataclass(frozen=True)
class RefreshReport:
    """Target date of a refresh, merge counts for each NAV table, and the stored index level."""

    target_date: date
    history: MergeCount
    current: MergeCount
    benchmark_id: int
    index_value: float | None


@dataclass(frozen=True)
class CompareReport:
    """Records upserted into the current table, rows appended to history, and a ten-row comparison preview."""

    upserted: int
    promoted: int
    preview: list[Row]


@dataclass(frozen=True)
class BackfillReport:
    """Backfill merge counts for each NAV table."""

    history: MergeCount
    current: MergeCount


def _get_daily_benchmark_id(store: Store) -> int | None:
    benchmark = lookup_benchmarks(store.read(BENCHMARKS), [DAILY_BENCHMARK]).first()
    return benchmark.benchmark_id if benchmark else None


def upsert_index_quote(
    levels: DataFrame, benchmark_id: int, index_date: date, payload: str | None
) -> DataFrame:
    """Return the index history with one day's level upserted from a quote. A failed quote yields a null level."""
    columns = {"benchmark_id": "bigint", "index_date": "date", "payload": "string"}
    quote = parse_index_quotes(
        literal_rows(
            levels.sparkSession, columns, [(benchmark_id, index_date, payload)]
        )
    )
    return upsert(levels, quote, INDEX_KEY, ["index_value"])


def daily_refresh(
    store: Store, run_date: date, feed: LineSource, quote_payload: str | None
) -> RefreshReport:
    """Upsert a feed into both NAV tables, fill the latest date's returns, and write the index level and audit row.

    If the index is not registered, the prices are still published, and the run then fails without an audit row.
    """
    records = feeds.build_daily_batch(
        feeds.parse_quoted_feed(as_lines(store.spark, feed))
    )
    tasks = [
        partial(steps.stage, records),
        partial(steps.latest_current_date, store),
        partial(_get_daily_benchmark_id, store),
    ]
    batch, latest_stored_date, benchmark_id = run_concurrently(store.spark, tasks)
    target_date = max(
        filter(None, [latest_stored_date, *batch.dates]), default=run_date
    )

    def stage_returns() -> Batch:
        return steps.stage(
            nav_returns_on(
                overlay_batch(condensed_history(store, target_date), batch.rows),
                target_date,
            )
        )

    def load_prices() -> list[MergeCount]:
        merge_plans, returns = run_concurrently(
            store.spark, [partial(steps.plan_daily_merges, store, batch), stage_returns]
        )
        steps.upsert_nav(store, *merge_plans, returns)
        return [plan.count for plan in merge_plans]

    def load_quote() -> float | None:
        if benchmark_id is None:
            return None
        store.create(BENCHMARK_HISTORY, ["growth_from_start_pct"])
        levels = upsert_index_quote(
            store.read(BENCHMARK_HISTORY), benchmark_id, target_date, quote_payload
        )
        is_quoted = (col("benchmark_id") == benchmark_id) & is_in_dates(
            "index_date", [target_date]
        )
        store.replace(
            BENCHMARK_HISTORY,
            fill_benchmark_growth(levels, is_quoted & isnull("growth_from_start_pct")),
        )
        return (
            store.read(BENCHMARK_HISTORY)
            .filter(is_quoted)
            .select("index_value")
            .first()
            .index_value
        )

    with store.publish():
        merge_counts, index_value = run_concurrently(
            store.spark, [load_prices, load_quote]
        )
        if benchmark_id is not None:
            steps.append_audit(
                store, *REFRESH_AUDIT, sum(count.merged for count in merge_counts)
            )
    if benchmark_id is None:
        raise UnknownBenchmarkError(f"{DAILY_BENCHMARK} is not in {BENCHMARKS.name}.")
    return RefreshReport(target_date, *merge_counts, benchmark_id, index_value)


def stored_comparison(store: Store, run_date: date) -> DataFrame:
    """Compare the trailing month of stored NAV history with the benchmarks. Older partitions are pruned."""
    history = store.read(NAV_HISTORY, since=months_before(run_date, 1))
    comparison = fund_vs_benchmark(
        history, *map(store.read, (SCHEMES, MAPPING, BENCHMARK_HISTORY)), run_date
    )
    return comparison.select(
        "scheme_code", "amc_code", "benchmark_id", *COMPARISON_COLUMNS
    )


def stored_growth(store: Store, start: date | None = None) -> DataFrame:
    """Compare each stored fund's growth with its benchmark's, measured from ``start`` or from their first rows."""
    history = store.read(NAV_HISTORY, since=start)
    return growth_comparison(
        history, *map(store.read, (SCHEMES, MAPPING, BENCHMARK_HISTORY)), start
    )


def promote_current_to_history(store: Store, run_date: date) -> int:
    """Append the current table's rows for ``run_date`` to history with new IDs, even if this creates duplicates."""
    current = store.read(CURRENT_NAV, [run_date]).select(
        *NAV_COLUMNS, col("nav_id").alias("current_id")
    )
    with store.publish():
        return store.append(NAV_HISTORY, current, arrival=["current_id"])


def daily_compare(
    store: Store, run_date: date, feed: LineSource, quote_payload: str | None
) -> CompareReport:
    """Load current NAVs, promote the day's rows to history, store the index level, compare, and write an audit row."""

    def load_prices() -> tuple[int, int]:
        batch = steps.stage(
            feeds.build_daily_batch(feeds.parse_nav_strict(as_lines(store.spark, feed)))
        )
        return steps.upsert_nav_keep_amc(
            store, CURRENT_NAV, batch
        ).records, promote_current_to_history(store, run_date)

    def load_quote() -> None:
        benchmark_id = _get_daily_benchmark_id(store)
        if benchmark_id is not None:
            levels = upsert_index_quote(
                store.read(BENCHMARK_HISTORY), benchmark_id, run_date, quote_payload
            )
            store.replace(BENCHMARK_HISTORY, levels)

    with store.publish():
        (upserted_count, promoted_count), _ = run_concurrently(
            store.spark, [load_prices, load_quote]
        )
        preview = preview_rows(
            stored_comparison(store, run_date).select(*COMPARISON_COLUMNS), 10
        ).collect()
        steps.append_audit(store, *COMPARE_AUDIT, upserted_count + promoted_count)
    return CompareReport(upserted_count, promoted_count, preview)


def load_current_nav(store: Store, run_date: date, feed: LineSource) -> int:
    """Delete the current table's rows for ``run_date`` and append all six-field records, regardless of date.

    Returns the number of rows inserted.
    """
    batch = steps.stage(
        feeds.parse_nav_snapshot(as_lines(store.spark, feed)).select(
            *NAV_KEY, "nav", "line_no"
        )
    )
    if not batch.records:
        raise EmptyInputError("The feed has no six-field record.")
    with store.publish():
        return store.replace_dates(
            CURRENT_NAV, batch.rows, [run_date], arrival=["line_no"]
        )


def build_recent_batch(lines: DataFrame, run_date: date, days: int) -> Batch:
    """Stage the feed's last record per scheme and date for the ``days`` days ending on ``run_date``."""
    return steps.stage(
        feeds.build_daily_batch(
            filter_recent_days(feeds.parse_nav_strict(lines), run_date, days)
        )
    )


def backfill_recent(
    store: Store, run_date: date, feed: LineSource, days: int = 10
) -> BackfillReport:
    """Upsert late-arriving and corrected prices into history, and prices for ``run_date`` into the current table."""
    batch = build_recent_batch(as_lines(store.spark, feed), run_date, days)
    upserts = [
        lambda: steps.upsert_nav_keep_amc(store, NAV_HISTORY, batch),
        lambda: steps.upsert_nav_keep_amc(
            store, CURRENT_NAV, steps.stage(route_current_rows(batch.rows, run_date))
        ),
    ]
    with store.publish():
        return BackfillReport(*run_concurrently(store.spark, upserts))


def reload_snapshots(
    store: Store, run_date: date, snapshots: LineSource, dates: Collection[date]
) -> dict[date, int]:
    """Overwrite history for ``dates`` from their snapshot files. Dates without a usable file are left unchanged.

    Returns the number of records per replaced date, newest first.
    """
    lines = (
        scan_dated_snapshots(store.spark, snapshots, dates)
        if isinstance(snapshots, str)
        else snapshots
    )
    batch = checkpoint(
        feeds.parse_dated_snapshots(lines, dates).select(*NAV_COLUMNS, "line_no")
    )
    counts_by_date = dict(sorted(distinct_batch_dates(batch).collect(), reverse=True))
    replace_dates = partial(store.replace_dates, arrival=["line_no"])
    writes = []
    if counts_by_date:
        writes.append(partial(replace_dates, NAV_HISTORY, batch, counts_by_date))
    if run_date in counts_by_date:
        writes.append(
            partial(
                replace_dates,
                CURRENT_NAV,
                route_current_rows(batch, run_date),
                [run_date],
            )
        )
    with store.publish():
        run_concurrently(store.spark, writes)
    return counts_by_date
