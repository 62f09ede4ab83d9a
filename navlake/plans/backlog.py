"""Process a backlog of daily runs in batches.

Running the daily job once per missed download would read and rewrite the recent dates each time. These jobs produce
the same tables by processing many downloads in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, array_position, col, lit

from navlake.functions.dates import date_literal
from navlake.functions.file_names import DAILY_FEED
from navlake.operators import feeds
from navlake.operators.merge import union_batches
from navlake.operators.ordering import dedupe_keep_last
from navlake.operators.returns import nav_returns_over_runs
from navlake.plans import steps
from navlake.plans.anchors import condensed_history
from navlake.plans.daily import REFRESH_AUDIT
from navlake.session import checkpoint, run_concurrently
from navlake.sources.parquet import literal_rows
from navlake.sources.store import Store
from navlake.sources.text import iter_file_batches, list_files, scan_files
from navlake.tables import (
    AUDIT,
    CURRENT_NAV,
    FINISHED_DOWNLOADS,
    NAV_HISTORY,
    NAV_KEY,
    PRICES,
)


def catch_up(
    store: Store,
    run_date: date,
    folder: str,
    downloads_per_step: int = 20,
    max_steps: int | None = None,
) -> list[datetime]:
    """Run the daily refresh's NAV steps for every unprocessed daily feed under ``folder``, oldest first.

    Each batch atomically publishes its prices and marks its downloads as processed, so a restart resumes where the
    previous run stopped. ``max_steps`` limits the number of batches. Returns the processed download timestamps.
    """
    landed_files = list_files(store.spark, folder, DAILY_FEED, recursive=True)
    pending_files = landed_files.join(
        store.read(FINISHED_DOWNLOADS), "fetched_at", "left_anti"
    )
    with store.publish():
        steps.add_percentage_columns(store)
    processed_times: list[datetime] = []
    for downloads in islice(
        iter_file_batches(pending_files, "fetched_at", downloads_per_step), max_steps
    ):
        fetch_times = [download.fetched_at for download in downloads]
        _apply_runs(
            store,
            run_date,
            scan_files(store.spark, [download.path for download in downloads]),
            fetch_times,
        )
        processed_times += fetch_times
    return processed_times


def _apply_runs(
    store: Store, run_date: date, lines: DataFrame, fetch_times: Sequence[datetime]
) -> None:
    """Update both NAV tables as if the daily job had run once per download, in ``fetch_times`` order."""
    run_number = array_position(
        lit(list(map(str, fetch_times))).cast("array<timestamp_ntz>"), col("fetched_at")
    )
    records = feeds.parse_quoted_feed(lines).withColumn("run", run_number)
    updates = checkpoint(
        dedupe_keep_last(records, [*NAV_KEY, "run"], ["line_no"], PRICES)
    )
    target_dates = _target_dates(store, updates, len(fetch_times), run_date)
    # A row in the current table gets its returns only if the run that loads it, or a later one, targets its date.
    remaining_dates = F.slice(
        array(*map(date_literal, target_dates)),
        col("run").cast("int"),
        len(target_dates),
    )
    eligible_updates = updates.filter(array_contains(remaining_dates, col("nav_date")))
    current_keys = (
        eligible_updates.select(*NAV_KEY)
        .union(store.read(CURRENT_NAV, target_dates).select(*NAV_KEY))
        .distinct()
    )
    tasks = [
        lambda: steps.plan_daily_merges(
            store, steps.stage(feeds.build_daily_batch(updates, ["run"]))
        ),
        lambda: steps.stage(
            nav_returns_over_runs(
                condensed_history(store, min(target_dates)), updates, target_dates
            )
        ),
    ]
    with store.publish():
        (history_plan, current_plan), returns = run_concurrently(store.spark, tasks)
        steps.upsert_nav(store, history_plan, current_plan, returns, current_keys)
        store.append(
            FINISHED_DOWNLOADS,
            literal_rows(
                store.spark, FINISHED_DOWNLOADS.columns, list(zip(fetch_times))
            ),
        )


def _target_dates(
    store: Store, updates: DataFrame, run_count: int, run_date: date
) -> list[date]:
    """Return the current table's latest date after each run, defaulting to ``run_date`` while the table is empty."""
    latest_by_run = dict(updates.groupBy("run").agg(F.max("nav_date")).collect()) | {
        0: steps.latest_current_date(store)
    }
    return [
        max(filter(None, map(latest_by_run.get, range(run + 1))), default=run_date)
        for run in range(1, run_count + 1)
    ]


def merged_rows_per_run(lines: DataFrame, tables: Sequence[DataFrame]) -> DataFrame:
    """Count the rows each download would upsert if merged into ``tables`` sequentially, as ``rows_inserted``.

    A merge never changes the row count of an existing key, and it inserts a new key exactly once. Each record
    therefore counts once per table, plus once for every duplicate that the table already had.
    """
    keys = checkpoint(
        feeds.parse_quoted_feed(lines).select("fetched_at", *NAV_KEY).distinct()
    )
    distinct_keys = keys.select(*NAV_KEY).distinct()
    key_counts = [
        table.join(distinct_keys, NAV_KEY, "left_semi").groupBy(*NAV_KEY).count()
        for table in tables
    ]
    duplicate_counts = (
        union_batches(*key_counts)
        .filter(col("count") > 1)
        .select(*NAV_KEY, (col("count") - 1).alias("rows"))
    )
    row_counts = union_batches(
        lines.select("fetched_at", lit(0).alias("rows")),
        keys.select("fetched_at", lit(len(tables)).alias("rows")),
        keys.join(duplicate_counts, NAV_KEY).select("fetched_at", "rows"),
    )
    return row_counts.groupBy("fetched_at").agg(F.sum("rows").alias("rows_inserted"))


def audit_daily_runs(store: Store, lines: DataFrame) -> int:
    """Append a daily refresh audit row per download in ``lines``, using its fetch time. Returns the row count."""
    counts = merged_rows_per_run(
        feeds.filter_daily_downloads(lines),
        [store.read(CURRENT_NAV), store.read(NAV_HISTORY)],
    )
    audit_rows = counts.select(
        *map(lit, REFRESH_AUDIT), "rows_inserted", "fetched_at"
    ).toDF(*AUDIT.columns)
    with store.publish():
        return store.append(AUDIT, audit_rows)
