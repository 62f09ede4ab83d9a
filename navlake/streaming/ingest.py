"""Streaming jobs that load landed files into the NAV tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from navlake.functions.dates import date_literal, is_in_dates
from navlake.operators import feeds
from navlake.operators.merge import union_batches
from navlake.operators.returns import (
    nav_returns_on_dates,
    overlay_batch,
    schemes_with_valid_base_price,
)
from navlake.operators.skew import join_lookup
from navlake.plans import steps
from navlake.plans.anchors import get_anchor_cutoff, condensed_history
from navlake.plans.archive import append_new_files
from navlake.plans.steps import Batch, MergePlan, BulkFill
from navlake.session import run_concurrently
from navlake.sources.regions import Region
from navlake.sources.store import Store
from navlake.streaming.runner import (
    FeedFormat,
    archive_stream,
    read_batch_lines,
    feed_stream,
    run_batches,
)
from navlake.streaming.versions import VersionedTable
from navlake.tables import (
    CURRENT_NAV,
    INGESTED_NAVS,
    LOADED_FILES,
    NAV_HISTORY,
    NAV_KEY,
    PERCENTAGES,
)

_INGESTED_VERSIONS = VersionedTable(INGESTED_NAVS, NAV_KEY, feeds.FEED_ORDER)
# Records often arrive up to this many days late. Those dates can be filled without a full history scan.
_RECENT_DAYS = 14


def _first_recent_date(store: Store, affected_region: Region) -> date:
    """Look back from the latest date shared by many schemes, since a few records may be dated far in the future."""
    latest_date = max(affected_region.whole_dates or affected_region.dates)
    return date.fromordinal(
        max(
            latest_date.toordinal() - _RECENT_DAYS, get_anchor_cutoff(store).toordinal()
        )
    )


def _get_keys_to_fill(
    rows: DataFrame, history: DataFrame, merge_plan: MergePlan, bulk_fill: BulkFill
) -> DataFrame:
    """Return the keys of ``rows`` with a missing percentage, skipping those that recomputing would not change.

    A row is skipped if its growth is still undefined and ``merge_plan`` changes no price its day return depends on.
    The dates in ``bulk_fill`` are rewritten anyway, so their rows are never skipped.
    """
    incomplete = rows.filter(isnull("growth_from_start_pct") | isnull("day_return_pct"))
    candidates = incomplete.join(
        schemes_with_valid_base_price(history).withColumn("has_growth", lit(True)),
        "scheme_code",
        "left",
    )
    needs_fill = isnull("day_return_pct") | col("has_growth") & col("nav").isNotNull()
    needs_fill |= is_in_dates("nav_date", bulk_fill.dates)
    if merge_plan.region:
        changes = merge_plan.effects.filter("differs OR matches = 0").groupBy(
            "scheme_code"
        )
        candidates = candidates.join(
            changes.agg(F.min("nav_date").alias("first_change")), "scheme_code", "left"
        )
        needs_fill |= col("nav_date") >= col("first_change")
    return candidates.filter(needs_fill).select(*NAV_KEY).distinct()


def _compute_returns(
    store: Store,
    keys_to_fill: Batch,
    batch: Batch,
    recent_history: DataFrame,
    since: date,
) -> Batch:
    """Compute percentages for ``keys_to_fill``, reading older history only for schemes with keys before ``since``."""
    recent_dates = {day for day in keys_to_fill.dates if day >= since}
    results = []
    if recent_dates:
        results.append(nav_returns_on_dates(recent_history, recent_dates))
    if older_dates := keys_to_fill.dates - recent_dates:
        schemes = (
            keys_to_fill.rows.filter(col("nav_date") < date_literal(since))
            .select("scheme_code")
            .distinct()
        )
        history = overlay_batch(store.read(NAV_HISTORY), batch.rows)
        scheme_history = join_lookup(
            history, schemes, ["scheme_code"], keys_to_fill.records, "left_semi"
        )
        results.append(nav_returns_on_dates(scheme_history, older_dates))
    if not results:
        return Batch(
            store.read(NAV_HISTORY, ()).select(*NAV_KEY, *PERCENTAGES), 0, Region()
        )
    return steps.stage(
        join_lookup(
            union_batches(*results),
            keys_to_fill.rows,
            NAV_KEY,
            keys_to_fill.records,
            "left_semi",
        )
    )


def ingest_new_feeds(
    store: Store, folder: str, feed_format: FeedFormat = "text"
) -> None:
    """Upsert each new daily feed into both NAV tables, and fill missing percentages on the affected dates.

    Each key keeps the prices from its latest download and line, regardless of arrival order and batch boundaries.
    """

    def upsert_batch(micro_batch: DataFrame) -> None:
        changes = _INGESTED_VERSIONS.record(
            store, feeds.parse_quoted_feed(read_batch_lines(micro_batch, feed_format))
        )
        steps.add_percentage_columns(store)
        if not changes.touched:
            return
        batch = Batch(
            feeds.with_placeholder_amc(changes.newer.rows),
            changes.newer.records,
            changes.touched,
        )
        since = _first_recent_date(store, changes.touched)
        tasks = [
            partial(steps.plan_daily_merges, store, batch),
            partial(condensed_history, store, since),
            partial(
                steps.plan_sweep, store, {day for day in batch.dates if day < since}
            ),
        ]
        merge_plans, condensed, bulk_fill = run_concurrently(store.spark, tasks)
        recent_history = overlay_batch(condensed, batch.rows)
        table_plans = zip(merge_plans, (NAV_HISTORY, CURRENT_NAV))
        history, current = (
            plan.applied_to(store.read(table, batch.dates))
            for plan, table in table_plans
        )
        merged = union_batches(history.filter(~bulk_fill.covers()), current)
        keys_to_fill = steps.stage(
            _get_keys_to_fill(merged, recent_history, merge_plans[0], bulk_fill)
        )
        steps.upsert_nav(
            store,
            *merge_plans,
            _compute_returns(store, keys_to_fill, batch, recent_history, since),
            sweep=bulk_fill,
        )

    run_batches(
        feed_stream(store.spark, folder, feed_format),
        store,
        "ingest_feeds",
        upsert_batch,
    )


def ingest_archive_files(store: Store, folder: str) -> None:
    """Append strictly parsed records from new archive files to history, skipping files already loaded by any job."""

    def append_batch(micro_batch: DataFrame) -> None:
        lines = read_batch_lines(micro_batch, "text").drop("fetched_at")
        append_new_files(
            store, lines.join(store.read(LOADED_FILES), "file_name", "left_anti")
        )

    run_batches(
        archive_stream(store.spark, folder), store, "ingest_archive", append_batch
    )
