"""Jobs that repair, deduplicate and compact stored tables, and publish dashboard data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from navlake.analytics.quality import impute_amc_codes
from navlake.operators.comparison import comparison_charts, rebased_comparison
from navlake.operators.merge import find_duplicate_keys, update_matching
from navlake.operators.ordering import dedupe_keep_last
from navlake.operators.returns import (
    latest_nav_date,
    nav_returns_on,
    find_stale_returns,
)
from navlake.operators.skew import join_lookup
from navlake.plans import steps
from navlake.plans.anchors import condensed_history
from navlake.plans.daily import build_recent_batch
from navlake.plans.steps import MergePlan
from navlake.session import run_concurrently
from navlake.sources.store import Store
from navlake.sources.text import LineSource, as_lines
from navlake.tables import (
    BENCHMARK_HISTORY,
    BENCHMARKS,
    CHARTS,
    CURRENT_NAV,
    MAPPING,
    NAV_HISTORY,
    NAV_KEY,
    PERCENTAGES,
    PRICES,
    SCHEMES,
    Table,
)


@dataclass(frozen=True)
class RollOverReport:
    """Counts of rows that a rollover appended to history and retained in the current table."""

    saved: int
    kept: int


def fill_latest_returns(store: Store, run_date: date) -> date:
    """Fill missing returns in both NAV tables for the current table's latest date, and return that date."""
    target_date = latest_nav_date(store.read(CURRENT_NAV), run_date).first().target_date
    with store.publish():
        returns = steps.stage(
            nav_returns_on(condensed_history(store, target_date), target_date)
        )
        steps.upsert_nav(store, MergePlan(), MergePlan(), returns)
    return target_date


def repair_returns_after_backfill(
    store: Store, run_date: date, feed: LineSource, days: int = 10
) -> DataFrame:
    """Backfill history from a feed and recompute the percentages that become stale. Returns the affected keys.

    A late-arriving price also changes the next row's daily return, and a change to a scheme's first price affects
    all of its growth values.
    """
    batch = build_recent_batch(as_lines(store.spark, feed), run_date, days)
    tasks = [
        partial(
            steps.stage,
            find_stale_returns(store.read(NAV_HISTORY), batch.rows, batch.records),
        ),
        partial(steps.plan_merge, store, NAV_HISTORY, batch),
    ]
    with store.publish():
        store.create(NAV_HISTORY, PERCENTAGES)
        corrections, merge_plan = run_concurrently(store.spark, tasks)
        if region := corrections.region | merge_plan.region:
            backfilled = merge_plan.applied_to(store.read(NAV_HISTORY, region))
            store.rewrite(
                NAV_HISTORY,
                update_matching(backfilled, corrections.lookup, NAV_KEY, PERCENTAGES),
                region,
            )
    return corrections.rows


def dedupe_nav_history(store: Store) -> DataFrame:
    """Deduplicate history, keeping the latest row per key. Returns the retained rows with their version counts.

    Only keys are shuffled to find duplicates, and only the region that contains them is rewritten.
    """
    duplicates = steps.stage(find_duplicate_keys(store.read(NAV_HISTORY)))
    if duplicates.region:
        joined = join_lookup(
            store.read(NAV_HISTORY, duplicates.region),
            duplicates.rows,
            NAV_KEY,
            duplicates.records,
        )
        deduped = joined.filter(col("nav_id") == coalesce("newest_id", "nav_id"))
        with store.publish():
            store.rewrite(NAV_HISTORY, deduped, duplicates.region)
    with_counts = join_lookup(
        store.read(NAV_HISTORY),
        duplicates.rows.drop("newest_id"),
        NAV_KEY,
        duplicates.records,
    )
    return with_counts.fillna({"versions": 1, "conflicting": False})


def restore_amc_codes(store: Store) -> DataFrame:
    """Replace missing or placeholder AMC codes in history with the scheme's actual code.

    Returns all rows that had a missing or placeholder code, whether or not they could be repaired.
    """
    has_restored_code = col("restored_amc_code").isNotNull()
    imputed, (region,), (row_count,) = steps.checkpoint_with_regions(
        impute_amc_codes(store.read(NAV_HISTORY)),
        "nav_date",
        [has_restored_code],
        count("*"),
    )
    if region:
        updates = imputed.filter(has_restored_code).withColumnRenamed(
            "restored_amc_code", "amc_code"
        )
        repaired = update_matching(
            store.read(NAV_HISTORY, region),
            updates,
            ["nav_id"],
            ["amc_code"],
            row_count,
        )
        with store.publish():
            store.rewrite(NAV_HISTORY, repaired, region)
    return imputed


def roll_over_current_nav(store: Store) -> RollOverReport:
    """Append current rows whose keys are missing from history, and trim the current table to each scheme's latest row.

    Duplicate keys resolve to their latest row. Both tables are updated atomically.
    """
    current = store.read(CURRENT_NAV)
    deduped_batch = steps.stage(
        dedupe_keep_last(current, NAV_KEY, ["nav_id"], [*PRICES, "amc_code"])
    )
    value_cols = [name for name in current.columns if name != "scheme_code"]
    latest_per_scheme = dedupe_keep_last(
        current, ["scheme_code"], ["nav_date", "nav_id"], value_cols
    )

    def append_to_history() -> int:
        merge_plan = steps.plan_merge(store, NAV_HISTORY, deduped_batch)
        return (
            store.append(NAV_HISTORY, merge_plan.new_rows())
            if merge_plan.count.inserted
            else 0
        )

    with store.publish():
        writes = [
            append_to_history,
            partial(store.replace, CURRENT_NAV, latest_per_scheme),
        ]
        return RollOverReport(*run_concurrently(store.spark, writes))


def publish_comparison_charts(store: Store) -> int:
    """Overwrite the dashboard's chart table with one record per scheme. Returns the row count."""
    rebased = rebased_comparison(
        *map(store.read, (NAV_HISTORY, MAPPING, BENCHMARK_HISTORY))
    )
    with store.publish():
        return store.replace(
            CHARTS,
            comparison_charts(rebased, store.read(SCHEMES), store.read(BENCHMARKS)),
        )


def compact(store: Store, table: Table) -> int:
    """Compact a table into one folder, dropping rows superseded by later writes. Returns the row count."""
    with store.publish():
        return store.replace(
            table,
            store.read(table),
            arrival=[table.id_column] if table.id_column else [],
        )
