"""Write steps shared by several jobs. Each runs inside the job's ``store.publish()`` block.

Steps collect only counts and regions, whose size is bounded by the calendar, and use them to limit what is rewritten.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit, when

from navlake.functions.dates import is_in_dates
from navlake.operators.merge import (
    compute_merge_effects,
    union_batches,
    update_matching,
)
from navlake.operators.returns import (
    fill_nav_returns,
    fill_whole_dates,
    sync_returns_to_current,
)
from navlake.operators.series import skewed_scheme_condition
from navlake.operators.skew import broadcast_if_small
from navlake.session import checkpoint_with_metrics, run_concurrently
from navlake.sources.parquet import literal_rows
from navlake.sources.regions import Region, cell_of
from navlake.sources.store import Store
from navlake.tables import (
    AUDIT,
    CURRENT_NAV,
    NAV_COLUMNS,
    NAV_HISTORY,
    NAV_KEY,
    PERCENTAGES,
    PRICES,
    Table,
)


@dataclass(frozen=True)
class Batch:
    """A checkpointed DataFrame reused by several steps, with its row count and region."""

    rows: DataFrame
    records: int
    region: Region

    @property
    def dates(self) -> frozenset[date]:
        return self.region.dates

    @property
    def lookup(self) -> DataFrame:
        """The rows as the lookup side of a join, broadcast if small enough."""
        return broadcast_if_small(self.rows, self.records)


def checkpoint_with_regions(
    rows: DataFrame,
    date_column: str,
    conditions: Sequence[Column],
    *count_exprs: Column,
) -> tuple[DataFrame, list[Region], list]:
    """Checkpoint ``rows``, collecting ``count_exprs`` and the region matching each condition in the same pass."""
    has_scheme_code = "scheme_code" in rows.columns
    # Collect dates as strings so that the JVM's time zone and Julian calendar cannot shift them.
    region_key = (
        cell_of(date_column) if has_scheme_code else col(date_column).cast("string")
    )
    checkpointed, metrics = checkpoint_with_metrics(
        rows,
        *(collect_set(when(condition, region_key)) for condition in conditions),
        *count_exprs,
    )
    regions = [
        (
            Region.covering(keys)
            if has_scheme_code
            else Region(frozenset(map(date.fromisoformat, keys)))
        )
        for keys in metrics[: len(conditions)]
    ]
    return checkpointed, regions, metrics[len(conditions) :]


def stage(rows: DataFrame, date_column: str = "nav_date") -> Batch:
    """Checkpoint ``rows`` as a batch for downstream steps."""
    staged, (region,), (row_count,) = checkpoint_with_regions(
        rows, date_column, [lit(True)], F.count("*")
    )
    return Batch(staged, row_count, region)


@dataclass(frozen=True)
class MergeCount:
    """Merge metrics: source records applied, target rows matched (changed or not), and rows inserted."""

    records: int = 0
    updated: int = 0
    inserted: int = 0

    @property
    def merged(self) -> int:
        return self.updated + self.inserted


@dataclass(frozen=True)
class MergePlan:
    """An upsert into a NAV table that is computed but not yet written. The default plan is a no-op.

    Feeds repeat old prices for years, so ``region`` is limited to where data actually changes.
    """

    effects: DataFrame | None = None
    columns: Sequence[str] = ()
    region: Region = Region()
    count: MergeCount = MergeCount()

    def applied_to(self, target: DataFrame) -> DataFrame:
        """Apply the upsert to ``target``, which must include all rows of ``region``."""
        if not self.region:
            return target
        updated = update_matching(
            target,
            self.effects.filter("differs"),
            NAV_KEY,
            self.columns,
            self.count.records,
        )
        return union_batches(updated, self.new_rows())

    def new_rows(self) -> DataFrame:
        return self.effects.filter(col("matches") == 0).select(*NAV_COLUMNS)


def plan_merge(
    store: Store, table: Table, batch: Batch, columns: Sequence[str] = tuple(PRICES)
) -> MergePlan:
    """Plan the upsert of a batch with unique keys. Only ``columns`` are updated on matched rows."""
    store.create(table)
    if not batch.records:
        return MergePlan()
    is_new = col("matches") == 0
    effects, (region,), counts = checkpoint_with_regions(
        compute_merge_effects(
            store.read(table, batch.dates), batch.rows, batch.records, columns
        ),
        "nav_date",
        [is_new | col("differs")],
        F.count("*"),
        F.sum("matches"),
        F.count(when(is_new, True)),
    )
    return MergePlan(effects, columns, region, MergeCount(*counts))


def upsert_nav_keep_amc(store: Store, table: Table, batch: Batch) -> MergeCount:
    """Upsert a batch's prices into one NAV table. Existing rows keep their AMC code."""
    merge_plan = plan_merge(store, table, batch)
    if merge_plan.region:
        store.rewrite(
            table,
            merge_plan.applied_to(store.read(table, merge_plan.region)),
            merge_plan.region,
        )
    return merge_plan.count


def plan_daily_merges(store: Store, batch: Batch) -> list[MergePlan]:
    """Plan a batch's upserts into the history and current tables, overwriting both prices and the AMC code."""
    tasks = (
        partial(plan_merge, store, table, batch, [*PRICES, "amc_code"])
        for table in (NAV_HISTORY, CURRENT_NAV)
    )
    return run_concurrently(store.spark, tasks)


def add_percentage_columns(store: Store) -> None:
    """Ensure that both NAV tables exist and have both percentage columns."""
    for table in (NAV_HISTORY, CURRENT_NAV):
        store.create(table, PERCENTAGES)


@dataclass(frozen=True)
class BulkFill:
    """The history ``dates`` whose returns are filled in bulk on write, not by key. ``piled`` excludes skewed schemes."""

    dates: frozenset[date] = frozenset()
    piled: Column | None = None

    def covers(self) -> Column:
        is_fill_date = is_in_dates("nav_date", self.dates)
        return is_fill_date if self.piled is None else is_fill_date & ~self.piled

    def applied_to(self, store: Store, rows: DataFrame, region: Region) -> DataFrame:
        """Fill returns on ``dates`` only. ``rows`` is the new state of a history ``region`` that includes them."""
        if not self.dates:
            return rows
        outside_region = store.read(NAV_HISTORY).filter(~region.holds("nav_date"))
        row_count = store.read(NAV_HISTORY, region).count()
        if self.piled is None:
            return fill_whole_dates(rows, outside_region, self.dates, row_count)
        return fill_whole_dates(
            rows.filter(~self.piled), outside_region, self.dates, row_count
        ).union(rows.filter(self.piled))


def plan_sweep(store: Store, dates: Collection[date]) -> BulkFill:
    """Plan a bulk fill for the ``dates`` with enough missing returns in history to be rewritten in full."""
    if not dates:
        return BulkFill()
    missing_returns = store.read(NAV_HISTORY, dates).filter(isnull("day_return_pct"))
    fill_dates = Region.covering(
        missing_returns.agg(collect_set(cell_of("nav_date"))).first()[0]
    ).whole_dates
    return (
        BulkFill(fill_dates, skewed_scheme_condition(store.read(NAV_HISTORY)))
        if fill_dates
        else BulkFill()
    )


def upsert_nav(
    store: Store,
    history_plan: MergePlan,
    current_plan: MergePlan,
    returns: Batch,
    sync_keys: DataFrame | None = None,
    sweep: BulkFill = BulkFill(),
) -> None:
    """Write each NAV table once, applying its merge and filling missing percentages on the dates of ``returns``.

    History is filled from ``returns``, and in bulk on the dates of ``sweep``. The current table is synced from history
    for ``sync_keys`` (default: all keys). On bulk-filled dates, ``returns`` must contain the keys to be synced.
    """
    add_percentage_columns(store)
    keyed_region = history_plan.region | returns.region
    current_region = current_plan.region | returns.region
    history_region = keyed_region | Region(sweep.dates)

    def write_history() -> None:
        merged = history_plan.applied_to(store.read(NAV_HISTORY, history_region))
        filled = sweep.applied_to(
            store,
            fill_nav_returns(merged, returns.rows, returns.records),
            history_region,
        )
        store.rewrite(NAV_HISTORY, filled, history_region, dealt=bool(sweep.dates))

    merged_current = current_plan.applied_to(store.read(CURRENT_NAV, current_region))
    history_to_sync = history_plan.applied_to(
        store.read(NAV_HISTORY, keyed_region)
    ).filter(is_in_dates("nav_date", returns.dates))
    synced_current = sync_returns_to_current(
        merged_current, history_to_sync, returns.lookup, sync_keys
    )
    write_current = partial(store.rewrite, CURRENT_NAV, synced_current, current_region)
    writes = [(write_history, history_region), (write_current, current_region)]
    run_concurrently(store.spark, [write for write, region in writes if region])


def latest_current_date(store: Store) -> date | None:
    """Return the latest date in the current table across all schemes, or None if it is empty."""
    return store.read(CURRENT_NAV).agg(F.max("nav_date")).first()[0]


def append_audit(store: Store, table_name: str, file_name: str, rows: int) -> None:
    """Log one run in the audit table."""
    store.append(
        AUDIT,
        literal_rows(
            store.spark, AUDIT.columns, [(table_name, file_name, rows, store.load_time)]
        ),
    )
