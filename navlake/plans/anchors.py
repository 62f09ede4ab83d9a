"""Maintain price anchors so that daily jobs can avoid a full history scan.

Returns from a given date onward depend on only two earlier rows per scheme: the first and the last. These *anchors*
are stored in a small table that is updated incrementally from later history writes by any job. A full rebuild is
needed only on the first run, after rows are deleted, or when an earlier cutoff date is requested.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from navlake.functions.dates import date_literal
from navlake.operators.merge import union_batches
from navlake.operators.returns import get_interval_endpoints
from navlake.sources.store import Store
from navlake.tables import NAV_HISTORY, PRICE_ANCHORS

_UNTIL_MARK = f"{PRICE_ANCHORS.name}/until"
_WRITES_MARK = f"{PRICE_ANCHORS.name}/writes"
# Sentinel ID that sorts an anchor before any stored row with the same date.
_ANCHOR_NAV_ID = -(2**63)


def get_anchor_cutoff(store: Store) -> date:
    """Return the exclusive end date of the history covered by the stored anchors."""
    return date.fromordinal(store.marks.get(_UNTIL_MARK, 1))


def _read_anchored_history(store: Store) -> DataFrame:
    anchors = store.read(PRICE_ANCHORS).withColumn("nav_id", lit(_ANCHOR_NAV_ID))
    return anchors.union(
        store.read(NAV_HISTORY, since=get_anchor_cutoff(store)).select(*anchors.columns)
    )


def condensed_history(store: Store, since: date) -> DataFrame:
    """Return history from ``since`` onward, plus the anchors for earlier dates.

    This updates the anchor table, so it must be called inside ``store.publish()``.
    """
    watermarks = {
        _UNTIL_MARK: since.toordinal(),
        _WRITES_MARK: store.writes(NAV_HISTORY),
    }
    if not watermarks.items() <= store.marks.items():
        can_reuse_anchors = (
            _WRITES_MARK in store.marks and get_anchor_cutoff(store) <= since
        )
        changes = (
            store.written_after(NAV_HISTORY, store.marks[_WRITES_MARK])
            if can_reuse_anchors
            else None
        )
        history = (
            store.read(NAV_HISTORY)
            if changes is None
            else union_batches(_read_anchored_history(store), changes)
        )
        store.replace(
            PRICE_ANCHORS,
            get_interval_endpoints(
                history.filter(col("nav_date") < date_literal(since))
            ),
        )
        store.marks.update(watermarks)
    return _read_anchored_history(store)
