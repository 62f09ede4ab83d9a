"""Track the latest version of each key, so that streaming results do not depend on batching or arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from navlake.operators.merge import union_batches
from navlake.operators.ordering import dedupe_keep_last
from navlake.plans.steps import Batch, checkpoint_with_regions, stage
from navlake.sources.regions import Region
from navlake.sources.store import Store
from navlake.tables import Table

# Feeds repeat some records for years. A key's old versions are compacted once it has this many.
_MAX_VERSIONS = 16


@dataclass(frozen=True)
class BatchChanges:
    """The region a batch ``touched``, its rows ``newer`` than any stored version, and where values ``changed``."""

    touched: Region
    newer: Batch
    changed: Region


@dataclass(frozen=True)
class VersionedTable:
    """A table that appends each newer version of a key. The last row by ``order`` is the current version."""

    table: Table
    keys: Sequence[str]
    order: Sequence[str]

    def latest(self, rows: DataFrame) -> DataFrame:
        non_key_columns = [name for name in self.table.columns if name not in self.keys]
        return dedupe_keep_last(rows, self.keys, self.order, non_key_columns)

    def record(self, store: Store, incoming: DataFrame) -> BatchChanges:
        """Append each key's latest row in ``incoming`` if it is newer than every stored version of that key."""
        batch = stage(self.latest(incoming), self.table.date_column)
        version = struct(*self.order)
        content = struct(
            *(
                name
                for name in self.table.columns
                if name not in (*self.keys, *self.order)
            )
        )
        stored = (
            store.read(self.table, batch.dates)
            .groupBy(*self.keys)
            .agg(
                F.max(version).alias("version"),
                max_by(content, version).alias("content"),
                count("*").alias("versions"),
            )
        )
        is_newer = col("version").isNull() | (version > col("version"))
        joined, (changed_region, compaction_region), (row_count,) = (
            checkpoint_with_regions(
                batch.rows.join(stored, list(self.keys), "left").filter(is_newer),
                self.table.date_column,
                [~content.eqNullSafe(col("content")), col("versions") >= _MAX_VERSIONS],
                count("*"),
            )
        )
        new_versions = joined.select(*self.table.columns)
        if row_count:
            store.rewrite(
                self.table,
                union_batches(
                    self.latest(store.read(self.table, compaction_region)), new_versions
                ),
                compaction_region,
            )
        return BatchChanges(
            batch.region, Batch(new_versions, row_count, batch.region), changed_region
        )
