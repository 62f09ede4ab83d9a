"""Transformations for merging a batch into a table. Writing the result is left to the jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when

from navlake.operators.skew import join_lookup
from navlake.tables import NAV_KEY


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def update_matching(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    source_count: int | None = None,
) -> DataFrame:
    """Return all ``target`` rows, overwriting ``columns`` with the matching ``source`` values, including nulls.

    ``source`` must be unique on ``keys``. Passing its row count as ``source_count`` avoids shuffling unmatched rows.
    """
    incoming = col("_incoming")
    joined = join_lookup(
        target,
        source.select(*keys, struct(*columns).alias("_incoming")),
        keys,
        source_count,
    )
    updates = {
        name: when(incoming.isNotNull(), incoming[name]).otherwise(col(name))
        for name in columns
    }
    return joined.withColumns(updates).select(*target.columns)


def find_new_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``source`` rows whose key is not in ``target``.

    The target is first filtered to the source's keys, which avoids shuffling it when the source is small.
    """
    existing_keys = (
        target.select(*keys)
        .join(source.select(*keys), list(keys), "left_semi")
        .distinct()
    )
    return source.join(existing_keys, list(keys), "left_anti")


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Update ``columns`` on matching target rows, including duplicates, and insert unmatched source rows in full.

    Uses a left join and an anti join because Spark can neither broadcast a full outer join nor split its hot keys.
    """
    inserts = find_new_rows(source, target, keys).select(
        *(name for name in source.columns if name in target.columns)
    )
    return union_batches(update_matching(target, source, keys, columns), inserts)


def compute_merge_effects(
    target: DataFrame, batch: DataFrame, batch_size: int, columns: Sequence[str]
) -> DataFrame:
    """Add each batch row's count of matching NAV rows (``matches``) and whether any of them ``differs`` from it."""
    stored = target.select(*NAV_KEY, struct(*columns).alias("stored"))
    differs = coalesce(col("stored") != struct(*columns), lit(False))
    # An inner join, unlike an outer join, lets Spark broadcast the batch. The union restores unmatched batch rows.
    return (
        union_batches(batch, join_lookup(stored, batch, NAV_KEY, batch_size, "inner"))
        .groupBy(*batch.columns)
        .agg(count("stored").alias("matches"), bool_or(differs).alias("differs"))
    )


def distinct_batch_dates(batch: DataFrame) -> DataFrame:
    """Return the distinct dates in a batch, with the row count for each in ``records``."""
    return batch.groupBy("nav_date").agg(count("*").alias("records"))


def find_duplicate_keys(history: DataFrame) -> DataFrame:
    """Return duplicate keys with their ``versions`` count, ``newest_id`` and a flag for ``conflicting`` NAVs."""
    non_null_count = count("nav")
    version_count = count("*")
    has_conflict = (non_null_count > 0) & (
        (non_null_count < version_count) | (F.min("nav") != F.max("nav"))
    )
    return (
        history.groupBy(*NAV_KEY)
        .agg(
            F.max("nav_id").alias("newest_id"),
            version_count.alias("versions"),
            has_conflict.alias("conflicting"),
        )
        .filter(col("versions") > 1)
    )
