"""Choose between equivalent query plans based on data size and skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Groups with more rows than this are considered too large for a single task.
LARGEST_PLAIN_GROUP = 20_000
# Expected sample count for a group at the threshold; a group twice that size is almost certain to be detected.
_PROBE_HITS = 50
# Broadcast row limit. This many rows of IDs, dates and prices take tens of megabytes.
LARGEST_BROADCAST = 500_000
# Keys per 64-bit Bloom filter word, giving a false positive rate of about 1%.
_KEYS_PER_WORD = 4
# Caps the Bloom filter at tens of megabytes; beyond that, the false positive rate rises.
_MOST_WORDS = 1 << 20


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys with too many rows for one task. Reads only ``keys`` and shuffles a 1-in-400 sample."""
    sample = rows.select(*keys).sample(_PROBE_HITS / LARGEST_PLAIN_GROUP, seed=0)
    return (
        sample.groupBy(*keys).count().filter(col("count") > _PROBE_HITS).drop("count")
    )


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit. Otherwise Spark shuffles and splits hot keys.

    Spark estimates a checkpoint's size from its input, so without the hint it would shuffle a large table to join
    a few rows.
    """
    return broadcast(rows) if row_count <= LARGEST_BROADCAST else rows


def _split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], lookup_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``lookup`` and definite non-matches using a broadcast Bloom filter."""
    key_hash = xxhash64(
        *(col(key).try_cast(rows.schema[key].dataType) for key in join_keys)
    )
    word_index = pmod(
        shiftright(key_hash, 24), min(lookup_count // _KEYS_PER_WORD + 1, _MOST_WORDS)
    ).alias("_word")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("bigint"), pos)
            for pos in bit_positions
        ),
    )
    bloom_filter = lookup.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    with_bits = rows.select("*", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return with_bits.filter(might_match).drop("_word", "_bits"), with_bits.filter(
        ~might_match
    ).drop("_word", "_bits")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    lookup_count: int | None,
    how: Literal["left", "inner", "left_semi"] = "left",
) -> DataFrame:
    """Join a large table to a ``lookup`` of ``lookup_count`` rows, minimizing the shuffle of unmatched rows.

    A small lookup is broadcast. For a larger one, a Bloom filter is broadcast and only possible matches are shuffled.
    The result always equals that of a regular join, which is the fallback when ``lookup_count`` is ``None``.
    """
    if lookup_count is None:
        return rows.join(lookup, list(join_keys), how)
    if lookup_count <= LARGEST_BROADCAST:
        return rows.join(broadcast(lookup), list(join_keys), how)
    candidates, unmatched = _split_by_bloom_filter(
        rows, lookup, join_keys, lookup_count
    )
    joined = candidates.join(lookup, list(join_keys), how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Enable Spark's skew join optimization when joining an aggregate back to its source rows.

    Spark splits hot keys only if it shuffles both sides, and it skips a side already partitioned by the join key.
    Coalescing to more partitions than exist moves no data, but clears the plan's output partitioning.
    """
    return aggregated.coalesce(2**30)


def ensure_min_parallelism(lines: DataFrame) -> DataFrame:
    """Repartition ``lines`` if it has fewer partitions than there are cores. Large inputs are returned unchanged.

    Text lines compress so well that a few megabytes, which Spark reads in one task, take seconds to parse.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return (
        lines.repartition(cores, "line_no")
        if lines.rdd.getNumPartitions() < cores
        else lines
    )
