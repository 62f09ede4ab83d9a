"""Order-dependent operations that stay parallel when data is skewed towards one file, download or key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    last,
    lit,
    max_by,
    sequence,
    shiftright,
    struct,
    when,
)

from navlake.operators.skew import broadcast_if_small, prepare_for_skew_join
from navlake.session import checkpoint_with_metrics

BLOCK_BITS = 13
# Groups with at most this many blocks are never treated as sparse.
_SMALL_BLOCK_COUNT = 64


def block_id(position_col: str) -> Column:
    """Bucket a unique position, such as a line number, into ordered blocks of at most 8,192 rows."""
    return shiftright(col(position_col), BLOCK_BITS)


def with_block_ids(
    df: DataFrame, group_cols: Sequence[str], position_col: str, output_col: str
) -> DataFrame:
    """Add each row's :func:`block_id`. If positions are sparse, widen each group's blocks up to the row limit."""
    block_count = approx_count_distinct(block_id(position_col), 0.2)
    is_sparse = (block_count > _SMALL_BLOCK_COUNT) & (
        count("*") < block_count * 2**BLOCK_BITS / 16
    )
    if (
        df.groupBy(*group_cols)
        .agg(is_sparse.alias("sparse"))
        .filter("sparse")
        .isEmpty()
    ):
        return df.withColumn(output_col, block_id(position_col))
    block_sizes = df.groupBy(
        *group_cols, block_id(position_col).alias("narrow")
    ).count()
    candidate_shifts = block_sizes.withColumn(
        "_bits", explode(sequence(lit(0), lit(63 - BLOCK_BITS), lit(2)))
    )
    candidate_sizes = candidate_shifts.groupBy(
        *group_cols, "_bits", expr("shiftright(narrow, _bits)")
    ).agg(F.sum("count").alias("size"))
    max_sizes = candidate_sizes.groupBy(*group_cols, "_bits").agg(
        F.max("size").alias("size")
    )
    group_shifts = max_sizes.groupBy(*group_cols).agg(
        expr(f"max(if(size <= {2**BLOCK_BITS}, _bits, 0))").alias("_bits")
    )
    block = expr(f"shiftright(`{position_col}`, _bits + {BLOCK_BITS})")
    return (
        df.join(prepare_for_skew_join(group_shifts), list(group_cols))
        .withColumn(output_col, block)
        .drop("_bits")
    )


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: str,
    *,
    block: Column | None = None,
    sums: Mapping[str, Column] | None = None,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``sums`` and forward-fill the ``carry`` columns within each group, sorted by ``order``.

    Equivalent to a window over the group, but rows are partitioned by block to avoid skew. Each block is
    aggregated, a window over those aggregates gives each block's starting values, and a window within the block
    completes the result. ``order`` must be unique within a group, and ``block`` must be non-decreasing in ``order``.
    """
    sums, carry = sums or {}, carry or {}
    block_keys = [*group_cols, "_block"]
    df = (
        with_block_ids(df, group_cols, order, "_block")
        if block is None
        else df.withColumn("_block", block)
    )
    df = df.withColumns({**sums, **carry})

    block_aggregates = df.groupBy(*block_keys).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(
            max_by(name, when(col(name).isNotNull(), col(order))).alias(name)
            for name in carry
        ),
    )
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = block_aggregates.select(
        *block_keys,
        struct(
            *(
                coalesce(F.sum(name).over(preceding_blocks), lit(0)).alias(name)
                for name in sums
            ),
            *(
                last(name, ignorenulls=True).over(preceding_blocks).alias(name)
                for name in carry
            ),
        ).alias("_inherited"),
    )

    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix = col("_inherited")
    results = {name: prefix[name] + F.sum(name).over(block_window) for name in sums}
    results |= {
        name: coalesce(last(name, ignorenulls=True).over(block_window), prefix[name])
        for name in carry
    }
    return (
        df.join(prefix_aggregates, block_keys)
        .withColumns(results)
        .drop("_block", "_inherited")
    )


def number_rows(
    df: DataFrame, group_cols: Sequence[str], position_col: str, output_col: str
) -> DataFrame:
    """Number each group's rows consecutively from 1, ordered by the unique integers in ``position_col``."""
    return with_running_aggregates(
        df, group_cols, position_col, sums={output_col: lit(1)}
    )


def assign_surrogate_ids(
    df: DataFrame, id_col: str, date_col: str, position_col: str, last_id: int
) -> DataFrame:
    """Assign consecutive IDs after ``last_id``, ordered by ``date_col`` and then ``position_col``.

    Positions must be unique within a date. Only the daily counts, one row per date, pass through a single task.
    """
    preceding_dates = Window.orderBy(date_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = coalesce(F.sum("count").over(preceding_dates), lit(0)) + last_id
    offsets = df.groupBy(date_col).count().select(date_col, offset.alias("_offset"))
    numbered = number_rows(df, [date_col], position_col, id_col).join(offsets, date_col)
    return numbered.withColumn(id_col, col(id_col) + col("_offset")).drop("_offset")


def dedupe_keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping ``columns`` from the last row by ``order``, including nulls.

    ``order`` must be unique within a key. Partial aggregation reduces hot keys before the shuffle.
    """
    if len(order) == 1:
        # Plain columns allow hash aggregation; a struct would force sort-based aggregation.
        return df.groupBy(*keys).agg(
            *(max_by(name, order[0]).alias(name) for name in columns)
        )
    last_row = max_by(struct(*columns), struct(*order))
    return df.groupBy(*keys).agg(last_row.alias("last")).select(*keys, "last.*")


def mark_first(df: DataFrame, group_cols: Sequence[str], order: str) -> DataFrame:
    """Flag each group's first row with ``is_first``. Avoids shuffling ``df`` if the groups can be broadcast."""
    first_rows = df.groupBy(*group_cols).agg(
        F.min(order).alias(order), lit(True).alias("is_first")
    )
    first_rows, (group_count,) = checkpoint_with_metrics(first_rows, count("*"))
    return df.join(
        broadcast_if_small(first_rows, group_count), [*group_cols, order], "left"
    ).fillna({"is_first": False})


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked in ``place``. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def preview_rows(
    df: DataFrame, n: int, order: Sequence[str] | None = None
) -> DataFrame:
    """Return the first ``n`` rows, sorted by ``order`` (default: all columns) for a deterministic preview."""
    return df.orderBy(*(order or df.columns)).limit(n)
