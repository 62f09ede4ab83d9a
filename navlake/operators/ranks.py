"""Exact ranks and order statistics for groups that are too large to sort in one task.

Spark's built-in exact percentile holds an entire group in one task's memory. This module first builds a
fine-grained histogram to locate the bin containing the target rank, then sorts only that bin's distinct values.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    log1p,
    row_number,
    signum,
    struct,
    when,
)

from navlake.operators.ordering import with_running_aggregates
from navlake.operators.series import running_window
from navlake.operators.skew import broadcast_if_small
from navlake.session import checkpoint, checkpoint_with_metrics

# Number of bins per factor of e, on a log scale that becomes linear below _MIN_MAGNITUDE.
_BINS_PER_E = 256
_MIN_MAGNITUDE = 1e-4


def value_bin(value: Column) -> Column:
    """Return a symmetric log-scale bin index that is non-decreasing in ``value`` and suits any magnitude."""
    return floor(signum(value) * log1p(F.abs(value) / _MIN_MAGNITUDE) * _BINS_PER_E)


def with_rank_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``group_size`` and ``higher``, the number of rows in the group with a strictly greater ``value_col``."""
    value_counts = df.groupBy(*group_cols, value_col).count()
    cumulative_counts = with_running_aggregates(
        value_counts,
        group_cols,
        value_col,
        block=value_bin(col(value_col)),
        sums={"up_to": col("count")},
    )
    group_sizes = value_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("group_size")
    )
    higher_count = col("group_size") - col("up_to")
    rank_counts = cumulative_counts.join(group_sizes, list(group_cols)).select(
        *group_cols, value_col, "group_size", higher_count.alias("higher")
    )
    return df.join(rank_counts, [*group_cols, value_col])


def order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return one row per group with its size ``n`` and a ``value, mean_up_to`` struct for each named rank.

    Each rank is a function of ``n`` giving a 1-based position in ascending order. ``value`` is the value at that
    rank, and ``mean_up_to`` is the mean of all values up to and including it. Group keys and values must not be null.
    """
    binned = checkpoint(
        df.select(
            *group_cols,
            col(value_col).alias("value"),
            value_bin(col(value_col)).alias("bin"),
        )
    )
    count_and_sum = (count("*").alias("rows"), F.sum("value").alias("total"))

    bin_window = Window.partitionBy(*group_cols).orderBy("bin")
    preceding_bins = bin_window.rowsBetween(Window.unboundedPreceding, -1)
    histogram = binned.groupBy(*group_cols, "bin").agg(*count_and_sum)
    histogram = histogram.withColumns(
        {
            "n": F.sum("rows").over(
                bin_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "rows_below": coalesce(F.sum("rows").over(preceding_bins), lit(0)),
            "total_below": coalesce(F.sum("total").over(preceding_bins), lit(0.0)),
        }
    )
    target_ranks = [
        struct(lit(name).alias("name"), rank_fn(col("n")).alias("rank"))
        for name, rank_fn in ranks.items()
    ]
    target_bins, (target_bin_count,) = checkpoint_with_metrics(
        histogram.select("*", inline(array(*target_ranks)))
        .filter((col("rank") - col("rows_below")).between(1, col("rows")))
        .drop("rows", "total"),
        count("*"),
    )

    target_bin_rows = binned.join(
        broadcast_if_small(target_bins, target_bin_count), [*group_cols, "bin"]
    )
    candidates = target_bin_rows.groupBy(*target_bins.columns, "value").agg(
        *count_and_sum
    )
    value_window = running_window(
        Window.partitionBy(*group_cols, "name").orderBy("value")
    )
    cumulative = candidates.repartition(*group_cols).withColumns(
        {
            "surplus": col("rows_below")
            + F.sum("rows").over(value_window)
            - col("rank"),
            "total": col("total_below") + F.sum("total").over(value_window),
        }
    )
    mean_up_to = (col("total") - col("surplus") * col("value")) / col("rank")
    statistic = struct("value", mean_up_to.alias("mean_up_to"))
    return (
        cumulative.filter(col("surplus").between(0, col("rows") - 1))
        .groupBy(*group_cols, "n")
        .agg(
            *(F.max(when(col("name") == name, statistic)).alias(name) for name in ranks)
        )
    )


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, has_large_groups: bool
) -> DataFrame:
    """Return each group's size ``n`` and exact ``median``, using a plain sort if groups are known to be small."""
    if has_large_groups:
        median_ranks = {
            "lower": lambda n: ceil(n / 2),
            "upper": lambda n: floor(n / 2) + 1,
        }
        median = (col("lower.value") + col("upper.value")) / 2
        return order_statistics(df, group_cols, value_col, median_ranks).select(
            *group_cols, "n", median.alias("median")
        )
    value_window = Window.partitionBy(*group_cols).orderBy(value_col)
    group_size = count("*").over(
        value_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = df.select(
        *group_cols,
        value_col,
        group_size.alias("n"),
        row_number().over(value_window).alias("rank"),
    )
    is_median_rank = F.abs(2 * col("rank") - col("n") - 1) <= 1
    return (
        ranked.filter(is_median_rank)
        .groupBy(*group_cols, "n")
        .agg(avg(value_col).alias("median"))
    )
