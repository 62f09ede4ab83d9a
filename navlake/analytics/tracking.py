"""Index tracking analytics against a fund's mapped benchmark, its best-fit index or a blend of indices."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    exp,
    lag,
    lit,
    log,
    map_from_entries,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from navlake.functions.percent import clip, level_change_pct, price_change_pct, to_ticks
from navlake.operators.mapping import scheme_benchmarks
from navlake.operators.series import scheme_window, levels_by_nav_date, price_series
from navlake.session import checkpoint
from navlake.tables import NAV_KEY, to_ddl

SchemeFit = Callable[[np.ndarray, np.ndarray, Sequence[int]], list[tuple]]

MIN_PAIRS = 30
MIN_BLEND_RETURNS = 60
PAIR = ["scheme_code", "benchmark_id"]

# A larger single-period difference between fund and index log returns indicates a split or a bad price.
_MAX_PLAUSIBLE_RETURN_GAP = 0.08
# Shrinkage strength: the scheme and peer slopes get equal weight when the scheme's squared index returns sum to this.
_PEER_WEIGHT = 5e-5


def align_with_benchmark(
    history: DataFrame, mapping: DataFrame, index_history: DataFrame
) -> DataFrame:
    """Join each scheme's NAVs to its benchmark's levels by date, adding the values from the previous matched date."""
    lag_columns = {"previous_nav": "nav", "previous_level": "index_value"}
    return (
        price_series(history)
        .join(scheme_benchmarks(mapping), "scheme_code")
        .join(levels_by_nav_date(index_history), ["benchmark_id", "nav_date"])
        .withColumns(
            {
                name: lag(column).over(scheme_window())
                for name, column in lag_columns.items()
            }
        )
        .where(col("previous_nav").isNotNull())
    )


def benchmark_risk_stats(
    history: DataFrame, mapping: DataFrame, index_history: DataFrame
) -> DataFrame:
    """Compute each scheme's beta, alpha, correlation, mean excess return and tracking error against its benchmark."""
    fund, index = col("fund"), col("index")

    def has_variance(returns: Column) -> Column:
        return F.min(returns) < F.max(returns)

    returns = align_with_benchmark(history, mapping, index_history).select(
        *PAIR,
        price_change_pct(col("nav"), col("previous_nav")).alias("fund"),
        level_change_pct(col("index_value"), col("previous_level")).alias("index"),
    )
    covariance = covar_pop(fund, index)
    beta = when(has_variance(index), try_divide(covariance, var_pop(index)))
    correlation = try_divide(covariance, sqrt(var_pop(fund) * var_pop(index)))
    stats = returns.groupBy(*PAIR).agg(
        count("*").alias("pairs"),
        beta.alias("beta"),
        (avg(fund) - beta * avg(index)).alias("alpha"),
        when(has_variance(fund) & has_variance(index), correlation).alias(
            "correlation"
        ),
        avg(fund - index).alias("mean_excess"),
        stddev_samp(fund - index).alias("tracking_error"),
    )
    return stats.where(col("pairs") >= MIN_PAIRS)


def _fit_against_all_indices(
    history: DataFrame,
    index_history: DataFrame,
    fit_fn: SchemeFit,
    columns: dict[str, str],
) -> DataFrame:
    """Call ``fit_fn`` with each scheme's prices, the date-aligned levels of all indices, and the index ids.

    Levels are packed into one array per date, with NaN for missing values. One row per scheme, date and index would
    be many times more expensive to sort. Only the index ids are collected to the driver.
    """
    levels = levels_by_nav_date(index_history)
    ids = sorted(
        row.benchmark_id for row in levels.select("benchmark_id").distinct().collect()
    )
    by_id = map_from_entries(collect_list(struct("benchmark_id", "index_value")))
    level_array = transform(
        lit(ids).cast("array<bigint>"), lambda benchmark_id: col("by_id")[benchmark_id]
    )
    daily_levels = (
        levels.groupBy("nav_date")
        .agg(by_id.alias("by_id"))
        .select("nav_date", level_array.alias("levels"))
    )
    schema = StructType.fromDDL(to_ddl({"scheme_code": "bigint", **columns}))
    arrow_schema = to_arrow_schema(schema)

    def fit_scheme(group: pa.Table) -> pa.Table:
        group = group.sort_by("nav_date")
        level_matrix = np.asarray(pc.list_flatten(group["levels"])).reshape(
            len(group), -1
        )
        code = group["scheme_code"][0].as_py()
        results = fit_fn(np.asarray(group["price"]), level_matrix, ids)
        return pa.Table.from_pylist(
            [dict(zip(schema.names, (code, *result))) for result in results],
            arrow_schema,
        )

    prices = price_series(history).select(*NAV_KEY, to_ticks(col("nav")).alias("price"))
    return (
        prices.join(daily_levels, "nav_date")
        .groupBy("scheme_code")
        .applyInArrow(fit_scheme, schema)
    )


def _best_index(
    prices: np.ndarray, levels: np.ndarray, ids: Sequence[int]
) -> list[tuple]:
    candidates = []
    for benchmark_id, level in zip(ids, levels.T):
        has_level = ~np.isnan(level)
        fund, index = (
            values[1:] / values[:-1] for values in (prices[has_level], level[has_level])
        )
        if (
            len(fund) >= MIN_PAIRS
            and (fund != fund[0]).any()
            and (index != index[0]).any()
        ):
            fund = fund - fund.mean()
            index = index - index.mean()
            candidates.append(
                (
                    benchmark_id,
                    fund @ index / np.sqrt((fund @ fund) * (index @ index)),
                    len(fund),
                )
            )
    max_correlation = max((correlation for _, correlation, _ in candidates), default=0)
    return [
        candidate for candidate in candidates if candidate[1] >= max_correlation - 1e-9
    ][:1]


def best_fit_benchmarks(
    history: DataFrame, mapping: DataFrame, index_history: DataFrame
) -> DataFrame:
    """Return each scheme's most correlated index alongside its mapped benchmark. Ties are broken by lowest id."""
    columns = {
        "best_benchmark_id": "bigint",
        "correlation": "double",
        "pairs": "bigint",
    }
    mapped = scheme_benchmarks(mapping).withColumnRenamed(
        "benchmark_id", "mapped_benchmark_id"
    )
    return _fit_against_all_indices(history, index_history, _best_index, columns).join(
        mapped, "scheme_code", "left"
    )


def solve_blend_weights(excess_returns: np.ndarray) -> np.ndarray:
    """Solve for the non-negative weights, summing to 1, that minimise the L2 norm of ``excess_returns @ weights``.

    Uses Wolfe's minimum-norm-point algorithm (1976), which terminates at the exact optimum.
    """

    def get_directions(
        origin: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return unit directions and norms separately, so that an index with an outlier level does not dominate."""
        deltas = points - origin[:, None]
        norms = np.linalg.norm(deltas, axis=0)
        norms[norms == 0] = 1
        return deltas / norms, norms

    weights = np.eye(excess_returns.shape[1])[
        np.linalg.norm(excess_returns, axis=0).argmin()
    ]
    while True:
        trial, active, residual = weights.copy(), weights > 0, excess_returns @ weights
        slopes = residual @ get_directions(residual, excess_returns)[0]
        active[np.where(active, np.inf, slopes).argmin()] = True
        while True:
            pivot, *others = sorted(
                np.flatnonzero(active), key=lambda index: -trial[index]
            )
            directions, norms = get_directions(
                excess_returns[:, pivot], excess_returns[:, others]
            )
            target = np.zeros_like(weights)
            target[others] = (
                np.linalg.lstsq(directions, -excess_returns[:, pivot], rcond=None)[0]
                / norms
            )
            target[pivot] = 1 - target.sum()
            negative = np.flatnonzero(target < 0)
            if not negative.size:
                break
            # Step towards the unconstrained optimum until a weight hits zero, then drop it from the active set.
            step_sizes = trial[negative] / (trial[negative] - target[negative])
            trial = np.maximum(trial + step_sizes.min() * (target - trial), 0)
            active[negative[step_sizes.argmin()]] = False
        if np.linalg.norm(excess_returns @ target) >= np.linalg.norm(residual) * (
            1 - 1e-12
        ):
            return weights
        weights = target


def _best_blend(
    prices: np.ndarray, levels: np.ndarray, ids: Sequence[int]
) -> list[tuple]:
    has_all_levels = ~np.isnan(levels).any(axis=1)
    fund, indices = (
        values[1:] / values[:-1]
        for values in (prices[has_all_levels], levels[has_all_levels])
    )
    if len(fund) < MIN_BLEND_RETURNS:
        return []
    excess_returns = 100 * (fund[:, None] - indices)
    # The R factor of the QR decomposition preserves norms and has only one row per index.
    weights = solve_blend_weights(np.linalg.qr(excess_returns, mode="r"))
    residual_rms = np.sqrt(np.mean((excess_returns @ weights) ** 2))
    return [
        (benchmark_id, weight, len(fund), residual_rms)
        for benchmark_id, weight in zip(ids, weights)
    ]


def blended_benchmarks(history: DataFrame, index_history: DataFrame) -> DataFrame:
    """Fit the blend of all indices that best tracks each scheme, using only dates on which every index has a level."""
    columns = {
        "benchmark_id": "bigint",
        "weight": "double",
        "n_returns": "bigint",
        "residual_rms": "double",
    }
    return _fit_against_all_indices(history, index_history, _best_blend, columns)


def estimate_navs(
    history: DataFrame, mapping: DataFrame, index_history: DataFrame, cutoff: date
) -> DataFrame:
    """Estimate each NAV on or after ``cutoff`` from the previous NAV and the benchmark's return since then.

    The model is one log-return regression slope per scheme, trained on data before ``cutoff``. It is shrunk towards
    the pooled slope of the benchmark's schemes. Schemes without training data use the pooled slope alone.
    """
    fund, index = col("fund"), col("index")
    log_returns = align_with_benchmark(history, mapping, index_history).withColumns(
        {
            "fund": log("nav") - log("previous_nav"),
            "index": log("index_value") - log("previous_level"),
        }
    )
    is_training = (
        (col("nav_date") < cutoff)
        & (F.abs(fund - index) < _MAX_PLAUSIBLE_RETURN_GAP)
        & (fund != 0)
    )
    products = {"xy": fund * index, "xx": index * index}
    full_window = scheme_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    training_sums = {
        name: F.sum(when(is_training, product)).over(full_window)
        for name, product in products.items()
    }
    needs_estimate = col("nav_date") >= cutoff
    # In a single pass over history, keep the rows to estimate plus one row per scheme for fitting the peer slope.
    fitted = log_returns.withColumns(
        {**training_sums, "is_first": row_number().over(scheme_window()) == 1}
    )
    fitted = checkpoint(fitted.where(needs_estimate | col("is_first")))
    scheme_sums = fitted.where("is_first")
    peer_slopes = scheme_sums.groupBy("benchmark_id").agg(
        try_divide(F.sum("xy"), F.sum("xx")).alias("peer_slope")
    )
    slope = (col("xy") + _PEER_WEIGHT * col("peer_slope")) / (col("xx") + _PEER_WEIGHT)
    estimate = col("previous_nav").cast("double") * exp(clip(slope * index, -1.0, 1.0))
    return (
        fitted.where(needs_estimate)
        .join(peer_slopes, "benchmark_id", "left")
        .fillna({"xy": 0.0, "xx": 0.0, "peer_slope": 1.0})
        .select(*NAV_KEY, "nav", "previous_nav", estimate.alias("estimated_nav"))
    )
