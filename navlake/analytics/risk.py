"""Fund risk metrics: drawdown and volatility."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, pandas_udf, struct, when

from navlake.functions.percent import price_change_pct
from navlake.operators.series import (
    scheme_window,
    daily_returns,
    price_series,
    running_window,
)

MIN_RETURNS = 30
OUTLIER_DEVIATIONS = 4


def max_drawdowns(history: DataFrame) -> DataFrame:
    """Compute each scheme's maximum drawdown, with its peak, trough and recovery dates."""
    nav = col("nav")
    nav_date = col("nav_date")
    worst = col("worst")
    drawdown = struct(
        price_change_pct(nav, col("peak")).alias("pct"), "nav_date", "peak"
    )
    drawdowns = (
        price_series(history)
        .withColumn("peak", F.max(nav).over(running_window(scheme_window())))
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy("scheme_code")))
    )
    has_drawdown = worst.pct < 0
    return drawdowns.groupBy("scheme_code").agg(
        F.min(worst.pct).alias("max_drawdown_pct"),
        F.min(when(has_drawdown & (nav == worst.peak), nav_date)).alias("peak_date"),
        F.min(when(has_drawdown, worst.nav_date)).alias("trough_date"),
        F.min(
            when(
                has_drawdown & (nav_date > worst.nav_date) & (nav >= worst.peak),
                nav_date,
            )
        ).alias("recovery_date"),
    )


def _discard_outliers(returns: pd.Series) -> pd.DataFrame:
    def sigma_clip(values: np.ndarray) -> tuple[int, int, float, float]:
        iterations = 0
        while True:
            mean, stddev = values.mean(), values.std(ddof=1)
            is_inlier = np.abs(values - mean) <= OUTLIER_DEVIATIONS * stddev + 1e-9
            if is_inlier.all():
                return len(values), iterations, mean, stddev
            values = values[is_inlier]
            iterations = iterations + 1

    return pd.DataFrame(
        map(sigma_clip, returns),
        columns=["kept", "rounds", "mean_pct", "volatility_pct"],
    )


def clipped_volatility(history: DataFrame) -> DataFrame:
    """Compute each scheme's mean daily return and volatility, sigma clipping until no outliers remain.

    A scheme's returns fit in a small array, so all iterations run within one task instead of needing a shuffle each.
    """
    sigma_clip_udf = pandas_udf(
        _discard_outliers,
        "kept bigint, rounds int, mean_pct double, volatility_pct double",
    )
    return (
        daily_returns(price_series(history))
        .groupBy("scheme_code")
        .agg(count("*").alias("n_returns"), collect_list("return_pct").alias("returns"))
        .where(col("n_returns") >= MIN_RETURNS)
        .withColumn("settled", sigma_clip_udf("returns"))
        .select("scheme_code", "n_returns", "settled.*")
    )
