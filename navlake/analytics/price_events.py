"""Detect price changes that the market does not explain: pricing errors, splits and payouts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    exp,
    first,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    log,
    product,
    sqrt,
    struct,
    try_divide,
    when,
)

from navlake.functions.percent import clip, price_change_pct
from navlake.functions.scheme_names import fund_family
from navlake.operators.mapping import scheme_benchmarks
from navlake.operators.master import get_latest_schemes
from navlake.operators.series import (
    scheme_window,
    repartition_by_scheme,
    levels_by_nav_date,
    dedupe_navs,
    price_series,
    running_window,
)
from navlake.operators.skew import LARGEST_PLAIN_GROUP, broadcast_if_small
from navlake.session import checkpoint_with_metrics
from navlake.tables import NAV_KEY

# Moves are log returns. Daily returns beyond this threshold are outliers and are excluded from model fitting.
_ORDINARY_MOVE = 0.1
# Floor on the noise estimate, so that rounding in a price's last digit does not look significant.
_LEAST_NOISE = 1e-4
# The z-score (``surprise``) at which a price has a 50% probability of being wrong.
_SUSPICIOUS = 6.0
_SMALLEST_PAYOUT = 0.005
_SMALLEST_SPLIT = 1.45
# Ratio of standard deviation to mean absolute deviation for a normal distribution.
_DEVIATION_PER_STRAY = math.sqrt(math.pi / 2)


def _previous_valid_price(*extra_cols: str) -> Column:
    """Return a struct of the date, ``nav`` and ``extra_cols`` from the scheme's last preceding row with a positive NAV."""
    valid_price = when(col("nav") > 0, struct("nav_date", "nav", *extra_cols))
    return last(valid_price, ignorenulls=True).over(
        scheme_window().rowsBetween(Window.unboundedPreceding, -1)
    )


def _normal_return_or_null(log_return: Column) -> Column:
    """Return ``log_return``, or null if it is an outlier or zero."""
    return when((F.abs(log_return) < _ORDINARY_MOVE) & (log_return != 0), log_return)


def _with_peer_return(navs: DataFrame) -> DataFrame:
    """Return the key, ``nav`` and ``others_move``: the peers' mean nonzero, non-outlier return between the same dates.

    The leave-one-out mean subtracts each row from its group's sum, avoiding a pairwise self-join. Small families are
    summed with a window. Larger groups are aggregated and joined back, which Spark can distribute across tasks.
    """
    price_pairs, (row_count,) = checkpoint_with_metrics(
        navs.withColumn("previous", _previous_valid_price()).select(
            *NAV_KEY,
            "nav",
            # Unmapped schemes share one peer group, which serves as a proxy for the overall market.
            coalesce(
                col("family").cast("string"), concat_ws(" ", lit("#"), "benchmark_id")
            ).alias("peers"),
            (col("plans") <= LARGEST_PLAIN_GROUP).eqNullSafe(True).alias("few"),
            col("previous.nav_date").alias("previous_date"),
            col("previous.nav").alias("previous_nav"),
        ),
        count("*"),
    )
    group_cols = ["peers", "previous_date", "nav_date"]
    own_return = _normal_return_or_null(log("nav") - log("previous_nav"))
    aggs = {"total": F.sum(own_return), "movers": count(own_return)}
    small_groups = price_pairs.filter("few")
    large_groups = price_pairs.filter("NOT few")
    small_groups = small_groups.withColumns(
        {
            name: expr.over(Window.partitionBy(*group_cols))
            for name, expr in aggs.items()
        }
    )
    large_groups = large_groups.join(
        large_groups.groupBy(*group_cols).agg(
            *(expr.alias(name) for name, expr in aggs.items())
        ),
        group_cols,
        "left",
    )
    peer_return = try_divide(
        col("total") - coalesce(own_return, lit(0.0)),
        col("movers") - own_return.isNotNull().cast("int"),
    )
    return repartition_by_scheme(
        small_groups.unionByName(large_groups).select(
            *NAV_KEY, "nav", peer_return.alias("others_move")
        ),
        row_count,
    )


def _with_returns(
    navs: DataFrame,
    mapping: DataFrame,
    index_history: DataFrame,
    sisters: DataFrame | None,
) -> DataFrame:
    """Add scheme (``move``), benchmark (``index_move``) and peer (``others_move``) log returns between positive NAVs.

    A scheme listed in ``sisters`` uses the other plans in its ``family`` as peers; the rest are grouped by benchmark.
    Returns compress poorly, so they are computed from prices after the last shuffle.
    """
    peer_groups = scheme_benchmarks(mapping)
    if sisters is None:
        peer_groups = peer_groups.withColumns(
            dict.fromkeys(("family", "plans"), lit(None).cast("bigint"))
        )
    else:
        peer_groups = peer_groups.join(sisters, "scheme_code", "full")
    peer_groups, (scheme_count,) = checkpoint_with_metrics(peer_groups, count("*"))
    peer_groups = broadcast_if_small(peer_groups, scheme_count)
    levels = broadcast_if_small(
        levels_by_nav_date(index_history), index_history.count()
    )
    df = (
        _with_peer_return(navs.join(peer_groups, "scheme_code", "left"))
        .join(peer_groups.select("scheme_code", "benchmark_id"), "scheme_code", "left")
        .join(levels, ["benchmark_id", "nav_date"], "left")
        .withColumn("previous", _previous_valid_price("index_value"))
    )
    return df.select(
        *NAV_KEY,
        "nav",
        col("previous.nav_date").alias("previous_date"),
        col("previous.nav").alias("previous_nav"),
        (log("nav") - log("previous.nav")).alias("move"),
        (log("index_value") - log("previous.index_value")).alias("index_move"),
        "others_move",
    )


def _with_residual_scores(returns: DataFrame, forgiving: bool) -> DataFrame:
    """Add the ``expected`` log return, the ``residual`` and its z-score, ``surprise``.

    Fit three predictors per scheme (a beta on its index, a beta on its peers, and its own mean return) and estimate
    the noise of each. Each row uses the available predictor with the lowest noise. If ``forgiving``, it uses whichever
    of the index and peer predictors gives the smaller absolute z-score, since either can be wrong on a given day.
    """
    log_return = col("move")
    full_window = Window.partitionBy("scheme_code")
    predictions = {
        "by_itself": avg(_normal_return_or_null(log_return)).over(full_window)
    }
    for regressor_col in ("index_move", "others_move"):
        regressor = when(
            _normal_return_or_null(log_return).isNotNull(),
            _normal_return_or_null(col(regressor_col)),
        )
        beta = try_divide(
            F.sum(regressor * log_return).over(full_window),
            F.sum(regressor * regressor).over(full_window),
        )
        predictions[f"by_{regressor_col}"] = clip(beta, -3.0, 3.0) * col(regressor_col)
    # Noise scales with the square root of the time between prices; a weekend counts as one step.
    time_scale = sqrt(
        greatest(datediff("nav_date", "previous_date") * 5 / 7 - 1, lit(1.0))
    )
    mean_abs_errors = {
        f"{name}_stray": avg(
            F.abs(
                _normal_return_or_null(log_return) - _normal_return_or_null(col(name))
            )
            / col("span")
        ).over(full_window)
        for name in predictions
    }
    df = returns.withColumns({**predictions, "span": time_scale}).withColumns(
        mean_abs_errors
    )

    candidates = []
    for name in predictions:
        noise = greatest(
            col(f"{name}_stray") * _DEVIATION_PER_STRAY, lit(_LEAST_NOISE)
        ) * col("span")
        abs_z_score = (
            lit(math.inf)
            if name == "by_itself"
            else F.abs(log_return - col(name)) / noise
        )
        candidate = struct(
            (abs_z_score if forgiving else noise).alias("rank"),
            noise.alias("noise"),
            col(name).alias("move"),
        )
        candidates.append(when(col(name).isNotNull(), candidate))
    with_best_predictor = df.withColumn("guide", least(*candidates))
    with_expected = with_best_predictor.select(
        *returns.columns, "guide.noise", col("guide.move").alias("expected")
    )
    residual = log_return - coalesce("expected", lit(0.0))
    z_score = residual / coalesce("noise", lit(_ORDINARY_MOVE / _SUSPICIOUS))
    return with_expected.withColumns({"residual": residual, "surprise": z_score})


def _is_reversed_by(residual: Column, other: Column) -> Column:
    """Return whether ``other`` offsets most of ``residual``."""
    return coalesce(F.abs(residual + other) < F.abs(residual) / 2, lit(False))


def _has_nearby_reversal(direction: int) -> Column:
    """Return whether the three preceding (-1) or following (1) rows offset a residual, suggesting a pricing error."""
    window = scheme_window().rowsBetween(*sorted((direction, 3 * direction)))
    return _is_reversed_by(col("residual"), F.sum("residual").over(window))


def score_anomalies(
    history: DataFrame, mapping: DataFrame, index_history: DataFrame
) -> DataFrame:
    """Score the latest NAV record for each scheme and date from 0 (as expected) to 1 (certainly wrong).

    Scores of 0.5 or more have a ``reason``: ``unusable`` (null or non-positive), ``spike`` (an outlier that later
    prices reverse), ``first_price`` (an initial price inconsistent with later ones), ``frozen`` (stale although the
    fund should have moved) or ``jump``. A price that recovers from a pricing error is not flagged. A persistent
    level shift is treated as a split, a payout or news, and scores below 0.5. A jump is therefore a scheme's latest,
    still unconfirmed price that either rose or fell by more than a payout would explain.
    """
    df = _with_residual_scores(
        _with_returns(dedupe_navs(history), mapping, index_history, sisters=None),
        forgiving=True,
    )
    residual = col("residual")
    is_unchanged = col("move").eqNullSafe(0)
    # A low-volatility fund with a low NAV often moves by less than one tick, which does not make its price stale.
    unchanged_prob = least(
        lit(0.5e-4) / col("previous_nav") / (col("noise") + F.abs("expected")), lit(1.0)
    )
    df = df.withColumns(
        {
            "before": F.expr("lag(residual) IGNORE NULLS").over(scheme_window()),
            "after": F.expr("lead(residual) IGNORE NULLS").over(scheme_window()),
            "recovers": _has_nearby_reversal(-1),
            "reverts": _has_nearby_reversal(1),
            "moves_so_far": count("move").over(running_window(scheme_window())),
            "stuck": is_unchanged
            & (
                lag(is_unchanged, 1, False).over(scheme_window())
                | lead(is_unchanged, 1, False).over(scheme_window())
            ),
        }
    )
    odds = (col("surprise") / _SUSPICIOUS) ** 4
    error_prob = coalesce(odds / (1 + odds), lit(0.0))
    is_recovery = col("recovers") | _is_reversed_by(residual, col("before"))
    is_reversed = col("reverts") | _is_reversed_by(residual, col("after"))
    # A split or payout is unlikely on a fund's second day, so a persistent shift there implies a wrong first price.
    is_initial_shift = (
        (col("moves_so_far") == 1) & col("after").isNotNull() & ~is_reversed
    )
    df = df.withColumn(
        "blame",
        when(col("move").isNotNull(), error_prob * is_initial_shift.cast("int")),
    )
    df = df.withColumn(
        "blamed",
        coalesce(F.expr("lead(blame) IGNORE NULLS").over(scheme_window()), lit(0.0)),
    )
    is_jump = col("after").isNull() & (
        (residual > 0) | (residual < -math.log(_SMALLEST_SPLIT))
    )

    def build_result(score: Column | float, reason: str | None) -> Column:
        return struct(
            lit(score).alias("score"), lit(reason).cast("string").alias("reason")
        )

    scored = df.withColumn(
        "verdict",
        when(col("nav").isNull() | (col("nav") <= 0), build_result(1.0, "unusable"))
        .when(col("stuck"), build_result(0.7 * (1 - unchanged_prob), "frozen"))
        .when(col("move").isNull(), build_result(0.9 * col("blamed"), "first_price"))
        .when(is_recovery | is_initial_shift, build_result(0.1 * error_prob, None))
        .when(is_reversed, build_result(error_prob, "spike"))
        .when(is_jump, build_result(0.8 * error_prob, "jump"))
        .otherwise(build_result(0.3 * error_prob, None)),
    )
    return scored.select(
        *NAV_KEY,
        "nav",
        (
            col("previous_nav").cast("double") * exp(coalesce("expected", lit(0.0)))
        ).alias("expected_nav"),
        "surprise",
        "verdict.score",
        when(col("verdict.score") >= 0.5, col("verdict.reason")).alias("reason"),
    )


def total_returns(
    history: DataFrame, mapping: DataFrame, index_history: DataFrame, schemes: DataFrame
) -> DataFrame:
    """Compute total returns, adjusted for splits and with payouts reinvested.

    An ``event`` is a persistent drop explained by neither the index nor the fund's other plans: a ``split`` if the NAV
    fell by about a third or more, otherwise a ``payout``. ``units`` is the adjusted holding from one initial unit.
    A scheme with no other plans in its family is compared with other schemes that share its benchmark.
    """
    families = get_latest_schemes(schemes, "scheme_name").select(
        "scheme_code", fund_family(col("scheme_name")).alias("family")
    )
    # Use the lowest scheme code as the family key, since it is much shorter than the family name.
    family_stats = families.groupBy("family").agg(
        count("*").alias("plans"), F.min("scheme_code").alias("lowest")
    )
    family_members = families.join(family_stats.filter(col("plans") > 1), "family")
    sibling_plans = family_members.select(
        "scheme_code", col("lowest").alias("family"), "plans"
    )
    df = _with_residual_scores(
        _with_returns(price_series(history), mapping, index_history, sibling_plans),
        forgiving=False,
    )
    residual = col("residual")
    window = scheme_window()
    # A pricing error reverses within a few rows, so neither the error nor its correction is an event.
    is_persistent = ~_has_nearby_reversal(-1) & ~_has_nearby_reversal(1)
    # The first update after a run of stale prices only catches up with the market.
    follows_stale_run = lag("move").over(window).eqNullSafe(0) & lag("move", 2).over(
        window
    ).eqNullSafe(0)
    is_significant_drop = (col("surprise") < -_SUSPICIOUS) & (
        greatest(residual, col("move")) < -_SMALLEST_PAYOUT
    )
    has_next_price = lead("nav").over(window).isNotNull()
    ratio = exp(-residual)
    # Without an index or peer return for reference, a drop of a few percent may just be a market decline.
    has_reference = coalesce("index_move", "others_move").isNotNull()
    event_type = when(ratio >= _SMALLEST_SPLIT, "split").when(has_reference, "payout")
    events = df.withColumn(
        "event",
        when(
            is_significant_drop & is_persistent & has_next_price & ~follows_stale_run,
            event_type,
        ),
    )

    # Splits use round ratios such as 3:2, 2:1 or 10:1, so any remainder is the day's actual return.
    rounded_ratio = when(ratio < 3, F.round(ratio * 2) / 2).otherwise(F.round(ratio))
    is_standard_split = (col("event") == "split") & (
        F.abs(ratio - rounded_ratio) < 0.05 * ratio
    )
    factor = (
        when(is_standard_split, rounded_ratio)
        .when(col("event").isNotNull(), ratio)
        .otherwise(1.0)
    )
    adjusted = events.withColumn("factor", factor).withColumns(
        {
            "units": product("factor").over(running_window(window)),
            "price_growth_pct": price_change_pct(
                col("nav"), first("nav").over(running_window(window))
            ),
        }
    )
    total_growth = col("price_growth_pct") * col("units") + 100 * (col("units") - 1)
    return adjusted.select(
        *NAV_KEY,
        "nav",
        "event",
        "factor",
        "units",
        "price_growth_pct",
        total_growth.alias("total_growth_pct"),
    )
