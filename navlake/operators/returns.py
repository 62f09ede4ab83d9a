"""Compute the stored return percentages: growth since a series' first row and day return since its previous row.

Rows with a null price are not skipped. Undefined growth is null, whereas an undefined day return is 0.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    first,
    inline,
    isnull,
    lag,
    lit,
    min_by,
    sequence,
    struct,
    unix_date,
    when,
)

from navlake.functions.dates import date_literal, is_in_dates
from navlake.functions.percent import (
    level_change_pct,
    rounded_tick_change_pct,
    to_ticks,
)
from navlake.operators.ordering import dedupe_keep_last
from navlake.operators.series import (
    scheme_window,
    repartition_by_scheme,
    dedupe_navs,
    get_latest_versions,
    running_window,
    prune_skewed_versions,
)
from navlake.operators.skew import broadcast_if_small, join_lookup
from navlake.sources.parquet import literal_rows
from navlake.tables import NAV_KEY, PERCENTAGES

# Sentinel nav_id that makes batch rows sort as newer than any stored row.
_BATCH_NAV_ID = 2**63 - 1
# Above this many dates, pre-aggregating the intervals between them costs more than the shuffle it saves.
_MAX_PREAGGREGATION_DATES = 8


def _return_columns(price_col: str, first_col: str, previous_col: str) -> list[Column]:
    """Build the growth and day return columns from the current, first and previous prices in ticks."""
    growth, day_return = (
        rounded_tick_change_pct(col(price_col), col(base_col))
        for base_col in (first_col, previous_col)
    )
    return [
        growth.alias("growth_from_start_pct"),
        coalesce(day_return, lit(0.0)).alias("day_return_pct"),
    ]


def _with_reference_prices(navs: DataFrame) -> DataFrame:
    """Add each row's ``price`` and its scheme's ``first`` and ``previous`` prices, all in ticks."""
    reference_prices = {
        "first": first("price").over(running_window(scheme_window())),
        "previous": lag("price").over(scheme_window()),
    }
    return navs.withColumn("price", to_ticks(col("nav"))).withColumns(reference_prices)


def _with_returns(navs: DataFrame) -> DataFrame:
    return _with_reference_prices(navs).select(
        *NAV_KEY, "nav", *_return_columns("price", "first", "previous")
    )


def nav_returns(history: DataFrame) -> DataFrame:
    """Return the latest ``nav`` for each scheme and date, with its growth and day return."""
    return _with_returns(dedupe_navs(history))


def overlay_batch(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Append ``batch`` to ``history`` as the latest versions, which yields the same returns as merging it."""
    return history.select(*NAV_KEY, "nav", "nav_id").union(
        batch.select(*NAV_KEY, "nav", lit(_BATCH_NAV_ID))
    )


def _earliest_row(version_col: str) -> Column:
    """Select the latest version on a group's earliest date. Bitwise NOT reverses the version sort order."""
    return F.min(struct("nav_date", bitwise_not(version_col).alias("version"), "nav"))


def _latest_row(version_col: str, condition: Column | None = None) -> Column:
    row = struct("nav_date", col(version_col).alias("version"), "nav")
    return F.max(row if condition is None else when(condition, row))


def _returns_on_target_date(
    versions: DataFrame, group_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Compute returns on each group's ``target`` date from its first, previous and target-date prices."""
    nav_date = col("nav_date")
    target_date = col("target")
    reference_prices = (
        versions.filter(nav_date <= target_date)
        .groupBy(*group_cols, "target")
        .agg(
            to_ticks(_earliest_row(version_col).nav).alias("first"),
            to_ticks(_latest_row(version_col, nav_date < target_date).nav).alias(
                "previous"
            ),
            to_ticks(_latest_row(version_col, nav_date == target_date).nav).alias(
                "price"
            ),
            F.max(nav_date).alias("nav_date"),
        )
    )
    return reference_prices.filter(nav_date == target_date).select(
        *group_cols, nav_date, *_return_columns("price", "first", "previous")
    )


def nav_returns_on(history: DataFrame, target_date: date) -> DataFrame:
    """Compute :func:`nav_returns` for one date, using an aggregation that shuffles three rows per scheme and task."""
    return _returns_on_target_date(
        history.withColumn("target", date_literal(target_date)),
        ["scheme_code"],
        "nav_id",
    )


def get_interval_endpoints(history: DataFrame, *interval_cols: Column) -> DataFrame:
    """Return each scheme's first and last NAV per date interval. Later returns depend only on these rows."""
    endpoints = array(
        _earliest_row("nav_id").dropFields("version"),
        _latest_row("nav_id").dropFields("version"),
    )
    grouped = history.groupBy("scheme_code", *interval_cols).agg(
        array_distinct(endpoints).alias("ends")
    )
    return grouped.select("scheme_code", inline("ends"))


def _date_interval_id(dates: Collection[date]) -> Column:
    """Map ``nav_date`` to an interval ID by binary search. Each of ``dates`` and each gap before one has its own ID."""
    sorted_dates = sorted(set(dates))

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return f"if(nav_date = DATE'{sorted_dates[low]}', {2 * low + 1}, {2 * low})"
        middle = (low + high) // 2
        return f"if(nav_date <= DATE'{sorted_dates[middle]}', {build_search_expr(low, middle)}, {build_search_expr(middle + 1, high)})"

    return F.expr(build_search_expr(0, len(sorted_dates) - 1))


def nav_returns_on_dates(history: DataFrame, dates: Collection[date]) -> DataFrame:
    """Compute :func:`nav_returns` for ``dates``. If there are only a few, pre-aggregate the intervals between them."""
    relevant_history = history.filter(col("nav_date") <= date_literal(max(dates)))
    navs = (
        get_interval_endpoints(relevant_history, _date_interval_id(dates))
        if len(dates) <= _MAX_PREAGGREGATION_DATES
        else dedupe_navs(relevant_history)
    )
    return _with_returns(navs).filter(is_in_dates("nav_date", dates))


def schemes_with_valid_base_price(history: DataFrame) -> DataFrame:
    """Return the codes of schemes whose first price is a valid base for growth (non-null and non-zero)."""
    base_prices = history.groupBy("scheme_code").agg(
        _earliest_row("nav_id").nav.alias("first")
    )
    return base_prices.filter(col("first") != 0).select("scheme_code")


def nav_returns_over_runs(
    history: DataFrame, updates: DataFrame, target_dates: Sequence[date]
) -> DataFrame:
    """Compute the returns that consecutive daily runs would store, in a single pass over ``history``.

    Run ``n`` (1-based) applies the ``updates`` with that ``run``, which must be unique per key, then fills returns
    for ``target_dates[n - 1]``. A run does not see later updates or overwrite fully populated returns. Each key
    therefore gets its returns from the first run with non-null growth, or else from the last run that processed it.
    """
    nav_date = col("nav_date")
    runs = [
        struct(lit(n).alias("seen_by"), date_literal(target_date).alias("target"))
        for n, target_date in enumerate(target_dates, 1)
    ]
    relevant_history = history.filter(nav_date <= date_literal(max(target_dates)))
    stored = get_interval_endpoints(
        relevant_history, _date_interval_id(target_dates)
    ).withColumn("run", lit(0))
    versions = stored.unionByName(updates.select(*NAV_KEY, "nav", "run")).repartition(
        "scheme_code"
    )
    visible_versions = versions.select("*", inline(array(*runs))).filter(
        col("run") <= col("seen_by")
    )
    returns_by_run = _returns_on_target_date(
        visible_versions, ["scheme_code", "seen_by"], "run"
    )
    run = col("seen_by")
    priority = when(col("growth_from_start_pct").isNull(), run).otherwise(
        2 * len(target_dates) + 1 - run
    )
    return dedupe_keep_last(
        returns_by_run.withColumn("preference", priority),
        NAV_KEY,
        ["preference"],
        PERCENTAGES,
    )


def fill_nav_returns(
    df: DataFrame, returns: DataFrame, returns_count: int | None = None
) -> DataFrame:
    """Set both return columns from ``returns`` on matching rows where either is null. Other rows are unchanged.

    ``returns`` must be unique per key. Passing its row count as ``returns_count`` avoids shuffling unmatched rows.
    """
    returns_lookup = returns.select(*NAV_KEY, struct(*PERCENTAGES).alias("_figures"))
    needs_fill = (isnull("growth_from_start_pct") | isnull("day_return_pct")) & col(
        "_figures"
    ).isNotNull()
    updates = {
        name: when(needs_fill, col("_figures")[name]).otherwise(col(name))
        for name in PERCENTAGES
    }
    return (
        join_lookup(df, returns_lookup, NAV_KEY, returns_count)
        .withColumns(updates)
        .select(*df.columns)
    )


def fill_whole_dates(
    df: DataFrame,
    remaining_history: DataFrame,
    dates: Collection[date],
    approx_row_count: int,
) -> DataFrame:
    """Recompute both return columns for the history rows in ``df`` that fall on ``dates`` and are missing either.

    ``df`` has about ``approx_row_count`` rows and must include all of its schemes' rows on ``dates``.
    ``remaining_history`` only supplies the endpoint prices of the intervals between those dates. Rows are shuffled
    once, by scheme, and returns are computed with window functions.
    """
    intervals = literal_rows(
        df.sparkSession, {"start": "date", "end": "date"}, list(pairwise(sorted(dates)))
    )
    calendar = intervals.select(
        "start", explode(sequence("start", date_sub("end", 1))).alias("nav_date")
    )
    prior_history = remaining_history.filter(
        col("nav_date") < date_literal(max(dates))
    ).join(broadcast(calendar), "nav_date", "left")
    endpoints = get_interval_endpoints(prior_history, col("start")).withColumn(
        "lent", lit(True)
    )
    combined = repartition_by_scheme(
        df.unionByName(endpoints, allowMissingColumns=True), approx_row_count
    )

    date_window = Window.partitionBy("scheme_code").orderBy(unix_date("nav_date"))
    inclusive_window, preceding_window = (
        date_window.rangeBetween(Window.unboundedPreceding, upper_bound)
        for upper_bound in (0, -1)
    )
    reference_prices = {
        "price": to_ticks(_latest_row("nav_id").over(inclusive_window).nav),
        "first": to_ticks(_earliest_row("nav_id").over(inclusive_window).nav),
        "previous": to_ticks(_latest_row("nav_id").over(preceding_window).nav),
    }
    needs_fill = (
        isnull("growth_from_start_pct") | isnull("day_return_pct")
    ) & is_in_dates("nav_date", dates)
    return_exprs = zip(PERCENTAGES, _return_columns(*reference_prices))
    updates = {
        name: when(col("due"), expr).otherwise(col(name)) for name, expr in return_exprs
    }
    with_prices = (
        combined.withColumns(reference_prices)
        .filter(isnull("lent"))
        .withColumn("due", needs_fill)
    )
    return with_prices.withColumns(updates).select(*df.columns)


def sync_returns_to_current(
    current: DataFrame,
    history: DataFrame,
    returns: DataFrame,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Fill missing returns in ``current`` from each key's latest history row, optionally limited to ``keys``.

    That row is itself filled from ``returns``. History is deduplicated first so that hot keys cannot skew the joins.
    """
    # A row that has not been stored yet has a null ID and is the only row for its key.
    latest = dedupe_keep_last(
        history.fillna({"nav_id": 0}), NAV_KEY, ["nav_id"], PERCENTAGES
    )
    if keys is not None:
        latest = latest.join(keys, NAV_KEY, "left_semi")
    return fill_nav_returns(current, fill_nav_returns(latest, returns))


def find_stale_returns(
    history: DataFrame, batch: DataFrame, batch_size: int
) -> DataFrame:
    """Find the keys whose returns would be added or changed by merging ``batch``, with their old and new values.

    The pre- and post-merge states of the affected schemes share one sort. Old prices are wrapped in a struct to
    distinguish a missing row from a row with a null price.
    """
    batch_schemes = broadcast_if_small(
        batch.select("scheme_code").distinct(), batch_size
    )
    affected_history = prune_skewed_versions(history).join(
        batch_schemes, "scheme_code", "left_semi"
    )
    # A key's batch row sorts last, immediately after its latest stored version.
    previous_row = lag(struct("nav_date", "nav")).over(
        Window.partitionBy("scheme_code").orderBy("nav_date", "nav_id")
    )
    versions = overlay_batch(affected_history, batch).withColumn("before", previous_row)
    stored_row = when(
        col("nav_id") < _BATCH_NAV_ID, struct("nav_date", "nav")
    ).otherwise(col("before"))
    old_price = when(
        stored_row.nav_date == col("nav_date"),
        struct(to_ticks(stored_row.nav).alias("price")),
    )
    with_prices = _with_reference_prices(
        get_latest_versions(versions.withColumn("old", old_price).drop("before"))
    ).withColumns(
        {
            "old_first": first("old", ignorenulls=True).over(
                running_window(scheme_window())
            ),
            "old_previous": F.expr("lag(old) IGNORE NULLS").over(scheme_window()),
        }
    )
    old_return_cols = ["old_growth_pct", "old_day_return_pct"]
    is_new = col("old").isNull()
    old_return_exprs = _return_columns(
        "old.price", "old_first.price", "old_previous.price"
    )
    comparison = with_prices.select(
        *NAV_KEY,
        is_new.alias("is_new"),
        *(
            when(~is_new, expr).alias(name)
            for expr, name in zip(old_return_exprs, old_return_cols)
        ),
        *_return_columns("price", "first", "previous"),
    )
    growth_unchanged, day_return_unchanged = (
        col(old_col).eqNullSafe(col(new_col))
        for old_col, new_col in zip(old_return_cols, PERCENTAGES)
    )
    return comparison.filter(~(growth_unchanged & day_return_unchanged))


def benchmark_growth(
    index_history: DataFrame, output_col: str = "growth_from_start_pct"
) -> DataFrame:
    """Add growth since each benchmark's earliest row, rounded to four decimal places.

    The earliest row is used as the base even if its index value is null.
    """
    sort_key = struct("index_date", bitwise_not("history_id"))
    base_values = index_history.groupBy("benchmark_id").agg(
        min_by("index_value", sort_key).alias("_base")
    )
    growth = F.round(level_change_pct(col("index_value"), col("_base")), 4)
    return (
        index_history.join(base_values, "benchmark_id")
        .withColumn(output_col, growth)
        .drop("_base")
    )


def fill_benchmark_growth(index_history: DataFrame, condition: Column) -> DataFrame:
    """Apply :func:`benchmark_growth` to the rows matching ``condition``. Other rows are unchanged."""
    growth = when(condition, col("_growth")).otherwise(col("growth_from_start_pct"))
    return (
        benchmark_growth(index_history, "_growth")
        .withColumn("growth_from_start_pct", growth)
        .drop("_growth")
    )


def latest_nav_date(current: DataFrame, run_date: date) -> DataFrame:
    """Return a daily run's ``target_date``: the latest NAV date of any scheme, or ``run_date`` if there are no rows."""
    return current.agg(coalesce(F.max("nav_date"), lit(run_date)).alias("target_date"))
