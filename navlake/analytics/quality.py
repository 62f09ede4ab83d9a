"""Data quality checks for the stored tables, which do not enforce key constraints or validate prices."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    min_by,
    nullif,
    sequence,
    shiftright,
    struct,
    trunc,
    unix_date,
    when,
)

from navlake.functions.percent import to_ticks
from navlake.operators.archive import final_records
from navlake.operators.merge import union_batches
from navlake.operators.ordering import (
    with_running_aggregates,
    block_id,
    dedupe_keep_last,
)
from navlake.operators.series import (
    scheme_window,
    index_levels,
    price_series,
    running_window,
)
from navlake.operators.skew import broadcast_if_small, join_lookup
from navlake.session import checkpoint, checkpoint_with_metrics
from navlake.tables import NAV_KEY, PLACEHOLDER_AMC


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and whether it is empty."""
    counts = (
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return union_batches(*counts).withColumn("is_empty", col("row_count") == 0)


def _coverage_aggregates() -> list[Column]:
    return [
        count("*").alias("records"),
        count_distinct("scheme_code").alias("schemes"),
        count_distinct("amc_code").alias("amcs"),
    ]


def distinct_schemes_and_amcs(navs: DataFrame) -> DataFrame:
    """Return one row with exact counts of records, distinct schemes and distinct AMCs (fund houses)."""
    return navs.agg(*_coverage_aggregates())


def records_per_date(navs: DataFrame) -> DataFrame:
    """Count records, schemes and AMCs per date, plus a grand total row with a null date."""
    return union_batches(
        navs.groupBy("nav_date").agg(*_coverage_aggregates()),
        distinct_schemes_and_amcs(navs),
    )


def active_schemes(history: DataFrame) -> DataFrame:
    """Count priced rows and approximate distinct schemes per AMC and month, with all subtotals.

    Only the finest grain scans history. Subtotals merge its HyperLogLog sketches, whose error is below one percent.
    """
    sketches = (
        history.filter(col("nav").isNotNull())
        .groupBy(
            coalesce("amc_code", lit(PLACEHOLDER_AMC)).alias("amc_code"),
            trunc("nav_date", "month").alias("month_start"),
        )
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("scheme_code", 14).alias("sketch"),
        )
    )
    totals = [
        coalesce(F.sum("records"), lit(0)).alias("records"),
        coalesce(hll_sketch_estimate(hll_union_agg("sketch")), lit(0)).alias(
            "approx_schemes"
        ),
    ]
    # A cube would omit the grand total row on empty input.
    keys = ["amc_code", "month_start"]
    return union_batches(
        sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(*totals),
        sketches.agg(*totals),
    )


def _latest_nav_struct(history: DataFrame, alias: str) -> DataFrame:
    """Return the latest NAV per key in a struct, so an outer join can distinguish a missing row from a null NAV."""
    return dedupe_keep_last(history, NAV_KEY, ["nav_id"], ["nav"]).select(
        *NAV_KEY, struct("nav").alias(alias)
    )


def _summarize_violations(
    groups: DataFrame, violations: Mapping[str, Column]
) -> DataFrame:
    """Return one summary row per check. Each row of ``groups`` represents ``copies`` rows of the checked table."""

    def sum_or_zero(column: Column) -> Column:
        return coalesce(F.sum(column), lit(0))

    results = [
        struct(
            lit(name).alias("check_name"),
            sum_or_zero(col("copies")).alias("rows_checked"),
            sum_or_zero(expr),
        )
        for name, expr in violations.items()
    ]
    summary = groups.agg(array(*results).alias("results")).select(inline("results"))
    return summary.toDF("check_name", "rows_checked", "violations")


def integrity_report(
    history: DataFrame,
    current: DataFrame,
    schemes: DataFrame,
    companies: DataFrame,
    mapping: DataFrame,
    benchmarks: DataFrame,
    run_date: date,
) -> DataFrame:
    """Count checked rows, duplicate keys, orphaned foreign keys and bad prices. Tables are aggregated before joins."""
    row_count = col("copies")
    count_agg = count("*").alias("copies")

    def with_match_flag(df: DataFrame, reference: DataFrame, key: str) -> DataFrame:
        return df.join(
            reference.select(key).distinct().withColumn(f"known_{key}", lit(True)),
            key,
            "left",
        )

    def count_unmatched(key: str) -> Column:
        return when(col(f"known_{key}").isNull(), row_count)

    # Track each scheme's dates in one bitmap per 64 days, so that no task holds aggregation state for every key.
    epoch_day = unix_date("nav_date")
    day_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), coalesce(epoch_day.bitwiseAND(63), lit(0))
    )
    bucket_counts = history.groupBy("scheme_code", shiftright(epoch_day, 6)).agg(
        count_agg,
        bit_count(bit_or(day_mask)).alias("keys"),
        count_if(col("nav").isNull() | (col("nav") <= 0)).alias("bad"),
        count_if(col("repurchase_price") > col("sale_price")).alias("crossed"),
        count_if(col("nav_date") > run_date).alias("future"),
    )
    scheme_counts = bucket_counts.groupBy("scheme_code").agg(
        *(
            F.sum(name).alias(name)
            for name in ("keys", "copies", "bad", "crossed", "future")
        )
    )
    current_keys = current.select(*NAV_KEY).distinct()
    stored = _latest_nav_struct(
        join_lookup(history, current_keys, NAV_KEY, current.count(), "left_semi"),
        "stored",
    )
    return union_batches(
        _summarize_violations(
            with_match_flag(scheme_counts, schemes, "scheme_code"),
            {
                "history_repeated_key": row_count - col("keys"),
                "history_bad_nav": col("bad"),
                "history_crossed_prices": col("crossed"),
                "history_future_date": col("future"),
                "history_unknown_scheme": count_unmatched("scheme_code"),
            },
        ),
        _summarize_violations(
            current.groupBy(*NAV_KEY, "nav")
            .agg(count_agg)
            .join(stored, NAV_KEY, "left"),
            {
                "current_not_in_history": when(col("stored").isNull(), row_count),
                "current_differs": when(col("stored") != struct("nav"), row_count),
            },
        ),
        _summarize_violations(
            schemes.groupBy("scheme_code").agg(count_agg),
            {"scheme_repeated_code": row_count - 1},
        ),
        _summarize_violations(
            with_match_flag(
                schemes.groupBy("company_id").agg(count_agg), companies, "company_id"
            ),
            {"scheme_without_company": count_unmatched("company_id")},
        ),
        _summarize_violations(
            with_match_flag(
                mapping.groupBy("scheme_code").agg(count_agg), schemes, "scheme_code"
            ),
            {
                "mapping_repeated_code": row_count - 1,
                "mapping_unknown_scheme": count_unmatched("scheme_code"),
            },
        ),
        _summarize_violations(
            with_match_flag(
                mapping.groupBy("benchmark_id").agg(count_agg),
                benchmarks,
                "benchmark_id",
            ),
            {"mapping_unknown_benchmark": count_unmatched("benchmark_id")},
        ),
    )


def reconcile(records: DataFrame, history: DataFrame) -> DataFrame:
    """Return the keys where archive records and history differ, within each scheme's archived date range."""
    archived = checkpoint(final_records(records, ["nav"])).select(
        *NAV_KEY, struct("nav").alias("archive")
    )
    date_ranges = archived.groupBy("scheme_code").agg(
        F.min("nav_date").alias("first"), F.max("nav_date").alias("last")
    )
    in_range = history.join(date_ranges, "scheme_code").filter(
        col("nav_date").between(col("first"), col("last"))
    )
    stored = _latest_nav_struct(in_range, "history")
    status = (
        when(col("history").isNull(), "missing_in_history")
        .when(col("archive").isNull(), "missing_in_archive")
        .when(col("archive") != col("history"), "nav_differs")
    )
    compared = archived.join(stored, NAV_KEY, "full").select(
        *NAV_KEY,
        status.alias("status"),
        col("archive.nav").alias("archive_nav"),
        col("history.nav").alias("history_nav"),
    )
    return compared.filter(col("status").isNotNull())


def impute_amc_codes(history: DataFrame) -> DataFrame:
    """Impute null or placeholder AMC codes by forward fill, falling back to the scheme's first known code.

    Nearly all schemes only ever have one code, which an aggregation finds. Only the remaining schemes are sorted.
    """
    df = history.select(
        "nav_id", *NAV_KEY, nullif("amc_code", lit(PLACEHOLDER_AMC)).alias("known")
    )
    df = df.withColumn("moment", struct("nav_date", "nav_id"))
    amc_codes, (scheme_count, multi_amc_count) = checkpoint_with_metrics(
        df.filter(col("known").isNotNull())
        .groupBy("scheme_code")
        .agg(
            min_by("known", "moment").alias("first_code"),
            (F.min("known") != F.max("known")).alias("moved"),
        ),
        count("*"),
        count(when(col("moved"), True)),
    )
    multi_amc = df.join(
        broadcast_if_small(amc_codes.filter("moved"), multi_amc_count),
        "scheme_code",
        "left_semi",
    )
    block = struct("nav_date", block_id("nav_id").alias("ids"))
    filled = with_running_aggregates(
        multi_amc,
        ["scheme_code"],
        "moment",
        block=block,
        carry={"earlier_code": col("known")},
    )
    is_missing = col("known").isNull()
    return (
        df.filter(is_missing)
        .join(broadcast_if_small(amc_codes, scheme_count), "scheme_code", "left")
        .join(
            filled.filter(is_missing).select("nav_id", "earlier_code"), "nav_id", "left"
        )
        .select(
            "nav_id",
            *NAV_KEY,
            coalesce("earlier_code", "first_code").alias("restored_amc_code"),
        )
    )


def nav_gaps(history: DataFrame, index_history: DataFrame) -> DataFrame:
    """Find runs of missing trading days between a scheme's prices. A trading day has levels for two or more indices."""
    trading_days = (
        index_levels(index_history)
        .groupBy("index_date")
        .count()
        .filter(col("count") >= 2)
    )
    intervals = price_series(history).select(
        *NAV_KEY, lag("nav_date").over(scheme_window()).alias("previous")
    )
    days_between = sequence(date_add("previous", 1), date_sub("nav_date", 1))
    return (
        intervals.filter(datediff("nav_date", "previous") > 1)
        .withColumn("index_date", explode(days_between))
        .join(trading_days, "index_date", "left_semi")
        .groupBy(*NAV_KEY)
        .agg(
            F.min("index_date").alias("gap_start"),
            F.max("index_date").alias("gap_end"),
            count("*").alias("missing_days"),
        )
        .drop("nav_date")
    )


def nav_jumps(history: DataFrame, limit_pct: int = 25) -> DataFrame:
    """Detect price jumps and classify each as a one-day spike, a recovery, a level shift or unconfirmed.

    A jump occurs when the larger of two consecutive prices exceeds the smaller by more than ``limit_pct`` percent.
    """

    def exceeds_limit(left_col: str, right_col: str) -> Column:
        left = to_ticks(col(left_col))
        right = to_ticks(col(right_col))
        return F.abs(left - right) * 100 > least(left, right) * limit_pct

    offsets = {"earlier_nav": 2, "previous_nav": 1, "next_nav": -1}
    df = price_series(history).withColumns(
        {name: lag("nav", n).over(scheme_window()) for name, n in offsets.items()}
    )
    jump_kind = (
        when(~exceeds_limit("earlier_nav", "nav"), "recovery")
        .when(col("next_nav").isNull(), "unconfirmed")
        .when(~exceeds_limit("next_nav", "previous_nav"), "spike")
        .otherwise("shift")
    )
    jumps = df.filter(exceeds_limit("nav", "previous_nav"))
    return jumps.select(
        *NAV_KEY, "nav", "previous_nav", "next_nav", jump_kind.alias("kind")
    )


def frozen_prices(history: DataFrame, least_days: int = 5) -> DataFrame:
    """Find runs of ``least_days`` or more identical prices, which usually indicate a stale AMC feed."""
    nav = col("nav")
    row_number = F.row_number().over(scheme_window()).cast("bigint")
    adjacent_navs = {
        "previous_nav": lag(nav).over(scheme_window()),
        "next_nav": lead(nav).over(scheme_window()),
    }
    run_start = when(~nav.eqNullSafe(col("previous_nav")), struct("place", "nav_date"))
    # Forward-fill each run's start to its last row. A groupBy would hold state for nearly every price in a task.
    return (
        price_series(history)
        .withColumns({"place": row_number, **adjacent_navs})
        .withColumn(
            "start",
            last(run_start, ignorenulls=True).over(running_window(scheme_window())),
        )
        .filter(~nav.eqNullSafe(col("next_nav")))
        .select(
            "scheme_code",
            "nav",
            col("start.nav_date").alias("first_date"),
            col("nav_date").alias("last_date"),
            (col("place") - col("start.place") + 1).alias("priced_days"),
            isnull("next_nav").alias("is_ongoing"),
        )
        .filter(col("priced_days") >= least_days)
    )


def load_delays(history: DataFrame, max_delay_days: int = 3) -> DataFrame:
    """Summarise first-load latency in days and the number of late-arriving prices per AMC and month.

    Prices with a null or placeholder AMC code are attributed to the imputed AMC, which is null if unknown.
    """
    first_loads = history.groupBy(*NAV_KEY).agg(
        *(
            min_by(name, "nav_id").alias(name)
            for name in ("nav_id", "amc_code", "created_at")
        )
    )
    imputed_codes = impute_amc_codes(history).select("nav_id", "restored_amc_code")
    amc_code = coalesce(nullif("amc_code", lit(PLACEHOLDER_AMC)), "restored_amc_code")
    loads_with_amc = first_loads.join(imputed_codes, "nav_id", "left").withColumn(
        "amc_code", amc_code
    )
    delay = datediff(col("created_at").cast("date"), "nav_date")
    return loads_with_amc.groupBy(
        "amc_code", trunc("nav_date", "month").alias("month_start")
    ).agg(
        count("*").alias("prices"),
        count_if(delay > max_delay_days).alias("late_prices"),
        avg(delay).alias("mean_delay_days"),
        F.max(delay).alias("longest_delay_days"),
    )


def audit_summary(audit: DataFrame) -> DataFrame:
    """Count runs, empty runs and inserted rows per job and day, zero-filling the days between a job's runs."""
    inserted = coalesce("rows_inserted", lit(0))
    daily_runs = audit.groupBy(
        "table_name", col("load_timestamp").cast("date").alias("run_date")
    ).agg(
        count("*").alias("runs"),
        count_if(inserted == 0).alias("empty_runs"),
        F.sum(inserted).alias("total_rows"),
    )
    date_ranges = daily_runs.groupBy("table_name").agg(
        sequence(F.min("run_date"), F.max("run_date")).alias("days")
    )
    date_spine = date_ranges.select("table_name", explode("days").alias("run_date"))
    totals = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("runs", "empty_runs", "total_rows")
    )
    return (
        union_batches(daily_runs, date_spine)
        .groupBy("table_name", "run_date")
        .agg(*totals)
    )
