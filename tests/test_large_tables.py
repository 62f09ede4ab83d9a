"""Test partition and shuffle sizes for large tables. Thresholds are lowered so small tables are treated as large."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from navlake import tables
from navlake.analytics import performance, price_events, quality
from navlake.operators import skew
from navlake.operators.returns import nav_returns
from navlake.plans import backlog, maintenance
from navlake.streaming import ingest
from navlake.tables import CURRENT_NAV, NAV_HISTORY, NAV_KEY
from tests.building import august, populate_table, make_df, record, values
from tests.comparing import get_physical_plan, shuffled_for_joins
from tests.test_streams import land_feed

COLUMNS = "nav_id scheme_code nav_date nav amc_code"
SCHEME_CODES = range(1, 101)
DAYS = [date(2023, 5, 1) + timedelta(days=n) for n in range(12)]
PRICES = [
    (100 * n + code, code, day, 10 + n + code % 7, 5)
    for n, day in enumerate(DAYS)
    for code in SCHEME_CODES
]


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("navlake.operators.series._ROWS_PER_TASK", 100, raising=False)


@pytest.fixture
def no_broadcast(monkeypatch):
    monkeypatch.setattr("navlake.operators.skew.LARGEST_BROADCAST", 0)


def old_record(scheme_code, nav, nav_date):
    return f"{scheme_code};Open;-;Closed Fund;{nav};;;{nav_date.day}-May-2023"


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_nav_trends_partition_size_is_bounded(spark, small_tasks):
    trends_df = performance.nav_trends(make_df(spark, NAV_HISTORY, COLUMNS, PRICES))
    assert max_partition_size(trends_df) <= 200
    expected = sorted(
        (code, day, nav, 10 + code % 7) for _, code, day, nav, _ in PRICES
    )
    assert values(trends_df, "scheme_code nav_date year_high year_low") == expected


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_filtered_lookup_join_matches_plain_join(spark, no_broadcast, how):
    history_df = make_df(
        spark,
        NAV_HISTORY,
        COLUMNS,
        [*PRICES, PRICES[0], (0, None, DAYS[0], 1, 5), (-1, 1, None, 1, 5)],
    )
    lookup_rows = [row[1:4] for row in PRICES[::9]] + [
        (1, DAYS[0], 99),
        (None, DAYS[0], 1),
        (777, DAYS[0], 1),
    ]
    lookup_df = make_df(
        spark, NAV_HISTORY, "scheme_code nav_date sale_price", lookup_rows
    )
    lookup_df = lookup_df.withColumn("scheme_code", col("scheme_code").cast("int"))
    expected_df = history_df.join(lookup_df, NAV_KEY, how)
    for lookup_count in (1, len(lookup_rows)):
        result_df = skew.join_lookup(history_df, lookup_df, NAV_KEY, lookup_count, how)
        assert result_df.dtypes == expected_df.dtypes
        assert values(result_df, " ".join(expected_df.columns)) == values(
            expected_df, " ".join(expected_df.columns)
        )


def test_deduplication_joins_only_duplicate_keys(store, no_broadcast):
    duplicates = [(5000 + n, code, day, 99, 5) for n, code, day, _, _ in PRICES[::20]]
    populate_table(store, NAV_HISTORY, COLUMNS, PRICES + duplicates)
    with shuffled_for_joins() as shuffle_sizes:
        deduped_df = maintenance.dedupe_nav_history(store)
    assert max(shuffle_sizes) < 200
    expected = [(row[0], 1, False) for row in PRICES if row not in PRICES[::20]] + [
        (row[0], 2, True) for row in duplicates
    ]
    assert values(deduped_df, "nav_id versions conflicting") == expected


def test_restore_amc_codes_joins_only_rows_with_missing_codes(
    store, no_broadcast, monkeypatch
):
    monkeypatch.setattr("navlake.sources.regions._MOST_CELLS_PER_DATE", 0)
    populate_table(
        store,
        NAV_HISTORY,
        COLUMNS,
        [(*row[:4], 5 if row[0] % 21 else 0) for row in PRICES],
    )
    with shuffled_for_joins() as shuffle_sizes:
        restored_df = maintenance.restore_amc_codes(store)
    assert max(shuffle_sizes) < 200
    assert values(restored_df, "nav_id restored_amc_code") == [
        (row[0], 5) for row in PRICES if row[0] % 21 == 0
    ]
    assert values(store.read(NAV_HISTORY), COLUMNS) == PRICES


def test_catch_up_joins_only_incoming_keys_for_historical_dates(
    store, tmp_path, no_broadcast, monkeypatch
):
    monkeypatch.setattr("navlake.sources.regions._MOST_CELLS_PER_DATE", 0)
    populate_table(store, NAV_HISTORY, COLUMNS, PRICES)
    feed_dir = land_feed(
        tmp_path, 20, record(7, 42, 20), *(old_record(1, 99, day) for day in DAYS)
    )
    with shuffled_for_joins() as shuffle_sizes:
        backlog.catch_up(store, august(20), feed_dir)
    assert max(shuffle_sizes) < 100
    expected = [
        (code, day, 99 if code == 1 else nav) for _, code, day, nav, _ in PRICES
    ] + [(7, august(20), 42)]
    assert values(store.read(NAV_HISTORY), "scheme_code nav_date nav") == sorted(
        expected
    )
    for table in (NAV_HISTORY, CURRENT_NAV):
        assert values(
            store.read(table, [august(20)]), "growth_from_start_pct day_return_pct"
        ) == [(320, 100)]


@pytest.mark.parametrize("copies", [1, 60])
def test_streaming_ingest_backfills_returns_for_affected_dates_with_bounded_shuffle(
    store, tmp_path, no_broadcast, monkeypatch, copies
):
    # Sample every row and treat schemes with more than 50 rows as skewed.
    for threshold_name in ("LARGEST_PLAIN_GROUP", "_PROBE_HITS"):
        monkeypatch.setattr(skew, threshold_name, 50)
    edge_cases = [
        (2, DAYS[0], None),
        (3, DAYS[2], 0),
        (4, DAYS[3], None),
        (5, DAYS[6], 77),
        *[(6, DAYS[3], 50)] * copies,
    ]
    populate_table(
        store,
        NAV_HISTORY,
        COLUMNS,
        PRICES + [(5000 + n, *row, 5) for n, row in enumerate(edge_cases)],
    )
    affected_dates = [DAYS[n] for n in (3, 4, 7, 10)]
    lines = [
        record(7, 42, 20),
        old_record(777, 5, DAYS[4]),
        *(old_record(1, 90 + day.day, day) for day in affected_dates),
    ]
    with shuffled_for_joins() as shuffle_sizes:
        ingest.ingest_new_feeds(store, land_feed(tmp_path, 20, *lines))
    assert max(shuffle_sizes) < 200

    columns = "scheme_code nav_date growth_from_start_pct day_return_pct"
    expected_returns = {
        row[:2]: row[2:]
        for row in values(nav_returns(store.read(NAV_HISTORY)), columns)
    }
    for table, expected_count in (
        (NAV_HISTORY, len(PRICES) + len(edge_cases) + 2),
        (CURRENT_NAV, len(lines)),
    ):
        actual = values(store.read(table), columns)
        assert (
            len(actual)
            == store.read(table).select("nav_id").distinct().count()
            == expected_count
        )
        for row in actual:
            assert row[2:] == (
                expected_returns[row[:2]]
                if row[1] in (*affected_dates, august(20))
                else (None, None)
            )


def test_frozen_prices_are_detected_without_aggregation(spark):
    navs = [1, 1, 1, 2, 1, 1, None, 1, 3, 3, 3, 3]
    history_df = make_df(
        spark,
        NAV_HISTORY,
        COLUMNS,
        [(n, 1, DAYS[n], nav, 5) for n, nav in enumerate(navs)],
    )
    frozen_df = quality.frozen_prices(history_df, least_days=3)
    assert "Aggregate" not in get_physical_plan(frozen_df)
    expected = [
        (DAYS[0], DAYS[2], 1, 3, False),
        (DAYS[4], DAYS[7], 1, 3, False),
        (DAYS[8], DAYS[11], 3, 4, True),
    ]
    assert (
        values(frozen_df, "first_date last_date nav priced_days is_ongoing") == expected
    )


def test_integrity_report_joins_only_current_nav_keys(spark, store, no_broadcast):
    dates_near_epoch = [date(1969, 10, 1) + timedelta(days=n) for n in range(200)]
    days = [*dates_near_epoch, *dates_near_epoch[::2], None, None]
    history_df = make_df(
        spark,
        NAV_HISTORY,
        COLUMNS,
        PRICES + [(5000 + n, 1, day, 1, 5) for n, day in enumerate(days)],
    )
    history_df = history_df.withColumns(
        dict.fromkeys(("repurchase_price", "sale_price"), col("nav"))
    )
    current_df = make_df(
        spark,
        NAV_HISTORY,
        COLUMNS,
        [PRICES[0], (2, 2, DAYS[0], 99, 5), (3, 777, DAYS[0], 1, 5)],
    )
    reference_dfs = map(
        store.read,
        (tables.SCHEMES, tables.COMPANIES, tables.MAPPING, tables.BENCHMARKS),
    )
    with shuffled_for_joins() as shuffle_sizes:
        report_df = quality.integrity_report(
            history_df, current_df, *reference_dfs, august(20)
        )
    assert max(shuffle_sizes) < 200
    violations = dict(values(report_df, "check_name violations"))
    assert (
        violations["history_repeated_key"],
        violations["current_differs"],
        violations["current_not_in_history"],
    ) == (101, 1, 1)


@pytest.mark.parametrize("largest_family", [1, 3])
def test_payouts_are_inferred_without_shuffling_price_change_columns(
    spark, store, monkeypatch, largest_family
):
    monkeypatch.setattr(
        price_events, "LARGEST_PLAIN_GROUP", largest_family, raising=False
    )
    days = [DAYS[0] + timedelta(days=n) for n in range(60)]
    prices = [
        (
            3 * n + code,
            code,
            day,
            (100 + n % 3) * (0.95 if code == 1 and n >= 30 else 1),
            5,
        )
        for n, day in enumerate(days)
        for code in (1, 2, 3)
    ]
    history_df = make_df(spark, NAV_HISTORY, COLUMNS, prices)
    scheme_rows = [
        (code, code, "Some Fund - Direct Plan - Growth") for code in (1, 2, 3)
    ]
    schemes_df = make_df(
        spark, tables.SCHEMES, "scheme_id scheme_code scheme_name", scheme_rows
    )
    mapping_df = store.read(tables.MAPPING)
    index_history_df = store.read(tables.BENCHMARK_HISTORY)
    total_returns_df = price_events.total_returns(
        history_df, mapping_df, index_history_df, schemes_df
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*", get_physical_plan(total_returns_df)
    )
    assert exchange_inputs and not any(
        re.search(r"\b(index_)?move#", columns) for columns in exchange_inputs
    )
    assert values(
        total_returns_df.dropna(subset="event"), "scheme_code nav_date event"
    ) == [(1, days[30], "payout")]
