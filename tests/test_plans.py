"""Tests for the query plan properties needed to scale to large tables."""

import re

import pytest

from navlake.operators.feeds import parse_nav_strict
from navlake.queries import inputs, performance, upkeep
from navlake.queries.catalog import QUERIES
from navlake.sources.parquet import scan_table
from navlake.tables import ARCHIVE_LINES, NAV_HISTORY
from tests.building import august, populate_table
from tests.comparing import (
    assert_matches_sql,
    get_physical_plan,
    recorded_plans,
    get_reference_sql,
)


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        performance.nav_returns,
        performance.nav_trends,
        performance.max_drawdown,
        performance.rolling_year_returns,
        performance.monthly_plan_return,
        performance.clipped_volatility,
        upkeep.frozen_prices,
    ],
)
def test_per_scheme_query_shuffles_history_once(spark, sample_dir, query):
    assert count_shuffles(get_physical_plan(query(spark, sample_dir))) == 1


def test_filtering_records_does_not_shuffle_or_reparse_lines(spark, sample_dir):
    records_df = parse_nav_strict(scan_table(spark, sample_dir, ARCHIVE_LINES))
    filtered_plan = get_physical_plan(
        records_df.filter("nav > 0 AND nav_date > '2025-01-01' AND scheme_code > 5")
    )
    assert filtered_plan.count("split(") == get_physical_plan(records_df).count(
        "split("
    )
    assert count_shuffles(filtered_plan) == 0


def test_line_numbering_does_not_shuffle(spark, awkward_dir):
    assert (
        count_shuffles(get_physical_plan(inputs.scan_archive_files(spark, awkward_dir)))
        == 0
    )


@pytest.mark.parametrize(
    "name, most",
    [
        ("compare_feed_dialects", 2),
        ("archive_load_stats", 1),
        ("score_nav_anomalies", 3),
        ("infer_total_returns", 5),
    ],
)
def test_table_scan_count_is_within_limit(spark, awkward_dir, name, most):
    with recorded_plans() as plans:
        plans.append(get_physical_plan(QUERIES[name](spark, awkward_dir)))
    assert (
        0
        < sum(
            len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE))
            for plan in plans
        )
        <= most
    )


def test_store_read_by_date_prunes_partitions_and_pushes_down_filter(store):
    populate_table(
        store, NAV_HISTORY, "scheme_code nav_date", [(1, "2023-05-05"), (1, august(1))]
    )
    plan = get_physical_plan(store.read(NAV_HISTORY, [august(1)]))
    assert re.search(r"PartitionFilters: .*year#\d+ = 2025", plan)
    assert "EqualTo(nav_date,2025-08-01)" in plan


@pytest.mark.parametrize(
    "name",
    ["fund_house_index", "latest_nav_per_scheme", "repair_returns_after_backfill"],
)
def test_plans_for_large_and_skewed_tables_match_reference_sql(
    spark, awkward_dir, name, set_option, monkeypatch
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("navlake.operators.skew.LARGEST_BROADCAST", 0)
    # Lower the thresholds so that every key with more than one row is hot and there are too many hot keys to list.
    for threshold in (
        "skew.LARGEST_PLAIN_GROUP",
        "skew._PROBE_HITS",
        "series._MOST_LISTED_SCHEMES",
    ):
        monkeypatch.setattr(f"navlake.operators.{threshold}", 1)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )
