"""Tests for the skew-resistant operators, checked against plain Python reference implementations."""

import math
import random
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import ceil, col, explode, lit, sequence

from navlake.operators import ordering, ranks, returns, series, skew
from navlake.operators.components import connected_components
from navlake.operators.mapping import classify_benchmark
from navlake.operators.neighbours import nearest_neighbours
from navlake.sources.parquet import literal_rows, scan_table
from navlake.tables import NAV_HISTORY, SCHEMES
from tests.building import august, make_df, values

RETURN_COLUMNS = "scheme_code nav_date growth_from_start_pct day_return_pct"


def test_running_sums_and_forward_fill_cross_block_boundaries(spark):
    rng = random.Random(1)
    positions = sorted(rng.sample(range(-40_000, 40_000), 150)) + [2**40, 2**62]
    rows = [
        (group, position, rng.choice([None] * 25 + [position]))
        for group in "ab"
        for position in positions
    ]
    df = literal_rows(
        spark, {"g": "string", "position": "bigint", "mark": "bigint"}, rows[::-1]
    )
    result_df = ordering.with_running_aggregates(
        df, ["g"], "position", sums={"n": lit(1)}, carry={"last": col("mark")}
    )
    expected = []
    for group, position, _ in rows:
        marks = [
            mark
            for other_group, other_position, mark in rows
            if other_group == group and other_position <= position
        ]
        expected.append(
            (
                group,
                position,
                len(marks),
                next((m for m in reversed(marks) if m is not None), None),
            )
        )
    assert values(result_df, "g position n last") == expected


def test_sparse_positions_produce_full_blocks(spark):
    df = spark.range(60_000).selectExpr(
        "id % 2 AS g", "if(id % 2 = 0, id * 500000, id DIV 2) AS position", "id"
    )
    block_sizes = (
        ordering.with_block_ids(df, ["g"], "position", "block")
        .groupBy("g", "block")
        .count()
        .collect()
    )
    assert max(row["count"] for row in block_sizes) <= 8192 and len(block_sizes) <= 20
    assert (
        ordering.number_rows(df, ["g"], "position", "n")
        .where("n != id DIV 2 + 1")
        .isEmpty()
    )


def test_surrogate_ids_are_consecutive_by_date_and_scheme_code(spark):
    keys = [(august(day), code) for day in (1, 2, 9) for code in (3, 9000, 9001, 2**45)]
    df = make_df(spark, NAV_HISTORY, "nav_date scheme_code", keys[::-1])
    result_df = ordering.assign_surrogate_ids(
        df, "nav_id", "nav_date", "scheme_code", 2**35
    )
    assert values(result_df, "nav_id nav_date scheme_code") == [
        (n, *key) for n, key in enumerate(keys, 2**35 + 1)
    ]


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(2)
    return {
        "one": [-3.0],
        "ties": [0.0] * 150 + [1e-12, -1e-12, 5.0, -99.9],
        "crowded": [1 + rng.random() * 1e-6 for _ in range(201)],
        "wide": [
            round(rng.gauss(0, 1), 1) * 10 ** rng.randint(-6, 9) for _ in range(400)
        ],
    }


@pytest.fixture(scope="module")
def grouped(spark, groups):
    return literal_rows(
        spark,
        {"g": "string", "x": "double"},
        [(name, x) for name in groups for x in groups[name]],
    )


def test_order_statistics_are_exact(groups, grouped):
    actual = ranks.order_statistics(
        grouped, ["g"], "x", {"low": lambda n: ceil(n / 20), "top": lambda n: n}
    ).collect()
    assert len(actual) == len(groups)
    for row in actual:
        lower_tail = sorted(groups[row.g])[: math.ceil(row.n / 20)]
        assert (row.n, row.low.value, row.top.value) == (
            len(groups[row.g]),
            lower_tail[-1],
            max(groups[row.g]),
        )
        assert row.low.mean_up_to == pytest.approx(statistics.fmean(lower_tail))


@pytest.mark.parametrize("has_large_groups", [False, True])
def test_medians_are_exact_with_both_strategies(groups, grouped, has_large_groups):
    expected = sorted(
        (name, len(xs), statistics.median(xs)) for name, xs in groups.items()
    )
    assert (
        values(ranks.exact_medians(grouped, ["g"], "x", has_large_groups), "g n median")
        == expected
    )


def test_rank_counts_include_only_strictly_higher_values(groups, grouped):
    expected = sorted(
        (name, x, sum(y > x for y in xs), len(xs))
        for name, xs in groups.items()
        for x in xs
    )
    assert (
        values(ranks.with_rank_counts(grouped, ["g"], "x"), "g x higher group_size")
        == expected
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    nodes = random.Random(3).sample(range(10**12), 400)
    path = nodes[:250]
    star = nodes[250:390]
    cycle = nodes[390:399]
    edges = [
        *zip(path, path[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [(nodes[-1], nodes[-1]), *edges[:5]]
    expected = sorted(
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
        if node != min(component)
    )
    result_df = connected_components(
        literal_rows(spark, {"a": "bigint", "b": "bigint"}, edges)
    )
    assert values(result_df, "node root") == expected


@pytest.mark.parametrize("reach, least_share", [(1.0, 1.0), (0.5, 0.95)])
def test_nearest_neighbour_recall_on_scattered_and_clustered_vectors(
    spark, reach, least_share
):
    rng = np.random.default_rng(4)
    vectors = np.vstack(
        [rng.normal(size=(2000, 11)), 1 + 1e-3 * rng.normal(size=(1000, 11))]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    points_df = spark.createDataFrame(
        pd.DataFrame({"id": range(len(vectors)), "vector": vectors.tolist()})
    )
    result_pdf = nearest_neighbours(points_df, 6, reach).toPandas()
    kth_similarity = np.sort(vectors @ vectors.T)[:, -6]
    assert result_pdf.groupby("id").neighbour.nunique().tolist() == [6] * len(vectors)
    assert (
        result_pdf.similarity >= kth_similarity[result_pdf.id] - 1e-12
    ).mean() >= least_share


def test_returns_handle_null_and_zero_navs(spark):
    cases = [
        (1, august(1), 100, 0, 0),
        (1, august(2), 110, 10, 10),
        (1, august(3), None, None, 0),
        (1, august(4), 99, -1, 0),
        (1, august(7), 108.9, 8.9, 10),
        (2, august(1), 0, None, 0),
        (2, august(2), 10, None, 0),
        (2, august(3), 0, None, -100),
        (3, august(1), None, None, 0),
        (3, august(2), 20, None, 0),
        (3, august(3), 21, None, 5),
        (4, august(1), 30, 0, 0),
        (4, august(2), 31, 3.3333, 3.3333),
    ]
    rows = [
        (0, 4, august(1), 77),
        *((nav_id, *case[:3]) for nav_id, case in enumerate(cases, 1)),
    ]
    result_df = returns.nav_returns(
        make_df(spark, NAV_HISTORY, "nav_id scheme_code nav_date nav", rows)
    )
    assert (
        values(
            result_df, "scheme_code nav_date nav growth_from_start_pct day_return_pct"
        )
        == cases
    )


def test_incremental_returns_match_full_recomputation(spark, awkward_dir):
    history_df = scan_table(spark, awkward_dir, NAV_HISTORY)
    all_rows = values(returns.nav_returns(history_df), RETURN_COLUMNS)
    day = august(14)
    assert values(returns.nav_returns_on(history_df, day), RETURN_COLUMNS) == [
        row for row in all_rows if row[1] == day
    ]
    for dates in (
        {row[1] for row in all_rows if row[1] >= day} | {day},
        {row[1] for row in all_rows[::7]} | {day},
    ):
        assert values(
            returns.nav_returns_on_dates(history_df, dates), RETURN_COLUMNS
        ) == [row for row in all_rows if row[1] in dates]


def test_hot_keys_are_detected_and_deduplicated_before_windowing(spark, awkward_dir):
    history_df = scan_table(spark, awkward_dir, NAV_HISTORY)
    older_ids = explode(sequence(lit(-3 * skew.LARGEST_PLAIN_GROUP), lit(-1)))
    skewed_df = history_df.union(
        history_df.where(col("nav_id") == 1).withColumn("nav_id", older_ids)
    )
    assert skew.find_hot_keys(history_df, ["scheme_code"]).isEmpty()
    assert values(skew.find_hot_keys(skewed_df, ["scheme_code"]), "scheme_code") == [
        (7,)
    ]
    dates_df = history_df.where("scheme_code = 7").select("nav_date").distinct()
    assert (
        series.prune_skewed_versions(skewed_df).where("scheme_code = 7").count()
        == dates_df.count()
    )
    assert values(returns.nav_returns(skewed_df), RETURN_COLUMNS) == values(
        returns.nav_returns(history_df), RETURN_COLUMNS
    )


def test_classify_benchmark_uses_first_matching_keyword_rule(spark):
    cases = [
        ("Alpha Large", "Cap", "NIFTY 50"),
        ("Gilt Fund", None, None),
        ("Large and Mid Cap", "", "NIFTY 500"),
        ("Mid-Cap Fund", None, None),
        ("NIFTY 500 INDEX", None, "NIFTY 50"),
        ("Plain", "ELSS", "NIFTY 500"),
        ("Sensex Next 50", None, "BSE Sensex"),
        ("Value Bond Fund", None, "NIFTY 500"),
    ]
    schemes_df = make_df(
        spark, SCHEMES, "scheme_name scheme_type", [case[:2] for case in cases]
    )
    assert (
        values(classify_benchmark(schemes_df), "scheme_name scheme_type benchmark_name")
        == cases
    )
