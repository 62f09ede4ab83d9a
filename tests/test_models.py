"""Tests for queries with no reference SQL, checked against brute force, synthetic ground truth or held-out data."""

import math
import random
import statistics
from datetime import date, timedelta
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from navlake import tables
from navlake.analytics import name_model, price_events, profiles, tracking
from navlake.queries import models, performance, performance_sql, upkeep
from navlake.queries import shared_sql as sql
from navlake.sources.parquet import literal_rows, scan_tables
from tests.building import make_df, values
from tests.comparing import assert_matches_sql, connect_duckdb


@pytest.fixture
def series(data_dir):
    prices_pdf = (
        connect_duckdb(data_dir)
        .sql(
            f"SELECT scheme_code, nav_date, nav FROM {sql.PRICE_SERIES} ORDER BY nav_date"
        )
        .df()
    )
    return {
        code: group.set_index("nav_date").nav
        for code, group in prices_pdf.groupby("scheme_code")
    }


@pytest.fixture
def monthly_profiles(data_dir):
    monthly_pdf = connect_duckdb(data_dir).sql(performance_sql.MONTHLY_PERFORMANCE).df()
    pivoted_pdf = monthly_pdf.pivot(
        index="scheme_code", columns="month_start", values="fund_return_pct"
    )
    return pivoted_pdf.loc[:, "2024-08-01":"2025-07-01"].dropna().clip(-20, 20)


def test_plan_returns_match_bisection(spark, data_dir, series):
    actual = performance.monthly_plan_return(spark, data_dir).collect()
    eligible_codes = {
        code
        for code, navs in series.items()
        if (navs.index[-1] - navs.index[0]).days >= 365
    }
    assert sorted(row.scheme_code for row in actual) == sorted(eligible_codes)
    for row in actual:
        navs = series[row.scheme_code]
        purchase_navs = navs.groupby(navs.index.to_period("M")).head(1)
        final_value = (1000 / purchase_navs).sum() * navs.iloc[-1]
        years = (navs.index[-1] - purchase_navs.index).days.to_numpy() / 365
        low, high = 0.0, 1e15
        for _ in range(200):
            mid = (low + high) / 2
            low, high = (
                (mid, high) if (1000 * mid**years).sum() < final_value else (low, mid)
            )
        assert row[1:] == pytest.approx(
            (len(purchase_navs), final_value, 100 * (low - 1)), rel=1e-10, abs=1e-7
        )


def test_clipped_volatility_matches_iterative_sigma_clipping(spark, data_dir, series):
    actual = performance.clipped_volatility(spark, data_dir).collect()
    assert sorted(row.scheme_code for row in actual) == [
        code for code, navs in series.items() if len(navs) > 30
    ]
    for row in actual:
        iterations = [list(series[row.scheme_code].pct_change().dropna() * 100)]
        while len(iterations) < 2 or iterations[-1] != iterations[-2]:
            mean, stddev = statistics.fmean(iterations[-1]), statistics.stdev(
                iterations[-1]
            )
            iterations.append(
                [
                    value
                    for value in iterations[-1]
                    if abs(value - mean) <= 4 * stddev + 1e-9
                ]
            )
        assert row[1:] == pytest.approx(
            (
                len(iterations[0]),
                len(iterations[-1]),
                len(iterations) - 2,
                mean,
                stddev,
            ),
            abs=1e-7,
        )


def test_approx_scheme_counts_are_within_tolerance_and_record_counts_are_exact(
    spark, data_dir
):
    exact_counts = connect_duckdb(data_dir).sql(
        """SELECT coalesce(amc_code, 0) AS amc, date_trunc('month', nav_date)::DATE AS month, count(*),
                  count(DISTINCT scheme_code)
           FROM nav_history WHERE nav IS NOT NULL GROUP BY CUBE (amc, month)"""
    )
    expected = {row[:3]: row[3] for row in exact_counts.fetchall()}
    actual = {
        row[:3]: row[3]
        for row in upkeep.approx_active_schemes(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_return_band_rank_error_is_within_one_percent(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(
        f"""SELECT benchmark_id, date_trunc('month', nav_date)::DATE, list(return_pct ORDER BY return_pct)
            FROM {sql.DAILY_RETURNS} JOIN {sql.SCHEME_BENCHMARKS} USING (scheme_code) GROUP BY ALL"""
    )
    sorted_returns = {
        (*key, len(returns)): returns for *key, returns in groups.fetchall()
    }
    actual = {
        row[:3]: row[3:]
        for row in performance.approx_peer_return_bands(spark, data_dir).collect()
    }
    assert actual.keys() == sorted_returns.keys()
    for key, returns in sorted_returns.items():
        for quantile, estimate in zip((0.05, 0.5, 0.95), actual[key]):
            min_rank = math.floor((quantile - 0.01) * len(returns))
            max_rank = math.ceil((quantile + 0.01) * len(returns))
            assert (
                returns[max(min_rank - 1, 0)] - 1e-9
                <= estimate
                <= returns[min(max_rank, len(returns) - 1)] + 1e-9
            )


def test_approx_similar_funds_has_high_recall(spark, data_dir, monthly_profiles):
    exact_corr = monthly_profiles[monthly_profiles.nunique(axis=1) > 1].T.corr()
    result_pdf = (
        models.approx_similar_funds(spark, data_dir).toPandas().sort_values("place")
    )
    assert set(result_pdf.scheme_code) == set(exact_corr.index)
    hits = []
    for code, matches in result_pdf.groupby("scheme_code"):
        peer_corr = exact_corr[code].drop(code)
        assert list(matches.place) == [1, 2, 3, 4, 5] and matches.similar_code.is_unique
        assert list(matches.correlation) == pytest.approx(
            list(peer_corr[matches.similar_code]), abs=1e-9
        )
        assert matches.equals(
            matches.sort_values(
                ["correlation", "similar_code"], ascending=[False, True]
            )
        )
        hits += list(matches.correlation >= peer_corr.nlargest(5).min() - 1e-9)
    assert statistics.fmean(hits) >= 0.95


def test_clustering_converges(spark, data_dir, monthly_profiles):
    result_pdf = (
        models.cluster_funds(spark, data_dir)
        .toPandas()
        .set_index("scheme_code")
        .sort_index()
    )
    assert list(result_pdf.index) == list(monthly_profiles.index)
    centroids = monthly_profiles.groupby(result_pdf.cluster_id).mean()
    assert len(centroids) == min(8, len(monthly_profiles.drop_duplicates()))
    assert all(
        cluster_id == members.index.min()
        for cluster_id, members in result_pdf.groupby("cluster_id")
    )
    distances = np.linalg.norm(
        monthly_profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index[distances.argmin(axis=1)]) == list(
        result_pdf.cluster_id
    )
    assert list(result_pdf.distance) == pytest.approx(distances.min(axis=1), abs=1e-7)


@pytest.mark.parametrize("distinct, clusters", [(1, 1), (3, 3), (9, 8)])
def test_duplicate_profiles_cause_no_empty_clusters_or_pair_explosion(
    spark, distinct, clusters
):
    rows = [
        (code, [1.0, 2.0, 5.0 + (code if code < distinct else 0) * 1e-3])
        for code in range(600)
    ]
    profiles_df = literal_rows(
        spark, {"scheme_code": "bigint", "profile": "array<double>"}, rows
    )
    assert (
        profiles.cluster_funds(profiles_df).select("cluster_id").distinct().count()
        == clusters
    )
    similar_df = profiles.similar_funds(profiles_df)
    assert similar_df.count() == 5 * len(rows)
    assert values(similar_df.where("scheme_code = 599"), "similar_code") == list(
        zip([0, *range(distinct, distinct + 4)])
    )


@pytest.mark.parametrize("schemes", [0, 1, 3])
def test_small_input_yields_clusters_and_matches_but_no_factors(spark, schemes):
    rows = list(enumerate(np.random.default_rng(6).normal(size=(schemes, 12)).tolist()))
    profiles_df = literal_rows(
        spark, {"scheme_code": "bigint", "profile": "array<double>"}, rows
    )
    assert values(
        profiles.cluster_funds(profiles_df), "scheme_code cluster_id distance"
    ) == [(n, n, 0) for n in range(schemes)]
    assert values(
        profiles.similar_funds(profiles_df), "scheme_code similar_code"
    ) == list(permutations(range(schemes), 2))
    assert profiles.return_factors(
        profiles_df, profiles.profile_months(date(2025, 8, 20))
    ).isEmpty()


def test_return_factors_match_svd(spark, data_dir, monthly_profiles):
    _, singular_values, principal_axes = np.linalg.svd(
        monthly_profiles - monthly_profiles.mean()
    )
    result_pdf = (
        models.return_factors(spark, data_dir)
        .toPandas()
        .sort_values(["component", "month_start"])
    )
    assert list(result_pdf.month_start) == list(monthly_profiles.columns.date) * 3
    for component, rows in result_pdf.groupby("component"):
        loadings = principal_axes[component - 1]
        assert list(rows.loading) == pytest.approx(
            loadings * np.sign(loadings[np.abs(loadings).argmax()]), abs=1e-7
        )
        assert list(rows.explained_share) == pytest.approx(
            [singular_values[component - 1] ** 2 / (singular_values**2).sum()] * 12
        )


def test_blend_weights_are_feasible_and_optimal(spark, data_dir, series):
    levels_pdf = connect_duckdb(data_dir).sql(f"FROM {sql.INDEX_LEVELS}").df()
    levels_pdf = levels_pdf.pivot(
        index="index_date", columns="benchmark_id", values="index_value"
    )
    returns = {
        code: levels_pdf.assign(fund=navs).dropna().pct_change().dropna() * 100
        for code, navs in series.items()
    }
    result_pdf = (
        models.blended_benchmark(spark, data_dir).toPandas().sort_values("benchmark_id")
    )
    assert (
        set(result_pdf.scheme_code)
        == {code for code, rows in returns.items() if len(rows) >= 60}
        != set()
    )
    for code, blend in result_pdf.groupby("scheme_code"):
        excess_returns = (
            returns[code][["fund"]].to_numpy()
            - returns[code][levels_pdf.columns].to_numpy()
        )
        residuals = excess_returns @ blend.weight.to_numpy()
        assert list(blend.benchmark_id) == list(levels_pdf.columns) and set(
            blend.n_returns
        ) == {len(excess_returns)}
        assert blend.weight.min() >= 0 and blend.weight.sum() == pytest.approx(1)
        assert blend.residual_rms.iloc[0] == pytest.approx(
            np.sqrt(np.mean(residuals**2)), abs=1e-9
        )
        assert (residuals @ excess_returns).min() >= residuals @ residuals * (
            1 - 1e-5
        ) - 1e-9


@pytest.mark.parametrize("largest_scale", [1, 15])
def test_blend_solver_matches_exhaustive_subset_search(largest_scale):
    for seed in range(200):
        rng = np.random.default_rng(seed)
        scales = 10.0 ** rng.choice([-3, -1, 0, 0, largest_scale], size=5)
        excess_returns = rng.normal(size=(8, 5)) * scales + rng.normal(size=(8, 1)) * (
            seed % 3
        )
        excess_returns[:, 4] = excess_returns[:, seed % 5]
        min_residual, cols_by_norm = math.inf, np.argsort(
            np.linalg.norm(excess_returns, axis=0)
        )
        for base_col, *other_cols in (
            subset
            for size in range(1, 6)
            for subset in combinations(cols_by_norm, size)
        ):
            directions = excess_returns[:, other_cols] - excess_returns[:, [base_col]]
            norms = np.linalg.norm(directions, axis=0) + 1e-300
            weights = (
                np.linalg.pinv(directions / norms)
                @ -excess_returns[:, base_col]
                / norms
            )
            if (weights >= 0).all() and weights.sum() <= 1:
                min_residual = min(
                    min_residual,
                    np.linalg.norm(excess_returns[:, base_col] + directions @ weights),
                )
        assert np.linalg.norm(
            excess_returns @ tracking.solve_blend_weights(excess_returns)
        ) == pytest.approx(min_residual), seed


def test_name_model_beats_majority_class_baseline_on_held_out_data(
    spark, large_sample_dir
):
    result_pdf = models.learn_benchmark_from_name(spark, large_sample_dir).toPandas()
    train, test = (
        result_pdf[result_pdf.data_role == role] for role in ("train", "test")
    )
    assert (
        len(test) >= 100
        and result_pdf.scheme_code.is_unique
        and set(result_pdf.predicted_id) <= set(train.label_id)
    )
    assert (test.predicted_id != test.label_id).mean() <= (
        test.label_id != train.label_id.mode()[0]
    ).mean() / 2


def test_held_out_labels_do_not_leak_into_name_model(spark, awkward_dir):
    schemes_df, mapping_df = scan_tables(
        spark, awkward_dir, tables.SCHEMES, tables.MAPPING
    )
    relabelled_df = mapping_df.selectExpr(
        "scheme_code", "if(scheme_code % 5 = 0, -1, benchmark_id) benchmark_id"
    )

    def predict(labels_df):
        return dict(
            values(
                name_model.predict_benchmarks(schemes_df, labels_df),
                "scheme_code predicted_id",
            )
        )

    assert predict(mapping_df) == predict(relabelled_df)
    assert set(predict(mapping_df.where("scheme_code % 5 = 0")).values()) == {None}
    assert set(
        predict(
            mapping_df.selectExpr("scheme_code", f"{2**60 + 1} benchmark_id")
        ).values()
    ) == {2**60 + 1}


def test_index_based_estimates_beat_previous_nav_baseline(spark, sample_dir):
    result_pdf = models.estimate_nav_from_index(spark, sample_dir).toPandas()
    estimate_error, baseline_error = (
        (result_pdf[column].astype(float) / result_pdf.nav.astype(float) - 1)
        .abs()
        .median()
        for column in ("estimated_nav", "previous_nav")
    )
    assert len(result_pdf) >= 1000 and estimate_error <= 0.7 * baseline_error


def test_estimates_cover_all_recent_navs_with_index_level_and_previous_nav(
    spark, awkward_dir
):
    reference_sql = f"""
        SELECT scheme_code, nav_date, nav, lag(nav) OVER days AS previous_nav
        FROM {sql.PRICE_SERIES} JOIN {sql.SCHEME_BENCHMARKS} m USING (scheme_code)
        JOIN {sql.INDEX_LEVELS} l ON l.benchmark_id = m.benchmark_id AND index_date = nav_date
        {sql.SCHEME_WINDOW} QUALIFY nav_date >= DATE '2025-07-01' AND previous_nav IS NOT NULL"""
    assert_matches_sql(
        models.estimate_nav_from_index(spark, awkward_dir).drop("estimated_nav"),
        reference_sql,
        awkward_dir,
    )


def test_estimates_do_not_use_same_day_or_future_navs(spark, awkward_dir):
    history_df, *other_dfs = scan_tables(
        spark, awkward_dir, tables.NAV_HISTORY, tables.MAPPING, tables.BENCHMARK_HISTORY
    )
    cutoff, day = date(2025, 7, 1), date(2025, 8, 14)
    perturbed_df = history_df.selectExpr(
        "* EXCEPT (nav)", f"if(nav > 0 AND nav_date >= '{day}', 3, nav) nav"
    )
    before, after = (
        {
            row[:2]: row.estimated_nav
            for row in tracking.estimate_navs(nav_df, *other_dfs, cutoff).collect()
            if row[1] <= day
        }
        for nav_df in (history_df, perturbed_df)
    )
    assert before == pytest.approx(after) and all(
        0 < estimate < math.inf for estimate in before.values()
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Build three synthetic funds of three plans each, with injected errors, splits, payouts and a market crash."""
    rng = random.Random(5)
    days = [
        day
        for n in range(280)
        if (day := date(2024, 1, 1) + timedelta(days=n)).weekday() < 5
    ]
    market_returns = np.array([rng.gauss(0, 0.008) for _ in days])
    market_returns[120] = -0.12
    navs, scheme_rows = {}, []
    for fund in range(3):
        residual_returns = np.array([rng.gauss(0, 0.002) for _ in days])
        residual_returns[150] = -0.06 if fund == 2 else 0
        for plan, name in enumerate(
            ["Regular Plan - Growth", "DIRECT PLAN – GROWTH", "Payout"]
        ):
            navs[10 * fund + plan] = (50 + plan) * np.exp(
                np.cumsum((0.9 + fund / 10) * market_returns + residual_returns)
            )
            scheme_rows.append(
                (
                    len(scheme_rows),
                    10 * fund + plan,
                    f"House {fund} Growth Fund - {name}",
                )
            )
    true_growth = {
        code: 100 * (prices[-1] / prices[0] - 1) for code, prices in navs.items()
    }
    navs[0][40] *= 10
    navs[1][60] *= 0.96
    navs[2][80:] *= 0.97
    navs[10][90:] /= 10
    navs[11][30:45] = navs[11][29]
    navs[12][70] = 0
    nav_rows = [
        (code, day, f"{nav:.4f}") for code in navs for day, nav in zip(days, navs[code])
    ]
    index_rows = [
        (n, 1, day, level)
        for n, (day, level) in enumerate(
            zip(days, 1000 * np.exp(np.cumsum(market_returns)))
        )
    ]
    input_dfs = (
        make_df(
            spark,
            tables.NAV_HISTORY,
            "nav_id scheme_code nav_date nav",
            [(n, *row) for n, row in enumerate(nav_rows)],
        ),
        make_df(
            spark,
            tables.MAPPING,
            "scheme_code benchmark_id",
            [(code, 1) for code in navs],
        ),
        make_df(
            spark,
            tables.BENCHMARK_HISTORY,
            "history_id benchmark_id index_date index_value",
            index_rows,
        ),
        make_df(
            spark, tables.SCHEMES, "scheme_id scheme_code scheme_name", scheme_rows
        ),
    )
    return days, true_growth, input_dfs


def test_flags_injected_errors_but_not_splits_payouts_or_crashes(planted):
    days, _, input_dfs = planted
    scored_rows = price_events.score_anomalies(*input_dfs[:3]).collect()
    assert len(scored_rows) == input_dfs[0].count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    flagged = {
        (row.scheme_code, days.index(row.nav_date)): row.reason
        for row in scored_rows
        if row.reason
    }
    assert flagged == {
        (0, 40): "spike",
        (1, 60): "spike",
        (12, 70): "unusable",
        **{(11, day): "frozen" for day in range(30, 45)},
    }


def test_flags_bad_first_and_latest_navs_but_not_adjacent_rows(planted):
    days, _, (history_df, *other_dfs) = planted
    factor_sql = f"CASE nav_date WHEN DATE'{days[0]}' THEN 10 WHEN DATE'{days[-1]}' THEN 0.1 ELSE 1 END"
    history_df = history_df.withColumn(
        "nav",
        expr(f"CAST(nav * if(scheme_code = 21, {factor_sql}, 1) AS DECIMAL(10, 4))"),
    )
    flagged_df = price_events.score_anomalies(history_df, *other_dfs[:2]).where(
        "scheme_code = 21 AND score >= 0.5"
    )
    assert values(flagged_df, "nav_date reason") == [
        (days[0], "first_price"),
        (days[-1], "jump"),
    ]


def test_total_returns_adjust_only_for_persistent_plan_specific_drops(planted):
    days, true_growth, input_dfs = planted
    adjusted_rows = price_events.total_returns(*input_dfs).collect()
    events = {
        (row.scheme_code, days.index(row.nav_date), row.event): row.factor
        for row in adjusted_rows
        if row.event
    }
    assert events == pytest.approx(
        {(2, 80, "payout"): 1 / 0.97, (10, 90, "split"): 10}, rel=1e-3
    )
    final_growth = {
        row.scheme_code: row.total_growth_pct
        for row in adjusted_rows
        if row.nav_date == days[-1]
    }
    assert final_growth == pytest.approx(true_growth, abs=0.1)
