"""Queries that fit a model. They have no reference SQL, so tests check their accuracy instead."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from navlake.analytics import name_model, price_events, profiles, tracking
from navlake.functions.dates import months_before
from navlake.queries.trial import RUN_DATE
from navlake.sources.parquet import scan_table, scan_tables
from navlake.tables import BENCHMARK_HISTORY, MAPPING, NAV_HISTORY, SCHEMES


def _load_return_profiles(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    return profiles.return_profiles(scan_table(spark, data_dir, NAV_HISTORY), run_date)


def approx_similar_funds(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find each fund's five approximate nearest neighbours by its last twelve monthly returns."""
    return profiles.similar_funds(_load_return_profiles(spark, data_dir, run_date))


def cluster_funds(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Cluster funds into eight peer groups by return profile, regardless of name."""
    return profiles.cluster_funds(_load_return_profiles(spark, data_dir, run_date))


def return_factors(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Extract the top three factors explaining the variance in monthly returns across funds."""
    return profiles.return_factors(
        _load_return_profiles(spark, data_dir, run_date),
        profiles.profile_months(run_date),
    )


def blended_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the blend of indices that best tracks each fund."""
    return tracking.blended_benchmarks(
        *scan_tables(spark, data_dir, NAV_HISTORY, BENCHMARK_HISTORY)
    )


def learn_benchmark_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each scheme's benchmark with a model trained on the names of manually mapped schemes."""
    return name_model.predict_benchmarks(
        *scan_tables(spark, data_dir, SCHEMES, MAPPING)
    )


def estimate_nav_from_index(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each NAV since the start of last month with its index-based estimate, trained on earlier data."""
    tables = scan_tables(spark, data_dir, NAV_HISTORY, MAPPING, BENCHMARK_HISTORY)
    return tracking.estimate_navs(
        *tables, cutoff=months_before(run_date.replace(day=1), 1)
    )


def score_nav_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each published price, based on the fund's index and peers."""
    return price_events.score_anomalies(
        *scan_tables(spark, data_dir, NAV_HISTORY, MAPPING, BENCHMARK_HISTORY)
    )


def infer_total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price with any inferred split or payout, and growth restated as total return."""
    return price_events.total_returns(
        *scan_tables(spark, data_dir, NAV_HISTORY, MAPPING, BENCHMARK_HISTORY, SCHEMES)
    )
