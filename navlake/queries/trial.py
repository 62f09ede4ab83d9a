"""Helpers for running a job on a scratch store without modifying the source data directory."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from navlake.errors import InputRefused
from navlake.operators import feeds
from navlake.operators.skew import ensure_min_parallelism
from navlake.session import new_scratch_path
from navlake.sources.parquet import scan_table
from navlake.sources.store import Store
from navlake.tables import ARCHIVE_LINES, FEED_LINES, Table

log = logging.getLogger(__name__)

# Default as-of date for queries.
RUN_DATE = date(2025, 8, 20)


def create_scratch_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a scratch store seeded with only the given ``tables`` from ``data_dir``."""
    return Store(spark, new_scratch_path(spark, "store")).adopt(data_dir, tables)


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of all archive files."""
    return ensure_min_parallelism(scan_table(spark, data_dir, ARCHIVE_LINES))


def read_daily_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of all daily feed downloads."""
    return feeds.filter_daily_downloads(scan_table(spark, data_dir, FEED_LINES))


def read_latest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the latest daily feed download."""
    return feeds.filter_latest_downloads(scan_table(spark, data_dir, FEED_LINES))


@contextmanager
def refusal_logged() -> Iterator[None]:
    """Log and suppress ``InputRefused`` so that the query can still return the table as the job left it."""
    try:
        yield
    except InputRefused as exc:
        log.error("%s", exc)
