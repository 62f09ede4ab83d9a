"""Bootstrap a store from raw inputs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from navlake.analytics.quality import table_row_counts
from navlake.errors import EmptyInputError
from navlake.operators.merge import union_batches
from navlake.plans.archive import reload_archive
from navlake.plans.benchmarks import load_benchmarks
from navlake.plans.daily import stored_comparison
from navlake.plans.master import load_master, map_schemes
from navlake.session import run_concurrently
from navlake.sources.store import Store
from navlake.sources.text import LineSource
from navlake.tables import (
    BENCHMARK_HISTORY,
    BENCHMARKS,
    MAPPING,
    NAV_HISTORY,
    STORED_TABLES,
)

log = logging.getLogger(__name__)


def _load_or_skip_empty(load: Callable[..., object], *arguments: object) -> None:
    try:
        log.info("%s", load(*arguments))
    except EmptyInputError as exc:
        log.warning("%s", exc)


def initial_load(
    store: Store,
    run_date: date,
    feed: LineSource,
    archive: LineSource,
    bars: str | DataFrame,
) -> list[Row]:
    """Create all stored tables, load master data, indices and history, and then map schemes to benchmarks.

    An input without records leaves its tables empty. Returns each table's row count and whether it is empty.
    """
    with store.publish():
        for table in STORED_TABLES:
            store.create(table)
        tasks = [
            partial(_load_or_skip_empty, load_master, store, feed),
            partial(_load_or_skip_empty, load_benchmarks, store, run_date, bars),
            partial(_load_or_skip_empty, reload_archive, store, archive),
        ]
        run_concurrently(store.spark, tasks)
        log.info("%s", map_schemes(store))
    return table_row_counts(
        {table.name: store.read(table) for table in STORED_TABLES}
    ).collect()


def benchmark_readiness(store: Store, run_date: date) -> DataFrame:
    """Count the mapped schemes, NAV rows, index levels and comparison rows for each benchmark."""
    mapping = store.read(MAPPING)
    metric_sources = {
        "mapped_schemes": mapping,
        "nav_rows": store.read(NAV_HISTORY).join(mapping.distinct(), "scheme_code"),
        "index_rows": store.read(BENCHMARK_HISTORY),
        "comparison_rows": stored_comparison(store, run_date),
    }
    counts = (
        df.groupBy("benchmark_id").agg(count("*").alias(name))
        for name, df in metric_sources.items()
    )
    benchmark_counts = store.read(BENCHMARKS).join(
        union_batches(*counts), "benchmark_id", "left"
    )
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in metric_sources)
    return benchmark_counts.groupBy("benchmark_name", "benchmark_id").agg(*totals)
