"""Definitions of the raw inputs and of the stored tables.

A *scheme* is one fund, its *NAV* the unit price on a day, an *AMC* or *company* its fund house, and a *benchmark*
a market index. Key uniqueness is not enforced: reruns leave duplicate keys, and the row with the higher id is newer.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

PRICE = "decimal(10,4)"

NAV_KEY = ["scheme_code", "nav_date"]
INDEX_KEY = ["benchmark_id", "index_date"]
DOWNLOAD = ["file_name", "fetched_at"]
PRICES = ["nav", "repurchase_price", "sale_price"]
PERCENTAGES = ["growth_from_start_pct", "day_return_pct"]
NAV_COLUMNS = [*NAV_KEY, *PRICES, "amc_code"]

# The daily feed does not identify a record's fund house, so its rows are stored under this code.
PLACEHOLDER_AMC = 0


@dataclass(frozen=True)
class Table:
    """A table's schema and file layout.

    ``optional`` columns are added when a job first writes them. ``id_column`` is generated for rows without an id.
    A table with a ``date_column`` is partitioned by year, clustered by month and then sorted by ``sort_by``.
    """

    name: str
    columns: dict[str, str]
    optional: dict[str, str] = field(default_factory=dict)
    id_column: str | None = None
    date_column: str | None = None
    sort_by: tuple[str, ...] = ()


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


FEED_LINES = Table(
    "feed_lines",
    {
        "file_name": "string",
        "fetched_at": "timestamp_ntz",
        "line_no": "bigint",
        "line_text": "string",
    },
)
ARCHIVE_LINES = Table(
    "archive_lines", {"file_name": "string", "line_no": "bigint", "line_text": "string"}
)
INDEX_BARS = Table(
    "index_bars",
    {
        "seq": "bigint",
        "ticker": "string",
        "bar_date": "string",
        "close_value": "double",
        "adj_close": "double",
    },
)
INDEX_QUOTES = Table(
    "index_quotes",
    {
        "quote_id": "bigint",
        "benchmark_name": "string",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
)

COMPANIES = Table(
    "mutual_fund_company",
    {"company_id": "bigint", "company_name": "string", "created_at": "timestamp_ntz"},
    id_column="company_id",
)
SCHEMES = Table(
    "mutual_fund_scheme",
    {
        "scheme_id": "bigint",
        "scheme_code": "bigint",
        "scheme_name": "string",
        "scheme_type": "string",
        "company_id": "bigint",
        "created_at": "timestamp_ntz",
    },
    id_column="scheme_id",
)
NAV_HISTORY = Table(
    "nav_history",
    {
        "nav_id": "bigint",
        "scheme_code": "bigint",
        "nav_date": "date",
        "nav": PRICE,
        "repurchase_price": PRICE,
        "sale_price": PRICE,
        "amc_code": "bigint",
        "created_at": "timestamp_ntz",
    },
    optional={
        "growth_from_start_pct": "double",
        "day_return_pct": "double",
        "scheme_name": "string",
    },
    id_column="nav_id",
    date_column="nav_date",
    sort_by=("scheme_code", "nav_date"),
)
CURRENT_NAV = replace(
    NAV_HISTORY, name="current_nav", optional=dict.fromkeys(PERCENTAGES, "double")
)
BENCHMARKS = Table(
    "benchmark_index",
    {
        "benchmark_id": "bigint",
        "benchmark_name": "string",
        "ticker": "string",
        "created_at": "timestamp_ntz",
    },
    id_column="benchmark_id",
)
BENCHMARK_HISTORY = Table(
    "benchmark_history",
    {
        "history_id": "bigint",
        "benchmark_id": "bigint",
        "index_date": "date",
        "index_value": "double",
        "created_at": "timestamp_ntz",
    },
    optional={"growth_from_start_pct": "double"},
    id_column="history_id",
)
MAPPING = Table(
    "scheme_benchmark_mapping", {"scheme_code": "bigint", "benchmark_id": "bigint"}
)
AUDIT = Table(
    "etl_audit",
    {
        "table_name": "string",
        "file_name": "string",
        "rows_inserted": "bigint",
        "load_timestamp": "timestamp_ntz",
    },
)

STORED_TABLES = (
    COMPANIES,
    SCHEMES,
    NAV_HISTORY,
    CURRENT_NAV,
    BENCHMARKS,
    BENCHMARK_HISTORY,
    MAPPING,
    AUDIT,
)

# Auxiliary tables maintained by jobs: progress tracking, and outputs for users and dashboards.
FINISHED_DOWNLOADS = Table("finished_downloads", {"fetched_at": "timestamp_ntz"})
PRICE_ANCHORS = Table(
    "price_anchors", {"scheme_code": "bigint", "nav_date": "date", "nav": PRICE}
)
UNREGISTERED_NAMES = Table(
    "unregistered_index_names", {"benchmark_name": "string", "polled_days": "bigint"}
)
LOADED_FILES = Table(
    "loaded_archive_files",
    {
        "file_name": "string",
        "amc_code": "bigint",
        "loaded": "bigint",
        "skipped": "bigint",
        "load_timestamp": "timestamp_ntz",
    },
)
QUARANTINE = Table(
    "quarantined_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "reason": "string",
        "line_text": "string",
    },
)
CHARTS = Table(
    "comparison_charts",
    {
        "scheme_code": "bigint",
        "scheme_name": "string",
        "benchmark_name": "string",
        "point_dates": "array<date>",
        "fund_line": "array<double>",
        "benchmark_line": "array<double>",
    },
)

# Tables maintained by streaming jobs.
_VERSIONED_NAV = {
    "scheme_code": "bigint",
    "nav_date": "date",
    "nav": PRICE,
    "fetched_at": "timestamp_ntz",
    "line_no": "bigint",
}
_LAST_CHANGE = {
    "scheme_code": "bigint",
    "nav_date": "date",
    "nav": PRICE,
    "previous_date": "date",
    "previous_nav": PRICE,
    "change_pct": "double",
}
INGESTED_NAVS = Table(
    "ingested_navs",
    _VERSIONED_NAV | dict.fromkeys(PRICES, PRICE),
    date_column="nav_date",
    sort_by=("nav_date", "scheme_code"),
)
NAV_BOARD = Table(
    "nav_board", _LAST_CHANGE | {"versions": f"array<struct<{to_ddl(_VERSIONED_NAV)}>>"}
)
LAST_STORED_PRICES = Table("last_stored_prices", _LAST_CHANGE)
DISTINCT_NAVS = Table(
    "distinct_navs",
    {"scheme_code": "bigint", "nav_date": "date", **dict.fromkeys(PRICES, PRICE)},
)
MOVE_ALERTS = Table(
    "move_alerts",
    {
        "fetched_at": "timestamp_ntz",
        "line_no": "bigint",
        "scheme_code": "bigint",
        "nav_date": "date",
        "nav": PRICE,
        "base_date": "date",
        "base_nav": PRICE,
        "move_pct": "double",
    },
)
QUOTE_BARS = Table(
    "quote_bars",
    {
        "benchmark_name": "string",
        "hour_start": "timestamp_ntz",
        "polls": "bigint",
        "failed_polls": "bigint",
        **dict.fromkeys(
            ["open_value", "high_value", "low_value", "close_value"], "double"
        ),
        "bar_date": "date",
    },
    date_column="bar_date",
    sort_by=("hour_start",),
)
LIVE_NAVS = Table(
    "live_navs",
    _VERSIONED_NAV,
    date_column="nav_date",
    sort_by=("nav_date", "scheme_code"),
)
LIVE_QUOTES = Table(
    "live_quotes",
    {
        "benchmark_name": "string",
        "index_date": "date",
        "index_value": "double",
        "fetched_at": "timestamp_ntz",
        "quote_id": "bigint",
    },
    date_column="index_date",
    sort_by=("index_date",),
)
LIVE_COMPARISON = Table(
    "live_comparison",
    {
        "scheme_code": "bigint",
        "nav_date": "date",
        "benchmark_id": "bigint",
        "nav": PRICE,
        "index_value": "double",
    },
    date_column="nav_date",
    sort_by=("nav_date", "scheme_code"),
)
