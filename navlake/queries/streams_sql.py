"""DuckDB reference SQL for the expected contents of the streaming sink tables after all input is processed."""

from navlake.queries import shared_sql as sql

_QUOTED_RECORDS = sql.quoted_records(sql.DAILY_LINES)

STREAM_INGEST_FEEDS = f"SELECT {sql.NAV_COLUMNS} FROM {sql.merged('nav_history', _QUOTED_RECORDS, keep_amc=False)}"

STREAM_ARCHIVE_FILES = f"""
SELECT amc_code, date_trunc('month', nav_date)::DATE AS month_start, count(*) AS records, count(nav) AS priced_records,
       sum(nav)::DECIMAL(20,4) AS nav_sum
FROM {sql.ARCHIVE_RECORDS} GROUP BY ALL"""

STREAM_LATEST_NAV = f"""
SELECT scheme_code, nav_date, nav, lag(nav_date) OVER days AS previous_date, lag(nav) OVER days AS previous_nav,
       (nav / previous_nav - 1) * 100 AS change_pct
FROM {sql.dedupe_keep_last(f"(FROM {_QUOTED_RECORDS} WHERE nav > 0)", "scheme_code, nav_date", "fetched_at, line_no")}
{sql.SCHEME_WINDOW} QUALIFY lead(nav) OVER days IS NULL"""

STREAM_DISTINCT_NAVS = f"""
SELECT DISTINCT scheme_code, nav_date, {sql.PRICES} FROM {sql.strict_records(sql.plain_fields(sql.DAILY_LINES))}"""

STREAM_MOVE_ALERTS = f"""
SELECT fetched_at, line_no, r.scheme_code, r.nav_date, r.nav, s.nav_date AS base_date, s.nav AS base_nav,
       (r.nav / s.nav - 1) * 100 AS move_pct
FROM {sql.strict_records(sql.plain_fields(sql.DAILY_LINES))} r
ASOF JOIN {sql.PRICE_SERIES} s ON r.scheme_code = s.scheme_code AND r.nav_date > s.nav_date
WHERE abs(r.nav - s.nav) > 0.02 * s.nav"""

STREAM_QUOTE_BARS = f"""
SELECT benchmark_name, date_trunc('hour', fetched_at) AS hour_start, count(*) AS polls,
       count(*) - count(index_value) AS failed_polls,
       first(index_value ORDER BY fetched_at, quote_id) FILTER (index_value IS NOT NULL) AS open_value,
       max(index_value) AS high_value, min(index_value) AS low_value,
       last(index_value ORDER BY fetched_at, quote_id) FILTER (index_value IS NOT NULL) AS close_value
FROM {sql.POLLS} GROUP BY ALL"""

STREAM_FUND_VS_BENCHMARK = f"""
WITH good_polls AS (FROM {sql.POLLS} WHERE index_value IS NOT NULL)
SELECT scheme_code, nav_date, benchmark_id, nav, index_value
FROM {sql.dedupe_keep_last(_QUOTED_RECORDS, "scheme_code, nav_date", "fetched_at, line_no")}
JOIN {sql.SCHEME_BENCHMARKS} USING (scheme_code) JOIN benchmark_index b USING (benchmark_id)
JOIN {sql.dedupe_keep_last("good_polls", "benchmark_name, index_date", "fetched_at, quote_id")} q
ON q.benchmark_name = b.benchmark_name AND q.index_date = nav_date"""
