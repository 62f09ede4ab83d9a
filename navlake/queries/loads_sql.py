"""DuckDB reference SQL for the tables written by the load jobs."""

from navlake.queries import shared_sql as sql

_MAIN_INDICES = "(FROM (VALUES (1, 'NIFTY 50', '^NSEI'), (2, 'BSE Sensex', '^BSESN')) t(place, benchmark_name, ticker))"
_BARS_IN_RANGE = f"(FROM {sql.CLEAN_BARS} WHERE index_date >= DATE '2015-01-01' AND index_date < {sql.RUN_DATE})"

DAILY_REFRESH = f"""
WITH records AS MATERIALIZED {sql.quoted_records(sql.LATEST_LINES)},
history AS MATERIALIZED {sql.merged("nav_history", "records", keep_amc=False)},
target AS (
    SELECT coalesce(max(nav_date), {sql.RUN_DATE}) FROM {sql.merged("current_nav", "records", keep_amc=False)}),
figures AS (SELECT * EXCLUDE (nav) FROM {sql.nav_returns("history")} WHERE nav_date = (FROM target))
SELECT * EXCLUDE (nav_id) FROM history LEFT JOIN figures USING (scheme_code, nav_date)"""

DAILY_REFRESH_INDEX_LEVEL = f"""
WITH target AS (
    SELECT coalesce(max(nav_date), {sql.RUN_DATE})
    FROM (SELECT nav_date FROM current_nav UNION ALL SELECT nav_date FROM {sql.quoted_records(sql.LATEST_LINES)})),
latest_quote AS (
    SELECT benchmark_id, (FROM target) AS index_date, index_value
    FROM benchmark_index LEFT JOIN {sql.dedupe_keep_last(sql.POLLS, "benchmark_name", "fetched_at, quote_id")}
    USING (benchmark_name) WHERE benchmark_name = 'NIFTY 50')
SELECT benchmark_id, index_date, index_value, if(is_merged, growth_from_start_pct, NULL) AS growth_from_start_pct
FROM {sql.index_growth(sql.merged_levels("(FROM latest_quote)"))}"""

DAILY_COMPARE = f"""
WITH history AS (
    SELECT {sql.NAV_COLUMNS} FROM nav_history
    UNION ALL SELECT {sql.NAV_COLUMNS}
    FROM {sql.merged("current_nav", sql.strict_records(sql.plain_fields(sql.LATEST_LINES)), keep_amc=True)}
    WHERE nav_date = {sql.RUN_DATE}),
latest_quote AS (
    SELECT benchmark_id, {sql.RUN_DATE} AS index_date, index_value
    FROM benchmark_index LEFT JOIN {sql.dedupe_keep_last(sql.POLLS, "benchmark_name", "fetched_at, quote_id")}
    USING (benchmark_name) WHERE benchmark_name = 'NIFTY 50'),
levels AS {sql.merged_levels("(FROM latest_quote)")}
SELECT scheme_name, nav_date, nav, index_value
FROM {sql.trailing_month("history", "mutual_fund_scheme", "scheme_benchmark_mapping", "levels")}"""

PROMOTE_CURRENT_TO_HISTORY = f"""
SELECT {sql.NAV_COLUMNS} FROM nav_history
UNION ALL SELECT {sql.NAV_COLUMNS} FROM current_nav WHERE nav_date = {sql.RUN_DATE}"""

LOAD_CURRENT_NAV = f"""
WITH records AS MATERIALIZED {sql.six_field_records(sql.LATEST_LINES)}
SELECT {sql.NAV_COLUMNS} FROM current_nav WHERE nav_date <> {sql.RUN_DATE} OR NOT EXISTS (FROM records)
UNION ALL SELECT scheme_code, nav_date, nav, NULL, NULL, NULL FROM records"""

BACKFILL_RECENT = f"SELECT {sql.NAV_COLUMNS} FROM {sql.BACKFILLED_HISTORY}"

RELOAD_SNAPSHOTS = f"""
WITH records AS MATERIALIZED {sql.SNAPSHOT_RECORDS}
SELECT {sql.NAV_COLUMNS} FROM nav_history ANTI JOIN records USING (nav_date)
UNION ALL SELECT {sql.NAV_COLUMNS} FROM records"""

AUDIT_DAILY_RUNS = f"""
WITH delivered AS (SELECT DISTINCT fetched_at, scheme_code, nav_date FROM {sql.quoted_records(sql.DAILY_LINES)}),
touched AS (
    SELECT fetched_at FROM delivered LEFT JOIN nav_history USING (scheme_code, nav_date)
    UNION ALL SELECT fetched_at FROM delivered LEFT JOIN current_nav USING (scheme_code, nav_date))
SELECT * FROM etl_audit
UNION ALL
SELECT 'current_nav + nav_history + benchmark_history', 'AMFI/NSE daily',
       (SELECT count(*) FROM touched WHERE fetched_at = run.fetched_at), fetched_at
FROM (SELECT DISTINCT fetched_at FROM {sql.DAILY_LINES}) run"""

LOAD_MASTER = f"SELECT * FROM {sql.LISTED_SCHEMES}"

MAP_SCHEMES = f"""
WITH proposed AS {sql.proposed_mappings("mutual_fund_scheme", "benchmark_index")}
SELECT scheme_code, coalesce(p.benchmark_id, m.benchmark_id) AS benchmark_id
FROM scheme_benchmark_mapping m FULL JOIN proposed p USING (scheme_code)"""

LOAD_BENCHMARKS = f"""
WITH registered AS (
    SELECT coalesce(benchmark_id, (SELECT coalesce(max(benchmark_id), 0) FROM benchmark_index)
                    + row_number() OVER (PARTITION BY benchmark_id ORDER BY place)) AS benchmark_id,
           benchmark_name, m.ticker
    FROM {_MAIN_INDICES} m LEFT JOIN benchmark_index USING (benchmark_name)),
registry AS (
    SELECT benchmark_id, benchmark_name, ticker FROM benchmark_index ANTI JOIN registered USING (benchmark_id)
    UNION ALL FROM registered)
SELECT benchmark_id, index_date, benchmark_name, ticker, index_value
FROM {sql.merged_levels(f"(FROM {_BARS_IN_RANGE} JOIN registered USING (ticker))")}
LEFT JOIN registry USING (benchmark_id)"""

UPSERT_INDEX_QUOTES = f"""
WITH closing AS (
    SELECT benchmark_id, index_date, index_value
    FROM {sql.dedupe_keep_last(sql.POLLS, "benchmark_name, index_date", "fetched_at, quote_id")}
    JOIN benchmark_index USING (benchmark_name))
SELECT benchmark_id, index_date, index_value, if(is_merged, growth_from_start_pct, NULL) AS growth_from_start_pct
FROM {sql.index_growth(sql.merged_levels("(FROM closing)"))}"""

RELOAD_ARCHIVE = f"SELECT {sql.NAV_COLUMNS} FROM {sql.ARCHIVE_RECORDS}"

SEND_ARCHIVE_TO_DATABASE = (
    f"SELECT {sql.NAV_COLUMNS}, scheme_name FROM {sql.WEEKLY_RECORDS}"
)

APPEND_ARCHIVE_WEEKLY = f"{SEND_ARCHIVE_TO_DATABASE} UNION ALL SELECT {sql.NAV_COLUMNS}, NULL FROM nav_history"

RESUME_ARCHIVE_LOAD = f"""
SELECT {sql.NAV_COLUMNS}, scheme_name FROM {sql.ARCHIVE_RECORDS}
UNION ALL SELECT {sql.NAV_COLUMNS}, NULL FROM nav_history"""

INSERT_MISSING_HISTORY = f"""
SELECT (SELECT coalesce(max(nav_id), 0) FROM nav_history) + row_number() OVER (ORDER BY nav_date, scheme_code)
       AS nav_id, {sql.NAV_COLUMNS}
FROM {sql.DEDUPED_ARCHIVE_RECORDS} ANTI JOIN nav_history USING (scheme_code, nav_date)"""

INITIAL_LOAD = f"""
WITH listed AS MATERIALIZED {sql.LISTED_SCHEMES},
registry AS (SELECT place::BIGINT AS benchmark_id, benchmark_name, ticker FROM {_MAIN_INDICES}),
levels AS (FROM {_BARS_IN_RANGE} JOIN registry USING (ticker))
SELECT * FROM {sql.trailing_month(sql.ARCHIVE_RECORDS, "listed", sql.proposed_mappings("listed", "registry"), "levels")}
"""
