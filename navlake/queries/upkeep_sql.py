"""DuckDB SQL for the results of the data quality checks, repairs and backups."""

from navlake.queries import shared_sql as sql
from navlake.tables import STORED_TABLES

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty FROM {table.name}"
    for table in STORED_TABLES
)

RECORDS_PER_DATE = """
SELECT nav_date, count(*) AS records, count(DISTINCT scheme_code) AS schemes, count(DISTINCT amc_code) AS amcs
FROM nav_history GROUP BY ROLLUP (nav_date)"""

LATEST_NAV_DATE = (
    f"SELECT coalesce(max(nav_date), {sql.RUN_DATE}) AS target_date FROM current_nav"
)


def _count_violations(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def _count_orphans(column: str, table: str) -> str:
    return _count_violations(
        f"NOT EXISTS (FROM {table} known WHERE known.{column} = t.{column})"
    )


_SAME_KEY_SUBQUERY = (
    "FROM stored s WHERE s.scheme_code = t.scheme_code AND s.nav_date = t.nav_date"
)
_INTEGRITY_CHECKS = (
    (
        "history_repeated_key",
        "nav_history",
        "count(*) - count(DISTINCT (scheme_code, nav_date))",
    ),
    ("history_bad_nav", "nav_history", _count_violations("nav IS NULL OR nav <= 0")),
    (
        "history_crossed_prices",
        "nav_history",
        _count_violations("repurchase_price > sale_price"),
    ),
    (
        "history_future_date",
        "nav_history",
        _count_violations(f"nav_date > {sql.RUN_DATE}"),
    ),
    (
        "history_unknown_scheme",
        "nav_history",
        _count_orphans("scheme_code", "mutual_fund_scheme"),
    ),
    (
        "current_not_in_history",
        "current_nav",
        _count_violations(f"NOT EXISTS ({_SAME_KEY_SUBQUERY})"),
    ),
    (
        "current_differs",
        "current_nav",
        _count_violations(
            f"EXISTS ({_SAME_KEY_SUBQUERY} AND s.nav IS DISTINCT FROM t.nav)"
        ),
    ),
    (
        "scheme_repeated_code",
        "mutual_fund_scheme",
        "count(*) - count(DISTINCT scheme_code)",
    ),
    (
        "scheme_without_company",
        "mutual_fund_scheme",
        _count_orphans("company_id", "mutual_fund_company"),
    ),
    (
        "mapping_repeated_code",
        "scheme_benchmark_mapping",
        "count(*) - count(DISTINCT scheme_code)",
    ),
    (
        "mapping_unknown_scheme",
        "scheme_benchmark_mapping",
        _count_orphans("scheme_code", "mutual_fund_scheme"),
    ),
    (
        "mapping_unknown_benchmark",
        "scheme_benchmark_mapping",
        _count_orphans("benchmark_id", "benchmark_index"),
    ),
)
INTEGRITY_REPORT = f"WITH stored AS {sql.dedupe_navs('nav_history')} " + " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS rows_checked, {violations} AS violations FROM {table} t"
    for name, table, violations in _INTEGRITY_CHECKS
)

RECONCILE_ARCHIVE_HISTORY = f"""
WITH archived AS MATERIALIZED {sql.DEDUPED_ARCHIVE_RECORDS},
spans AS (SELECT scheme_code, min(nav_date) AS first_date, max(nav_date) AS last_date FROM archived GROUP BY ALL),
stored AS (
    FROM {sql.dedupe_navs("nav_history")} JOIN spans USING (scheme_code) WHERE nav_date BETWEEN first_date AND last_date)
SELECT scheme_code, nav_date,
       CASE WHEN h.nav_id IS NULL THEN 'missing_in_history' WHEN a.line_no IS NULL THEN 'missing_in_archive'
            WHEN a.nav IS DISTINCT FROM h.nav THEN 'nav_differs' END AS status,
       a.nav AS archive_nav, h.nav AS history_nav
FROM archived a FULL JOIN stored h USING (scheme_code, nav_date) WHERE status IS NOT NULL"""

SCHEME_MASTER_CHANGES = f"""
SELECT scheme_code,
       CASE WHEN o.scheme_id IS NULL THEN 'added' WHEN n.scheme_id IS NULL THEN 'removed' ELSE 'changed' END
       AS change_kind,
       o.scheme_name AS old_name, n.scheme_name AS new_name, o.scheme_type AS old_type, n.scheme_type AS new_type,
       o.company_name AS old_company, n.company_name AS new_company
FROM (FROM {sql.LATEST_SCHEMES} LEFT JOIN mutual_fund_company USING (company_id)) o
FULL JOIN {sql.dedupe_keep_last(sql.LISTED_SCHEMES, "scheme_code", "scheme_id")} n USING (scheme_code)
WHERE old_name IS DISTINCT FROM new_name OR old_type IS DISTINCT FROM new_type
   OR old_company IS DISTINCT FROM new_company"""

NAV_GAPS = f"""
WITH trading AS (SELECT index_date FROM {sql.INDEX_LEVELS} GROUP BY ALL HAVING count(DISTINCT benchmark_id) >= 2),
steps AS (SELECT scheme_code, nav_date, lag(nav_date) OVER days AS previous FROM {sql.PRICE_SERIES} {sql.SCHEME_WINDOW})
SELECT scheme_code, min(index_date) AS gap_start, max(index_date) AS gap_end, count(*) AS missing_days
FROM steps JOIN trading ON index_date > previous AND index_date < nav_date GROUP BY scheme_code, nav_date"""


def _exceeds_jump_threshold(left: str, right: str) -> str:
    return f"({left} > 1.25 * {right} OR {right} > 1.25 * {left})"


NAV_JUMPS = f"""
SELECT scheme_code, nav_date, nav, previous_nav, next_nav,
       CASE WHEN NOT {_exceeds_jump_threshold("nav", "earlier_nav")} THEN 'recovery' WHEN next_nav IS NULL THEN 'unconfirmed'
            WHEN NOT {_exceeds_jump_threshold("next_nav", "previous_nav")} THEN 'spike' ELSE 'shift' END AS kind
FROM (SELECT *, lag(nav, 2) OVER days AS earlier_nav, lag(nav) OVER days AS previous_nav,
             lead(nav) OVER days AS next_nav
      FROM {sql.PRICE_SERIES} {sql.SCHEME_WINDOW})
WHERE {_exceeds_jump_threshold("nav", "previous_nav")}"""

FROZEN_PRICES = f"""
SELECT scheme_code, nav, min(nav_date) AS first_date, max(nav_date) AS last_date, count(*) AS priced_days,
       max(nav_date) = max(final_date) AS is_ongoing
FROM (SELECT *, max(nav_date) OVER (PARTITION BY scheme_code) AS final_date,
             row_number() OVER days - row_number() OVER (PARTITION BY scheme_code, nav ORDER BY nav_date) AS run
      FROM {sql.PRICE_SERIES} {sql.SCHEME_WINDOW})
GROUP BY scheme_code, nav, run HAVING count(*) >= 5"""

AUDIT_DAILY_SUMMARY = """
WITH runs AS (
    SELECT table_name, load_timestamp::DATE AS run_date, count(*) AS runs,
           count(*) FILTER (coalesce(rows_inserted, 0) = 0) AS empty_runs,
           coalesce(sum(rows_inserted), 0)::BIGINT AS total_rows
    FROM etl_audit GROUP BY ALL),
calendar AS (
    SELECT table_name, unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM runs GROUP BY table_name)
SELECT * FROM runs UNION ALL SELECT *, 0, 0, 0 FROM calendar ANTI JOIN runs USING (table_name, run_date)"""

FILL_LATEST_RETURNS = f"""
WITH figures AS (SELECT * EXCLUDE (nav) FROM {sql.nav_returns("nav_history")} WHERE nav_date = ({LATEST_NAV_DATE}))
SELECT nav_id, scheme_code, nav_date, nav, growth_from_start_pct, day_return_pct
FROM current_nav LEFT JOIN figures USING (scheme_code, nav_date)"""

REPAIR_RETURNS_AFTER_BACKFILL = f"""
SELECT scheme_code, nav_date, o.day_return_pct IS NULL AS is_new, o.growth_from_start_pct AS old_growth_pct,
       o.day_return_pct AS old_day_return_pct, n.growth_from_start_pct, n.day_return_pct
FROM {sql.nav_returns(sql.BACKFILLED_HISTORY)} n LEFT JOIN {sql.nav_returns("nav_history")} o
USING (scheme_code, nav_date)
WHERE o.growth_from_start_pct IS DISTINCT FROM n.growth_from_start_pct
   OR o.day_return_pct IS DISTINCT FROM n.day_return_pct"""

DEDUPE_NAV_HISTORY = f"""
SELECT nav_id, {sql.NAV_COLUMNS}, versions, conflicting
FROM {sql.dedupe_navs("nav_history")} JOIN (
    SELECT scheme_code, nav_date, count(*) AS versions, count(DISTINCT coalesce(nav::TEXT, '')) > 1 AS conflicting
    FROM nav_history GROUP BY ALL) USING (scheme_code, nav_date)"""

RESTORE_AMC_CODES = """
SELECT nav_id, scheme_code, nav_date,
       coalesce(last_value(nullif(amc_code, 0) IGNORE NULLS) OVER (scheme ROWS UNBOUNDED PRECEDING),
                first_value(nullif(amc_code, 0) IGNORE NULLS)
                OVER (scheme ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS restored_amc_code
FROM nav_history WINDOW scheme AS (PARTITION BY scheme_code ORDER BY nav_date, nav_id)
QUALIFY coalesce(amc_code, 0) = 0"""

LOAD_DELAYS = f"""
SELECT house AS amc_code, date_trunc('month', nav_date)::DATE AS month_start, count(*) AS prices,
       count(*) FILTER (delay > 3) AS late_prices, avg(delay) AS mean_delay_days, max(delay)::INT AS longest_delay_days
FROM (SELECT nav_date, created_at::DATE - nav_date AS delay, coalesce(nullif(amc_code, 0), restored_amc_code) AS house
      FROM {sql.dedupe_keep_last("nav_history", "scheme_code, nav_date", "-nav_id")} NATURAL LEFT JOIN ({RESTORE_AMC_CODES}))
GROUP BY ALL"""

ROLL_OVER_CURRENT_NAV = f"""
SELECT 'current_nav' AS table_name, {sql.NAV_COLUMNS}
FROM {sql.dedupe_keep_last("current_nav", "scheme_code", "nav_date, nav_id")}
UNION ALL SELECT 'nav_history', {sql.NAV_COLUMNS} FROM nav_history
UNION ALL SELECT 'nav_history', {sql.NAV_COLUMNS}
FROM {sql.dedupe_navs("current_nav")} ANTI JOIN nav_history USING (scheme_code, nav_date)"""

QUARANTINE_ARCHIVE_LINES = f"""
SELECT file_name, line_no,
       CASE WHEN amc_code IS NULL THEN 'bad_file_name' WHEN len(f) < 8 THEN 'too_few_fields'
            WHEN scheme_code IS NULL THEN 'bad_code' WHEN nav_date IS NULL THEN 'bad_date' ELSE 'bad_price' END
       AS reason, line_text
FROM {sql.parse_typed_fields(sql.plain_fields(sql.NAMED_ARCHIVE_LINES))} ANTI JOIN {sql.ARCHIVE_RECORDS} USING (file_name, line_no)
WHERE len(f) > 1 AND lower(f[1]) <> 'scheme code'"""

EXPORT_TABLES = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, '{','.join(table.columns)}' AS header, count(*) AS row_count"
    f" FROM {table.name}"
    for table in STORED_TABLES
)

RESTORE_BACKUP = """
SELECT scheme_id, scheme_code, nullif(scheme_name, '') AS scheme_name, nullif(scheme_type, '') AS scheme_type,
       company_id, s.created_at, count(nav_id) AS history_rows, sum(nav)::DECIMAL(20,4) AS nav_sum
FROM mutual_fund_scheme s LEFT JOIN nav_history USING (scheme_code) GROUP BY ALL"""
