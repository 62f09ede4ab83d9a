"""DuckDB reference SQL for the benchmark queries."""

from navlake.queries import shared_sql as sql

FUND_VS_BENCHMARK = f"""
SELECT scheme_name, nav_date, nav, index_value
FROM {sql.trailing_month("nav_history", "mutual_fund_scheme", "scheme_benchmark_mapping", "benchmark_history")}"""

PREVIEW_COMPARISON = f"{FUND_VS_BENCHMARK} ORDER BY ALL NULLS FIRST LIMIT 10"

BENCHMARK_GROWTH = f"""
SELECT benchmark_id, index_date, index_value, growth_from_start_pct FROM {sql.index_growth("benchmark_history")}"""

GROWTH_COMPARISON = f"""
SELECT scheme_code, scheme_name, nav_date, f.growth_from_start_pct AS fund_growth_pct,
       b.growth_from_start_pct AS benchmark_growth_pct
FROM {sql.nav_returns("nav_history")} f JOIN mutual_fund_scheme USING (scheme_code)
JOIN scheme_benchmark_mapping m USING (scheme_code)
JOIN ({BENCHMARK_GROWTH}) b ON b.benchmark_id = m.benchmark_id AND b.index_date = f.nav_date"""

GROWTH_FROM_CHOSEN_START = f"""
WITH funds AS (
    SELECT *, min(nav_date) OVER (PARTITION BY scheme_code) AS fund_base_date
    FROM {sql.nav_returns("(FROM nav_history WHERE nav_date >= DATE '2024-08-20')")}),
levels AS (
    SELECT *, min(index_date) OVER (PARTITION BY benchmark_id) AS benchmark_base_date
    FROM {sql.index_growth("(FROM benchmark_history WHERE index_date >= DATE '2024-08-20')")})
SELECT scheme_code, scheme_name, m.benchmark_id, nav_date, fund_base_date, benchmark_base_date,
       f.growth_from_start_pct AS fund_growth_pct, b.growth_from_start_pct AS benchmark_growth_pct
FROM funds f JOIN mutual_fund_scheme USING (scheme_code) JOIN scheme_benchmark_mapping m USING (scheme_code)
JOIN levels b ON b.benchmark_id = m.benchmark_id AND b.index_date = f.nav_date"""

COMPARISON_DROPOUTS = f"""
WITH index_days AS (
    SELECT scheme_code, list(index_date) AS days
    FROM scheme_benchmark_mapping JOIN benchmark_history USING (benchmark_id) GROUP BY ALL)
SELECT scheme_code,
       CASE WHEN scheme_code NOT IN (SELECT scheme_code FROM mutual_fund_scheme) THEN 'unlisted'
            WHEN scheme_code NOT IN (SELECT scheme_code FROM scheme_benchmark_mapping) THEN 'unmapped'
            WHEN days IS NULL THEN 'no_index_history' WHEN nav_date > list_max(days) THEN 'index_behind'
            WHEN NOT list_contains(days, nav_date) THEN 'index_day_missing' END AS reason,
       count(*) AS lost_rows, min(nav_date) AS first_date, max(nav_date) AS last_date
FROM nav_history LEFT JOIN index_days USING (scheme_code)
WHERE nav_date >= {sql.RUN_DATE} - INTERVAL 1 MONTH GROUP BY 1, 2 HAVING reason IS NOT NULL"""

REBASED_COMPARISON = f"""
SELECT scheme_code, nav_date, s.benchmark_id, index_date,
       (nav / first_value(nav) OVER days - 1) * 100 AS fund_growth_pct,
       (index_value / first_value(index_value) OVER days - 1) * 100 AS benchmark_growth_pct
FROM (FROM {sql.PRICE_SERIES} JOIN {sql.SCHEME_BENCHMARKS} USING (scheme_code)) s
ASOF JOIN {sql.INDEX_LEVELS} l ON l.benchmark_id = s.benchmark_id AND s.nav_date >= l.index_date
{sql.SCHEME_WINDOW}"""

PUBLISH_COMPARISON_CHARTS = f"""
SELECT scheme_code, scheme_name, benchmark_name, list(nav_date ORDER BY nav_date) AS point_dates,
       list(fund_growth_pct ORDER BY nav_date) AS fund_line,
       list(benchmark_growth_pct ORDER BY nav_date) AS benchmark_line
FROM {sql.dedupe_keep_last(f"({REBASED_COMPARISON})", "scheme_code, date_trunc('week', nav_date)", "nav_date")}
LEFT JOIN {sql.LATEST_SCHEMES} USING (scheme_code) LEFT JOIN benchmark_index USING (benchmark_id) GROUP BY ALL"""

_BENCHMARK_FITS = f"""(
    WITH paired AS (
        SELECT scheme_code, benchmark_id, (nav / lag(nav) OVER common - 1) * 100 AS y,
               (index_value / lag(index_value) OVER common - 1) * 100 AS x
        FROM {sql.PRICE_SERIES} JOIN {sql.INDEX_LEVELS} ON index_date = nav_date
        WINDOW common AS (PARTITION BY scheme_code, benchmark_id ORDER BY nav_date) QUALIFY y IS NOT NULL)
    SELECT scheme_code, benchmark_id, count(*) AS pairs, if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
           if(min(x) < max(x), regr_intercept(y, x), NULL) AS alpha,
           if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
           avg(y - x) AS mean_excess, stddev_samp(y - x) AS tracking_error
    FROM paired GROUP BY ALL HAVING count(*) >= 30)"""

BENCHMARK_RISK_STATS = f"SELECT * FROM {_BENCHMARK_FITS} SEMI JOIN {sql.SCHEME_BENCHMARKS} USING (scheme_code, benchmark_id)"

BEST_FIT_BENCHMARK = f"""
WITH best AS (FROM {_BENCHMARK_FITS} QUALIFY correlation >= max(correlation) OVER (PARTITION BY scheme_code) - 1e-9)
SELECT scheme_code, best.benchmark_id AS best_benchmark_id, correlation, pairs, m.benchmark_id AS mapped_benchmark_id
FROM best LEFT JOIN {sql.SCHEME_BENCHMARKS} m USING (scheme_code)
QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY best.benchmark_id) = 1"""

ORDERED_SCHEMES = "SELECT scheme_code, scheme_name, scheme_type FROM mutual_fund_scheme ORDER BY scheme_code, scheme_id"

CLASSIFY_BENCHMARK = f"SELECT scheme_id, scheme_code, benchmark_name FROM {sql.classify_schemes('mutual_fund_scheme')}"

MAPPING_COVERAGE = f"""
SELECT benchmark_name, benchmark_id, count(*) AS total, count(benchmark_id) AS mapped, total - mapped AS skipped,
       count(DISTINCT scheme_code) FILTER (
           benchmark_id IS NOT NULL AND scheme_code NOT IN (SELECT scheme_code FROM scheme_benchmark_mapping))
       AS new_codes
FROM ({CLASSIFY_BENCHMARK}) LEFT JOIN benchmark_index USING (benchmark_name) GROUP BY benchmark_name, benchmark_id"""

NEW_MAPPINGS = f"""
SELECT * FROM {sql.proposed_mappings("mutual_fund_scheme", "benchmark_index")}
ANTI JOIN scheme_benchmark_mapping USING (scheme_code)"""
